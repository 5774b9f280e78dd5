"""Filter out listings that are outside the city, at auction, or not family houses."""

from pyspark.sql import DataFrame

from griya.functions import scope
from griya.functions.text import lower_or_empty
from griya.market import City
from griya.operators.frames import with_columns, filter_without_pushdown
from griya.operators.gazetteer import join_local_address_flag

RULE_INPUTS = ("_title", "_address", "_local")


def _with_lowered_text(listings: DataFrame) -> DataFrame:
    sources = {"_title": "judul_listing", "_address": "alamat_teks"}
    return with_columns(
        listings,
        **{
            name: lower_or_empty(column)
            for name, column in sources.items()
            if column in listings.columns
        },
    )


def with_rule_inputs(listings: DataFrame, city: City) -> DataFrame:
    """Add the ``RULE_INPUTS``: lowercase title and address, plus a local-address flag if there is a gazetteer."""
    lowercased = _with_lowered_text(listings)
    if city.gazetteer is None:
        return lowercased
    needs_lookup = scope.mentions_neighbouring_town("_title", city)
    return join_local_address_flag(
        lowercased, city.gazetteer, city, address="_address", doubted=needs_lookup
    )


def build_exclusion_rules(city: City) -> dict[str, str]:
    """Build the three exclusion predicates over ``RULE_INPUTS``, in the order cleaning applies them."""
    is_local = (
        scope.is_local("_address", city) if city.gazetteer is None else "_local IS TRUE"
    )
    return {
        "out_of_area": scope.is_out_of_area("_title", "_address", is_local, city),
        "auction": scope.is_auction("_title"),
        "nonresidential": scope.is_nonresidential("_title"),
    }


def _drop_where(df: DataFrame, condition: str) -> DataFrame:
    return filter_without_pushdown(df, f"NOT {condition}").drop(*RULE_INPUTS)


def drop_out_of_area(listings: DataFrame, city: City) -> DataFrame:
    """Drop listings that mention a neighbouring town, unless it is only in the title and the address is local."""
    return _drop_where(
        with_rule_inputs(listings, city), build_exclusion_rules(city)["out_of_area"]
    )


def drop_auctions(listings: DataFrame) -> DataFrame:
    """Drop auctions and foreclosures, whose prices are not asking prices."""
    return _drop_where(_with_lowered_text(listings), scope.is_auction("_title"))


def drop_nonresidential(listings: DataFrame) -> DataFrame:
    """Drop boarding houses, shops, hotels and similar properties."""
    return _drop_where(_with_lowered_text(listings), scope.is_nonresidential("_title"))
