"""Streaming jobs that deduplicate, clean and price listings."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from griya import surabaya
from griya.market import City
from griya.ml.model import PriceModel
from griya.operators.cleaning import clean_with_fitted_fences
from griya.operators.duplicates import ADVERT_KEY, with_advert_key
from griya.operators.feeds import arrival_order, normalize_feed
from griya.operators.outliers import Fences
from griya.plans.score import price_listings
from griya.schema import id_columns
from griya.streaming.runner import Stream, append_batches, append_to_files
from griya.streaming.state import get_first_occurrences, with_new_key_markers


def deduplicate(listings: DataFrame, output_dir: str, columns: Sequence[str]) -> Stream:
    """Deduplicate typed listings by advert key, writing the ID columns and ``columns`` of each first occurrence."""
    keyed_df = with_advert_key(listings).select(
        *ADVERT_KEY, *id_columns(listings.columns), *columns
    )
    deduplicate_batch = partial(
        get_first_occurrences, order=arrival_order(listings.columns)
    )
    return append_batches(
        with_new_key_markers(keyed_df, ADVERT_KEY),
        deduplicate_batch,
        dict(keyed_df.drop(*ADVERT_KEY).dtypes),
        output_dir,
    )


def clean(
    listings: DataFrame,
    feed: str,
    fences: Fences,
    output_dir: str,
    city: City = surabaya.CITY,
) -> Stream:
    """Clean and enrich each listing independently, using pre-fitted outlier fences."""
    return _append_with_gazetteer(
        normalize_feed(listings, feed),
        partial(clean_with_fitted_fences, fences=fences),
        city,
        output_dir,
    )


def predict_prices(
    listings: DataFrame,
    feed: str,
    model_folder: str,
    output_dir: str,
    city: City = surabaya.CITY,
) -> Stream:
    """Predict each listing's price with a saved model, exactly as in batch scoring. The model is never refitted."""
    model = PriceModel.load(listings.sparkSession, model_folder)
    return _append_with_gazetteer(
        normalize_feed(listings, feed),
        partial(price_listings, model=model),
        city,
        output_dir,
    )


def _append_with_gazetteer(
    listings: DataFrame, step: Callable[..., DataFrame], city: City, output_dir: str
) -> Stream:
    """Apply ``step``, a stateless transformation that takes a ``city``, and append the result to ``output_dir``.

    If the city has a gazetteer table, it is joined in each micro-batch.
    """
    if city.gazetteer is None:
        return append_to_files(step(listings, city=city), output_dir)
    # The output schema is the same for every city, so infer it using the default city.
    output_dtypes = dict(step(listings, city=surabaya.CITY).dtypes)
    return append_batches(listings, partial(step, city=city), output_dtypes, output_dir)
