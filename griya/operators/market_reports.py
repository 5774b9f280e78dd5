"""Reports on the market and the snapshot archive."""

from pyspark.sql import DataFrame

from griya.functions.geo import is_within_city_bounds
from griya.functions.sql import literal, lookup
from griya.functions.text import strip
from griya.market import City, Portal
from griya.operators import scope
from griya.operators.features import with_location
from griya.operators.frames import with_columns, project, union_by_name, summarize
from griya.operators.gazetteer import ORIGIN_PIN
from griya.operators.outliers import MINIMUMS
from griya.operators.quantiles import exact_quantiles_by
from griya.schema import COORDINATES, PRICE_AND_AREAS, UNKNOWN, UNRECORDED_REGION

PRICE_SKETCH_ACCURACY = 1_000

# A sketch of 2^14 hashes is exact up to that many URLs; above that, its standard error is 0.8 percent.
URL_SKETCH_BITS = 14


def district_summary(listings: DataFrame) -> DataFrame:
    """Aggregate clean listings by district: count, price range, exact medians and mean distance to the centre."""
    medians = exact_quantiles_by(
        listings, "kecamatan", {name: name for name in PRICE_AND_AREAS}, [0.5]
    )

    def lookup_median(column: str) -> str:
        return lookup(
            "kecamatan",
            {
                district: quantiles[column].values[0]
                for district, quantiles in medians.items()
            },
            "double",
        )

    return summarize(
        listings,
        ["kecamatan"],
        listings="count(*)",
        min_harga="min(harga)",
        median_harga=lookup_median("harga"),
        max_harga="max(harga)",
        median_luas_tanah=lookup_median("luas_tanah"),
        median_luas_bangunan=lookup_median("luas_bangunan"),
        mean_km="avg(jarak_ke_pusat_kota)",
    )


def estimate_district_prices(
    archive: DataFrame, city: City, accuracy: int = PRICE_SKETCH_ACCURACY
) -> DataFrame:
    """Compute approximate price quartiles per snapshot date and district, excluding implausibly low prices."""
    valid_prices_df = with_location(
        archive.filter(f"harga >= {MINIMUMS['harga']}"), city
    )
    group_cols = ["snapshot_date", "kecamatan"]
    quartiles_expr = (
        f"percentile_approx(double(harga), array(0.25, 0.5, 0.75), {accuracy})"
    )
    quartiles_df = summarize(
        valid_prices_df, group_cols, listings="count(*)", quartiles=quartiles_expr
    )
    return project(
        quartiles_df,
        *group_cols,
        "listings",
        p25_harga="quartiles[0]",
        p50_harga="quartiles[1]",
        p75_harga="quartiles[2]",
    )


def get_url_observations(archive: DataFrame) -> DataFrame:
    """Trim ``url_listing`` and keep the rows where it is non-empty."""
    return with_columns(archive, url_listing=strip("url_listing")).filter(
        "url_listing <> ''"
    )


def estimate_reach(archive: DataFrame) -> DataFrame:
    """Estimate distinct adverts per search region, both per snapshot date and cumulatively.

    URLs are never shuffled: each date is aggregated into a theta sketch, and the cumulative count merges them.
    A sketch depends only on the set of URLs, so duplicates and row order do not affect the estimates.
    """
    observations_df = with_columns(
        get_url_observations(archive),
        wilayah_scraping=f"coalesce(wilayah_scraping, {literal(UNRECORDED_REGION)})",
    )
    group_cols = ["snapshot_date", "wilayah_scraping"]
    daily_df = summarize(
        observations_df,
        group_cols,
        sightings="count(*)",
        urls=f"theta_sketch_agg(url_listing, {URL_SKETCH_BITS})",
    )
    cumulative_sketch = f"""theta_union_agg(urls, {URL_SKETCH_BITS})
                 OVER (PARTITION BY wilayah_scraping ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING)"""
    return project(
        daily_df,
        *group_cols,
        "sightings",
        adverts="theta_sketch_estimate(urls)",
        adverts_to_date=f"theta_sketch_estimate({cumulative_sketch})",
    )


def region_agreement(archive: DataFrame, city: City, portal: Portal) -> DataFrame:
    """Break down each search region's listings by the region in which they are located."""
    search_results_df = archive.filter(
        archive["wilayah_scraping"].isin(*portal.regions)
    )
    region_expr = lookup(
        "kecamatan",
        {search.district: search.search_region for search in portal.searches},
        "string",
    )
    district_counts_df = summarize(
        with_location(search_results_df, city),
        ["wilayah_scraping", "kecamatan"],
        n="count(*)",
        pinned=f"count_if(asal_kecamatan = {literal(ORIGIN_PIN)})",
    )
    located_df = with_columns(
        district_counts_df,
        searched_region="wilayah_scraping",
        located_region=f"coalesce({region_expr}, {literal(UNKNOWN)})",
    )
    region_counts_df = summarize(
        located_df,
        ["searched_region", "located_region"],
        listings="sum(n)",
        from_pin="sum(pinned)",
    )
    return with_columns(
        region_counts_df,
        share="listings / sum(listings) OVER (PARTITION BY searched_region)",
    )


def quality_trend(archive: DataFrame, city: City) -> DataFrame:
    """Count rows, distinct and new URLs, and rows flagged by each rule independently, per snapshot date."""
    rules = scope.build_exclusion_rules(city)
    flag_exprs = {
        "out_of_area": rules["out_of_area"],
        "auctions": rules["auction"],
        "nonresidential": rules["nonresidential"],
        "without_pin": f"NOT {is_within_city_bounds(*COORDINATES, city)}",
    }
    flagged_df = project(
        scope.with_rule_inputs(archive, city), "snapshot_date", **flag_exprs
    )
    row_counts_df = summarize(
        flagged_df,
        ["snapshot_date"],
        n_rows="count(*)",
        **{c: f"count_if({c})" for c in flag_exprs},
    )
    url_dates_df = summarize(
        get_url_observations(archive),
        ["url_listing"],
        dates="sort_array(collect_set(snapshot_date))",
    )
    observations_df = url_dates_df.selectExpr(
        "posexplode(dates) AS (earlier_dates, snapshot_date)"
    )
    url_counts_df = summarize(
        observations_df,
        ["snapshot_date"],
        distinct_urls="count(*)",
        new_urls="count_if(earlier_dates = 0)",
    )
    total_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("n_rows", "distinct_urls", "new_urls", *flag_exprs)
    }
    return summarize(
        union_by_name([row_counts_df, url_counts_df]), ["snapshot_date"], **total_exprs
    )
