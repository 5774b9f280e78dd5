"""The cleaning pipeline: deduplication, three text rules, normalisation, minimum bounds and outlier removal.

Instead of filtering at each stage, rows are tagged with the first stage that rejects them, so the
final rows, the quarantine and all audits share one shuffle and one materialized result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from griya.functions.sql import case_when
from griya.market import City
from griya.operators import duplicates, outliers, scope
from griya.operators.features import with_features
from griya.operators.feeds import CHECKED_COLUMNS
from griya.operators.frames import (
    with_columns,
    filter_without_pushdown,
    repartition_small_input,
    union_by_name,
)
from griya.operators.normalize import normalize
from griya.schema import DATASET_COLUMNS, PRICE_AND_AREAS, id_columns
from griya.sources.scratch import materialize

IS_FINAL = "dropped_at IS NULL"


def apply_row_rules(listings: DataFrame, city: City) -> DataFrame:
    """Apply the row-level steps: normalise values, derive features and set ``dropped_at``.

    Bit i of the ``blanked`` bitmask is set if ``CHECKED_COLUMNS[i]`` had an input value that became null.
    """
    rules = {
        **scope.build_exclusion_rules(city),
        "minimum_bounds": f"({outliers.MEETS_MINIMUMS}) IS NOT TRUE",
    }
    null_mask = " + ".join(
        f"if({name} IS NULL, {1 << i}, 0)" for i, name in enumerate(CHECKED_COLUMNS)
    )
    normalized_df = scope.with_rule_inputs(normalize(listings, city), city)
    tagged_df = with_columns(
        normalized_df, dropped_at=case_when(rules), blanked=f"given & ({null_mask})"
    )
    return with_features(tagged_df.drop(*scope.RULE_INPUTS), city)


def clean(
    listings: DataFrame, city: City, columns: Sequence[str] = DATASET_COLUMNS
) -> DataFrame:
    """Return the first row per advert with its ``copies`` count and ``dropped_at`` stage (null for final rows).

    Besides ids, price and areas, only the requested ``columns`` of ``apply_row_rules`` are computed,
    shuffled and materialized. Outlier fences are fitted on the rows that pass all earlier stages.
    """
    return clean_with_fences(listings, city, columns)[0]


def clean_with_fences(
    listings: DataFrame, city: City, columns: Sequence[str]
) -> tuple[DataFrame, outliers.Fences]:
    """Return the output of ``clean`` together with the fitted outlier fences."""
    output_cols = list(dict.fromkeys([*columns, *PRICE_AND_AREAS, "dropped_at"]))
    tagged_df = apply_row_rules(
        duplicates.with_advert_key(
            repartition_small_input(listings, *id_columns(listings.columns))
        ),
        city,
    )
    deduplicated_df = materialize(
        duplicates.deduplicate_adverts(tagged_df, output_cols)
    )
    fences = outliers.fit_fences(deduplicated_df.filter(IS_FINAL))
    return (
        with_columns(
            deduplicated_df,
            dropped_at=f"coalesce(dropped_at, if({fences.excludes()}, 'outlier', NULL))",
        ),
        fences,
    )


def get_final_rows(tagged_df: DataFrame) -> DataFrame:
    """Filter the output of ``clean`` to the rows that pass every stage."""
    return tagged_df.filter(IS_FINAL).drop("dropped_at", "copies")


def get_dropped_rows(
    listings: DataFrame, city: City, columns: Sequence[str]
) -> DataFrame:
    """Return each dropped row with the stage that rejected it and, for duplicates, the ids of the retained row."""
    rejected_df = clean(listings, city, columns).filter(f"NOT {IS_FINAL}")
    duplicates_df = with_columns(
        duplicates.repeats(duplicates.with_advert_key(listings), columns),
        dropped_at="'duplicate'",
    )
    return union_by_name(
        [
            rejected_df.select(*id_columns(listings.columns), "dropped_at", *columns),
            duplicates_df,
        ]
    )


def clean_with_fitted_fences(
    listings: DataFrame, city: City, fences: outliers.Fences
) -> DataFrame:
    """Filter by the row-level rules and pre-fitted outlier fences. Skips deduplication to support streaming."""
    valid_df = filter_without_pushdown(
        apply_row_rules(listings, city), f"{IS_FINAL} AND NOT {fences.excludes()}"
    )
    return valid_df.select(*id_columns(listings.columns), *DATASET_COLUMNS)
