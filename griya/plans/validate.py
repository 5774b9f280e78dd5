"""Out-of-time validation of the price model on adverts newer than its training data."""

from dataclasses import replace

from pyspark.sql import DataFrame

from griya import surabaya
from griya.functions.sql import literal
from griya.market import City
from griya.ml import metrics
from griya.ml.learners import Boosted
from griya.ml.model import PriceModel
from griya.ml.study import Study
from griya.operators import cleaning, duplicates
from griya.operators.datasets import ALL_GROUPS
from griya.operators.feeds import normalize_feed, merge_feeds
from griya.operators.frames import union_by_name
from griya.schema import DataError, id_columns
from griya.sources.scratch import store


def validate_on_newest(
    portal: DataFrame,
    broker: DataFrame,
    model_folder: str,
    city: City = surabaya.CITY,
    learner: Boosted = Boosted(),
) -> DataFrame:
    """Train without the portal's latest ``snapshot_date``, then evaluate on the holdout set and on that date.

    The model is saved with its outlier fences and reloaded to clean the new rows and predict their
    prices. New rows that duplicate any older row, even one dropped during cleaning, are excluded.
    """
    (latest_date,) = portal.selectExpr("max(snapshot_date)").first()
    if latest_date is None:
        raise DataError("There is no dated portal listing to validate on.")
    date_literal = f"date '{latest_date}'"
    old_df = merge_feeds(portal.filter(f"NOT snapshot_date <=> {date_literal}"), broker)
    new_df = normalize_feed(portal.filter(f"snapshot_date = {date_literal}"), "portal")

    staged_df, fences = cleaning.clean_with_fences(
        old_df, city, ALL_GROUPS.engineered_columns
    )
    old_final_df = cleaning.get_final_rows(staged_df).select(
        *id_columns(old_df.columns), *ALL_GROUPS.engineered_columns
    )
    study = Study(old_final_df)
    replace(study.fit_on_all_features(learner), fences=fences).save(
        study.spark, model_folder
    )
    model = PriceModel.load(study.spark, model_folder)
    new_final_df = store(
        cleaning.clean_with_fitted_fences(
            duplicates.find_new_adverts(new_df, old_df), city, model.fences
        )
    )

    def build_report(
        population: str, input_df: DataFrame, final_df: DataFrame, eval_df: DataFrame
    ) -> DataFrame:
        return metrics.score(model.predict(eval_df), []).selectExpr(
            f"{literal(population)} AS population",
            f"{date_literal} AS new_date",
            f"bigint({input_df.count()}) AS rows_read",
            f"bigint({final_df.count()}) AS final_rows",
            "*",
        )

    return union_by_name(
        [
            build_report("holdout", old_df, old_final_df, study.test_rows),
            build_report("new", new_df, new_final_df, new_final_df),
        ]
    )
