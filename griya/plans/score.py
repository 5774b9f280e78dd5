"""Scoring job: predict prices for raw listings with a fitted model."""

from pyspark.sql import DataFrame

from griya import surabaya
from griya.market import City
from griya.ml.model import PriceModel
from griya.operators.features import with_features
from griya.operators.frames import repartition_small_input
from griya.operators.normalize import normalize
from griya.schema import LOCATION, id_columns


def price_listings(
    listings: DataFrame, model: PriceModel, city: City = surabaya.CITY
) -> DataFrame:
    """Return ids, district, distance and ``predicted_harga`` for listings in the ``feeds.normalize_feed`` schema.

    Features are computed as in dataset preparation, but no rows are dropped and the asking
    price is never read. Rows are scored independently, so the input may be a streaming DataFrame.
    """
    ids = id_columns(listings.columns)
    predictions = model.predict(
        with_features(normalize(repartition_small_input(listings, *ids), city), city)
    )
    return predictions.select(*ids, *LOCATION, "predicted_harga")
