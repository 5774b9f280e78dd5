"""Minimum bounds and log-scale interquartile fences for price, land area and building area."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from griya.functions.numbers import is_finite
from griya.functions.sql import any_of, array, literal, struct
from griya.operators.frames import project
from griya.operators.quantiles import SKETCH_ACCURACY, exact_quantiles
from griya.schema import PRICE_AND_AREAS

# Minimum plausible price (rupiah) and areas (square metres).
MINIMUMS = {"harga": 100_000_000, "luas_tanah": 15, "luas_bangunan": 15}
MEETS_MINIMUMS = " AND ".join(
    f"{name} >= {minimum} AND {is_finite(name)}" for name, minimum in MINIMUMS.items()
)

IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class Fences:
    """IQR fences defined by each column's quartiles of ln(1 + value). Empty if fitted on no rows."""

    quartiles: dict[str, tuple[float, ...]]

    def limits(self, column: str) -> tuple[float | None, float | None]:
        """Return the lower and upper fences on the log scale."""
        if column not in self.quartiles:
            return None, None
        q1, q3 = self.quartiles[column]
        margin = IQR_MULTIPLIER * (q3 - q1)
        return q1 - margin, q3 + margin

    def excludes(self, *columns: str) -> str:
        """Build a SQL predicate for rows strictly outside the fences of any of ``columns`` (default: all three)."""
        conditions = []
        for column in columns or PRICE_AND_AREAS:
            lower, upper = map(literal, self.limits(column))
            conditions.append(f"log1p({column}) < {lower} OR log1p({column}) > {upper}")
        return any_of(conditions)


def filter_by_minimums(listings: DataFrame) -> DataFrame:
    """Keep listings that meet the minimum price and areas. Null and non-finite values fail the check."""
    return listings.filter(MEETS_MINIMUMS)


def fit_fences(listings: DataFrame) -> Fences:
    """Fit all three fences on the same rows using exact quartiles. Expects listings that meet the minimums."""
    stats = exact_quantiles(
        listings, {name: f"log1p({name})" for name in PRICE_AND_AREAS}, (0.25, 0.75)
    )
    return Fences({name: quartiles.values for name, quartiles in stats.items()})


def estimate_fences(listings: DataFrame, accuracy: int = SKETCH_ACCURACY) -> Fences:
    """Estimate fences in one pass using quantile sketches with a rank error of at most 1 / ``accuracy``."""
    sketches = {
        name: f"percentile_approx(log1p({name}), array(0.25, 0.75), {accuracy})"
        for name in PRICE_AND_AREAS
    }
    stats = project(listings, **sketches).first().asDict()
    return Fences(
        {name: tuple(quartiles) for name, quartiles in stats.items() if quartiles}
    )


def drop_outliers(listings: DataFrame, fences: Fences) -> DataFrame:
    """Keep listings within all fences (inclusive). The fences may have been fitted on another dataset."""
    return listings.filter(f"NOT {fences.excludes()}")


def fence_report(listings: DataFrame, fences: Fences) -> DataFrame:
    """Return one row per column with its quartiles, fences and outlier count."""
    rows = []
    for name in PRICE_AND_AREAS:
        stats = (*fences.quartiles.get(name, (None, None)), *fences.limits(name))
        q1, q3, lower, upper = (f"double({literal(stat)})" for stat in stats)
        outlier_count = f"count_if({fences.excludes(name)})"
        rows.append(
            struct(
                column_name=literal(name),
                n_rows="count(*)",
                q1=q1,
                q3=q3,
                lower_fence=lower,
                upper_fence=upper,
                outliers=outlier_count,
            )
        )
    return project(listings, report=array(rows)).selectExpr("inline(report)")
