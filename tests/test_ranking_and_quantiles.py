"""Test distributed ranking and quantiles against in-memory reference results."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from griya.operators.frames import create_small_df
from griya.operators.quantiles import exact_quantiles, exact_quantiles_by
from griya.operators.ranking import number_rows, running_total

QUANTILE_PROBABILITIES = (0, 0.25, 0.5, 0.75, 1)


@pytest.mark.parametrize("block_rows", [1, 40, 600, 10_000])
def test_running_total_with_skewed_groups(spark, block_rows):
    rng = random.Random(4)
    ids = [
        -(2**63),
        2**63 - 1,
        *range(2**62, 2**62 + 300),
        *rng.sample(range(-(10**15), 10**15), 700),
    ]
    groups = ["hot", "hot", "hot", "", "it's ${x}", "é", "\uffff", "🏠"]
    rows = [
        {"id": i, "grp": rng.choice([*groups, str(i)]), "weight": rng.randint(0, 3)}
        for i in ids
    ]
    totals, expected = Counter(), {}
    for row in sorted(rows, key=lambda row: row["id"]):
        totals[row["grp"]] += row["weight"]
        expected[row["id"]] = totals[row["grp"]]
    df = create_small_df(spark, rows, "id long, grp string, weight int").repartition(5)
    result_df = running_total(
        df, "total", "weight", ["id"], ["grp"], block_rows=block_rows
    )
    assert dict(result_df.select("id", "total").collect()) == expected


def test_global_row_numbering_keeps_partitions_small(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = number_rows(
        spark.range(60_000).selectExpr("id * id AS square", "id"),
        "n",
        ["square"],
        block_rows=1_000,
    )
    checked_df = numbered_df.selectExpr(
        "spark_partition_id() AS task", "n = id + 1 AS correct"
    )
    partition_counts = checked_df.groupBy("task", "correct").count().collect()
    assert all(row.correct for row in partition_counts)
    assert max(row["count"] for row in partition_counts) < 20_000


def test_number_rows_plan_scales_to_thousands_of_blocks(spark, configure):
    configure({"spark.sql.shuffle.partitions": "400"})
    numbered_df = number_rows(
        spark.range(6_400).selectExpr("id", "id % 2 AS side"),
        "n",
        ["id"],
        ["side"],
        block_rows=2,
    )
    assert numbered_df.selectExpr("bool_and(n = id div 2 + 1)").first()[0]


def test_number_rows_handles_empty_input(spark):
    assert number_rows(spark.range(0), "n", ["id"]).collect() == []


@pytest.mark.parametrize("buckets", [8, 16_384])
def test_quantiles_are_exact_for_edge_case_distributions(spark, buckets):
    rng = random.Random(5)
    series = {
        "continuous": [rng.gauss(0, 1) for _ in range(501)],
        "tight": [112.7 + rng.random() * 1e-9 for _ in range(400)],
        "hot value": [3.0] * 300 + [rng.uniform(2.9999, 3.0001) for _ in range(600)],
        "extreme": [
            -1.7e308,
            -5e-324,
            -0.0,
            0.0,
            5e-324,
            1e-300,
            1e300,
            1.7e308,
            1.7e308,
        ],
        "single": [7.0],
    }
    rows = [
        {"name": name, "x": x}
        for name, values in series.items()
        for x in [*values, None, math.nan, -math.inf]
    ]
    df = create_small_df(
        spark, [*rows, {"name": "no values", "x": math.nan}], "name string, x double"
    ).repartition(3)
    actual = exact_quantiles_by(df, "name", {"x": "x"}, QUANTILE_PROBABILITIES, buckets)
    assert actual.keys() == series.keys()
    for name, values in series.items():
        assert actual[name]["x"].n_values == len(values)
        assert actual[name]["x"].values == pytest.approx(
            np.quantile(values, QUANTILE_PROBABILITIES), rel=1e-15, abs=0
        )


def test_median_of_even_count_averages_middle_values(spark):
    df = create_small_df(spark, [{"x": x} for x in (1, 2, 3, 10, None)], "x int")
    assert exact_quantiles(df, {"x": "x"}, [0.5]) == {"x": (4, (2.5,))}
    assert exact_quantiles(df.filter("x > 10"), {"x": "x"}, [0.5]) == {}
