"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from griya.operators import admission, duplicates, pages
from griya.operators.bloom import BloomFilter
from griya.operators.feeds import normalize_feed
from griya.operators.frames import (
    broadcast_if_small,
    with_columns,
    join_skewed,
    join_lookup,
    summarize,
)
from griya.queries import adverts, audits, cleaning, crawl, features
from griya.sources.tables import read_portal, read_table
from tests.support import column, get_physical_plan

# Makes a few thousand rows behave like a table too large to broadcast, with a partition too large for one task.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.shuffle.partitions": "100",
}


def get_max_task_share(df):
    partition_sizes = [
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "query",
    [
        cleaning.filter_out_of_area,
        cleaning.normalize_attributes,
        cleaning.filter_log_iqr_outliers,
        features.classify_condition,
        features.resolve_district,
        features.distance_to_center,
    ],
)
def test_row_rules_avoid_shuffles_joins_and_python_udfs(spark, tiny_dir, query):
    assert not re.search(
        "Exchange|Join|Python|Arrow|from_json",
        get_physical_plan(query(spark, tiny_dir)),
    )


def test_unused_columns_are_pruned(spark, tiny_dir):
    assert "html" not in get_physical_plan(crawl.classify_pages(spark, tiny_dir))
    assert "html" not in get_physical_plan(crawl.check_resume_state(spark, tiny_dir))
    assert "struct<row_id:bigint,judul_listing:string>" in get_physical_plan(
        cleaning.filter_auctions(spark, tiny_dir)
    )


def test_range_predicates_are_pushed_down(spark, tiny_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert "GreaterThanOrEqual(harga,100000000)" in get_physical_plan(
        cleaning.filter_log_iqr_outliers(spark, tiny_dir)
    )


def test_json_and_html_are_parsed_once(spark, tiny_dir):
    assert (
        get_physical_plan(adverts.flatten_listings(spark, tiny_dir)).count("parseJson")
        == 1
    )
    assert (
        get_physical_plan(adverts.anti_join_seen_urls(spark, tiny_dir)).count(
            "parseJson"
        )
        == 1
    )
    assert (
        get_physical_plan(crawl.extract_page_listings(spark, tiny_dir)).count(
            "__next_f"
        )
        == 1
    )


def test_examples_are_limited_before_the_shuffle(spark, tiny_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(audits.examples_per_group(spark, tiny_dir)),
    )


def test_deduplication_avoids_partition_skew_on_hot_key(spark, small_dir, configure):
    configure(LARGE_SCALE_CONF | {"spark.sql.adaptive.skewJoin.enabled": "false"})
    listings = normalize_feed(read_table(spark, small_dir, "portal_listings"), "portal")
    keyed_df = duplicates.with_advert_key(
        with_columns(listings, url_listing="if(hash(row_id) > 0, 'hot', url_listing)")
    )
    assert "partial_min" in get_physical_plan(
        duplicates.deduplicate_adverts(keyed_df, ["harga"])
    )
    assert get_max_task_share(duplicates.repeats(keyed_df, ["harga"])) < 0.1


def test_lookup_join_salts_hot_key_and_uses_aqe_skew_join(spark, configure):
    configure(LARGE_SCALE_CONF)
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "id", "if(hash(id) > 0, 0, id div 100) AS snapshot"
    )
    joined_df = join_lookup(
        skewed_df,
        summarize(skewed_df, ["snapshot"], n="count(*)"),
        ["snapshot"],
        spread_by="id",
    )
    assert get_max_task_share(joined_df) < 0.15
    assert joined_df.toArrow().num_rows == 200_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_drop_already_stored_uses_aqe_skew_join(spark, configure):
    configure(LARGE_SCALE_CONF)
    incoming_df = spark.range(100_000, numPartitions=8).selectExpr(
        "id",
        "id div 60000 AS snapshot_id",
        "if(hash(id) > 0, 'hot', string(id)) AS url_listing",
    )
    unseen_df = admission.drop_already_stored(
        incoming_df, incoming_df.filter("id >= 60000")
    )
    assert unseen_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_physical_plan(unseen_df)


def test_join_after_aggregation_uses_aqe_skew_join(spark, configure):
    configure(LARGE_SCALE_CONF)
    skewed_df = spark.range(100_000, numPartitions=8).selectExpr(
        "id", "if(hash(id) > 0, 0, id) AS key"
    )
    joined_df = join_skewed(
        skewed_df, summarize(skewed_df, ["key"], n="count(*)"), ["key"], "left"
    )
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_keys_are_broadcast_only_within_row_limit(spark, configure):
    configure(LARGE_SCALE_CONF)
    joins = [
        spark.range(9).join(broadcast_if_small(spark.range(5), max_rows), "id")
        for max_rows in (5, 4)
    ]
    assert ["Broadcast" in get_physical_plan(joined_df) for joined_df in joins] == [
        True,
        False,
    ]


def test_quota_sample_scans_input_once(spark, tiny_dir):
    listings = read_table(spark, tiny_dir, "portal_listings")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    sample_df = admission.quota_sample(
        listings.mapInArrow(count_rows, listings.schema), read_portal(spark, tiny_dir)
    )
    assert sample_df.collect()
    assert rows_read.value == listings.count()
    assert not re.search("Arrow|Python|SinglePartition", get_physical_plan(sample_df))


def test_only_duplicate_pages_are_shuffled(spark, small_dir):
    page_log = read_table(spark, small_dir, "page_log")
    deduplicated_df = pages.deduplicate_pages(page_log)
    unique_plan, duplicate_plan = get_physical_plan(deduplicated_df).split(
        "Exchange hashpartitioning"
    )
    assert "LeftAnti" in unique_plan and "LeftSemi" in duplicate_plan
    assert deduplicated_df.count() == page_log.distinct().count() < page_log.count()


def test_large_bloom_filter_splits_table_without_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    absent_df, _ = BloomFilter.of(spark.range(1_100_000), expected=1_100_000).split(
        spark.range(1_000_000, 1_200_000)
    )
    assert "hashpartitioning" not in get_physical_plan(absent_df)
    min_id, count = absent_df.selectExpr("min(id)", "count(*)").first()
    assert min_id >= 1_100_000 and count > 99_500


def test_over_capacity_bloom_filter_has_bounded_size_and_no_false_negatives(spark):
    bloom_filter = BloomFilter.of(spark.range(30_000), expected=30_000, max_bitmaps=2)
    absent_ids, candidate_ids = (
        set(column(df, "id", "id"))
        for df in bloom_filter.split(spark.range(25_000, 35_000))
    )
    assert bloom_filter.bitmaps.count() == 2
    assert absent_ids and min(absent_ids) >= 30_000
    assert candidate_ids == set(range(25_000, 35_000)) - absent_ids
