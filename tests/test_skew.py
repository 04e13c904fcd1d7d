"""Tests for data skew handling.

A hot key with a third of the rows must not change results or be processed by a single task.
"""

from itertools import islice

import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    lit,
    repeat,
    spark_partition_id,
    when,
    xxhash64,
)

from rowsmith.operators.skew import (
    _HotKeys,
    top_n_per_key,
    lookup_join,
    mark_first,
    filter_by_keys,
)
from rowsmith.sources.csv_documents import split_document_lines
from rowsmith.sources.storage import materialize
from tests.helpers import assert_same_rows, make_df, get_physical_plan, rows_of

ROW_COUNT = 30_000


@pytest.fixture(params=[7, None], ids=["hot value", "hot null"])
def skewed(spark, request):
    key = when(col("id") % 3 == 0, request.param).otherwise(col("id") % 5000)
    return spark.range(ROW_COUNT, numPartitions=24).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return spark.range(4000).select(
        col("id").cast("int").alias("key"), (-col("id")).alias("x")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(skewed, lookup, no_broadcast, how):
    joined_df = lookup_join(skewed, lookup, "key", how)
    assert "_salt" in get_physical_plan(
        joined_df
    ) and "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, rows_of(skewed.join(lookup, "key", how)))


def test_salted_join_distributes_identical_rows(
    skewed, lookup, no_broadcast, configure
):
    configure("spark.sql.adaptive.enabled", "false")

    def get_max_partition_rows(df):
        return max(n for _, n in rows_of(df.groupBy(spark_partition_id()).count()))

    keys_df = skewed.select("key")
    assert get_max_partition_rows(keys_df.join(lookup, "key", "left")) > ROW_COUNT / 3
    assert (
        get_max_partition_rows(lookup_join(keys_df, lookup, "key", "left"))
        < ROW_COUNT / 5
    )


def test_salted_join_recovers_from_lost_shuffle_output(
    spark, skewed, lookup, no_broadcast, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    row_iterator = lookup_join(skewed, lookup, "key", "left").toLocalIterator()
    rows = list(islice(row_iterator, ROW_COUNT // 2))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    rows += row_iterator
    assert_same_rows(rows, rows_of(skewed.join(lookup, "key", "left")))


def test_small_lookup_is_broadcast(skewed, lookup):
    plan = get_physical_plan(lookup_join(skewed, lookup, "key"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_lookup_join_rejects_full_outer_join(skewed, lookup):
    with pytest.raises(ValueError):
        lookup_join(skewed, lookup, "key", "full")


def test_top_n_per_key_limits_rows_before_shuffle(skewed):
    before_shuffle = get_physical_plan(
        top_n_per_key(skewed, ["key"], ["id"], 3)
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize("count", [2, 1500])
def test_top_n_per_key(skewed, count):
    expected, key_counts = [], {}
    for row_id, key in sorted(rows_of(skewed), reverse=True):
        key_counts[key] = key_counts.get(key, 0) + 1
        if key_counts[key] <= count:
            expected.append((row_id, key, key_counts[key]))
    assert_same_rows(top_n_per_key(skewed, ["key"], [desc("id")], count), expected)


def test_mark_first_flags_one_row_per_key_among_duplicates(skewed):
    ranked_df = skewed.select("key", (col("id") % 4).alias("rank"))
    expected, seen = [], set()
    for key, rank in sorted(rows_of(ranked_df), key=lambda row: row[1]):
        expected.append((key, rank, key not in seen))
        seen.add(key)
    assert_same_rows(mark_first(ranked_df, ["key"], ["rank"], "first"), expected)


@pytest.mark.parametrize("broadcast_limit", ["-1", "16", "10MB"])
def test_filter_by_keys_is_correct_for_any_broadcast_threshold(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    df = spark.range(2 * 10**6)
    keys_df = make_df(
        spark,
        [(5,), (5,), (7,), (None,), (10**6,), (2**63 - 1,), (-(2**63),)],
        "id long",
    )
    filtered_df = filter_by_keys(df, keys_df)
    assert_same_rows(filtered_df, [(5,), (7,), (10**6,)])
    assert "<= 7)" in get_physical_plan(filtered_df)
    assert filter_by_keys(df, keys_df.filter("id = 0")).count() == 0


def test_long_document_in_large_table_is_split_across_partitions(spark, configure):
    configure("spark.sql.files.maxPartitionBytes", "1")
    text = repeat(lit("1,a line\n"), when(col("id") == 0, 100_001).otherwise(3))
    docs_df = spark.range(100, numPartitions=2).withColumn("text", text)
    counts_df = (
        split_document_lines(docs_df, "text", ["id"])
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [row_count for _, row_count in rows_of(counts_df)]
    assert sum(partition_sizes) == 100_000 + 99 * 2 and max(partition_sizes) < 25_000


def test_key_range_is_pushed_down_to_large_table_scan(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1000")
    configure("spark.sql.maxMetadataStringLength", "1000")
    filtered_df = filter_by_keys(
        materialize(spark.range(10_000), "table"), spark.range(40, 60, 2)
    )
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,58)" in get_physical_plan(
        filtered_df
    )
    assert filtered_df.count() == 10


def test_salts_all_hot_keys_when_more_than_1000(spark, configure):
    configure("spark.sql.shuffle.partitions", "2000")
    df = spark.range(4_400_000, numPartitions=4).withColumn("key", col("id") % 1100)
    hot_keys = _HotKeys(df, xxhash64("key"))
    configure("spark.sql.shuffle.partitions", "8")
    salt_counts_df = (
        hot_keys.with_one_salt(df).groupBy("key").agg(count_distinct("_salt"))
    )
    assert (
        len(hot_keys) == 1100 and min(count for _, count in rows_of(salt_counts_df)) > 4
    )
