"""Skew-resistant joins and rankings, for data in which one key has a large share of the rows.

Most jobs avoid skew by aggregating before they join. These operators cover the remaining cases,
where every row of a hot key must be preserved.
"""

import json
import math
from collections.abc import Sequence
from functools import reduce
from itertools import batched, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    greatest,
    lag,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, IntegralType

from rowsmith.functions.columns import column_named
from rowsmith.sources.sizes import can_broadcast
from rowsmith.sources.storage import materialize

# Hot keys are detected from a sample. They only affect partitioning, never the result.
_SAMPLE_FRACTION = 0.01
_SALT = "_salt"
# Maximum number of key ranges pushed down to a scan, and the minimum gap that is worth skipping.
_MAX_KEY_RANGES = 64
_MIN_GAP = 1000


class _HotKeys:
    """The keys of ``rows`` that would each fill more than half of an average shuffle partition.

    By that definition there are fewer than two hot keys per partition, which bounds the size of
    the salt count table. Each key's salt count is proportional to its row count.
    """

    def __init__(self, rows: DataFrame, key_hash: Column) -> None:
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sample_df = rows.select(key_hash.alias("key")).sample(_SAMPLE_FRACTION, seed=0)
        counts_df = sample_df.groupBy("key").count()
        threshold = counts_df.agg(
            greatest(F.sum("count") / (2 * num_partitions), lit(1))
        ).scalar()
        load_df = counts_df.select("key", (col("count") / threshold).alias("load"))
        self._key_hash = key_hash
        self._salts = {
            key: math.ceil(8 * load)
            for key, load in load_df.filter("load > 1").collect()
        }

    def __len__(self) -> int:
        return len(self._salts)

    def with_one_salt(self, rows: DataFrame) -> DataFrame:
        """Add a salt column: positive for hot keys, from the row hash and partition ID, else 0.

        Including the partition ID spreads even identical rows across salts. Unlike a random salt,
        this one is deterministic across task retries.
        """
        atomic_cols = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
        ]
        row_hash = F.hash(self._key_hash, *map(column_named, atomic_cols)).cast("long")
        salt = pmod(row_hash + spark_partition_id(), self._salt_count()) + 1
        return rows.withColumn(_SALT, zeroifnull(salt).cast("int"))

    def with_every_salt(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        salts = coalesce(sequence(lit(1), self._salt_count()), lit([0]))
        return rows.withColumn(_SALT, explode(salts))

    def _salt_count(self) -> Column:
        """Return the key's salt count, or null if it is not hot. Hash buckets keep lookups O(1)."""
        buckets = [[] for _ in range(len(self) + 1)]
        for key in self._salts:
            buckets[key % len(buckets)].append(key)
        salt_counts = [[None, *map(self._salts.get, keys)] for keys in buckets]
        bucket_index = pmod(self._key_hash, lit(len(buckets)))
        bucket_keys, bucket_salt_counts = (
            from_json(lit(json.dumps(table)), "array<array<long>>")[bucket_index]
            for table in (buckets, salt_counts)
        )
        return bucket_salt_counts[array_position(bucket_keys, self._key_hash)].cast(
            "int"
        )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to a ``lookup`` table that has few rows per key (inner or left).

    The lookup table is broadcast if it fits the session's broadcast threshold. Otherwise, hot
    keys are salted across many tasks and only their lookup rows are replicated.

    Hot key detection needs an extra scan of the join keys in ``rows``. If ``rows`` is expensive to
    compute, pass a cheaper DataFrame with a similar key distribution as ``keys_like``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup is an inner or a left join, not {how!r}")
    join_keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(lookup):
        return rows.join(broadcast(lookup), join_keys, how)
    key_hash = xxhash64(
        *[col(key).try_cast(rows.schema[key].dataType) for key in join_keys]
    )
    hot_keys = _HotKeys(rows if keys_like is None else keys_like, key_hash)
    if not hot_keys:
        return rows.join(lookup, join_keys, how)
    joined_df = hot_keys.with_one_salt(rows).join(
        hot_keys.with_every_salt(lookup), [*join_keys, _SALT], how
    )
    return joined_df.drop(_SALT)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in ``rank_col``.

    Each input partition sends at most ``n`` rows per key to the task that ranks the key. Spark
    applies this optimization itself for a constant bound on ``row_number``, up to a threshold.
    """

    def keep_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    if n > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = keep_top_n(
            rows.withColumn(_SALT, spark_partition_id()), *keys, _SALT
        ).drop(_SALT)
    return keep_top_n(rows, *keys).withColumn(rank_col, col(rank_col).cast("long"))


def mark_first(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    flag_col: str,
) -> DataFrame:
    """Keep all rows and set ``flag_col`` on exactly one per key: the first by ``order_by``.

    Rows are shuffled once, with hot keys salted, and materialized. Only the first row per salt of
    each hot key is shuffled again, so the result is cheap to read several times.
    """

    def is_first(*partition_cols: str) -> Column:
        return (
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
            == 1
        )

    hot_keys = _HotKeys(rows, xxhash64(*keys))
    # Store the condition as a column so Parquet statistics can locate the few rows to re-rank.
    flagged_df = materialize(
        hot_keys.with_one_salt(rows)
        .withColumn(flag_col, is_first(*keys, _SALT))
        .withColumn("_contested", col(flag_col) & (col(_SALT) > 0)),
        "marked",
    )
    if hot_keys:
        reranked_df = flagged_df.filter("_contested").withColumn(
            flag_col, is_first(*keys)
        )
        flagged_df = flagged_df.filter(~col("_contested")).unionByName(reranked_df)
    return flagged_df.drop(_SALT, "_contested")


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose key appears in ``keys_df`` (a left semi join).

    Use this before joining to a small batch to avoid processing the rest of the table. For a large
    table with an integer leading key, range filters are also pushed down to the scan. A table
    sorted by key then reads only those ranges, even if a few late or unknown keys are outliers.
    """
    leading_key = keys_df.schema[0]
    if isinstance(leading_key.dataType, IntegralType) and not can_broadcast(df):
        key_ranges = _compute_key_ranges(
            keys_df.select(col(leading_key.name).cast("long").alias("key"))
        )
        range_filters = [
            col(leading_key.name).between(*key_range) for key_range in key_ranges
        ]
        df = df.filter(reduce(or_, range_filters, lit(False)))
    join_keys_df = broadcast(keys_df) if can_broadcast(keys_df) else keys_df.distinct()
    return df.join(join_keys_df, keys_df.columns, "left_semi")


def _compute_key_ranges(keys_df: DataFrame) -> list[tuple[int, int]]:
    """Return a bounded number of ranges that cover every ``key`` and exclude the widest gaps."""
    min_key, max_key = keys_df.agg(F.min("key"), F.max("key")).first()
    if min_key is None:
        return []
    bucket = expr(f"key div {(max_key - min_key) // 1024 + 1}")
    bucket_bounds = sorted(
        keys_df.dropna().groupBy(bucket).agg(F.min("key"), F.max("key")).collect()
    )
    prev_key = (
        lag("key").over(Window.partitionBy(bucket).orderBy("key")).alias("before")
    )
    adjacent_keys_df = keys_df.distinct().select(prev_key, "key").dropna()
    gaps = adjacent_keys_df.orderBy(col("before") - col("key")).take(_MAX_KEY_RANGES)
    gaps += [(left[2], right[1]) for left, right in pairwise(bucket_bounds)]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_KEY_RANGES - 1]
    gap_bounds = [
        bound for gap in widest_gaps if gap[1] - gap[0] > _MIN_GAP for bound in gap
    ]
    return list(batched(sorted([min_key, *gap_bounds, max_key]), 2))
