"""Group records that are transitively linked by shared keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    when,
)

from rowsmith.operators.skew import lookup_join
from rowsmith.sources.storage import materialize


def link_records(
    records: DataFrame, id_column: str, keys: Sequence[Column]
) -> DataFrame:
    """Return each record's ``group_id`` (the smallest ID in its group) and ``group_size``.

    Two records are linked if they match on any of the string ``keys``; nulls never match.
    All records sharing a key value are represented by their smallest ID. Only records that
    connect two such representatives produce an edge, so the iterations run on a small graph.
    """
    ids = records.select(id_column)
    exploded_keys = posexplode(array(*keys)).alias("kind", "key")
    record_keys = materialize(records.select(id_column, exploded_keys).dropna(), "keys")
    shared_keys = (
        record_keys.groupBy("kind", "key")
        .agg(F.min(id_column).alias("leader"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    linked = materialize(
        lookup_join(record_keys, shared_keys, ["kind", "key"])
        .groupBy(id_column)
        .agg(F.min("leader").alias("anchor"), collect_set("leader").alias("leaders")),
        "linked",
    )
    edges = linked.select(explode(array_remove("leaders", col("anchor"))), "anchor")
    roots = connected_components(edges.toDF("high", "low")).toDF("anchor", "root")

    members = lookup_join(linked, roots, "anchor", "left").select(
        id_column, coalesce("root", "anchor").alias("group_id")
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return ids.join(
        lookup_join(members, group_sizes, "group_id"), id_column, "left"
    ).select(
        id_column,
        coalesce("group_id", id_column).alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce ``(high, low)`` edges to one from each non-root node to its component's smallest node.

    In each iteration, a node's parent is its smallest neighbour. The edge to the parent is
    redirected to the grandparent, and every other edge to the parents of its endpoints. Components
    stay connected, the edge count never increases, and path lengths shrink geometrically.
    """
    is_parent_edge = col("low") == col("parent")
    new_src = when(is_parent_edge, col("high")).otherwise(col("parent"))
    new_dst = coalesce("low_parent", "low")
    is_redirected = ~is_parent_edge | isnotnull("low_parent")

    edges = materialize(edges.distinct(), "edges")
    while True:
        parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        with_parents = lookup_join(edges.select("high", "low"), parents, "high")
        with_parents = lookup_join(
            with_parents, parents.toDF("low", "low_parent"), "low", "left", edges
        )
        edges = materialize(
            with_parents.filter(new_src != new_dst)
            .groupBy(greatest(new_src, new_dst), least(new_src, new_dst))
            .agg(bool_or(is_redirected))
            .toDF("high", "low", "moved"),
            "edges",
        )
        if edges.filter("moved").isEmpty():
            return edges.select("high", "low")
