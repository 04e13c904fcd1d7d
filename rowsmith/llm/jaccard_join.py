"""Cluster near duplicates with an exact Jaccard join on word shingles and adaptive prefix filtering.

With shingles ordered rarest first, two similar texts share at least one prefix shingle, and share k
if the prefixes are extended by k - 1 shingles (Wang, Li and Feng, 2012). k is chosen per text by
estimated cost. A candidate pair needs that many prefix matches before its full sets are fetched.

Clusters are never expanded into all their pairs. The first pass compares each text with the most
typical text containing each of its prefix shingles. The second pass verifies the remaining
candidate pairs that are not yet connected. The components match those of the full similarity graph.

Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle
length forms a single shingle. A text with no words matches nothing, not even its exact duplicates.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from rowsmith.llm.documents import WHITE_SPACE, AliasedDocuments
from rowsmith.llm.runtime import save_step
from rowsmith.llm.shingle_prefixes import profile_texts
from rowsmith.operators.linkage import connected_components
from rowsmith.operators.skew import top_n_per_key, lookup_join


class NearDuplicates:
    """Connected components of texts linked by a Jaccard similarity of at least ``threshold``.

    The constructor runs the join eagerly. Each component is identified by its minimum id, which is
    null only if all its ids are null.
    """

    def __init__(
        self,
        documents: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        shingle_words: int = 5,
        threshold: float = 0.8,
    ) -> None:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle has at least one word, and the threshold lies in (0, 1]"
            )
        min_similarity = Fraction(threshold).limit_denominator(10**6)
        self._table = AliasedDocuments(documents, text_column)
        self._id = self._table[id_column]
        texts = self._table.distinct_texts(F.min(self._id).alias("first_id"))
        profiles = profile_texts(texts, shingle_words, min_similarity)
        self._links, roots = _SimilarityJoin(profiles, min_similarity).connect()
        self._texts = texts.select("text_id", "key", "first_id")
        self._sizes = profiles.select("text_id", "size")

        memberships = roots.union(roots.select("root", "root").distinct())
        members = save_step(self._texts.join(memberships, "text_id"), "members")
        sort_key = struct(isnull("first_id").alias("nameless"), "first_id", "key")
        representatives = members.groupBy("root").agg(F.min(sort_key).alias("keeper"))
        self._keepers = lookup_join(members, representatives, "root").select(
            "key", "keeper"
        )

    def groups(self) -> DataFrame:
        """Return every input row with ``n_shingles`` and ``component_id`` added."""
        assignments = (
            self._texts.join(self._sizes, "text_id")
            .join(self._keepers, "key", "left")
            .select(
                "key", "size", coalesce("keeper.first_id", "first_id").alias("least_id")
            )
        )
        return self._table.restore(
            self._table.joined_with(save_step(assignments, "groups")),
            n_shingles=col("size"),
            component_id=when(col("size") > 0, col("least_id")).otherwise(self._id),
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the input, keeping exactly one row with the minimum id per component."""
        table = self._table
        has_words = table.text.rlike(f"[^{WHITE_SPACE}]")
        duplicate_keys = self._keepers.filter(col("key") != col("keeper.key")).select(
            "key"
        )
        first_rows = top_n_per_key(
            table.keyed().filter(has_words), ["key"], [self._id.asc_nulls_last()], 1
        )
        deduplicated = first_rows.join(
            save_step(duplicate_keys, "losers"), "key", "left_anti"
        )
        return table.restore(deduplicated).union(
            table.restore(table.rows.filter(~has_words))
        )

    def links(self) -> DataFrame:
        """Return verified edges spanning the components: ``left_id``, ``right_id``, ``similarity``.

        Identical texts are represented by their minimum id.
        """
        edges_with_ids = _join_pair_attributes(
            self._links, self._texts.select("text_id", "first_id")
        )
        return edges_with_ids.select(
            col("left.first_id").alias("left_id"),
            col("right.first_id").alias("right_id"),
            "similarity",
        )


class _SimilarityJoin:
    """Set-similarity self-join over text profiles."""

    def __init__(self, profiles: DataFrame, threshold: Fraction) -> None:
        self._profiles = profiles.filter(isnotnull("matches"))
        self._threshold = threshold
        # Positional filter: the ``reach`` of two texts' first common shingle bounds their overlap.
        self._postings = self._profiles.select(
            "*", posexplode("prefix").alias("place", "shingle")
        ).select(
            "shingle",
            "text_id",
            "size",
            "typicality",
            expr("n_shared - place AS reach"),
        )

    def connect(self) -> tuple[DataFrame, DataFrame]:
        """Return the verified edges and the component ``root`` of every linked non-root text."""
        initial_edges = self._verified(self._pairs_with_typical_texts())
        roots = _find_component_roots(initial_edges.select("left_id", "right_id"))
        cross_edges = self._verified(self._pairs_across(roots))
        if not cross_edges.isEmpty():
            roots = _find_component_roots(
                cross_edges.select("left_id", "right_id").union(roots)
            )
        return initial_edges.union(cross_edges), roots

    def _pairs_with_typical_texts(self) -> DataFrame:
        posting = struct("typicality", "text_id", "size", "reach")
        most_typical = self._postings.groupBy("shingle").agg(
            F.max(posting).alias("other")
        )
        return self._pairs(lookup_join(self._postings, most_typical, "shingle"))

    def _pairs_across(self, roots: DataFrame) -> DataFrame:
        """Return all candidate pairs whose texts are in different components.

        For each shingle, the largest component is joined only with the others, never with itself.
        """
        with_roots = self._postings.drop("typicality").join(roots, "text_id", "left")
        postings = save_step(
            with_roots.withColumn("root", coalesce("root", "text_id")), "postings"
        )
        cross_component_shingles = (
            postings.groupBy("shingle", "root")
            .agg(count("*").alias("holders"), F.min("size").alias("size"))
            .groupBy("shingle")
            .agg(
                F.max(struct("holders", "root"))["root"].alias("largest"),
                F.min("size").alias("least_size"),
                count("*").alias("groups"),
            )
            .filter("groups > 1")
        )
        size, max_overlap = col("size"), col("reach")
        joined = lookup_join(postings, cross_component_shingles, "shingle")
        eligible = save_step(
            joined.filter(self._suffices(max_overlap, size, col("least_size"))),
            "postings",
        )

        outside_largest = col("root") != col("largest")
        # The smaller text of a pair needs at least the overlap that an equal-sized pair requires.
        smaller = eligible.filter(self._suffices(max_overlap, size, size))
        other = struct("size", "text_id", "reach", "root").alias("other")
        matched = eligible.filter(outside_largest).join(
            smaller.select("shingle", other), "shingle"
        )
        matched = matched.union(
            eligible.filter(~outside_largest).join(
                smaller.filter(outside_largest).select("shingle", other), "shingle"
            )
        )
        is_ordered = struct("other.size", "other.text_id") < struct("size", "text_id")
        return self._pairs(
            matched.filter(is_ordered & (col("root") != col("other.root")))
        )

    def _pairs(self, matched: DataFrame) -> DataFrame:
        """Return the distinct pairs of a text and its ``other`` that pass the positional filter."""
        max_overlap = least("reach", "other.reach")
        return (
            matched.filter(self._suffices(max_overlap, col("size"), col("other.size")))
            .select(
                col("text_id").alias("left_id"), col("other.text_id").alias("right_id")
            )
            .filter("left_id != right_id")
            .distinct()
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that pass the prefix filter and meet the similarity threshold."""
        pairs = save_step(candidates, "candidates")
        if pairs.isEmpty():
            return pairs.withColumn("similarity", lit(0.0))
        prefixes = self._profiles.select("text_id", "prefix", "matches")
        prefix_matches = F.size(array_intersect("left.prefix", "right.prefix"))
        filtered_pairs = (
            _join_pair_attributes(pairs, prefixes)
            .filter(prefix_matches >= least("left.matches", "right.matches"))
            .select("left_id", "right_id")
        )
        shingle_sets = self._profiles.select("text_id", "size", "shared")
        overlap = explode(array(F.size(array_intersect("left.shared", "right.shared"))))
        with_overlap = _join_pair_attributes(
            filtered_pairs, shingle_sets, pairs
        ).withColumn("overlap", overlap)
        overlap = col("overlap").cast("long")
        sizes = [col("left.size"), col("right.size")]
        similarity = (overlap / (sizes[0] + sizes[1] - overlap)).alias("similarity")
        edges = with_overlap.filter(self._suffices(overlap, *sizes))
        return save_step(edges.select("left_id", "right_id", similarity), "links")

    def _suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check the Jaccard threshold for an overlap and two set sizes, using integer arithmetic."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return overlap * denominator >= (size + other_size - overlap) * numerator


def _join_pair_attributes(
    pairs: DataFrame, attributes: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Join the attributes of both texts onto each pair, as the structs ``left`` and ``right``."""
    keys_like = pairs if keys_like is None else keys_like
    for side in ("left", "right"):
        lookup = attributes.select(
            col("text_id").alias(f"{side}_id"), struct("*").alias(side)
        )
        pairs = lookup_join(pairs, lookup, f"{side}_id", keys_like=keys_like)
    return pairs


def _find_component_roots(pairs: DataFrame) -> DataFrame:
    edges = pairs.select(greatest(*pairs.columns), least(*pairs.columns)).toDF(
        "high", "low"
    )
    return connected_components(edges).toDF("text_id", "root")
