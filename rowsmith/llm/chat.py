"""Format reply trees as conversations with a loss mask, using only DataFrame functions.

Each turn consists of ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
Within the text, ``<|`` is escaped as ``<\\|`` and ``<\\|`` gets an additional backslash. This
prevents control token injection and leaves all other characters unchanged. Roles are URL-encoded.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    inline,
    instr,
    isnotnull,
    isnull,
    lag,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_divide,
    url_decode,
    url_encode,
    when,
    zeroifnull,
)

from rowsmith.functions.columns import column_named
from rowsmith.llm.documents import null_to_empty
from rowsmith.llm.runtime import save_step
from rowsmith.operators.skew import top_n_per_key, lookup_join

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_BRANCH_KEYS = ("tree_id", "rank")


def format_reply_trees(
    messages: DataFrame, branches: int = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Format the highest-scoring root-to-leaf paths of each tree, one conversation per row.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. The result has ``tree_id``, ``leaf_id``, ``rank``, ``score``,
    ``formatted`` and ``loss_spans``: the UTF-8 byte ranges of the texts from ``trained_role``.

    A branch's score is the mean of its non-null scores. Unscored branches rank last, and ties are
    broken by the smaller leaf id. Null roles and texts are treated as empty, and null is a valid
    tree or message id. A message whose parent is null or missing is a root. Messages whose ancestor
    chain contains a cycle are excluded. Rows with the same ids are deduplicated by highest score.
    Empty input produces no rows. Trees can be any size, but each conversation must fit in one row.
    """
    version = struct(
        col("score").cast("double").alias("score"), "parent_id", "role", "text"
    )
    keyed = messages.select(
        _message_key("message_id").alias("node"), version.alias("version")
    )
    deduped = keyed.groupBy("node").agg(F.max("version").alias("version"))
    paths = _select_best_paths(messages, branches)
    turns = paths.join(deduped, "node").select(
        *_BRANCH_KEYS, "node.id", "version.role", "version.text"
    )
    return _format_branches(paths, turns, trained_role)


def format_reply_chains(
    turns: DataFrame, id_column: str = "conv_id", trained_role: str = "assistant"
) -> DataFrame:
    """Format rows of ``turn``, ``role`` and ``text`` as linear (single-branch) reply trees.

    The output and the handling of nulls, extra columns and empty input match
    :func:`format_reply_trees`. All rows are kept, including duplicates. Null turns sort last, and
    rows with the same turn are ordered by role and text. Each tree has one branch, so the texts
    need no branch lookup and are shuffled only once.
    """
    rows = turns.select(
        column_named(id_column).alias("tree_id"),
        col("turn").alias("id"),
        "role",
        "text",
    )
    turn_window = Window.partitionBy("tree_id").orderBy(asc_nulls_last("id"))
    turn_ids = rows.select("tree_id", "id").distinct()
    edges = turn_ids.select(
        "tree_id",
        col("id").alias("message_id"),
        lag("id").over(turn_window).alias("parent_id"),
        lit(None).alias("score"),
    )
    return _format_branches(
        _select_best_paths(edges, 1), rows.withColumn("rank", lit(1)), trained_role
    )


def escape(text: Column) -> Column:
    """Escape any sequence that could start a control token."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape` to recover the original text."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and original ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = url_decode(substring_index(turn, "\n", 1))
        text = unescape(substr(turn, instr(turn, "\n") + 1))
        return struct(role.alias("role"), text.alias("text"))

    pattern = rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E"
    return transform(regexp_extract_all(formatted, lit(pattern)), parse_turn)


def extract_masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the original text covered by each span of the loss mask."""

    def extract_spans(content: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = substring(
                content, span["start"] + 1, span["end"] - span["start"]
            )
            return unescape(span_bytes.cast("string"))

        return transform(loss_spans, extract_span)

    return flatten(transform(array(formatted.cast("binary")), extract_spans))


def _message_key(id_column: str) -> Column:
    """Build a null-safe join key for a message. Null struct fields compare equal in joins."""
    return struct("tree_id", col(id_column).alias("id"))


def _select_best_paths(messages: DataFrame, branches: int) -> DataFrame:
    """Return each tree's top branches, expanded by :func:`_expand_paths`.

    Reads only ids and scores.
    """
    best_edge = F.max(struct(col("score").cast("double").alias("score"), "parent_id"))
    edges = messages.groupBy("tree_id", "message_id").agg(best_edge.alias("link"))
    ancestor_tables, path_scores = _accumulate_path_scores(
        edges.select(
            _message_key("message_id").alias("node"),
            when(isnotnull("link.parent_id"), _message_key("link.parent_id")).alias(
                "above"
            ),
            coalesce("link.score", lit(0.0)).alias("total"),
            isnotnull("link.score").cast("long").alias("scored"),
        )
    )
    parents = ancestor_tables[0].select(col("above").alias("node")).distinct()
    leaves = path_scores.join(parents, "node", "left_anti").select(
        "node",
        "node.tree_id",
        col("node.id").alias("leaf_id"),
        try_divide("total", "scored").alias("score"),
    )
    top_leaves = top_n_per_key(
        leaves, ["tree_id"], [desc("score"), "leaf_id"], branches, "rank"
    )
    return save_step(_expand_paths(top_leaves, ancestor_tables), "paths")


def _accumulate_path_scores(edges: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Sum the scores from each message to its root by pointer doubling, one self-join per pass.

    Returns the ancestor tables (table k holds the ancestors 2^k levels up) and the final sums.
    """
    state = save_step(edges, "links")
    ancestor_tables = []
    resolved = []
    prev_n_pending = None
    while True:
        resolved.append(state.filter(isnull("above")))
        pending = state.filter(isnotnull("above"))
        n_pending = pending.count()
        if n_pending or not ancestor_tables:
            ancestor_tables.append(pending.select("node", "above"))
        # Each pass resolves a message in every pending tree. No progress means only cycles remain.
        if n_pending in (0, prev_n_pending):
            return ancestor_tables, reduce(DataFrame.union, resolved)
        prev_n_pending = n_pending
        all_nodes = reduce(DataFrame.union, resolved, pending)
        ancestors = all_nodes.toDF("above", "beyond", "upper_total", "upper_scored")
        # Include the id so that replies sharing a skewed join key can be spread across tasks.
        replies = pending.withColumn("id", col("node.id"))
        next_state = lookup_join(replies, ancestors, "above", "left").select(
            "node",
            col("beyond").alias("above"),
            (col("total") + zeroifnull("upper_total")).alias("total"),
            (col("scored") + zeroifnull("upper_scored")).alias("scored"),
        )
        state = save_step(next_state, "links")


def _expand_paths(leaves: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Return one row per message on each leaf's path, with its ``distance`` from the leaf.

    Every distance has a unique binary representation, so each ancestor jump is taken at most once.
    """
    paths = leaves.withColumn("distance", lit(0).cast("long"))
    for k, ancestors in reversed(list(enumerate(ancestor_tables))):
        current = struct("node", "distance")
        ancestor = struct(
            col("above").alias("node"), (current.distance + 2**k).alias("distance")
        )
        paths = (
            paths.join(ancestors, "node", "left")
            .select(
                "tree_id", "leaf_id", "rank", "score", inline(array(current, ancestor))
            )
            .filter(isnotnull("node"))
        )
    return paths


def _format_branches(
    paths: DataFrame, messages: DataFrame, trained_role: str
) -> DataFrame:
    """Format the ``messages`` of each branch in the order given by ``paths``.

    The inputs are unioned and partitioned by branch, then each message is matched to its path
    position by ``id``. A join would add a shuffle of the texts by message.
    """
    step = struct((-col("distance")).alias("place"), "leaf_id", "score").alias("step")
    message = struct(
        null_to_empty("role").alias("role"), null_to_empty("text").alias("text")
    )
    combined = paths.select(*_BRANCH_KEYS, "node.id", step).unionByName(
        messages.select(*_BRANCH_KEYS, "id", message.alias("message")),
        allowMissingColumns=True,
    )
    turns = (
        combined.repartition(*_BRANCH_KEYS)
        .withColumn("step", F.max("step").over(Window.partitionBy(*_BRANCH_KEYS, "id")))
        .filter(isnotnull("message"))
        .select(*_BRANCH_KEYS, "step.*", "message.*")
        .withColumn("header", concat(lit(TURN_START), url_encode("role"), lit("\n")))
        .withColumn("body", escape(col("text")))
    )
    turn_length = octet_length("header") + octet_length("body") + len(TURN_END)
    turn_window = Window.partitionBy(*_BRANCH_KEYS).orderBy("place", "role", "text")
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    body_end = (F.sum(turn_length).over(cumulative_window) - len(TURN_END)).cast("int")
    span = struct((col("end") - octet_length("body")).alias("start"), "end")
    loss_span = when(col("role") == trained_role, span)
    turn = struct("end", concat("header", "body", lit(TURN_END)).alias("text"))
    return (
        turns.withColumn("end", body_end)
        .groupBy("tree_id", "leaf_id", "rank", "score")
        .agg(
            array_join(sort_array(collect_list(turn))["text"], "").alias("formatted"),
            sort_array(collect_list(loss_span)).alias("loss_spans"),
        )
    )
