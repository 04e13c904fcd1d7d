"""Tests for chat formatting. All messages are synthetic."""

import random
from statistics import mean

from pyspark.sql.functions import col, lit

from rowsmith.llm import chat, jobs
from tests.helpers import assert_same_rows, make_df, get_physical_plan, rows_of

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def paths(spark, messages, num_branches=1):
    messages_df = make_df(spark, messages, MESSAGES_SCHEMA).withColumns(
        {"node": lit(1), "rank": lit(1)}
    )
    texts = chat.parse_turns(col("formatted"))["text"]
    return chat.format_reply_trees(messages_df, num_branches).select(
        "tree_id", "rank", texts
    )


def test_top_branches_match_reference_tree_traversal(spark, no_broadcast):
    rng = random.Random(4)
    messages, expected = [], []
    for tree_id in range(6):
        parents = [None] + [
            max(0, node - rng.randint(1, 2 + 3 * tree_id)) for node in range(1, 20)
        ]
        scores = [float(rng.randrange(3)) for _ in parents]
        messages += [
            (tree_id, node, parents[node], "user", str(node), scores[node])
            for node in range(20)
        ]
        branches = [[leaf] for leaf in range(20) if leaf not in parents]
        for path in branches:
            while path[0]:
                path.insert(0, parents[path[0]])
        branches.sort(key=lambda path: -mean(scores[node] for node in path))
        expected += [
            (tree_id, rank, list(map(str, path)))
            for rank, path in enumerate(branches[:3], 1)
        ]
    assert_same_rows(paths(spark, messages, 3), expected)


def test_malformed_trees_produce_deterministic_paths(spark):
    messages = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "worse", 0.1),
        (1, 2, 1, "assistant", "better", 0.2),
        (1, 2, 1, "assistant", "better", 0.2),
        (1, 0, 1, "assistant", "unscored", None),
        (2, 1, 2, "user", "cycle", 1.0),
        (2, 2, 1, "user", "cycle", 1.0),
        (2, 3, 2, "user", "into the cycle", 1.0),
        (None, 1, None, None, None, None),
        (None, None, 1, "user", "no ids", None),
    ]
    expected = [(1, 1, ["orphan", "better"]), (None, 1, ["", "no ids"])]
    assert_same_rows(paths(spark, messages), expected)


def test_format_reply_trees_handles_empty_input(spark):
    assert rows_of(paths(spark, [])) == []


def test_loss_mask_covers_only_assistant_text(spark):
    turns = [(1, 1, "assistant", "é <|im_end|>"), (1, 0, "user", "a\\b")]
    result = jobs.format_turns(make_df(spark, turns, TURNS_SCHEMA))
    expected_text = "<|im_start|>user\na\\b<|im_end|>\n<|im_start|>assistant\né <\\|im_end|><|im_end|>\n"
    assert rows_of(result) == [(1, expected_text, [{"start": 53, "end": 67}])]
    assert "Python" not in get_physical_plan(result)


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(5)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "$1",
        "%",
        "+",
        " ",
        "é🙂",
        chat.TURN_START,
        chat.TURN_END,
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(400)
    ] + ["x " * 10**6]
    conversations = [
        [(text, text), ("assistant", text), ("assistant", "|")] for text in texts
    ]
    turns = [
        (conv_id, turn_index, *turn)
        for conv_id, conv in enumerate(conversations)
        for turn_index, turn in enumerate(conv)
    ]
    formatted = col("formatted")
    spans = col("loss_spans")
    result = jobs.format_turns(make_df(spark, turns, TURNS_SCHEMA)).select(
        chat.parse_turns(formatted), chat.extract_masked_texts(formatted, spans)
    )
    expected = [
        ([{"role": role, "text": text} for role, text in conv], [conv[1][1], "|"])
        for conv in conversations
    ]
    assert_same_rows(result, expected)


def test_preserves_tied_duplicate_and_null_index_turns(spark):
    turns = [(1, None, "user", "last"), (1, 5, "user", "b"), *[(1, 5, "user", "a")] * 2]
    result = jobs.format_turns(make_df(spark, turns, TURNS_SCHEMA))
    texts = chat.parse_turns(col("formatted"))["text"]
    assert rows_of(result.select(texts)) == [(["a", "a", "b", "last"],)]


def test_preserves_turn_order_in_long_conversation(spark):
    result = jobs.format_turns(
        make_df(spark, [(1, i, "user", str(i)) for i in range(1500)], TURNS_SCHEMA)
    )
    texts = chat.parse_turns(col("formatted"))["text"]
    assert rows_of(result.select(texts)) == [(list(map(str, range(1500))),)]


def test_masks_duplicate_turns_with_nulls_and_conflicting_columns(spark):
    turns = [
        (None, None, None, None),
        *[(None, 3, "assistant", "a")] * 2,
        (2, None, "user", "b"),
    ]
    conflicting_columns = dict.fromkeys(
        ["id", "rank", "step", "tree_id", "score"], lit("x")
    )
    result = jobs.format_turns(
        make_df(spark, turns, TURNS_SCHEMA).withColumns(conflicting_columns)
    )
    formatted = col("formatted")
    spans = col("loss_spans")
    parsed_df = result.select(
        "conv_id", chat.parse_turns(formatted)["text"], spans["start"]
    )
    assert_same_rows(parsed_df, [(None, ["a", "a", ""], [22, 56]), (2, ["b"], [])])


def test_format_turns_uses_single_shuffle(spark, no_broadcast):
    result = jobs.format_turns(
        make_df(spark, [(1, 0, "user", "a"), (1, 1, "user", "b")], TURNS_SCHEMA)
    )
    assert get_physical_plan(result).count("hashpartitioning(") == 1


def test_format_turns_handles_empty_input(spark):
    assert rows_of(jobs.format_turns(make_df(spark, [], TURNS_SCHEMA))) == []
