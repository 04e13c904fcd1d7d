"""Test column expressions against Python reference implementations on edge-case and random text.

The corrupted text and the agent replies are synthetic test data.
"""

import itertools
import math
import random
from collections import defaultdict
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import array_size, col, lit

from rowsmith.functions import csv, dates, numbers, replies, scores, text
from rowsmith.functions.hashing import row_hash
from tests import brute_force
from tests.helpers import make_df, rows_of


def evaluate_column_function(spark, function, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    # The shuffle prevents Spark from constant-folding the expression at planning time.
    return dict(rows_of(df.repartition(2).select("value", function(col("value")))))


def assert_matches_reference(spark, function, reference_function, values):
    results = evaluate_column_function(spark, function, [*values, None])
    assert results.pop(None) is None
    assert {v: results[v] for v in values if results[v] != reference_function(v)} == {}


def make_random_strings(tokens, count=3000, max_tokens=7):
    rng = random.Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


NUMBERS = [
    *make_random_strings([*"00011259..+-eE ", "\N{NO-BREAK SPACE}"], 20_000),
    *[
        "NaN",
        "inf",
        "Infinity",
        "55f",
        "1d",
        "0x1p3",
        "1_000",
        "1,000",
        "1\n",
        "\x001",
        "1\x1f",
    ],
    *[
        "\N{FULLWIDTH DIGIT THREE}",
        "\N{ARABIC-INDIC DIGIT ONE}",
        "9" * 400,
        "0" * 400 + "1",
    ],
    *[
        f"{sign}{2**63 + d}{suffix}"
        for sign in "+-"
        for d in (-1, 0, 1)
        for suffix in ("", ".0", "0e-1")
    ],
    *[
        "1." + "0" * 60,
        "1." + "0" * 60 + "1",
        "0." + "0" * 60 + "1e61",
        "1" + "0" * 60 + "e-60",
    ],
    *[
        "0e999999999",
        "1e-999999999",
        "1e2147483647",
        "1.7976931348623157e308",
        "1.8e308",
    ],
]


def test_strip_removes_exactly_unicode_whitespace(spark):
    values = [f"{c}a{c}b{c}{c}" for c in map(chr, [*range(0x3100), 0xFEFF])]
    assert_matches_reference(spark, text.strip, brute_force.strip, values)


def test_is_blank_matches_null_empty_and_whitespace(spark):
    results = evaluate_column_function(
        spark, text.is_blank, [None, "", *map(chr, range(0x3100))]
    )
    assert all(
        is_blank == (not brute_force.strip(value or ""))
        for value, is_blank in results.items()
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (text.upper, str.upper),
        (text.lower, str.lower),
        (text.title, brute_force.title),
        (text.is_title, lambda value: brute_force.title(value) == value),
    ],
)
def test_case_conversion_follows_unicode_rules(spark, function, expected):
    letters = [*"aAiIıİéÉßǆǅжЖ中𐐀𐐨Ⅳⅳ", "\N{COMBINING ACUTE ACCENT}"]
    assert_matches_reference(
        spark, function, expected, make_random_strings([*letters, *" -'2\n"])
    )


def test_case_conversion_ignores_jvm_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    evaluate_column_function(spark, text.title, ["warm up"])
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert evaluate_column_function(spark, text.upper, ["éi"]) == {"éi": "ÉI"}
        assert evaluate_column_function(spark, text.lower, ["ÉI"]) == {"ÉI": "éi"}
    finally:
        locale.setDefault(original_locale)


def test_search_terms_are_matched_literally(spark):
    results = evaluate_column_function(
        spark,
        lambda c: text.contains_ignoring_case(c, "k.% (é"),
        ["xK.% (é", "kx% (é", "k.% (É"],
    )
    assert results == {"xK.% (é": True, "kx% (é": False, "k.% (É": False}


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (numbers.parse_double, brute_force.double),
        (
            numbers.parse_amount,
            lambda value: brute_force.double(value.replace(",", "")),
        ),
        (numbers.parse_long, brute_force.long),
        (numbers.is_number, lambda value: brute_force.double(value) is not None),
        (numbers.is_whole, brute_force.is_whole),
    ],
)
def test_number_parsing(spark, function, expected):
    assert_matches_reference(spark, function, expected, NUMBERS)


def test_canonical_forms_match_iff_values_are_equal(spark):
    forms_by_value = defaultdict(set)
    for value, canonical_form in evaluate_column_function(
        spark, numbers.canonical_number, NUMBERS
    ).items():
        number = brute_force.parse_decimal(value)
        forms_by_value[value if number is None else number].add(canonical_form)
    assert all(len(forms) == 1 for forms in forms_by_value.values())
    assert len(set.union(*forms_by_value.values())) == len(forms_by_value)


def test_canonical_number_with_rounding(spark):
    groups = [
        ["0", "-0.004", "1e-999999999", "0e999"],
        ["2.68", "2.675", " 268e-2 "],
        ["-2.68", "-2.675"],
        ["1e40", "1" + "0" * 40],
        ["1e2147483647"],
        [str(2**53)],
        [str(2**53 + 1)],
        ["abc"],
        [" abc"],
    ]
    results = evaluate_column_function(
        spark, lambda c: numbers.canonical_number(c, 2), itertools.chain(*groups)
    )
    assert [len({results[value] for value in group}) for group in groups] == [1] * len(
        groups
    )
    assert len(set(results.values())) == len(groups)


def test_split_fields_matches_reference_on_all_short_lines(spark):
    lines = [
        "".join(line) for n in range(8) for line in itertools.product('",a', repeat=n)
    ]
    lines += make_random_strings([*'"",, \\\ré', "\N{LINE SEPARATOR}"])
    assert_matches_reference(spark, csv.split_fields, brute_force.fields, lines)


def test_only_exact_null_tokens_parse_as_null(spark):
    null_tokens = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"]
    non_null_values = [
        " ",
        ",",
        ",NA",
        "NA,",
        "N",
        "A",
        "na",
        "Null",
        "none",
        " NA",
        "None ",
        "é",
    ]
    results = evaluate_column_function(
        spark, csv.field_value, null_tokens + non_null_values
    )
    assert results == dict.fromkeys(null_tokens) | {
        value: value for value in non_null_values
    }


def test_very_long_lines_do_not_overflow_the_stack(spark):
    lines = ['"' + 'a""' * 200_000 + '"', '"a",' * 200_000, '"' + 'a""' * 200_000]
    results = evaluate_column_function(
        spark, lambda c: array_size(csv.split_fields(c)), lines
    )
    assert [results[line] for line in lines] == [1, 200_001, None]


def test_format_line_round_trips(spark):
    results = evaluate_column_function(
        spark,
        lambda c: csv.format_line(c, lit(7)),
        [None, *make_random_strings('",a \n\r')],
    )
    assert all(
        brute_force.fields(line) == [value or "", "7"]
        for value, line in results.items()
    )
    assert (results[" a"], results["\r"]) == (" a,7", '"\r",7')


def test_payload_matches_reference(spark):
    tokens = [
        "```",
        "```",
        "`",
        "sql",
        "CSV",
        "Json",
        "ſql",
        " ",
        "\n",
        "\N{EM SPACE}",
        "x",
    ]
    assert_matches_reference(
        spark, replies.payload, brute_force.payload, make_random_strings(tokens)
    )


def test_missing_scores_clip_to_minimum(spark):
    values = [None, math.nan, -math.inf, 0.0, 0.5, 0.989, 1.0, math.inf]
    df = make_df(spark, [(value,) for value in values], "raw double")
    clipped = [score for (score,) in rows_of(df.select(scores.clip_score(col("raw"))))]
    assert clipped == [0.01, 0.01, 0.01, 0.01, 0.5, 0.989, 0.99, 0.99]


def test_utc_day_around_midnight_and_before_1970(spark):
    days = [date(2024, 3, 1), date(1969, 12, 31)]
    times = [datetime.min.time(), datetime.max.time()]
    timestamps = [datetime.combine(day, time, UTC) for day in days for time in times]
    results = evaluate_column_function(spark, dates.utc_day, timestamps, "timestamp")
    assert results == {timestamp: timestamp.date() for timestamp in timestamps}


def test_is_iso_date_accepts_only_valid_dates(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-13-01",
        "2024-1-01",
        "2024-01-01 ",
        "2024-01-01\n",
        "0000-01-01",
    ]
    results = evaluate_column_function(
        spark, dates.is_iso_date, ["2024-02-29", *invalid_dates]
    )
    assert [value for value, is_valid in results.items() if is_valid] == ["2024-02-29"]


def test_row_hash_is_sensitive_to_column_position(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None), ("", "")]
    hashes_df = make_df(spark, rows, "x string, y string").select(
        row_hash(col("x"), col("y"))
    )
    assert len(set(rows_of(hashes_df))) == len(rows)
