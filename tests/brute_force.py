"""Unoptimized Python reference implementations used to verify the Spark versions."""

import math
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Context, Decimal

import duckdb

_DECIMAL_CONTEXT = Context(prec=1000, rounding=ROUND_HALF_UP)
# Exclude four separator control characters that Python treats as whitespace but Unicode does not.
_WHITESPACE = "".join(
    set(filter(str.isspace, map(chr, range(0x3001)))) - set("\x1c\x1d\x1e\x1f")
)


def strip(text):
    return text.strip(_WHITESPACE)


def title(text):
    return "".join(
        c if not c.isalpha() else c.lower() if prev.isalpha() else c.upper()
        for prev, c in zip(" " + text, text, strict=False)
    )


def parse_decimal(text):
    match = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", strip(text), re.ASCII
    )
    return Decimal(match[0]) if match else None


def double(text):
    value = parse_decimal(text)
    return float(value) if value is not None and math.isfinite(float(value)) else None


def is_whole(text):
    return (
        double(text) is not None
        and parse_decimal(text) == parse_decimal(text).to_integral_value()
    )


def long(text):
    return (
        int(parse_decimal(text))
        if is_whole(text) and -(2**63) <= parse_decimal(text) < 2**63
        else None
    )


def fields(line):
    """Parse a line into RFC 4180 fields. Return None if a quote is misplaced or unclosed."""
    values, state = [""], "start"
    for c in line:
        if c == "," and state != "quoted":
            values.append("")
            state = "start"
        elif c == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (c == '"') != (state == "closed"):
            return None
        else:
            values[-1] += c
            state = "bare" if state in ("start", "bare") else "quoted"
    return None if state == "quoted" else values


def payload(reply):
    for block in reply.split("```")[1::2]:
        if content := strip(
            re.sub("^(sql|csv|json)", "", strip(block), flags=re.I | re.A)
        ):
            return content
    return strip(reply) or None


def run_sql(connection, text):
    """Run a single read-only query and return its column names and rows, or None if invalid."""
    try:
        statement_types = [
            statement.type for statement in connection.extract_statements(text or "")
        ]
        if statement_types != [duckdb.StatementType.SELECT]:
            return None
        result = connection.execute(text)
        return [column[0] for column in result.description], result.fetchall()
    except duckdb.Error:
        return None


def compare_results(actual, expected):
    """Compare two :func:`run_sql` results and return the metrics, verdict and scores."""
    metrics = {
        "actual_rows": actual and len(actual[1]),
        "expected_rows": expected and len(expected[1]),
        **dict.fromkeys(["extra_columns", "missing_columns", "overlap"]),
    }
    if not actual or not expected:
        return metrics | {"verdict": "failed", "exact": 0.01, "partial": 0.01}

    headers = [_number_occurrences(result[0]) for result in (actual, expected)]
    common_columns = [name for name in headers[1] if name in headers[0]]
    actual_counts, expected_counts = (
        Counter(
            tuple(
                _round_to_two_places(row[header.index(name)]) for name in common_columns
            )
            for row in rows
        )
        for header, (_, rows) in zip(headers, (actual, expected), strict=True)
    )
    extra, missing = (len(header) - len(common_columns) for header in headers)
    overlap = (
        None
        if extra or missing
        else len(actual_counts.keys() & expected_counts.keys())
        / max(len(expected_counts), 1)
    )

    if not actual_counts and expected_counts:
        verdict = "empty"
    elif extra or missing:
        verdict = "other_columns"
    else:
        verdict = "equal" if actual_counts == expected_counts else "same_columns"
    if actual_counts == expected_counts and not missing:
        partial_score = [0.99, 0.87, 0.74][min(extra, 2)]
    else:
        partial_score = 0.01 if not overlap else 0.4 if overlap >= 0.5 else 0.2
    return metrics | {
        "extra_columns": extra,
        "missing_columns": missing,
        "overlap": overlap,
        "verdict": verdict,
        "exact": {"equal": 0.99, "same_columns": 0.5}.get(verdict, 0.01),
        "partial": partial_score,
    }


def find_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def _number_occurrences(names):
    names = [strip(name).lower() for name in names]
    return [(name, names[:index].count(name)) for index, name in enumerate(names)]


def _round_to_two_places(cell):
    value = None if cell is None else parse_decimal(str(cell))
    return (
        cell
        if value is None
        else value.quantize(Decimal("0.01"), context=_DECIMAL_CONTEXT)
    )
