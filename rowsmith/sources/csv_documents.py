"""Parse uploaded, possibly malformed CSV documents into rows.

Multiline records are not supported, so an unclosed quote corrupts one line instead of the rest of
the document, and a document's lines can be parsed in parallel. Lines end with LF or CRLF, blank
lines are skipped, and the first non-blank line is the header.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    nullifzero,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_replace,
    row_number,
    size,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

from rowsmith.functions.csv import field_value, split_fields, split_lines
from rowsmith.functions.evaluation import evaluate_once
from rowsmith.functions.numbers import is_long_literal, is_number
from rowsmith.functions.text import PADDING, is_blank, strip
from rowsmith.sources.sizes import saturates_cluster

# Document parse errors in priority order. If several apply, only the first is reported.
DOCUMENT_ERRORS = [
    "is blank",
    "has a stray or unclosed quote in its header",
    "has a header but no rows",
    "has a stray or unclosed quote in a row",
    "has a row with more fields than its header",
]

_LINES_PER_BLOCK = 1024
_LONG_DOCUMENT_BYTES = 2**18
# Ordered from narrowest to widest.
_INFERRED_TYPES = ["bigint", "double", "string"]


def split_document_lines(
    documents_df: DataFrame, text_col: str, keys: Sequence[str]
) -> DataFrame:
    """Explode ``text_col`` into one row per data line, with ``keys``, ``line_no`` and ``line``."""
    leading_whitespace = regexp_extract(text_col, f"^{PADDING}", 0)
    header_index = evaluate_once(regexp_count(leading_whitespace, lit("\n")))
    lines_df = (
        documents_df.select(*keys, _is_long_document(text_col), text_col)
        .withColumn("header_index", header_index)
        .select(
            *keys, "is_long", "header_index", posexplode(split_lines(col(text_col)))
        )
        .filter((col("pos") > col("header_index")) & ~is_blank(col("col")))
        .withColumn("line_no", col("pos").cast("long") + 1)
        .select(*keys, "is_long", "line_no", col("col").alias("line"))
    )
    return _repartition_lines(lines_df, documents_df, keys, "line_no")


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's data lines as ``file_id`` (the file path), ``line_no`` and ``line``.

    Files may be of any size. Lines are numbered within each input split, then offset by the line
    counts of the preceding splits to get file-level line numbers.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
    is_non_blank = ~is_blank(col("line"))
    file_window = Window.partitionBy("file_id")
    last_line_no = F.sum("lines").over(file_window.orderBy("split"))
    splits_df = (
        lines_df.groupBy("file_id", "split")
        .agg(
            count("*").alias("lines"),
            F.max("serial").alias("last_serial"),
            F.min(when(is_non_blank, col("serial"))).alias("first_filled"),
        )
        .withColumn("shift", last_line_no - col("last_serial"))
        .withColumn(
            "header_no", F.min(col("first_filled") + col("shift")).over(file_window)
        )
    )
    return (
        lines_df.join(splits_df, ["file_id", "split"])
        .withColumn("line_no", col("serial") + col("shift"))
        .filter(is_non_blank & (col("line_no") > col("header_no")))
        .select("file_id", "line_no", "line")
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Replace ``line`` with the schema's columns, parsed by position, and ``bad_line``.

    Short lines are padded with nulls. If a line has a stray quote, too many fields or a value that
    fails to cast, its raw text is kept in ``bad_line`` and all parsed columns are null.
    """
    fields = col("fields")
    error_checks = [fields.isNull(), size(fields) > len(schema)]
    values = {}
    for index, column in enumerate(schema):
        raw_value = field_value(get(fields, index))
        if isinstance(column.dataType, StringType):
            values[column.name] = raw_value
        else:
            values[column.name] = _cast_strictly(raw_value, column.dataType)
            error_checks.append(raw_value.isNotNull() & values[column.name].isNull())
    is_valid = col("bad_line").isNull()
    return (
        lines_df.withColumn("fields", evaluate_once(split_fields(col("line"))))
        .withColumn(
            "bad_line", evaluate_once(when(reduce(or_, error_checks), col("line")))
        )
        .select(
            *lines_df.drop("line").columns,
            *[when(is_valid, value).alias(name) for name, value in values.items()],
            "bad_line",
        )
    )


def extract_named_columns(
    documents_df: DataFrame,
    text_col: str,
    keys: Sequence[str],
    column_names: Sequence[str],
) -> DataFrame:
    """Extract columns by name, as strings, from documents whose headers may differ.

    In addition to ``keys`` and ``column_names``, every row has:

    * ``layout.width``: the number of columns in the document's header;
    * ``layout.position``: a struct of each name's first 1-based header position, or null if absent;
    * ``fault``: the index in ``DOCUMENT_ERRORS`` of the line or header error, or null. A document
      without data lines produces one error row, so that every document appears in the output.
    """
    lines = col("lines")
    header = col("header")
    fields = col("fields")
    positions = [
        nullifzero(array_position(header, name)).cast("int").alias(name)
        for name in column_names
    ]
    header_width = when(lines[0] != "", array_size(header)).otherwise(0)
    layout = struct(header_width.alias("width"), struct(*positions).alias("position"))
    data_lines_df = (
        documents_df.select(*keys, _is_long_document(text_col), text_col)
        .withColumn("lines", evaluate_once(split_lines(strip(col(text_col)))))
        .withColumn("header", split_fields(lines[0]))
        .withColumn("layout", evaluate_once(layout))
        .select(
            *keys, "is_long", "layout", posexplode_outer(F.slice(lines, 2, size(lines)))
        )
        .filter(col("col").isNull() | ~is_blank(col("col")))
    )
    width = col("layout.width")
    error_checks = [
        width == 0,
        width.isNull(),
        isnull("col"),
        fields.isNull(),
        size(fields) > width,
    ]
    return (
        _repartition_lines(data_lines_df, documents_df, keys, "pos")
        .withColumn("fields", evaluate_once(split_fields(col("col"))))
        .select(
            *keys,
            "layout",
            coalesce(
                *[when(check, index) for index, check in enumerate(error_checks)]
            ).alias("fault"),
            *[
                field_value(try_element_at(fields, col("layout.position")[name])).alias(
                    name
                )
                for name in column_names
            ],
        )
    )


def infer_columns(documents_df: DataFrame, text_col: str, key: str) -> DataFrame:
    """Infer each document's schema: position, name, type, row count and null count per column.

    A column is ``bigint`` if it has values and all are 64-bit integers, ``double`` if it has no
    non-numeric values, and ``string`` otherwise. A document that is blank, has a stray quote or has
    a line with more fields than its header produces one row with position 0 and nulls.
    """
    document_window = Window.partitionBy(key)
    # Malformed lines and fields beyond the header width both show up as columns with a null name.
    stats_df = _compute_column_stats(documents_df, text_col, key).withColumns(
        {
            "place": row_number().over(document_window.orderBy("index")),
            "readable": bool_and(isnotnull("name")).over(document_window),
            "rows": F.max("cells").over(document_window),
        }
    )
    is_readable = col("readable")
    profile_columns = {
        "column_name": col("name"),
        "column_type": coalesce(get(lit(_INFERRED_TYPES), col("type")), lit("double")),
        "row_count": col("rows"),
        "null_count": col("rows") - col("values"),
    }
    return stats_df.filter(is_readable | (col("place") == 1)).select(
        key,
        when(is_readable, col("place")).otherwise(0).cast("long").alias("position"),
        *[
            when(is_readable, column).alias(name)
            for name, column in profile_columns.items()
        ],
    )


def _compute_column_stats(
    documents_df: DataFrame, text_col: str, key: str
) -> DataFrame:
    """Compute ``name``, ``cells``, ``values`` and ``type`` per document and field ``index``.

    ``cells`` counts data cells and ``values`` counts the non-null ones. ``type`` is the index in
    ``_INFERRED_TYPES`` of the widest type seen. Malformed lines, and the single line of a blank
    document, are grouped under a null ``index``.
    """
    flagged_df = documents_df.select(key, _is_long_document(text_col), text_col)
    lines_df = flagged_df.select(
        key, "is_long", posexplode(split_lines(strip(col(text_col))))
    )
    line = col("col")
    field = col("field")
    is_header = col("pos") == 0
    has_value = ~is_header & field_value(field).isNotNull()
    narrowest_type = (
        when(~is_number(field), 2).when(is_long_literal(field), 0).otherwise(1)
    )
    return (
        _repartition_lines(lines_df, documents_df, [key], "pos")
        .filter(is_header | ~is_blank(line))
        .withColumn("fields", when(line != "", split_fields(line)))
        .select(key, "pos", posexplode_outer("fields").alias("index", "field"))
        # Grouping by the name is cheap, whereas a string aggregate would force a sort of all cells.
        .groupBy(key, "index", when(is_header, field).alias("name"))
        .agg(
            count_if(~is_header).alias("cells"),
            count_if(has_value).alias("values"),
            F.max(when(has_value, narrowest_type)).alias("type"),
        )
        .repartition(key)
        .groupBy(key, "index")
        .agg(*[F.max(name).alias(name) for name in ("name", "cells", "values", "type")])
    )


def _is_long_document(text_col: str) -> Column:
    return (
        (octet_length(text_col) > _LONG_DOCUMENT_BYTES)
        .eqNullSafe(True)
        .alias("is_long")
    )


def _repartition_lines(
    lines_df: DataFrame, documents_df: DataFrame, keys: Sequence[str], line_no_col: str
) -> DataFrame:
    """Repartition long documents by blocks of lines, keeping per-document aggregation efficient.

    Short documents skip the shuffle, unless the input is too small to use every core.
    """
    spark = lines_df.sparkSession
    block_keys = [*keys, floor(col(line_no_col) / _LINES_PER_BLOCK)]
    if not saturates_cluster(documents_df):
        return lines_df.drop("is_long").repartition(
            spark.sparkContext.defaultParallelism, *block_keys
        )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = lines_df.filter("is_long").repartition(
        num_partitions, *block_keys
    )
    return lines_df.filter("NOT is_long").union(repartitioned_df).drop("is_long")


def _cast_strictly(text: Column, data_type: DataType) -> Column:
    """Cast a field or return null. Integers must be optionally signed, unpadded ASCII digits."""
    if isinstance(data_type, IntegralType):
        return when(text.rlike(r"^[+-]?[0-9]++\z"), text.try_cast(data_type))
    return text.try_cast(data_type)
