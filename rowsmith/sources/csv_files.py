"""Read and write directories of CSV files with headers, preserving values on a round trip."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting without trimming. The fixed line separator keeps Spark from rewriting the
# line breaks inside quoted values, and the timestamp format preserves microseconds.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
_ROWS_PER_FILE = 2_000_000


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new CSV directory and return a DataFrame that reads them back.

    Sort order is preserved across the files in filename order. Nulls are written as empty fields
    and empty strings as ``""``. With a single column an empty field would be a blank line, so
    both are written as ``""`` and read back as null.
    """
    null_value = "" if len(rows.columns) > 1 else '""'
    rows.write.options(
        **_DIALECT, nullValue=null_value, maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(path)
    return read_csv(rows.sparkSession, path, rows.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a header mismatch or malformed record."""
    # Spark reads "" as null by default. A unique null sentinel keeps empty strings distinct.
    null_value = uuid.uuid4().hex if len(schema) > 1 else ""
    return (
        spark.read.schema(schema)
        .options(
            **_DIALECT,
            nullValue=null_value,
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
        )
        # By default the reader drops a NUL character that precedes a quote.
        .option("charToEscapeQuoteEscaping", '"')
        .csv(path)
    )
