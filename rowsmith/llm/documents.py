"""Helpers to preserve input columns through an operator and process each distinct text once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    first,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    unhex,
)

from rowsmith.llm.runtime import save_step
from rowsmith.operators.skew import lookup_join

# Word separators: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text."""
    return unhex(sha2(text, 256))


def concat_bytes(chunks: Column) -> Column:
    """Concatenate an array of binary values. The casts preserve all bytes, even invalid UTF-8."""
    return array_join(chunks.cast("array<string>"), "").cast("binary")


class AliasedDocuments:
    """A DataFrame wrapper that aliases columns by position to avoid temporary column collisions."""

    def __init__(self, df: DataFrame, text_column: str) -> None:
        self._names = df.columns
        self.rows = df.toDF(*[f"_{index}" for index in range(len(self._names))])
        self.text = null_to_empty(self[text_column])

    def __getitem__(self, name: str) -> Column:
        if name not in self._names:
            raise ValueError(f"There is no column {name!r} among {self._names}")
        return col(f"_{self._names.index(name)}")

    def keyed(self) -> DataFrame:
        """Return the rows with a ``key`` column holding the text digest."""
        return self.rows.withColumn("key", digest(self.text))

    def distinct_texts(self, *aggregates: Column) -> DataFrame:
        """Materialize distinct texts: ``text_id``, ``key``, ``content``, ``n_bytes``, ``copies``.

        Duplicates are combined within each input partition before the shuffle. The ids are
        arbitrary, but stable because the result is materialized.
        """
        content = first(self.text.cast("binary")).alias("content")
        texts = (
            self.keyed()
            .groupBy("key")
            .agg(content, count("*").alias("copies"), *aggregates)
        )
        extra_columns = {
            "text_id": monotonically_increasing_id(),
            "n_bytes": length("content"),
        }
        return save_step(texts.withColumns(extra_columns), "texts")

    def joined_with(self, results: DataFrame) -> DataFrame:
        """Left-join the rows to per-text ``results``, which must be unique on ``key``."""
        return lookup_join(self.keyed(), results, "key", "left")

    def restore(self, df: DataFrame, **results: Column) -> DataFrame:
        """Restore the original column names, drop temporary columns and add the result columns."""
        input_columns = [
            col(f"_{index}").alias(name)
            for index, name in enumerate(self._names)
            if name.lower() not in results
        ]
        return df.select(
            *input_columns, *[column.alias(name) for name, column in results.items()]
        )
