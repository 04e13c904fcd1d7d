"""Parse and format RFC 4180 fields within a single line.

``from_csv`` needs a fixed schema and silently repairs stray quotes. Uploaded documents can have any
number of columns, and their malformed lines must be detected rather than repaired.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    find_in_set,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Field values treated as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Possessive quantifiers keep matching linear and avoid stack growth on long lines.
_QUOTED = r'(?:[^"]++|"")*+'
_BARE = r'[^",]*+'
_FIELD = rf'(?:"{_QUOTED}"|{_BARE})'
_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_NEXT_FIELD = rf',"?((?<="){_QUOTED}|{_BARE})"?'


def split_lines(document: Column) -> Column:
    """Split a document into lines on LF or CRLF."""
    # Splitting on a single character is much faster than splitting on a regex.
    regex_split = split(document, r"\r?\n")
    return when(document.contains("\r"), regex_split).otherwise(split(document, "\n"))


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Return null if it has a stray or unclosed quote."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_NEXT_FIELD), 1)
    unescaped = transform(raw_fields, lambda field: replace(field, lit('""'), lit('"')))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE), unescaped
    )


def field_value(field: Column) -> Column:
    """Return the field's text, or null if it is one of ``NULL_TOKENS``."""
    too_long = octet_length(field) > max(map(len, NULL_TOKENS))
    return when(too_long | (find_in_set(field, lit(",".join(NULL_TOKENS))) == 0), field)


def format_line(*values: Column) -> Column:
    """Format values as a CSV line, quoting only where needed. Nulls become empty fields."""

    def quote_if_needed(text: Column) -> Column:
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)

    fields = array(*[value.cast("string") for value in values])
    return array_join(transform(fields, quote_if_needed), ",", null_replacement="")
