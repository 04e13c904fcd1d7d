"""Unicode-aware text expressions that are independent of the JVM locale."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    collate,
    concat,
    lit,
    ltrim,
    regexp_extract_all,
    substr,
    transform,
    when,
)

from rowsmith.functions.evaluation import apply_without_inlining

# Every character with the Unicode White_Space property. Spark's ``trim`` removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# Java regex that matches zero or more of those characters.
PADDING = r"\p{IsWhite_Space}*+"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return text.isNull() | (ltrim(text, lit(WHITE_SPACE)) == "")


def upper(text: Column) -> Column:
    """Convert to uppercase. The collation stops a Turkish locale from mapping ``i`` to ``İ``."""
    return F.upper(collate(text, "UNICODE")).cast("string")


def lower(text: Column) -> Column:
    """Convert to lowercase. Like :func:`upper`, this is locale-independent."""
    return F.lower(collate(text, "UNICODE")).cast("string")


def title(text: Column) -> Column:
    """Convert to title case. Unlike ``initcap``, any non-letter ends a word: ``D'Or-Sud``."""
    parts = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return _capitalise_word(text).otherwise(
        array_join(
            transform(parts, lambda part: _capitalise_word(part).otherwise(part)), ""
        )
    )


def is_title(text: Column) -> Column:
    """Check whether :func:`title` leaves the text unchanged, using regex fast paths if possible."""
    return (
        when(text.rlike(r"^(?:\P{L}|\p{Lu}\p{Ll}*+(?!\p{L}))*+\z"), True)
        .when(text.rlike(r"\p{L}[A-Z]|(?:^|\P{L})[a-z]"), False)
        .otherwise(apply_without_inlining(title, text) == text)
    )


def _capitalise_word(text: Column) -> Column:
    """Return a ``when`` expression, with no ``otherwise``, that capitalises letter-only text."""
    capitalised = concat(upper(F.substring(text, 1, 1)), lower(substr(text, lit(2))))
    return when(text.rlike(r"^\p{L}++\z"), capitalised)


def contains_ignoring_case(text: Column, substring: str) -> Column:
    """Check whether the text contains ``substring``, ignoring case for ASCII letters only."""
    return text.rlike(f"(?i){re.escape(substring)}")
