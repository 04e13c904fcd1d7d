"""Extract SQL or CSV from an agent's reply, which usually wraps it in prose and code fences."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    get,
    regexp_replace,
    split,
    transform,
    when,
)

from rowsmith.functions.text import is_blank, strip

FENCE = "```"
# Language tags that may open a fenced block.
LANGUAGE_TAGS = ("sql", "csv", "json")


def extract_first_fenced_block(reply: Column) -> Column:
    """Return the first fenced block that is non-empty after removing its language tag, or null.

    An unclosed block extends to the end of the reply.
    """
    tag_re = f"(?i)^(?:{'|'.join(LANGUAGE_TAGS)})"
    blocks = F.filter(split(reply, FENCE), lambda _, index: index % 2 == 1)
    contents = transform(
        blocks, lambda block: strip(regexp_replace(strip(block), tag_re, ""))
    )
    return when(reply.contains(FENCE), get(array_remove(contents, ""), 0))


def strip_reply(reply: Column) -> Column:
    """Return the stripped reply, or null if it is blank."""
    return when(~is_blank(reply), strip(reply))


def payload(reply: Column) -> Column:
    """Return the first fenced block, falling back to the whole reply, or null if it is blank."""
    return coalesce(extract_first_fenced_block(reply), strip_reply(reply))
