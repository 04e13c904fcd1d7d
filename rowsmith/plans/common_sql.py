"""DuckDB expression builders shared by the ``*_sql`` modules."""

from collections.abc import Iterable

ORDER_COLUMNS = "order_id, customer_name, country, product, price, quantity, order_date"

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def title(text: str) -> str:
    """Convert to title case: lowercase letters that follow a letter and uppercase the rest."""
    return rf"""array_to_string(list_transform(
        range(1, length({text}) + 1),
        lambda i: CASE WHEN NOT regexp_matches(({text})[i], '\pL') THEN ({text})[i]
                       WHEN i > 1 AND regexp_matches(({text})[i - 1], '\pL') THEN lower(({text})[i])
                       ELSE upper(({text})[i]) END), '')"""


def is_numeric(text: str) -> str:
    """Check whether the trimmed string is a decimal number of any magnitude."""
    return f"regexp_full_match({strip(text)}, '{_NUMBER_PATTERN}')"


def number(text: str, data_type: str = "DOUBLE") -> str:
    """Parse the trimmed string as a finite decimal number, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({strip(text)}, '{_NUMBER_PATTERN}')
                     AND isfinite(try_cast({strip(text)} AS DOUBLE))
                    THEN try_cast({strip(text)} AS {data_type}) END"""


def parse_amount(text: str) -> str:
    """Parse like :func:`number`, ignoring commas."""
    return number(f"replace({text}, ',', '')")


def exact(text: str) -> str:
    """Parse like :func:`number`, casting to ``DECIMAL(38, 18)``."""
    return number(text, "DECIMAL(38, 18)")


def whole(text: str) -> str:
    """Parse the trimmed string as a 64-bit integer, or null if invalid or fractional."""
    return f"CASE WHEN {exact(text)} % 1 = 0 THEN try_cast({exact(text)} AS BIGINT) END"


def normalize_numeric_text(text: str, parsed: str) -> str:
    """Format the parsed number as a string, falling back to the original text."""
    return f"coalesce(CAST({parsed} + 0 AS VARCHAR), {text})"


def clip(score: str) -> str:
    """Clip a score to [0.01, 0.99], treating null as 0."""
    return f"greatest(0.01::DOUBLE, least(0.99::DOUBLE, coalesce({score}, 0)))"


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)
