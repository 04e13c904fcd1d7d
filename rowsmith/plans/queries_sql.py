"""DuckDB reference for the default ad hoc query, which runs in DuckDB unmodified."""

from rowsmith.plans.queries import UNITS_BY_SEGMENT

SQL_QUERY = UNITS_BY_SEGMENT
