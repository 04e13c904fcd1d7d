"""DuckDB SQL reference queries for the sales jobs."""

from rowsmith.plans.common_sql import union_all

TOP_REVENUE_BY_REGION = """
SELECT region, fsum(revenue) AS total_revenue, sum(units_sold)::BIGINT AS total_units
FROM sale_records
WHERE product_category = 'Electronics' AND sale_year = 2024
GROUP BY ALL
ORDER BY total_revenue DESC, region
"""

MONTHLY_SOFTWARE_TOTALS = """
SELECT sale_month, sale_year, count(*) AS num_transactions, fsum(revenue) AS monthly_revenue
FROM sale_records
WHERE product_category = 'Software'
GROUP BY ALL
ORDER BY sale_year, monthly_revenue DESC, sale_month
"""

TOP_SALESPERSONS = """
SELECT salesperson, fsum(revenue) AS total_revenue,
       count(DISTINCT product_category) AS categories_sold
FROM sale_records
GROUP BY ALL
ORDER BY round(total_revenue, 2) DESC, salesperson
LIMIT 3
"""

REVENUE_PER_UNIT_BY_REGION = """
SELECT region, fsum(revenue) / nullif(sum(units_sold), 0) AS avg_revenue_per_unit
FROM sale_records
GROUP BY ALL
ORDER BY avg_revenue_per_unit DESC NULLS LAST, region
"""

TOP_SALESPERSON_PER_REGION = """
FROM (SELECT region, salesperson, fsum(revenue) AS rev FROM sale_records GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY region ORDER BY round(rev, 2) DESC, salesperson) = 1
"""

CUMULATIVE_RUNNING_TOTAL = """
WITH months AS (
    SELECT sale_month, fsum(revenue) AS monthly_rev
    FROM sale_records
    WHERE sale_year = 2024
    GROUP BY ALL
)
SELECT *, sum(monthly_rev) OVER (ORDER BY sale_month) AS cumulative_revenue FROM months
"""

BOTTOM_3_MONTHS = """
SELECT sale_year, sale_month, fsum(revenue) AS total_revenue
FROM sale_records
GROUP BY ALL
ORDER BY round(total_revenue, 2), sale_year, sale_month
LIMIT 3
"""

ABOVE_AVERAGE_CATEGORIES = """
WITH totals AS (
    SELECT product_category, sum(revenue::DECIMAL(30, 6)) AS amount FROM sale_records GROUP BY ALL
)
SELECT product_category, amount::DOUBLE AS cat_rev
FROM totals
QUALIFY amount * count(*) OVER () > sum(amount) OVER ()
ORDER BY cat_rev DESC, product_category
"""

YOY_GROWTH = """
SELECT region,
       coalesce(fsum(revenue) FILTER (sale_year = 2023), 0) AS rev_2023,
       coalesce(fsum(revenue) FILTER (sale_year = 2024), 0) AS rev_2024
FROM sale_records
GROUP BY ALL
ORDER BY region
"""

SALESPERSON_CATEGORY_MATRIX = """
SELECT salesperson,
       coalesce(fsum(revenue) FILTER (product_category = 'Hardware'), 0) AS hardware_rev,
       coalesce(fsum(revenue) FILTER (product_category = 'Software'), 0) AS software_rev
FROM sale_records
GROUP BY ALL
ORDER BY hardware_rev DESC, salesperson
"""

HIGH_TICKET_SALES = """
SELECT sale_id, salesperson, region, revenue
FROM sale_records
WHERE revenue > 5000
ORDER BY revenue DESC, sale_id
"""

YEAR_OVER_YEAR_OVERALL = """
SELECT sale_year, sum(units_sold)::BIGINT AS total_volume, fsum(revenue) AS gross_revenue
FROM sale_records
GROUP BY ALL
ORDER BY sale_year
"""

CALENDAR_RUNNING_TOTALS = """
WITH months AS (
    SELECT salesperson, sale_year, try_cast(sale_month AS BIGINT) AS month,
           sum(revenue::DECIMAL(18, 2)) AS cents
    FROM sale_records
    WHERE regexp_full_match(sale_month, '[0-9]{1,2}') AND month BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT m.salesperson, m.sale_year, m.month, m.cents::DOUBLE AS monthly_rev,
       sum(m.cents) OVER (PARTITION BY m.salesperson, m.sale_year ORDER BY m.month)::DOUBLE
           AS year_to_date,
       p.cents::DOUBLE AS previous_rev,
       CASE WHEN p.cents > 0 THEN (m.cents - p.cents)::DOUBLE / p.cents::DOUBLE END AS growth
FROM months m
LEFT JOIN months p
    ON p.salesperson = m.salesperson AND p.month = m.month AND p.sale_year = m.sale_year - 1
"""


def _manifest_row_sql(
    report_name: str, query: str, columns: str, double_columns: str
) -> str:
    totals = " + ".join(
        f"coalesce(fsum({name}), 0)" for name in double_columns.split(",")
    )
    return f"""
    SELECT '{report_name}' AS report, '{columns}' AS column_names, count(*) AS row_count,
           {totals} AS control_total
    FROM ({query})
    """


# Maps each published report to its (query, columns, double-typed columns).
_REPORTS = {
    "top_revenue_by_region": (
        TOP_REVENUE_BY_REGION,
        "region,total_revenue,total_units",
        "total_revenue",
    ),
    "monthly_software_totals": (
        MONTHLY_SOFTWARE_TOTALS,
        "sale_month,sale_year,num_transactions,monthly_revenue",
        "monthly_revenue",
    ),
    "top_salespersons": (
        TOP_SALESPERSONS,
        "salesperson,total_revenue,categories_sold",
        "total_revenue",
    ),
    "revenue_per_unit_by_region": (
        REVENUE_PER_UNIT_BY_REGION,
        "region,avg_revenue_per_unit",
        "avg_revenue_per_unit",
    ),
    "top_salesperson_per_region": (
        TOP_SALESPERSON_PER_REGION,
        "region,salesperson,rev",
        "rev",
    ),
    "cumulative_running_total": (
        CUMULATIVE_RUNNING_TOTAL,
        "sale_month,monthly_rev,cumulative_revenue",
        "monthly_rev,cumulative_revenue",
    ),
    "bottom_3_months": (
        BOTTOM_3_MONTHS,
        "sale_year,sale_month,total_revenue",
        "total_revenue",
    ),
    "above_average_categories": (
        ABOVE_AVERAGE_CATEGORIES,
        "product_category,cat_rev",
        "cat_rev",
    ),
    "yoy_growth": (YOY_GROWTH, "region,rev_2023,rev_2024", "rev_2023,rev_2024"),
    "salesperson_category_matrix": (
        SALESPERSON_CATEGORY_MATRIX,
        "salesperson,hardware_rev,software_rev",
        "hardware_rev,software_rev",
    ),
    "high_ticket_sales": (
        HIGH_TICKET_SALES,
        "sale_id,salesperson,region,revenue",
        "revenue",
    ),
    "year_over_year_overall": (
        YEAR_OVER_YEAR_OVERALL,
        "sale_year,total_volume,gross_revenue",
        "gross_revenue",
    ),
}

PUBLISH_SALES_REPORTS = union_all(
    _manifest_row_sql(name, *spec) for name, spec in _REPORTS.items()
)
