"""Deterministic synthetic datasets of any size, for testing cleaning jobs and queries.

Every value is a function of the seed and the row ID, so generation needs no shuffle and produces
the same rows on any cluster. Names are fictional, except for the few that the standard reports
filter on.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    format_number,
    get,
    lit,
    make_date,
    rint,
    sequence,
    struct,
    transform,
)

from rowsmith.functions.csv import format_line
from rowsmith.functions.hashing import DeterministicRandom
from rowsmith.sources.tables import ORDER_COLUMNS

FIRST_NAMES = (
    "Anwick",
    "Berrin",
    "Calyse",
    "Dovra",
    "Emmick",
    "Fenlo",
    "Gessa",
    "Hollim",
    "Isbeth",
    "Jorrel",
)
LAST_NAMES = (
    "Aldermoor",
    "Brackwell",
    "Cindervale",
    "Drossett",
    "Elmhollow",
    "Farrowgate",
    "Glimmock",
    "Hathersedge",
    "Inkmarsh",
    "Jessamond",
)
COUNTRIES = (
    "Australia",
    "Belmarch",
    "Canada",
    "Drusk Isles",
    "East Ellery",
    "Fornhaven",
    "Galt-Merrow",
    "Hestland",
    "Ivrenne",
    "Jandor",
)
REGIONS = ("Coastlands", "Highlands", "Lowlands", "Riverlands")

# The product catalog: name, category and price.
PRODUCTS = (
    ("Cable Tidy", "Desk", 25.50),
    ("Pocket Lamp", "Lighting", 34.25),
    ("Wrist Rest", "Desk", 41.00),
    ("Travel Dock", "Connectivity", 68.75),
    ("Shelf Speaker", "Sound", 94.50),
    ("Mesh Beacon", "Connectivity", 142.00),
    ("Arc Floorlight", "Lighting", 215.95),
    ("Studio Monitor", "Screens", 349.99),
)
SALE_CATEGORIES = ("Electronics", "Software", "Hardware", "Services")

# Starting ID for each table.
FIRST_CUSTOMER_ID = 101
FIRST_PRODUCT_ID = 501
FIRST_ORDER_ID = 1001
FIRST_SALE_ID = 10001

# Number of distinct orders in each generated document.
ORDERS_PER_FILE = 34

_ROWS_PER_TASK = 2_000_000
_PEOPLE = tuple(
    f"{first} {last}" for first, last in zip(FIRST_NAMES, LAST_NAMES, strict=True)
)


def dirty_orders(spark: SparkSession, size: int, seed: int) -> DataFrame:
    """Generate ``size`` raw orders with common data quality issues; about 10% are duplicated."""
    rng = DeterministicRandom(seed, "order_id")
    orders_df = _generate_ids(spark, "order_id", FIRST_ORDER_ID, size).withColumns(
        _generate_dirty_values(rng)
    )
    return orders_df.withColumn("copy", explode(sequence(lit(1), _copies(rng)))).drop(
        "copy"
    )


def order_files(
    spark: SparkSession, size: int, seed: int, recipes: Sequence[str]
) -> DataFrame:
    """Generate ``size`` CSV documents of :func:`dirty_orders`, each with a cleaning recipe."""

    def build_order_lines(order_id: Column) -> Column:
        order_rng = DeterministicRandom(seed, order_id)
        return array_repeat(
            format_line(order_id, *_generate_dirty_values(order_rng).values()),
            _copies(order_rng),
        )

    rng = DeterministicRandom(seed, "file_id")
    first_id = FIRST_ORDER_ID + (col("file_id") - 1) * ORDERS_PER_FILE
    lines = flatten(
        transform(sequence(first_id, first_id + ORDERS_PER_FILE - 1), build_order_lines)
    )
    return _generate_ids(
        spark, "file_id", 1, size, rows_each=ORDERS_PER_FILE
    ).withColumns(
        {
            "recipe": rng.choice("recipe", recipes),
            "received_at": concat(_generate_order_date(rng), lit("T12:00:00Z")).cast(
                "timestamp"
            ),
            "content": concat_ws("\n", lit(",".join(ORDER_COLUMNS)), lines),
        }
    )


def customers(spark: SparkSession, size: int, seed: int) -> DataFrame:
    """Generate ``size`` customers, some with a null country."""
    rng = DeterministicRandom(seed, "customer_id")
    emails = [f"{name.lower()}@example.com" for name in FIRST_NAMES]
    return _generate_ids(spark, "customer_id", FIRST_CUSTOMER_ID, size).withColumns(
        {
            "customer_name": concat_ws(
                " ",
                rng.choice("first name", FIRST_NAMES),
                rng.choice("last name", LAST_NAMES),
            ),
            "email": rng.choice("first name", emails),
            "country": rng.weighted(
                "home known", (0.85, rng.choice("home", COUNTRIES[:8])), (0.15, None)
            ),
        }
    )


def products(spark: SparkSession) -> DataFrame:
    """Return the static product catalog."""
    ids_df = _generate_ids(
        spark, "product_id", FIRST_PRODUCT_ID, len(PRODUCTS)
    ).coalesce(1)
    products_df = ids_df.withColumn("product", _lookup_product(col("product_id")))
    return products_df.select("product_id", "product.*")


def orders(spark: SparkSession, size: int, customer_count: int, seed: int) -> DataFrame:
    """Generate ``size`` orders at catalog prices for the first ``customer_count`` customers."""
    if size > 0 and customer_count < 1:
        raise ValueError("Orders need at least one customer")
    rng = DeterministicRandom(seed, "order_id")
    last_customer_id = FIRST_CUSTOMER_ID + customer_count - 1
    product_id = rng.integer(
        "product", FIRST_PRODUCT_ID, FIRST_PRODUCT_ID + len(PRODUCTS) - 1
    )
    return _generate_ids(spark, "order_id", FIRST_ORDER_ID, size).withColumns(
        {
            "customer_id": rng.integer("customer", FIRST_CUSTOMER_ID, last_customer_id),
            "product_id": product_id,
            "quantity": rng.integer("quantity", 1, 5),
            "unit_price": _lookup_product(product_id)["base_price"],
            "order_date": _generate_order_date(rng),
            "status": rng.weighted(
                "status", (0.6, "completed"), (0.2, "pending"), (0.2, "cancelled")
            ),
        }
    )


def sales(spark: SparkSession, size: int, seed: int) -> DataFrame:
    """Generate ``size`` sales records spanning two years."""
    rng = DeterministicRandom(seed, "sale_id")
    units = rng.integer("units", 1, 100)
    unit_price = 50 + 450 * rng.fraction("unit price")
    return _generate_ids(spark, "sale_id", FIRST_SALE_ID, size).withColumns(
        {
            "region": rng.choice("region", REGIONS),
            "salesperson": rng.choice("salesperson", _PEOPLE[:8]),
            "product_category": rng.choice("category", SALE_CATEGORIES),
            "revenue": rint(units * unit_price * 100) / 100,
            "units_sold": units,
            "sale_month": rng.integer("month", 1, 12).cast("string"),
            "sale_year": rng.integer("year", 2023, 2024),
        }
    )


def _generate_ids(
    spark: SparkSession, name: str, first: int, size: int, rows_each: int = 1
) -> DataFrame:
    """Generate sequential IDs, partitioned for cheap task retries at ``rows_each`` rows per ID."""
    if size < 0:
        raise ValueError(f"The size must not be negative, got {size}")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, size * rows_each // _ROWS_PER_TASK
    )
    return spark.range(first, first + size, numPartitions=num_partitions).toDF(name)


def _generate_dirty_values(rng: DeterministicRandom) -> dict[str, Column]:
    """Build expressions for every column of a dirty order except ``order_id``."""
    amount = rng.integer("price", 10_00, 1500_00) / 100
    return {
        "customer_name": rng.weighted(
            "nameless",
            (0.85, rng.choice("name", [f" {name}" for name in _PEOPLE])),
            (0.15, None),
        ),
        "country": rng.weighted(
            "casing",
            (0.5, rng.choice("country", COUNTRIES)),
            (0.25, rng.choice("country", [name.lower() for name in COUNTRIES])),
            (0.25, rng.choice("country", [name.upper() for name in COUNTRIES])),
        ),
        "product": rng.choice("product", [name for name, _, _ in PRODUCTS]),
        "price": rng.weighted(
            "price format",
            (0.6, format_number(amount, 2)),
            (0.4, amount.cast("string")),
        ),
        "quantity": rng.weighted(
            "quantity fault",
            (0.8, rng.integer("quantity", 1, 5).cast("string")),
            (0.1, "invalid"),
            (0.1, None),
        ),
        "order_date": _generate_order_date(rng),
    }


def _copies(rng: DeterministicRandom) -> Column:
    return rng.weighted("copies", (0.9, lit(1)), (0.1, lit(2)))


def _lookup_product(product_id: Column) -> Column:
    catalog = array(*[struct(*map(lit, product)) for product in PRODUCTS])
    entry = get(catalog, (product_id - FIRST_PRODUCT_ID).cast("int"))
    return entry.cast(
        "struct<product_name: string, category: string, base_price: double>"
    )


def _generate_order_date(rng: DeterministicRandom) -> Column:
    month = rng.integer("month", 1, 12)
    day = rng.integer("day", 1, 28)
    return make_date(lit(2024), month.cast("int"), day.cast("int")).cast("string")
