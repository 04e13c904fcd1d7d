import itertools
import math
import re
from collections import Counter
from datetime import UTC

import pytest

from rowsmith.operators.constraints import count_violations
from rowsmith.operators.order_recipes import ORDER_RECIPES
from rowsmith.plans import cleaning, csv_exchange, generation
from rowsmith.plans.orders import (
    active_orders_in_country,
    customers_in_country,
    products_name_like,
)
from rowsmith.sources import generators
from rowsmith.sources.storage import get_current_version
from rowsmith.sources.tables import (
    DIRTY_ORDERS,
    ORDER_FILES,
    RAW_ORDER_SCHEMA,
    SALE_RECORDS,
    SHOP_CUSTOMERS,
    SHOP_ORDERS,
    SHOP_TABLES,
)
from tests.helpers import assert_same_rows, to_records, rows_of


def assert_distribution(values, expected):
    """Assert that each value's proportion is within five standard errors of the expected one.

    ``expected`` maps values to proportions; an integer means uniform over that many values.
    """
    counts = Counter(values)
    if isinstance(expected, int):
        assert len(counts) == expected
        expected = dict.fromkeys(counts, 1 / expected)
    assert counts.keys() == expected.keys()
    for value, proportion in expected.items():
        std_error = math.sqrt(proportion * (1 - proportion) / counts.total())
        assert abs(counts[value] / counts.total() - proportion) <= 5 * std_error, value


def uniform_distribution(values):
    return dict.fromkeys(values, 1 / len(values))


def assert_date_distribution(dates):
    assert_distribution(
        [d[:8] for d in dates],
        uniform_distribution([f"2024-{m:02}-" for m in range(1, 13)]),
    )
    assert_distribution(
        [d[8:] for d in dates], uniform_distribution([f"{d:02}" for d in range(1, 29)])
    )


def test_dirty_orders(spark, sample_dir):
    row_count = DIRTY_ORDERS.read(spark, sample_dir).count()
    generated_df = generation.gen_dirty_orders(spark, sample_dir)
    assert generated_df.schema == RAW_ORDER_SCHEMA
    occurrences = Counter(rows_of(generated_df))
    ids, names, countries, products, prices, quantities, dates = zip(
        *occurrences, strict=True
    )

    assert sorted(ids) == list(range(1001, 1001 + row_count))
    assert_distribution(occurrences.values(), {1: 0.9, 2: 0.1})
    assert_distribution([name and name[0] for name in names], {None: 0.15, " ": 0.85})
    assert_distribution(filter(None, names), 10)
    assert_distribution([country.lower() for country in countries], 10)
    casings = [(country.islower(), country.isupper()) for country in countries]
    assert_distribution(
        casings, {(False, False): 0.5, (True, False): 0.25, (False, True): 0.25}
    )
    assert_distribution(products, 8)
    assert_distribution(
        quantities, {None: 0.1, "invalid": 0.1} | dict.fromkeys("12345", 0.16)
    )
    assert_date_distribution(dates)
    amounts = {price: float(price.replace(",", "")) for price in prices}
    assert all(re.fullmatch(r"1,\d{3}\.\d\d|\d+\.\d\d?", price) for price in prices)
    assert 10 <= min(amounts.values()) < 15 and 1495 < max(amounts.values()) <= 1500
    assert_distribution(
        ["," in p for p in prices if amounts[p] >= 1000], {True: 0.6, False: 0.4}
    )


def test_generated_csv_can_be_cleaned(spark, tmp_path):
    generation.generate_dirty_orders(spark, 500, output_dir=str(tmp_path))
    orders_dir = f"{get_current_version(spark, str(tmp_path))}/orders"
    cleaned_df = cleaning.clean_order_folder(spark, orders_dir, "uppercase_countries")
    assert cleaned_df.dropna(subset=["customer_name", "price"]).count() == 500


def test_order_files_parse_back_to_dirty_orders(spark, sample_dir, tmp_path):
    files = to_records(
        generation.gen_order_files(spark, sample_dir, output_dir=str(tmp_path))
    )
    assert len(files) == ORDER_FILES.read(spark, sample_dir).count()
    assert_distribution(
        [file["recipe"] for file in files], uniform_distribution(ORDER_RECIPES)
    )
    assert {file["received_at"].astimezone(UTC).hour for file in files} == {12}

    parsed_df = csv_exchange.csv_scan_typed(
        spark, get_current_version(spark, str(tmp_path))
    )
    expected_df = generators.dirty_orders(
        spark, len(files) * 34, generation.DEFAULT_SEED
    )
    assert_same_rows(parsed_df.select(*RAW_ORDER_SCHEMA.names), rows_of(expected_df))


def test_sales(spark, sample_dir):
    generated_df = generation.gen_sales(spark, sample_dir)
    assert generated_df.schema == SALE_RECORDS.schema.toNullable()
    rows = rows_of(generated_df)
    ids, regions, sellers, categories, revenues, units, months, years = zip(
        *rows, strict=True
    )

    assert sorted(ids) == list(
        range(10001, 10001 + SALE_RECORDS.read(spark, sample_dir).count())
    )
    assert_distribution(
        categories,
        uniform_distribution(["Electronics", "Software", "Hardware", "Services"]),
    )
    assert_distribution(units, uniform_distribution(range(1, 101)))
    assert_distribution(
        months, uniform_distribution([str(month) for month in range(1, 13)])
    )
    assert_distribution(years, uniform_distribution([2023, 2024]))
    for revenue, units_sold in zip(revenues, units, strict=True):
        assert 50 * units_sold <= revenue == round(revenue, 2) <= 500 * units_sold
    cardinality = {regions: 4, sellers: 8, categories: 4, months: 12, years: 2}
    for first, second in itertools.combinations(cardinality, 2):
        assert_distribution(
            zip(first, second, strict=True), cardinality[first] * cardinality[second]
        )


def test_shop_tables(spark, sample_dir, tmp_path):
    orders = to_records(
        generation.gen_shop_tables(spark, sample_dir, output_dir=str(tmp_path))
    )
    version_dir = get_current_version(spark, str(tmp_path))
    stored = {
        table.name: table.read_as_stored(spark, version_dir) for table in SHOP_TABLES
    }
    for table in SHOP_TABLES:
        assert stored[table.name].schema == table.schema.toNullable()
        assert (
            count_violations(stored[table.name], table, stored)
            .filter("violations > 0")
            .isEmpty()
        )

    order_count = SHOP_ORDERS.read(spark, sample_dir).count()
    assert sorted(order["order_id"] for order in orders) == list(
        range(1001, 1001 + order_count)
    )
    assert all(
        25.5 <= order["unit_price"] == order["base_price"] <= 349.99 for order in orders
    )
    assert len({order["category"] for order in orders}) == 5
    assert_distribution(
        [order["product_id"] for order in orders], uniform_distribution(range(501, 509))
    )
    assert_distribution(
        [order["quantity"] for order in orders], uniform_distribution(range(1, 6))
    )
    status_distribution = {"completed": 0.6, "pending": 0.2, "cancelled": 0.2}
    assert_distribution([order["status"] for order in orders], status_distribution)
    assert_date_distribution([order["order_date"] for order in orders])

    ids, names, emails, countries = zip(*rows_of(stored["shop_customers"]), strict=True)
    assert sorted(ids) == list(
        range(101, 101 + SHOP_CUSTOMERS.read(spark, sample_dir).count())
    )
    assert list(emails) == [f"{name.split()[0].lower()}@example.com" for name in names]
    assert_distribution(
        [country is None for country in countries], {True: 0.15, False: 0.85}
    )
    assert_distribution(filter(None, countries), 8)
    assert_distribution(
        [(order["customer_id"] - 101) * 10 // len(ids) for order in orders], 10
    )


def test_default_queries_return_rows_on_generated_shop_tables(spark, tmp_path):
    generation.generate_shop_tables(spark, 100, 500, output_dir=str(tmp_path))
    version_dir = get_current_version(spark, str(tmp_path))
    for job in (active_orders_in_country, customers_in_country, products_name_like):
        assert not job(spark, version_dir).isEmpty()


@pytest.mark.parametrize(
    "generate",
    [
        generators.dirty_orders,
        generators.customers,
        generators.sales,
        lambda spark, row_count, seed: generators.orders(spark, row_count, 50, seed),
    ],
)
def test_rows_depend_on_seed_but_not_partition_count(spark, monkeypatch, generate):
    rows = rows_of(generate(spark, 200, 1))
    assert rows_of(generate(spark, 200, 2)) != rows
    monkeypatch.setattr(generators, "_ROWS_PER_TASK", 3)
    assert rows_of(generate(spark, 200, 1)) == rows


@pytest.mark.parametrize(
    "job",
    [
        generation.gen_dirty_orders,
        generation.gen_order_files,
        generation.gen_sales,
        generation.gen_shop_tables,
    ],
)
def test_empty_input_generates_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_rejects_invalid_row_counts(spark):
    with pytest.raises(ValueError, match="customer"):
        generators.orders(spark, 1, 0, 1)
    with pytest.raises(ValueError, match="negative"):
        generators.sales(spark, -1, 1)
