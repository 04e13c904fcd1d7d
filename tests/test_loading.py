from collections import Counter

import pytest
from pyspark.sql.functions import col

from rowsmith.operators.constraints import ConstraintError
from rowsmith.plans import loading, orders
from rowsmith.sources.storage import get_current_version
from rowsmith.sources.tables import SALE_RECORDS, SHOP_ORDERS
from tests.helpers import rows_of, write_tables
from tests.odd_rows import make_edge_case_tables

SALE = (1, "North", "Ann", "Software", 10.5, 2, "1", 2024)


def test_every_source_row_is_loaded_or_rejected_with_reason(spark, odd_dir, tmp_path):
    source_rows = make_edge_case_tables()["order_replica"]
    for _ in range(2):
        loaded_df = loading.load_shop_database(spark, odd_dir, str(tmp_path))
    version_dir = get_current_version(spark, str(tmp_path))
    rejected_rows = rows_of(spark.read.parquet(f"{version_dir}/rejected_orders"))

    assert loaded_df.count() + len(rejected_rows) == len(source_rows)
    assert Counter(row[:-1] for row in rejected_rows) <= Counter(source_rows)
    reasons = {row[-1] for row in rejected_rows}
    assert {"null order_id", "invalid quantity", "invalid unit_price"} < reasons
    assert "repeated order_id" in reasons

    assert spark.table("shop_orders").schema == SHOP_ORDERS.schema.toNullable()
    assert spark.sql("SELECT * FROM shop_orders").count() == loaded_df.count()
    assert spark.table("shop_customers").count() == len(
        make_edge_case_tables()["shop_customers"]
    )
    product_names_df = orders.order_product_names(spark, version_dir)
    assert product_names_df.count() == loaded_df.filter("known_product").count()


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([SALE, SALE], "primary_key on sale_id"),
        ([(1, None, *SALE[2:])], "not_null on region"),
    ],
)
def test_failed_load_preserves_previous_version(spark, tmp_path, rows, complaint):
    output_dir = str(tmp_path / "out")
    valid_dir = write_tables(tmp_path / "good", {"sale_records": [SALE]})
    invalid_dir = write_tables(tmp_path / "bad", {"sale_records": rows})
    loading.load_sales_database(spark, valid_dir, output_dir)
    with pytest.raises(ConstraintError, match=complaint):
        loading.load_sales_database(spark, invalid_dir, output_dir)
    assert rows_of(
        SALE_RECORDS.read(spark, get_current_version(spark, output_dir))
    ) == [SALE]
    assert rows_of(spark.table("sale_records")) == [SALE]


def test_load_fails_on_schema_mismatch(spark, odd_dir, tmp_path):
    sales_df = SALE_RECORDS.read(spark, odd_dir)
    invalid_df = sales_df.withColumn("revenue", col("revenue").cast("string")).drop(
        "region"
    )
    invalid_df.write.parquet(SALE_RECORDS.path(tmp_path))
    with pytest.raises(
        ConstraintError, match="region is missing.*revenue is string, not double"
    ):
        loading.load_sales_database(spark, str(tmp_path))


def test_catalog_table_reflects_latest_load(spark, tmp_path):
    spark.sql("CREATE DATABASE loads")
    for row_count in (1, 2):
        sales = [(n, *SALE[1:]) for n in range(row_count)]
        data_dir = write_tables(tmp_path / str(row_count), {"sale_records": sales})
        loading.load_sales_database(
            spark, data_dir, str(tmp_path / "out"), database="loads"
        )
        assert sorted(rows_of(spark.table("loads.sale_records"))) == sales
        assert spark.newSession().table("loads.sale_records").count() == row_count
