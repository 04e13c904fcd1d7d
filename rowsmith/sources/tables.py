"""Table definitions. Each is stored as a ``<name>.parquet`` file or directory in ``data_dir``."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowsmith.sources.storage import is_file


@dataclass(frozen=True)
class Table:
    """A table's name, schema and constraints."""

    name: str
    schema: StructType
    primary_key: str | None = None
    foreign_keys: Mapping[str, "Table"] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required_columns(self) -> list[str]:
        return [column.name for column in self.schema if not column.nullable]

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_as_stored(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with the schema inferred from its files, for schema validation jobs."""
        return spark.read.parquet(self.path(data_dir))

    def read_stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the table's files with its declared schema, oldest first."""
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if not is_file(spark, self.path(data_dir)):
            return reader.parquet(self.path(data_dir))
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        escaped_dir = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", str(data_dir))
        return reader.parquet(f"{escaped_dir}/{{{self.name}.parquet}}")

    def write(self, df: DataFrame, data_dir: str) -> DataFrame:
        """Write the declared columns of ``df`` to ``data_dir`` and read the table back."""
        df.select(*self.columns).write.parquet(self.path(data_dir))
        return self.read(df.sparkSession, data_dir)

    def register(
        self, spark: SparkSession, data_dir: str, database: str | None = None
    ) -> None:
        """Register the table as a temporary view, or as a catalog table if ``database`` is set."""
        if database is None:
            self.read(spark, data_dir).createOrReplaceTempView(self.name)
            return
        name = f"{database}.{self.name}"
        path = self.path(data_dir)
        if spark.catalog.tableExists(name):
            spark.sql("ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [name, path])
        else:
            spark.catalog.createTable(name, path, "parquet", self.schema.toNullable())


def _schema(*columns: str) -> StructType:
    """Build a schema from ``name type [not null]`` definitions without a SparkSession."""
    schema = StructType()
    for column in columns:
        name, data_type = column.split()[:2]
        schema.add(name, data_type, nullable=not column.endswith("not null"))
    return schema


SHOP_CUSTOMERS = Table(
    "shop_customers",
    _schema(
        "customer_id long not null",
        "customer_name string not null",
        "email string",
        "country string",
    ),
    primary_key="customer_id",
)

SHOP_PRODUCTS = Table(
    "shop_products",
    _schema(
        "product_id long not null",
        "product_name string not null",
        "category string",
        "base_price double",
    ),
    primary_key="product_id",
)

SHOP_ORDERS = Table(
    "shop_orders",
    _schema(
        "order_id long not null",
        "customer_id long not null",
        "product_id long not null",
        "quantity long not null",
        "unit_price double not null",
        "order_date string not null",
        "status string not null",
    ),
    primary_key="order_id",
    foreign_keys={"customer_id": SHOP_CUSTOMERS, "product_id": SHOP_PRODUCTS},
)

# A downstream replica of the orders, without constraints and with quantity and price as strings.
ORDER_REPLICA = Table(
    "order_replica",
    _schema(
        "order_id long",
        "customer_id long",
        "product_id long",
        "quantity string",
        "unit_price string",
        "order_date string",
        "status string",
        "synced_at timestamp not null",
    ),
)

SALE_RECORDS = Table(
    "sale_records",
    _schema(
        "sale_id long not null",
        "region string not null",
        "salesperson string not null",
        "product_category string not null",
        "revenue double not null",
        "units_sold long not null",
        "sale_month string not null",
        "sale_year long not null",
    ),
    primary_key="sale_id",
)

# Schema of an exported order before cleaning.
RAW_ORDER_SCHEMA = _schema(
    "order_id long",
    "customer_name string",
    "country string",
    "product string",
    "price string",
    "quantity string",
    "order_date string",
)
ORDER_COLUMNS = tuple(RAW_ORDER_SCHEMA.fieldNames())

# Raw exported orders, as received from the feeds.
DIRTY_ORDERS = Table(
    "dirty_orders",
    StructType(
        [
            *RAW_ORDER_SCHEMA,
            *_schema("feed string not null", "received_at timestamp not null"),
        ]
    ),
)

# Uploaded CSV files of exported orders, each with the name of its cleaning recipe.
ORDER_FILES = Table(
    "order_files",
    _schema(
        "file_id long not null",
        "recipe string not null",
        "received_at timestamp not null",
        "content string not null",
    ),
    primary_key="file_id",
)

# Exercises assigned to agents, with the reference SQL used to grade their answers.
EXERCISES = Table(
    "exercises",
    _schema(
        "exercise_id long not null",
        "task_id string not null",
        "variant string not null",
        "action_type string not null",
        "max_attempts long not null",
        "trusted_sql string",
        "faulty_sql string",
    ),
    primary_key="exercise_id",
)

# Agents' attempts at cleaning an uploaded file, not yet scored.
CSV_SUBMISSIONS = Table(
    "csv_submissions",
    _schema(
        "submission_id long not null",
        "run_id long not null",
        "file_id long not null",
        "submitted_at timestamp not null",
        "answer string not null",
    ),
    primary_key="submission_id",
    foreign_keys={"file_id": ORDER_FILES},
)

# SQL queries sent by agents for scoring (channel "submit") or for execution only ("sandbox").
SQL_SUBMISSIONS = Table(
    "sql_submissions",
    _schema(
        "submission_id long not null",
        "run_id long not null",
        "exercise_id long not null",
        "channel string not null",
        "submitted_at timestamp not null",
        "answer string not null",
    ),
    primary_key="submission_id",
    foreign_keys={"exercise_id": EXERCISES},
)

# Live sessions, each with one agent working on one exercise.
EPISODES = Table(
    "episodes",
    _schema(
        "episode_id long not null",
        "exercise_id long not null",
        "agent string",
        "started_at timestamp not null",
    ),
    primary_key="episode_id",
    foreign_keys={"exercise_id": EXERCISES},
)

# Episode request log. Delivery is at-least-once, so rows with the same event_id are duplicates.
ATTEMPTS = Table(
    "attempts",
    _schema(
        "event_id long not null",
        "episode_id long not null",
        "ts timestamp not null",
        "logged_at timestamp not null",
        "action_type string",
        "raw_score double",
        "reply string",
    ),
    foreign_keys={"episode_id": EPISODES},
)

SHOP_TABLES = (SHOP_CUSTOMERS, SHOP_PRODUCTS, SHOP_ORDERS)
BUSINESS_TABLES = (*SHOP_TABLES, SALE_RECORDS)
FEED_TABLES = (ORDER_REPLICA, DIRTY_ORDERS, ORDER_FILES)
AGENT_TABLES = (EXERCISES, CSV_SUBMISSIONS, SQL_SUBMISSIONS, EPISODES, ATTEMPTS)
TABLES = {
    table.name: table for table in (*BUSINESS_TABLES, *FEED_TABLES, *AGENT_TABLES)
}


def get_table(name: str) -> Table:
    """Look up a table definition by name."""
    if name not in TABLES:
        raise ValueError(f"Unknown table {name!r}; choose from {list(TABLES)}")
    return TABLES[name]
