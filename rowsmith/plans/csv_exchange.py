"""Read, export and preview CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count_if,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from rowsmith.functions.csv import format_line
from rowsmith.operators.order_recipes import parse_order_files
from rowsmith.operators.skew import top_n_per_key
from rowsmith.sources.csv_documents import infer_columns
from rowsmith.sources.csv_files import write_csv
from rowsmith.sources.storage import materialize, publish
from rowsmith.sources.tables import (
    CSV_SUBMISSIONS,
    DIRTY_ORDERS,
    ORDER_COLUMNS,
    ORDER_FILES,
    get_table,
)


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded order files line by line, capturing malformed lines in ``bad_line``.

    Price and quantity remain strings so that the cleaning recipe can decide how to parse them.
    """
    return parse_order_files(ORDER_FILES.read(spark, data_dir)).drop("recipe")


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each submitted CSV; position 0 marks an unparseable submission.

    Each column is reported as ``bigint``, ``double`` or ``string``, with row and null counts. An
    answer is unparseable if it is blank, has a stray quote, or has a line with more fields than
    its header.
    """
    return infer_columns(
        CSV_SUBMISSIONS.read(spark, data_dir), "answer", "submission_id"
    )


def csv_sink(
    spark: SparkSession,
    data_dir: str,
    table: str = "shop_orders",
    output_dir: str | None = None,
) -> DataFrame:
    """Export a declared table as CSV with a header and read it back.

    The output subdirectory is named after the table.
    """
    df = get_table(table).read(spark, data_dir)
    with publish(spark, output_dir) as publish_dir:
        return write_csv(df, f"{publish_dir}/{table}")


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw orders as CSV to ``orders`` and read them back unchanged.

    Padding, quotes, line breaks and the distinction between null and empty strings are preserved,
    so the export can be used in place of the raw feed.
    """
    orders = DIRTY_ORDERS.read(spark, data_dir).select(*ORDER_COLUMNS)
    with publish(spark, output_dir) as publish_dir:
        return write_csv(orders, f"{publish_dir}/orders")


def table_head(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the first ``count`` orders of each feed as CSV lines, with the header as line 0."""
    orders = DIRTY_ORDERS.read(spark, data_dir)
    first_orders = top_n_per_key(
        orders, ["feed"], ["received_at", *ORDER_COLUMNS], count, "line_no"
    )
    header = struct(lit(0).alias("line_no"), lit(",".join(ORDER_COLUMNS)).alias("line"))
    line = struct("line_no", format_line(*map(col, ORDER_COLUMNS)).alias("line"))
    lines = when(col("line_no") == 1, array(header, line)).otherwise(array(line))
    return first_orders.select("feed", inline(lines))


def order_file_previews(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Build the agent-facing preview of each uploaded file: recipe, line counts and first orders.

    ``preview`` is a CSV document of the first well-formed orders, uncleaned. ``order_lines`` and
    ``bad_lines`` count the well-formed and the malformed lines of the whole file.
    """
    files = ORDER_FILES.read(spark, data_dir)
    lines = materialize(parse_order_files(files), "lines")
    is_valid = isnull("bad_line")
    line_counts = lines.groupBy("file_id").agg(
        count_if(is_valid).alias("order_lines"), F.count("bad_line").alias("bad_lines")
    )
    ranked_line = struct("place", format_line(*map(col, ORDER_COLUMNS)).alias("line"))
    preview_lines = (
        top_n_per_key(lines.filter(is_valid), ["file_id"], ["line_no"], count)
        .groupBy("file_id")
        .agg(sort_array(collect_list(ranked_line))["line"].alias("lines"))
    )
    preview = concat_ws("\n", lit(",".join(ORDER_COLUMNS)), "lines")
    return (
        files.join(line_counts, "file_id", "left")
        .join(preview_lines, "file_id", "left")
        .select(
            "file_id", "recipe", "order_lines", "bad_lines", preview.alias("preview")
        )
        .fillna(0)
    )
