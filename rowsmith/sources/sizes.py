"""Input size checks that use Spark's plan statistics without running a job."""

from pyspark.sql import DataFrame


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def get_max_partition_bytes(df: DataFrame) -> int:
    """How much of a file one task reads at most: ``spark.sql.files.maxPartitionBytes``."""
    return _get_sql_conf(df).filesMaxPartitionBytes()


def saturates_cluster(df: DataFrame) -> bool:
    """Return whether the DataFrame is large enough to give every core a full input partition."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return estimate_size_bytes(df) >= num_cores * get_max_partition_bytes(df)


def _get_sql_conf(df: DataFrame):
    """Return the session's JVM ``SQLConf``, where sizes such as ``10MB`` are already parsed."""
    return df.sparkSession._jsparkSession.sessionState().conf()
