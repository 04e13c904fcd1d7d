"""Maintenance jobs for published output directories."""

from pyspark.sql import DataFrame, SparkSession

from rowsmith.sources.records import from_records
from rowsmith.sources.storage import list_live_versions, list_obsolete_folders


def list_versions(spark: SparkSession, output_dir: str) -> DataFrame:
    """List an output's directories as either ``current`` or ``obsolete`` (safe to delete)."""
    current_paths = [version.path for version in list_live_versions(spark, output_dir)]
    paths = {
        "current": current_paths,
        "obsolete": list_obsolete_folders(spark, output_dir),
    }
    records = [
        {"state": state, "path": path} for state in paths for path in paths[state]
    ]
    return from_records(spark, records, "state string, path string")
