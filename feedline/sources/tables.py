"""Loading the feed tables from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

FEED_TABLES = (
    "contact_versions",
    "search_pages",
    "scan_requests",
    "transport_log",
    "run_ledger",
    "landing_files",
    "contact_lifecycle",
)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The DataFrame ``read()`` gives, or None when its path does not exist (yet).

    Resolving the schema forces the path check, which is otherwise deferred
    to the first action.
    """
    try:
        df = read()
        df.schema
        return df
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise  # unreadable data is not missing data
        return None
