"""A landing tree of whole objects, partitioned by prefix and folder date.

Landed objects ``(file_path, content, ...)`` are kept under
``<root>/prefix=<p>/year=YYYY/month=MM/day=DD/`` with their path and content,
so readers of a date range only list and open the folders of that range
(partition pruning), and compaction can rewrite one date folder at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.operators.landed import FOLDER_PATTERN

TREE_PARTITIONS = ["prefix", "year", "month", "day"]
OBJECT_COLUMNS = ["file_path", "size_bytes", "last_modified", "object_metadata", "content"]
TREE_SCHEMA = (
    "file_path STRING, size_bytes BIGINT, last_modified TIMESTAMP, object_metadata MAP<STRING,STRING>, "
    "content STRING, prefix STRING, year STRING, month STRING, day STRING"
)


def stage(files: DataFrame, root: str, more: Sequence[str] = ()) -> None:
    """Write objects into the tree, with the columns ``more``; a rerun replaces only the date folders it writes.

    Rows are gathered by date folder first, a large folder's over several
    tasks, so that a folder gets few files.  Objects without a date folder go
    to the default one, which date-range readers never open.
    """
    prefix = F.regexp_extract("file_path", r"^(.*?)/year=", 1)
    out = files.select(
        *OBJECT_COLUMNS, *more,
        prefix.alias("prefix"),
        *[F.regexp_extract("file_path", FOLDER_PATTERN, i).alias(n) for i, n in ((1, "year"), (2, "month"), (3, "day"))],
    ).hint("rebalance", *TREE_PARTITIONS)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*TREE_PARTITIONS).parquet(root))


def read_date_range(spark: SparkSession, root: str, first_day: str, last_day: str) -> DataFrame:
    """Objects whose folder date lies in ``[first_day, last_day]`` ('YYYY-MM-DD'), any prefix.

    The bounds become filters on the partition columns, so only the selected
    date folders are listed and read.
    """
    tree = spark.read.schema(TREE_SCHEMA).option("basePath", root).parquet(root)
    date = F.concat_ws("-", "year", "month", "day")
    return tree.where((date >= F.lit(first_day)) & (date <= F.lit(last_day))).withColumn("folder_date", date)
