"""Operators over raw contact records: projection and watermark filters.

Records stay raw JSON text (``record``); typed columns are derived on read,
so unknown members and nulls survive every step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.layout import CONTACT_PROPERTIES

PROPERTIES_STRUCT = T.StructType([T.StructField(p, T.StringType()) for p in CONTACT_PROPERTIES])


def properties_struct(record: Column, names=CONTACT_PROPERTIES) -> Column:
    """record.properties parsed into a struct of text fields (only the named ones are decoded)."""
    schema = T.StructType([
        T.StructField("properties", T.StructType([T.StructField(p, T.StringType()) for p in names]))
    ])
    return F.from_json(record, schema).getField("properties")


def project_properties(df: DataFrame, keep=("version_id", "id"), record_col: str = "record",
                       names=CONTACT_PROPERTIES) -> DataFrame:
    """The requested properties as text columns, exactly as stored; missing or JSON null is null."""
    props = properties_struct(F.col(record_col), names)
    return df.select(*keep, *[props.getField(p).alias(p) for p in names])


def incremental_filter(df: DataFrame, watermark_ms: int, col: str = "modified_ms") -> DataFrame:
    """Rows modified at or after the watermark (inclusive, milliseconds, no upper bound)."""
    return df.where(F.col(col) >= F.lit(watermark_ms))


def window_filter(df: DataFrame, since_ms, until_ms, col: str = "modified_ms") -> DataFrame:
    """Rows of one run's interval ``[since, until)``.

    A null ``since`` is a full load: everything before ``until`` and rows
    with no modified time.  ``since``/``until`` are ints, None or columns.
    """
    m = F.col(col)
    upper = F.lit(True) if until_ms is None else (m < _as_col(until_ms))
    if since_ms is None:
        return df.where(m.isNull() | upper)
    return df.where((m >= _as_col(since_ms)) & upper)


def backlog(versions: DataFrame, since_ms: int | None, until_ms: int, page_size: int) -> DataFrame:
    """One row summing up what a run over ``[since, until)`` would extract.

    ``pending_records`` counts the rows (repeats included),
    ``search_requests`` is the search calls needed at ``page_size`` records
    per call (at least one, full pages, no retries), and the oldest and
    newest pending modified times bound the interval actually covered.  A
    single global aggregate: each task combines its rows before the one
    small exchange.
    """
    pending = window_filter(versions, since_ms, until_ms).agg(
        F.count(F.lit(1)).alias("pending_records"),
        F.min("modified_ms").alias("oldest_pending_ms"),
        F.max("modified_ms").alias("newest_pending_ms"),
    )
    requests = F.greatest(F.lit(1), F.ceil(F.col("pending_records") / F.lit(page_size))).cast("long")
    return pending.select("pending_records", requests.alias("search_requests"), "oldest_pending_ms",
                          "newest_pending_ms")


def _as_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)
