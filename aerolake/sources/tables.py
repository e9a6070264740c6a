"""Table access by folder and name, and size-checked broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables (sites, the installation catalogue) are broadcast only
# when a row count shows they fit; beyond this the join shuffles instead.
BROADCAST_MAX_ROWS = 2_000_000


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(folder, name))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast join for ``df`` only when it has at most ``max_rows`` rows.

    The count is one cheap job over a dimension table; a larger table is
    returned unhinted so the planner shuffles (with adaptive skew handling).
    """
    return F.broadcast(df) if df.count() <= max_rows else df
