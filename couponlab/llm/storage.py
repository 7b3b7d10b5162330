"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponlab.session import work_dir

SMALL_ROWS = 1_000_000


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written as Parquet to the shared folder and read back.

    Like a checkpoint it cuts the lineage, but it is compressed, and its known
    size lets Spark choose the right join.
    """
    path = f"{work_dir(frame.sparkSession, purpose)}/table"
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def small_side(frame: DataFrame) -> DataFrame:
    """``frame``, a stored table of short rows, marked for broadcast if it has at most ``SMALL_ROWS`` rows."""
    return F.broadcast(frame) if frame.count() <= SMALL_ROWS else frame
