"""Running totals over a global order, without putting the whole order in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couponlab.session import materialise


def running_total(rows: DataFrame, group: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over a row's ``group`` up to and including the row.

    ``group`` must not be null.  Rows are dealt out by range of (group, order),
    so a group with a third of all rows spans many tasks.  Each part is summed
    once; a row's total is the sum of the parts before its own plus a running
    sum inside its part.  Rows that tie on ``order`` get their totals in any
    order.  The table of part sums has one row per part and group.
    """
    dealt = materialise(rows.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy(group, "_part").agg(F.sum(value).alias("_sum"))
              .select(group, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    inside = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (dealt.join(before, [group, "_part"])
            .withColumn(name, F.col("_before") + F.sum(value).over(inside)).drop("_part", "_before"))
