"""Typed tables laid out by user, so that joins on the user move no rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlab import schemas
from couponlab.sources import sinks, tables


def stage_by_user(spark: SparkSession, tables_dir: str, path: str, prefix: str, buckets: int | None = None,
                  overwrite: bool = False) -> dict[str, str]:
    """Write the three typed tables in ``buckets`` files each, dealt out by user_id.

    Returns the name of each table in the catalogue, which starts with
    ``prefix``.  ``buckets`` should give files of a few hundred MB; the default is
    the session's number of shuffle partitions.  An existing ``path`` is refused
    unless ``overwrite`` asks for a new version beside it.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = sinks.new_output(spark, path, overwrite)
    names = {}
    for name, load in ((schemas.OFFLINE_TABLE, tables.load_typed_offline), (schemas.ONLINE_TABLE, tables.load_typed_online),
                       (schemas.SCORING_TABLE, tables.load_typed_scoring)):
        names[name] = f"{prefix}_{out.rsplit('=', 1)[1]}_{name}"
        (load(spark, tables_dir).repartition(buckets, "user_id").write.bucketBy(buckets, "user_id").sortBy("user_id")
         .option("path", f"{out}/{name}").saveAsTable(names[name]))
    sinks.mark_complete(spark, out)
    return names


def rows_per_user(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """Rows of every user in each of the staged tables, 0 if there are none.

    All three tables are dealt out alike, so no rows move between tasks.  Users
    are joined table by table, since Spark loses sight of the layout after a
    full outer join: first those of the first table, then those only in the
    second, then the rest.
    """
    counts = {schemas.OFFLINE_TABLE: "n_offline", schemas.ONLINE_TABLE: "n_online", schemas.SCORING_TABLE: "n_scoring"}
    users = {count: spark.table(names[name]).groupBy("user_id").agg(F.count(F.lit(1)).alias(count)) for name, count in counts.items()}
    parts = []
    for place, own in enumerate(users):
        part = users[own]
        for at, other in enumerate(users):
            if at != place:
                part = part.join(users[other], "user_id", "left_anti" if at < place else "left")
        parts.append(part.select("user_id", *[F.coalesce(c, F.lit(0)).alias(c) if c in part.columns else F.lit(0).cast("long").alias(c)
                                              for c in users]))
    return reduce(DataFrame.unionByName, parts)
