"""Writers for staged tables, keyed scores and metrics.

Outputs are Parquet tables, and nothing here deletes data.  A job's outputs
form an immutable version ``<target>/v=<n>`` that is marked complete at the
end; readers take the latest complete version.  Without ``overwrite`` a job
refuses a target that already holds output; with it, the new version becomes
current and older ones stay on disk.  Metrics and score logs append; a keyed
score table is merged into a new version so a receipt keeps exactly one score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_output(spark: SparkSession, target: str, overwrite: bool = False) -> str:
    """Folder for this run's outputs: the next version under ``target``.

    Raises ``FileExistsError`` when ``target`` already exists and ``overwrite``
    is not asked.
    """
    target = target.rstrip("/")
    if path_exists(spark, target) and not overwrite:
        raise FileExistsError(f"{target} already exists; pass overwrite=True to publish a new version")
    names = version_names(spark, target)
    nxt = version_number(names[-1]) + 1 if names else 0
    return f"{target}/v={nxt:06d}"


def mark_complete(spark: SparkSession, version: str) -> None:
    """Mark a version folder complete once all of its tables are written."""
    fs, p = _fs(spark, f"{version.rstrip('/')}/_SUCCESS")
    fs.create(p, True).close()


def current_output(spark: SparkSession, target: str) -> str:
    """The latest complete version under ``target``."""
    path = latest_version(spark, target.rstrip("/"))
    if path is None:
        raise FileNotFoundError(f"no complete output under {target}")
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def write_table(df: DataFrame, target: str, files: int | None = None, overwrite: bool = False) -> str:
    """Write a staged table, optionally as ``files`` output files of even size; returns its folder.

    Rows are dealt out to the files by a shuffle, so the work before it keeps
    its own parallelism.  Fails if ``target`` exists, unless ``overwrite`` asks
    for a new version, which ``current_output`` then finds.
    """
    path = new_output(df.sparkSession, target, overwrite)
    out = df.repartition(files) if files else df
    out.write.mode("errorifexists").parquet(path)
    return path


def write_scores(scores: DataFrame, path: str, sep: str = ",") -> None:
    """Append keyed scores as delimited text with a header (keys first)."""
    scores.write.mode("append").option("header", True).option("sep", sep).csv(path)


def write_scored_labels(scored: DataFrame, path: str) -> None:
    """Append ``probability``, ``label`` and keys as tab-separated text."""
    write_scores(scored, path, sep="\t")


def append_metrics(metrics: DataFrame, path: str) -> None:
    """Append metric rows to a Parquet metrics table."""
    metrics.coalesce(1).write.mode("append").parquet(path)


def merge_scores(current: DataFrame | None, batch: DataFrame, key: str | list[str] = "row_id") -> DataFrame:
    """Rows of ``current`` whose key is not in ``batch``, plus all of ``batch``.

    The left anti-join shuffles both sides on the key (or broadcasts the batch
    when adaptive execution finds it small); merging the same batch twice gives
    the same table.
    """
    if current is None:
        return batch
    keys = [key] if isinstance(key, str) else key
    kept = current.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch)


def upsert_scores(spark: SparkSession, table_path: str, batch: DataFrame, version_root: str | None = None,
                  key: str = "row_id") -> str:
    """Merge ``batch`` into the keyed score table at ``table_path``; return the new version's path.

    The table is a folder of immutable versions ``v=<n>``; a merge writes the
    next free version from the latest complete one and the batch, and readers
    take the highest complete version (one with ``_SUCCESS``).  A merge that
    dies part-way leaves the previous version current, and the next merge
    simply takes a higher number.
    """
    root = (version_root or table_path).rstrip("/")
    names = version_names(spark, root)
    latest = latest_version(spark, root, names)
    merged = merge_scores(spark.read.parquet(latest) if latest else None, batch, key)
    nxt = version_number(names[-1]) + 1 if names else 0
    out = f"{root}/v={nxt:06d}"
    merged.write.mode("errorifexists").parquet(out)
    return out


def version_number(name: str) -> int:
    """Number of a version folder ``v=<n>`` or ``v=<n>-<attempt>``."""
    return int(name[2:].split("-", 1)[0])


def version_names(spark: SparkSession, root: str) -> list[str]:
    """All ``v=<n>`` folder names under ``root``, by ascending number."""
    if not path_exists(spark, root):
        return []
    fs, p = _fs(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return sorted((n for n in names if n.startswith("v=")), key=lambda n: (version_number(n), n))


def latest_version(spark: SparkSession, root: str, names: list[str] | None = None) -> str | None:
    """Path of the highest complete version under ``root``, if any; ``names`` limits the choice."""
    names = version_names(spark, root) if names is None else names
    return next((f"{root}/{n}" for n in reversed(names) if path_exists(spark, f"{root}/{n}/_SUCCESS")), None)


def read_scores(spark: SparkSession, root: str) -> DataFrame:
    """The current version of a keyed score table."""
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no score table under {root}")
    return spark.read.parquet(path)
