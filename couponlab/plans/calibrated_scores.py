"""July scores corrected by the known outcomes of June."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlab import schemas
from couponlab.operators import calibration, models
from couponlab.plans import datasets
from couponlab.session import materialise, work_dir
from couponlab.sources import tables


def calibrated_july_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model and calibrated probability of every June and July receipt.

    The model learns from January to May, the calibration from June.  The
    calibration is saved and loaded again, as a later scoring run would do it.
    """
    raw = tables.read_table(spark, tables_dir, schemas.OFFLINE_TABLE)
    model = models.fit_logistic(datasets.training_set(raw))
    june = model.score(datasets.holdout_set(raw), keep=("row_id", "label")).select(
        F.lit(schemas.OFFLINE_TABLE).alias("source"), "row_id", "label", "probability")
    july = model.score(datasets.scoring_set(tables.read_table(spark, tables_dir, schemas.SCORING_TABLE))).select(
        F.lit(schemas.SCORING_TABLE).alias("source"), "row_id", F.lit(None).cast("int").alias("label"), "probability")
    june = materialise(june)
    fitted = calibration.fit_calibration(june)
    scored = june.unionByName(july)
    if fitted is None:
        return scored.withColumn("calibrated", F.lit(None).cast("double"))
    path = f"{work_dir(spark, 'calibration')}/june"
    fitted.save(path)
    return calibration.load_calibration(path).apply(scored)
