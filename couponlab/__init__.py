"""couponlab: coupon-redemption analytics on Spark.

Typed staging of raw coupon logs, date-window splits, 15-day redemption
labels, discount / distance / group-count features, distributed model
training and scoring, ROC evaluation and reporting -- all expressed as
Spark DataFrame plans so that the work scales with the cluster.
"""

__version__ = "0.1.0"
