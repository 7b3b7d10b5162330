"""End-to-end plans: each reads a folder of Parquet tables and returns a DataFrame.

``couponlab.plans.tables_queries`` holds the deterministic table queries
(typed staging, splits, counts, features, reports); ``couponlab.plans.jobs``
the jobs that write outputs (ingest, staging, training, scoring, sweeps).
"""
