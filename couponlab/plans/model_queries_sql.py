"""Independent SQL statements of the queries over the given stand-in model.

DuckDB statements over views named after the raw tables; see
``couponlab.plans.tables_queries_sql`` for the typed-table definitions.
"""

from __future__ import annotations

from couponlab.plans import tables_queries_sql as t

# Stand-in logistic model on the basic layout, written out term by term.
_RATES = " + ".join(f"features[{i}]" for i in range(2, 11))
_PAIRS = " + ".join(f"features[{i}]" for i in range(11, 47))
_LOGIT = f"(-1.5 - 0.1 * features[1] + 0.5 * ({_RATES}) + 0.3 * ({_PAIRS}) - 0.5 * features[47])"
_PROB = f"1.0 / (1.0 + exp(-{_LOGIT}))"

FIXED_LOGISTIC_SCORES_SQL = (f"WITH s AS ({t.SCORING_BASIC_FEATURES_SQL})\n"
                             f"SELECT row_id, {_PROB} AS probability FROM s")

FIXED_LOGISTIC_SQUARED_ERROR_SQL = f"""WITH h AS ({t.HOLDOUT_BASIC_FEATURES_SQL})
SELECT coalesce(sum(pow({_PROB} - label, 2)), 0.0) AS sse, count(*) AS n_rows FROM h"""

# Exact AUC with ties at half credit: for each positive, the negatives scoring
# below it plus half of those scoring the same.
DISTANCE_SCORE_AUC_SQL = f"""WITH h AS ({t.HOLDOUT_BASIC_FEATURES_SQL}),
s AS (SELECT -features[1] AS score, label FROM h),
g AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM s GROUP BY score),
c AS (SELECT score, pos, neg,
             coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM g),
tot AS (SELECT sum(pos) AS p, sum(neg) AS n, sum(pos * (below + neg / 2.0)) AS num FROM c)
SELECT CASE WHEN p > 0 AND n > 0 THEN num / (p * n) END AS auc,
       CAST(coalesce(p, 0) AS BIGINT) AS n_pos, CAST(coalesce(n, 0) AS BIGINT) AS n_neg
FROM tot"""
