"""Independent SQL statements of the history queries, written with plain joins over single rows."""

from __future__ import annotations

from couponlab.plans.tables_queries_sql import TYPED_OFFLINE_CTE, TYPED_ONLINE_CTE, TYPED_SCORING_CTE

_RECEIPTS_CTE = """receipts AS (
  SELECT *, date_used IS NOT NULL AND date_used <= date_received + 15 AS redeemed
  FROM typed_offline WHERE coupon_id IS NOT NULL AND date_received IS NOT NULL)"""

HISTORY_AT_RECEIPT_SQL = f"""WITH {TYPED_OFFLINE_CTE},
{TYPED_SCORING_CTE},
{TYPED_ONLINE_CTE},
{_RECEIPTS_CTE},
asked AS (
  SELECT 'offline_history' AS source, row_id, user_id, merchant_id, date_received AS d FROM receipts
  UNION ALL SELECT 'scoring_receipts', row_id, user_id, merchant_id, date_received FROM typed_scoring WHERE date_received >= DATE '2016-07-01'),
users AS (
  SELECT a.user_id, d, count(*) AS n, count(*) FILTER (redeemed AND date_used < d) AS r
  FROM (SELECT DISTINCT user_id, d FROM asked) a JOIN receipts p ON a.user_id = p.user_id AND p.date_received < d GROUP BY ALL),
merchants AS (
  SELECT a.merchant_id, d, count(*) AS n, count(*) FILTER (redeemed AND date_used < d) AS r
  FROM (SELECT DISTINCT merchant_id, d FROM asked) a JOIN receipts p ON a.merchant_id = p.merchant_id AND p.date_received < d GROUP BY ALL),
online AS (
  SELECT a.user_id, d, count(*) FILTER (date_received < d) AS n, count(*) FILTER (action = 1 AND date_used < d) AS b
  FROM (SELECT DISTINCT user_id, d FROM asked) a JOIN typed_online o ON a.user_id = o.user_id GROUP BY ALL)
SELECT source, row_id, coalesce(u.n, 0) AS user_receipts, coalesce(u.r, 0) AS user_redeemed, coalesce(m.n, 0) AS merchant_receipts,
       coalesce(m.r, 0) AS merchant_redeemed, coalesce(o.n, 0) AS online_received, coalesce(o.b, 0) AS online_purchases
FROM asked a LEFT JOIN users u ON a.user_id = u.user_id AND a.d = u.d
LEFT JOIN merchants m ON a.merchant_id = m.merchant_id AND a.d = m.d LEFT JOIN online o ON a.user_id = o.user_id AND a.d = o.d"""

REDEMPTION_TIME_BY_OFFER_SQL = f"""WITH {TYPED_OFFLINE_CTE},
watched AS (
  SELECT discount_rate0, discount_rate1, coalesce(date_used < DATE '2016-07-01', false) AS redeemed,
         CASE WHEN coalesce(date_used < DATE '2016-07-01', false) THEN greatest(date_used - date_received, 0)
              ELSE DATE '2016-06-30' - date_received END AS days
  FROM typed_offline WHERE coupon_id IS NOT NULL AND date_received < DATE '2016-07-01'),
steps AS (
  SELECT a.discount_rate0, a.discount_rate1, a.days, count(*) AS n_at_risk, count(*) FILTER (b.redeemed AND b.days = a.days) AS n_redeemed
  FROM (SELECT DISTINCT discount_rate0, discount_rate1, days FROM watched WHERE redeemed) a
  JOIN watched b ON a.discount_rate0 IS NOT DISTINCT FROM b.discount_rate0 AND a.discount_rate1 = b.discount_rate1 AND b.days >= a.days
  GROUP BY ALL)
SELECT discount_rate0, discount_rate1, CAST(days AS INTEGER) AS days, n_at_risk, n_redeemed,
       1 - product(1 - n_redeemed / n_at_risk) OVER (PARTITION BY discount_rate0, discount_rate1 ORDER BY days) AS share_redeemed
FROM steps"""

REDEMPTION_AFTER_ONLINE_ACTIVITY_SQL = f"""WITH {TYPED_OFFLINE_CTE},
{TYPED_ONLINE_CTE},
{_RECEIPTS_CTE},
events AS (SELECT DISTINCT user_id, action, CASE WHEN action = 2 THEN date_received ELSE date_used END AS day FROM typed_online),
latest AS (
  SELECT a.action, r.row_id, r.redeemed, coalesce(min(r.date_received - e.day), 0) AS days_before
  FROM receipts r CROSS JOIN (SELECT unnest([0, 1, 2]) AS action) a
  LEFT JOIN events e ON e.user_id = r.user_id AND e.action = a.action AND e.day < r.date_received AND e.day >= r.date_received - 15
  GROUP BY ALL)
SELECT a.action, CAST(d.days AS INTEGER) AS days_before, count(row_id) AS n_receipts, count(row_id) FILTER (redeemed) AS n_redeemed,
       CASE WHEN count(row_id) > 0 THEN count(row_id) FILTER (redeemed) / count(row_id) END AS rate
FROM (SELECT unnest([0, 1, 2]) AS action) a CROSS JOIN (SELECT unnest(range(16)) AS days) d
LEFT JOIN latest l ON l.action = a.action AND l.days_before = d.days GROUP BY ALL"""


MERCHANT_REACH_SQL = f"""WITH {TYPED_OFFLINE_CTE},
{_RECEIPTS_CTE},
periods AS (SELECT *, unnest([strftime(date_received, '%Y-%m'), 'all']) AS period FROM receipts)
SELECT merchant_id, period, count(*) AS n_receipts, CAST(count(DISTINCT user_id) AS DOUBLE) AS n_users FROM periods GROUP BY ALL"""

ROWS_PER_USER_SQL = f"""WITH {TYPED_OFFLINE_CTE},
{TYPED_SCORING_CTE},
{TYPED_ONLINE_CTE},
users AS (
  SELECT user_id, 1 AS offline, 0 AS online, 0 AS scoring FROM typed_offline
  UNION ALL SELECT user_id, 0, 1, 0 FROM typed_online UNION ALL SELECT user_id, 0, 0, 1 FROM typed_scoring)
SELECT user_id, CAST(sum(offline) AS BIGINT) AS n_offline, CAST(sum(online) AS BIGINT) AS n_online, CAST(sum(scoring) AS BIGINT) AS n_scoring
FROM users GROUP BY user_id"""

RECENT_RECEIPTS_SQL = f"""WITH {TYPED_OFFLINE_CTE},
{_RECEIPTS_CTE},
days AS (SELECT merchant_id, date_received, CAST(unnest(range(date_received, date_received + INTERVAL 30 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM receipts)
SELECT merchant_id, day, count(*) FILTER (date_received >= day - 6) AS n_7_days, count(*) AS n_30_days FROM days GROUP BY ALL"""
