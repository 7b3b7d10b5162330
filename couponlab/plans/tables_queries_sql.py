"""Independent SQL statements of the deterministic table queries.

Each constant is a complete DuckDB statement over views named after the raw
tables (``offline_history``, ``scoring_receipts``, ``online_history``,
``log_lines``).  It states what the matching query in
``couponlab.plans.tables_queries`` returns, written the plain way (window
functions, full scans) rather than the way the Spark plan computes it, so the
two can be compared row by row.
"""

from __future__ import annotations

from couponlab.functions.vocab import RATES, THRESHOLD_PAIRS

_DAY_RE = "[0-9]{8}"
_DISCOUNT_RE = r"(?s)([0-9]+(\.[0-9]+)?)(:([0-9]+)(:.*)?)?"
_DISTANCES = ", ".join(f"'{d}'" for d in range(11))


def _day_ok(c: str) -> str:
    return (f"({c} IS NOT NULL AND ({c} = 'null' OR (regexp_full_match({c}, '{_DAY_RE}') "
            f"AND try_strptime({c}, '%Y%m%d') IS NOT NULL)))")


def _day(c: str) -> str:
    return f"CASE WHEN {c} = 'null' THEN NULL ELSE CAST(try_strptime({c}, '%Y%m%d') AS DATE) END"


_RATE1 = ("CASE WHEN discount_rate = 'null' OR strpos(discount_rate, ':') = 0 THEN 0 "
          "ELSE TRY_CAST(regexp_extract(discount_rate, '^[^:]*:([0-9]+)', 1) AS INTEGER) END")
_RATE0 = ("CASE WHEN discount_rate = 'null' THEN NULL "
          "ELSE TRY_CAST(regexp_extract(discount_rate, '^([0-9]+(\\.[0-9]+)?)', 1) AS DOUBLE) END")
_COUPON_OK = ("(coupon_id IS NOT NULL AND (coupon_id = 'null' OR (regexp_full_match(coupon_id, '[0-9]+') "
              "AND TRY_CAST(coupon_id AS BIGINT) IS NOT NULL)))")
_DISCOUNT_OK = (f"(discount_rate IS NOT NULL AND (discount_rate = 'null' OR "
                f"(regexp_full_match(discount_rate, '{_DISCOUNT_RE}') AND ({_RATE1}) IS NOT NULL)))")
_DISTANCE_OK = f"(distance IS NOT NULL AND distance IN ('null', {_DISTANCES}))"


def _typed_receipts(table: str, with_used: bool) -> str:
    used_col = f", {_day('date_used')} AS date_used" if with_used else ""
    used_ok = f" AND {_day_ok('date_used')}" if with_used else ""
    return f"""
  SELECT row_id, user_id, merchant_id,
         CASE WHEN coupon_id = 'null' THEN NULL ELSE TRY_CAST(coupon_id AS BIGINT) END AS coupon_id,
         CASE WHEN discount_rate = 'null' THEN NULL ELSE discount_rate END AS discount_rate,
         {_RATE0} AS discount_rate0,
         {_RATE1} AS discount_rate1,
         CASE WHEN distance = 'null' THEN NULL ELSE TRY_CAST(distance AS INTEGER) END AS distance,
         {_day('date_received')} AS date_received{used_col}
  FROM {table}
  WHERE row_id IS NOT NULL AND user_id IS NOT NULL AND merchant_id IS NOT NULL
    AND {_COUPON_OK} AND {_DISCOUNT_OK} AND {_DISTANCE_OK} AND {_day_ok('date_received')}{used_ok}
"""


TYPED_OFFLINE_CTE = f"typed_offline AS ({_typed_receipts('offline_history', True)})"
TYPED_SCORING_CTE = f"typed_scoring AS ({_typed_receipts('scoring_receipts', False)})"
TYPED_ONLINE_CTE = f"""typed_online AS (
  SELECT user_id, merchant_id, action,
         CASE WHEN coupon_id = 'null' THEN NULL ELSE coupon_id END AS coupon_id,
         CASE WHEN discount_rate = 'null' THEN NULL ELSE discount_rate END AS discount_rate,
         {_day('date_received')} AS date_received, {_day('date_used')} AS date_used
  FROM online_history
  WHERE user_id IS NOT NULL AND merchant_id IS NOT NULL AND action IN (0, 1, 2)
    AND {_day_ok('date_received')} AND {_day_ok('date_used')}
)"""

_LABEL = ("CASE WHEN date_used IS NOT NULL AND date_used <= date_received + 15 THEN 1 ELSE 0 END")
_RECEIPT = "coupon_id IS NOT NULL AND date_received IS NOT NULL"
_TRAIN = f"{_RECEIPT} AND date_received >= DATE '2016-01-01' AND date_received < DATE '2016-06-01'"
_SPLIT_COLS = ("row_id, user_id, merchant_id, coupon_id, discount_rate0, discount_rate1, distance, "
               "date_received")


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


TRAIN_CTE = f"train AS (SELECT * FROM typed_offline WHERE {_TRAIN})"

_RATE_FLAGS = [f"CASE WHEN discount_rate0 = CAST({r} AS DOUBLE) THEN 1 ELSE 0 END" for r in RATES]
_PAIR_FLAGS = [f"CASE WHEN discount_rate0 = CAST({t} AS DOUBLE) AND discount_rate1 = {s} THEN 1 ELSE 0 END"
               for t, s in THRESHOLD_PAIRS]
_NO_DISCOUNT = "CASE WHEN discount_rate0 IS NULL THEN 1 ELSE 0 END"
_DIST_FLAGS = (["CASE WHEN distance IS NULL THEN 1 ELSE 0 END"]
               + [f"CASE WHEN distance = {b} THEN 1 ELSE 0 END" for b in range(1, 11)])
_BASIC = ["coalesce(distance, -1)"] + _RATE_FLAGS + _PAIR_FLAGS + [_NO_DISCOUNT]
_SCALED = ["user_merchant_scaled", "merchant_scaled", "merchant_coupon_scaled",
           "merchant_coupon_distance_scaled", "merchant_distance_scaled"]
_EXTENDED = _DIST_FLAGS + _RATE_FLAGS + _PAIR_FLAGS + [_NO_DISCOUNT] + _SCALED


def _list(exprs) -> str:
    return "[" + ", ".join(f"CAST({e} AS DOUBLE)" for e in exprs) + "]"


def _counted(src: str, day: str = "") -> str:
    """Window-function form of the five group counts and their scaled values, all within each ``day`` if one is named."""
    own, whole = (f"{day}, ", f"PARTITION BY {day}") if day else ("", "")
    return f"""counted AS (
  SELECT *,
    count(*) OVER (PARTITION BY {own}user_id, merchant_id) AS user_merchant_count,
    count(*) OVER (PARTITION BY {own}merchant_id) AS merchant_count,
    count(*) OVER (PARTITION BY {own}merchant_id, coupon_id) AS merchant_coupon_count,
    count(*) OVER (PARTITION BY {own}merchant_id, coupon_id, distance) AS merchant_coupon_distance_count,
    count(*) OVER (PARTITION BY {own}merchant_id, distance) AS merchant_distance_count
  FROM {src}
), scaled AS (
  SELECT *,
    user_merchant_count / max(user_merchant_count) OVER ({whole}) AS user_merchant_scaled,
    merchant_count / max(merchant_count) OVER ({whole}) AS merchant_scaled,
    merchant_coupon_count / max(merchant_coupon_count) OVER ({whole}) AS merchant_coupon_scaled,
    merchant_coupon_distance_count / max(merchant_coupon_distance_count) OVER ({whole}) AS merchant_coupon_distance_scaled,
    merchant_distance_count / max(merchant_distance_count) OVER ({whole}) AS merchant_distance_scaled
  FROM counted
)"""


TYPED_OFFLINE_SQL = _with(TYPED_OFFLINE_CTE) + "SELECT * FROM typed_offline"
TYPED_SCORING_SQL = _with(TYPED_SCORING_CTE) + "SELECT * FROM typed_scoring"
TYPED_ONLINE_SQL = _with(TYPED_ONLINE_CTE) + "SELECT * FROM typed_online"

COUPON_RECEIPTS_SQL = _with(TYPED_OFFLINE_CTE) + f"SELECT {_SPLIT_COLS}, date_used FROM typed_offline WHERE {_RECEIPT}"
TRAIN_WINDOW_SQL = _with(TYPED_OFFLINE_CTE) + f"SELECT {_SPLIT_COLS}, date_used FROM typed_offline WHERE {_TRAIN}"
TRAIN_SINCE_MARCH_SQL = (_with(TYPED_OFFLINE_CTE) + f"SELECT {_SPLIT_COLS}, date_used FROM typed_offline "
                         f"WHERE {_RECEIPT} AND date_received >= DATE '2016-03-01'")
HOLDOUT_WINDOW_SQL = (_with(TYPED_OFFLINE_CTE) + f"SELECT {_SPLIT_COLS}, date_used FROM typed_offline "
                      f"WHERE coupon_id IS NOT NULL AND date_received >= DATE '2016-06-01'")
HOLDOUT_RECEIVED_SQL = (_with(TYPED_OFFLINE_CTE) + f"SELECT {_SPLIT_COLS}, date_used FROM typed_offline "
                        f"WHERE date_received >= DATE '2016-06-01'")
_CONSISTENT = ("date_received >= DATE '2016-06-01' AND "
               "(date_used IS NULL OR date_used >= DATE '2016-06-01')")
HOLDOUT_CONSISTENT_SQL = (_with(TYPED_OFFLINE_CTE) + f"SELECT {_SPLIT_COLS}, date_used FROM typed_offline "
                          f"WHERE {_CONSISTENT}")
SCORING_WINDOW_SQL = (_with(TYPED_SCORING_CTE) + f"SELECT {_SPLIT_COLS} FROM typed_scoring "
                      f"WHERE date_received >= DATE '2016-07-01'")

SPLIT_ROW_COUNTS_SQL = _with(TYPED_OFFLINE_CTE, TYPED_SCORING_CTE) + f"""
SELECT 'train' AS split, count(*) AS n_rows, count(*) FILTER (WHERE {_LABEL} = 1) AS n_label1
FROM typed_offline WHERE {_TRAIN}
UNION ALL
SELECT 'holdout', count(*), count(*) FILTER (WHERE {_LABEL} = 1) FROM typed_offline WHERE {_CONSISTENT}
UNION ALL
SELECT 'scoring', count(*), CAST(NULL AS BIGINT) FROM typed_scoring WHERE date_received >= DATE '2016-07-01'
"""

RECEIPT_LABELS_SQL = _with(TYPED_OFFLINE_CTE) + f"""
SELECT row_id, {_LABEL} AS label, CAST(date_used - date_received AS INTEGER) AS days_to_use
FROM typed_offline WHERE {_RECEIPT}"""

FILLED_DISTANCE_SQL = (_with(TYPED_OFFLINE_CTE)
                       + "SELECT row_id, CAST(coalesce(distance, -1) AS INTEGER) AS distance_filled FROM typed_offline")

RATE_FLAGS_SQL = (_with(TYPED_OFFLINE_CTE, TRAIN_CTE)
                  + f"SELECT row_id, [{', '.join(_RATE_FLAGS)}] AS flags FROM train")
THRESHOLD_FLAGS_SQL = (_with(TYPED_OFFLINE_CTE, TRAIN_CTE)
                       + f"SELECT row_id, [{', '.join(_PAIR_FLAGS)}] AS flags FROM train")
NO_DISCOUNT_SQL = _with(TYPED_OFFLINE_CTE, TRAIN_CTE) + f"SELECT row_id, {_NO_DISCOUNT} AS no_discount FROM train"
DISTANCE_FLAGS_SQL = (_with(TYPED_OFFLINE_CTE, TRAIN_CTE)
                      + f"SELECT row_id, [{', '.join(_DIST_FLAGS)}] AS flags FROM train")


def _group_count_sql(keys: str, name: str) -> str:
    return (_with(TYPED_OFFLINE_CTE, TRAIN_CTE)
            + f"SELECT {keys}, count(*) AS {name} FROM train GROUP BY {keys}")


USER_MERCHANT_COUNTS_SQL = _group_count_sql("user_id, merchant_id", "user_merchant_count")
MERCHANT_COUNTS_SQL = _group_count_sql("merchant_id", "merchant_count")
MERCHANT_COUPON_COUNTS_SQL = _group_count_sql("merchant_id, coupon_id", "merchant_coupon_count")
MERCHANT_COUPON_DISTANCE_COUNTS_SQL = _group_count_sql("merchant_id, coupon_id, distance",
                                                       "merchant_coupon_distance_count")
MERCHANT_DISTANCE_COUNTS_SQL = _group_count_sql("merchant_id, distance", "merchant_distance_count")
USER_DISTANCE_COUNTS_SQL = _group_count_sql("user_id, distance", "n_rows")
COUPON_RATE_COUNTS_SQL = _group_count_sql("coupon_id, discount_rate0", "n_rows")
ONLINE_USER_COUNTS_SQL = (_with(TYPED_ONLINE_CTE)
                          + "SELECT user_id, count(*) AS n_rows FROM typed_online GROUP BY user_id")

_COUNT_COLS = ("user_merchant_count, merchant_count, merchant_coupon_count, "
               "merchant_coupon_distance_count, merchant_distance_count")

TRAINING_COUNT_MAXIMA_SQL = _with(TYPED_OFFLINE_CTE, TRAIN_CTE, _counted("train")) + """
SELECT max(user_merchant_count) AS max_user_merchant, max(merchant_count) AS max_merchant,
       max(merchant_coupon_count) AS max_merchant_coupon,
       max(merchant_coupon_distance_count) AS max_merchant_coupon_distance,
       max(merchant_distance_count) AS max_merchant_distance
FROM counted"""

TRAINING_COUNTS_PER_ROW_SQL = (_with(TYPED_OFFLINE_CTE, TRAIN_CTE, _counted("train"))
                               + f"SELECT row_id, {_COUNT_COLS} FROM counted")

TRAINING_SCALED_COUNTS_SQL = (_with(TYPED_OFFLINE_CTE, TRAIN_CTE, _counted("train"))
                              + f"SELECT row_id, {', '.join(_SCALED)} FROM scaled")

TRAINING_COUNT_PROFILE_SQL = _with(TYPED_OFFLINE_CTE, TRAIN_CTE, _counted("train")) + f"""
SELECT user_id, merchant_id, coupon_id, distance, count(*) AS n_rows, {_COUNT_COLS}
FROM counted GROUP BY user_id, merchant_id, coupon_id, distance, {_COUNT_COLS}"""

TRAINING_BASIC_FEATURES_SQL = (_with(TYPED_OFFLINE_CTE, TRAIN_CTE)
                               + f"SELECT row_id, {_list(_BASIC)} AS features, {_LABEL} AS label FROM train")
TRAINING_EXTENDED_FEATURES_SQL = (_with(TYPED_OFFLINE_CTE, TRAIN_CTE, _counted("train"))
                                  + f"SELECT row_id, {_list(_EXTENDED)} AS features, {_LABEL} AS label FROM scaled")
TRAINING_EXTENDED_FEATURES_SINCE_SQL = (
    _with(TYPED_OFFLINE_CTE,
          f"since AS (SELECT * FROM typed_offline WHERE {_RECEIPT} AND date_received >= DATE '2016-01-01')",
          _counted("since"))
    + f"SELECT row_id, {_list(_EXTENDED)} AS features, {_LABEL} AS label FROM scaled")
HOLDOUT_BASIC_FEATURES_SQL = (_with(TYPED_OFFLINE_CTE)
                              + f"SELECT row_id, {_list(_BASIC)} AS features, {_LABEL} AS label "
                                f"FROM typed_offline WHERE {_CONSISTENT}")
HOLDOUT_EXTENDED_FEATURES_SQL = (
    _with(TYPED_OFFLINE_CTE,
          "hold AS (SELECT * FROM typed_offline WHERE date_received >= DATE '2016-06-01')",
          _counted("hold"))
    + f"SELECT row_id, {_list(_EXTENDED)} AS features, {_LABEL} AS label FROM scaled")
_SCORED_CTE = "scored AS (SELECT * FROM typed_scoring WHERE date_received >= DATE '2016-07-01')"
SCORING_BASIC_FEATURES_SQL = (_with(TYPED_SCORING_CTE, _SCORED_CTE)
                              + f"SELECT row_id, {_list(_BASIC)} AS features FROM scored")
SCORING_EXTENDED_FEATURES_SQL = (_with(TYPED_SCORING_CTE, _SCORED_CTE, _counted("scored"))
                                 + f"SELECT row_id, {_list(_EXTENDED)} AS features FROM scaled")
DAILY_EXTENDED_FEATURES_SQL = (_with(TYPED_SCORING_CTE, _SCORED_CTE, _counted("scored", "date_received"))
                               + f"SELECT row_id, {_list(_EXTENDED)} AS features FROM scaled")

USE_DATE_PROFILE_SQL = _with(TYPED_OFFLINE_CTE) + """
SELECT count(date_used) AS n_used, count(*) - count(date_used) AS n_unused FROM typed_offline"""
MISSING_RECEIPT_COUNT_SQL = (_with(TYPED_OFFLINE_CTE)
                             + "SELECT count(*) - count(date_received) AS n_missing FROM typed_offline")

_RECEIPTS_CTE = f"rec AS (SELECT *, {_LABEL} AS label FROM typed_offline WHERE {_RECEIPT})"
REDEMPTION_BY_OFFER_SQL = _with(TYPED_OFFLINE_CTE, _RECEIPTS_CTE) + """
SELECT discount_rate0, discount_rate1, count(*) AS n_receipts, CAST(sum(label) AS BIGINT) AS n_redeemed,
       sum(label) / count(*) AS rate
FROM rec GROUP BY discount_rate0, discount_rate1"""
REDEMPTION_BY_DISTANCE_SQL = _with(TYPED_OFFLINE_CTE, _RECEIPTS_CTE) + """
SELECT distance, count(*) AS n_receipts, CAST(sum(label) AS BIGINT) AS n_redeemed, sum(label) / count(*) AS rate
FROM rec GROUP BY distance"""
DAILY_TREND_SQL = _with(TYPED_OFFLINE_CTE, _RECEIPTS_CTE) + """,
r AS (SELECT date_received AS day, count(*) AS n_receipts, CAST(sum(label) AS BIGINT) AS n_redeemed
      FROM rec GROUP BY 1),
p AS (SELECT date_used AS day, count(*) AS n_plain FROM typed_offline
      WHERE coupon_id IS NULL AND date_used IS NOT NULL GROUP BY 1)
SELECT coalesce(r.day, p.day) AS day, coalesce(n_receipts, 0) AS n_receipts,
       coalesce(n_redeemed, 0) AS n_redeemed, coalesce(n_plain, 0) AS n_plain
FROM r FULL OUTER JOIN p ON r.day = p.day"""
MERCHANT_SUMMARY_SQL = _with(TYPED_OFFLINE_CTE, _RECEIPTS_CTE) + """
SELECT merchant_id, count(*) AS n_receipts, CAST(sum(label) AS BIGINT) AS n_redeemed,
       count(DISTINCT user_id) AS n_users, count(DISTINCT coupon_id) AS n_coupons, sum(label) / count(*) AS rate
FROM rec GROUP BY merchant_id"""
MONTHLY_LABEL_BALANCE_SQL = _with(TYPED_OFFLINE_CTE, _RECEIPTS_CTE) + """
SELECT strftime(date_received, '%Y-%m') AS month, count(*) AS n_receipts, CAST(sum(label) AS BIGINT) AS n_redeemed,
       sum(label) / count(*) AS share
FROM rec GROUP BY 1"""
MONTHLY_FLAG_COVERAGE_SQL = _with(TYPED_OFFLINE_CTE, TYPED_SCORING_CTE) + f""",
both_tables AS (SELECT coupon_id, date_received, distance, discount_rate0, discount_rate1 FROM typed_offline
  UNION ALL SELECT coupon_id, date_received, distance, discount_rate0, discount_rate1 FROM typed_scoring),
flagged AS (SELECT strftime(date_received, '%Y-%m') AS month, [{', '.join(_DIST_FLAGS)}] AS near,
  [{', '.join([*_RATE_FLAGS, *_PAIR_FLAGS, _NO_DISCOUNT])}] AS offer FROM both_tables WHERE {_RECEIPT}),
single AS (SELECT month, unnest([CAST(list_sum(offer) = 0 AS INTEGER)] || near || offer) AS is_set,
  unnest(range(-1, 57)) AS flag FROM flagged)
SELECT month, CAST(flag AS INTEGER) AS flag, count(*) AS n_receipts, CAST(sum(is_set) AS BIGINT) AS n_flagged,
       sum(is_set) / count(*) AS share
FROM single GROUP BY ALL"""
SCORING_KEY_COVERAGE_SQL = _with(TYPED_OFFLINE_CTE, TYPED_SCORING_CTE, _SCORED_CTE) + f""",
hist AS (SELECT * FROM typed_offline WHERE {_RECEIPT} AND date_received < DATE '2016-07-01')
SELECT 'user_id' AS key_kind, count(*) AS n_rows,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM hist)) AS n_seen FROM scored
UNION ALL
SELECT 'merchant_id', count(*), count(*) FILTER (WHERE merchant_id IN (SELECT merchant_id FROM hist)) FROM scored
UNION ALL
SELECT 'coupon_id', count(*), count(*) FILTER (WHERE coupon_id IN (SELECT coupon_id FROM hist)) FROM scored"""
ONLINE_ACTIVITY_SQL = _with(TYPED_ONLINE_CTE) + """
SELECT user_id,
  count(*) FILTER (WHERE action = 0) AS n_clicks,
  count(*) FILTER (WHERE action = 1) AS n_purchases,
  count(*) FILTER (WHERE action = 2) AS n_received,
  count(*) FILTER (WHERE action = 1 AND coupon_id IS NOT NULL AND coupon_id <> 'fixed') AS n_coupon_purchases,
  count(DISTINCT merchant_id) AS n_merchants
FROM typed_online GROUP BY user_id"""
REPEATED_OFFLINE_ROWS_SQL = """
SELECT min(row_id) AS first_row_id, count(*) AS n_copies
FROM offline_history
GROUP BY user_id, merchant_id, coupon_id, discount_rate, distance, date_received, date_used
HAVING count(*) > 1"""

_FIRST_BAD = f"""CASE
    WHEN user_id IS NULL THEN 'user_id'
    WHEN merchant_id IS NULL THEN 'merchant_id'
    WHEN NOT {_COUPON_OK} THEN 'coupon_id'
    WHEN NOT {_DISCOUNT_OK} THEN 'discount_rate'
    WHEN NOT {_DISTANCE_OK} THEN 'distance'
    WHEN NOT {_day_ok('date_received')} THEN 'date_received'
    WHEN NOT {_day_ok('date_used')} THEN 'date_used' END"""
OFFLINE_QUARANTINE_SQL = f"""
WITH q AS (SELECT row_id, {_FIRST_BAD} AS col, * FROM offline_history)
SELECT row_id, col AS "column",
  CASE col WHEN 'user_id' THEN CAST(user_id AS VARCHAR) WHEN 'merchant_id' THEN CAST(merchant_id AS VARCHAR)
           WHEN 'coupon_id' THEN coupon_id WHEN 'discount_rate' THEN discount_rate
           WHEN 'distance' THEN distance WHEN 'date_received' THEN date_received
           WHEN 'date_used' THEN date_used END AS raw
FROM q WHERE col IS NOT NULL"""

DISCOUNT_SPLITS_SQL = f"""
WITH d AS (SELECT DISTINCT discount_rate FROM (
    SELECT discount_rate FROM offline_history UNION ALL SELECT discount_rate FROM scoring_receipts)
  WHERE discount_rate IS NOT NULL),
v AS (SELECT discount_rate, {_DISCOUNT_OK} AS valid FROM d)
SELECT discount_rate,
  CASE WHEN valid THEN {_RATE0} END AS rate0,
  CASE WHEN valid THEN {_RATE1} END AS rate1,
  valid
FROM v"""


def _quality_sql(table: str, column: str, rule: str, text: bool = True) -> str:
    missing = f"count(*) FILTER (WHERE {column} = 'null')" if text else "CAST(0 AS BIGINT)"
    not_missing = f"{column} <> 'null'" if text else "TRUE"
    return (f"SELECT '{table}' AS \"table\", '{column}' AS \"column\", count(*) AS n_rows, "
            f"{missing} AS n_missing, count(*) FILTER (WHERE {column} IS NULL) AS n_absent, "
            f"count(*) FILTER (WHERE {column} IS NOT NULL AND {not_missing} AND NOT ({rule})) AS n_malformed "
            f"FROM {table}")


RAW_DATA_QUALITY_SQL = "\nUNION ALL\n".join(
    [
        _quality_sql("offline_history", "coupon_id", _COUPON_OK),
        _quality_sql("offline_history", "discount_rate", _DISCOUNT_OK),
        _quality_sql("offline_history", "distance", _DISTANCE_OK),
        _quality_sql("offline_history", "date_received", _day_ok("date_received")),
        _quality_sql("offline_history", "date_used", _day_ok("date_used")),
        _quality_sql("scoring_receipts", "coupon_id", _COUPON_OK),
        _quality_sql("scoring_receipts", "discount_rate", _DISCOUNT_OK),
        _quality_sql("scoring_receipts", "distance", _DISTANCE_OK),
        _quality_sql("scoring_receipts", "date_received", _day_ok("date_received")),
        _quality_sql("online_history", "action", "action IN (0, 1, 2)", text=False),
        _quality_sql("online_history", "coupon_id", "TRUE"),
        _quality_sql("online_history", "discount_rate", "TRUE"),
        _quality_sql("online_history", "date_received", _day_ok("date_received")),
        _quality_sql("online_history", "date_used", _day_ok("date_used")),
    ])


def _log_fields(log: str, names) -> str:
    cols = ", ".join(f"p[{i + 1}] AS {n}" for i, n in enumerate(names))
    return (f"SELECT line_id, len(p) AS n_fields, {cols} FROM (SELECT line_id, string_split(value, ',') AS p "
            f"FROM log_lines WHERE regexp_extract(file, '([^/]+)/[^/]*$', 1) = '{log}')")


def _id_ok(c: str) -> str:
    return f"(regexp_full_match({c}, '[0-9]+') AND TRY_CAST({c} AS BIGINT) IS NOT NULL)"


_OFFLINE_FIELDS = ("user_id", "merchant_id", "coupon_id", "discount_rate", "distance", "date_received", "date_used")
_ONLINE_FIELDS = ("user_id", "merchant_id", "action", "coupon_id", "discount_rate", "date_received", "date_used")


def _log_receipts(log: str, with_used: bool) -> str:
    names = _OFFLINE_FIELDS if with_used else _OFFLINE_FIELDS[:-1]
    used_col = f", {_day('date_used')} AS date_used" if with_used else ""
    used_ok = f" AND {_day_ok('date_used')}" if with_used else ""
    return f"""WITH f AS ({_log_fields(log, names)})
SELECT line_id, CAST(user_id AS BIGINT) AS user_id, CAST(merchant_id AS BIGINT) AS merchant_id,
       CASE WHEN coupon_id = 'null' THEN NULL ELSE TRY_CAST(coupon_id AS BIGINT) END AS coupon_id,
       CASE WHEN discount_rate = 'null' THEN NULL ELSE discount_rate END AS discount_rate,
       {_RATE0} AS discount_rate0, {_RATE1} AS discount_rate1,
       CASE WHEN distance = 'null' THEN NULL ELSE TRY_CAST(distance AS INTEGER) END AS distance,
       {_day('date_received')} AS date_received{used_col}
FROM f
WHERE n_fields = {len(names)} AND {_id_ok('user_id')} AND {_id_ok('merchant_id')}
  AND {_COUPON_OK} AND {_DISCOUNT_OK} AND {_DISTANCE_OK} AND {_day_ok('date_received')}{used_ok}"""


OFFLINE_LOG_ROWS_SQL = _log_receipts("offline_history", True)
SCORING_LOG_ROWS_SQL = _log_receipts("offline_scoring", False)
_ONLINE_OK = (f"n_fields = 7 AND {_id_ok('user_id')} AND {_id_ok('merchant_id')} AND action IN ('0', '1', '2') "
              f"AND {_day_ok('date_received')} AND {_day_ok('date_used')}")
ONLINE_LOG_ROWS_SQL = f"""WITH f AS ({_log_fields('online_history', _ONLINE_FIELDS)})
SELECT line_id, CAST(user_id AS BIGINT) AS user_id, CAST(merchant_id AS BIGINT) AS merchant_id,
       CAST(action AS INTEGER) AS action,
       CASE WHEN coupon_id = 'null' THEN NULL ELSE coupon_id END AS coupon_id,
       CASE WHEN discount_rate = 'null' THEN NULL ELSE discount_rate END AS discount_rate,
       {_day('date_received')} AS date_received, {_day('date_used')} AS date_used
FROM f WHERE {_ONLINE_OK}"""

LINE_STATUS_SQL = f"""WITH staged AS (
  SELECT line_id FROM ({OFFLINE_LOG_ROWS_SQL})
  UNION ALL SELECT line_id FROM ({ONLINE_LOG_ROWS_SQL})
  UNION ALL SELECT line_id FROM ({SCORING_LOG_ROWS_SQL}))
SELECT l.line_id, regexp_extract(l.file, '([^/]+)/[^/]*$', 1) AS log,
       CASE WHEN s.line_id IS NULL THEN 'malformed' ELSE 'staged' END AS status
FROM log_lines l LEFT JOIN staged s ON l.line_id = s.line_id"""

MERCHANT_RECEIPT_COUNTS_SQL = (_with(TYPED_OFFLINE_CTE)
                               + f"SELECT merchant_id, count(*) AS n_receipts FROM typed_offline "
                                 f"WHERE {_RECEIPT} GROUP BY merchant_id")
DAILY_REDEMPTIONS_SQL = (_with(TYPED_OFFLINE_CTE, _RECEIPTS_CTE)
                         + "SELECT date_received AS day, count(*) AS n_receipts, "
                           "CAST(sum(label) AS BIGINT) AS n_redeemed FROM rec GROUP BY 1")
