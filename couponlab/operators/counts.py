"""Group-count features: how many receipts share a row's user/merchant/coupon/distance groups.

Counts are taken within one batch of rows (a training window, a hold-out or a
scoring set), repeats included, with NULL coupon or distance forming their own
group (NULL keys match each other).

Plan shape: the batch is counted by (user, merchant) and by (merchant, coupon,
distance) in one scan and one shuffle, with map-side partial aggregation, so a
hot merchant is pre-aggregated before any shuffle.  The
groups that no longer tell users apart are few, and the three wider counts are
sums over them.  Each row then gets its counts by two null-safe equi-joins.
With adaptive execution small tables become broadcast joins once their real
size is known, and skewed partitions of large ones are split.  No merchant-wide
window, no join on merchant alone (which would pair every user of a merchant
with every coupon of it), and no cross join: the batch maxima used for scaling
are one-row scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlab.llm.storage import stored

# (count column, group keys) in feature order.
COUNT_GROUPS = (
    ("user_merchant_count", ("user_id", "merchant_id")),
    ("merchant_count", ("merchant_id",)),
    ("merchant_coupon_count", ("merchant_id", "coupon_id")),
    ("merchant_coupon_distance_count", ("merchant_id", "coupon_id", "distance")),
    ("merchant_distance_count", ("merchant_id", "distance")),
)
COUNT_COLUMNS = tuple(name for name, _ in COUNT_GROUPS)
MAX_COLUMNS = ("max_user_merchant", "max_merchant", "max_merchant_coupon",
               "max_merchant_coupon_distance", "max_merchant_distance")
SCALED_COLUMNS = ("user_merchant_scaled", "merchant_scaled", "merchant_coupon_scaled",
                  "merchant_coupon_distance_scaled", "merchant_distance_scaled")
PROFILE_KEYS = ("user_id", "merchant_id", "coupon_id", "distance")


def _size(weight: str | None) -> Column:
    return F.count(F.lit(1)) if weight is None else F.sum(F.col(weight))


def _grouping_id(keys) -> int:
    """Spark's grouping id of a grouping set over ``PROFILE_KEYS``: a bit per absent key."""
    gid = 0
    for k in PROFILE_KEYS:
        gid = (gid << 1) | (0 if k in keys else 1)
    return gid


def group_count(batch: DataFrame, keys, name: str, weight: str | None = None) -> DataFrame:
    """Rows (or summed ``weight``) per distinct ``keys`` of the batch."""
    return batch.groupBy(*keys).agg(_size(weight).cast("bigint").alias(name))


def all_group_counts(batch: DataFrame, weight: str | None = None, within: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """The count table of each of ``COUNT_GROUPS``, by count column.

    A grouping-sets aggregation counts users and offers of a merchant in one
    scan; its grouping id tells a real NULL coupon or distance from a rolled-up
    key.  The result is stored in the shared checkpoint folder, since joins and
    maxima read it several times.  Columns named by ``within``, such
    as a day, keep their groups apart.
    """
    user, offer = "user_merchant_count", "merchant_coupon_distance_count"
    groups = dict(COUNT_GROUPS)
    counted = stored(batch.groupingSets([[*within, *groups[name]] for name in (user, offer)], *within, *PROFILE_KEYS)
                     .agg(F.grouping_id().alias("_gid"), _size(weight).cast("bigint").alias("_n")), "counts")
    found = {name: counted.where(F.col("_gid") == F.lit(_grouping_id(groups[name])))
                          .select(*within, *groups[name], F.col("_n").alias(name)) for name in (user, offer)}
    for name in COUNT_COLUMNS:
        if name not in found:
            found[name] = group_count(found[offer], (*within, *groups[name]), name, weight=offer)
    return found


def _attach(df: DataFrame, counts: DataFrame, keys, *names: str) -> DataFrame:
    renamed = counts.select(*[F.col(k).alias(f"_ck_{k}") for k in keys], *names)
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_ck_{k}"))
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "inner").drop(*[f"_ck_{k}" for k in keys])


def attach_counts(batch: DataFrame, weight: str | None = None, within: tuple[str, ...] = ()) -> DataFrame:
    """Add the five group counts of its own groups to every row of the batch."""
    return _join_counts(batch, all_group_counts(batch, weight, within), within)


def _join_counts(batch: DataFrame, table: dict[str, DataFrame], within: tuple[str, ...] = ()) -> DataFrame:
    """Join the count tables to the batch, once on the offer and once on the user.

    Counts of wider groups first join the count tables one key finer, which hold
    a few distances per merchant or coupon, so no large table is shuffled on the
    merchant alone.
    """
    keys = {name: (*within, *group) for name, group in COUNT_GROUPS}
    by_distance = _attach(table["merchant_distance_count"], table["merchant_count"], keys["merchant_count"], "merchant_count")
    offers = table["merchant_coupon_distance_count"]
    for counts, name in ((table["merchant_coupon_count"], "merchant_coupon_count"), (by_distance, "merchant_distance_count")):
        offers = _attach(offers, counts, keys[name], *[c for c in counts.columns if c in COUNT_COLUMNS])
    users = table["user_merchant_count"]
    out = _attach(batch, offers, keys["merchant_coupon_distance_count"], *[c for c in offers.columns if c in COUNT_COLUMNS])
    out = _attach(out, users, keys["user_merchant_count"], "user_merchant_count")
    return out.select(*batch.columns, *COUNT_COLUMNS)


def count_profile(batch: DataFrame) -> DataFrame:
    """One row per observed (user, merchant, coupon, distance) with ``n_rows`` and the five counts.

    The batch is first compressed to its observed key combinations; the group
    counts are sums over that much smaller table.
    """
    profile = group_count(batch, PROFILE_KEYS, "n_rows")
    return attach_counts(profile, weight="n_rows")


def maxima_columns(table: dict[str, DataFrame]) -> list[Column]:
    """The batch maximum of each count, in feature order, as one-row scalar subqueries."""
    return [table[name].agg(F.max(name)).scalar() for name in COUNT_COLUMNS]


def count_maxima(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """One row with the largest group of each count; NULLs for an empty batch."""
    maxima = maxima_columns(all_group_counts(batch))
    return spark.range(1).select(*[m.alias(name) for m, name in zip(maxima, MAX_COLUMNS)])


def attach_scaled_counts(batch: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Add each count divided by its batch maximum, in (0, 1].

    Counts and maxima are taken within ``batch`` itself, so a row's scaled
    values depend on the batch it is scored in.
    """
    table = all_group_counts(batch)
    scaled = [
        (F.col(name) / m.cast("double")).alias(out)
        for name, m, out in zip(COUNT_COLUMNS, maxima_columns(table), SCALED_COLUMNS)
    ]
    out = _join_counts(batch, table).select("*", *scaled)
    return out if keep_raw else out.drop(*COUNT_COLUMNS)


def attach_counts_scaled_within(batch: DataFrame, within: tuple[str, ...]) -> DataFrame:
    """Add the scaled counts, with groups and maxima taken among the rows that share the ``within`` columns.

    The maxima are broadcast, so ``within`` should be a few wide groups such as
    days.  Otherwise all rows of a day would move to one task.
    """
    table = all_group_counts(batch, within=within)
    counted = _join_counts(batch, table, within)
    for name, largest in zip(COUNT_COLUMNS, MAX_COLUMNS):
        counted = _attach(counted, F.broadcast(table[name].groupBy(*within).agg(F.max(name).alias(largest))), within, largest)
    scaled = [(F.col(c) / F.col(m)).alias(out) for c, m, out in zip(COUNT_COLUMNS, MAX_COLUMNS, SCALED_COLUMNS)]
    return counted.select("*", *scaled).drop(*COUNT_COLUMNS, *MAX_COLUMNS)
