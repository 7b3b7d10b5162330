"""The redemption label: was a received coupon used within the horizon?"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from couponlab.functions.vocab import REDEMPTION_HORIZON_DAYS


def redemption_label(
    received: Column | str = "date_received",
    used: Column | str = "date_used",
    days: int = REDEMPTION_HORIZON_DAYS,
) -> Column:
    """1 when the coupon was used no later than ``days`` after receipt, else 0.

    Day ``days`` itself is positive.  There is deliberately no lower bound: a
    use dated before the receipt counts as a redemption, as in the source logs.
    """
    received = F.col(received) if isinstance(received, str) else received
    used = F.col(used) if isinstance(used, str) else used
    hit = used.isNotNull() & (used <= F.date_add(received, days))
    return F.when(hit, F.lit(1)).otherwise(F.lit(0)).cast("int")


def days_to_use(received: Column | str = "date_received", used: Column | str = "date_used") -> Column:
    """Days from receipt to use (negative when used earlier), NULL if unused."""
    received = F.col(received) if isinstance(received, str) else received
    used = F.col(used) if isinstance(used, str) else used
    return F.datediff(used, received).cast("int")
