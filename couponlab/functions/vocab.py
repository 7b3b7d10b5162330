"""Fixed vocabularies of the feature layouts.

The positions of the model inputs depend on these lists, so they are fixed
constants rather than anything learned from the data (a fitted indexer would
make vector positions depend on the batch).
"""

# Price-multiplier discounts that get their own flag, in feature order.
RATES = (0.2, 0.5, 0.6, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95)

# Spend-and-save offers (spend threshold, amount saved) that get their own
# flag, in feature order.
THRESHOLD_PAIRS = (
    (5, 1),
    (10, 1), (10, 5),
    (20, 1), (20, 5), (20, 10),
    (30, 1), (30, 5), (30, 10), (30, 20),
    (50, 1), (50, 5), (50, 10), (50, 20), (50, 30),
    (100, 1), (100, 5), (100, 10), (100, 20), (100, 30), (100, 50),
    (150, 5), (150, 10), (150, 20), (150, 30), (150, 50),
    (200, 5), (200, 10), (200, 20), (200, 30), (200, 50), (200, 100),
    (300, 10), (300, 20), (300, 30), (300, 50),
)

# Distance bands 1..10 each get a flag in the extended layout; band 0 gets none.
DISTANCE_BANDS = tuple(range(1, 11))

# Largest valid distance band.
MAX_DISTANCE = 10

# A receipt is a positive example when the coupon is used within this many days.
REDEMPTION_HORIZON_DAYS = 15

# The text that marks a missing value in the raw logs.
MISSING_TEXT = "null"

# Online action codes.
ACTION_CLICK = 0
ACTION_PURCHASE = 1
ACTION_RECEIVED = 2

# Default dates of the standard splits.
TRAIN_START = "2016-01-01"
HOLDOUT_START = "2016-06-01"
SCORING_START = "2016-07-01"
