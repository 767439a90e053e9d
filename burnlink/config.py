"""Default parameters of the reconciliation jobs.

All of them can be overridden per call; they are collected here so that a job
and its tests agree on one value.
"""

import datetime as _dt

# Closed range of gas days that the monthly master covers (53 months).
WINDOW_START = _dt.date(2014, 1, 1)
WINDOW_END = _dt.date(2018, 5, 31)

# A mapping is confirmed when its R-squared, rounded to 12 decimals, reaches this.
THRESHOLD = 0.5

# Rounding applied before the threshold test, so that a true 0.5 computed as
# 0.49999999999999994 is still confirmed.
THRESHOLD_DECIMALS = 12

# Pipeline attribute values that name an analyst who may own a review item.
ANALYSTS = tuple(f"analyst_{i:02d}" for i in range(1, 10))

# Ledger log names, in the order used to break ties between lines of one run date.
LOG_ORDER = ("confirmed", "issues", "undefined")

# Verdict written to each log.
LOG_FOR_STATUS = {"good": "confirmed", "bad": "issues", "N/A": "undefined"}
