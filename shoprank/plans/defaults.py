"""Default parameters of the ranking jobs.

``AS_OF`` is the reference time of the report runs: the first instant after the logs' span
(2025-01-06 to 2025-04-30). Jobs take it as an argument and never read the wall clock, so a
rerun reproduces its result.
"""

AS_OF = "2025-05-01 00:00:00"
EARLIER_AS_OF = "2025-04-17 00:00:00"
DECAY_RATE = 1.3
WINDOW_DAYS = 14
WINDOW_MONTHS = 1
SEED = 123
TEST_SHARE = 0.3

# Fixed signal importances (clicks, wishlist signal, cart adds) and purchase weights used by
# the fixed-weight reports: 0.35 for window and recency modes, 0.5 for all-time brands.
FIXED_IMPORTANCES = {"clicks": 0.2, "wishlist": 0.5, "cart": 0.3}
ADAPTIVE_EXAMPLE_IMPORTANCES = {"clicks": 0.1, "wishlist": 0.6, "cart": 0.3}
W_PURCHASE = 0.35
W_PURCHASE_BRAND = 0.5
