"""Report days used when a job is called without one.

Segment reports read the profile and dimension snapshot of ``SNAPSHOT_DAY``;
ad reports read the billing partition of ``BILLING_DAY``. Every job takes the
day as a parameter, and ``functions.time.lagged_day`` gives the usual
production choice (two days before the run date for snapshots, one day for
billing).
"""

SNAPSHOT_DAY = "2026-03-07"
BILLING_DAY = "2026-03-06"
