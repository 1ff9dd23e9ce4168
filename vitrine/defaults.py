"""Business defaults. Every function that uses one also takes it as a parameter."""

from datetime import date, time

# A customer is active for this many days after a purchase.
WINDOW_DAYS = 90

# SLA deadline for daily product publication, in UTC.
PUBLISH_TIME = time(6, 0)

# As-of date for the built-in plans, fixed to keep reports reproducible.
# Scheduled jobs always receive an explicit date.
SNAPSHOT_DATE = date(2026, 6, 15)
