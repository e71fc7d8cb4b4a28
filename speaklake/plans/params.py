"""Default moments of the reports: the close of the data period and of the beacon history."""

from datetime import date, datetime, timezone

# End of the data period: 2026-09-30 24:00 local time.
PERIOD_END = datetime(2026, 10, 1, 3, 0, tzinfo=timezone.utc)
PERIOD_FIRST_DAY = date(2026, 6, 1)
PERIOD_LAST_DAY = date(2026, 9, 30)
# Visits landed before the beacon stream took over (2026-09-17 00:00 local).
VISITS_END = datetime(2026, 9, 17, 3, 0, tzinfo=timezone.utc)
# Moment for the live online-visitors count, and month-to-date cost reports.
ONLINE_AS_OF = datetime(2026, 9, 30, 22, 0, tzinfo=timezone.utc)
COST_AS_OF = datetime(2026, 9, 30, 23, 0, tzinfo=timezone.utc)
