"""Default reporting period."""

from datetime import date

FIRST_DAY = date(2019, 3, 20)
LAST_DAY = date(2019, 4, 18)
# A daily run starts after its schedule interval ends, so the period's last day is not due yet.
LAST_DUE_DAY = date(2019, 4, 17)
# Models train on runs before this date and score runs on or after it.
FIRST_SCORED_DAY = date(2019, 4, 11)
