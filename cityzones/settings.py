"""Defaults shared by the jobs. Every job takes these as keyword arguments."""

# Mean working-hour share above which a cell is a work zone, and below which it is a relax zone.
WORK_THRESHOLD = 0.47
RELAX_THRESHOLD = 0.43

# Month-day dates that are not working days even on a weekday (MM-dd).
HOLIDAYS = ("11-10", "12-08", "12-25", "12-26", "12-31")

# Local hours counted as working time (09:00 to 17:59) and as carry time after midnight.
WORK_HOURS = tuple(range(9, 18))
CARRY_HOURS = (0, 1, 2)

# Time zone of the city; epoch milliseconds are shown in it to get local dates and hours.
LOCAL_TZ = "Europe/Rome"

# The span of the activity data, inclusive.
SPAN_START = "2013-11-01"
SPAN_END = "2013-12-31"

# The five activity measures, in day-file order.
MEASURES = ("sms_in", "sms_out", "calls_in", "calls_out", "internet")

# Zone classes in report order.
ZONES = ("work", "relax", "other")

# Side of the square bins used by the spatial join, in degrees. Cells are about 0.003 degrees
# wide, so a cell box covers at most two bins per axis.
BIN_DEG = 0.005
