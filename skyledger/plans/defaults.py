"""Default dates, bucket count and city list for the predefined queries."""

from datetime import date

TODAY = date(2026, 5, 28)
REFRESH_DATE = date(2026, 5, 26)
HISTORY_COMPLETE_THROUGH = date(2026, 5, 25)
STREAM_BUCKETS = 4
CITIES = "Orvanthe,Port Kessavil,Dunmarrow"
