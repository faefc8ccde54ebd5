"""Defaults shared by the jobs: business time zone, window sizes, delays."""

from __future__ import annotations

import re
from dataclasses import dataclass

# Business time is a fixed offset from UTC (no daylight saving).
BUSINESS_ZONE = "+08:00"

DAY_MS = 86_400_000
HOUR_MS = 3_600_000

# Window and state settings of the statistics jobs.
STATS_WINDOW_MS = 10_000
BOUNCE_TIMEOUT_MS = 10_000
BOUNCE_SWEEP_MS = (10_000, 60_000, 1_800_000, 21_600_000)
LATE_DELAY_MS = 3_000
PAYMENT_WINDOW_S = 1_800
ORDER_TOLERANCE_S = 5

# Streaming watermark delays per input.
TRAFFIC_WATERMARK = "3 seconds"
KEYWORD_WATERMARK = "2 seconds"

# Keyword sources and their weights in the popularity score.
KEYWORD_WEIGHTS = {"SEARCH": 10, "ORDER": 3, "CART": 2, "CLICK": 1}

# Rating code of a good review.
GOOD_APPRAISE = "1201"

TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def zone_offset_ms(zone: str = BUSINESS_ZONE) -> int:
    """Milliseconds east of UTC for a fixed offset such as '+08:00'."""
    m = re.fullmatch(r"([+-])(\d{2}):?(\d{2})", zone.strip())
    if not m:
        raise ValueError(f"business zone must be a fixed offset like +08:00, got {zone!r}")
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3)) * 60) * 1000


@dataclass(frozen=True)
class Clock:
    """Business clock: fixed offset used for days, hours and window labels."""

    zone: str = BUSINESS_ZONE

    @property
    def offset_ms(self) -> int:
        return zone_offset_ms(self.zone)


DEFAULT_CLOCK = Clock()
