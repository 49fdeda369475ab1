"""Report-wide settings: the as-of date, thresholds and the publisher's time zone."""

from __future__ import annotations

import datetime as dt

# The extract's "today"; every report takes an explicit as-of date and this is its default.
DEFAULT_AS_OF = dt.date(2026, 5, 22)

# Sign-up records are stamped in UTC; the publisher reports in this zone.
PUBLISHER_TZ = "America/Denver"

# A send counts as a real campaign (not a proof) above this many recipients.
MIN_CAMPAIGN_RECIPIENTS = 95
# A send counts as a mass send at or above this many recipients.
MASS_SEND_RECIPIENTS = 200_000
# Sends younger than this many days are still collecting opens and clicks.
LAUNCH_DELAY_DAYS = 2
# Paid-social attribution through url_variables starts on this join date.
META_URL_ATTRIBUTION_START = dt.date(2025, 11, 1)
# Name phrase of the Sunday feature send, excluded from some campaign reports.
SPOTLIGHT_PHRASE = "sunday spotlight"

# Survival milestones: month index and day offset (month 12 is a full year).
SURVIVAL_MILESTONES = [(m, 30 * m) for m in range(12)] + [(12, 365)]
# Cohort heatmap milestones: column name and day offset.
HEATMAP_MILESTONES = [
    ("m1", 30), ("m2", 60), ("m3", 90), ("m4", 120),
    ("m5", 150), ("m6", 180), ("m9", 270), ("m12", 365),
]


def as_date(value) -> dt.date:
    """Accept a date or an ISO string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
