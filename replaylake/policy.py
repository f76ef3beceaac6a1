"""Site limits, rejection error codes and default reference times for jobs."""

from datetime import date, datetime, timedelta

# Jobs never read the wall clock, so reruns are deterministic. These are the defaults for the run time,
# the last completed nightly run, the first day of the log and the start of the favourites stream.
NOW = datetime(2024, 1, 31)
LAST_RUN = datetime(2024, 1, 28)
FIRST_DAY = date(2023, 11, 1)
FAVOURITES_STREAMED_FROM = datetime(2024, 1, 1)

GUARANTEED_REPLAY = timedelta(days=7)
POPULARITY_PERIOD = timedelta(days=14)
NEW_EPISODE_PERIOD = timedelta(days=14)
NEWSLETTER_PERIOD = timedelta(days=7)
EXPIRY_NOTICE = timedelta(days=3)

VIDEOS_PER_CATEGORY = 5
FAVOURITE_QUOTA = 300
RATE_LIMIT = 3
RATE_PERIOD = timedelta(seconds=60)

# Client-facing error codes, keyed by the outcome of a rejected row.
REFUSAL_CODES = {
    "quota": -20104,
    "rate_limit": -20105,
    "not_expired": -20105,
    "bad_dates": -20106,
    "not_archivable": -20106,
    "not_due": -20107,
    "future": -20108,
    "too_short": -20109,
    "unreleased": -20110,
}
