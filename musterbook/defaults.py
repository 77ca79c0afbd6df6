"""Default assumptions about the collectors, used by jobs unless overridden."""

from datetime import timedelta

# Polls are scheduled every 30 minutes, with some drift. A longer gap than this means a missed poll.
MAX_POLL_GAP = timedelta(minutes=45)
