"""Every job and report as a function that takes a session and a landing folder and returns a DataFrame.

The landing folder is read-only. A query that needs to write gets a new warehouse in the session's shared folder, so
it shows a job's effect on the landing tables without modifying them. To maintain a persistent warehouse, use the
functions in `closebook.plans` and `closebook.streaming`.
"""

from datetime import UTC, datetime

# Fixed run times for queries that timestamp rows, so that their results are reproducible.
RUN_TIME = datetime(2027, 1, 1, tzinfo=UTC)
EARLIER_RUN_TIME = datetime(2026, 12, 31, tzinfo=UTC)
