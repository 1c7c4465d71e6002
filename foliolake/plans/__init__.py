"""Named queries over a `Snapshot` directory, each a function of (spark, data_dir).

Queries that write data run their job in a temporary lake, then read back and return its output.
The snapshot itself is never modified. Remote services are stubbed with recorded responses, and
the embedding model with `DigestModel`.
"""

from datetime import UTC, date, datetime

# The snapshot's timestamp and its last full day. Both can be overridden through query arguments.
SNAPSHOT_TIME = datetime(2026, 3, 1, tzinfo=UTC)
LAST_DAY = date(2026, 2, 28)
