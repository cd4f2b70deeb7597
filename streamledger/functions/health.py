"""Health verdict of a pipeline: confirmed sends against stored rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Producers rewrite their audit file at every tenth acknowledgement.
AUDIT_BATCH_SIZE = 10

IN_SYNC = "IN_SYNC"  # counts match and something was sent
LAG = "LAG"  # confirmed messages not stored yet
SINK_AHEAD = "SINK_AHEAD"  # the lake is a little ahead of a stale audit file
GHOST_DATA = "GHOST_DATA"  # more unexpected rows than audit staleness explains
WAITING = "WAITING"  # nothing sent, nothing stored
STATUSES = (IN_SYNC, LAG, SINK_AHEAD, GHOST_DATA, WAITING)


def health_status(
    confirmed: Column | str,
    stored: Column | str,
    audit_batch_size: int = AUDIT_BATCH_SIZE,
) -> Column:
    """Classify diff = confirmed - stored.

    A lake up to two audit batches ahead of the audit file is normal (the file is written
    only every `audit_batch_size` acknowledgements); beyond that the rows are unexpected.
    """
    c = F.col(confirmed) if isinstance(confirmed, str) else confirmed
    s = F.col(stored) if isinstance(stored, str) else stored
    diff = c - s
    tolerance = 2 * audit_batch_size
    return (
        F.when((diff == 0) & (c > 0), F.lit(IN_SYNC))
        .when(diff > 0, F.lit(LAG))
        .when((diff < 0) & (-diff <= tolerance), F.lit(SINK_AHEAD))
        .when(diff < -tolerance, F.lit(GHOST_DATA))
        .otherwise(F.lit(WAITING))
    )
