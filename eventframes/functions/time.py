"""Event time helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventframes.model import MAX_EPOCH_MS, MIN_EPOCH_MS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(millis) -> Column:
    """Epoch milliseconds to a timestamp, keeping the fraction.

    Values outside years 1 to 9999 give null instead of failing the job."""
    m = _col(millis)
    return F.when(m.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(m))


def epoch_millis(ts) -> Column:
    """A timestamp as whole epoch milliseconds."""
    return F.unix_millis(_col(ts))


def stamp(clock=None) -> Column:
    """The time a record is created, in whole epoch milliseconds.

    Without a clock column it is the query's current time, the same for
    every row of a batch."""
    return F.unix_millis(F.current_timestamp() if clock is None else _col(clock).cast("timestamp"))


def is_finite(x) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    c = _col(x)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
