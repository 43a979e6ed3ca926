"""Lookup joins against dimensions, with a broadcast only behind a size check.

Model and colour dimensions are literal lists and stay tiny; the fleet grows
with the data (about one car per hundred messages).  A dimension is broadcast
only after its rows were counted; beyond the bound the
join shuffles on its key, and adaptive execution splits skewed key partitions
(a single test-rig car can send a large share of all readings).
"""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bounds under which a side is shipped to every executor.  A fleet row is
# four ids and three names (the longest registered model name is under 200
# characters), so half a million rows stay within about 100 MB even unpruned.
FLEET_BROADCAST_MAX_ROWS = 500_000
DIMENSION_BROADCAST_MAX_ROWS = 100_000


# Outcomes of recent size checks, keyed by plan and input files, so jobs that
# join the same stored dimensions do not count them again.  Rewriting a table
# gives it new file names and therefore a fresh check.
_CHECKED: OrderedDict = OrderedDict()
_CHECKED_LIMIT = 256


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds no more than ``max_rows`` rows.

    A plain count moves one number per task and reads no columns.  The outcome is remembered per plan and input file listing.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(),
           hash(tuple(sorted(df.inputFiles()))), max_rows)
    if key in _CHECKED:
        _CHECKED.move_to_end(key)
        return _CHECKED[key]
    small = df.count() <= max_rows
    _CHECKED[key] = small
    while len(_CHECKED) > _CHECKED_LIMIT:
        _CHECKED.popitem(last=False)
    return small


def maybe_broadcast(side: DataFrame, max_rows: int, size_probe: DataFrame | None = None) -> DataFrame:
    """Hint a broadcast of ``side`` when ``size_probe`` (default ``side``) is small.

    ``size_probe`` lets the caller check a cheap upper bound instead of the
    side itself, such as the fleet table below the fleet-with-names join.
    """
    probe = side if size_probe is None else size_probe
    return F.broadcast(side) if has_at_most(probe, max_rows) else side
