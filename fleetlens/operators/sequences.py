"""Per-car sequence operators that stay balanced when one car is very hot.

Ordering every reading of a car in one task breaks down when a single car
(such as a test rig) sends a large share of all messages.  These operators
therefore work in two levels:

1. rows are grouped by car *and* an epoch-aligned time bucket, so a hot car is
   spread over many tasks;
2. the few per-bucket results of each car are stitched together.

The bucket size never changes a result, only the balance of the work: small
buckets bound the rows one task orders (a car sending a third of all rows is
split into one task per minute of its readings), while the stitching step
sees at most one row per car and bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.timecols import MICROS_PER_SECOND

DEFAULT_BUCKET_MICROS = 60 * MICROS_PER_SECOND
TRAILING_BUCKET_MICROS = 15 * 60 * MICROS_PER_SECOND


def _bucket(time_col: str, bucket_micros: int) -> Column:
    return F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_micros))


def _seconds_interval(micros: Column) -> Column:
    """A calendar interval of ``micros`` microseconds (what session windows take)."""
    secs = (micros.cast("decimal(24,0)") / F.lit(MICROS_PER_SECOND)).cast("decimal(18,6)")
    zero = F.lit(0)
    return F.make_interval(zero, zero, zero, zero, zero, zero, secs)


def sessions(df: DataFrame, key: str, time_col: str, gap_micros: int,
             bucket_micros: int = DEFAULT_BUCKET_MICROS,
             value_col: str | None = None) -> DataFrame:
    """Split each key's rows into sessions: a row at least ``gap_micros`` after
    the previous row of its key starts a new session; equal times stay together.

    Returns one row per session with ``first_time``, ``last_time``, ``rows`` and,
    when ``value_col`` is given, ``max_value``, ``sum_value`` and ``n_value``
    over its non-null values.  Rows with a null key or time take no part.
    """
    # Spark keeps rows exactly one gap apart in one session, so a new session
    # "at least gap_micros later" means a Spark gap one microsecond shorter.
    spark_gap = gap_micros - 1
    gap = _seconds_interval(F.lit(spark_gap))
    value = F.col(value_col) if value_col else F.lit(None).cast("long")
    base = (df.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
            .select(F.col(key).alias("k"), F.col(time_col).alias("t"), value.alias("v"),
                    _bucket(time_col, bucket_micros).alias("bucket")))
    # Level 1: sessions inside each (key, bucket).
    level1 = (base.groupBy("k", "bucket", F.session_window("t", gap).alias("s"))
              .agg(F.min("t").alias("first_time"), F.max("t").alias("last_time"),
                   F.count(F.lit(1)).alias("rows"), F.max("v").alias("max_value"),
                   F.sum("v").alias("sum_value"), F.count("v").alias("n_value")))
    # Level 2: a sub-session [first, last] reaches ``gap`` past its last row, so
    # sub-sessions closer than the gap merge into one session.
    reach = _seconds_interval(F.unix_micros(F.col("last_time")) - F.unix_micros(F.col("first_time"))
                              + F.lit(spark_gap))
    level2 = (level1.groupBy("k", F.session_window("first_time", reach).alias("s"))
              .agg(F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
                   F.sum("rows").alias("rows"), F.max("max_value").alias("max_value"),
                   F.sum("sum_value").alias("sum_value"), F.sum("n_value").alias("n_value")))
    return level2.select(F.col("k").alias(key), "first_time", "last_time", "rows",
                         "max_value", "sum_value", "n_value")


def gaps(df: DataFrame, key: str, time_col: str, min_gap_micros: int,
         bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Silences strictly longer than ``min_gap_micros`` between consecutive
    distinct times of each key: ``gap_start``, ``gap_end``, ``gap_micros``."""
    s = sessions(df, key, time_col, min_gap_micros + 1, bucket_micros)
    w = Window.partitionBy(key).orderBy("first_time")
    prev = s.withColumn("gap_start", F.lag("last_time").over(w))
    return (prev.where(F.col("gap_start").isNotNull())
            .select(key, "gap_start", F.col("first_time").alias("gap_end"),
                    (F.unix_micros("first_time") - F.unix_micros("gap_start")).alias("gap_micros")))


def runs_of_flag(df: DataFrame, key: str, order_cols: list[str], flag_col: str,
                 time_col: str, bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Maximal runs of consecutive rows with ``flag_col`` true, per key.

    Rows are ordered by ``order_cols`` (the first of which is ``time_col``);
    rows equal on all of them sort together.  Inside each (key, bucket) a
    running count of unflagged rows splits the rows into groups: group ``i``
    holds the ``i``-th unflagged row and the flagged rows after it.  Runs
    strictly inside a bucket are final.  Each bucket then contributes at most
    three boundary atoms - its opening run, one break if it has any unflagged
    row, and its closing run (or one whole-bucket run) - and runs crossing
    buckets are stitched from those atoms per key.  Returns ``run_start``,
    ``run_end`` (times of the first and last row) and ``length``.
    """
    order_key = F.struct(*[F.col(c) for c in order_cols])
    base = (df.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
            .select(F.col(key).alias("k"), F.col(time_col).alias("t"), order_key.alias("ok"),
                    F.coalesce(F.col(flag_col), F.lit(False)).alias("flag"),
                    _bucket(time_col, bucket_micros).alias("bucket")))
    unflagged = F.when(F.col("flag"), 0).otherwise(1)
    in_bucket = Window.partitionBy("k", "bucket").orderBy("ok").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    marked = base.withColumns({"grp": F.sum(unflagged).over(in_bucket),
                               "breaks": F.sum(unflagged).over(Window.partitionBy("k", "bucket"))})
    flagged_t = F.when(F.col("flag"), F.col("t"))
    groups = (marked.groupBy("k", "bucket", "grp")
              .agg(F.count_if("flag").alias("n"), F.min(flagged_t).alias("first_t"),
                   F.max(flagged_t).alias("last_t"), F.first("breaks").alias("breaks")))
    # Each group yields its interior run, or boundary atoms: position 0 opens
    # the bucket, 1 is its break, 2 closes it.  One pass, no branches.
    inner = (F.col("grp") > 0) & (F.col("grp") < F.col("breaks")) & (F.col("n") > 0)
    last = (F.col("grp") == F.col("breaks")) & (F.col("breaks") > 0)

    def item(cond, atom: bool, pos: int, is_break: bool):
        return F.when(cond, F.struct(F.lit(atom).alias("atom"), F.lit(pos).alias("pos"),
                                     F.lit(is_break).alias("is_break")))

    items = F.array_compact(F.array(
        item(inner, False, -1, False),
        item((F.col("grp") == 0) & (F.col("n") > 0), True, 0, False),
        item(last, True, 1, True),
        item(last & (F.col("n") > 0), True, 2, False)))
    rows = groups.select("k", "bucket", "grp", "n", "first_t", "last_t",
                         F.inline(items))
    # Interior runs stay spread by bucket; only the few atoms of a key meet.
    part = F.when(F.col("atom"), F.lit(0)).otherwise(F.col("bucket"))
    by_key = (Window.partitionBy("k", "atom", part).orderBy("bucket", "pos")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("run_id", F.sum(F.col("is_break").cast("long")).over(by_key))
    run_a = F.when(F.col("atom"), F.lit(0)).otherwise(F.col("bucket"))
    run_b = F.when(F.col("atom"), F.col("run_id")).otherwise(F.col("grp"))
    runs = (rows.where(~F.col("is_break"))
            .groupBy("k", "atom", run_a.alias("run_a"), run_b.alias("run_b"))
            .agg(F.min("first_t").alias("run_start"), F.max("last_t").alias("run_end"),
                 F.sum("n").alias("length")))
    return runs.select(F.col("k").alias(key), "run_start", "run_end", "length")


def trailing_mean(df: DataFrame, key: str, time_col: str, span_micros: int, value_col: str,
                  count_name: str, mean_name: str,
                  bucket_micros: int = TRAILING_BUCKET_MICROS) -> DataFrame:
    """Add the row count and the mean of a whole-number column over each row's trailing
    frame: rows of the same key with time in ``[time - span, time]``, ends and ties included.

    Each row adds itself to running totals at its time and takes itself off just
    after it leaves the frame, so the cost grows with the rows, not with the
    rows per frame.  A row whose frame reaches into the next bucket is added and taken
    off there as well, so every (key, bucket) partition is complete in itself.
    ``span_micros`` must not exceed the bucket size.  Rows with a null key or time
    are left out; the mean is null where a frame has no values.
    """
    if span_micros > bucket_micros:
        raise ValueError("span must not exceed the bucket size")
    base = df.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
    at = F.unix_micros(F.col(time_col))
    bucket = _bucket(time_col, bucket_micros)
    leaves = at + F.lit(span_micros + 1)

    def change(in_bucket: Column, when: Column, sign: int, own: bool) -> Column:
        return F.struct(in_bucket.alias("bucket"), when.alias("at"), F.lit(sign).alias("sign"),
                        F.lit(own).alias("own"))

    enters = change(bucket, at, 1, True)
    changes = (F.when(leaves <= (bucket + 1) * F.lit(bucket_micros), F.array(enters, change(bucket, leaves, -1, False)))
               .otherwise(F.array(enters, change(bucket + 1, at, 1, False), change(bucket + 1, leaves, -1, False))))
    # The row travels whole once; its other changes carry the key and the value alone.
    moved = (base.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.col(value_col).cast("long").alias("value"),
                         F.inline(changes))
             .withColumn("row", F.when(F.col("own"), F.col("row"))))
    so_far = (Window.partitionBy("key", "bucket").orderBy("at")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    totals = moved.select("row", "own", F.sum("sign").over(so_far).alias("rows"),
                          F.sum(F.when(F.col("value").isNotNull(), F.col("sign"))).over(so_far).alias("values"),
                          F.sum(F.col("sign") * F.col("value")).over(so_far).alias("total"))
    return totals.where("own").select("row.*", F.col("rows").alias(count_name), F.when(
        F.col("values") > 0, F.col("total") / F.col("values")).alias(mean_name))


def with_next(df: DataFrame, key: str, time_col: str, value_col: str, gap_micros: int,
              bucket_micros: int = 60 * 60 * MICROS_PER_SECOND) -> DataFrame:
    """Add ``micros_to_next`` and ``next_<value_col>``: the key's following row, if it comes within less than ``gap_micros``.

    Times must be distinct per key.  Rows early in a bucket also stand at the end of the bucket before, so each (key,
    bucket) partition is complete in itself.
    """
    if gap_micros > bucket_micros:
        raise ValueError("the gap must not exceed the bucket size")
    at, bucket = F.unix_micros(F.col(time_col)), _bucket(time_col, bucket_micros)
    early = at - bucket * F.lit(bucket_micros) < F.lit(gap_micros)
    places = F.when(early, F.array(bucket, bucket - 1)).otherwise(F.array(bucket))
    rows = df.withColumn("own_bucket", bucket).withColumn("bucket", F.explode(places))
    order = Window.partitionBy(key, "bucket").orderBy(time_col)
    away = F.lead(at).over(order) - at
    found = (rows.withColumn("micros_to_next", away).withColumn(f"next_{value_col}", F.lead(value_col).over(order))
             .where("bucket = own_bucket").drop("bucket", "own_bucket"))
    near = F.col("micros_to_next") < F.lit(gap_micros)
    return found.withColumns({f"next_{value_col}": F.when(near, F.col(f"next_{value_col}")),
                              "micros_to_next": F.when(near, F.col("micros_to_next"))})
