"""Time-keyed joins Spark does not plan for us, written as sorts instead of pairs.

Spark turns an unkeyed "within t seconds" condition into a nested-loop join.
These helpers instead cut the time line into buckets, copy the few rows that
lie within the search radius of a bucket edge into the neighbouring bucket
(a halo), and use ordered window frames inside each bucket. Work is a sort per
bucket, linear in the rows, and no pair of rows is ever materialized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600.0


def _micros(c) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def with_halo(df: DataFrame, time_col: str, bucket_s: float, before_s: float,
              after_s: float) -> DataFrame:
    """Assign each row to its time bucket, and copy it into the previous bucket when
    it lies within ``after_s`` of that bucket's end, and into the next bucket when
    within ``before_s`` of its start. Adds ``_bucket`` and ``_own`` (true for the
    row's own bucket)."""
    width = int(bucket_s * 1e6)
    t = _micros(time_col)
    b = F.floor(t / F.lit(width)).cast("bigint")
    lo = b * F.lit(width)
    hi = lo + F.lit(width)
    copies = F.array(
        F.struct(b.alias("_bucket"), F.lit(True).alias("_own")),
        F.when(t - lo < F.lit(int(after_s * 1e6)) + 1, F.struct((b - 1).alias("_bucket"),
                                                                 F.lit(False).alias("_own"))),
        F.when(hi - t <= F.lit(int(before_s * 1e6)), F.struct((b + 1).alias("_bucket"),
                                                              F.lit(False).alias("_own"))),
    )
    return (df.withColumn("_copy", F.explode(F.filter(copies, lambda c: c.isNotNull())))
            .withColumn("_bucket", F.col("_copy._bucket"))
            .withColumn("_own", F.col("_copy._own")).drop("_copy"))


def nearest_in_time(left: DataFrame, right: DataFrame, left_time: str, right_time: str,
                    radius_s: float, right_cols: list[str], bucket_s: float = DEFAULT_BUCKET_SECONDS,
                    tie_col: str | None = None) -> DataFrame:
    """For every left row, the nearest right row at or before and at or after its time,
    within ``radius_s`` seconds.

    Adds ``_prev`` and ``_next`` structs with ``t`` (right time) and the
    ``right_cols``; null when nothing lies within the radius. Among right rows at
    the same time, the one with the smallest ``tie_col`` is chosen. Left rows are
    kept exactly once.
    """
    bucket_s = max(bucket_s, radius_s)
    tie = tie_col or right_cols[0]
    r = with_halo(right.select(F.col(right_time).alias("_t"), *right_cols), "_t", bucket_s,
                  radius_s, radius_s)
    r = r.where(F.col("_t").isNotNull())
    width = int(bucket_s * 1e6)
    l_cols = left.columns
    lb = left.withColumn("_t", F.col(left_time)) \
        .withColumn("_bucket", F.floor(_micros("_t") / F.lit(width)).cast("bigint"))
    payload = F.struct(F.col("_t").alias("t"), *[F.col(c) for c in right_cols])
    r_rows = r.select("_bucket", "_t", F.lit(1).alias("_side"), payload.alias("_payload"),
                      F.col(tie).alias("_tie"), *[F.lit(None).alias(f"_l_{i}") for i in range(1)])
    l_rows = lb.select("_bucket", "_t", F.lit(0).alias("_side"),
                       F.lit(None).cast(r_rows.schema["_payload"].dataType).alias("_payload"),
                       F.lit(None).cast(r_rows.schema["_tie"].dataType).alias("_tie"),
                       F.struct(*[F.col(c) for c in l_cols]).alias("_l_0"))
    r_rows = r_rows.withColumn("_l_0", F.lit(None).cast(l_rows.schema["_l_0"].dataType))
    u = l_rows.unionByName(r_rows).withColumn("_us", _micros("_t"))
    # prev: right rows sort before left rows at equal times, smallest tie last.
    w_prev = (Window.partitionBy("_bucket")
              .orderBy(F.col("_us"), F.col("_side").desc(), F.col("_tie").desc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # next: the same in reverse, so that each frame only grows and a bucket costs one pass.
    w_next = (Window.partitionBy("_bucket")
              .orderBy(F.col("_us").desc(), F.col("_side").desc(), F.col("_tie").desc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    u = u.withColumn("_prev", F.last("_payload", ignorenulls=True).over(w_prev)) \
        .withColumn("_next", F.last("_payload", ignorenulls=True).over(w_next))
    radius = int(round(radius_s * 1e6))
    out = u.where(F.col("_side") == 0)
    near_prev = (_micros("_t") - _micros(F.col("_prev.t"))) <= radius
    near_next = (_micros(F.col("_next.t")) - _micros("_t")) <= radius
    return out.select(*[F.col(f"_l_0.{c}").alias(c) for c in l_cols],
                      F.when(near_prev, F.col("_prev")).alias("_prev"),
                      F.when(near_next, F.col("_next")).alias("_next"))


def nearest_one(prev: Column, nxt: Column, time: Column, prefer_earlier: bool = True,
                tie: str | None = None) -> Column:
    """Pick the nearer of two candidates from :func:`nearest_in_time`.

    On equal distance the earlier wins when ``prefer_earlier``; otherwise the one
    with the smaller ``tie`` field wins."""
    dp = _micros(time) - _micros(prev["t"])
    dn = _micros(nxt["t"]) - _micros(time)
    if prefer_earlier:
        pick_prev = dn.isNull() | (dp.isNotNull() & (dp <= dn))
    else:
        pick_prev = dn.isNull() | (dp.isNotNull() & ((dp < dn) | ((dp == dn) & (prev[tie] <= nxt[tie]))))
    return F.when(pick_prev, prev).otherwise(nxt)


def bucket_band_join(left: DataFrame, right: DataFrame, left_time: str, right_time: str,
                     before_s: float, after_s: float, how: str = "inner",
                     bucket_s: float | None = None) -> DataFrame:
    """Join rows whose right time lies in ``[left - before_s, left + after_s]``.

    The right side is keyed by its time bucket; each left row looks up only the
    buckets its band touches, so the join is an equi-join plus a residual
    filter. Use it when matches per row are few (event windows, short bands).
    """
    span = before_s + after_s
    bucket_s = bucket_s or max(span, 1.0)
    width = int(bucket_s * 1e6)
    lt = _micros(left_time)
    lo = F.floor((lt - F.lit(int(before_s * 1e6))) / F.lit(width)).cast("bigint")
    hi = F.floor((lt + F.lit(int(after_s * 1e6))) / F.lit(width)).cast("bigint")
    lb = left.withColumn("_bucket", F.explode(F.sequence(lo, hi)))
    rb = right.withColumn("_bucket", F.floor(_micros(right_time) / F.lit(width)).cast("bigint"))
    cond = (lb["_bucket"] == rb["_bucket"]) & \
        (F.unix_micros(rb[right_time]) >= F.unix_micros(lb[left_time]) - int(round(before_s * 1e6))) & \
        (F.unix_micros(rb[right_time]) <= F.unix_micros(lb[left_time]) + int(round(after_s * 1e6)))
    joined = lb.join(rb, cond, how)
    return joined.drop(lb["_bucket"]).drop(rb["_bucket"])


def island_ids(df: DataFrame, time_col: str, start_flag_fn, bucket_s: float = 3600.0,
               reach_col: str | None = None) -> DataFrame:
    """Number gaps-and-islands runs over the whole time line without a global sort.

    ``reach_col`` is the time up to which a row keeps its island open (for
    example the running ``off_time``); rows whose time is after the greatest
    reach of all earlier rows start a new island. The work is a window per time
    bucket plus two prefix scans over a one-row-per-bucket summary, so no task
    ever holds more than a bucket.
    Adds ``island`` (bigint, increasing with time).
    """
    width = int(bucket_s * 1e6)
    reach = reach_col or time_col
    d = df.withColumn("_bucket", F.floor(_micros(time_col) / F.lit(width)).cast("bigint")) \
        .withColumn("_t_us", _micros(time_col)).withColumn("_r_us", _micros(reach))
    summary = d.groupBy("_bucket").agg(F.max("_r_us").alias("_bmax"))
    w_all = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_carry", F.max("_bmax").over(w_all)).select("_bucket", "_carry")
    d = d.join(F.broadcast(summary), "_bucket")
    w_b = Window.partitionBy("_bucket").orderBy("_t_us", "_r_us")
    w_before = w_b.rowsBetween(Window.unboundedPreceding, -1)
    prior = F.greatest(F.max("_r_us").over(w_before), F.col("_carry"))
    d = d.withColumn("_start", F.when(start_flag_fn(F.col("_t_us"), prior), 1).otherwise(0))
    d = d.withColumn("_local", F.sum("_start").over(w_b.rowsBetween(Window.unboundedPreceding,
                                                                     Window.currentRow)))
    starts = d.groupBy("_bucket").agg(F.sum("_start").alias("_n"))
    starts = starts.withColumn("_offset", F.coalesce(F.sum("_n").over(w_all), F.lit(0)))
    d = d.join(F.broadcast(starts.select("_bucket", "_offset")), "_bucket")
    return d.withColumn("island", (F.col("_offset") + F.col("_local")).cast("bigint")) \
        .drop("_bucket", "_t_us", "_r_us", "_carry", "_start", "_local", "_offset")
