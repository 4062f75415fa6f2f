"""As-of join: for each left row, the latest right row of the same key strictly before it.

Spark has no native as-of join. A range join (key equal, time before) followed
by a top-1 per left row would pair every left row with every earlier right row
of its key -- quadratic on a hot key. Instead both sides are stacked into one
timeline per key and a running "last seen" is carried forward:

1. Within each (key, time bucket), a window carries the last right row to
   later left rows. Buckets split a hot key's timeline across many tasks.
2. Each bucket's final right row is computed (one row per bucket, from the
   same partitioned rows), and a window over the buckets of a key (small: one
   row per bucket) carries it into later buckets for left rows that saw
   nothing earlier in their own bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, by: str, left_time: str, right_time: str,
              right_order: str, right_cols, bucket: str = "day") -> DataFrame:
    """Attach to each ``left`` row the columns ``right_cols`` of the latest ``right``
    row with the same ``by`` and ``right_time`` strictly before ``left_time``.

    Ties on ``right_time`` go to the larger ``right_order``. Left rows without
    such a right row, or without a key or time, get nulls. ``right_cols`` are returned as ``asof_<name>``
    together with ``asof_time``.
    """
    right_cols = list(right_cols)
    payload = F.struct(F.col("__t").alias("t"), F.col("__o").alias("o"),
                       *[F.col(c).alias(c) for c in right_cols])
    lcols = left.columns
    l = left.select(F.struct(*lcols).alias("__left"), F.col(by).alias("__k"),
                    F.col(left_time).alias("__t"), F.lit(0).alias("__side"),
                    F.lit(None).cast("long").alias("__o"),
                    *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols])
    r = right.select(F.lit(None).cast(l.schema["__left"].dataType).alias("__left"), F.col(by).alias("__k"),
                     F.col(right_time).alias("__t"), F.lit(1).alias("__side"),
                     F.col(right_order).cast("long").alias("__o"), *right_cols)
    timeline = l.unionByName(r.filter(F.col("__k").isNotNull() & F.col("__t").isNotNull()))
    timeline = timeline.withColumn("__b", F.date_trunc(bucket, F.col("__t")))
    timeline = timeline.withColumn("__p", F.when(F.col("__side") == 1, payload))
    # At equal times left rows sort first, so a right row at exactly the left
    # time is not "before" it.
    order = [F.col("__t"), F.col("__side"), F.col("__o")]
    w_in = (Window.partitionBy("__k", "__b").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = timeline.withColumn("__in", F.last("__p", ignorenulls=True).over(w_in))

    # Bucket summaries come from the windowed rows, which are already hash
    # partitioned by (key, bucket): no new shuffle, and the sources are read once.
    summary = seen.groupBy("__k", "__b").agg(F.max("__p").alias("__bp"))
    w_all = Window.partitionBy("__k").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.withColumn("__carry", F.last("__bp", ignorenulls=True).over(w_all)).select("__k", "__b", "__carry")

    lefts = seen.filter(F.col("__side") == 0).join(carry, ["__k", "__b"], "left")
    best = F.coalesce(F.col("__in"), F.col("__carry"))
    return lefts.select(
        *[F.col("__left." + c).alias(c) for c in lcols],
        best["t"].alias("asof_time"),
        *[best[c].alias("asof_" + c) for c in right_cols],
    )
