"""Latest state per key: the row with the greatest ordering, one per key.

Expressed as ``row_number() = 1`` over a window so that Spark plans a partial
``WindowGroupLimit`` before the shuffle: each map task forwards at most one row
per key, so a hot key (a race polled thousands of times) costs one row per
task, not one row per fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK = "__rank"


def ranked_per_key(df: DataFrame, keys, order=("fetched_at", "response_id"),
                   tiebreak=("pos",)) -> DataFrame:
    """All rows with their ``RANK`` within the key: 1 for the one that ``latest_per_key`` keeps."""
    keys = [keys] if isinstance(keys, (str, Column)) else list(keys)
    ordering = [F.col(c).desc_nulls_last() for c in order]
    ordering += [F.col(c).asc_nulls_last() for c in tiebreak if c in df.columns]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn(RANK, F.row_number().over(w))


def latest_per_key(df: DataFrame, keys, order=("fetched_at", "response_id"),
                   tiebreak=("pos",)) -> DataFrame:
    """Keep, per key, the row with the largest ``order`` (later fetch, then larger id).

    ``tiebreak`` columns (ascending) settle rows that tie on ``order``, such as
    two records for one key inside one response; missing columns are skipped.
    """
    return ranked_per_key(df, keys, order, tiebreak).filter(F.col(RANK) == 1).drop(RANK)
