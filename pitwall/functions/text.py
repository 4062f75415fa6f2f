"""Parsing of the text fields the feeds pass through: lap times, distances, dates, names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Text without leading and trailing white space (any Unicode white space, not only blanks)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


# 'm:ss.fff' (minutes, then seconds) or 'ss.fff' (seconds only).
_LAP = r"^(?:(\d+):)?(\d+(?:\.\d+)?)$"


def lap_seconds(c) -> Column:
    """Seconds from a lap time 'm:ss.fff' or 'ss.fff'; null for other text."""
    t = trim_ws(c)
    ok = t.rlike(_LAP)
    minutes = F.regexp_extract(t, _LAP, 1)
    seconds = F.regexp_extract(t, _LAP, 2).try_cast("double")
    mins = F.when(minutes == "", F.lit(0.0)).otherwise(minutes.try_cast("double"))
    return F.when(ok, mins * 60.0 + seconds)


# '305.066 km' or '5412 m', any case, surrounding spaces ignored.
_DIST = r"^([0-9]+(?:\.[0-9]+)?|\.[0-9]+)\s*(km|m)$"


def distance_km(c) -> Column:
    """Kilometres from distance text 'N km' or 'N m'; null for other text."""
    t = F.lower(trim_ws(c))
    value = F.regexp_extract(t, _DIST, 1).try_cast("double")
    unit = F.regexp_extract(t, _DIST, 2)
    return F.when(t.rlike(_DIST), F.when(unit == "km", value).otherwise(value / 1000.0))


_YMD = r"^(\d{4})-(\d{2})-(\d{2})$"


def ymd_date(c) -> Column:
    """Date from trimmed 'YYYY-MM-DD' text; null for anything else (or an impossible date)."""
    t = trim_ws(c)
    return F.when(t.rlike(_YMD), F.try_to_date(t, "yyyy-MM-dd"))


_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
_EPOCH = "1970-01-01 00:00:00"


def iso_instant_utc(c) -> Column:
    """UTC wall-clock timestamp (timestamp_ntz) of 'YYYY-MM-DDThh:mm:ss+hh:mm' text.

    The text carries its own offset, so the instant it names does not depend on
    the session time zone; the result is that instant written in UTC.
    Unreadable text gives null.
    """
    t = trim_ws(c)
    instant = F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    seconds = (F.unix_micros(instant) / F.lit(1_000_000)).cast("decimal(18,6)")
    utc = F.lit(_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.when(t.rlike(_ISO) & instant.isNotNull(), utc)


def _normal_forms(names: pd.Series) -> pd.Series:
    def norm(x):
        if x is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", x).casefold().split())
    return names.map(norm)


def name_normal_form(c) -> Column:
    """Unicode NFKC, case folded, trimmed, inner white-space runs made one space.

    Spark has no Unicode normalisation function, so this small step runs as an
    Arrow-batched pandas UDF.
    """
    return F.pandas_udf(_normal_forms, "string")(_col(c))
