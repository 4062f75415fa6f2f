"""Typed reads of JSON leaves that were parsed as text.

Feeds send numbers either as JSON numbers or as quoted text ("25", "12.5"), and
now and then as other text ("n/a"). Leaves are parsed as strings (a JSON number
arrives as its literal text), then converted here: numeric text becomes a
number, anything else becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.functions.text import trim_ws

# A JSON-style number (ASCII digits), with optional surrounding white space.
NUMERIC_TEXT = r"(?U)^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

_LONG_MAX = 9.2e18


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_double(c) -> Column:
    """Double from a JSON number or numeric text; null for anything else."""
    c = _col(c)
    # The plain cast covers nearly every value; only text padded with
    # non-ASCII white space takes the slower trimming path.
    return F.when(c.rlike(NUMERIC_TEXT), F.coalesce(c.try_cast("double"), trim_ws(c).try_cast("double")))


def json_long(c) -> Column:
    """Bigint from a JSON integer or integral numeric text ("25", "25.0").

    A fractional value is not an integer and gives null, as does other text.
    """
    c = _col(c)
    # Integer text casts directly (no pattern match needed: the cast accepts
    # only an optional sign and digits); other numeric text must be integral.
    d = trim_ws(c).try_cast("double")
    integral = F.when(
        c.rlike(NUMERIC_TEXT) & (F.abs(d) < F.lit(_LONG_MAX)) & (d == F.floor(d)),
        d.cast("bigint"),
    )
    return F.coalesce(c.try_cast("bigint"), integral)


def json_kind(v) -> Column:
    """JSON kind of a variant leaf: integer, number, string, boolean, array, object or null.

    A missing key (SQL null) and a JSON null both report ``null``. ``integer`` is
    a number written without fraction or exponent.
    """
    v = _col(v)
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit("null"))
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(r"^DECIMAL\(\d+,0\)$"), F.lit("integer"))
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("number"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lower(t))
    )
