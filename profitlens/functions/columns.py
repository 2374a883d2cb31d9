"""Reusable column expressions.

Each function returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ColumnOrName = Column | str

# Money travels as exact decimals inside a plan and becomes double at the output.
MONEY = DecimalType(18, 4)

# Placeholder hashed in place of NULL by surrogate keys (matches the common
# warehouse convention so keys agree across engines).
SURROGATE_NULL_TOKEN = "_dbt_utils_surrogate_key_null_"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: ColumnOrName) -> Column:
    """Money text such as ``"12.50"`` as an exact decimal; blank or malformed text is NULL."""
    return _col(c).try_cast(MONEY)


def as_double(c: ColumnOrName) -> Column:
    return _col(c).cast("double")


def div0(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den``, or 0 when the denominator is 0 or either side is NULL."""
    return F.coalesce(F.try_divide(_col(num).cast("double"), _col(den).cast("double")), F.lit(0.0))


def safe_divide(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den``, or NULL when the denominator is 0 or either side is NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def safe_add(*cols: ColumnOrName) -> Column:
    """Row-wise sum treating NULL as 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(_col(c), F.lit(0)) for c in cols])


def safe_subtract(*cols: ColumnOrName) -> Column:
    """First column minus the rest, treating NULL as 0."""
    parts = [F.coalesce(_col(c), F.lit(0)) for c in cols]
    return reduce(lambda a, b: a - b, parts)


def surrogate_key(*cols: ColumnOrName, null_token: str = SURROGATE_NULL_TOKEN) -> Column:
    """Lower-case hex MD5 of the columns as text joined by ``-``; NULL hashes as ``null_token``."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(null_token)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def equal_width_bucket(c: ColumnOrName, lo: float, hi: float, n: int) -> Column:
    """Bucket 1..n over [lo, hi); 0 below the range and n + 1 at or above ``hi``."""
    return F.width_bucket(_col(c).cast("double"), F.lit(float(lo)), F.lit(float(hi)), F.lit(int(n))).cast("int")


EARTH_RADIUS_MI = 3961.0
KM_PER_MILE = 1.60934


def haversine_distance(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName, unit: str = "mi"
) -> Column:
    """Great-circle distance in miles (``unit='mi'``) or kilometres (``'km'``)."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', got {unit!r}")
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    miles = F.lit(2 * EARTH_RADIUS_MI) * F.asin(F.sqrt(a))
    return miles * F.lit(KM_PER_MILE) if unit == "km" else miles


def url_host(c: ColumnOrName) -> Column:
    """Traffic host: schemes removed, cut at the first ``/`` and then at ``?``; port and case kept."""
    s = _col(c)
    for scheme in ("android-app://", "http://", "https://"):
        s = F.replace(s, F.lit(scheme), F.lit(""))
    s = F.substring_index(s, "/", 1)
    return F.substring_index(s, "?", 1)


def url_path(c: ColumnOrName) -> Column:
    """Landing path without a leading slash, up to ``?``.

    ``host?x`` gives ``''``, a bare host returns itself, and a fragment stays.
    """
    s = _col(c)
    for scheme in ("http://", "https://"):
        s = F.replace(s, F.lit(scheme), F.lit(""))
    slash = F.instr(s, "/")
    pos = F.when(slash > 0, slash).otherwise(F.instr(s, "?") - 1)
    tail = F.when(pos < 0, s).otherwise(F.right(s, F.length(s) - pos))
    return F.substring_index(tail, "?", 1)


def url_parameter(c: ColumnOrName, name: str) -> Column:
    """Value of query parameter ``name`` (whole name after ``?`` or ``&``), up to the next ``&``.

    NULL when absent or empty; the value is not decoded.
    """
    pattern = r"[?&]" + re.escape(name) + r"=([^&]*)"
    value = F.regexp_extract(_col(c), pattern, 1)
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(F.nullif(value, F.lit("")))


def normalized(c: ColumnOrName) -> Column:
    """Trimmed, lower-cased text for comparing free-form type names."""
    return F.lower(F.trim(_col(c)))


def blank_to_null(c: ColumnOrName) -> Column:
    """Exactly empty text becomes NULL; spaces are kept."""
    return F.nullif(_col(c), F.lit(""))


def slugify(value: str) -> str:
    """Column-name slug: lower case, runs of spaces or dashes as ``_``, other symbols dropped,
    and a leading digit prefixed with ``_``."""
    s = re.sub(r"[ -]+", "_", value.lower())
    s = re.sub(r"[^a-z0-9_]+", "", s)
    if s[:1].isdigit():
        s = "_" + s
    return s


def utc_midnight_seconds(day: ColumnOrName) -> Column:
    """Seconds from the epoch to the day's midnight UTC."""
    return F.unix_seconds(F.to_timestamp(_col(day)))
