"""Random draws that depend only on (seed, column, row key).

``u = first 8 hex digits of md5("<seed>:<column>:<key>") / 2^32`` is uniform on
[0, 1).  Unlike ``rand(seed)``, the value does not change with partitioning or
task retries, so synthesized tables are reproducible on any cluster.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int, column: str, key: Column) -> Column:
    """u in [0, 1) from the md5 of ``seed:column:key``."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(column), key.cast("string")))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / float(2 ** 32)


def chosen(digest: Column, share) -> Column:
    """True for about ``share`` of all rows, given a uniform signed 64-bit ``digest`` of each; for all from 1 on."""
    return digest.cast("double") < (share - F.lit(0.5)) * float(2 ** 64)


def draw_int(seed: int, column: str, key: Column, lo, hi) -> Column:
    """A uniform integer in [lo, hi], bounds included; bounds may be columns."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return (lo_c + F.floor(uniform(seed, column, key) * (hi_c - lo_c + 1))).cast("long")


def draw_amount(seed: int, column: str, key: Column, lo, hi) -> Column:
    """A uniform amount with 2 places in [lo, hi] (drawn in cents)."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    cents = draw_int(seed, column, key, F.round(lo_c * 100).cast("long"), F.round(hi_c * 100).cast("long"))
    return (cents / 100.0).cast("double")


def draw_weighted(seed: int, column: str, key: Column, values: Sequence, weights: Sequence[float] | None = None) -> Column:
    """One of ``values`` (``None`` allowed), uniformly or by ``weights``."""
    weights = list(weights) if weights is not None else [1.0] * len(values)
    total = float(sum(weights))
    u = uniform(seed, column, key)
    acc, expr = 0.0, None
    for v, w in zip(values[:-1], weights[:-1]):
        acc += w / total
        lit = F.lit(v)
        expr = F.when(u < acc, lit) if expr is None else expr.when(u < acc, lit)
    last = F.lit(values[-1])
    return last if expr is None else expr.otherwise(last)


def draw_date(seed: int, column: str, key: Column, start: dt.date, end: dt.date) -> Column:
    """A uniform date in [start, end]."""
    span = (end - start).days
    return F.date_add(F.lit(start), draw_int(seed, column, key, 0, span).cast("int"))


def draw_time_in_day(seed: int, column: str, key: Column, day: Column) -> Column:
    """A timestamp uniform within ``day`` (microsecond resolution)."""
    micros = draw_int(seed, column, key, 0, 86_400_000_000 - 1)
    return F.timestamp_add("MICROSECOND", micros, day.cast("timestamp_ntz"))
