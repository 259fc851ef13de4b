"""Reproducible pseudo-random draws.

``rand(seed)`` depends on how rows are split into partitions, so a corrupted
table would change when the cluster changes.  Instead every random decision is
a pure function of a seed, a salt naming the decision, and the row key: the
first 15 hex digits of ``md5("SEED:SALT:KEY")`` read as an integer and divided
by 16**15.  The same seed and row always give the same draw, on any cluster
and in any engine that has md5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 16**15 == 2**60, so scaling by 2**-60 is exact in a double.
INV_HEX15_RANGE = 2.0**-60


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(str(value))


def draw(seed, salt, key: Column) -> Column:
    """Uniform draw in [0, 1) for (seed, salt, key); ``salt`` may be a Column."""
    if isinstance(seed, Column) or isinstance(salt, Column):
        text = F.concat(_as_col(seed), F.lit(":"), _as_col(salt), F.lit(":"), key.cast("string"))
    else:
        text = F.concat(F.lit(f"{seed}:{salt}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint") * F.lit(INV_HEX15_RANGE)


def draw_index(seed, salt, key: Column, n: int) -> Column:
    """Integer draw in 0..n-1: ``floor(u * n)``."""
    return F.floor(draw(seed, salt, key) * F.lit(n)).cast("int")


def draw_int(seed, salt, key: Column, low: int, high: int) -> Column:
    """Integer draw in low..high inclusive."""
    return (F.lit(low) + F.floor(draw(seed, salt, key) * F.lit(high - low + 1))).cast("bigint")


def pick(values, index: Column) -> Column:
    """Element ``index`` (0-based) of a literal list."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + F.lit(1))


def composite_key(*cols: Column) -> Column:
    """Row key made of several columns, joined with ':' in decimal/text form; a NULL field is
    empty, so every field keeps its position."""
    return F.concat_ws(":", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def with_draws(df, seed, key: Column, salts: dict[str, str], n: dict[str, int] | None = None):
    """Add one column per named draw, computed once per row.

    Draws used in several branches of a CASE expression would otherwise be
    re-evaluated in each branch.  ``n`` turns a draw into an index 0..n-1.
    """
    n = n or {}
    cols = {}
    for name, salt in salts.items():
        u = draw(seed, salt, key)
        cols[name] = F.floor(u * F.lit(n[name])).cast("int") if name in n else u
    return df.withColumns(cols)
