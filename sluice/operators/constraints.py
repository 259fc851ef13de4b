"""Table contracts enforced explicitly: Parquet itself checks no constraint.

Each check returns every input row with ``passed`` and an ordered
``violations`` array, so passing and rejected rows come from one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.clean import violated
from sluice.operators.diagnose import orphan_flags
from sluice.operators.keys import later_occurrence_flags


def not_null(col: str) -> tuple[str, Column]:
    return (f"{col}_not_null", F.col(col).isNull())


def fails(name: str, predicate: Column) -> tuple[str, Column]:
    """A CHECK constraint; a NULL predicate passes, as in SQL."""
    return (name, F.coalesce(predicate, F.lit(False)))


def check_columns(df: DataFrame, rules: list[tuple[str, Column]], keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``passed`` and the ordered names of failed rules."""
    v = violated(rules)
    return df.select(*keep, (F.size(v) == 0).alias("passed"), v.alias("violations"))


def check_unique(df: DataFrame, keys: dict[str, str], order_by, keep: list[str]) -> DataFrame:
    """Uniqueness per key: a row fails when an earlier row (by ``order_by``) has the same non-NULL key."""
    flags = later_occurrence_flags(df.select(*dict.fromkeys([*keep, *keys.values(), *df.columns])),
                                   {f"_dup{i}": k for i, k in enumerate(keys.values())}, order_by)
    v = F.array_compact(F.array(*[F.when(F.col(f"_dup{i}"), F.lit(name)) for i, name in enumerate(keys)]))
    return flags.select(*keep, (F.size(v) == 0).alias("passed"), v.alias("violations"))


def check_references(df: DataFrame, references: dict[str, tuple[str, DataFrame]], keep: list[str]) -> DataFrame:
    """Foreign keys: a non-NULL key must exist among the parent keys; NULL passes."""
    flagged = orphan_flags(df, {fk: parents for fk, (_, parents) in references.items()})
    v = F.array_compact(F.array(*[F.when(F.col(fk).isNotNull() & F.col(f"{fk}_orphan"), F.lit(name))
                                  for fk, (name, _) in references.items()]))
    return flagged.select(*keep, (F.size(v) == 0).alias("passed"), v.alias("violations"))
