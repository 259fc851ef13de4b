"""Chat formatting of logged conversations, without the snapshots of their earlier states.

Systems that log a conversation after every turn leave each of its beginnings
as a conversation of its own.  A rolling hash over the turns identifies every
beginning; a conversation whose whole hash is a beginning of a longer one is
dropped by an anti-join, and of equal conversations the first stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Text around a turn: {role} and {text} are filled in.
TURN = "<|im_start|>{role}\n{text}<|im_end|>\n"


def rendered_turn(template: str, role: Column, text: Column) -> Column:
    before, rest = template.split("{role}")
    between, after = rest.split("{text}")
    return F.concat(F.lit(before), role, F.lit(between), text, F.lit(after))


def format_conversations(turns: DataFrame, template: str = TURN) -> DataFrame:
    """One row per maximal conversation: conv_id, n_turns, snapshots, text.

    ``turns`` holds conv_id, turn, role and text; other columns are ignored.
    Turns are ordered by number, NULL last, then by role and text; exact
    repeats of a turn count once.  A NULL role reads ``unknown``, a NULL text
    is empty, and rows without conv_id are left out.  ``snapshots`` counts the
    equal conversations that this row stands for, itself included.
    """
    clean = (turns.filter("conv_id is not null")
             .select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
             .distinct())
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    placed = clean.withColumn("place", F.row_number().over(order))
    # hashes that know their place, combined over all turns so far; two of them make 128 bits
    lane = lambda salt: F.bit_xor(F.xxhash64(F.lit(salt), "place", "role", "text")).over(
        Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    rolling = placed.select("conv_id", "place", F.struct(F.col("place").alias("n"), lane(1).alias("a"), lane(2).alias("b")).alias("prefix"),
                            F.lead("place").over(Window.partitionBy("conv_id").orderBy("place")).isNotNull().alias("goes_on"))
    beginnings = rolling.filter("goes_on").select("prefix").distinct()
    whole = (rolling.filter("not goes_on").groupBy("prefix")
             .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("snapshots")))
    maximal = whole.join(beginnings, "prefix", "left_anti").select("conv_id", F.col("prefix.n").cast("long").alias("n_turns"), "snapshots")
    turn = F.struct("place", rendered_turn(template, F.col("role"), F.col("text")).alias("text"))
    return (placed.join(maximal, "conv_id").groupBy("conv_id", "n_turns", "snapshots")
            .agg(F.array_join(F.sort_array(F.collect_list(turn))["text"], "").alias("text")))
