"""Interval operators over a patient's stays, without pairing every stay with every other.

A stay is the half-open interval [spelstart, spelend).  Pairs are found by
keying intervals on calendar weeks: a probe row meets only the intervals that
cover (or end inside) the weeks it looks at, so the work follows the number
of a patient's stays in progress around the probe, not the square of all
its stays.  Long stays are keyed on blocks of many weeks, so that one without
a real end date gives some hundred rows at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def week_start(day: Column) -> Column:
    """The Monday on or before a date (no time zone involved)."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def weeks_between(first: Column, last: Column) -> Column:
    """Array of the week starts from the week of ``first`` to the week of ``last``."""
    return F.sequence(week_start(first), week_start(last), F.expr("INTERVAL 7 DAYS"))


#: Weeks in a block of each level; a stay goes to the first level where it spans few blocks.
BLOCK_WEEKS = (1, 64, 4096)


def _week_number(day: Column) -> Column:
    return F.floor((F.unix_date(day) + 3) / 7)


def _blocks(first: Column, last: Column) -> Column:
    """The (level, block) keys of a stay's weeks."""

    def keys(level: int) -> Column:
        weeks = BLOCK_WEEKS[level]
        blocks = F.sequence(F.floor(first / weeks), F.floor(last / weeks))
        return F.transform(blocks, lambda block: F.struct(F.lit(level).alias("level"), block.alias("block")))

    spanned = last - first
    return F.when(spanned < BLOCK_WEEKS[1], keys(0)).when(spanned < BLOCK_WEEKS[2], keys(1)).otherwise(keys(2))


def overlapping_pairs(stays: DataFrame) -> DataFrame:
    """Pairs of one patient's stays that overlap in time.

    A pair overlaps when each starts strictly before the other ends, so the
    later start lies inside the other stay.  Each stay is probed in the week it
    starts, once for each level of blocks, against the stays covering that week.  No patient's stays
    are paired all against all: a probe meets only the stays in progress that
    week, and each overlapping pair is found exactly once (in the week of its
    later start).

    ``stays`` has one row per (hesid, spell) with spelstart and spelend.
    Returns hesid, spell_a (the smaller spell number), spell_b and
    overlap_days (calendar days from the later start to the earlier end).
    """
    probe = stays.select(
        "hesid",
        F.col("spell").alias("p_spell"),
        F.col("spelstart").alias("p_start"),
        F.col("spelend").alias("p_end"),
        F.explode(
            F.array(
                *(
                    F.struct(F.lit(level).alias("level"), F.floor(_week_number(F.to_date("spelstart")) / weeks).alias("block"))
                    for level, weeks in enumerate(BLOCK_WEEKS)
                )
            )
        ).alias("at"),
    ).select("*", "at.*").drop("at")
    covering = stays.where(F.col("spelend") > F.col("spelstart")).select(
        "hesid",
        F.col("spell").alias("q_spell"),
        F.col("spelstart").alias("q_start"),
        F.col("spelend").alias("q_end"),
        F.explode(_blocks(_week_number(F.to_date("spelstart")), _week_number(F.to_date("spelend")))).alias("at"),
    ).select("*", "at.*").drop("at")
    later_start = (F.col("q_start") < F.col("p_start")) | (
        (F.col("q_start") == F.col("p_start")) & (F.col("q_spell") < F.col("p_spell"))
    )
    pairs = probe.join(covering, ["hesid", "level", "block"]).where(
        later_start
        & (F.col("q_spell") != F.col("p_spell"))
        & (F.col("p_start") < F.col("q_end"))
        & (F.col("q_start") < F.col("p_end"))
    )
    return pairs.select(
        "hesid",
        F.least("p_spell", "q_spell").alias("spell_a"),
        F.greatest("p_spell", "q_spell").alias("spell_b"),
        F.datediff(F.to_date(F.least("p_end", "q_end")), F.to_date("p_start")).alias("overlap_days"),
    )
