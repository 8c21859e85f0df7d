"""Collapsing typed episodes into stays (spells).

A spell is the episodes sharing (hesid, spell), ordered by epiorder, then
epiend, admidate, admimeth, admiage and classpat, ascending with NULLs first.
The first episode gives the admission attributes (admiage, admidate as
spelstart, admimeth, classpat; a NULL is kept, never skipped) and the last
episode gives the discharge time spelend, even when an earlier episode ends
later.  speldur counts calendar days from spelstart to spelend and may be
negative.  A spell whose episodes carry several resource-group codes yields
one row per distinct code, each priced for the whole stay.

Plan: a single ``groupBy(hesid, spell)``.  The first and last episodes are the
``min`` and ``max`` of a struct whose field order is the episode order
(struct comparison puts NULL fields first, exactly the required order), and
the codes are a set.  All three aggregates combine map-side, so a patient or
spell with very many rows is pre-aggregated before the shuffle instead of
landing whole in one task; the code set per spell is bounded by the number
of distinct resource-group codes.  Exact repeated episode rows cannot change
any of the three aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellpay.functions.payment import length_of_stay
from spellpay.schemas import SPELL_COLUMNS

SPELL_KEY = ("hesid", "spell")
# Episode order within a spell; the fields also carry the values taken from it.
EPISODE_ORDER = ("epiorder", "epiend", "admidate", "admimeth", "admiage", "classpat")


def build_spells(episodes: DataFrame, **totals: Column) -> DataFrame:
    """One row per (hesid, spell, HRGcode) from valid typed episodes.

    totals are further aggregates over each stay's episodes, added as columns.
    """
    order = F.struct(*EPISODE_ORDER)
    per_spell = episodes.groupBy(*SPELL_KEY).agg(
        F.min(order).alias("first"),
        F.max(order).alias("last"),
        F.collect_set("HRGcode").alias("codes"),
        *(total.alias(name) for name, total in totals.items()),
    )
    return per_spell.select(
        "spell",
        "hesid",
        F.explode("codes").alias("HRGcode"),
        F.col("first.admiage").alias("admiage"),
        F.col("first.admidate").alias("spelstart"),
        F.col("last.epiend").alias("spelend"),
        length_of_stay(F.col("first.admidate"), F.col("last.epiend")).alias("speldur"),
        F.col("first.admimeth").alias("admimeth"),
        F.col("first.classpat").alias("classpat"),
        *totals,
    ).select(*SPELL_COLUMNS, *totals)


def spell_ends(spells: DataFrame) -> DataFrame:
    """One row per (hesid, spell) with its start, end and stay length."""
    return spells.select("hesid", "spell", "spelstart", "spelend", "speldur").dropDuplicates(
        list(SPELL_KEY)
    )
