"""The pricing pipeline as lazy DataFrames over a folder of raw input tables.

:class:`Inputs` reads the raw extract and sheets once; each stage function
builds on it and returns a DataFrame, computed only by an action.  Later
stages reuse earlier ones, so a report shares one logical plan with the
pricing run and Catalyst prunes what it does not need.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellpay.functions.payment import AS_WRITTEN
from spellpay.operators import conform, pricing, rates, spells
from spellpay.sources.readers import DEFAULT_PERIODS, RatePeriod, read_episodes, read_sheets


class Inputs:
    """The raw episode extract and the tagged raw sheets of one pricing run.

    Each input is read on first use, so a query touching only the sheets
    never opens the extract.
    """

    def __init__(
        self,
        episodes: Callable[[], DataFrame] | DataFrame,
        sheets: Callable[[], DataFrame] | DataFrame,
        periods: tuple[RatePeriod, ...] = DEFAULT_PERIODS,
    ):
        self._episodes = episodes
        self._sheets = sheets
        self.periods = periods
        self._sheet_rows: int | None = None

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "Inputs":
        return cls(lambda: read_episodes(spark, data_dir), lambda: read_sheets(spark, data_dir))

    @cached_property
    def episodes(self) -> DataFrame:
        return self._episodes if isinstance(self._episodes, DataFrame) else self._episodes()

    @cached_property
    def sheets(self) -> DataFrame:
        return self._sheets if isinstance(self._sheets, DataFrame) else self._sheets()

    def sheet_rows(self) -> int:
        """Raw sheet rows: an upper bound on the rate card's rows (a metadata-only count)."""
        if self._sheet_rows is None:
            self._sheet_rows = self.sheets.count()
        return self._sheet_rows


def checked_episodes(inputs: Inputs) -> DataFrame:
    return conform.check_episodes(inputs.episodes)


def valid_episodes(inputs: Inputs, strict: bool = False) -> DataFrame:
    return conform.conform_episodes(inputs.episodes, strict=strict)


def rate_card(inputs: Inputs, mode: str = AS_WRITTEN) -> DataFrame:
    return rates.build_rate_card(inputs.sheets, inputs.periods, mode)


def spell_rows(inputs: Inputs, strict: bool = False) -> DataFrame:
    return spells.build_spells(valid_episodes(inputs, strict))


def matched_rows(inputs: Inputs, mode: str = AS_WRITTEN, strict: bool = False, by_period: bool = True) -> DataFrame:
    """Spell rows joined to their rate rows, the broadcast guarded by the sheet row bound."""
    return pricing.match_rates(
        spell_rows(inputs, strict), rate_card(inputs, mode), by_period=by_period, rate_rows_bound=inputs.sheet_rows()
    )


def priced_rows(inputs: Inputs, mode: str = AS_WRITTEN, strict: bool = False) -> DataFrame:
    """Every (spell row, matching rate row) with class, payment parts and reason."""
    return pricing.price_matched(matched_rows(inputs, mode, strict), mode)


def stay_totals(inputs: Inputs) -> DataFrame:
    """One row (hesid, spell, spelstart, spelend, admimeth, total_payment) for each stay; the total is null without recorded payment."""
    matched = pricing.match_rates(spell_rows(inputs), rate_card(inputs), rate_rows_bound=inputs.sheet_rows(), how="left")
    paid = F.col("dt_effect").isNotNull() & F.col("reason").isNull()
    # A stay's rows differ in their code and rates only.
    return pricing.price_matched(matched).groupBy("hesid", "spell").agg(
        *(F.min(c).alias(c) for c in ("spelstart", "spelend", "admimeth")),
        F.sum(F.when(paid, F.col("final_payment"))).cast("decimal(38,4)").alias("total_payment"),
    )
