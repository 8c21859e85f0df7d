"""Every payment total that a stay ever had on record, and from when to when.

Extracts are recorded one after another, each replacing the one before.  An extract's folder holds the runs
that it ended and the totals then on record, each with the day from which it has been.  A marker written last makes the
extract count, so a stop leaves the history as it was, and recording the latest extract again gives
the same history.  What is read for an extract is the totals on record, not all of the past.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spellpay.operators import pricing, spells
from spellpay.streaming.store import SPELL_KEY, read_or_empty

TOTAL = "decimal(38,4)"
RUN_SCHEMA = f"hesid long, spell short, total_payment {TOTAL}, recorded_from date, recorded_to date"


def payment_totals(episodes: DataFrame, rate_card: DataFrame, rate_rows_bound: int | None = None) -> DataFrame:
    """(hesid, spell, total_payment) of the stays with a recorded payment, from valid typed episodes."""
    priced = pricing.price_spells_bounded(spells.build_spells(episodes), rate_card, rate_rows_bound=rate_rows_bound)
    return pricing.recorded_payments(pricing.counted(priced)).groupBy(*SPELL_KEY).agg(F.sum("final_payment").cast(TOTAL).alias("total_payment"))


class PaymentHistory:
    """The history kept under ``root``, on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def extracts(self) -> list[date]:
        """The days of the recorded extracts, in order."""
        return sorted({r[0] for r in read_or_empty(self.spark, f"{self.root}/recorded", "extract date").collect()})

    def _runs(self, ended: bool) -> DataFrame:
        schema = f"{RUN_SCHEMA}, extract date, ended boolean"
        return read_or_empty(self.spark, f"{self.root}/runs", schema).where(F.col("ended") == ended)

    def record(self, totals: DataFrame, day: date) -> None:
        """Record an extract's totals (hesid, spell, total_payment), one row a stay, as those on record from day on.

        day must not be before the latest extract's; the latest itself may be recorded again.
        """
        known = self.extracts()
        if known and day < known[-1]:
            raise ValueError(f"an extract of {known[-1]} is already recorded")
        earlier = [d for d in known if d < day]
        before = self._runs(False).where(F.col("extract") == (earlier[-1] if earlier else None)).select(
            *SPELL_KEY, F.col("total_payment").alias("was"), "recorded_from"
        )
        today, was, now = F.lit(day), F.col("was"), F.col("total_payment")
        goes_on = F.coalesce(was == now, F.lit(False))

        def run(total: Column, start: Column, end: Column) -> Column:
            return F.struct(total.alias("total_payment"), start.alias("recorded_from"), end.alias("recorded_to"), end.isNotNull().alias("ended"))

        ended = F.when(was.isNotNull() & ~goes_on, run(was, F.col("recorded_from"), today))
        on_record = F.when(now.isNotNull(), run(now, F.when(goes_on, F.col("recorded_from")).otherwise(today), F.lit(None).cast("date")))
        runs = before.join(totals, SPELL_KEY, "full_outer").select(*SPELL_KEY, F.explode(F.array_compact(F.array(ended, on_record))).alias("run"))
        runs.select(*SPELL_KEY, "run.*").write.mode("overwrite").partitionBy("ended").parquet(f"{self.root}/runs/extract={day}")
        if day not in known:
            self.spark.createDataFrame([(day,)], "extract date").coalesce(1).write.mode("append").parquet(f"{self.root}/recorded")

    def rows(self) -> DataFrame:
        """(hesid, spell, total_payment, recorded_from, recorded_to) of all runs; recorded_to is null for those on record."""
        known = self.extracts()
        ended = self._runs(True).where(F.col("extract").isin(known))
        return ended.unionByName(self._runs(False).where(F.col("extract") == (known[-1] if known else None))).drop("extract", "ended")

    def on_record(self, day: date) -> DataFrame:
        """(hesid, spell, total_payment) as they stood on a day."""
        stood = (F.col("recorded_from") <= F.lit(day)) & (F.col("recorded_to").isNull() | (F.col("recorded_to") > F.lit(day)))
        return self.rows().where(stood).select(*SPELL_KEY, "total_payment")
