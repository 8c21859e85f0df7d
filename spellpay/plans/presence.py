"""When patients were in hospital: stays that follow on from one another, beds filled each night, and how long stays last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spellpay.operators import spells
from spellpay.operators.runs import overlapping_runs
from spellpay.plans import pipeline
from spellpay.plans.pipeline import Inputs
from spellpay.plans.quality import FINISHED_EPISODE
from spellpay.plans.reports import PROVIDER_TABLE, TOTAL, UNKNOWN_PROVIDER, stay_providers, typed_providers
from spellpay.sources.readers import table_path


def join_stays(stays: DataFrame, providers: DataFrame) -> DataFrame:
    """Stays of a patient that share a calendar date, also through others, as one row with all their payments.

    stays is as from :func:`pipeline.stay_totals`, providers as from ``stay_providers``.  A stay covers the dates from its start
    to its end, only its start if it ends before.
    """
    first = F.to_date("spelstart")
    covered = stays.join(providers, ["hesid", "spell"], "left").select(
        "hesid", first.alias("first"), F.date_add(F.greatest(first, F.to_date("spelend")), 1).alias("until"), "total_payment", "code"
    )
    runs = overlapping_runs(
        covered,
        ("hesid",),
        F.count(F.lit(1)).alias("spells"),
        F.collect_set("code").alias("codes"),
        F.sum("total_payment").cast(TOTAL).alias("total_payment"),
    )
    end = F.date_sub("until", 1)
    return runs.select(
        "hesid",
        F.col("first").alias("start_date"),
        end.alias("end_date"),
        F.datediff(end, "first").alias("days"),
        "spells",
        F.size("codes").cast("long").alias("providers"),
        F.col("total_payment").cast(TOTAL).alias("total_payment"),
    )


def continuous_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each time a patient was in hospital, from entering to leaving, whatever transfers lie between."""
    providers = stay_providers(spark.read.parquet(table_path(data_dir, PROVIDER_TABLE)))
    return join_stays(pipeline.stay_totals(Inputs.from_dir(spark, data_dir)), providers)


def episode_nights(episodes: DataFrame) -> DataFrame:
    """(hesid, spell, epiorder, first, until): the nights of each stay by the episode under way.

    That is the highest-numbered one that has started by the night, or the stay's lowest-numbered one
    before any has.  Nights run from the stay's start up to its end, and an episode may have several spans.
    """
    order = F.struct(*spells.EPISODE_ORDER)
    # Combined by start date, so a stay is at most a row for each date however many episodes it has.
    days = episodes.groupBy("hesid", "spell", F.to_date("epistart").alias("day")).agg(
        F.min(order).alias("first"), F.max(order).alias("last"), F.max("epiorder").alias("highest"), F.min("epiorder").alias("lowest")
    )
    stay = Window.partitionBy("hesid", "spell")
    by_day = stay.orderBy("day")
    spans = days.select(
        "hesid",
        "spell",
        F.to_date(F.min("first").over(stay)["admidate"]).alias("start"),
        F.to_date(F.max("last").over(stay)["epiend"]).alias("end"),
        F.min("lowest").over(stay).alias("lowest"),
        F.max("highest").over(by_day).alias("under_way"),
        "day",
        F.lag("day").over(by_day).alias("before"),
        F.lead("day").over(by_day).alias("next"),
    )
    from_day = F.struct(F.col("under_way").alias("epiorder"), F.greatest("start", "day").alias("first"), F.least("end", F.coalesce("next", "end")).alias("until"))
    before_any = F.struct(F.col("lowest").alias("epiorder"), F.col("start").alias("first"), F.least("end", "day").alias("until"))
    pieces = F.when(F.col("before").isNull(), F.array(before_any, from_day)).otherwise(F.array(from_day))
    return spans.select("hesid", "spell", F.explode(pieces).alias("s")).select("hesid", "spell", "s.*").where("first < until")


def count_beds(nights: DataFrame, episode_providers: DataFrame) -> DataFrame:
    """(provider_code, night, beds) from spans of nights and typed providers; a patient fills one bed a night.

    Only the changes at the ends of each patient's time with a provider are counted, then added up over the dates, so a
    long stay costs no more than a short one until the nights are listed.
    """
    codes = episode_providers.groupBy("hesid", "spell", "epiorder").agg(F.min("code").alias("code"))
    placed = nights.join(codes, ["hesid", "spell", "epiorder"], "left").select(
        "hesid", F.coalesce("code", F.lit(UNKNOWN_PROVIDER)).alias("provider_code"), "first", "until"
    )
    ends = F.explode(F.array(F.struct(F.col("first").alias("night"), F.lit(1).alias("change")), F.struct(F.col("until").alias("night"), F.lit(-1).alias("change"))))
    changes = (
        overlapping_runs(placed, ("hesid", "provider_code")).select("provider_code", ends.alias("e"))
        .groupBy("provider_code", "e.night").agg(F.sum("e.change").alias("change"))
    )
    order = Window.partitionBy("provider_code").orderBy("night")
    levels = changes.select(
        "provider_code", "night", F.sum("change").over(order).alias("beds"), F.lead("night").over(order).alias("next")
    ).where("beds > 0")
    return levels.select("provider_code", F.explode(F.sequence("night", F.date_sub("next", 1))).alias("night"), "beds")


def beds_occupied_by_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """The beds that each provider had occupied on every night."""
    providers = typed_providers(spark.read.parquet(table_path(data_dir, PROVIDER_TABLE)))
    return count_beds(episode_nights(pipeline.valid_episodes(Inputs.from_dir(spark, data_dir))), providers)


def share_still_in(stays: DataFrame) -> DataFrame:
    """How large a share of each code's stays lasts longer than so many days, though some aren't over yet.

    stays is (HRGcode, speldur, still_in).  A stay not over counts among those in hospital for as long as it is known to
    have lasted (the Kaplan-Meier estimate, with Greenwood's standard error, null once all have left).  One row for each number of days after
    which a stay of the code ended; negative lengths are left out.

    Stays are counted by code and length first, so what a task puts in order is at most a row for each length.
    """
    lengths = stays.where("speldur >= 0").groupBy("HRGcode", F.col("speldur").alias("days")).agg(
        F.count(F.lit(1)).alias("stays"), F.count_if(~F.col("still_in")).alias("discharged")
    )
    order = Window.partitionBy("HRGcode").orderBy("days")
    at_risk = F.sum("stays").over(Window.partitionBy("HRGcode").orderBy(F.desc("days")))
    left, stayed = F.col("discharged"), F.col("at_risk") - F.col("discharged")
    steps = lengths.withColumn("at_risk", at_risk).withColumns({
        # Only at the greatest length can all have left.
        "share": F.when(stayed == 0, 0.0).otherwise(F.exp(F.sum(F.when(stayed > 0, F.log(stayed / F.col("at_risk")))).over(order))),
        "spread": F.when(stayed > 0, F.sum(F.when(stayed > 0, left / (F.col("at_risk") * stayed))).over(order)),
    })
    return steps.where("discharged > 0").select(
        "HRGcode", "days", "at_risk", "discharged", F.col("share").alias("share_longer"), (F.col("share") * F.sqrt("spread")).alias("standard_error")
    )


def stay_length_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each code's stays that last longer than so many days; a stay whose last episode is unfinished isn't over."""
    episodes = pipeline.valid_episodes(Inputs.from_dir(spark, data_dir))
    unfinished = F.coalesce(F.col("epistat") != FINISHED_EPISODE, F.lit(True)).alias("unfinished")
    last = F.max(F.struct(*spells.EPISODE_ORDER, unfinished))["unfinished"]
    return share_still_in(spells.build_spells(episodes, still_in=last))
