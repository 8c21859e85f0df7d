"""Resource-group codes: what an unknown one was likely meant to be, and which follow one another in a patient's stays."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spellpay.operators import pricing
from spellpay.plans import pipeline
from spellpay.plans.pipeline import Inputs
from spellpay.sources import sinks

#: Most single-character slips (one put in, left out or replaced) between an unknown code and its suggestion.
MOST_SLIPS = 2
#: Share of all patients with a sequence from which it counts as frequent, and the longest sequence looked for.
FREQUENT_SHARE = 0.005
LONGEST_SEQUENCE = 3


def _shortened(code: Column) -> Column:
    """All strings that a code becomes when one character is left out."""
    positions = F.filter(F.sequence(F.lit(0), F.length(code)), lambda i: i > 0)
    return F.transform(positions, lambda i: F.concat(F.substring(code, F.lit(1), i - 1), F.substring(code, i + 1, F.length(code))))


def _stems(code: Column, slips: int) -> Column:
    """A code and what is left of it without up to ``slips`` of its characters.

    Two codes at most that many slips apart have a stem in common.
    """
    level, stems = F.array(code), F.array(code)
    for _ in range(slips):
        level = F.array_distinct(F.flatten(F.transform(level, _shortened)))
        stems = F.array_union(stems, level)
    return stems


def near_codes(unknown: DataFrame, known: DataFrame, slips: int = MOST_SLIPS) -> DataFrame:
    """(HRGcode, near_code, slips, spells) for each unknown code and known one at most ``slips`` apart.

    unknown has distinct HRGcode, known distinct HRGcode and spells.  Codes meet by their stems, so none is compared
    with all others.
    """
    left = unknown.select("HRGcode", F.explode(_stems(F.col("HRGcode"), slips)).alias("stem"))
    right = known.select(F.col("HRGcode").alias("near_code"), "spells", F.explode(_stems(F.col("HRGcode"), slips)).alias("stem"))
    apart = F.levenshtein("HRGcode", "near_code")
    return left.join(right, "stem").drop("stem").distinct().withColumn("slips", apart).where(F.col("slips") <= slips)


def likely_hrg_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each episode code that no yearly sheet prices, the priced code it was most likely meant to be.

    That is the one the fewest slips away; of several, the one with most stays, then the first in order.  ``candidates`` counts
    the priced codes within ``MOST_SLIPS``; without any, the suggestion is null.
    """
    inputs = Inputs.from_dir(spark, data_dir)
    used = pipeline.valid_episodes(inputs).where("HRGcode IS NOT NULL").groupBy("HRGcode").agg(F.count_distinct("hesid", "spell").alias("spells"))
    priced = pipeline.rate_card(inputs).select("HRGcode").distinct().withColumn("priced", F.lit(True))
    # One row for each code, small beside the extract, which is read once.
    codes = sinks.written_once(
        used.join(priced, "HRGcode", "full_outer").select("HRGcode", F.coalesce("spells", F.lit(0)).alias("spells"), F.col("priced").isNotNull().alias("priced")),
        "likely_hrg_codes",
    )
    unknown = codes.where(~F.col("priced")).select("HRGcode", "spells")
    near = near_codes(unknown.drop("spells"), codes.where("priced").drop("priced"))
    best = near.groupBy("HRGcode").agg(
        F.min(F.struct("slips", -F.col("spells"), "near_code")).alias("best"), F.count(F.lit(1)).alias("candidates")
    )
    return unknown.join(best, "HRGcode", "left").select(
        "HRGcode",
        "spells",
        F.col("best.near_code").alias("likely_code"),
        F.col("best.slips").alias("slips"),
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
    )


def frequent_sequences(stays: DataFrame, share: float = FREQUENT_SHARE, longest: int = LONGEST_SEQUENCE) -> DataFrame:
    """(codes, patients) of the code sequences that at least ``share`` of all patients have, and never just one patient.

    stays is (hesid, HRGcode, day).  A patient has a sequence if stays with its codes start on ever later days, whatever
    lies between.  Sequences grow a code at a time, and only frequent ones grow, since no longer one can be more frequent.

    A patient is a row for each frequent code, with the dates of its stays, and a row for each frequent sequence, with the
    earliest day by which it can be complete.  So a patient id shared by very many people makes no more rows than
    those codes and sequences allow.
    """
    least = max(2, math.ceil(share * stays.agg(F.count_distinct("hesid")).first()[0]))

    found = []

    def frequent(rows: DataFrame) -> DataFrame:
        """The rows, one a patient and sequence, of frequent sequences, which are added to those found."""
        rows = sinks.written_once(rows, "frequent_sequences")
        counts = sinks.written_once(rows.groupBy("codes").agg(F.count(F.lit(1)).alias("patients")).where(F.col("patients") >= least), "frequent_sequences")
        found.append(counts)
        # Few sequences are frequent; sent to the rows, a very common one doesn't gather its patients in one task.
        return rows.join(pricing.guarded_broadcast(counts.select("codes"), counts.count()), "codes", "left_semi")

    dated = stays.where("HRGcode IS NOT NULL AND day IS NOT NULL").groupBy("hesid", "HRGcode").agg(F.sort_array(F.collect_set("day")).alias("days"))
    single = frequent(dated.select("hesid", F.array("HRGcode").alias("codes"), F.col("days")[0].alias("reached"), "days"))
    steps = single.select("hesid", F.col("codes")[0].alias("next"), "days")
    level = single.drop("days")
    for _ in range(longest - 1):
        later = F.get(F.filter("days", lambda day: day > F.col("reached")), F.lit(0))
        grown = level.join(steps, "hesid").select("hesid", F.concat("codes", F.array("next")).alias("codes"), later.alias("reached"))
        level = frequent(grown.where("reached IS NOT NULL"))
    return reduce(DataFrame.unionByName, found)


def frequent_code_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes that often follow one another in the stays of a patient, with the number of patients."""
    stays = pipeline.spell_rows(Inputs.from_dir(spark, data_dir)).select("hesid", "HRGcode", F.to_date("spelstart").alias("day"))
    return frequent_sequences(sinks.written_once(stays, "frequent_sequences"))
