"""Cheap estimates at scale: distinct patients, payment and stay quantiles, audit samples.

All three estimators are mergeable sketches that Spark combines map-side,
so no group is ever gathered whole in one task and a very large code or
class costs no more than a small one:

* distinct patients use an HLL sketch (``hll_sketch_agg``), which counts
  exactly while a code has few patients and within about 1% beyond that;
* quantiles use ``percentile_approx`` (a mergeable quantile summary) with a
  rank error of 1 / ``QUANTILE_ACCURACY``;
* the audit sample keeps each payment independently with probability 1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellpay.operators import pricing
from spellpay.plans import pipeline
from spellpay.plans.core import PAYMENT_DETAIL_COLUMNS
from spellpay.plans.pipeline import Inputs

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000
AUDIT_FRACTION = 0.01
AUDIT_SEED = 20170401


def _inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs.from_dir(spark, data_dir)


def approx_patients_by_hrg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per resource-group code over all valid episodes."""
    return (
        pipeline.valid_episodes(_inputs(spark, data_dir))
        .groupBy("HRGcode")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("hesid", HLL_LG_K)).cast("double").alias("approx_patients"))
    )


def approx_payment_quantiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of recorded payments per stay class."""
    quantiles = F.percentile_approx("final_payment", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        pricing.recorded_payments(pipeline.priced_rows(_inputs(spark, data_dir)))
        .groupBy("spell_class")
        .agg(F.count(F.lit(1)).alias("rows"), quantiles.alias("q"))
        .select(
            "spell_class",
            "rows",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


def approx_stay_quantiles_by_hrg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile length of stay per code, as evidence for trim points."""
    quantiles = F.percentile_approx("speldur", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        pipeline.spell_rows(_inputs(spark, data_dir))
        .where(F.col("speldur") >= 0)
        .groupBy("HRGcode")
        .agg(F.count(F.lit(1)).alias("stays"), quantiles.alias("q"))
        .select(
            "HRGcode",
            "stays",
            F.col("q")[0].cast("double").alias("p50_days"),
            F.col("q")[1].cast("double").alias("p90_days"),
        )
    )


def sample_payments_for_audit(
    spark: SparkSession, data_dir: str, fraction: float = AUDIT_FRACTION, seed: int = AUDIT_SEED
) -> DataFrame:
    """A reproducible random sample of recorded payments for manual checking.

    Each row is kept with probability ``fraction``, by a hash of the row, the seed and its
    number among equal rows, so the sample does not depend on how rows are partitioned.
    """
    details = pricing.recorded_payments(pipeline.priced_rows(_inputs(spark, data_dir)))
    copies = details.groupBy(*PAYMENT_DETAIL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    numbered = copies.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    drawn = F.xxhash64(F.lit(seed), "copy", *PAYMENT_DETAIL_COLUMNS).bitwiseAND(0xFFFFFFFF) / float(1 << 32)
    return numbered.where(drawn < fraction).select("spell", "hesid", "HRGcode", "dt_effect", "spell_class", "final_payment")
