"""Reports over the pricing results: totals, mixes, distributions and coverage.

Every report is an aggregation over the priced rows of one pricing run
(recorded payments unless stated otherwise), computed as written.  Grouping
by resource-group code is skew-safe: all aggregates combine map-side before
the shuffle, so a code holding a large share of the stays is pre-summed in
every task.  Windows run only over already-aggregated tables (one row per
code, class or stay length), never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spellpay.functions.cells import INTEGER_PATTERN
from spellpay.functions.classify import NON_ELECTIVE, ORD_ELECTIVE, OTHER, SSEM
from spellpay.functions.payment import AS_WRITTEN, CORRECTED
from spellpay.operators import pricing, rates
from spellpay.plans import pipeline
from spellpay.plans.pipeline import Inputs
from spellpay.sources.readers import table_path

TOTAL = "decimal(38,4)"
TOP_CODES = 20

PRICED = "priced"
QUARANTINED = "quarantined"
OUTSIDE_PERIODS = "outside_periods"
UNKNOWN_CODE = "unknown_code"
STATUSES = (PRICED, QUARANTINED, OUTSIDE_PERIODS, UNKNOWN_CODE)


def _inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs.from_dir(spark, data_dir)


def recorded(inputs: Inputs, mode: str = AS_WRITTEN) -> DataFrame:
    """Recorded payment rows with every spell, rate and payment column."""
    return pricing.recorded_payments(pipeline.priced_rows(inputs, mode))


def _total(c: str | F.Column = "final_payment") -> F.Column:
    return F.sum(c).cast(TOTAL)


def payments_by_hrg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded payments per resource-group code and tariff year."""
    return _payments_by_hrg(recorded(_inputs(spark, data_dir)))


def _payments_by_hrg(rows: DataFrame) -> DataFrame:
    # First per stay within each code and year: the priced rows are already
    # partitioned by stay, so this level needs no shuffle; the second level
    # counts each stay once per code and year.
    per_stay = rows.groupBy("HRGcode", "dt_effect", "hesid", "spell").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("final_payment").alias("_total")
    )
    return (
        per_stay.groupBy("HRGcode", "dt_effect")
        .agg(
            F.sum("_rows").alias("payment_rows"),
            F.count(F.lit(1)).alias("spells"),
            F.sum("_total").cast(TOTAL).alias("total_payment"),
        )
        .withColumn("mean_payment", F.col("total_payment").cast("double") / F.col("payment_rows"))
    )


def top_hrg_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty codes with the largest total payment in each tariff year."""
    per_code = _payments_by_hrg(recorded(_inputs(spark, data_dir)))
    order = Window.partitionBy("dt_effect").orderBy(F.col("total_payment").desc(), F.col("HRGcode").asc())
    return (
        per_code.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= TOP_CODES)
        .select("dt_effect", F.col("rank").cast("int"), "HRGcode", "total_payment")
    )


def payments_by_discharge_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded payments per calendar month of discharge and stay class."""
    return (
        recorded(_inputs(spark, data_dir))
        .groupBy(F.trunc(F.to_date("spelend"), "month").alias("discharge_month"), "spell_class")
        .agg(F.count(F.lit(1)).alias("payment_rows"), _total().alias("total_payment"))
    )


def admission_method_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded payments per admission method (of the stay's first episode) and class."""
    return (
        recorded(_inputs(spark, data_dir))
        .groupBy("admimeth", "spell_class")
        .agg(F.count(F.lit(1)).alias("payment_rows"), _total().alias("total_payment"))
    )


def patient_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded payments and stays per patient."""
    per_stay = (
        recorded(_inputs(spark, data_dir))
        .groupBy("hesid", "spell")
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum("final_payment").alias("_total"))
    )
    return per_stay.groupBy("hesid").agg(
        F.count(F.lit(1)).alias("spells"),
        F.sum("_rows").alias("payment_rows"),
        F.sum("_total").cast(TOTAL).alias("total_payment"),
    )


def stay_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is paid for each stay, across its codes and rate rows."""
    per_code = (
        recorded(_inputs(spark, data_dir))
        .groupBy("hesid", "spell", "HRGcode")
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum("final_payment").alias("_total"))
    )
    return per_code.groupBy("hesid", "spell").agg(
        F.sum("_rows").alias("payment_rows"),
        F.count(F.lit(1)).alias("codes"),
        F.sum("_total").cast(TOTAL).alias("total_payment"),
    )


def payment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base price and long-stay supplement per stay class."""
    return (
        recorded(_inputs(spark, data_dir))
        .groupBy("spell_class")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            _total("base_price").alias("base_total"),
            F.sum("excess_days").cast("bigint").alias("excess_days_total"),
            _total("long_stay_payment").alias("long_stay_total"),
            _total().alias("payment_total"),
        )
    )


def long_stay_excess_by_hrg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code and tariff year, the part of the payment earned by days beyond the trim point."""
    long_stay = F.col("excess_days") > 0
    return (
        recorded(_inputs(spark, data_dir))
        .groupBy("HRGcode", "dt_effect")
        .agg(
            F.count(F.when(long_stay, F.lit(1))).alias("long_stay_rows"),
            F.sum("excess_days").cast("bigint").alias("excess_days_total"),
            _total("long_stay_payment").alias("long_stay_total"),
            _total().alias("payment_total"),
        )
        .where(F.col("long_stay_rows") > 0)
        .withColumn(
            "long_stay_share",
            F.when(
                F.col("payment_total") != 0,
                F.col("long_stay_total").cast("double") / F.col("payment_total").cast("double"),
            ),
        )
    )


def spell_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How matched stays split across classes per tariff year, before and after quarantine."""
    per_class = (
        pipeline.priced_rows(_inputs(spark, data_dir))
        .groupBy("dt_effect", "spell_class")
        .agg(
            F.count(F.lit(1)).alias("matched_rows"),
            F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("recorded_rows"),
        )
    )
    year = Window.partitionBy("dt_effect")
    return per_class.withColumn(
        "share", (F.col("matched_rows") / F.sum("matched_rows").over(year)).cast("double")
    )


def length_of_stay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distribution of length of stay per class over all stays matched to a rate."""
    stays = (
        pipeline.priced_rows(_inputs(spark, data_dir))
        .select("hesid", "spell", "spell_class", "speldur")
        .distinct()
        .groupBy("spell_class", "speldur")
        .agg(F.count(F.lit(1)).alias("stays"))
    )
    running = Window.partitionBy("spell_class").orderBy("speldur").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("spell_class")
    return stays.withColumn(
        "cumulative_share", (F.sum("stays").over(running) / F.sum("stays").over(whole)).cast("double")
    ).select("spell_class", "speldur", "stays", "cumulative_share")


def coverage_rows(inputs: Inputs) -> DataFrame:
    """Each spell row with its pricing status and its recorded / quarantined row counts.

    One broadcast join of the spells to every rate row of their code (any
    year) and one aggregation on the spell row key, which the spells are
    already partitioned by, so no further shuffle is needed.
    """
    spells = pipeline.spell_rows(inputs)
    card = pipeline.rate_card(inputs)
    rate_codes = pricing.guarded_broadcast(
        card.select(F.col("HRGcode").alias("_rate_code"), "dt_effect", "dt_expire", *rates.RATE_VALUE_COLUMNS),
        inputs.sheet_rows(),
    )
    joined = spells.join(rate_codes, spells["HRGcode"] == rate_codes["_rate_code"], "left")
    in_period = (F.col("dt_effect") <= F.col("spelend")) & (F.col("spelend") < F.col("dt_expire"))
    priced = pricing.price_matched(joined.withColumn("_in_period", F.coalesce(in_period, F.lit(False))))
    counts = priced.groupBy(*spells.columns).agg(
        F.count("_rate_code").alias("_code_rows"),
        F.count(F.when(F.col("_in_period"), F.lit(1))).alias("_matched"),
        F.count(F.when(F.col("_in_period") & F.col("reason").isNull(), F.lit(1))).alias("recorded_rows"),
        F.count(F.when(F.col("_in_period") & F.col("reason").isNotNull(), F.lit(1))).alias("quarantined_rows"),
    )
    status = (
        F.when(F.col("_code_rows") == 0, F.lit(UNKNOWN_CODE))
        .when(F.col("_matched") == 0, F.lit(OUTSIDE_PERIODS))
        .when(F.col("recorded_rows") == 0, F.lit(QUARANTINED))
        .otherwise(F.lit(PRICED))
    )
    return counts.withColumn("status", status)


def pricing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spell rows by status (priced, quarantined, outside periods, unknown code) and payment rows."""
    per_status = (
        coverage_rows(_inputs(spark, data_dir))
        .groupBy()
        .agg(
            *[F.count(F.when(F.col("status") == s, F.lit(1))).alias(s) for s in STATUSES],
            F.sum("recorded_rows").alias("_recorded"),
            F.sum("quarantined_rows").alias("_quarantined"),
        )
    )
    payment_rows = {
        PRICED: F.coalesce(F.col("_recorded"), F.lit(0)),
        QUARANTINED: F.coalesce(F.col("_quarantined"), F.lit(0)),
        OUTSIDE_PERIODS: F.lit(0),
        UNKNOWN_CODE: F.lit(0),
    }
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(s).alias("status"),
                    F.col(s).cast("bigint").alias("spell_rows"),
                    payment_rows[s].cast("bigint").alias("payment_rows"),
                )
                for s in STATUSES
            ]
        )
    )
    return per_status.select(stacked.alias("s")).select("s.*")


def unpriced_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stay and code that receives no payment, with the reason."""
    return (
        coverage_rows(_inputs(spark, data_dir))
        .where(F.col("status") != PRICED)
        .select("spell", "hesid", "HRGcode", "spelend", "status")
    )


def _both_modes_priced(inputs: Inputs) -> DataFrame:
    card = rates.build_rate_card_both_modes(inputs.sheets, inputs.periods)
    matched = pricing.match_rates(pipeline.spell_rows(inputs), card, rate_rows_bound=inputs.sheet_rows())
    return pricing.price_matched_both_modes(matched)


def payment_mode_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched stays whose as-written and corrected payments differ."""
    priced = _both_modes_priced(_inputs(spark, data_dir))
    in_range = F.col("admiage").between(0, 255) & F.col("speldur").between(-32768, 32767)
    written, corrected = F.col("final_payment"), F.col("c_final_payment")
    differs = (written.isNull() != corrected.isNull()) | (written != corrected)
    return priced.where(in_range & F.coalesce(differs, F.lit(False))).select(
        "spell",
        "hesid",
        "HRGcode",
        "dt_effect",
        "spell_class",
        written.alias("as_written_payment"),
        corrected.alias("corrected_payment"),
        (corrected - written).cast("decimal(20,4)").alias("difference"),
    )


def payment_totals_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals of a pricing run in both modes, from one pass over the extract."""
    inputs = _inputs(spark, data_dir)
    # A spell row meets every copy of its code's rate row; it is counted with the first.
    copies = Window.partitionBy("HRGcode", "dt_effect").orderBy("HRGcode")
    card = rates.build_rate_card_both_modes(inputs.sheets, inputs.periods).withColumn("copy", F.row_number().over(copies))
    matched = pricing.match_rates(pipeline.spell_rows(inputs), card, rate_rows_bound=inputs.sheet_rows(), how="left")
    priced = pricing.price_matched_both_modes(matched)
    written, corrected = (F.col("dt_effect").isNotNull() & F.col(c).isNull() for c in ("reason", "c_reason"))
    one = priced.agg(
        F.count_if(F.coalesce("copy", F.lit(1)) == 1).alias("spell_rows"),
        F.count("dt_effect").alias("matched_rows"),
        F.count_if(written).alias("w_rows"),
        F.sum(F.when(written, F.col("final_payment"))).alias("w_total"),
        F.count_if(corrected).alias("c_rows"),
        F.sum(F.when(corrected, F.col("c_final_payment"))).alias("c_total"),
    )
    modes = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(mode).alias("mode"),
                    F.col("spell_rows").cast("bigint").alias("spell_rows"),
                    F.col("matched_rows").cast("bigint").alias("matched_rows"),
                    F.col(f"{p}_rows").cast("bigint").alias("priced_rows"),
                    (F.col("matched_rows") - F.col(f"{p}_rows")).cast("bigint").alias("quarantined_rows"),
                    F.coalesce(F.col(f"{p}_total"), F.lit(0)).cast(TOTAL).alias("total_payment"),
                )
                for mode, p in ((AS_WRITTEN, "w"), (CORRECTED, "c"))
            ]
        )
    )
    return one.select(modes.alias("m")).select("m.*")


def reprice_by_both_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stay priced under each yearly rate card, whatever its discharge date."""
    inputs = _inputs(spark, data_dir)
    matched = pipeline.matched_rows(inputs, by_period=False)
    priced = pricing.price_matched(matched)
    return priced.where(F.col("admiage").between(0, 255)).select(
        "spell",
        "hesid",
        "HRGcode",
        rates.period_labels(inputs.periods).alias("sheet_year"),
        "spell_class",
        "final_payment",
    )


def rate_card_year_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each code's prices in both tariff years, with the non-elective change."""
    inputs = _inputs(spark, data_dir)
    card = pipeline.rate_card(inputs).withColumn("_year", rates.period_labels(inputs.periods))

    def agreed(c: str) -> F.Column:
        # The value all rows agree on (NULL counting as a value); NULL when they disagree.
        same = (F.count(c) == 0) | ((F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c)))
        return F.when(same, F.min(c))

    per_year = card.groupBy("HRGcode", "_year").agg(
        F.count(F.lit(1)).alias("rows"), agreed("trf_nelec").alias("nelec"), agreed("trf_oelec").alias("oelec")
    )
    first, second = (p.label for p in inputs.periods[:2])

    def pick(c: str, year: str) -> F.Column:
        return F.max(F.when(F.col("_year") == year, F.col(c)))

    wide = per_year.groupBy("HRGcode").agg(
        F.coalesce(pick("rows", first), F.lit(0)).cast("bigint").alias(f"rows_{first}"),
        F.coalesce(pick("rows", second), F.lit(0)).cast("bigint").alias(f"rows_{second}"),
        pick("nelec", first).alias(f"trf_nelec_{first}"),
        pick("nelec", second).alias(f"trf_nelec_{second}"),
        pick("oelec", first).alias(f"trf_oelec_{first}"),
        pick("oelec", second).alias(f"trf_oelec_{second}"),
    )
    return wide.withColumn(
        "nelec_change", (F.col(f"trf_nelec_{second}") - F.col(f"trf_nelec_{first}")).cast("decimal(20,4)")
    )


PROVIDER_TABLE = "episode_providers"
UNKNOWN_PROVIDER = "unknown"


def typed_providers(episode_providers: DataFrame) -> DataFrame:
    """(hesid, spell, epiorder, code) of text rows (hesid, spell, epiorder, procode); a blank code is null.

    Rows whose numbers do not convert are left out.
    """
    keys = ("hesid", "spell", "epiorder")
    numbers = [
        f"CASE WHEN trim({k}) RLIKE '{INTEGER_PATTERN}' THEN try_cast(trim({k}) AS BIGINT) END AS {k}" for k in keys
    ]
    return episode_providers.selectExpr(*numbers, "nullif(upper(trim(procode)), '') AS code").dropna(subset=list(keys))


def stay_providers(episode_providers: DataFrame) -> DataFrame:
    """The provider of each stay: that of its first episode, by text rows (hesid, spell, epiorder, procode).

    Among several codes of the first episode the smallest counts, blank ones last.
    """
    rows = typed_providers(episode_providers)
    first = F.min(F.struct("epiorder", F.col("code").isNull().alias("blank"), "code"))
    return rows.groupBy("hesid", "spell").agg(first.alias("first")).select("hesid", "spell", "first.code")


def payments_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded payments per provider and tariff year."""
    per_stay = (
        recorded(_inputs(spark, data_dir))
        .groupBy("hesid", "spell", "dt_effect")
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum("final_payment").alias("_total"))
    )
    providers = stay_providers(spark.read.parquet(table_path(data_dir, PROVIDER_TABLE)))
    return (
        per_stay.join(providers, ["hesid", "spell"], "left")
        .groupBy(F.coalesce("code", F.lit(UNKNOWN_PROVIDER)).alias("provider_code"), "dt_effect")
        .agg(
            F.sum("_rows").alias("payment_rows"),
            F.count(F.lit(1)).alias("spells"),
            F.sum("_total").cast(TOTAL).alias("total_payment"),
        )
    )


def stays_beyond_trim_point_by_hrg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code, tariff year and trim point, the share of stays beyond it and their median excess.

    Emergency stays without a short-stay price go by the non-elective trim point, day cases and
    outpatients by none, all others by the elective one.  A placeholder in the sheet is no trim
    point here, while pricing as written reads it as 0; so the corrected values are used.
    """
    inputs = _inputs(spark, data_dir)
    card = rates.build_rate_card_both_modes(inputs.sheets, inputs.periods)
    matched = pricing.match_rates(pipeline.spell_rows(inputs), card, rate_rows_bound=inputs.sheet_rows())
    name = F.when(F.col("spell_class") == NON_ELECTIVE, F.lit("trim_nelec")).when(
        F.col("spell_class").isin(SSEM, ORD_ELECTIVE, OTHER), F.lit("trim_oelec")
    )
    days = F.when(F.col("trim_point") == "trim_nelec", F.col("c_trim_nelec")).when(
        F.col("trim_point") == "trim_oelec", F.col("c_trim_oelec")
    )
    per_stay = (
        matched.withColumn("spell_class", pricing.class_column())
        .withColumn("trim_point", name)
        .withColumn("excess", F.col("speldur").cast("int") - days)
        .where(F.col("excess").isNotNull())
        .groupBy("HRGcode", "dt_effect", "trim_point", "hesid", "spell")
        .agg(F.max("excess").alias("excess"))
    )
    beyond = F.when(F.col("excess") > 0, F.col("excess"))
    return per_stay.groupBy("HRGcode", "dt_effect", "trim_point").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count(beyond).alias("stays_beyond"),
        (F.count(beyond) / F.count(F.lit(1))).alias("share_beyond"),
        F.median(beyond).alias("median_excess_days"),
    )


def payment_changes(earlier: Inputs, later: Inputs) -> DataFrame:
    """Stays whose total payment differs between two extracts, each priced on its own."""
    runs = [recorded(run).select("hesid", "spell", "final_payment", F.lit(k).alias("run")) for k, run in enumerate((earlier, later))]
    totals = (
        runs[0].unionByName(runs[1]).groupBy("hesid", "spell")
        .agg(*(_total(F.when(F.col("run") == k, F.col("final_payment"))).alias(c) for k, c in enumerate(("earlier_total", "later_total"))))
    )
    status = (
        F.when(F.col("earlier_total").isNull(), F.lit("new"))
        .when(F.col("later_total").isNull(), F.lit("withdrawn"))
        .otherwise(F.lit("revised"))
    )
    nothing = F.lit(0).cast(TOTAL)
    difference = F.coalesce("later_total", nothing) - F.coalesce("earlier_total", nothing)
    return totals.where(~F.col("earlier_total").eqNullSafe(F.col("later_total"))).select(
        "hesid", "spell", status.alias("status"), "earlier_total", "later_total", difference.cast(TOTAL).alias("difference")
    )
