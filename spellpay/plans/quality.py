"""Data-quality reports on the raw extract, the typed episodes and the rate sheets.

These explain where pricing silently loses or reshapes information: cells
that break the schema, rows sent twice, stays whose episodes disagree, codes
no sheet prices, overlapping stays and so on.

"Different episodes" always means rows that differ in at least one of the 34
typed columns: exact repeats are removed with one ``dropDuplicates`` over all
columns, which hashes whole rows and so spreads even a very large stay
evenly over the tasks; the per-stay counts that follow combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spellpay.functions import cell_sql
from spellpay.functions.cells import INTEGER_PATTERN, NUMBER_PATTERN
from spellpay.operators import conform, intervals, pricing, spells
from spellpay.plans import pipeline
from spellpay.plans.pipeline import Inputs
from spellpay.schemas import EPISODE_COLUMNS, EPISODE_RULES, SHEET_SHORT_NAMES
from spellpay.sources import sinks

ROWS_MARKER = "__rows__"
FINISHED_EPISODE = 3
DUPLICATE_CANDIDATES_CONF = "spellpay.duplicates.broadcastMaxRows"
DEFAULT_DUPLICATE_CANDIDATES = 1_000_000


def _inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs.from_dir(spark, data_dir)


def distinct_episodes(inputs: Inputs) -> DataFrame:
    """Valid typed episodes with exact repeats removed."""
    return pipeline.valid_episodes(inputs).dropDuplicates()


def episode_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing cells per raw column and kind of failure, and their share of input rows.

    One pass: every raw row contributes a marker entry (for the row total);
    an invalid row also contributes one entry per failing cell.  The reasons
    are computed only in the invalid-row branch.  The grouped result has one
    row per (column, reason), so the window that spreads the total is tiny.
    """
    checked = conform.check_episodes(_inputs(spark, data_dir).episodes)
    marker = F.array(F.struct(F.lit(ROWS_MARKER).alias("column_name"), F.lit(ROWS_MARKER).alias("reason")))
    failures = F.filter(
        F.array(
            *[
                F.struct(
                    F.lit(r.name).alias("column_name"),
                    F.expr(cell_sql.error_sql(r, conform.TEXT_PREFIX + r.name, r.name)).alias("reason"),
                )
                for r in EPISODE_RULES
            ]
        ),
        lambda e: e["reason"].isNotNull(),
    )
    entries = F.when(F.col("_valid"), marker).otherwise(F.concat(marker, failures))
    counted = (
        checked.select(F.explode(entries).alias("e"))
        .groupBy("e.column_name", "e.reason")
        .agg(F.count(F.lit(1)).alias("failing_cells"))
    )
    total = F.max(F.when(F.col("column_name") == ROWS_MARKER, F.col("failing_cells"))).over(Window.partitionBy())
    return (
        counted.withColumn("failing_rows_share", (F.col("failing_cells") / total).cast("double"))
        .where(F.col("column_name") != ROWS_MARKER)
        .select("column_name", "reason", "failing_cells", "failing_rows_share")
    )


def repeated_episode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows delivered more than once, identical in every column, with their copy count.

    Whole rows are shuffled only for candidates: first only two 64-bit row
    hashes are grouped, and rows whose hash pair occurs once are certainly
    unique.  The remaining candidates are then grouped exactly by all 34
    columns, so hash collisions cannot merge different rows.
    """
    inputs = _inputs(spark, data_dir)
    raw = inputs.episodes
    cols = [F.col(f"`{c}`") for c in EPISODE_COLUMNS]
    hashed = raw.withColumns({"_h1": F.xxhash64(*cols), "_h2": F.hash(*cols)})
    candidates = hashed.groupBy("_h1", "_h2").count().where(F.col("count") > 1).select("_h1", "_h2")
    conf = spark.conf.get(DUPLICATE_CANDIDATES_CONF, None)
    limit = int(conf) if conf else DEFAULT_DUPLICATE_CANDIDATES
    if candidates.limit(limit + 1).count() <= limit:
        candidates = F.broadcast(candidates)
    repeated = (
        hashed.join(candidates, ["_h1", "_h2"], "left_semi")
        .groupBy(*EPISODE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    return repeated.select("hesid", "spell", "epiorder", "HRGcode", "copies")


def multi_code_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays whose episodes carry more than one resource-group code."""
    return (
        pipeline.valid_episodes(_inputs(spark, data_dir))
        .groupBy("hesid", "spell")
        .agg(F.array_sort(F.collect_set("HRGcode")).alias("code_list"))
        .withColumn("codes", F.size("code_list"))
        .where(F.col("codes") > 1)
        .select("hesid", "spell", "codes", "code_list")
    )


def episode_order_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """(stay, episode number) pairs held by two or more different episodes."""
    return (
        distinct_episodes(_inputs(spark, data_dir))
        .groupBy("hesid", "spell", "epiorder")
        .agg(F.count(F.lit(1)).alias("episodes"))
        .where(F.col("episodes") > 1)
    )


def negative_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays that end before they start."""
    return (
        pipeline.spell_rows(_inputs(spark, data_dir))
        .where(F.col("speldur") < 0)
        .select("spell", "hesid", "HRGcode", "spelstart", "spelend", "speldur")
    )


ATTRIBUTES = ("admimeth", "classpat", "admidate", "admiage")


def inconsistent_spell_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays whose episodes disagree on admission method, class, admission time or age.

    The four attributes are unpivoted to (stay, attribute, value) rows, so the
    distinct values are counted by two ordinary aggregations, whatever the
    size of a stay.  NULL counts as one value.
    """
    values = pipeline.valid_episodes(_inputs(spark, data_dir)).select(
        "hesid",
        "spell",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
                    for a in ATTRIBUTES
                ]
            )
        ).alias("a"),
    )
    return (
        values.groupBy("hesid", "spell", "a.attribute", "a.value")
        .count()
        .groupBy("hesid", "spell", "attribute")
        .agg(F.count(F.lit(1)).cast("int").alias("distinct_values"))
        .where(F.col("distinct_values") > 1)
    )


def episode_count_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays whose declared episode count differs from the different episodes received."""
    per_declared = (
        distinct_episodes(_inputs(spark, data_dir))
        .groupBy("hesid", "spell", F.col("numepisodesinspell").alias("declared"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    actual = F.sum("_n").over(Window.partitionBy("hesid", "spell"))
    return (
        per_declared.withColumn("actual", actual.cast("bigint"))
        .where(F.col("declared") != F.col("actual"))
        .select("hesid", "spell", "declared", "actual")
    )


def episode_continuity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive episodes of a stay that do not join up (next start day != previous end day)."""
    return continuity_gaps(distinct_episodes(_inputs(spark, data_dir)))


def continuity_gaps(episodes: DataFrame) -> DataFrame:
    """Gaps between consecutive rows of each stay in episodes, which must not repeat.

    Episodes that share a number follow each other first.  Then only the first start and the last
    end of each number are put in order, so no task sorts all rows of a very large stay.
    """
    order = [c for c in (*spells.EPISODE_ORDER, "epistart") if c != "epiorder"]
    number = ["hesid", "spell", "epiorder"]
    same = Window.partitionBy(*number).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    within = episodes.select(
        "hesid",
        "spell",
        F.col("epiorder").alias("epiorder_before"),
        F.col("epiorder").alias("epiorder_after"),
        F.datediff(F.to_date("epistart"), F.to_date(F.lag("epiend").over(same))).alias("gap_days"),
    )
    ends = episodes.groupBy(*number).agg(
        F.min(F.struct(*order)).alias("first"), F.max(F.struct(*order)).alias("last")
    )
    stay = Window.partitionBy("hesid", "spell").orderBy("epiorder")
    between = ends.select(
        "hesid",
        "spell",
        F.lag("epiorder").over(stay).alias("epiorder_before"),
        F.col("epiorder").alias("epiorder_after"),
        F.datediff(F.to_date("first.epistart"), F.to_date(F.lag("last.epiend").over(stay))).alias("gap_days"),
    )
    return within.unionByName(between).where(F.col("epiorder_before").isNotNull() & (F.col("gap_days") != 0))


def unfinished_episode_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays with an episode not marked finished, and whether the stay is still paid.

    Only those stays are priced, from the same pass over the extract that finds them.
    """
    inputs = _inputs(spark, data_dir)
    episodes = pipeline.valid_episodes(inputs)
    unfinished = F.count_distinct(F.when(F.col("epistat") != FINISHED_EPISODE, F.struct(*episodes.columns)))
    stays = spells.build_spells(episodes, unfinished_episodes=unfinished).where("unfinished_episodes > 0")
    matched = pricing.match_rates(stays, pipeline.rate_card(inputs), rate_rows_bound=inputs.sheet_rows(), how="left")
    paid = F.col("dt_effect").isNotNull() & F.col("reason").isNull()
    return pricing.price_matched(matched).groupBy("hesid", "spell").agg(
        F.max("unfinished_episodes").alias("unfinished_episodes"), F.bool_or(paid).alias("priced")
    )


def admission_start_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays whose first episode starts on another day than the recorded admission."""
    first = F.min(F.struct(*spells.EPISODE_ORDER, "epistart"))
    per_spell = pipeline.valid_episodes(_inputs(spark, data_dir)).groupBy("hesid", "spell").agg(first.alias("f"))
    days = F.datediff(F.to_date("f.epistart"), F.to_date("f.admidate"))
    return per_spell.where(days != 0).select(
        "hesid", "spell", F.col("f.admidate").alias("admidate"), F.col("f.epistart").alias("epistart"),
        days.alias("days"),
    )


def duplicate_rate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes listed more than once in a year's rate card, and whether the copies are identical."""
    card = pipeline.rate_card(_inputs(spark, data_dir))
    return (
        card.groupBy("HRGcode", "dt_effect")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*card.columns)).alias("_versions"),
        )
        .where(F.col("rows") > 1)
        .select("HRGcode", "dt_effect", "rows", (F.col("_versions") == 1).alias("identical"))
    )


MONEY_SHORT = ("outp", "combined", "dayc", "oelec", "nelec", "per_day", "ssem_price")
TRIM_SHORT = ("trim_oe", "trim_ne")


def _converts_sql(column: str) -> str:
    """SQL that is true when the (non-blank, non-placeholder) cell converts by its column's rule."""
    if column in MONEY_SHORT:
        return f"trim(regexp_replace(cell, '[£,]', '')) RLIKE '{NUMBER_PATTERN}'"
    if column in TRIM_SHORT:
        return (
            f"(trim(cell) RLIKE '{INTEGER_PATTERN}' AND try_cast(trim(cell) AS INT) BETWEEN 0 AND 32767)"
        )
    if column == "ssem_pct":
        return f"trim(replace(cell, '%', '')) RLIKE '{NUMBER_PATTERN}'"
    return "lower(trim(cell)) IN ('yes', 'no')"


def rate_sheet_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, placeholders and unconvertible cells per priced column of each yearly sheet."""
    columns = [c for c in SHEET_SHORT_NAMES if c != "code"]
    cells = _inputs(spark, data_dir).sheets.unpivot(["sheet_year"], columns, "column_name", "cell")
    blank = F.expr(f"{cell_sql.cleaned_sql('cell')} IS NULL")
    placeholder = F.coalesce(F.trim("cell") == "-", F.lit(False))
    converts = F.expr(
        "CASE " + " ".join(f"WHEN column_name = '{c}' THEN {_converts_sql(c)}" for c in columns) + " END"
    )
    return cells.groupBy("sheet_year", "column_name").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(blank, F.lit(1))).alias("nulls"),
        F.count(F.when(~blank & placeholder, F.lit(1))).alias("placeholders"),
        F.count(F.when(~blank & ~placeholder & ~converts, F.lit(1))).alias("unparseable"),
    )


def unknown_hrg_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episode codes that no yearly sheet prices, with their episode and stay volume."""
    inputs = _inputs(spark, data_dir)
    known = pricing.guarded_broadcast(
        pipeline.rate_card(inputs).select("HRGcode").distinct(), inputs.sheet_rows()
    )
    return (
        pipeline.valid_episodes(inputs)
        .join(known, "HRGcode", "left_anti")
        .groupBy("HRGcode")
        .agg(F.count(F.lit(1)).alias("episode_rows"), F.count_distinct("hesid", "spell").alias("spells"))
    )


def overlapping_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of one patient's stays that overlap in time."""
    stays = spells.spell_ends(pipeline.spell_rows(_inputs(spark, data_dir)))
    return intervals.overlapping_pairs(stays)


READMISSION_DAYS = 30


def emergency_readmissions(spark: SparkSession, data_dir: str, within_days: int = READMISSION_DAYS) -> DataFrame:
    """Emergency admissions within ``within_days`` of the same patient's previous discharge.

    One row per emergency stay with a prior stay of the patient discharged on
    or before its admission and at most ``within_days`` calendar days earlier;
    the prior stay is the latest such discharge (ties: higher spell number).
    readmission_payment totals the recorded payments of the readmitted stay.

    Each prior stay is keyed by the week of its discharge; each emergency
    stay probes the few weeks its look-back window spans, so it meets only
    stays discharged around that window and no patient's stays are paired
    all against all.  The stays are written once with their payments, as both sides read them.
    """
    from spellpay.functions.classify import EMERGENCY_METHODS

    stays = sinks.written_once(pipeline.stay_totals(_inputs(spark, data_dir)), "emergency_readmissions")
    prior = stays.select(
        "hesid",
        F.col("spell").alias("prior_spell"),
        F.col("spelend").alias("prior_end"),
        intervals.week_start(F.to_date("spelend")).alias("week"),
    )
    start_day = F.to_date("spelstart")
    readmitted = stays.where(F.upper(F.trim("admimeth")).isin(*EMERGENCY_METHODS)).select(
        "hesid",
        "spell",
        "spelstart",
        "total_payment",
        F.explode(intervals.weeks_between(F.date_sub(start_day, within_days), start_day)).alias("week"),
    )
    days = F.datediff(F.to_date("spelstart"), F.to_date("prior_end"))
    pairs = readmitted.join(prior, ["hesid", "week"]).where(
        (F.col("prior_spell") != F.col("spell"))
        & (F.col("prior_end") <= F.col("spelstart"))
        & days.between(0, within_days)
    )
    latest = pairs.groupBy("hesid", "spell").agg(
        F.max(F.struct("prior_end", "prior_spell")).alias("p"),
        F.first("spelstart").alias("spelstart"),
        F.first("total_payment").alias("readmission_payment"),
    )
    return latest.select(
        "hesid",
        "spell",
        F.col("p.prior_spell").alias("prior_spell"),
        F.datediff(F.to_date("spelstart"), F.to_date("p.prior_end")).alias("days_since_discharge"),
        "readmission_payment",
    )
