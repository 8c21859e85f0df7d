"""Jobs that write tables: the pricing run, publishing, preprocessing, clustered layouts.

The pricing run computes the expensive plan (type, collapse, join, price)
exactly once: its priced rows, each with a quarantine reason or none, are
written to a working table, which is dropped after the run.  Everything after
that reads the working table:

* strict mode fails here, before any result table is touched, when an
  episode row or a priced row is invalid;
* the result table is replaced with the recorded payments;
* the quarantine tables are replaced with the rejected priced rows and the
  invalid episode rows, each with its reason.

Because results are replaced only after the working table is complete and
validated, a failed or stopped run leaves the previous result as it was, and
a rerun rebuilds everything from scratch.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellpay.functions.payment import AS_WRITTEN, CORRECTED, check_mode
from spellpay.operators import conform, ids, pricing
from spellpay.operators.conform import InvalidRows
from spellpay.plans import pipeline
from spellpay.schemas import PAYMENT_COLUMNS, PUBLISHED_SHEET_COLUMNS
from spellpay.sources import sinks
from spellpay.sources.readers import RatePeriod, scan_episodes, scan_rate_sheets

QUARANTINE = "quarantine"
ERROR = "error"

PRICED_STAGE_COLUMNS = (
    "spell",
    "hesid",
    "HRGcode",
    "dt_effect",
    "spelend",
    "speldur",
    "admiage",
    "spell_class",
    "base_price",
    "excess_days",
    "long_stay_payment",
    "final_payment",
    "reason",
)


@dataclass(frozen=True)
class PricingRun:
    """Locations written by one pricing run."""

    payments: str
    quarantined_payments: str
    quarantined_episodes: str


def _run_locations(spark: SparkSession, job: str, source: str) -> PricingRun:
    return PricingRun(
        payments=sinks.table_location(spark, job, "payments", source),
        quarantined_payments=sinks.table_location(spark, job, "quarantined_payments", source),
        quarantined_episodes=sinks.table_location(spark, job, "quarantined_episodes", source),
    )


def run_pricing(
    spark: SparkSession,
    inputs: pipeline.Inputs,
    source: str,
    job: str,
    mode: str = AS_WRITTEN,
    on_invalid: str = QUARANTINE,
    row_ids: bool = False,
    columns: tuple[str, ...] = PAYMENT_COLUMNS,
) -> DataFrame:
    """Price every stay, write payments and quarantines, return the payments as read back.

    source names the inputs: a later run of the job over the same source replaces its tables.
    """
    check_mode(mode)
    if on_invalid not in (QUARANTINE, ERROR):
        raise ValueError(f"on_invalid must be {QUARANTINE!r} or {ERROR!r}")
    strict = on_invalid == ERROR
    where = _run_locations(spark, job, source)
    priced = pipeline.priced_rows(inputs, mode, strict=strict).select(*PRICED_STAGE_COLUMNS)
    invalid = conform.invalid_episodes(pipeline.checked_episodes(inputs))
    with sinks.working_database(spark) as database:
        working = f"{database}.priced"
        if strict:
            # Any invalid episode fails this write (and the run) before anything is replaced.
            priced.write.format("parquet").saveAsTable(working)
        else:
            # Two independent passes over the extract: submitted together so the
            # scheduler overlaps them instead of running one after the other.
            _run_together(
                lambda: priced.write.format("parquet").saveAsTable(working),
                lambda: sinks.replace_table(invalid, where.quarantined_episodes),
            )
        staged = spark.table(working)

        rejected = pricing.quarantined_payments(staged)
        if strict:
            bad = rejected.select("reason").first()
            if bad is not None:
                raise InvalidRows(f"priced row cannot be recorded: {bad['reason']}")
            sinks.replace_table(invalid, where.quarantined_episodes)
        payments = pricing.recorded_payments(staged).select(*columns)
        if row_ids:
            payments = ids.with_dense_ids(payments, "rid")
        rejected_rows = rejected.select("spell", "hesid", "HRGcode", "dt_effect", "spell_class", "reason")
        # Both read only the validated working table, so they are written together.
        _run_together(
            lambda: sinks.replace_table(rejected_rows, where.quarantined_payments),
            lambda: sinks.replace_table(payments, where.payments),
        )
    return sinks.read_table(spark, where.payments)


def _run_together(*writes: Callable[[], None]) -> None:
    """Submit independent writes at once and wait for all of them."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for write in [pool.submit(w) for w in writes]:
            write.result()


def _price_folder(spark: SparkSession, data_dir: str, job: str, *args, **options) -> DataFrame:
    return run_pricing(spark, pipeline.Inputs.from_dir(spark, data_dir), data_dir, job, *args, **options)


def calculate_payments(spark: SparkSession, data_dir: str, on_invalid: str = QUARANTINE) -> DataFrame:
    """Price every stay as written and return the recorded payments as read back."""
    return _price_folder(spark, data_dir, "calculate_payments", AS_WRITTEN, on_invalid)


def calculate_payments_corrected(
    spark: SparkSession, data_dir: str, on_invalid: str = QUARANTINE
) -> DataFrame:
    """Price every stay with the three corrections and return its own payments table."""
    return _price_folder(spark, data_dir, "calculate_payments_corrected", CORRECTED, on_invalid)


def publish_payments(spark: SparkSession, data_dir: str, on_invalid: str = QUARANTINE) -> DataFrame:
    """The as-written payments with a dense row id ``rid`` 1..n, as read back."""
    return _price_folder(spark, data_dir, "publish_payments", AS_WRITTEN, on_invalid, row_ids=True)


def price_tariff_years(
    spark: SparkSession,
    episodes: str | DataFrame,
    sheets: dict[RatePeriod, str | DataFrame],
    source: str,
    on_invalid: str = QUARANTINE,
) -> DataFrame:
    """Price stays over any number of tariff years, each with its sheet as downloaded.

    Another year needs only its sheet and its period; the periods must have different labels.
    The payments also tell the matched rate's dt_effect.  source names the inputs, as in
    :func:`run_pricing`.
    """
    by_label = {period.label: sheet for period, sheet in sheets.items()}
    if len(by_label) < len(sheets):
        raise ValueError("two tariff years have the same label")
    inputs = pipeline.Inputs(
        scan_episodes(spark, episodes),
        scan_rate_sheets(spark, by_label, headers=PUBLISHED_SHEET_COLUMNS),
        tuple(sheets),
    )
    columns = ("spell", "hesid", "dt_effect", "final_payment")
    return run_pricing(spark, inputs, source, "price_tariff_years", on_invalid=on_invalid, columns=columns)


def preprocess_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed episodes, their quarantine and the rate card; report rows written."""
    episodes_path = sinks.table_location(spark, "preprocess_inputs", "episodes", data_dir)
    rates_path = sinks.table_location(spark, "preprocess_inputs", "rate_card", data_dir)
    quarantine_path = sinks.table_location(spark, "preprocess_inputs", "quarantined_episodes", data_dir)
    inputs = pipeline.Inputs.from_dir(spark, data_dir)
    checked = pipeline.checked_episodes(inputs)
    sinks.replace_table(ids.with_dense_ids(conform.valid_episodes(checked), "hid"), episodes_path)
    sinks.replace_table(conform.invalid_episodes(checked), quarantine_path)
    sinks.replace_table(pipeline.rate_card(inputs), rates_path)
    return _row_count(sinks.read_table(spark, episodes_path), "episodes").unionByName(
        _row_count(sinks.read_table(spark, rates_path), "rate_card")
    )


def _row_count(df: DataFrame, name: str) -> DataFrame:
    """One row (table_name, row_count); a global aggregate returns a row even for no input."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count"
    )


def write_clustered_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write spells ordered by (HRGcode, spelend) and the rate card by (HRGcode, dt_effect, dt_expire).

    Returns the spells as read back from their clustered table.
    """
    spells_path = sinks.table_location(spark, "write_clustered_spells", "spells", data_dir)
    rates_path = sinks.table_location(spark, "write_clustered_spells", "rate_card", data_dir)
    inputs = pipeline.Inputs.from_dir(spark, data_dir)
    sinks.write_clustered(pipeline.spell_rows(inputs), spells_path, ("HRGcode", "spelend"))
    sinks.write_clustered(
        pipeline.rate_card(inputs), rates_path, ("HRGcode", "dt_effect", "dt_expire"), partitions=1
    )
    return sinks.read_table(spark, spells_path)
