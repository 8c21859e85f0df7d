"""Payment statistics for readers without access to patient data."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellpay.operators.disclosure import cells_to_hide
from spellpay.plans.pipeline import Inputs
from spellpay.plans.reports import PROVIDER_TABLE, TOTAL, UNKNOWN_PROVIDER, recorded, stay_providers
from spellpay.sources.readers import table_path

ALL = "all"
#: Cells with payments of fewer patients are hidden.
LEAST_PATIENTS = 8


def hide_small_cells(cells: DataFrame, least: int = LEAST_PATIENTS) -> DataFrame:
    """cells with the column ``hidden``, and without values where it is true.

    cells has dt_effect, provider_code, spell_class, patients and the values payment_rows and total_payment, with a
    row for each total under the name 'all'.  Each dt_effect has a table of its own, a cell for each provider and
    class at most, which one task handles.
    """

    def decide(table: pd.DataFrame) -> pd.DataFrame:
        names = list(zip(table["provider_code"], table["spell_class"], strict=True))
        hidden = cells_to_hide(dict(zip(names, table["patients"].tolist(), strict=True)), least)
        return table.assign(hidden=[name in hidden for name in names])[["dt_effect", "provider_code", "spell_class", "hidden"]]

    keys = ["dt_effect", "provider_code", "spell_class"]
    decided = cells.select(*keys, "patients").groupBy("dt_effect").applyInPandas(
        decide, "dt_effect timestamp_ntz, provider_code string, spell_class string, hidden boolean"
    )
    shown = [F.when(~F.col("hidden"), F.col(c)).alias(c) for c in ("payment_rows", "total_payment")]
    return cells.join(decided, keys).select(*keys, "hidden", *shown)


def release_payment_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per tariff year, provider and stay class, with totals and without cells that tell of few patients."""
    keys = ("dt_effect", "provider_code", "spell_class")
    per_stay = (
        recorded(Inputs.from_dir(spark, data_dir)).groupBy("hesid", "spell", "dt_effect", "spell_class")
        .agg(F.count(F.lit(1)).alias("payment_rows"), F.sum("final_payment").alias("total_payment"))
    )
    providers = stay_providers(spark.read.parquet(table_path(data_dir, PROVIDER_TABLE)))
    # A patient's stays are added up first, so that patients can then be counted as rows.
    per_patient = (
        per_stay.join(providers, ["hesid", "spell"], "left")
        .withColumn("provider_code", F.explode(F.array(F.coalesce("code", F.lit(UNKNOWN_PROVIDER)), F.lit(ALL))))
        .withColumn("spell_class", F.explode(F.array("spell_class", F.lit(ALL))))
        .groupBy(*keys, "hesid").agg(F.sum("payment_rows").alias("payment_rows"), F.sum("total_payment").alias("total_payment"))
    )
    return hide_small_cells(per_patient.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("patients"),
        F.sum("payment_rows").alias("payment_rows"),
        F.sum("total_payment").cast(TOTAL).alias("total_payment"),
    ))
