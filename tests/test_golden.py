"""Hand-derived pricing cases, the classifier grid and load-time failures.

All rows below are invented for the tests; they are not real patients.
"""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from spellpay import build_rate_card, build_spells, conform_episodes, price_spells
from spellpay.functions.classify import spell_class
from spellpay.operators import conform, pricing
from spellpay.schemas import EPISODE_COLUMNS, SHEET_SHORT_NAMES
from spellpay.sources.readers import SchemaMismatch, bind_episode_columns, select_sheet_columns

SHEET_ROWS = [
    # year, code, outp, combined, dayc, oelec, nelec, trim_oe, trim_ne, per_day, ssem, ssem_pct, ssem_price
    ("1718", "AA01A", "150", "1000", "-", "-", "2000", "5", "10", "200", "Yes", "25%", "500"),
    ("1718", "BB02B", "-", "-", "600", "1,200", "3000", "4", "8", "250", "No", "-", "-"),
    ("1718", "CC03C", "90", "700", "-", "-", "1500", None, "6", "100", "No", "-", "-"),
    ("1718", "DD04D", "80", None, "400", "800", "-", "3", "5", "100", "no", "-", "-"),
    ("1718", "EE05E", "70", "300", "-", "-", "900", "3", "5", "100", "No", "-", "-"),
    ("1718", "EE05E", "70", "300", "-", "-", "900", "3", "5", "100", "No", "-", "-"),
    ("1819", "AA01A", "160", "1100", "-", "-", "2100", "5", "10", "210", "Yes", "25%", "525"),
    ("1819", "BB02B", "-", "-", "650", "1,250", "3100", "4", "8", "260", "No", "-", "-"),
]
SHEET_FIELDS = ["sheet_year", "code", "outp", "combined", "dayc", "oelec", "nelec", "trim_oe", "trim_ne",
                "per_day", "ssem", "ssem_pct", "ssem_price"]

# hesid, spell, epiorder, HRGcode, admiage, admidate, epiend, admimeth, classpat
EPISODES = [
    (1, 1, 1, "AA01A", 40, "2017-06-01", "2017-06-01", "11", "2"),
    (1, 2, 1, "AA01A", 40, "2017-07-01", "2017-07-01", "12", "1"),
    (2, 1, 1, "AA01A", 40, "2017-07-01", "2017-07-01", "13", None),
    (3, 1, 1, "AA01A", 50, "2017-06-01", "2017-06-06", "11", "1"),
    (4, 1, 1, "AA01A", 50, "2017-06-01", "2017-06-07", "11", "1"),
    (5, 1, 1, "AA01A", 60, "2017-06-01", "2017-06-14", "2A", "1"),
    (6, 1, 1, "AA01A", 18, "2017-06-01", "2017-06-02", "21", "1"),
    (7, 1, 1, "AA01A", 19, "2017-06-01", "2017-06-02", "21", "1"),
    (8, 1, 1, "AA01A", 18, "2017-06-01", "2017-06-03", "21", "1"),
    (9, 1, 1, "BB02B", 10, "2017-06-01", "2017-06-01", "28", "1"),
    (10, 1, 1, "BB02B", 30, "2017-06-01", "2017-06-07", "31", "1"),
    (11, 1, 1, "BB02B", 40, "2017-06-01", "2017-06-01", "11", "2"),
    (12, 1, 1, "BB02B", 40, "2018-06-01", "2018-06-01", "11", "2"),
    (13, 1, 1, "AA01A", 40, "2018-03-31 23:00:00", "2018-04-01", "11", "1"),
    (14, 1, 1, "AA01A", 40, "2019-03-30", "2019-04-01", "11", "1"),
    (15, 1, 1, "ZZ99Z", 40, "2017-06-01", "2017-06-02", "11", "1"),
    (16, 1, 1, "AA01A", 18, "2017-06-01", "2017-06-20", "11", "1"),
    (16, 1, 2, "AA01A", 19, "2017-06-03", "2017-06-08", "21", "2"),
    (17, 1, 1, "AA01A", 40, "2017-06-01", "2017-06-02", "11", "1"),
    (17, 1, 2, "BB02B", 40, "2017-06-01", "2017-06-04", "11", "1"),
    (18, 1, 1, "AA01A", 40, "2017-06-01", "2017-06-01", "11", None),
    (18, 1, 2, "AA01A", 40, "2017-06-01", "2017-06-01", "11", "2"),
    (19, 1, 1, "AA01A", 5, "2017-06-05", "2017-06-01", "21", "1"),
    (20, 1, 1, "aa01a", 40, "2017-06-01", "2017-06-04", "2b", "1"),
    (21, 1, 1, "DD04D", 40, "2017-06-01", "2017-06-08", "22", "1"),
    (22, 1, 1, "EE05E", 40, "2017-06-01", "2017-06-02", "11", "1"),
    (23, 1, 1, "BB02B", 40, "2017-06-01", "2017-06-01", "11", "1"),
    (24, 1, 1, "CC03C", 40, "2017-06-01", "2017-06-02", "11", "1"),
    (25, 1, 1, "DD04D", 40, "2017-06-01", "2017-06-01", "11", "2"),
    (26, 1, 1, "AA01A", 300, "2017-06-01", "2017-06-02", "11", "1"),
]

# (hesid, spell) -> (class, as-written payments, corrected payments); None = no match, "x" = quarantined.
EXPECTED = {
    (1, 1): ("daycase", ["1000"], ["1000"]),
    (1, 2): ("outpatient", ["150"], ["150"]),
    (2, 1): ("outpatient", ["150"], ["150"]),
    (3, 1): ("ord-elective", ["1000"], ["1000"]),
    (4, 1): ("ord-elective", ["1200"], ["1200"]),
    (5, 1): ("non-elective", ["2600"], ["2600"]),
    (6, 1): ("ssem", ["1000"], ["500"]),
    (7, 1): ("non-elective", ["2000"], ["2000"]),
    (8, 1): ("non-elective", ["2000"], ["2000"]),
    (9, 1): ("non-elective", ["3000"], ["3000"]),
    (10, 1): ("other", ["1700"], ["1700"]),
    (11, 1): ("daycase", ["600"], ["600"]),
    (12, 1): ("daycase", ["1"], ["650"]),
    (13, 1): ("ord-elective", ["1100"], ["1100"]),
    (16, 1): ("ord-elective", ["1400"], ["1400"]),
    (17, 1): ("ord-elective", ["1000", "1200"], ["1000", "1200"]),
    (18, 1): ("outpatient", ["150"], ["150"]),
    (19, 1): ("ssem", ["1000"], ["500"]),
    (20, 1): ("non-elective", ["2000"], ["2000"]),
    (21, 1): ("non-elective", ["200"], "x"),
    (22, 1): ("ord-elective", ["300", "300"], ["300", "300"]),
    (23, 1): ("outpatient", "x", "x"),
    (24, 1): ("ord-elective", "x", "x"),
    (25, 1): ("daycase", "x", "x"),
    (26, 1): ("ord-elective", "x", "x"),
}


def episode_row(hesid, spell, epiorder, code, age, admidate, epiend, admimeth, classpat):
    cells = {c: "1" for c in EPISODE_COLUMNS}
    cells.update(
        spell=str(spell), epiorder=str(epiorder), epistart=admidate, epiend=epiend, dob="1970-01-01",
        ethnos="A", hesid=str(hesid), newnhsno_check="A", admidate=admidate, admimeth=admimeth,
        elecdate=admidate, classpat=classpat, diag_01="A", HRGcode=code, admiage=str(age),
    )
    return tuple(cells[c] for c in EPISODE_COLUMNS)


@pytest.fixture(scope="module")
def sheets(spark):
    return spark.createDataFrame(SHEET_ROWS, ", ".join(f"{f} string" for f in SHEET_FIELDS))


@pytest.fixture(scope="module")
def episodes(spark):
    rows = [episode_row(*e) for e in EPISODES]
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in EPISODE_COLUMNS))


@pytest.mark.parametrize("mode,position", [("as_written", 1), ("corrected", 2)])
def test_golden_payments(episodes, sheets, mode, position):
    priced = price_spells(build_spells(conform_episodes(episodes)), build_rate_card(sheets, mode=mode), mode)
    rows = priced.collect()
    recorded = Counter((r["hesid"], r["spell"], f"{r['final_payment']:.0f}") for r in rows if r["reason"] is None)
    quarantined = {(r["hesid"], r["spell"]) for r in rows if r["reason"] is not None}
    classes = {(r["hesid"], r["spell"]): r["spell_class"] for r in rows}
    want_recorded, want_quarantined = Counter(), set()
    for key, expected in EXPECTED.items():
        assert classes[key] == expected[0], key
        outcome = expected[position]
        if outcome == "x":
            want_quarantined.add(key)
        else:
            want_recorded.update((key[0], key[1], p) for p in outcome)
    assert recorded == want_recorded
    assert quarantined == want_quarantined
    assert not {(14, 1), (15, 1)} & set(classes), "unmatched stays must vanish"


def test_quarantine_reasons(episodes, sheets):
    priced = price_spells(build_spells(conform_episodes(episodes)), build_rate_card(sheets))
    reasons = {(r["hesid"], r["reason"]) for r in pricing.quarantined_payments(priced).collect()}
    assert reasons == {(23, "null_payment"), (24, "null_payment"), (25, "null_payment"), (26, "age_out_of_range")}


def test_classifier_grid(spark):
    methods = ["11", "12", "13", "21", "22", "23", "24", "25", "28", "2A", "2B", "2C", "2D", "26", "31", None]
    rows = list(product(methods, [0, 18, 19, None], [1, 2, None], [-1, 0, 1, 2, None], ["Yes", "No", None]))
    df = spark.createDataFrame(rows, "admimeth string, admiage int, classpat int, speldur int, ssem_valid string")
    labelled = df.select(
        spell_class(F.col("admimeth"), F.col("admiage"), F.col("classpat"), F.col("speldur"), F.col("ssem_valid"))
        .alias("c")
    )
    counts = Counter(r["c"] for r in labelled.collect())
    assert counts == {
        "ssem": 180, "non-elective": 1620, "daycase": 36, "outpatient": 72, "ord-elective": 432, "other": 540,
    }


def _one_bad(spark, **changes):
    row = dict(zip(EPISODE_COLUMNS, episode_row(*EPISODES[0])))
    row.update(changes)
    df = spark.createDataFrame([tuple(row[c] for c in EPISODE_COLUMNS)], ", ".join(f"`{c}` string" for c in EPISODE_COLUMNS))
    bad = conform.invalid_episodes(conform.check_episodes(df)).collect()
    assert len(bad) == 1
    return bad[0]["bad_column"], bad[0]["reason"]


@pytest.mark.parametrize(
    "changes,expected",
    [
        ({"dob": None}, ("dob", "missing")),
        ({"sex": "256"}, ("sex", "out_of_range")),
        ({"spell": "32768"}, ("spell", "out_of_range")),
        ({"HRGcode": "AB12CDX"}, ("HRGcode", "too_long")),
        ({"epiend": "not a date"}, ("epiend", "unparseable")),
        ({"epiend": "2017-02-30"}, ("epiend", "unparseable")),
        ({"epiend": "01/06/2017"}, ("epiend", "unparseable")),
        ({"admiage": "1.5"}, ("admiage", "unparseable")),
        ({"ethnos": "   "}, ("ethnos", "missing")),
    ],
)
def test_invalid_cells(spark, changes, expected):
    assert _one_bad(spark, **changes) == expected


def test_strict_mode_fails_on_invalid_rows(spark):
    row = dict(zip(EPISODE_COLUMNS, episode_row(*EPISODES[0])))
    row["sex"] = "256"
    df = spark.createDataFrame([tuple(row[c] for c in EPISODE_COLUMNS)], ", ".join(f"`{c}` string" for c in EPISODE_COLUMNS))
    with pytest.raises(Exception, match="invalid episode row"):
        conform_episodes(df, strict=True).collect()


def test_extract_with_wrong_column_count_fails(episodes):
    with pytest.raises(SchemaMismatch):
        bind_episode_columns(episodes.drop("diag_01"))


def test_extract_with_reordered_columns_fails(episodes):
    reordered = episodes.select(*reversed(EPISODE_COLUMNS))
    with pytest.raises(SchemaMismatch):
        bind_episode_columns(reordered)


def test_sheet_missing_a_header_fails(spark):
    from spellpay.schemas import SHEET_COLUMNS

    stored = [name for name in SHEET_COLUMNS.values() if name != SHEET_COLUMNS["per_day"]]
    df = spark.createDataFrame([tuple("1" for _ in stored)], ", ".join(f"`{c}` string" for c in stored))
    with pytest.raises(SchemaMismatch):
        select_sheet_columns(df, "1718")
    assert "per_day" in SHEET_SHORT_NAMES


def test_money_and_percent_conventions(spark, sheets):
    card = {(r["HRGcode"], r["dt_effect"].year): r for r in build_rate_card(sheets).collect()}
    assert card[("BB02B", 2017)]["trf_oelec"] == Decimal("1200.0000")
    assert card[("AA01A", 2017)]["ssem_pc"] == pytest.approx(0.25)
    assert card[("DD04D", 2017)]["trf_nelec"] == Decimal("0.0000")
    assert card[("DD04D", 2017)]["trf_ssem"] is None
    assert card[("CC03C", 2017)]["trim_oelec"] is None


def test_sql_function_matches_column_classifier(spark):
    from spellpay.functions import sql_functions

    sql_functions.register(spark)
    methods = ["11", "12", "13", "21", "28", "2a", "2D", "26", "31", None]
    rows = list(product(methods, [0, 18, 19, None], [1, 2, None], [-1, 0, 1, 2, None], ["Yes", "yes ", "No", None]))
    df = spark.createDataFrame(rows, "admimeth string, admiage int, classpat int, speldur int, ssem_valid string")
    df.createOrReplaceTempView("classifier_grid")
    via_sql = spark.sql(
        "SELECT spell_class(admimeth, admiage, classpat, speldur, ssem_valid) AS c, * FROM classifier_grid"
    )
    via_columns = via_sql.withColumn(
        "expected",
        spell_class(F.col("admimeth"), F.col("admiage"), F.col("classpat"), F.col("speldur"), F.col("ssem_valid")),
    )
    assert via_columns.where("c <> expected").count() == 0


def test_malformed_sheet_cells(spark, episodes):
    """Cells that only look like numbers reject a row; a long flag does not.  The cells are made up for the test."""
    from spellpay.operators.rates import build_rate_card_both_modes, rate_sheet_rejects

    good = ("1819", "AA01A", "160", "1100", "-", "-", "2100", "5", "10", "210", "Yes", "25%", "525")
    changed = {"A1": {"ssem_pct": "2x5%"}, "A2": {"nelec": "1x50"}, "A3": {"outp": "10-20"}, "A4": {"ssem": "Maybe"},
               "A5": {"combined": "-", "dayc": "n/a", "oelec": "900"}}
    rows = [tuple({**dict(zip(SHEET_FIELDS, good)), "code": code, **cells}.values()) for code, cells in changed.items()]
    sheets = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in SHEET_FIELDS))
    rejects = sorted(tuple(r)[1:] for r in rate_sheet_rejects(sheets).collect())
    assert rejects == [("A1", "ssem_pct", "unparseable"), ("A2", "nelec", "unparseable"), ("A3", "outp", "unparseable")]
    written = {r["HRGcode"]: r for r in build_rate_card(sheets).collect()}
    corrected = {r["HRGcode"]: r for r in build_rate_card(sheets, mode="corrected").collect()}
    assert set(written) == set(corrected) == {r["HRGcode"] for r in build_rate_card_both_modes(sheets).collect()} == {"A4", "A5"}
    assert written["A4"]["ssem_valid"] == "Maybe"
    assert written["A5"]["trf_dayc"] == 1 and corrected["A5"]["trf_dayc"] is None
    assert written["A5"]["trf_oelec"] == corrected["A5"]["trf_oelec"] == 900
