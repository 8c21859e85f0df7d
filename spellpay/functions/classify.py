"""Stay classification: seven admission flags and the six-way class label.

A stay is labelled with the first class whose conditions hold:

1. ``ssem``          emergency, under 19, under 2 days, short-stay tariff applicable
2. ``non-elective``  emergency
3. ``daycase``       planned, same day, patient class 2 (day case)
4. ``outpatient``    planned, same day
5. ``ord-elective``  planned
6. ``other``         anything else

Every flag is false when its input is NULL, so the label is never NULL.  A
negative stay counts as under 2 days but not as same day, and a planned
same-day stay with an unknown patient class is an outpatient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Admission method codes (HES admimeth) for emergency and for planned admissions.
EMERGENCY_METHODS = ("21", "22", "23", "24", "25", "2A", "2B", "2C", "2D", "28")
PLANNED_METHODS = ("11", "12", "13")

# Class labels, in the order they are tested.
SSEM = "ssem"
NON_ELECTIVE = "non-elective"
DAYCASE = "daycase"
OUTPATIENT = "outpatient"
ORD_ELECTIVE = "ord-elective"
OTHER = "other"
CLASS_LABELS = (SSEM, NON_ELECTIVE, DAYCASE, OUTPATIENT, ORD_ELECTIVE, OTHER)

UNDER_AGE = 19
SHORT_STAY_DAYS = 2
DAY_CASE_CLASS = 2


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def admission_flags(
    admimeth: Column, admiage: Column, classpat: Column, speldur: Column, ssem_valid: Column
) -> dict[str, Column]:
    """The seven boolean flags, each false when its input is NULL."""
    method = F.upper(F.trim(admimeth))
    return {
        "emergency": _flag(method.isin(*EMERGENCY_METHODS)),
        "planned": _flag(method.isin(*PLANNED_METHODS)),
        "under19": _flag(admiage < UNDER_AGE),
        "eligible": _flag(F.lower(F.trim(ssem_valid)) == "yes"),
        "short": _flag(speldur < SHORT_STAY_DAYS),
        "sameday": _flag(speldur == 0),
        "daycase": _flag(classpat == DAY_CASE_CLASS),
    }


def spell_class(
    admimeth: Column, admiage: Column, classpat: Column, speldur: Column, ssem_valid: Column
) -> Column:
    """The class label of a stay; never NULL."""
    f = admission_flags(admimeth, admiage, classpat, speldur, ssem_valid)
    return (
        F.when(f["emergency"] & f["under19"] & f["short"] & f["eligible"], F.lit(SSEM))
        .when(f["emergency"], F.lit(NON_ELECTIVE))
        .when(f["planned"] & f["sameday"] & f["daycase"], F.lit(DAYCASE))
        .when(f["planned"] & f["sameday"], F.lit(OUTPATIENT))
        .when(f["planned"], F.lit(ORD_ELECTIVE))
        .otherwise(F.lit(OTHER))
    )
