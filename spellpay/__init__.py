"""spellpay: pricing hospital stays with Spark.

Types and validates a raw episode extract, turns yearly price sheets into one
effective-dated rate card, collapses episodes into stays, matches each stay
to the rate in force at discharge, classifies it and computes its payment,
including long-stay supplements.  Every step is a DataFrame transformation.
"""

from spellpay.functions.classify import CLASS_LABELS, spell_class
from spellpay.functions.payment import AS_WRITTEN, CORRECTED
from spellpay.operators.conform import check_episodes, conform_episodes, invalid_episodes
from spellpay.operators.pricing import match_rates, price_matched, price_spells
from spellpay.operators.rates import build_rate_card, rate_sheet_rejects
from spellpay.operators.spells import build_spells
from spellpay.sources.readers import DEFAULT_PERIODS, RatePeriod, scan_episodes, scan_rate_sheets

__all__ = [
    "AS_WRITTEN",
    "CLASS_LABELS",
    "CORRECTED",
    "DEFAULT_PERIODS",
    "RatePeriod",
    "check_episodes",
    "invalid_episodes",
    "match_rates",
    "price_matched",
    "spell_class",
]
