"""Text patterns shared by the cell rules.

The rules themselves are SQL expression text (see
:mod:`spellpay.functions.cell_sql` for episodes and
:mod:`spellpay.operators.rates` for the price sheets), so a whole table is
typed by a few projections that stay inside generated code.
"""

from __future__ import annotations

# An optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A decimal number: optional sign, digits with an optional fraction, or a bare fraction.
# A backslash would be dropped from a SQL string, so the point stands in brackets.
NUMBER_PATTERN = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# YYYY-MM-DD, optionally followed by HH:MM:SS; the calendar check is a cast.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
