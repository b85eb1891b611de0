"""Amount parsing as a native column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number after commas are removed: optional minus, ASCII
# digits, optionally a point and more digits. `\z` anchors at the true end, so
# a trailing newline is not accepted the way `$` would accept it.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def parse_amount(amount: Column) -> Column:
    """The amount text as a double, or null when it is not a plain decimal number.

    Every comma is removed first, so ``1,250.00`` reads as 1250.0. White space,
    currency signs, words and repeated points make the value null; Spark's own
    cast is only applied behind the pattern check, because on its own it would
    accept forms such as ``5d`` or ``NaN``.
    """
    stripped = F.regexp_replace(amount, ",", "")
    return F.when(stripped.rlike(PLAIN_DECIMAL), stripped.try_cast("double"))
