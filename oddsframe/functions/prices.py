"""Price text to numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddsframe.functions.patterns import MISSING, NUMBER

# All white space, including non-breaking and other Unicode spaces.
_WHITESPACE = r"(?U)\s+"


def squeeze(text: Column) -> Column:
    """The text with every white-space character removed."""
    return F.regexp_replace(text, _WHITESPACE, "")


def is_number(text: Column) -> Column:
    """True when the text, without white space, is a plain decimal number.

    Null text is not a number.
    """
    return F.coalesce(squeeze(text).rlike(NUMBER), F.lit(False))


def to_price(text: Column) -> Column:
    """The text as a double, or null when it is not a plain decimal number."""
    return F.when(is_number(text), squeeze(text).try_cast("double"))


def price_or_missing(text: Column) -> Column:
    """The text as a double, or -1 when it is not a plain decimal number."""
    return F.coalesce(to_price(text), F.lit(float(MISSING)))


def coerce_prices(df, cols: list[str], all_or_none: bool = False):
    """Replace the price columns ``cols`` with doubles; failures become null.

    With ``all_or_none`` a single failed column nulls all of them in that row.
    """
    parsed = {c: to_price(F.col(c)) for c in cols}
    if all_or_none:
        ok = F.lit(True)
        for expr in parsed.values():
            ok = ok & expr.isNotNull()
        parsed = {c: F.when(ok, expr) for c, expr in parsed.items()}
    return df.withColumns(parsed)
