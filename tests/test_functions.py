"""Column functions: what counts as a price, per column and for a whole row."""

from __future__ import annotations

import pytest

from oddsframe.functions.prices import coerce_prices

CASES = [
    (" 1.85\n", 1.85), ("1.500", 1.5), ("+2.5", 2.5), (".5", 0.5), ("5.", 5.0),
    ("1e3", 1000.0), (" 1.64", 1.64), ("nan", None), ("Infinity", None), ("-", None),
    ("", None), ("2,10", None), ("1f", None), ("0x1p3", None), ("1_0", None), (None, None),
]


@pytest.mark.parametrize("all_or_none", [False, True])
def test_coerce_prices(spark, all_or_none):
    rows = [(i, text, "2.00") for i, (text, _want) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "i int, a string, b string")
    got = {r.i: (r.a, r.b) for r in coerce_prices(df, ["a", "b"], all_or_none).collect()}
    for i, (_text, want) in enumerate(CASES):
        if all_or_none and want is None:
            assert got[i] == (None, None)
        else:
            assert got[i] == (want, 2.0)
