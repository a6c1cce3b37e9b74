"""Number reading and exact rounding against a plain-Python statement of the rules."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regiostat.functions.numbers import mean_half_up, to_decimal, to_integer, to_number, truncated

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")
INTEGER = re.compile(r"[+-]?[0-9]+")

digits = st.text(alphabet="0123456789", min_size=1, max_size=6)
decimal_text = st.builds(lambda s, a, b, pad: f"{pad}{s}{a}.{b}{pad}",
                         st.sampled_from(["", "+", "-"]), digits, digits, st.sampled_from(["", " "]))
junk = st.sampled_from(["", "NA", "1,5", "-2,25", "1e5", "Infinity", "1f", ".", "+", "2A", " ", "0x1"])
field = st.one_of(decimal_text, digits, junk)


def expected_number(text):
    t = text.strip(" ")
    return Decimal(t) if NUMBER.fullmatch(t) else None


@settings(max_examples=5, deadline=None)
@given(st.lists(field, min_size=1, max_size=200))
def test_reading_matches_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", to_number("t").alias("n"), to_integer("t", "long").alias("i"),
                     truncated("t").alias("y")).collect()
    for r in rows:
        want = expected_number(r.t)
        if want is None:
            assert (r.n, r.y) == (None, None), r
        else:
            assert r.n == float(want), r
            assert r.y == int(want), r
        t = r.t.strip(" ")
        assert r.i == (int(t) if INTEGER.fullmatch(t) else None), r


@settings(max_examples=5, deadline=None)
@given(st.lists(st.decimals(min_value=-1000, max_value=1000, places=3, allow_nan=False),
                min_size=1, max_size=50))
def test_exact_mean_rounds_half_away_from_zero(spark, values):
    df = spark.createDataFrame([(str(v),) for v in values], "v string").repartition(3)
    got = df.agg(mean_half_up(F.sum(to_decimal("v")), F.count(to_decimal("v"))).alias("m")).first().m
    mean = sum(values) / Decimal(len(values))
    want = float(mean.copy_abs().quantize(Decimal("0.01"), rounding=ROUND_HALF_UP).copy_sign(mean))
    assert got == want or (got == 0.0 and want == 0.0)
