"""Property tests of pure building blocks against exact arithmetic."""

from datetime import date
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from prodlytics.sources.imports import numeric_bounds


def half_up(a: int, b: int, places: int) -> float | None:
    if b == 0:
        return None
    scaled = Fraction(a, b) * 10 ** places
    return float(int(scaled + Fraction(1, 2))) / 10 ** places


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(0, 10**6)), min_size=1, max_size=30))
def test_half_up_ratio_matches_exact_fractions(spark, pairs):
    from prodlytics.operators.funnel import half_up_ratio
    pairs = [(min(a, b), b) for a, b in pairs]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(half_up_ratio(df.a, df.b, 4)).collect()]
    assert got == [half_up(a, b, 4) for a, b in pairs]


@given(st.integers(-10**12, 10**12), st.integers(0, 10**9), st.integers(1, 64))
def test_numeric_bounds_split_the_range(lo, width, n):
    hi = lo + width
    b = numeric_bounds(lo, hi, n)
    assert b == sorted(set(b)) and len(b) <= n - 1
    assert all(lo < x <= hi for x in b)
