"""Column expressions: exact money sums and zone-free time arithmetic."""

import datetime as dt
import math
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from tripledger.functions.money import exact_sum
from tripledger.functions.time import duration_minutes, epoch_seconds, hour_start


def _exact(values):
    known = [v for v in values if v is not None]
    return float(sum(Fraction(v) for v in known)) if known else None


def test_money_sum_is_exact_and_partition_independent(spark):
    values = [0.1, 0.2, 0.3, -0.3, 1109.21, 12.345, 1e-7, None, 99999999.99, -0.01] * 50
    df = spark.createDataFrame([(v,) for v in values], "x double")
    totals = {
        df.repartition(n).agg(exact_sum("x").alias("t")).first().t for n in (1, 3, 7)
    }
    assert len(totals) == 1
    assert math.isclose(totals.pop(), _exact(values), rel_tol=1e-15)


def test_money_sum_nulls_and_specials(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert df.agg(exact_sum("x").alias("t")).first().t is None
    df = spark.createDataFrame([(1.0,), (float("nan"),)], "x double")
    assert math.isnan(df.agg(exact_sum("x").alias("t")).first().t)
    df = spark.createDataFrame([(1.0,), (float("inf"),)], "x double")
    assert df.agg(exact_sum("x").alias("t")).first().t == float("inf")


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=1, max_size=40))
def test_cent_amounts_sum_exactly(spark, cents):
    values = [c / 100 for c in cents]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.agg(exact_sum("x").alias("t")).first().t
    assert got == float(Fraction(sum(cents), 100))


def test_durations_ignore_time_zones_and_cut_to_seconds(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [
            (dt.datetime(2025, 3, 9, 1, 30), dt.datetime(2025, 3, 9, 3, 30)),  # across a DST change
            (dt.datetime(2025, 1, 2, 7, 0, 0, 900000), dt.datetime(2025, 1, 2, 7, 1, 0, 100000)),
            (dt.datetime(1969, 12, 31, 23, 59, 59, 500000), dt.datetime(1970, 1, 1, 0, 0, 0)),
            (dt.datetime(2025, 1, 2, 12), dt.datetime(2025, 1, 2, 11, 55)),
            (None, dt.datetime(2025, 1, 1)),
        ]
        df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
        got = df.select(
            duration_minutes("a", "b").alias("d"), epoch_seconds("a").alias("e"), hour_start("a").alias("h")
        ).collect()
        assert [r.d for r in got] == [120.0, 1.0, 1 / 60, -5.0, None]
        assert got[2].e == -1
        assert got[0].h == dt.datetime(2025, 3, 9, 1, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


_ASCII_SPACE = " \t\n\x0b\f\r"


def _python_zone_id(text):
    """The lookup id rule, written independently: trim ASCII white space, then
    an optionally signed run of decimal digits that fits in 64 bits."""
    if text is None:
        return None
    core = text.strip(_ASCII_SPACE)
    body = core[1:] if core[:1] in "+-" else core
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    value = int(core)
    return value if -(2**63) <= value < 2**63 else None


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.text(alphabet=" \t+-0123456789.xN/Aé", max_size=8),
            st.integers(min_value=-(10**20), max_value=10**20).map(str),
            st.none(),
        ),
        min_size=1,
        max_size=30,
    )
)
def test_zone_id_matches_an_independent_rule(spark, texts):
    from tripledger.functions.keys import zone_id

    df = spark.createDataFrame([(t,) for t in texts], "LocationID string")
    got = [r.k for r in df.select(zone_id("LocationID").alias("k")).collect()]
    assert got == [_python_zone_id(t) for t in texts]


@settings(max_examples=30, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.datetimes(min_value=dt.datetime(1960, 1, 1), max_value=dt.datetime(2030, 1, 1)),
            st.datetimes(min_value=dt.datetime(1960, 1, 1), max_value=dt.datetime(2030, 1, 1)),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_duration_matches_whole_second_arithmetic(spark, pairs):
    epoch = dt.datetime(1970, 1, 1)

    def seconds(t):
        delta = t - epoch
        return delta.days * 86400 + delta.seconds  # floor: microseconds are dropped

    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [r.d for r in df.select(duration_minutes("a", "b").alias("d")).collect()]
    assert got == [(seconds(b) - seconds(a)) / 60.0 for a, b in pairs]


def test_money_sum_keeps_tiny_and_huge_amounts(spark):
    df = spark.createDataFrame([("tiny", 1e-11)] * 3 + [("huge", 1e19), ("huge", 1.0)], "k string, x double")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            got = {r.k: r.t for r in df.groupBy("k").agg(exact_sum("x").alias("t")).collect()}
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
        assert math.isclose(got["tiny"], 3e-11) and math.isclose(got["huge"], 1e19)
