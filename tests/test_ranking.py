"""Top-n per day against a brute-force Python ranking, on random rows with many ties."""

import datetime as dt
from collections import Counter

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tripledger.plans import summaries
from tripledger.sources.tables import conform_trips


@settings(max_examples=20, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(min_value=0, max_value=3), st.integers(min_value=1, max_value=9)),
        min_size=1,
        max_size=80,
    )
)
def test_top_pickup_zones_match_brute_force(spark, rows):
    base = dt.datetime(2025, 1, 1, 12)
    data = [(n, base + dt.timedelta(days=day), zone, 1) for n, (day, zone) in enumerate(rows)]
    trips = conform_trips(
        spark.createDataFrame(data, "trip_id bigint, tpep_pickup_datetime timestamp_ntz, PULocationID int, DOLocationID int")
    )
    got = sorted(tuple(r) for r in summaries.top_pickup_zones_per_day(trips).collect())

    counts = Counter(((base + dt.timedelta(days=day)).date(), zone) for day, zone in rows)
    want = []
    for date in {d for d, _ in counts}:
        ranked = sorted(((c, z) for (d, z), c in counts.items() if d == date), key=lambda cz: (-cz[0], cz[1]))
        want.extend((date, rank, z, c) for rank, (c, z) in enumerate(ranked[:5], start=1))
    assert got == sorted(want)


@settings(max_examples=8, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(
    deliveries=st.dictionaries(
        st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(min_value=1, max_value=4)),
        st.lists(
            st.tuples(st.sampled_from([0, 1, None]), st.one_of(st.none(), st.integers(min_value=0, max_value=20))),
            min_size=1,
            max_size=4,
        ),
        min_size=1,
        max_size=5,
    ),
    order=st.randoms(use_true_random=False),
    cuts=st.integers(min_value=1, max_value=3),
)
def test_daily_tip_merge_matches_brute_force(spark, deliveries, order, cuts):
    import tempfile

    from tripledger.streaming import merge

    base = dt.datetime(2025, 1, 1, 9)
    keys = list(deliveries)
    order.shuffle(keys)
    batches = [keys[i::cuts] for i in range(cuts)]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"
    trip = 0
    for n, batch in enumerate(b for b in batches if b):
        data = []
        for source_file, day in batch:
            for pickup_day, tip in deliveries[(source_file, day)]:
                trip += 1
                pickup = None if pickup_day is None else base + dt.timedelta(days=pickup_day)
                loaded = dt.datetime(2025, 2, day, tzinfo=dt.timezone.utc)
                data.append((trip, pickup, None if tip is None else float(tip), source_file, loaded))
        df = conform_trips(
            spark.createDataFrame(
                data,
                "trip_id bigint, tpep_pickup_datetime timestamp_ntz, tip_amount double, source_file string, loaded_at timestamp",
            )
        )
        merge.merge_delivery_batch(spark, df, root, n)

    latest = {}
    for source_file, day in deliveries:
        latest[source_file] = max(day, latest.get(source_file, 0))
    best = {}
    for (source_file, day), rows in deliveries.items():
        if latest[source_file] != day:
            continue
        for pickup_day, tip in rows:
            date = None if pickup_day is None else (base + dt.timedelta(days=pickup_day)).date()
            current = best.get(date)
            if date not in best or (tip is not None and (current is None or tip > current)):
                best[date] = None if tip is None and current is None else max(t for t in (tip, current) if t is not None)
    got = {r.date: r.max_tip for r in merge.read_daily(spark, root).collect()}
    assert got == best


@settings(max_examples=8, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(
    deliveries=st.dictionaries(
        st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(min_value=1, max_value=4)),
        st.lists(st.integers(min_value=1, max_value=50), max_size=3),  # an empty list is a delivery without rows
        min_size=1,
        max_size=5,
    ),
    order=st.randoms(use_true_random=False),
    cuts=st.integers(min_value=1, max_value=3),
)
def test_landing_ingest_matches_brute_force(spark, deliveries, order, cuts):
    import tempfile

    from tripledger.sources import landing

    keys = list(deliveries)
    order.shuffle(keys)
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    for batch in (keys[i::cuts] for i in range(cuts)):
        if not batch:
            continue
        loaded = lambda day: dt.datetime(2025, 2, day, tzinfo=dt.timezone.utc)
        rows = [(t, f, loaded(day)) for f, day in batch for t in deliveries[(f, day)]]
        landed = conform_trips(
            spark.createDataFrame(rows, "trip_id bigint, source_file string, loaded_at timestamp")
        )
        delivered = spark.createDataFrame(
            [(f, loaded(day)) for f, day in batch], "source_file string, loaded_at timestamp"
        )
        landing.ingest_landing_files(spark, landed, table, delivered=delivered)

    latest = {}
    for f, day in deliveries:
        latest[f] = max(day, latest.get(f, 0))
    want = sorted((t, f) for (f, day), ids in deliveries.items() if latest[f] == day for t in ids)
    got = sorted((r.trip_id, r.source_file) for r in landing.read_trip_table(spark, table).collect())
    assert got == want
