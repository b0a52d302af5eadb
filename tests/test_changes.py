"""Change jobs against a brute-force one-at-a-time replay."""

from __future__ import annotations

import os

from replay_reference import replay_fleet, replay_flights
from skyledger.operators import changes, fleet_changes
from skyledger.plans import jobs
from skyledger.plans.tables import CleanTables


def dicts(df):
    return [r.asDict() for r in df.collect()]


def test_fleet_batch_matches_replay(spark, odd_dir, tmp_path):
    t = CleanTables(spark, odd_dir)
    feed = t.changes("fleet_changes")
    aircraft, airports, seats, outcomes = fleet_changes.apply_fleet_changes(
        t.aircraft, t.airports, t.seats, t.flights, feed)
    ac, ap, st, want = replay_fleet(dicts(t.aircraft), dicts(t.airports), dicts(t.seats),
                                    dicts(t.flights.select("aircraft_code", "departure_airport", "arrival_airport")),
                                    dicts(feed))
    got = {r.seq: r.outcome for r in outcomes.collect()}
    assert got == want
    assert sorted(map(tuple, aircraft.collect()), key=repr) == sorted((tuple(r.values()) for r in ac.values()), key=repr)
    assert sorted(map(tuple, seats.collect()), key=repr) == sorted((tuple(r.values()) for r in st.values()), key=repr)
    assert sorted(map(tuple, airports.collect()), key=repr) == sorted((tuple(r.values()) for r in ap.values()), key=repr)


def test_fleet_job_writes_new_folder(spark, small_dir, tmp_path):
    out = str(tmp_path / "fleet")
    rows = jobs.fleet_change_batch(spark, small_dir, out).collect()
    assert len(rows) == spark.read.parquet(os.path.join(small_dir, "fleet_changes.parquet")).count()
    assert {"aircrafts_data", "airports_data", "seats", "outcomes"} <= set(os.listdir(out))


def test_flight_batch_matches_replay(spark, odd_dir):
    t = CleanTables(spark, odd_dir)
    feed = t.changes("flight_changes")
    f, legs, passes, outcomes = changes.apply_flight_changes(t.flights, t.legs, t.passes, feed)
    fl, lg, ps, want = replay_flights(dicts(t.flights), dicts(t.legs), dicts(t.passes), dicts(feed))
    got = {r.seq: (r.flight_id, r.outcome) for r in outcomes.collect()}
    assert got == want
    assert sorted(map(tuple, f.collect()), key=repr) == sorted((tuple(r.values()) for r in fl.values()), key=repr)
    assert legs.count() == len(lg) and passes.count() == len(ps)


def test_booking_batch_matches_replay(spark, odd_dir):
    import datetime as dt

    from replay_reference import replay_bookings
    from skyledger.operators import booking_changes

    now = dt.datetime(2025, 11, 22)
    t = CleanTables(spark, odd_dir)
    feed = t.changes("booking_changes")
    b, tk, lg, ps, outcomes = booking_changes.apply_booking_changes(t.bookings, t.tickets, t.legs, t.passes, feed, now)
    wb, wt, wl, wp, want = replay_bookings(dicts(t.bookings), dicts(t.tickets), dicts(t.legs), dicts(t.passes),
                                           dicts(feed), now)
    got = {r.seq: r.outcome for r in outcomes.collect()}
    assert got == want

    def same(df, rows):
        return sorted(map(tuple, df.collect()), key=repr) == sorted((tuple(r.values()) for r in rows), key=repr)

    assert same(b, wb) and same(tk, wt) and same(lg, wl) and same(ps, wp)


def test_booking_patches_do_not_read_the_tickets_again(spark, tmp_path):
    import datetime as dt

    from replay_reference import replay_bookings
    from skyledger.operators import booking_changes
    from skyledger.schema import CHANGE_SCHEMAS, CLEAN_SCHEMAS

    now = dt.datetime(2025, 11, 22)
    # B1 is deleted after ticket 2 has moved away; tickets come twice, without a number or without a booking.
    rows = {
        "bookings": [("B1", now, 10), ("B2", now, 20), (None, now, 30)],
        "tickets": [(1, "B1", "P1"), (1, "B1", "P1"), (2, "B1", "P2"), (3, None, "P3"), (None, "B1", "P4"), (4, "B2", None)],
        "ticket_flights": [(n, 7, "Economy", 5) for n in (1, 2, 3, 4, None)],
        "boarding_passes": [(n, 7, 1, "1A") for n in (1, 2, 3, 4, None)],
    }
    tables = {}
    for name, values in rows.items():
        path = str(tmp_path / name)
        spark.createDataFrame(values, CLEAN_SCHEMAS[name]).write.parquet(path)
        tables[name] = spark.read.schema(CLEAN_SCHEMAS[name]).parquet(path)
    requests = [
        {"entity": "ticket", "op": "update", "ticket_no": 2, "book_ref": "B2", "passenger_id": "P9",
         "set_fields": ["book_ref", "passenger_id"]},
        {"entity": "booking", "op": "delete", "book_ref": "B1", "set_fields": ["book_ref"]},
        {"entity": "booking", "op": "delete", "book_ref": None, "set_fields": []},
        {"entity": "ticket", "op": "delete", "ticket_no": 4, "set_fields": ["ticket_no"]},
    ]
    schema = CHANGE_SCHEMAS["booking_changes"]
    feed = spark.createDataFrame(
        [tuple(({"seq": i, "received_at": now} | r).get(f.name) for f in schema.fields) for i, r in enumerate(requests)], schema)

    patches, outcomes = booking_changes.booking_patches(*tables.values(), feed, now)
    assert not [f for patch in patches.values() for keys in patch.removed for f in keys.inputFiles()]
    *want, want_outcomes = replay_bookings(*(dicts(t) for t in tables.values()), dicts(feed), now)
    assert {r.seq: r.outcome for r in outcomes.collect()} == want_outcomes
    for (name, table), expected in zip(tables.items(), want, strict=True):
        got = sorted(map(tuple, patches[name].apply(table).collect()), key=repr)
        assert got == sorted((tuple(r.values()) for r in expected), key=repr), name
