"""Histories and as-of joins against one-change-at-a-time replays."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from replay_reference import ordered, plain, replay_fleet, replay_flights
from skyledger.functions.sequence import running_states
from skyledger.operators import history
from skyledger.operators.changes import FLIGHT_FIELDS
from skyledger.plans import warehouse
from skyledger.plans.tables import CleanTables


def dicts(df):
    return [r.asDict() for r in df.collect()]


def test_a_key_spread_over_partitions_keeps_its_states(spark):
    rows = [(k, i, None if i % 7 else (i,), i % 5 != 0) for k in (1, 2, 3) for i in range(600 if k == 2 else 4)]
    df = spark.createDataFrame(rows, "k long, at long, f struct<v: long>, opens boolean")
    got = {(r.k, r.at): (r.f.v, r.state, r.next_at)
           for r in running_states(df.repartition(6), ["k"], ["at"], ["f"], "opens", "at").collect()}
    for k, i, _, _ in rows:
        n = 600 if k == 2 else 4
        assert got[k, i] == (i // 7 * 7, sum(j % 5 != 0 for j in range(i + 1)), i + 1 if i + 1 < n else None)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_flight_history_equals_a_replay(spark, tables, request, tmp_path):
    folder = request.getfixturevalue(tables)
    t = CleanTables(spark, folder)
    flights, feed = dicts(t.flights), dicts(t.changes("flight_changes"))
    left, _, _, outcomes = replay_flights(flights, [], [], feed)
    states = defaultdict(list)
    for f in flights:
        states[f["flight_id"]].append([None, None, None, *[f[c] for c in FLIGHT_FIELDS]])
    for c in ordered(feed):
        flight, outcome = outcomes[c["seq"]]
        if outcome != "applied":
            continue
        if states[flight]:
            states[flight][-1][1] = c["received_at"]
        if c["op"] == "insert":
            new = [c[f] if f in c["set_fields"] and not f.startswith("actual") else None for f in FLIGHT_FIELDS]
            new = [v or "Scheduled" if f == "status" else v for f, v in zip(FLIGHT_FIELDS, new)]
        else:
            new = [c[f] if f in c["set_fields"] else old for f, old in zip(FLIGHT_FIELDS, states[flight][-1][3:])]
        if c["op"] != "delete":
            states[flight].append([c["received_at"], None, c["seq"], *new])
    want = sorted(((f, n, *s) for f, all_ in states.items() for n, s in enumerate(all_, 1)), key=repr)
    out = warehouse.flight_history(spark, folder, str(tmp_path))
    got = sorted(map(tuple, out.select("flight_id", "state", "valid_from", "valid_to", "seq", *FLIGHT_FIELDS).collect()), key=repr)
    assert got == want
    assert {r.flight_id for r in out.where("valid_to is null").collect()} == set(left)


@pytest.mark.parametrize("early", [0, 200])
def test_flights_meet_the_dimensions_of_their_departure(spark, odd_dir, tmp_path, early):
    """``early`` days are taken off all changes, so that many flights depart after some of them."""
    t = CleanTables(spark, odd_dir)
    feed = dicts(t.changes("fleet_changes"))
    flights = dicts(t.flights)
    due = sorted(f["scheduled_departure"] for f in flights if f["scheduled_departure"])
    for i, c in enumerate(feed):
        # Some changes arrive at the very moment a flight departs.
        c["received_at"] = due[i * 3 % len(due)] if early and i % 2 else c["received_at"] - dt.timedelta(days=early)
    changes = spark.createDataFrame(feed, t.changes("fleet_changes").schema)
    aircraft, airports = history.fleet_history(t.aircraft, t.airports, t.seats, t.flights, changes)
    got = {r.flight_id: tuple(r)[3:] for r in history.flights_as_of(t.flights, aircraft, airports).collect()}
    outcomes = replay_fleet(dicts(t.aircraft), dicts(t.airports), dicts(t.seats), flights, feed)[3]
    applied = [c for c in ordered(feed) if outcomes[c["seq"]] == "applied" and c["entity"] != "seat"]
    models = {r["aircraft_code"]: r["model"] for r in dicts(t.aircraft)}
    names = {r["airport_code"]: (r["airport_name"], r["city"]) for r in dicts(t.airports)}
    at = 0
    assert len(got) == len(flights)
    for f in sorted(flights, key=lambda f: f["scheduled_departure"] or dt.datetime.min):
        while at < len(applied) and f["scheduled_departure"] and applied[at]["received_at"] <= f["scheduled_departure"]:
            c, at = applied[at], at + 1
            if c["entity"] == "aircraft":
                if c["op"] == "delete":
                    models.pop(c["aircraft_code"])
                elif c["op"] == "insert" or "model" in c["set_fields"]:
                    models[c["aircraft_code"]] = plain(c["model"])
            elif c["op"] == "delete":
                del names[c["airport_code"]]
            else:
                old = names.get(c["airport_code"], (None, None))
                names[c["airport_code"]] = tuple(
                    plain(c[n]) if n in c["set_fields"] else o for n, o in zip(("airport_name", "city"), old))
        models.pop(None, None), names.pop(None, None)  # a record without a code belongs to no flight
        dep, arr = (names.get(f[k], (None, None)) for k in ("departure_airport", "arrival_airport"))
        model = models.get(f["aircraft_code"]) or "Unknown"
        assert got[f["flight_id"]] == (model, f["departure_airport"], dep[0] or "Unknown", dep[1] or "Unknown",
                                       f["arrival_airport"], arr[0] or "Unknown", arr[1] or "Unknown"), f
