"""Paging, the star schema, unit revenue and delay prediction against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from skyledger.operators import delays, paging, unit_revenue
from skyledger.plans import warehouse
from skyledger.plans.tables import CleanTables


def dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return CleanTables(spark, odd_dir)


def test_pages_continue_after_the_last_key(spark, odd, odd_dir, tmp_path, capsys):
    rows = warehouse.keyset_pages(spark, odd_dir, str(tmp_path)).orderBy("flight_id").collect()
    ids = sorted(f["flight_id"] for f in dicts(odd.flights) if f["status"] == "Scheduled")
    assert [(r.page, r.after_id, r.flight_id) for r in rows] == [
        (i // 20 + 1, ids[i // 20 * 20 - 1] if i >= 20 else None, flight) for i, flight in enumerate(ids)]
    listing = spark.read.parquet(f"{tmp_path}/scheduled_flights")
    for after in (None, ids[19], ids[25], ids[-1]):
        page = paging.page_after(listing, "flight_id", after, 20)
        assert [r.flight_id for r in page.collect()] == [i for i in ids if after is None or i > after][:20]
    paging.page_after(listing, "flight_id", ids[19], 20).explain("formatted")
    assert f"GreaterThan(flight_id,{ids[19]})" in capsys.readouterr().out


def test_star_schema_loses_and_repeats_no_flight(spark, odd, odd_dir, tmp_path):
    got = {r.flight_id: r for r in warehouse.build_star_schema(spark, odd_dir, str(tmp_path)).collect()}
    flights = dicts(odd.flights)
    models = {r["aircraft_code"]: r["model"] for r in dicts(odd.aircraft)}
    revenue, passengers = Counter(), Counter(r["flight_id"] for r in dicts(odd.passes))
    for leg in dicts(odd.legs):
        revenue[leg["flight_id"]] += leg["amount"] or 0
    assert len(got) == len(flights) == spark.read.parquet(f"{tmp_path}/flight_facts").count()
    dates, routes = defaultdict(set), defaultdict(set)
    for f in flights:
        r, due = got[f["flight_id"]], f["scheduled_departure"]
        route = f"{f['departure_airport']} -> {f['arrival_airport']}" if f["departure_airport"] and f["arrival_airport"] else None
        assert (r.departure_date, r.route, r.aircraft_code, r.aircraft_model, r.revenue, r.passengers) == (
            due and due.date(), route, f["aircraft_code"], models.get(f["aircraft_code"]) or "Unknown",
            revenue[f["flight_id"]], passengers[f["flight_id"]])
        dates[r.date_id].add(r.departure_date)
        routes[r.route_id].add(r.route)
    for ids in (dates, routes):
        members = [m for found in ids.values() for m in found]
        assert None not in ids and len(members) == len(set(members)) == len(ids)


def test_unit_revenue(spark, odd, odd_dir):
    places = {}
    for a in dicts(odd.airports):
        if a["coordinates"]:
            places[a["airport_code"]] = [math.radians(float(x)) for x in a["coordinates"].strip("()").split(",")]
    seats, revenue = Counter(s["aircraft_code"] for s in dicts(odd.seats)), Counter()
    for leg in dicts(odd.legs):
        revenue[leg["flight_id"]] += leg["amount"] or 0
    want = defaultdict(lambda: [0, 0.0])
    for f in dicts(odd.flights):
        ends = [places.get(f[k]) for k in ("departure_airport", "arrival_airport")]
        if f["status"] == "Arrived" and all(ends) and seats[f["aircraft_code"]]:
            (lon1, lat1), (lon2, lat2) = ends
            angle = math.acos(min(1, math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(lat2) * math.cos(lon1 - lon2)))
            total = want[f"{f['departure_airport']} -> {f['arrival_airport']}"]
            total[0] += revenue[f["flight_id"]]
            total[1] += seats[f["aircraft_code"]] * angle * 3958.8
    got = {r.route: r for r in warehouse.revenue_per_seat_mile(spark, odd_dir).collect()}
    assert set(got) == {route for route, (_, miles) in want.items() if miles > 1e-3}
    for route, r in got.items():
        assert r.total_revenue == want[route][0] and math.isclose(r.seat_miles, want[route][1], rel_tol=1e-6)
        assert math.isclose(r.revenue_per_seat_mile, want[route][0] / want[route][1], rel_tol=1e-6)


def test_coordinates_of_another_form_are_unknown(spark):
    texts = ["(77.8,-62)", " ( 1e1 , +2. ) ", "(1,2,3)", "1,2", "(a,2)", "()", "", None]
    lon, lat = unit_revenue.longitude_latitude("c")
    rows = spark.createDataFrame([(t,) for t in texts], "c string").select(lon, lat).collect()
    assert list(map(tuple, rows)) == [(77.8, -62.0), (10.0, 2.0)] + [(None, None)] * 6


ROUTES = ("flight_id long, status string, route string, aircraft_code string, scheduled_departure timestamp_ntz, "
          "scheduled_arrival timestamp_ntz, actual_arrival timestamp_ntz")


def made_up_flights(spark, delay_of, n=3000, other=0):
    rng, rows = random.Random(8), []
    for i in range(n):
        due = dt.datetime(2025, 6, 1) + dt.timedelta(hours=rng.randrange(24 * 180))
        route, aircraft = f"R{rng.randrange(20)}", f"A{rng.randrange(8)}"
        late = delay_of(route, aircraft, due.hour) + (other if due.month >= 10 else 0)
        status = "Arrived" if due < dt.datetime(2025, 11, 15) else "Scheduled"
        rows.append((i, status, route, aircraft, due, due, due + dt.timedelta(minutes=late) if status == "Arrived" else None))
    return spark.createDataFrame(rows, ROUTES)


def predicted(flights):
    parts = delays.split_flights(flights)
    train = parts.where("part = 'train'")
    means = delays.trait_means(train)
    model, mean = delays.fit_delays(train, means)
    out = delays.predict_delays(parts.where("part != 'train'"), means, model, mean)
    return out, delays.delay_errors(out, mean).first()


@pytest.mark.parametrize("cause", range(3))
def test_a_delay_fixed_by_one_trait_is_found(spark, cause):
    _, errors = predicted(made_up_flights(spark, lambda *traits: hash_of(traits[cause])))
    assert errors.flights > 100 and errors.model_error <= 0.5 * errors.mean_error


def hash_of(trait) -> int:
    return sum(map(ord, str(trait))) * 37 % 90 - 20


def test_predictions_know_nothing_of_the_future(spark):
    chance = random.Random(1)
    noise = [chance.randint(-30, 90) for _ in range(3000)]
    first, errors = predicted(made_up_flights(spark, lambda *_, n=iter(noise): next(n)))
    assert errors.model_error <= 1.1 * errors.mean_error
    second, _ = predicted(made_up_flights(spark, lambda *_, n=iter(noise): next(n), other=500))
    old, new = ({r.flight_id: r.predicted_delay for r in p.collect()} for p in (first, second))
    assert old == pytest.approx(new) and None not in old.values()


def test_predictions_without_past_flights(spark):
    upcoming = made_up_flights(spark, lambda *_: 5).where(F.col("status") == "Scheduled")
    assert {r.predicted_delay for r in predicted(upcoming)[0].collect()} == {0.0}


def test_delay_job(spark, odd, odd_dir, tmp_path):
    rows = warehouse.predict_flight_delays(spark, odd_dir, str(tmp_path)).collect()
    flights = {f["flight_id"]: f for f in dicts(odd.flights)}
    assert Counter(r.part for r in rows)["upcoming"] == sum(f["status"] in ("Scheduled", "On Time", "Delayed") for f in flights.values())
    for r in rows:
        f = flights[r.flight_id]
        assert r.predicted_delay is not None
        assert r.actual_delay == (None if r.part == "upcoming" else (f["actual_arrival"] - f["scheduled_arrival"]).total_seconds() / 60)
    assert spark.read.parquet(f"{tmp_path}/errors").count() == 1
