"""Ranked flight search against a scan of all flights for every search."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter

import pytest

from skyledger.operators import ranked_search
from skyledger.plans import warehouse
from skyledger.plans.tables import CleanTables


def terms(*texts) -> set[str]:
    return {t.lower() for text in texts for t in re.findall(r"[^\W_]+", text or "")}


def scan(flights: list[dict], search: str) -> list[tuple]:
    held = {f["flight_id"]: terms(f["flight_no"], f["departure_airport"], f["arrival_airport"]) for f in flights}
    number = Counter(t for found in held.values() for t in found)
    scored = []
    for f in flights:
        common = terms(search) & held[f["flight_id"]]
        if common:
            due = f["scheduled_departure"]
            score = round(sum(math.log(1 + len(flights) / number[t]) for t in sorted(common)), 6)
            scored.append((-score, due is None, -((due or dt.datetime.min) - dt.datetime.min).total_seconds(), f["flight_id"]))
    return [(rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:20], 1)]


@pytest.fixture(scope="module")
def flights(spark, odd_dir):
    return [r.asDict() for r in CleanTables(spark, odd_dir).flights.collect()]


def test_all_searches_equal_a_scan(spark, odd_dir, flights, tmp_path, capsys):
    got = {}
    for r in warehouse.ranked_flight_search(spark, odd_dir, str(tmp_path)).orderBy("search", "rank").collect():
        got.setdefault(r.search, []).append((r.rank, r.flight_id, pytest.approx(r.score, abs=2e-6)))
    searches = {f["flight_no"] for f in flights} | {
        f"{f['departure_airport']} to {f['arrival_airport']}" for f in flights if f["departure_airport"] and f["arrival_airport"]}
    assert set(got) == {s for s in searches if s and terms(s)}
    for search in sorted(got)[::7]:
        assert scan(flights, search) == got[search], search

    hub = Counter(f["departure_airport"] for f in flights).most_common(1)[0][0]
    for text in (f"{hub.lower()}, please: {flights[5]['flight_no']}!", f"to {hub} {flights[9]['arrival_airport']} {hub}", "nowhere", ""):
        found = ranked_search.search_flights(spark, str(tmp_path), text).orderBy("rank")
        assert [(r.rank, r.flight_id, pytest.approx(r.score, abs=2e-6)) for r in found.collect()] == scan(flights, text), text
    ranked_search.search_flights(spark, str(tmp_path), hub).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("PushedFilters") == plan.count(f"EqualTo(term,{hub.lower()})") > 0


def test_searches_with_many_terms(spark, tmp_path):
    rows = [(i, f"N {i % 7} {i % 3}", dt.datetime(2025, 1, 1 + i % 20), ("AAA", "BBB", None)[i % 3], ("CCC", "É-1")[i % 2])
            for i in range(200)]
    df = spark.createDataFrame(rows, "flight_id long, flight_no string, scheduled_departure timestamp_ntz, "
                                     "departure_airport string, arrival_airport string")
    ranked_search.write_flight_index(df, str(tmp_path))
    searches = ["n 3 1 aaa é", "É 1", "bbb ccc 2 2 6", "zzz", "N"]
    out = ranked_search.search_all(spark, str(tmp_path), spark.createDataFrame([(s,) for s in searches * 2], "search string"))
    got = {s: [] for s in searches}
    for r in out.orderBy("search", "rank").collect():
        got[r.search].append((r.rank, r.flight_id, pytest.approx(r.score, abs=2e-6)))
    assert got == {s: scan([r.asDict() for r in df.collect()], s) for s in searches}
