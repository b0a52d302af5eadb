"""Fleet requests on documents against a replay of one request at a time."""

from __future__ import annotations

import pytest

from replay_reference import missing, ordered
from skyledger.operators import doc_changes
from skyledger.plans.tables import CleanTables

UPDATES = {"seat": ["fare_conditions"]}


def replay_documents(aircraft: list[dict], airports: list[dict], changes: list[dict]):
    """({_id: document} of both collections, {seq: (outcome, version)}); NULL is a key like any other."""
    docs = {"aircraft": {d["_id"]: d for d in aircraft}, "airport": {d["_id"]: d for d in airports}}
    out = {}
    for c in ordered(changes):
        entity, op, named = c["entity"], c["op"], set(c["set_fields"] or [])
        table = docs["airport" if entity == "airport" else "aircraft"]
        key = c["airport_code" if entity == "airport" else "aircraft_code"]
        doc = table.get(key)
        seats = [s for s in doc["seats"] or [] if s["seat_no"] == c["seat_no"]] if doc and entity == "seat" else []
        absent = doc is None or (entity == "seat" and op != "insert" and not seats)
        if op == "update" and c["expected_version"] is None:
            outcome = "missing_version"
        elif (missing(c, entity) if op == "insert" else op == "update" and not named.issuperset(UPDATES.get(entity, []))):
            outcome = "missing_field"
        elif op == "insert" and entity != "seat" and doc:
            outcome = "duplicate_key"
        elif absent and not (op == "insert" and entity != "seat"):
            outcome = "not_found"
        elif op == "update" and c["expected_version"] != doc["version"]:
            outcome = "conflict"
        else:
            outcome = "applied"
            given = {f: c[f] if f in named else None for f in ("model", "range", "airport_name", "city", "coordinates", "timezone")}
            if entity == "seat":
                if op == "insert":
                    doc["seats"] = [*(doc["seats"] or []), {"seat_no": c["seat_no"], "fare_conditions": c["fare_conditions"]}]
                elif op == "update":
                    seats[0]["fare_conditions"] = c["fare_conditions"]
                else:
                    doc["seats"] = [s for s in doc["seats"] if s["seat_no"] != c["seat_no"]]
                doc["version"] += 1
            elif op == "insert":
                fields = ["model", "range"] if entity == "aircraft" else ["airport_name", "city", "coordinates", "timezone"]
                table[key] = {"_id": key, **{f: given[f] for f in fields}, **({"seats": []} if entity == "aircraft" else {}), "version": 1}
            elif op == "update":
                doc.update({f: given[f] for f in (["model", "range"] if entity == "aircraft" else
                                                  named & {"airport_name", "city", "coordinates", "timezone"})})
                doc["version"] += 1
            else:
                del table[key]
        out[c["seq"]] = (outcome, table[key]["version"] if key in table else None)
    return docs["aircraft"], docs["airport"], out


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_fleet_documents_equal_a_replay(spark, tables, request):
    t = CleanTables(spark, request.getfixturevalue(tables))
    feed = t.changes("fleet_changes")

    def dicts(df):
        return [r.asDict(recursive=True) for r in df.collect()]

    want = replay_documents(dicts(t.aircraft_docs), dicts(t.airport_docs), dicts(feed))
    aircraft, airports, outcomes = doc_changes.apply_fleet_doc_changes(t.aircraft_docs, t.airport_docs, feed)
    assert {r.seq: (r.outcome, r.version) for r in outcomes.collect()} == want[2]

    def plain(docs):
        return sorted(({**d, "seats": sorted(d.get("seats") or [], key=repr)} for d in docs), key=lambda d: repr(d["_id"]))

    assert plain(dicts(aircraft)) == plain(want[0].values())
    assert plain(dicts(airports)) == plain(want[1].values())
