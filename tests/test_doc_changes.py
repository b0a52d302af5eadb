"""Document change jobs: version checks and embedded edits on hand-built requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skyledger.operators import doc_changes
from skyledger.plans.tables import CleanTables
from skyledger.schema import CHANGE_SCHEMAS, DOCUMENT_SCHEMAS

NOW = dt.datetime(2025, 11, 22)
T0 = dt.datetime(2025, 11, 15, 8, 0)


def changes(spark, feed, rows):
    schema = CHANGE_SCHEMAS[feed]
    full = []
    for i, r in enumerate(rows):
        row = {f.name: None for f in schema.fields}
        row.update(seq=i + 1, received_at=T0 + dt.timedelta(minutes=i))
        row.update(r)
        full.append(tuple(row[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def aircraft_docs(spark, seats=None):
    rows = [("C01", "Model A", 3000, seats, 1), ("C02", "Model B", 5000, [], 1)]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMAS["aircrafts"])


def airport_docs(spark):
    return spark.createDataFrame([("AAA", "A Intl", "Alpha", None, None, 1)], DOCUMENT_SCHEMAS["airports"])


def by_seq(df):
    return {r.seq: r for r in df.collect()}


def test_guarded_updates_one_winner(spark):
    feed = changes(spark, "fleet_changes", [
        {"entity": "aircraft", "op": "update", "aircraft_code": "C01", "model": "New", "range": 100,
         "set_fields": ["aircraft_code", "model"], "expected_version": 1},
        {"entity": "aircraft", "op": "update", "aircraft_code": "C01", "range": 200,
         "set_fields": ["aircraft_code", "range"], "expected_version": 1},
        {"entity": "aircraft", "op": "update", "aircraft_code": "C01", "set_fields": ["aircraft_code", "range"]},
        {"entity": "aircraft", "op": "update", "aircraft_code": "ZZZ", "set_fields": ["aircraft_code", "range"],
         "expected_version": 1},
        {"entity": "aircraft", "op": "delete", "aircraft_code": "C02", "set_fields": ["aircraft_code"]},
    ])
    aircraft, airports, outcomes = doc_changes.apply_fleet_doc_changes(aircraft_docs(spark, []), airport_docs(spark), feed)
    got = {s: (r.outcome, r.version) for s, r in by_seq(outcomes).items()}
    assert got == {1: ("applied", 2), 2: ("conflict", 2), 3: ("missing_version", 2), 4: ("not_found", None),
                   5: ("applied", None)}
    docs = {r["_id"]: r for r in aircraft.collect()}
    assert set(docs) == {"C01"}
    # A guarded replace: the range it did not name becomes NULL.
    assert (docs["C01"].model, docs["C01"].range, docs["C01"].version) == ("New", None, 2)


def test_seat_inserts_append_in_order(spark):
    feed = changes(spark, "fleet_changes", [
        {"entity": "seat", "op": "insert", "aircraft_code": "C01", "seat_no": "2A", "fare_conditions": "Economy",
         "set_fields": ["aircraft_code", "seat_no", "fare_conditions"]},
        {"entity": "seat", "op": "insert", "aircraft_code": "C01", "seat_no": "1A", "fare_conditions": "Business",
         "set_fields": ["aircraft_code", "seat_no", "fare_conditions"]},
        {"entity": "seat", "op": "delete", "aircraft_code": "C01", "seat_no": "9Z", "set_fields": ["aircraft_code"]},
    ])
    aircraft, _, outcomes = doc_changes.apply_fleet_doc_changes(aircraft_docs(spark, None), airport_docs(spark), feed)
    got = {s: (r.outcome, r.version) for s, r in by_seq(outcomes).items()}
    assert got == {1: ("applied", 2), 2: ("applied", 3), 3: ("not_found", 3)}
    c01 = [r for r in aircraft.collect() if r["_id"] == "C01"][0]
    assert [s.seat_no for s in c01.seats] == ["2A", "1A"] and c01.version == 3


def test_flight_document_rules_and_ids(spark):
    docs = spark.createDataFrame([
        (7, "QV0007", T0, T0, "Scheduled", None, None, ("C01", "Model A"), ("AAA", "A", "Alpha", None),
         ("BBB", "B", "Beta", None), 1)], DOCUMENT_SCHEMAS["flights"])
    insert_fields = ["flight_no", "scheduled_departure", "scheduled_arrival", "departure_airport",
                     "arrival_airport", "aircraft_code"]
    feed = changes(spark, "flight_changes", [
        {"op": "insert", "flight_no": "QV9", "scheduled_departure": T0, "scheduled_arrival": T0,
         "departure_airport": "AAA", "arrival_airport": "BBB", "aircraft_code": "C01", "set_fields": insert_fields},
        {"op": "insert", "flight_no": "QV9", "set_fields": ["flight_no"]},
        {"op": "insert", "flight_no": "QV9", "scheduled_departure": T0, "scheduled_arrival": T0, "status": "Boarding",
         "departure_airport": "AAA", "arrival_airport": "BBB", "aircraft_code": "C01",
         "set_fields": insert_fields + ["status"]},
        {"op": "update", "flight_id": 7, "status": "delayed", "set_fields": ["status"], "expected_version": 1},
        {"op": "update", "flight_id": 7, "status": "Delayed", "departure_airport": "CCC",
         "set_fields": ["status", "departure_airport"], "expected_version": 1},
        {"op": "update", "flight_id": 8, "status": "Delayed", "set_fields": ["status"], "expected_version": 1},
        {"op": "delete", "flight_id": 8, "set_fields": []},
    ])
    new_docs, outcomes = doc_changes.apply_flight_doc_changes(docs, feed)
    got = {s: (r.flight_id, r.outcome, r.version) for s, r in by_seq(outcomes).items()}
    assert got == {1: (8, "applied", 1), 2: (None, "missing_field", None), 3: (None, "invalid", None),
                   4: (7, "invalid", 1), 5: (7, "applied", 2), 6: (8, "applied", 2), 7: (8, "applied", None)}
    seven = new_docs.where(F.col("_id") == 7).first()
    # The embedded airport name stays stale after the code changes.
    assert seven.departure.airport_code == "CCC" and seven.departure.airport_name == "A"
    assert new_docs.count() == 1


def test_booking_documents_embedded_edits(spark, small_dir):
    t = CleanTables(spark, small_dir)
    doc = t.booking_docs.orderBy("_id").first()
    ticket = doc.tickets[0]
    leg = ticket.flight_legs[0]
    feed = changes(spark, "booking_changes", [
        {"entity": "booking", "op": "update", "book_ref": doc["_id"], "total_amount": 5,
         "set_fields": ["book_ref", "total_amount"], "expected_version": 1},
        {"entity": "booking", "op": "update", "book_ref": doc["_id"], "total_amount": 6,
         "set_fields": ["book_ref", "total_amount"], "expected_version": 1},
        {"entity": "boarding_pass", "op": "delete", "ticket_no": ticket.ticket_no, "flight_id": leg.flight_id,
         "set_fields": ["ticket_no", "flight_id"]},
        {"entity": "boarding_pass", "op": "update", "ticket_no": ticket.ticket_no, "flight_id": leg.flight_id,
         "boarding_no": 5, "seat_no": "9F", "set_fields": ["ticket_no", "flight_id", "boarding_no", "seat_no"],
         "expected_version": 3 if leg.boarding_pass is not None else 2},
        {"entity": "ticket", "op": "insert", "book_ref": doc["_id"], "ticket_no": 1, "passenger_id": "made-up",
         "set_fields": ["ticket_no", "book_ref", "passenger_id"]},
        {"entity": "booking", "op": "insert", "book_ref": "NEWREF01", "set_fields": ["book_ref"]},
        {"entity": "booking", "op": "insert", "book_ref": doc["_id"], "set_fields": ["book_ref"]},
    ])
    new_docs, outcomes = doc_changes.apply_booking_doc_changes(t.booking_docs, feed, NOW)
    got = {s: (r.outcome, r.version) for s, r in by_seq(outcomes).items()}
    had_pass = leg.boarding_pass is not None
    base = 3 if had_pass else 2
    assert got[1] == ("applied", 2) and got[2] == ("conflict", 2)
    assert got[3] == (("applied", 3) if had_pass else ("not_found", 2))
    assert got[4] == ("applied", base + 1)
    assert got[5] == ("applied", base + 2)
    assert got[6] == ("applied", 1) and got[7][0] == "duplicate_key"
    edited = new_docs.where(F.col("_id") == doc["_id"]).first()
    assert edited.total_amount == 5 and edited.version == base + 2
    first_leg = [t for t in edited.tickets if t.ticket_no == ticket.ticket_no][0].flight_legs[0]
    assert (first_leg.boarding_pass.boarding_no, first_leg.boarding_pass.seat_no) == (5, "9F")
    assert edited.tickets[-1].ticket_no == 1 and edited.tickets[-1].flight_legs == []
    fresh = new_docs.where(F.col("_id") == "NEWREF01").first()
    assert fresh.book_date == NOW and fresh.total_amount == 0 and fresh.tickets == []
    assert new_docs.count() == t.booking_docs.count() + 1


def test_absent_leg_is_not_found_whatever_the_version(spark, small_dir):
    t = CleanTables(spark, small_dir)
    ticket = t.booking_docs.orderBy("_id").first().tickets[0]
    leg = {"entity": "leg", "op": "update", "ticket_no": ticket.ticket_no, "fare_conditions": "Economy", "amount": 1,
           "set_fields": ["ticket_no", "flight_id", "fare_conditions", "amount"], "expected_version": 99}
    feed = changes(spark, "booking_changes", [
        leg | {"flight_id": -1},
        leg | {"flight_id": ticket.flight_legs[0].flight_id},
    ])
    _, outcomes = doc_changes.apply_booking_doc_changes(t.booking_docs, feed, NOW)
    assert {s: (r.outcome, r.version) for s, r in by_seq(outcomes).items()} == {1: ("not_found", 1), 2: ("conflict", 1)}


def test_single_kind_operations_ignore_other_requests(spark):
    from skyledger.operators import change_ops

    feed = changes(spark, "fleet_changes", [
        {"entity": "seat", "op": "insert", "aircraft_code": "C01", "seat_no": "2A", "fare_conditions": "Economy",
         "set_fields": ["aircraft_code", "seat_no", "fare_conditions"]},
        {"entity": "aircraft", "op": "delete", "aircraft_code": "C01", "set_fields": ["aircraft_code"]},
    ])
    aircraft, _, outcomes = change_ops.doc_insert_seats(aircraft_docs(spark, []), airport_docs(spark), feed)
    assert [(r.seq, r.outcome) for r in outcomes.collect()] == [(1, "applied")]
    assert {r["_id"] for r in aircraft.collect()} == {"C01", "C02"}


def test_embedded_lookups(spark, small_dir):
    from skyledger.operators import search

    t = CleanTables(spark, small_dir)
    doc = t.booking_docs.orderBy("_id").first()
    ticket = doc.tickets[0]
    keys = spark.createDataFrame([(ticket.ticket_no,), (-1,)], "ticket_no long")
    rows = {r.ticket_no: r for r in search.lookup_embedded_tickets(t.booking_docs, keys).collect()}
    assert rows[ticket.ticket_no].found and rows[ticket.ticket_no].book_ref == doc["_id"]
    assert not rows[-1].found and rows[-1].version is None
    seat_keys = spark.createDataFrame([("nope", "1A")], "aircraft_code string, seat_no string")
    assert search.lookup_embedded_seats(t.aircraft_docs, seat_keys).first().found is False


def test_guarded_update_lacking_a_field_changes_nothing(spark, small_dir):
    t = CleanTables(spark, small_dir)
    doc = t.booking_docs.orderBy("_id").first()
    ticket, leg = doc.tickets[0], doc.tickets[0].flight_legs[0]
    feed = changes(spark, "booking_changes", [
        {"entity": "leg", "op": "update", "ticket_no": ticket.ticket_no, "flight_id": leg.flight_id,
         "fare_conditions": "Business", "set_fields": ["ticket_no", "flight_id", "fare_conditions"],
         "expected_version": 1},
        {"entity": "leg", "op": "update", "ticket_no": ticket.ticket_no, "flight_id": leg.flight_id,
         "fare_conditions": "Business", "set_fields": ["ticket_no", "flight_id", "fare_conditions"]},
        {"entity": "leg", "op": "update", "ticket_no": ticket.ticket_no, "flight_id": leg.flight_id,
         "fare_conditions": "Business", "amount": 7, "set_fields": ["ticket_no", "flight_id", "fare_conditions",
                                                                    "amount"], "expected_version": 1},
    ])
    new_docs, outcomes = doc_changes.apply_booking_doc_changes(t.booking_docs, feed, NOW)
    got = {s: (r.outcome, r.version) for s, r in by_seq(outcomes).items()}
    assert got == {1: ("missing_field", 1), 2: ("missing_version", 1), 3: ("applied", 2)}
    edited = new_docs.where(F.col("_id") == doc["_id"]).first()
    first = [x for x in edited.tickets if x.ticket_no == ticket.ticket_no][0].flight_legs[0]
    assert (first.fare_conditions, first.amount) == ("Business", 7)


def test_named_null_status_is_invalid(spark):
    docs = spark.createDataFrame([], DOCUMENT_SCHEMAS["flights"])
    fields = ["flight_no", "scheduled_departure", "scheduled_arrival", "departure_airport", "arrival_airport",
              "aircraft_code"]
    row = {"op": "insert", "flight_no": "QV1", "scheduled_departure": T0, "scheduled_arrival": T0,
           "departure_airport": "AAA", "arrival_airport": "BBB", "aircraft_code": "C01"}
    feed = changes(spark, "flight_changes", [dict(row, set_fields=fields + ["status"]), dict(row, set_fields=fields)])
    new_docs, outcomes = doc_changes.apply_flight_doc_changes(docs, feed)
    got = {s: (r.flight_id, r.outcome) for s, r in by_seq(outcomes).items()}
    assert got == {1: (None, "invalid"), 2: (1, "applied")}
    assert new_docs.first().status == "Scheduled"


def test_documents_inserted_without_a_key_are_written(spark):
    every = ["aircraft_code", "model", "range"]
    feed = changes(spark, "fleet_changes", [
        {"entity": "aircraft", "op": "insert", "model": "No code", "range": 10, "set_fields": every},
        {"entity": "airport", "op": "insert", "airport_name": "No code", "city": "Nowhere",
         "set_fields": ["airport_code", "airport_name", "city"]},
    ])
    aircraft, airports, outcomes = doc_changes.apply_fleet_doc_changes(aircraft_docs(spark, []), airport_docs(spark), feed)
    applied = [r.entity for r in outcomes.where("outcome = 'applied'").collect()]
    assert aircraft.where("_id is null").count() == applied.count("aircraft")
    assert airports.where("_id is null").count() == applied.count("airport")
    assert applied


def test_replaced_bookings_are_listed_without_reading_documents(spark, odd_dir, tmp_path):
    t = CleanTables(spark, odd_dir)
    path = str(tmp_path / "bookings")
    t.booking_docs.write.parquet(path)
    docs = spark.read.schema(DOCUMENT_SCHEMAS["bookings"]).parquet(path)
    held = docs.where(F.size("tickets") > 0).orderBy("_id").first()
    ticket_no = held.tickets[0].ticket_no
    feed = changes(spark, "booking_changes", [
        {"entity": "ticket", "op": "update", "ticket_no": ticket_no, "passenger_id": "P1",
         "set_fields": ["passenger_id"], "expected_version": 1},
        {"entity": "booking", "op": "insert", "book_ref": "", "set_fields": ["book_ref"]},
        {"entity": "booking", "op": "insert", "book_ref": "b:t:1", "set_fields": ["book_ref"]},
        {"entity": "booking", "op": "delete", "book_ref": "absent", "set_fields": ["book_ref"]},
        {"entity": "booking", "op": "delete", "book_ref": None, "set_fields": ["book_ref"]},
        {"entity": "leg", "op": "delete", "ticket_no": None, "flight_id": None, "set_fields": []},
    ])
    patch, outcomes = doc_changes.booking_doc_patch(docs, feed, NOW)
    assert patch.removed[0].inputFiles() == []
    replaced = [r["_id"] for r in patch.removed[0].collect()]
    assert len(replaced) == len(set(replaced)) and {held["_id"], "", "b:t:1"} <= set(replaced)
    assert [by_seq(outcomes)[s].outcome for s in range(1, 7)] == [
        "applied", "applied", "applied", "not_found", "not_found", "not_found"]
    after = {r["_id"]: r.version for r in patch.apply(docs).collect()}
    assert after == {r["_id"]: 1 for r in docs.collect()} | {held["_id"]: 2, "": 1, "b:t:1": 1}
