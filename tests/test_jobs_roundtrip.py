"""Jobs without reference SQL: exact round trips, counts against SQL, and audit consistency."""

from __future__ import annotations

from helpers import duck_over
from skyledger.operators import documents
from skyledger.plans import jobs
from skyledger.plans.tables import CleanTables


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clustered_write_reads_back_every_row(spark, odd_dir):
    assert same_rows(jobs.write_flights_clustered(spark, odd_dir), CleanTables(spark, odd_dir).flights)


def test_nested_field_read_equals_the_documents(spark, odd_dir):
    got = jobs.read_flight_document_fields(spark, odd_dir)
    docs = CleanTables(spark, odd_dir).flight_docs.selectExpr(
        "_id AS flight_id", "status", "aircraft.code AS aircraft_code",
        "departure.airport_code AS departure_airport", "arrival.airport_code AS arrival_airport")
    assert same_rows(got, docs)


def test_migration_counts_match_sql(spark, odd_dir):
    got = {r.collection: (r.documents, r.embedded) for r in jobs.migrate_documents(spark, odd_dir).collect()}
    con = duck_over(odd_dir)
    legs, bookings = con.execute(
        documents.DOCUMENTS_CTE + "SELECT count(*), count(DISTINCT book_ref) FROM d_legs").fetchone()
    seats = con.execute(documents.FLATTEN_SEATS_SQL.replace("SELECT s.aircraft_code, s.seat_no, s.fare_conditions",
                                                            "SELECT count(*)")).fetchone()[0]
    assert got["bookings"] == (bookings, legs)
    assert got["aircrafts"] == (40, seats)
    assert got["airports"] == (300, 0)
    assert got["flights"][1] == 0


def test_audits_are_consistent(spark, small_dir):
    for r in jobs.nesting_roundtrip_audit(spark, small_dir).collect():
        assert r.table_rows - r.lost == r.document_rows - r.gained, r
    for name, flights_lost in (("flights", 0), ("seats", 0)):
        row = [r for r in jobs.nesting_roundtrip_audit(spark, small_dir).collect() if r.entity == name][0]
        assert (row.lost, row.gained) == (flights_lost, 0)
    parity = {r.report: r for r in jobs.report_parity_audit(spark, small_dir).collect()}
    assert len(parity) == 17
    for r in parity.values():
        assert r.table_rows - r.only_in_tables == r.document_rows - r.only_in_documents, r
    assert parity["least_punctual_routes"].table_rows == jobs.least_punctual_routes(spark, small_dir).count()


def test_parity_reports_share_one_reading_of_the_booking_documents(spark, odd_dir, tmp_path):
    audit = jobs.report_parity_audit(spark, odd_dir)
    assert audit.inputFiles() and not [f for f in audit.inputFiles() if "/collections/bookings/" in f]
    t = jobs.stored_snapshot(spark, odd_dir, str(tmp_path / "snapshot"))
    legs, passes = t.doc_legs, t.doc_passes
    t.keep_embedded_legs(str(tmp_path / "embedded_legs"))
    assert legs.count() and same_rows(t.doc_legs, legs)
    assert passes.count() and same_rows(t.doc_passes, passes)
