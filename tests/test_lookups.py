"""Lookups of everything the change feeds name, against the tables and documents themselves."""

from __future__ import annotations

from skyledger.operators import search
from skyledger.plans import lookups
from skyledger.plans.tables import CleanTables


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_every_named_key_comes_back(spark, small_dir):
    t = CleanTables(spark, small_dir)
    got = lookups.lookup_rows(spark, small_dir).toPandas()
    assert set(got["entity"]) == {"booking", "ticket", "leg", "boarding_pass", "aircraft", "airport", "seat"}
    held = {r.book_ref for r in t.bookings.collect()}
    own = got[got["entity"] == "booking"]
    assert (own["found"] == own["book_ref"].isin(held)).all() and own["found"].any() and not own["found"].all()
    assert own.loc[~own["found"], "total_amount"].isna().all()
    named = t.changes("booking_changes").where("entity = 'booking' and op != 'insert' and book_ref is not null")
    assert set(own["book_ref"]) == {r.book_ref for r in named.collect()}


def test_documents_by_key(spark, small_dir):
    got = lookups.lookup_documents(spark, small_dir).toPandas()
    assert set(got["collection"]) == {"flights", "aircrafts", "airports"} and not got.duplicated(["collection", "id"]).any()
    assert (got["version"].notna() == got["found"]).all() and not got["found"].all()


def test_nesting_only_named_tickets_finds_the_same(spark, small_dir):
    t = CleanTables(spark, small_dir)
    changes = t.changes("booking_changes")
    got = lookups.lookup_embedded(spark, small_dir)
    keys = lookups._targets(changes, ["ticket_no"], "ticket")
    whole = search.lookup_embedded_tickets(t.booking_docs, keys).select("ticket_no", "found", "book_ref", "passenger_id", "version")
    assert rows(got.where("entity = 'ticket'").select(whole.columns)) == rows(whole)
    keys = lookups._targets(changes, ["ticket_no", "flight_id"], "boarding_pass")
    whole = search.lookup_embedded_passes(t.booking_docs, keys).select("ticket_no", "flight_id", "found", "boarding_no", "seat_no", "version")
    assert rows(got.where("entity = 'boarding_pass'").select(whole.columns)) == rows(whole)
