"""Search, paging and lookup over tables and documents.

A search is a filter plus a total order that ends on the key, so pages are stable and
every match lands on exactly one page. Table searches use LIKE '%term%' ignoring case
('%' and '_' in the term stay wildcards); document searches use an unanchored regular
expression ignoring case, Unicode letters included. Some document columns compare a
number exactly instead; a term that is not a number then matches nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.exprs import display_text
from skyledger.operators.documents import embedded_legs


@dataclass
class Search:
    """Matching rows before paging, with the order that makes pages stable."""

    matches: DataFrame
    order: list[Column]

    def page(self, page: int = 1, per_page: int = 20) -> DataFrame:
        """Rows (page - 1) * per_page + 1 to page * per_page of the ordered matches."""
        return self.matches.orderBy(*self.order).offset((page - 1) * per_page).limit(per_page)

    def total(self) -> DataFrame:
        """One row with the number of matches."""
        return self.matches.agg(F.count(F.lit(1)).alias("total"))


def like_term(c: Column, term: str) -> Column:
    """Text contains ``term`` ignoring case; '%' and '_' act as wildcards. NULL never matches."""
    escaped = term.replace("\\", "\\\\")
    return F.coalesce(c.cast("string").ilike(f"%{escaped}%"), F.lit(False))


def regex_term(c: Column, term: str) -> Column:
    """Unanchored regular expression ignoring case (Unicode too). NULL never matches."""
    return F.coalesce(c.cast("string").rlike(f"(?iu){term}"), F.lit(False))


def exact_number(c: Column, term: str) -> Column:
    """Numeric equality; a term that is not an integer matches nothing."""
    try:
        value = int(term.strip())
    except ValueError:
        return F.lit(False)
    return F.coalesce(c == F.lit(value), F.lit(False))


def _filtered(df: DataFrame, predicate: Column, term: str) -> DataFrame:
    return df if term == "" else df.where(predicate)


def _pick(column: str, allowed: list[str], fallback: str) -> str:
    return column if column in allowed else fallback


# --- Table searches ----------------------------------------------------------------

def search_flights(flights: DataFrame, column: str = "flight_no", term: str = "") -> Search:
    """Flights whose column contains the term; latest departure first. Unknown column: flight_id."""
    col = _pick(column, flights.columns, "flight_id")
    return Search(_filtered(flights, like_term(F.col(col), term), term),
                  [F.col("scheduled_departure").desc_nulls_last(), F.col("flight_id").asc()])


def search_bookings(bookings: DataFrame, column: str = "book_ref", term: str = "") -> Search:
    """Bookings whose reference, date or amount contains the term; newest first."""
    col = _pick(column, ["book_ref", "book_date", "total_amount"], "book_ref")
    return Search(_filtered(bookings, like_term(F.col(col), term), term),
                  [F.col("book_date").desc_nulls_last(), F.col("book_ref").asc()])


def search_aircraft(aircraft: DataFrame, column: str = "aircraft_code", term: str = "") -> Search:
    """Aircraft whose code, model or range contains the term; models shown for display."""
    col = _pick(column, ["aircraft_code", "model", "range"], "aircraft_code")
    matches = _filtered(aircraft, like_term(F.col(col), term), term).select(
        "aircraft_code", display_text("model").alias("model"), "range"
    )
    return Search(matches, [F.col("aircraft_code").asc()])


def search_airports(airports: DataFrame, column: str = "airport_code", term: str = "") -> Search:
    """Airports whose code, name, city, timezone or coordinates contain the term."""
    col = _pick(column, ["airport_code", "airport_name", "city", "timezone", "coordinates"], "airport_code")
    matches = _filtered(airports, like_term(F.col(col), term), term).select(
        "airport_code",
        display_text("airport_name").alias("airport_name"),
        display_text("city").alias("city"),
        "coordinates",
        "timezone",
    )
    return Search(matches, [F.col("airport_code").asc()])


def search_tickets(tickets: DataFrame, column: str = "ticket_no", term: str = "") -> Search:
    """Tickets whose number, booking or passenger contains the term; by ticket number."""
    col = _pick(column, ["ticket_no", "book_ref", "passenger_id"], "ticket_no")
    return Search(_filtered(tickets, like_term(F.col(col), term), term),
                  [F.col("ticket_no").asc_nulls_first(), F.col("book_ref").asc_nulls_first(),
                   F.col("passenger_id").asc_nulls_first()])


def search_legs(legs: DataFrame, column: str = "ticket_no", term: str = "") -> Search:
    """Legs whose ticket, flight, class or amount contains the term; by ticket and flight."""
    col = _pick(column, ["ticket_no", "flight_id", "fare_conditions", "amount"], "ticket_no")
    return Search(_filtered(legs, like_term(F.col(col), term), term),
                  [F.col("ticket_no").asc_nulls_first(), F.col("flight_id").asc_nulls_first(),
                   F.col("amount").asc_nulls_first(), F.col("fare_conditions").asc_nulls_first()])


def search_seats(seats: DataFrame, column: str = "aircraft_code", term: str = "") -> Search:
    """Seats whose aircraft, label or class contains the term; by aircraft and seat."""
    col = _pick(column, ["aircraft_code", "seat_no", "fare_conditions"], "aircraft_code")
    return Search(_filtered(seats, like_term(F.col(col), term), term),
                  [F.col("aircraft_code").asc(), F.col("seat_no").asc()])


def search_boarding_passes(passes: DataFrame, column: str = "ticket_no", term: str = "") -> Search:
    """Passes whose ticket, flight, boarding number or seat contains the term."""
    col = _pick(column, ["ticket_no", "flight_id", "boarding_no", "seat_no"], "ticket_no")
    return Search(_filtered(passes, like_term(F.col(col), term), term),
                  [F.col("ticket_no").asc_nulls_first(), F.col("flight_id").asc_nulls_first(),
                   F.col("boarding_no").asc_nulls_first(), F.col("seat_no").asc_nulls_first()])


# --- Document searches --------------------------------------------------------------

def doc_search_flights(flat_flights: DataFrame, column: str = "flight_no", term: str = "") -> Search:
    """Flattened flight documents; 'route' matches either airport code, flight_id exactly."""
    if column == "route":
        predicate = regex_term(F.col("departure_airport"), term) | regex_term(F.col("arrival_airport"), term)
    elif column == "flight_id":
        predicate = exact_number(F.col("flight_id"), term)
    elif column in flat_flights.columns:
        predicate = regex_term(F.col(column), term)
    else:
        predicate = F.lit(False)
    return Search(_filtered(flat_flights, predicate, term), [F.col("flight_id").asc()])


def doc_search_bookings(booking_docs: DataFrame, column: str = "book_ref", term: str = "") -> Search:
    """Booking documents by reference pattern (or exact amount); newest first, with version."""
    flat = booking_docs.select(F.col("_id").alias("book_ref"), "book_date", "total_amount", "version")
    if column == "total_amount":
        predicate = exact_number(F.col("total_amount"), term)
    elif column in flat.columns:
        predicate = regex_term(F.col(column), term)
    else:
        predicate = F.lit(False)
    return Search(_filtered(flat, predicate, term),
                  [F.col("book_date").desc_nulls_last(), F.col("book_ref").asc()])


def doc_search_aircraft(aircraft_docs: DataFrame, column: str = "aircraft_code", term: str = "") -> Search:
    """Aircraft documents by pattern (range exactly), with defaults for missing values."""
    flat = aircraft_docs.select(
        F.col("_id").alias("aircraft_code"),
        F.coalesce("model", F.lit("Unknown")).alias("model"),
        F.coalesce("range", F.lit(0).cast("bigint")).alias("range"),
        "version",
        F.col("model").alias("raw_model"),
        F.col("range").alias("raw_range"),
    )
    source = {"aircraft_code": "aircraft_code", "_id": "aircraft_code", "model": "raw_model"}
    if column == "range":
        predicate = exact_number(F.col("raw_range"), term)
    elif column in source:
        predicate = regex_term(F.col(source[column]), term)
    else:
        predicate = F.lit(False)
    matches = _filtered(flat, predicate, term).select("aircraft_code", "model", "range", "version")
    return Search(matches, [F.col("aircraft_code").asc()])


def doc_search_airports(airport_docs: DataFrame, column: str = "airport_code", term: str = "") -> Search:
    """Airport documents by pattern on any field, with defaults for missing text."""
    fields = {"airport_code": "_id", "_id": "_id", "airport_name": "airport_name", "city": "city",
              "coordinates": "coordinates", "timezone": "timezone"}
    predicate = regex_term(F.col(fields[column]), term) if column in fields else F.lit(False)
    matches = _filtered(airport_docs, predicate, term).select(
        F.col("_id").alias("airport_code"),
        F.coalesce("airport_name", F.lit("Unknown")).alias("airport_name"),
        F.coalesce("city", F.lit("Unknown")).alias("city"),
        F.coalesce("coordinates", F.lit("")).alias("coordinates"),
        F.coalesce("timezone", F.lit("")).alias("timezone"),
        "version",
    )
    return Search(matches, [F.col("airport_code").asc()])


def doc_search_tickets(flat_tickets: DataFrame, column: str = "ticket_no", term: str = "") -> Search:
    """Embedded tickets whose number, booking or passenger matches; the column is ignored."""
    predicate = (
        regex_term(F.col("ticket_no").cast("string"), term)
        | regex_term(F.col("book_ref"), term)
        | regex_term(F.col("passenger_id"), term)
    )
    return Search(_filtered(flat_tickets, predicate, term),
                  [F.col("ticket_no").asc_nulls_first(), F.col("book_ref").asc_nulls_first(),
                   F.col("passenger_id").asc_nulls_first()])


def doc_search_legs(flat_legs: DataFrame, column: str = "ticket_no", term: str = "") -> Search:
    """Embedded legs by pattern (amount exactly)."""
    if column == "amount":
        predicate = exact_number(F.col("amount"), term)
    elif column in ("ticket_no", "flight_id", "fare_conditions"):
        predicate = regex_term(F.col(column), term)
    else:
        predicate = F.lit(False)
    matches = _filtered(flat_legs, predicate, term).select("ticket_no", "flight_id", "fare_conditions", "amount")
    return Search(matches, [F.col("ticket_no").asc_nulls_first(), F.col("flight_id").asc_nulls_first(),
                            F.col("amount").asc_nulls_first(), F.col("fare_conditions").asc_nulls_first()])


def doc_search_seats(flat_seats: DataFrame, column: str = "aircraft_code", term: str = "") -> Search:
    """Embedded seats by pattern on code, label or class."""
    predicate = regex_term(F.col(column), term) if column in flat_seats.columns else F.lit(False)
    return Search(_filtered(flat_seats, predicate, term),
                  [F.col("aircraft_code").asc(), F.col("seat_no").asc(), F.col("fare_conditions").asc()])


def doc_search_boarding_passes(flat_passes: DataFrame, column: str = "ticket_no", term: str = "") -> Search:
    """Embedded boarding passes by pattern (boarding number exactly)."""
    if column == "boarding_no":
        predicate = exact_number(F.col("boarding_no"), term)
    elif column in flat_passes.columns:
        predicate = regex_term(F.col(column), term)
    else:
        predicate = F.lit(False)
    return Search(_filtered(flat_passes, predicate, term),
                  [F.col("ticket_no").asc_nulls_first(), F.col("flight_id").asc_nulls_first(),
                   F.col("boarding_no").asc_nulls_first(), F.col("seat_no").asc_nulls_first()])


def page_summary(searches: dict[str, tuple[Search, int, int]]) -> DataFrame:
    """Matches and pages per named search: total, page, per_page, ceil(total / per_page)."""
    rows = None
    for name, (search, page, per_page) in searches.items():
        one = search.total().select(
            F.lit(name).alias("search"),
            F.col("total"),
            F.lit(page).cast("bigint").alias("page"),
            F.lit(per_page).cast("bigint").alias("per_page"),
            ((F.col("total") + F.lit(per_page - 1)) / F.lit(per_page)).cast("bigint").alias("total_pages"),
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows


# --- Lookups by key ------------------------------------------------------------------

def lookup_rows(table: DataFrame, keys: DataFrame, key_cols: list[str]) -> DataFrame:
    """Every key with its matching rows (found = true), or one row of NULLs (found = false)."""
    marked = table.withColumn("_found", F.lit(True))
    joined = keys.join(marked, key_cols, "left")
    others = [c for c in table.columns if c not in key_cols]
    return joined.select(*key_cols, F.coalesce("_found", F.lit(False)).alias("found"), *others)


def lookup_documents(docs: DataFrame, keys: DataFrame, key_col: str, fields: list[str]) -> DataFrame:
    """Documents by exact ``_id``, flat, with their version."""
    flat = docs.select(F.col("_id").alias(key_col), *fields, "version")
    return lookup_rows(flat, keys, [key_col])


def lookup_embedded_legs(booking_docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Embedded legs by (ticket_no, flight_id) with their booking and its version."""
    legs = embedded_legs(booking_docs).select(
        "ticket_no",
        F.col("leg.flight_id").alias("flight_id"),
        "book_ref",
        F.col("leg.fare_conditions").alias("fare_conditions"),
        F.col("leg.amount").alias("amount"),
        "version",
    )
    return lookup_rows(legs, keys, ["ticket_no", "flight_id"])


def lookup_embedded_tickets(booking_docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Embedded tickets by ticket_no, with their booking and its version."""
    tickets = booking_docs.select(F.col("_id").alias("book_ref"), "version", F.explode("tickets").alias("t")).select(
        F.col("t.ticket_no").alias("ticket_no"), "book_ref", F.col("t.passenger_id").alias("passenger_id"), "version"
    )
    return lookup_rows(tickets, keys, ["ticket_no"])


def lookup_embedded_passes(booking_docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Embedded boarding passes by (ticket_no, flight_id), with their booking and its version."""
    passes = embedded_legs(booking_docs).where(F.col("leg.boarding_pass").isNotNull()).select(
        "ticket_no",
        F.col("leg.flight_id").alias("flight_id"),
        "book_ref",
        F.col("leg.boarding_pass.boarding_no").alias("boarding_no"),
        F.col("leg.boarding_pass.seat_no").alias("seat_no"),
        "version",
    )
    return lookup_rows(passes, keys, ["ticket_no", "flight_id"])


def lookup_embedded_seats(aircraft_docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Embedded seats by (aircraft_code, seat_no), with their aircraft document's version."""
    seats = aircraft_docs.select(F.col("_id").alias("aircraft_code"), "version", F.explode("seats").alias("s")).select(
        "aircraft_code", F.col("s.seat_no").alias("seat_no"), F.col("s.fare_conditions").alias("fare_conditions"),
        "version",
    )
    return lookup_rows(seats, keys, ["aircraft_code", "seat_no"])
