"""Lazy access to the cleaned tables and freshly built documents of one data folder."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import clean, documents
from skyledger.operators.reports import flight_routes
from skyledger.schema import CLEAN_SCHEMAS
from skyledger.sources.tables import read_changes, read_documents, read_raw, read_table, write_table


class CleanTables:
    """The eight cleaned tables of a folder of raw exports, built on first use.

    Each property is a lazy DataFrame; nothing runs until an action.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    def changes(self, name: str) -> DataFrame:
        return read_changes(self.spark, self.folder, name)

    @cached_property
    def aircraft(self) -> DataFrame:
        return clean.clean_aircraft(self.raw("aircrafts_data"))

    @cached_property
    def airports(self) -> DataFrame:
        return clean.clean_airports(self.raw("airports_data"))

    @cached_property
    def flights(self) -> DataFrame:
        return clean.clean_flights(self.raw("flights"))

    @cached_property
    def routes(self) -> DataFrame:
        return flight_routes(self.flights)

    @cached_property
    def bookings(self) -> DataFrame:
        return clean.clean_bookings(self.raw("bookings"))

    @cached_property
    def tickets(self) -> DataFrame:
        return clean.clean_tickets(self.raw("tickets"))

    @cached_property
    def legs(self) -> DataFrame:
        return clean.clean_ticket_flights(self.raw("ticket_flights"))

    @cached_property
    def seats(self) -> DataFrame:
        return clean.clean_seats(self.raw("seats"))

    @cached_property
    def passes(self) -> DataFrame:
        return clean.clean_boarding_passes(self.raw("boarding_passes"))

    def by_name(self, name: str) -> DataFrame:
        return {
            "aircrafts_data": self.aircraft,
            "airports_data": self.airports,
            "flights": self.flights,
            "bookings": self.bookings,
            "tickets": self.tickets,
            "ticket_flights": self.legs,
            "seats": self.seats,
            "boarding_passes": self.passes,
        }[name]

    # Documents built from the cleaned tables.
    @cached_property
    def aircraft_docs(self) -> DataFrame:
        return documents.nest_aircraft(self.aircraft, self.seats)

    @cached_property
    def airport_docs(self) -> DataFrame:
        return documents.nest_airports(self.airports)

    @cached_property
    def flight_docs(self) -> DataFrame:
        return documents.nest_flights(self.flights, self.aircraft, self.airports)

    @cached_property
    def booking_docs(self) -> DataFrame:
        return documents.nest_bookings(self.bookings, self.tickets, self.legs, self.routes, self.passes)

    # Rows embedded in the booking documents, from the tables where no documents are stored.
    @cached_property
    def doc_bookings(self) -> DataFrame:
        return documents.booked_bookings(self.bookings, self.tickets, self.legs, self.flights)

    @cached_property
    def doc_tickets(self) -> DataFrame:
        return documents.booked_tickets(self.bookings, self.tickets, self.legs, self.flights).drop("version")

    @cached_property
    def doc_legs(self) -> DataFrame:
        return self.booked_legs.drop("book_ref", "version")

    @cached_property
    def booked_legs(self) -> DataFrame:
        return documents.booked_legs(self.bookings, self.tickets, self.legs, self.routes, self.passes)

    @cached_property
    def doc_passes(self) -> DataFrame:
        return documents.booked_passes(self.bookings, self.tickets, self.legs, self.flights, self.passes)


class StoredTables(CleanTables):
    """Cleaned tables (and optionally collections) read back from folders written earlier.

    ``tables_dir`` holds one folder per table as written by the cleaning job;
    ``documents_dir`` one folder per collection as written by the migration job.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, documents_dir: str | None = None):
        super().__init__(spark, tables_dir)
        t = {n: read_table(spark, os.path.join(tables_dir, n), CLEAN_SCHEMAS[n]) for n in CLEAN_SCHEMAS}
        self.__dict__.update(
            aircraft=t["aircrafts_data"], airports=t["airports_data"], flights=t["flights"],
            bookings=t["bookings"], tickets=t["tickets"], legs=t["ticket_flights"], seats=t["seats"],
            passes=t["boarding_passes"],
        )
        if documents_dir:
            d = {n: read_documents(spark, os.path.join(documents_dir, n), n)
                 for n in ("aircrafts", "airports", "flights", "bookings")}
            self.__dict__.update(
                aircraft_docs=d["aircrafts"], airport_docs=d["airports"], flight_docs=d["flights"],
                booking_docs=d["bookings"], doc_bookings=d["bookings"].drop("tickets"),
                doc_tickets=documents.flatten_tickets(d["bookings"]),
                booked_legs=documents.embedded_legs(d["bookings"]).select(
                    "ticket_no", "leg.flight_id", "leg.fare_conditions", "leg.amount", "leg.route", "book_ref", "version"),
                doc_passes=documents.flatten_boarding_passes(d["bookings"]),
            )

    def keep_embedded_legs(self, path: str) -> None:
        """Write the legs embedded in the booking documents to ``path``; ``doc_legs`` and ``doc_passes`` read them there.

        A scan of the documents decodes all their nested arrays, whatever a report asks for. Several
        reports together read less from one row per leg, of which each takes only its own fields.
        """
        embedded = documents.embedded_legs(self.booking_docs).select("ticket_no", "leg")
        write_table(embedded, path)
        written = read_table(self.spark, path, embedded.schema)
        self.__dict__.update(doc_legs=documents.leg_columns(written), doc_passes=documents.pass_columns(written))
