"""Applying the booking, ticket, leg and boarding-pass change feed to the cleaned tables.

A booking delete removes the tickets that list the booking at that moment, and with
them their legs and passes; a ticket update can move a ticket to another booking; an
insert may create a booking only if its ticket is new. These rules chain, so requests
are replayed one at a time in (received_at, seq) order, but only within a family:
the connected set of bookings and tickets a request can reach. Only rows a request
names take part; families are found with Spark over those rows, rows are shuffled by
family, and each family's requests stream through a short loop inside one task. Every
other row changes only through the cascades the replay reports, applied by anti-joins.

Outcomes: applied, missing_field, no_fields, duplicate_key, not_found.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.families import connected_families
from skyledger.functions.replay import replay_families
from skyledger.operators.patches import TablePatch
from skyledger.schema import CHANGE_SCHEMAS

ROW_SCHEMA = T.StructType(
    [T.StructField("family", T.StringType()), T.StructField("kind", T.StringType())]
    + [f for f in CHANGE_SCHEMAS["booking_changes"].fields]
    + [T.StructField("outcome", T.StringType())]
)

_ARROW_TYPES = {
    T.StringType: pa.string(), T.LongType: pa.int64(), T.TimestampNTZType: pa.timestamp("us"),
}


def arrow_schema(schema: T.StructType) -> pa.Schema:
    fields = []
    for f in schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            fields.append(pa.field(f.name, pa.list_(pa.string())))
        else:
            fields.append(pa.field(f.name, _ARROW_TYPES[type(f.dataType)]))
    return pa.schema(fields)


ROW_ARROW = arrow_schema(ROW_SCHEMA)

REQUIRED = {
    ("booking", "insert"): ["ticket_no", "book_ref", "passenger_id"],
    ("ticket", "insert"): ["ticket_no", "book_ref", "passenger_id"],
    ("leg", "insert"): ["ticket_no", "flight_id", "fare_conditions", "amount"],
    ("boarding_pass", "insert"): ["ticket_no", "flight_id", "boarding_no", "seat_no"],
    ("ticket", "update"): ["book_ref", "passenger_id"],
    ("leg", "update"): ["fare_conditions", "amount"],
    ("boarding_pass", "update"): ["boarding_no", "seat_no"],
}
KIND_OF = {"booking": "booking", "ticket": "ticket", "leg": "leg", "boarding_pass": "pass"}
KEYS = {"booking": ["book_ref"], "ticket": ["ticket_no"], "leg": ["ticket_no", "flight_id"],
        "pass": ["ticket_no", "flight_id"]}
COLUMNS = {"booking": ["book_ref", "book_date", "total_amount"], "ticket": ["ticket_no", "book_ref", "passenger_id"],
           "leg": ["ticket_no", "flight_id", "fare_conditions", "amount"],
           "pass": ["ticket_no", "flight_id", "boarding_no", "seat_no"]}


def _same(a, b) -> bool:
    """SQL equality: NULL matches nothing."""
    return a is not None and b is not None and a == b


def _matches(row: dict, change: dict, keys: list[str]) -> bool:
    return all(_same(row[k], change[k]) for k in keys)


def replay_family(rows: Iterator[dict], now: dt.datetime) -> Iterator[dict]:
    """Replay one family: its state rows first, then its requests in order.

    Yields one outcome per request as it is applied, then the family's new rows, then
    the cascades other rows must follow: every deleted booking ('gone') and every ticket
    number whose legs and passes were removed ('doomed').
    """
    state: dict[str, list[dict]] = {kind: [] for kind in KEYS}
    gone: set = set()
    doomed: set = set()
    family = None
    for r in rows:
        family = r["family"]
        if r["kind"] != "change":
            state[r["kind"]].append(r)
            continue
        outcome = _apply_one(state, r, now, gone, doomed)
        yield {"family": family, "kind": "outcome", "seq": r["seq"], "entity": r["entity"], "op": r["op"],
               "outcome": outcome}
    for kind in KEYS:
        yield from state[kind]
    for ref in gone:
        yield {"family": family, "kind": "gone", "book_ref": ref}
    for ticket_no in doomed:
        yield {"family": family, "kind": "doomed", "ticket_no": ticket_no}


def _apply_one(state: dict[str, list[dict]], c: dict, now: dt.datetime, gone: set, doomed_all: set) -> str:
    entity, op = c["entity"], c["op"]
    named = set(c["set_fields"] or [])
    kind = KIND_OF.get(entity)
    if kind is None or op not in ("insert", "update", "delete"):
        return "invalid"
    if any(f not in named for f in REQUIRED.get((entity, op), [])):
        return "missing_field"
    table = state[kind]
    if op == "insert":
        if entity in ("booking", "ticket"):
            if any(_same(t["ticket_no"], c["ticket_no"]) for t in state["ticket"]):
                return "duplicate_key"
            if entity == "booking" and not any(_same(b["book_ref"], c["book_ref"]) for b in state["booking"]):
                state["booking"].append(_row(c, "booking", book_date=now, total_amount=0))
            state["ticket"].append(_row(c, "ticket"))
            return "applied"
        if any(_matches(r, c, KEYS[kind]) for r in table):
            return "duplicate_key"
        table.append(_row(c, kind))
        return "applied"
    if op == "update" and entity == "booking" and not ({"book_date", "total_amount"} & named):
        return "no_fields"
    hits = [r for r in table if _matches(r, c, KEYS[kind])]
    if not hits:
        return "not_found"
    if op == "update":
        settable = [f for f in COLUMNS[kind] if f not in KEYS[kind] and f in named]
        for r in hits:
            for f in settable:
                r[f] = c[f]
        return "applied"
    state[kind] = [r for r in table if not _matches(r, c, KEYS[kind])]
    doomed: set = set()
    if kind == "booking":
        gone.add(c["book_ref"])
        doomed = {t["ticket_no"] for t in state["ticket"] if _same(t["book_ref"], c["book_ref"])} - {None}
        state["ticket"] = [t for t in state["ticket"] if not _same(t["book_ref"], c["book_ref"])]
    elif kind == "ticket":
        doomed = {c["ticket_no"]}
    doomed_all |= doomed
    if doomed:
        state["leg"] = [r for r in state["leg"] if r["ticket_no"] not in doomed]
        state["pass"] = [r for r in state["pass"] if r["ticket_no"] not in doomed]
    return "applied"


def _row(c: dict, kind: str, **values) -> dict:
    row = {"family": c["family"], "kind": kind}
    for f in COLUMNS[kind]:
        row[f] = values.get(f, c[f])
    return row


def ticket_node(c: Column) -> Column:
    return F.when(c.isNotNull(), F.concat(F.lit("t:"), c.cast("string")))


def booking_node(c: Column) -> Column:
    return F.when(c.isNotNull(), F.concat(F.lit("b:"), c))


def booking_of_node(node: Column) -> Column:
    """The book_ref of a ``booking_node``; NULL for every other node."""
    return F.when(node.startswith("b:"), F.substr(node, F.lit(3)))


def _tagged(df: DataFrame, kind: str) -> DataFrame:
    return df.select(
        *[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
          for f in ROW_SCHEMA.fields if f.name != "kind"],
        F.lit(kind).alias("kind"),
    ).select(*ROW_SCHEMA.fieldNames())


#: By table, the kinds of keys by which a batch removes rows.
BOOKING_REMOVALS = {"bookings": [["book_ref"]], "tickets": [["ticket_no"], ["book_ref"]]} | {
    name: [["ticket_no", "flight_id"], ["ticket_no"]] for name in ("ticket_flights", "boarding_passes")}


def apply_booking_changes(bookings: DataFrame, tickets: DataFrame, legs: DataFrame, passes: DataFrame,
                          changes: DataFrame, now: dt.datetime
                          ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame, DataFrame]:
    """(bookings, tickets, legs, passes, outcomes) after the changes; see ``booking_patches``."""
    patches, outcomes = booking_patches(bookings, tickets, legs, passes, changes, now)
    tables = {"bookings": bookings, "tickets": tickets, "ticket_flights": legs, "boarding_passes": passes}
    return *(patches[name].apply(table) for name, table in tables.items()), outcomes


def booking_patches(bookings: DataFrame, tickets: DataFrame, legs: DataFrame, passes: DataFrame, changes: DataFrame,
                    now: dt.datetime) -> tuple[dict[str, TablePatch], DataFrame]:
    """Returns (patches by table, outcomes (seq, entity, op, outcome)).

    Only rows some request names are replayed in order: bookings and tickets named by a
    request (with the bookings those tickets list), and legs and passes whose key a
    request names. Every other row can change only through a cascade: it goes when its
    booking is deleted or its ticket's legs and passes are removed, which the replay
    reports and anti-joins apply afterwards. So the replay and the family search grow
    with the batch, not with the tables.
    """
    t_col, b_col = F.col("ticket_no"), F.col("book_ref")
    named_tickets = changes.where(t_col.isNotNull()).select("ticket_no").distinct()
    # Materialized once: these tickets lead to the bookings, link the families and are replayed.
    in_t = tickets.join(named_tickets, "ticket_no", "left_semi").checkpoint()
    named_refs = changes.select("book_ref").unionByName(in_t.select("book_ref")).where(b_col.isNotNull()).distinct()
    in_b = bookings.join(named_refs, "book_ref", "left_semi")

    def named_keys(entity: str) -> DataFrame:
        return (changes.where((F.col("entity") == entity) & t_col.isNotNull() & F.col("flight_id").isNotNull())
                .select("ticket_no", "flight_id").distinct())

    named_legs, named_passes = named_keys("leg"), named_keys("boarding_pass")
    in_l = legs.join(named_legs, ["ticket_no", "flight_id"], "left_semi")
    in_p = passes.join(named_passes, ["ticket_no", "flight_id"], "left_semi")

    links = changes.where(F.col("entity").isin("booking", "ticket") & F.col("op").isin("insert", "update"))
    edges = in_t.select(ticket_node(t_col).alias("a"), booking_node(b_col).alias("b")).unionByName(
        links.select(ticket_node(t_col).alias("a"), booking_node(b_col).alias("b"))
    )
    home = F.coalesce(
        F.when(F.col("entity") == "booking", booking_node(b_col)),
        ticket_node(t_col),
        booking_node(b_col),
        F.concat(F.lit("x:"), F.col("seq").cast("string")),
    )
    requests = changes.withColumn("home", home)
    seeds = requests.select(F.col("home").alias("node")).unionByName(
        requests.select(ticket_node(t_col).alias("node"))
    ).unionByName(requests.select(booking_node(b_col).alias("node")))
    fam = connected_families(edges, seeds)

    def in_family(df: DataFrame, node: Column) -> DataFrame:
        keyed = df.withColumn("_node", node)
        return keyed.join(fam, keyed["_node"] == fam["node"]).drop("_node", "node")

    rows = (
        _tagged(in_family(in_b, booking_node(b_col)), "booking")
        .unionByName(_tagged(in_family(in_t, ticket_node(t_col)), "ticket"))
        .unionByName(_tagged(in_family(in_l, ticket_node(t_col)), "leg"))
        .unionByName(_tagged(in_family(in_p, ticket_node(t_col)), "pass"))
        .unionByName(_tagged(requests.join(fam, requests["home"] == fam["node"]).drop("home", "node"), "change"))
    )
    # Materialized once: the replayed rows feed four tables, the cascades and the outcomes.
    replayed = replay_families(rows, "family", lambda group: replay_family(group, now), ROW_SCHEMA,
                               ROW_ARROW).checkpoint()

    gone = replayed.where(F.col("kind") == "gone").select("book_ref").distinct()
    orphaned = tickets.join(gone, "book_ref", "left_semi").join(named_tickets, "ticket_no", "left_anti")
    # Materialized once: both legs and boarding passes go by these tickets.
    doomed = (
        replayed.where(F.col("kind") == "doomed").select("ticket_no")
        .unionByName(orphaned.select("ticket_no"))
        .where(t_col.isNotNull())
        .distinct()
        .checkpoint()
    )

    def replayed_rows(kind: str) -> DataFrame:
        return replayed.where(F.col("kind") == kind).select(*COLUMNS[kind])

    outcomes = replayed.where(F.col("kind") == "outcome").select("seq", "entity", "op", "outcome")
    return {
        "bookings": TablePatch(replayed_rows("booking"), [named_refs]),
        "tickets": TablePatch(replayed_rows("ticket"), [named_tickets, gone]),
        "ticket_flights": TablePatch(replayed_rows("leg"), [named_legs, doomed]),
        "boarding_passes": TablePatch(replayed_rows("pass"), [named_passes, doomed]),
    }, outcomes
