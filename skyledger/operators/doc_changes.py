"""Applying change feeds to document collections with optimistic versions.

Every document carries a version. A guarded request names the version it expects and
is refused ('conflict') unless that is the document's current version; each applied
edit adds 1. Whether a request succeeds therefore depends on every earlier request to
the same document, so requests replay one at a time, in (received_at, seq) order,
per document family: one flight, one aircraft (with its seats), one airport, or the
connected bookings that share tickets. Spark shuffles the documents requests name,
and the requests, by family and sorts them; each family's requests stream through a
short loop inside one task, and untouched documents pass through unchanged. Documents
travel as JSON text with a fixed timestamp layout, so nested arrays need no special
handling.

Outcomes: applied, missing_field, missing_version, duplicate_key, not_found,
conflict, invalid.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.families import connected_families
from skyledger.functions.replay import replay_families
from skyledger.functions.sequence import dense_sequence
from skyledger.operators.booking_changes import booking_node, booking_of_node, ticket_node
from skyledger.operators.patches import TablePatch
from skyledger.schema import DOCUMENT_SCHEMAS, FLIGHT_STATUSES, REQUIRED_FIELDS

TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
JSON_OPTIONS = {"timestampNTZFormat": TS_FORMAT, "ignoreNullFields": "false"}
PY_TS_FORMAT = "%Y-%m-%d %H:%M:%S.%f"

ROW_SCHEMA = T.StructType([
    T.StructField("family", T.StringType()), T.StructField("kind", T.StringType()), T.StructField("body", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("seq", T.LongType()),
])
ROW_ARROW = pa.schema([pa.field("family", pa.string()), pa.field("kind", pa.string()), pa.field("body", pa.string()),
                       pa.field("received_at", pa.timestamp("us")), pa.field("seq", pa.int64())])

OUTCOME_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("entity", T.StringType()), T.StructField("op", T.StringType()),
    T.StructField("key", T.StringType()), T.StructField("flight_id", T.LongType()),
    T.StructField("outcome", T.StringType()), T.StructField("version", T.LongType()),
])


def as_rows(df: DataFrame, family: Column, kind: str, columns: list[str] | None = None) -> DataFrame:
    """Rows (family, kind, JSON body, position) for the replay; documents have no position."""
    columns = columns or df.columns
    is_request = "received_at" in columns and "seq" in columns
    return df.select(
        family.alias("family"), F.lit(kind).alias("kind"),
        F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_OPTIONS).alias("body"),
        (F.col("received_at") if is_request else F.lit(None).cast("timestamp_ntz")).alias("received_at"),
        (F.col("seq") if is_request else F.lit(None).cast("bigint")).alias("seq"),
    )


def now_text(now: dt.datetime) -> str:
    return now.strftime(PY_TS_FORMAT)


def _family_replay(step):
    """Replay of one family's ordered rows with ``step(docs, requests)``, as JSON rows.

    The family's documents come first; its requests then stream through ``step``, a
    generator yielding ("outcome", row) per request and finally ("doc", document).
    """
    def run(rows: Iterator[dict]) -> Iterator[dict]:
        rows = iter(rows)
        docs, family, pending = [], None, None
        for r in rows:
            family = r["family"]
            if r["kind"] == "doc":
                docs.append(json.loads(r["body"]))
            else:
                pending = r
                break

        def requests() -> Iterator[dict]:
            if pending is not None:
                yield json.loads(pending["body"])
                for r in rows:
                    yield json.loads(r["body"])

        for kind, obj in step(docs, requests()):
            yield {"family": family, "kind": kind, "body": json.dumps(obj, ensure_ascii=False),
                   "received_at": None, "seq": None}
    return run


def _flush(outcomes: list[dict]) -> Iterator[tuple[str, dict]]:
    while outcomes:
        yield "outcome", outcomes.pop(0)


def replay(rows: DataFrame, step, doc_schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Replay each family of rows and parse documents and outcomes back."""
    done = replay_families(rows, "family", _family_replay(step), ROW_SCHEMA, ROW_ARROW).checkpoint()
    docs = done.where(F.col("kind") == "doc").select(
        F.from_json("body", doc_schema, JSON_OPTIONS).alias("d")).select("d.*")
    outcomes = done.where(F.col("kind") == "outcome").select(
        F.from_json("body", OUTCOME_SCHEMA).alias("o")).select("o.*")
    return docs, outcomes


def _missing(c: dict, entity: str) -> str | None:
    named = set(c.get("set_fields") or [])
    return next((f for f in REQUIRED_FIELDS[entity] if f not in named), None)


def _outcome(c: dict, outcome: str, version=None, key=None, flight_id=None) -> dict:
    return {"seq": c["seq"], "entity": c.get("entity", "flight"), "op": c["op"], "key": key,
            "flight_id": flight_id, "outcome": outcome, "version": version}


# Fields a guarded update must name, per entity; a request lacking one changes nothing.
UPDATE_NEEDS = {
    "ticket": ["passenger_id"],
    "leg": ["fare_conditions", "amount"],
    "boarding_pass": ["boarding_no", "seat_no"],
    "seat": ["fare_conditions"],
}


def _guard(c: dict, doc: dict | None) -> str | None:
    """Refusal of a guarded request, checked in order: no version, a needed field not
    named, no target, stale version."""
    if c.get("expected_version") is None:
        return "missing_version"
    named = set(c.get("set_fields") or [])
    if any(f not in named for f in UPDATE_NEEDS.get(c.get("entity"), [])):
        return "missing_field"
    if doc is None:
        return "not_found"
    if c["expected_version"] != doc["version"]:
        return "conflict"
    return None


# --- Flights -------------------------------------------------------------------------------

def flight_rules_ok(doc: dict) -> bool:
    """The flight collection's rules: number, status and departure present; status known."""
    return (doc.get("flight_no") is not None and doc.get("scheduled_departure") is not None
            and doc.get("status") in FLIGHT_STATUSES)


def _flight_step(docs: list[dict], requests: Iterator[dict]):
    doc = docs[0] if docs else None
    outcomes: list[dict] = []
    for c in requests:
        yield from _flush(outcomes)
        named = set(c.get("set_fields") or [])
        if c["op"] == "insert":
            # Validated and numbered before grouping; this family holds the new document.
            doc = {
                "_id": c["new_id"], "flight_no": c["flight_no"],
                "scheduled_departure": c["scheduled_departure"], "scheduled_arrival": c["scheduled_arrival"],
                "status": c["status"] if "status" in named else "Scheduled",
                "actual_departure": None, "actual_arrival": None,
                "aircraft": {"code": c["aircraft_code"], "model": None},
                "departure": {"airport_code": c["departure_airport"], "airport_name": None, "city": None,
                              "timezone": None},
                "arrival": {"airport_code": c["arrival_airport"], "airport_name": None, "city": None,
                            "timezone": None},
                "version": 1,
            }
            outcomes.append(_outcome(c, "applied", 1, flight_id=c["new_id"]))
        elif c["op"] == "update":
            refusal = _guard(c, doc)
            if refusal:
                outcomes.append(_outcome(c, refusal, doc["version"] if doc else None, flight_id=c["flight_id"]))
                continue
            patched = json.loads(json.dumps(doc))
            for f, path in (("flight_no", None), ("status", None), ("departure_airport", "departure"),
                            ("arrival_airport", "arrival")):
                if f in named:
                    if path:
                        patched[path]["airport_code"] = c[f]
                    else:
                        patched[f] = c[f]
            if not flight_rules_ok(patched):
                outcomes.append(_outcome(c, "invalid", doc["version"], flight_id=c["flight_id"]))
                continue
            patched["version"] = doc["version"] + 1
            doc = patched
            outcomes.append(_outcome(c, "applied", doc["version"], flight_id=c["flight_id"]))
        else:
            if doc is None:
                outcomes.append(_outcome(c, "not_found", None, flight_id=c["flight_id"]))
            else:
                doc = None
                outcomes.append(_outcome(c, "applied", None, flight_id=c["flight_id"]))
    yield from _flush(outcomes)
    if doc:
        yield "doc", doc


def named(f: str) -> Column:
    return F.coalesce(F.array_contains("set_fields", f), F.lit(False))


def _own_family(key: Column) -> Column:
    """The key as family label, or a family of its own for a request with no key."""
    return F.coalesce(key.cast("string"), F.concat(F.lit("x:"), F.col("seq").cast("string")))


#: Changed documents replace those of the same id.
DOC_REMOVALS = [["_id"]]


def apply_flight_doc_changes(docs: DataFrame, changes: DataFrame, id_mark: DataFrame | None = None
                             ) -> tuple[DataFrame, DataFrame]:
    """(flight documents, outcomes) after the changes; see ``flight_doc_patch``."""
    patch, outcomes = flight_doc_patch(docs, changes, id_mark)
    return patch.apply(docs), outcomes


def flight_doc_patch(docs: DataFrame, changes: DataFrame, id_mark: DataFrame | None = None
                     ) -> tuple[TablePatch, DataFrame]:
    """Returns (patch of the flight documents, outcomes (seq, op, flight_id, outcome, version)).

    ``id_mark`` (one row, ``last_id``) is the largest id ever given, so ids are not reused.
    """
    c = changes.withColumn("entity", F.lit("flight"))
    # The default applies only when status is absent; a named NULL status stays NULL and fails the rules.
    status = F.when(named("status"), F.col("status")).otherwise(F.lit("Scheduled"))
    missing = F.coalesce(*[F.when(~named(f), F.lit(f)) for f in REQUIRED_FIELDS["flight"]], F.lit(None).cast("string"))
    invalid = (F.when(named("flight_no"), F.col("flight_no")).isNull()
               | F.when(named("scheduled_departure"), F.col("scheduled_departure")).isNull()
               | ~F.coalesce(status.isin(*FLIGHT_STATUSES), F.lit(False)))
    inserts = c.where(F.col("op") == "insert").withColumn(
        "refusal", F.when(missing.isNotNull(), F.lit("missing_field")).when(invalid, F.lit("invalid")))
    base = docs.agg(F.coalesce(F.max("_id"), F.lit(0)).cast("bigint").alias("_base"))
    if id_mark is not None:
        base = base.crossJoin(id_mark.agg(F.max("last_id").alias("_mark"))).select(
            F.greatest("_base", F.coalesce("_mark", F.lit(0).cast("bigint"))).alias("_base"))
    numbered = dense_sequence(inserts.where(F.col("refusal").isNull()).crossJoin(base),
                              [F.col("received_at"), F.col("seq")], "new_id", F.col("_base") + 1).drop("_base")
    refused = inserts.where(F.col("refusal").isNotNull()).select(
        "seq", F.lit("flight").alias("entity"), "op", F.lit(None).cast("string").alias("key"), "flight_id",
        F.col("refusal").alias("outcome"), F.lit(None).cast("bigint").alias("version"))

    others = c.where(F.col("op") != "insert").withColumn("new_id", F.lit(None).cast("bigint"))
    # Only documents a request names are replayed; the rest pass through unchanged.
    touched = others.where(F.col("flight_id").isNotNull()).select(F.col("flight_id").alias("_id")).distinct()
    rows = (
        as_rows(docs.join(touched, "_id", "left_semi"), F.col("_id").cast("string"), "doc")
        .unionByName(as_rows(numbered.drop("refusal"), F.col("new_id").cast("string"), "change"))
        .unionByName(as_rows(others, _own_family(F.col("flight_id")), "change"))
    )
    new_docs, outcomes = replay(rows, _flight_step, DOCUMENT_SCHEMAS["flights"])
    return (TablePatch(new_docs, [touched]),
            outcomes.unionByName(refused).select("seq", "op", "flight_id", "outcome", "version"))


# --- Aircraft, seats and airports ---------------------------------------------------------

def _fleet_step(docs: list[dict], requests: Iterator[dict]):
    doc = docs[0] if docs else None
    outcomes: list[dict] = []
    for c in requests:
        yield from _flush(outcomes)
        ent, op = c["entity"], c["op"]
        named = set(c.get("set_fields") or [])
        key = c["airport_code"] if ent == "airport" else c["aircraft_code"]

        def done(outcome):
            outcomes.append(_outcome(c, outcome, doc["version"] if doc else None, key=key))

        if op == "insert" and _missing(c, ent):
            done("missing_field")
            continue
        if ent in ("aircraft", "airport"):
            if op == "insert":
                if doc is not None:
                    done("duplicate_key")
                    continue
                if ent == "aircraft":
                    doc = {"_id": key, "model": c["model"], "range": c["range"], "seats": [], "version": 1}
                else:
                    doc = {"_id": key, "airport_name": c["airport_name"], "city": c["city"],
                           "coordinates": c["coordinates"] if "coordinates" in named else None,
                           "timezone": c["timezone"] if "timezone" in named else None, "version": 1}
                done("applied")
            elif op == "update":
                refusal = _guard(c, doc)
                if refusal:
                    done(refusal)
                    continue
                if ent == "aircraft":
                    doc["model"] = c["model"] if "model" in named else None
                    doc["range"] = c["range"] if "range" in named else None
                else:
                    for f in ("airport_name", "city", "coordinates", "timezone"):
                        if f in named:
                            doc[f] = c[f]
                doc["version"] += 1
                done("applied")
            else:
                if doc is None:
                    done("not_found")
                else:
                    doc = None
                    done("applied")
            continue
        # Seats live inside their aircraft document.
        seats = doc.get("seats") or [] if doc else []
        if op == "insert":
            if doc is None:
                done("not_found")
                continue
            doc["seats"] = seats + [{"seat_no": c["seat_no"], "fare_conditions": c["fare_conditions"]}]
            doc["version"] += 1
            done("applied")
        elif op == "update":
            target = next((s for s in seats if s["seat_no"] == c["seat_no"]), None)
            refusal = _guard(c, doc if target else None)
            if refusal:
                done(refusal)
                continue
            target["fare_conditions"] = c["fare_conditions"]
            doc["version"] += 1
            done("applied")
        else:
            kept = [s for s in seats if s["seat_no"] != c["seat_no"]]
            if doc is None or len(kept) == len(seats):
                done("not_found")
                continue
            doc["seats"] = kept
            doc["version"] += 1
            done("applied")
    yield from _flush(outcomes)
    if doc:
        yield "doc", doc


def apply_fleet_doc_changes(aircraft_docs: DataFrame, airport_docs: DataFrame, changes: DataFrame
                            ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Returns (aircraft documents, airport documents, outcomes (seq, entity, op, outcome, version))."""
    # NULL is a key like any other: the family of all requests and documents without one.
    key = F.when(F.col("entity") == "airport", F.coalesce(F.concat(F.lit("p:"), F.col("airport_code")), F.lit("np"))).otherwise(
        F.coalesce(F.concat(F.lit("a:"), F.col("aircraft_code")), F.lit("na")))
    requests = changes.withColumn("family", key)
    named = requests.select(F.col("family").alias("_family")).distinct()

    def split(docs: DataFrame, prefix: str) -> tuple[DataFrame, DataFrame]:
        keyed = docs.withColumn("_family", F.coalesce(F.concat(F.lit(f"{prefix}:"), F.col("_id")), F.lit(f"n{prefix}")))
        inside = keyed.join(named, "_family", "left_semi")
        outside = keyed.join(named, "_family", "left_anti").drop("_family")
        return inside, outside

    in_a, out_a = split(aircraft_docs, "a")
    in_p, out_p = split(airport_docs, "p")
    rows = (
        as_rows(in_a, F.col("_family"), "doc", aircraft_docs.columns)
        .unionByName(as_rows(in_p, F.col("_family"), "doc", airport_docs.columns))
        .unionByName(as_rows(requests, F.col("family"), "change", changes.columns))
    )
    done = replay_families(rows, "family", _family_replay(_fleet_step), ROW_SCHEMA, ROW_ARROW).checkpoint()
    docs = done.where(F.col("kind") == "doc")
    aircraft = docs.where(F.col("family").rlike("^(a:|na$)")).select(
        F.from_json("body", DOCUMENT_SCHEMAS["aircrafts"], JSON_OPTIONS).alias("d")).select("d.*").unionByName(out_a)
    airports = docs.where(F.col("family").rlike("^(p:|np$)")).select(
        F.from_json("body", DOCUMENT_SCHEMAS["airports"], JSON_OPTIONS).alias("d")).select("d.*").unionByName(out_p)
    outcomes = done.where(F.col("kind") == "outcome").select(
        F.from_json("body", OUTCOME_SCHEMA).alias("o")).select("o.seq", "o.entity", "o.op", "o.outcome", "o.version")
    return aircraft, airports, outcomes


# --- Bookings ---------------------------------------------------------------------------------

def _booking_step(now: str):
    def step(docs: list[dict], requests: Iterator[dict]):
        by_id = {d["_id"]: d for d in docs}
        holders: dict[int | None, set[str]] = defaultdict(set)
        for d in docs:
            for t in d.get("tickets") or []:
                holders[t["ticket_no"]].add(d["_id"])
        outcomes: list[dict] = []

        def holder(ticket_no):
            """Lowest document id holding the ticket."""
            return min(holders[ticket_no], default=None) if ticket_no is not None else None

        for c in requests:
            yield from _flush(outcomes)
            ent, op = c["entity"], c["op"]
            named = set(c.get("set_fields") or [])

            def done(outcome, doc_id=None):
                d = by_id.get(doc_id) if doc_id is not None else None
                outcomes.append(_outcome(c, outcome, d["version"] if d else None,
                                         key=doc_id if doc_id is not None else c.get("book_ref")))

            if op == "insert" and ent != "booking" and _missing(c, ent):
                target = c["book_ref"] if ent == "ticket" else holder(c["ticket_no"])
                done("missing_field", target if target in by_id else None)
                continue
            if ent == "booking":
                ref = c["book_ref"]
                doc = by_id.get(ref) if ref is not None else None
                if op == "insert":
                    if "book_ref" not in named or ref is None:
                        done("missing_field")
                    elif doc is not None:
                        done("duplicate_key", ref)
                    else:
                        by_id[ref] = {
                            "_id": ref,
                            "book_date": c["book_date"] if "book_date" in named else now,
                            "total_amount": c["total_amount"] if "total_amount" in named else 0,
                            "tickets": [], "version": 1,
                        }
                        done("applied", ref)
                elif op == "update":
                    refusal = _guard(c, doc)
                    if refusal:
                        done(refusal, ref if doc else None)
                        continue
                    for f in ("book_date", "total_amount"):
                        if f in named:
                            doc[f] = c[f]
                    doc["version"] += 1
                    done("applied", ref)
                else:
                    if doc is None:
                        done("not_found")
                    else:
                        for t in doc.get("tickets") or []:
                            holders[t["ticket_no"]].discard(ref)
                        del by_id[ref]
                        done("applied")
                continue
            if ent == "ticket" and op == "insert":
                doc = by_id.get(c["book_ref"]) if c["book_ref"] is not None else None
                if doc is None:
                    done("not_found")
                    continue
                doc["tickets"] = (doc.get("tickets") or []) + [{
                    "ticket_no": c["ticket_no"], "passenger_id": c["passenger_id"], "contact_data": None,
                    "flight_legs": []}]
                holders[c["ticket_no"]].add(doc["_id"])
                doc["version"] += 1
                done("applied", doc["_id"])
                continue
            doc_id = holder(c["ticket_no"])
            doc = by_id.get(doc_id) if doc_id is not None else None
            tickets = [t for t in doc.get("tickets") or [] if t["ticket_no"] == c["ticket_no"]] if doc else []
            legs = [leg for t in tickets for leg in t.get("flight_legs") or []
                    if c["flight_id"] is not None and leg["flight_id"] == c["flight_id"]]
            if op == "update":
                refusal = _guard(c, doc if ent == "ticket" or legs else None)
                if refusal:
                    done(refusal, doc_id)
                    continue
            elif doc is None:
                done("not_found")
                continue
            if ent == "ticket":
                if op == "update":
                    tickets[0]["passenger_id"] = c["passenger_id"]
                else:
                    doc["tickets"] = [t for t in doc["tickets"] if t["ticket_no"] != c["ticket_no"]]
                    holders[c["ticket_no"]].discard(doc_id)
                doc["version"] += 1
                done("applied", doc_id)
                continue
            if ent == "leg" and op == "insert":
                tickets[0]["flight_legs"] = (tickets[0].get("flight_legs") or []) + [{
                    "flight_id": c["flight_id"], "flight_no": None, "route": None, "scheduled_departure": None,
                    "fare_conditions": c["fare_conditions"], "amount": c["amount"], "boarding_pass": None}]
                doc["version"] += 1
                done("applied", doc_id)
                continue
            if ent == "boarding_pass" and op == "delete":
                legs = [leg for leg in legs if leg.get("boarding_pass") is not None]
            if not legs:
                done("not_found", doc_id)
                continue
            if ent == "leg" and op == "update":
                for leg in legs:
                    leg["fare_conditions"] = c["fare_conditions"]
                    leg["amount"] = c["amount"]
            elif ent == "leg":
                for t in tickets:
                    t["flight_legs"] = [leg for leg in t.get("flight_legs") or [] if leg["flight_id"] != c["flight_id"]]
            elif op in ("insert", "update"):
                for leg in legs:
                    leg["boarding_pass"] = {"boarding_no": c["boarding_no"], "seat_no": c["seat_no"]}
            else:
                for leg in legs:
                    leg["boarding_pass"] = None
            doc["version"] += 1
            done("applied", doc_id)
        yield from _flush(outcomes)
        for d in by_id.values():
            yield "doc", d
    return step


def apply_booking_doc_changes(docs: DataFrame, changes: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(booking documents, outcomes) after the changes; see ``booking_doc_patch``."""
    patch, outcomes = booking_doc_patch(docs, changes, now)
    return patch.apply(docs), outcomes


def booking_doc_patch(docs: DataFrame, changes: DataFrame, now: dt.datetime) -> tuple[TablePatch, DataFrame]:
    """Returns (patch of the booking documents, outcomes (seq, entity, op, book_ref, outcome, version))."""
    t_col, b_col = F.col("ticket_no"), F.col("book_ref")
    # Only documents holding a ticket some request names can be reached through a ticket;
    # reading just the embedded ticket numbers keeps this scan narrow.
    named_tickets = changes.where(t_col.isNotNull()).select("ticket_no").distinct()
    holders = (
        docs.select("_id", F.explode(F.col("tickets.ticket_no")).alias("ticket_no"))
        .join(named_tickets, "ticket_no", "left_semi")
    )
    embedded = holders.select(ticket_node(t_col).alias("a"), booking_node(F.col("_id")).alias("b"))
    links = changes.where((F.col("entity") == "ticket") & (F.col("op") == "insert")).select(
        ticket_node(t_col).alias("a"), booking_node(b_col).alias("b"))
    home = F.coalesce(
        F.when(F.col("entity") == "booking", booking_node(b_col)),
        F.when((F.col("entity") == "ticket") & (F.col("op") == "insert"), booking_node(b_col)),
        F.when(F.col("entity") != "booking", ticket_node(t_col)),
        F.concat(F.lit("x:"), F.col("seq").cast("string")),
    )
    requests = changes.withColumn("home", home)
    seeds = requests.select(F.col("home").alias("node"))
    fam = connected_families(embedded.unionByName(links), seeds)

    # The families name every booking a request can reach, so the keys to replace need no documents.
    reached = fam.select(booking_of_node(F.col("node")).alias("_id"), "family").where(F.col("_id").isNotNull())
    inside = docs.join(reached, "_id")
    reqs = requests.join(fam, requests["home"] == fam["node"]).drop("home", "node")
    rows = as_rows(inside, F.col("family"), "doc", docs.columns).unionByName(
        as_rows(reqs, F.col("family"), "change", changes.columns))
    new_docs, outcomes = replay(rows, _booking_step(now_text(now)), DOCUMENT_SCHEMAS["bookings"])
    return (
        TablePatch(new_docs, [reached.select("_id")]),
        outcomes.select("seq", "entity", "op", F.col("key").alias("book_ref"), "outcome", "version"),
    )
