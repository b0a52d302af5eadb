"""Brute-force, one-change-at-a-time replays of the change feeds, for checking the Spark jobs.

Plain Python over small collected tables; changes sorted by (received_at, seq).
"""

from __future__ import annotations

import json

REQUIRED = {
    "flight": ["flight_no", "scheduled_departure", "scheduled_arrival", "departure_airport", "arrival_airport",
               "aircraft_code"],
    "booking": ["ticket_no", "book_ref", "passenger_id"],
    "ticket": ["ticket_no", "book_ref", "passenger_id"],
    "leg": ["ticket_no", "flight_id", "fare_conditions", "amount"],
    "boarding_pass": ["ticket_no", "flight_id", "boarding_no", "seat_no"],
    "aircraft": ["aircraft_code", "model", "range"],
    "airport": ["airport_code", "airport_name", "city"],
    "seat": ["aircraft_code", "seat_no", "fare_conditions"],
}


def ordered(changes):
    return sorted(changes, key=lambda c: (c["received_at"], c["seq"]))


def missing(change, entity):
    named = set(change["set_fields"] or [])
    return next((f for f in REQUIRED[entity] if f not in named), None)


def plain(name):
    if isinstance(name, str) and name.lstrip().startswith("{"):
        try:
            obj = json.loads(name)
        except ValueError:
            return name
        if isinstance(obj, dict):
            v = obj.get("en")
            return v if v is None or isinstance(v, str) else json.dumps(v)
    return name


def replay_fleet(aircraft, airports, seats, flights, changes):
    """Returns (aircraft dict, airports dict, seats dict, {seq: outcome})."""
    ac = {r["aircraft_code"]: dict(r) for r in aircraft}
    ap = {r["airport_code"]: dict(r) for r in airports}
    st = {(r["aircraft_code"], r["seat_no"]): dict(r) for r in seats}
    used_ac = {f["aircraft_code"] for f in flights if f["aircraft_code"] is not None}
    used_ap = {f[k] for f in flights for k in ("departure_airport", "arrival_airport") if f[k] is not None}
    updatable = {"aircraft": ["model", "range"], "airport": ["airport_name", "city", "timezone", "coordinates"],
                 "seat": ["fare_conditions"]}
    out = {}
    keyless = 0
    for c in ordered(changes):
        ent, op, named = c["entity"], c["op"], set(c["set_fields"] or [])
        table, key = {"aircraft": (ac, c["aircraft_code"]), "airport": (ap, c["airport_code"]),
                      "seat": (st, (c["aircraft_code"], c["seat_no"]))}[ent]
        if key is None or (isinstance(key, tuple) and None in key):
            # A NULL key never matches: inserts add a row of their own, the rest find nothing.
            keyless += 1
            key = ("<null>", keyless)
            if op != "insert" or missing(c, ent):
                out[c["seq"]] = "missing_field" if op == "insert" else (
                    "no_fields" if op == "update" and not [f for f in updatable[ent] if f in named] else "not_found")
                continue
        if op == "insert":
            if missing(c, ent):
                out[c["seq"]] = "missing_field"
            elif key in table:
                out[c["seq"]] = "duplicate_key"
            else:
                if ent == "aircraft":
                    table[key] = {"aircraft_code": c["aircraft_code"], "model": plain(c["model"]), "range": c["range"]}
                elif ent == "airport":
                    table[key] = {"airport_code": c["airport_code"], "airport_name": plain(c["airport_name"]),
                                  "city": plain(c["city"]),
                                  "coordinates": c["coordinates"] if "coordinates" in named else None,
                                  "timezone": c["timezone"] if "timezone" in named else None}
                else:
                    table[key] = {"aircraft_code": c["aircraft_code"], "seat_no": c["seat_no"],
                                  "fare_conditions": c["fare_conditions"]}
                out[c["seq"]] = "applied"
        elif op == "update":
            fields = [f for f in updatable[ent] if f in named]
            if not fields:
                out[c["seq"]] = "no_fields"
            elif key not in table:
                out[c["seq"]] = "not_found"
            else:
                for f in fields:
                    table[key][f] = plain(c[f]) if f in ("model", "airport_name", "city") else c[f]
                out[c["seq"]] = "applied"
        else:
            if key not in table:
                out[c["seq"]] = "not_found"
            elif ent == "aircraft" and key in used_ac or ent == "airport" and key in used_ap:
                out[c["seq"]] = "restricted"
            else:
                del table[key]
                if ent == "aircraft":
                    for k in [k for k in st if k[0] == key]:
                        del st[k]
                out[c["seq"]] = "applied"
    return ac, ap, st, out


def replay_flights(flights, legs, passes, changes):
    """Returns (flights dict, legs list, passes list, {seq: (flight_id, outcome)})."""
    fl = {r["flight_id"]: dict(r) for r in flights}
    top = max(fl) if fl else 0
    legs, passes = list(legs), list(passes)
    columns = ["flight_no", "scheduled_departure", "scheduled_arrival", "departure_airport", "arrival_airport",
               "status", "aircraft_code", "actual_departure", "actual_arrival"]
    out = {}
    for c in ordered(changes):
        op, named = c["op"], set(c["set_fields"] or [])
        if op == "insert":
            if missing(c, "flight"):
                out[c["seq"]] = (c["flight_id"], "missing_field")
                continue
            top += 1
            row = {"flight_id": top}
            for f in columns:
                row[f] = c[f] if f in named and f not in ("actual_departure", "actual_arrival") else None
            if row["status"] is None:
                row["status"] = "Scheduled"
            fl[top] = row
            out[c["seq"]] = (top, "applied")
        elif op == "update":
            fields = [f for f in columns if f in named]
            if not fields:
                out[c["seq"]] = (c["flight_id"], "no_fields")
            elif c["flight_id"] not in fl:
                out[c["seq"]] = (c["flight_id"], "not_found")
            else:
                for f in fields:
                    fl[c["flight_id"]][f] = c[f]
                out[c["seq"]] = (c["flight_id"], "applied")
        else:
            fid = c["flight_id"]
            if fid not in fl:
                out[c["seq"]] = (fid, "not_found")
            else:
                del fl[fid]
                legs = [r for r in legs if r["flight_id"] != fid]
                passes = [r for r in passes if r["flight_id"] != fid]
                out[c["seq"]] = (fid, "applied")
    return fl, legs, passes, out


def replay_bookings(bookings, tickets, legs, passes, changes, now):
    """Returns (bookings, tickets, legs, passes as lists of dicts, {seq: outcome})."""
    tables = {"booking": [dict(r) for r in bookings], "ticket": [dict(r) for r in tickets],
              "leg": [dict(r) for r in legs], "pass": [dict(r) for r in passes]}
    keys = {"booking": ("book_ref",), "ticket": ("ticket_no",), "leg": ("ticket_no", "flight_id"),
            "pass": ("ticket_no", "flight_id")}
    need = {("booking", "insert"): REQUIRED["booking"], ("ticket", "insert"): REQUIRED["ticket"],
            ("leg", "insert"): REQUIRED["leg"], ("boarding_pass", "insert"): REQUIRED["boarding_pass"],
            ("ticket", "update"): ["book_ref", "passenger_id"], ("leg", "update"): ["fare_conditions", "amount"],
            ("boarding_pass", "update"): ["boarding_no", "seat_no"]}
    sets = {"booking": ["book_date", "total_amount"], "ticket": ["book_ref", "passenger_id"],
            "leg": ["fare_conditions", "amount"], "pass": ["boarding_no", "seat_no"]}

    def hit(row, c, kind):
        return all(row[k] is not None and c[k] is not None and row[k] == c[k] for k in keys[kind])

    out = {}
    for c in ordered(changes):
        kind = {"boarding_pass": "pass"}.get(c["entity"], c["entity"])
        named = set(c["set_fields"] or [])
        if any(f not in named for f in need.get((c["entity"], c["op"]), [])):
            out[c["seq"]] = "missing_field"
            continue
        if c["op"] == "insert":
            probe = "ticket" if kind in ("booking", "ticket") else kind
            if any(hit(r, c, probe) for r in tables[probe]):
                out[c["seq"]] = "duplicate_key"
                continue
            if kind == "booking" and not any(hit(r, c, "booking") for r in tables["booking"]):
                tables["booking"].append({"book_ref": c["book_ref"], "book_date": now, "total_amount": 0})
            if probe == "ticket":
                tables["ticket"].append({k: c[k] for k in ("ticket_no", "book_ref", "passenger_id")})
            elif kind == "leg":
                tables["leg"].append({k: c[k] for k in ("ticket_no", "flight_id", "fare_conditions", "amount")})
            else:
                tables["pass"].append({k: c[k] for k in ("ticket_no", "flight_id", "boarding_no", "seat_no")})
            out[c["seq"]] = "applied"
            continue
        if c["op"] == "update" and kind == "booking" and not named & {"book_date", "total_amount"}:
            out[c["seq"]] = "no_fields"
            continue
        rows = [r for r in tables[kind] if hit(r, c, kind)]
        if not rows:
            out[c["seq"]] = "not_found"
            continue
        if c["op"] == "update":
            for r in rows:
                for f in sets[kind]:
                    if f in named:
                        r[f] = c[f]
        else:
            tables[kind] = [r for r in tables[kind] if not hit(r, c, kind)]
            gone = set()
            if kind == "booking":
                gone = {t["ticket_no"] for t in tables["ticket"] if t["book_ref"] == c["book_ref"]} - {None}
                tables["ticket"] = [t for t in tables["ticket"] if t["book_ref"] != c["book_ref"]]
            elif kind == "ticket":
                gone = {c["ticket_no"]}
            tables["leg"] = [r for r in tables["leg"] if r["ticket_no"] not in gone]
            tables["pass"] = [r for r in tables["pass"] if r["ticket_no"] not in gone]
        out[c["seq"]] = "applied"
    return tables["booking"], tables["ticket"], tables["leg"], tables["pass"], out
