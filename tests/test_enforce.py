"""Enforced loading against rules worked out row by row."""

from __future__ import annotations

from collections import Counter, defaultdict

from skyledger.operators.enforce import LOAD_ORDER, broken_rules
from skyledger.plans import warehouse
from skyledger.plans.tables import CleanTables
from skyledger.schema import CLEAN_SCHEMAS, FOREIGN_KEYS, PRIMARY_KEYS


def settled(tables: dict[str, list[dict]]) -> tuple[dict[str, list[dict]], Counter]:
    """(accepted rows, quarantined (table, key, reasons)) one row at a time."""
    accepted, out = defaultdict(list), Counter()
    for name in LOAD_ORDER:
        keys = Counter(tuple(r[k] for k in PRIMARY_KEYS[name]) for r in tables[name])
        parents = {c: {p[pk] for p in accepted[parent]} for child, c, parent, pk in FOREIGN_KEYS if child == name}
        for row in tables[name]:
            key = tuple(row[k] for k in PRIMARY_KEYS[name])
            why = [f"orphan_{c}" for c, known in parents.items() if row[c] is not None and row[c] not in known]
            why += ["null_key"] if None in key else ["duplicate_key"] if keys[key] > 1 else []
            if name == "ticket_flights" and row["amount"] is not None and row["amount"] <= 0:
                why.append("check_positive_amount")
            if name == "flights" and None not in (row["scheduled_arrival"], row["scheduled_departure"]):
                why += ["check_valid_dates"] * (row["scheduled_arrival"] <= row["scheduled_departure"])
            if why:
                out[name, "|".join("" if k is None else str(k) for k in key), tuple(sorted(why))] += 1
            else:
                accepted[name].append(row)
    return accepted, out


def test_every_row_is_accepted_or_quarantined_with_its_reasons(spark, odd_dir, tmp_path):
    t = CleanTables(spark, odd_dir)
    tables = {name: [r.asDict() for r in t.by_name(name).collect()] for name in LOAD_ORDER}
    accepted, want = settled(tables)
    report = warehouse.load_enforced_tables(spark, odd_dir, str(tmp_path))
    assert Counter((r.table_name, r.key, tuple(r.reasons)) for r in report.collect()) == want
    assert {r for _, _, why in want for r in why} >= {"duplicate_key", "orphan_flight_id", "orphan_ticket_no"}
    for name, rows in accepted.items():
        got = spark.read.schema(CLEAN_SCHEMAS[name]).parquet(f"{tmp_path}/{name}/accepted=true").collect()
        assert Counter(map(tuple, got)) == Counter(tuple(r.values()) for r in rows), name


def test_repeated_keys_are_found_in_one_reading_of_the_table(spark, tmp_path):
    rows = [("A1", None, 1), ("B2", None, 2), ("B2", None, 3), (None, None, 4), (None, None, 5)]
    spark.createDataFrame(rows, CLEAN_SCHEMAS["bookings"]).write.parquet(f"{tmp_path}/bookings")
    judged = broken_rules(spark.read.schema(CLEAN_SCHEMAS["bookings"]).parquet(f"{tmp_path}/bookings"), "bookings", {})
    assert {r.total_amount: r.reasons for r in judged.collect()} == {
        1: [], 2: ["duplicate_key"], 3: ["duplicate_key"], 4: ["null_key"], 5: ["null_key"]}
    assert judged._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
