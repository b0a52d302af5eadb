"""Loading tables with their keys, references and value checks enforced.

Rows that break a rule are quarantined with all their reasons; the rest are accepted. Parents
are settled before their children, so that rows of a quarantined parent are orphans in turn.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.schema import FOREIGN_KEYS, PRIMARY_KEYS

#: Parents come before the tables that refer to them.
LOAD_ORDER = ["aircrafts_data", "airports_data", "bookings", "seats", "flights", "tickets", "ticket_flights", "boarding_passes"]

#: Rows for which a check is false are quarantined; NULL passes.
VALUE_CHECKS: dict[str, dict[str, str]] = {
    "ticket_flights": {"check_positive_amount": "amount > 0"},
    "flights": {"check_valid_dates": "scheduled_arrival > scheduled_departure"},
}


def broken_rules(rows: DataFrame, name: str, parents: dict[str, DataFrame]) -> DataFrame:
    """``rows`` of table ``name`` with ``reasons``: all rules that each row breaks, in alphabetical order.

    Rules: null_key, duplicate_key (all rows of a repeated key), orphan_<column> for a value that
    ``parents`` (accepted rows by table) lack, and the table's value checks.
    """
    key = PRIMARY_KEYS[name]
    whole = reduce(Column.__and__, [F.col(k).isNotNull() for k in key])
    references = [(column, parent, parent_key) for child, column, parent, parent_key in FOREIGN_KEYS if child == name]

    def with_parents(out: DataFrame, refs: list[tuple[str, str, str]]) -> DataFrame:
        for column, parent, parent_key in refs:
            known = parents[parent].select(F.col(parent_key).alias(column), F.lit(True).alias(f"_{column}"))
            out = out.join(known, column, "left")
        return out

    # Rows that met the parent of their first key column already lie together by key, so counting
    # the copies there moves no row again and reads the table once.
    out = with_parents(rows, [r for r in references if r[0] == key[0]])
    out = out.withColumn("_copies", F.count("*").over(Window.partitionBy(*key)))
    out = with_parents(out, [r for r in references if r[0] != key[0]])
    broken = {"null_key": ~whole, "duplicate_key": whole & (F.col("_copies") > 1)}
    broken |= {f"orphan_{c}": F.col(c).isNotNull() & F.col(f"_{c}").isNull() for c, _, _ in references}
    broken |= {reason: F.coalesce(~F.expr(check), F.lit(False)) for reason, check in VALUE_CHECKS.get(name, {}).items()}
    reasons = F.array_compact(F.array(*[F.when(broken[reason], F.lit(reason)) for reason in sorted(broken)]))
    # Most rows break no rule and need no list built.
    reasons = F.when(reduce(Column.__or__, broken.values()), reasons).otherwise(F.array().cast("array<string>"))
    return out.select(*rows.columns, reasons.alias("reasons"))


def enforce_tables(tables: dict[str, DataFrame], store: Callable[[str, DataFrame], DataFrame]
                   ) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Settles every row of ``tables``: (accepted rows, quarantined rows with their reasons), by table.

    ``store`` writes a table's rows with their reasons and a column ``accepted``, and returns them
    as read back, so each row is judged once and lands on one side only.
    """
    accepted, quarantined = {}, {}
    for name in LOAD_ORDER:
        judged = store(name, broken_rules(tables[name], name, accepted).withColumn("accepted", F.size("reasons") == 0))
        accepted[name] = judged.where("accepted").select(*tables[name].columns)
        quarantined[name] = judged.where("not accepted").drop("accepted")
    return accepted, quarantined


def quarantine_report(quarantined: dict[str, DataFrame]) -> DataFrame:
    """One row per quarantined row: table_name, key (its parts as text, joined by '|') and reasons."""
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("table_name"),
                    F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in PRIMARY_KEYS[name]]).alias("key"),
                    "reasons")
        for name, rows in quarantined.items()])
