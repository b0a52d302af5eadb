"""Integrity checks: primary keys, references, document rules and required fields.

Checks report violations as rows instead of aborting a load, so a data team sees every
problem of a batch at once. All counts are aggregations; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schema import FLIGHT_STATUSES, FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_FIELDS


def _count_row(df: DataFrame, table: str, check: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check"), F.col("violations"))


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows with a NULL key column, and rows whose non-NULL key occurs more than once."""
    out = []
    for name, df in tables.items():
        key = PRIMARY_KEYS[name]
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
        nulls = df.agg(F.count_if(any_null).alias("violations"))
        dup = (
            df.where(~any_null)
            .groupBy(*key)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("violations"))
        )
        out += [_count_row(nulls, name, "null_key"), _count_row(dup, name, "duplicate_key")]
    return reduce(DataFrame.unionByName, out)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Per declared reference: child rows whose non-NULL value has no parent (NULL is never an orphan)."""
    out = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        parents = tables[parent].select(F.col(pcol).alias(col)).where(F.col(col).isNotNull()).distinct()
        orphans = (
            tables[child].select(col).where(F.col(col).isNotNull())
            .join(parents, col, "left_anti")
            .agg(F.count(F.lit(1)).alias("violations"))
        )
        out.append(_count_row(orphans, child, f"orphan_{col}"))
    return reduce(DataFrame.unionByName, out)


def flight_document_violations() -> F.Column:
    """The rules of the flight collection, as an array naming every broken rule in order."""
    return F.array_compact(
        F.array(
            F.when(F.col("flight_no").isNull(), F.lit("flight_no")),
            F.when(F.col("status").isNull(), F.lit("status")),
            F.when(F.col("scheduled_departure").isNull(), F.lit("scheduled_departure")),
            F.when(F.col("status").isNotNull() & ~F.col("status").isin(*FLIGHT_STATUSES), F.lit("status_value")),
        )
    )


def validate_flight_documents(flight_docs: DataFrame) -> DataFrame:
    """Flight documents with at least one violation, and the list of rules they break."""
    return (
        flight_docs.select(F.col("_id").alias("flight_id"), flight_document_violations().alias("violations"))
        .where(F.size("violations") > 0)
    )


def first_missing_field(entity: F.Column | str, set_fields: str = "set_fields") -> F.Column:
    """Name of the first required field the request does not name in ``set_fields`` (NULL if none).

    A field named with a NULL value counts as supplied.
    """
    ent = F.col(entity) if isinstance(entity, str) else entity
    branches = None
    for name, fields in REQUIRED_FIELDS.items():
        first = F.coalesce(
            *[F.when(~F.array_contains(F.col(set_fields), f), F.lit(f)) for f in fields], F.lit(None).cast("string")
        )
        branches = (F.when(ent == name, first) if branches is None else branches.when(ent == name, first))
    return branches


def check_required_fields(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every insert request of the change feeds with the first required field it lacks."""
    out = []
    for name, df in feeds.items():
        entity = F.col("entity") if "entity" in df.columns else F.lit("flight")
        out.append(
            df.where(F.col("op") == "insert").select(
                F.lit(name).alias("source_table"),
                "seq",
                entity.alias("entity"),
                first_missing_field(entity).alias("missing_field"),
            )
        )
    return reduce(DataFrame.unionByName, out)


# --- Reference SQL (DuckDB) over the raw tables and feeds. -------------------------------

def _first_missing_sql(entity_sql: str) -> str:
    cases = []
    for name, fields in REQUIRED_FIELDS.items():
        inner = " ".join(f"WHEN NOT list_contains(set_fields, '{f}') THEN '{f}'" for f in fields)
        cases.append(f"WHEN {entity_sql} = '{name}' THEN (CASE {inner} END)")
    return "CASE " + " ".join(cases) + " END"


CHECK_REQUIRED_FIELDS_SQL = " UNION ALL ".join([
    "SELECT 'flight_changes' AS source_table, seq, 'flight' AS entity, " + _first_missing_sql("'flight'")
    + " AS missing_field FROM flight_changes WHERE op = 'insert'",
    "SELECT 'booking_changes', seq, entity, " + _first_missing_sql("entity") + " FROM booking_changes WHERE op = 'insert'",
    "SELECT 'fleet_changes', seq, entity, " + _first_missing_sql("entity") + " FROM fleet_changes WHERE op = 'insert'",
])


def _validate_sql() -> str:
    from skyledger.operators.documents import DOCUMENTS_CTE

    statuses = ", ".join(f"'{s}'" for s in FLIGHT_STATUSES)
    rules = ("[CASE WHEN flight_no IS NULL THEN 'flight_no' END, CASE WHEN status IS NULL THEN 'status' END, "
             "CASE WHEN scheduled_departure IS NULL THEN 'scheduled_departure' END, "
             f"CASE WHEN status IS NOT NULL AND status NOT IN ({statuses}) THEN 'status_value' END]")
    return DOCUMENTS_CTE + (
        f", v AS (SELECT _id AS flight_id, list_filter({rules}, lambda x: x IS NOT NULL) AS violations FROM d_flights) "
        "SELECT * FROM v WHERE len(violations) > 0")


VALIDATE_FLIGHT_DOCUMENTS_SQL = _validate_sql()
