"""Column expressions shared by every job.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A local date-time as the sources write it: date, space or 'T', hours and minutes,
# optional seconds. Anything after the first 19 characters (an offset) is ignored.
_LOCAL_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?$"
_DECIMAL_PATTERN = r"^-?\d+(\.\d+)?$"
_DIGITS_PATTERN = r"^\d+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local_ts(c: str | Column) -> Column:
    """Source time text to a wall-clock ``timestamp_ntz``; the UTC offset is dropped.

    '2025-09-14 20:55:00+03' and '2025-09-14T20:55' give 2025-09-14 20:55:00;
    empty or unreadable text gives NULL.
    """
    head = F.substring(col_(c), 1, 19)
    return F.when(head.rlike(_LOCAL_TS_PATTERN), head.try_cast("timestamp_ntz"))


def truncate_money(c: str | Column) -> Column:
    """Decimal money text truncated toward zero to a whole number; junk gives NULL.

    The decimals are cut off as text, so that no number of them rounds up.
    """
    text = col_(c)
    return F.when(text.rlike(_DECIMAL_PATTERN), F.substring_index(text, ".", 1).try_cast("bigint"))


def digits_to_long(c: str | Column) -> Column:
    """Zero-padded digit text to an integer ('0000543000001' gives 543000001)."""
    text = col_(c)
    return F.when(text.rlike(_DIGITS_PATTERN), text.try_cast("bigint"))


def whole_number(c: str | Column) -> Column:
    """Numeric text truncated toward zero ('9400.0' gives 9400); empty or junk gives NULL."""
    return truncate_money(c)


def json_member(c: str | Column, member: str = "en") -> Column:
    """Member of a JSON object in text, as stored; NULL for non-objects or when absent."""
    return F.get_json_object(col_(c), f"$.{member}")


def display_text(c: str | Column) -> Column:
    """Cleaned name for display: NULL or empty gives 'Unknown'."""
    v = col_(c)
    return F.when(v.isNull() | (v == F.lit("")), F.lit("Unknown")).otherwise(v)


def localize(c: str | Column, lang: str = "en") -> Column:
    """Display text of a language-keyed name.

    NULL or empty gives 'Unknown'; a JSON object gives its ``lang`` member, else its
    first member, else 'Unknown'; a JSON string is unquoted; other text passes through.
    """
    text = col_(c)
    as_map = F.from_json(text, "map<string,string>")
    is_object = F.ltrim(text).startswith("{") & as_map.isNotNull()
    as_string = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    is_string = F.trim(text).rlike(r'^".*"$') & F.coalesce(F.size(as_string) == 1, F.lit(False))
    return (
        F.when(text.isNull() | (text == F.lit("")), F.lit("Unknown"))
        .when(
            is_object,
            F.coalesce(
                F.try_element_at(as_map, F.lit(lang)),
                F.try_element_at(F.map_values(as_map), F.lit(1)),
                F.lit("Unknown"),
            ),
        )
        .when(is_string, F.try_element_at(as_string, F.lit(1)))
        .otherwise(text)
    )


def encode_localized(c: str | Column, lang: str = "en") -> Column:
    """Plain text back to compact language-keyed JSON: 'X' gives '{"en":"X"}', NULL '{"en":null}'."""
    quoted = F.to_json(F.array(col_(c)))  # '["X"]' with JSON escaping, or '[null]'
    return F.concat(F.lit('{"' + lang + '":'), F.regexp_extract(quoted, r"^\[(.*)\]$", 1), F.lit("}"))


def route(dep: str | Column, arr: str | Column) -> Column:
    """Directed route label 'DEP -> ARR'; NULL when either code is NULL."""
    return F.concat(col_(dep), F.lit(" -> "), col_(arr))


def delay_seconds(actual: str | Column, scheduled: str | Column) -> Column:
    """Whole seconds from ``scheduled`` to ``actual`` (``timestamp_ntz``, so no zone rules apply)."""
    return (col_(actual) - col_(scheduled)).cast("interval second").cast("long")


def mean_minutes(seconds: str | Column, n: str | Column) -> Column:
    """``seconds / n`` in minutes, rounded half away from zero to 2 decimals; NULL where ``n`` is 0.

    Worked out in whole numbers, so that a tie such as 19.025 is a tie.
    """
    total, unit = F.abs(col_(seconds)) * 100 + col_(n) * 30, F.nullif(col_(n) * 60, F.lit(0))
    return F.signum(col_(seconds)) * ((total - total % unit) / unit) / 100.0 + 0.0


def round_half_away(x: str | Column, digits: int) -> Column:
    """Round a double half away from zero to ``digits`` decimals, with no negative zero.

    A double near a tie rounds as its binary value says; means of whole seconds have
    ``mean_minutes``.
    """
    v = col_(x)
    scale = float(10 ** digits)
    return F.signum(v) * F.floor(F.abs(v) * scale + 0.5).cast("double") / scale + 0.0
