"""Repairs the turn structure of chat logs with the cheapest edits.

A well-formed conversation is an optional system turn followed by pairs of a user and an
assistant turn. Rows may be kept, given another role, deleted, or joined by new empty turns.
What may come next depends only on one of four states (nothing yet, system, user or assistant
seen last), so the best edits follow from vectors of four costs. They are found by divide and
conquer: costs from the start and costs from the end meet in the middle of the conversation,
the best state there is fixed, and both halves are solved alone. Memory thus grows with the
number of turns only, not with turns times states, and texts are never gathered: the rows of a
conversation pass through its task twice, first as a few flags each and then one by one.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.replay import replay_families

SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1
#: By state: the role that an added or renamed turn takes, and the state after it.
_NEXT_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = (2, 2, 3, 2)
_KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: New turns after the last row that complete the conversation, by state.
_CLOSING = ("", "II", "I", "")

REPAIR_SCHEMA = ("conv_id long, place long, edit string, fault string, misplaced boolean, turn long, role string, "
                 "text string")
_REPAIR_ARROW = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()),
                           ("fault", pa.string()), ("misplaced", pa.bool_()), ("turn", pa.int64()),
                           ("role", pa.string()), ("text", pa.string())])
REPORT_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                 "audit string, repaired_sha256 string")
_REPORT_ARROW = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()),
    ("repaired_sha256", pa.string())])


@lru_cache(maxsize=None)
def _moves(kind: str) -> tuple[dict[int, tuple[int, str]], ...]:
    """From each state, the cheapest edits that use up one row, by the state after it.

    ``kind`` is the initial of the row's role, 'x' for a row that must go; upper case marks
    an unfinished text. New turns may come before the row. Equal costs: least edits.
    """
    initial, extra = kind.lower(), UNFINISHED if kind.isupper() else 0
    out = []
    for start in range(4):
        best: dict[int, tuple[int, str]] = {}
        state = start
        for added in range(3):
            options = [(state, DELETE, "D")]
            if initial != "x":
                options.append((_NEXT_STATE[state], REROLE + extra, "R"))
                if (state, initial) in _KEPT:
                    options.append((_KEPT[state, initial], extra, "K"))
            for after, cost, edit in options:
                move = (cost + added * INSERT, "I" * added + edit)
                best[after] = min(best.get(after, move), move)
            state = _NEXT_STATE[state]
        out.append(best)
    return tuple(out)


def _costs_from_start(kinds: str, start: int) -> dict[int, tuple[int, int]]:
    """By state after all rows: least cost, and the rank of its least edits among the states.

    Edits that use up the same rows never start one another, so ranks order them for good.
    """
    reached = {start: (0, 0)}
    for kind in kinds:
        moves, step = _moves(kind), {}
        for state, (cost, rank) in reached.items():
            for after, (more, edits) in moves[state].items():
                found = (cost + more, rank, edits)
                step[after] = min(step.get(after, found), found)
        order = sorted(step, key=lambda s: step[s][1:])
        reached = {s: (step[s][0], order.index(s)) for s in order}
    return reached


def _costs_to_end(kinds: str, end: int) -> dict[int, int]:
    """By state before all rows: least cost of ending in ``end``."""
    left = {end: 0}
    for kind in reversed(kinds):
        left = {
            state: min(costs) for state, moves in enumerate(_moves(kind))
            if (costs := [cost + left[after] for after, (cost, _) in moves.items() if after in left])
        }
    return left


def _between(kinds: str, start: int, end: int) -> list[str]:
    """Edits for every row on the way from one state to another."""
    if len(kinds) < 2:
        return [_moves(kind)[start][end][1] for kind in kinds]
    middle = len(kinds) // 2
    before, after = _costs_from_start(kinds[:middle], start), _costs_to_end(kinds[middle:], end)
    crossing = min((s for s in before if s in after), key=lambda s: (before[s][0] + after[s], before[s][1]))
    return _between(kinds[:middle], start, crossing) + _between(kinds[middle:], crossing, end)


@lru_cache(maxsize=4096)
def cheapest_edits(kinds: str) -> tuple[str, ...]:
    """The edits for every row (new turns before it first) and, last, the new turns at the end.

    Letters: K keep, R rerole, D delete, I insert. Of equally cheap edits the least text wins.
    """
    reached = _costs_from_start(kinds, 0)
    end = min(reached, key=lambda s: (reached[s][0] + INSERT * len(_CLOSING[s]), reached[s][1]))
    return (*_between(kinds, 0, end), _CLOSING[end])


def _repair(rows: Iterator[dict]) -> Iterable[dict]:
    """One conversation: first all rows without their texts, then all rows again with them."""
    seen, kinds, faults, misplaced, last = set(), [], [], [], None
    for row in rows:
        if not row["second"]:
            role = row["role"]
            fault = ("blank" if row["blank"] else "duplicate" if row["digest"] in seen
                     else "truncated" if row["unfinished"] else None)
            seen.add(row["digest"])
            initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
            kinds.append("x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
            faults.append(fault)
            misplaced.append(last is not None and last + role[:1] not in ("su", "ua", "au"))
            last = role[:1]
            continue
        if seen is not None:
            seen, state, place, at = None, 0, 0, 0
            edits = cheapest_edits("".join(kinds))
        for edit in edits[at]:
            out = {"conv_id": row["conv_id"], "place": place, "edit": edit, "fault": None, "misplaced": None,
                   "turn": None, "role": _NEXT_ROLE[state], "text": ""}
            if edit != "I":
                out |= {"fault": faults[at], "misplaced": misplaced[at], "turn": row["turn"], "text": row["text"]}
            if edit in "KD":
                out["role"] = row["role"]
            if edit != "D":
                state = _KEPT[state, row["role"][:1]] if edit == "K" else _NEXT_STATE[state]
            yield out
            place += 1
        at += 1
    for _ in edits[at]:
        yield {"conv_id": row["conv_id"], "place": place, "edit": "I", "role": _NEXT_ROLE[state], "text": ""}
        place, state = place + 1, _NEXT_STATE[state]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every row of ``turns`` (conv_id, turn, role, text) and every new turn, with its edit.

    Returns conv_id, place (order after the repair, deleted rows counted), edit (K kept, R given
    another role, D deleted, I inserted), fault (blank, duplicate, truncated or NULL; the first
    that holds), misplaced (the role may not follow that of the row before; NULL for new turns),
    turn, role and text. The repaired conversation is the rows whose edit is not D. All rows of a
    conversation come from one partition, together and in order.

    Rows are taken by turn, NULL first; rows of one turn by role and text. A NULL role or text
    counts as empty; rows with a NULL conv_id form one conversation. Other columns are left out.
    An empty table gives no rows.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    bare = F.rtrim("text", F.lit(SPACE))
    rows = (
        turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
        .select("*", F.substring("text", 1, 32).alias("head"),
                F.md5(F.concat("role", F.lit("\0"), "text")).alias("digest"), (bare == "").alias("blank"),
                (~F.substring(bare, -1, 1).isin(".", "!", "?")).alias("unfinished"),
                F.explode(F.array(F.lit(False), F.lit(True))).alias("second"))
        .withColumn("text", F.when(F.col("second"), F.col("text")))
    )
    return replay_families(rows, "conv_id", _repair, REPAIR_SCHEMA, _REPAIR_ARROW,
                           ("second", "turn", "role", "head", "digest"))


def _report(conv_id: int | None, rows: Iterable[dict]) -> dict:
    found = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
    turns, low, high, last, audit, digest, first = 0, None, None, None, [], hashlib.sha256(), True
    for row in rows:
        edit, turn = row["edit"], row["turn"]
        audit.append(edit)
        if row["fault"]:
            found[row["fault"]] += 1
        found["illegal"] += bool(row["misplaced"])
        found["cost"] += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if turn is not None:
            turns += turn != last
            last = high = turn
            low = turn if low is None else low
        if edit != "D":
            found["cost"] += UNFINISHED * (row["fault"] == "truncated")
            digest.update(("" if first else "\n").encode() + f"{row['role']}:{row['text']}".encode())
            first = False
    return {"conv_id": conv_id, "gaps": 0 if low is None else high - low + 1 - turns, **found,
            "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def repair_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``, whose output it takes as it comes.

    gaps counts turn numbers that are missing between the first and the last; blank, duplicate
    and truncated count rows by fault, illegal the misplaced ones. cost is that of all edits,
    audit their letters in order, and repaired_sha256 the digest of the repaired turns as
    ``role:text`` lines.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        reports = (_report(conv, group) for conv, group in itertools.groupby(rows, key=lambda r: r["conv_id"]))
        while some := list(itertools.islice(reports, 1024)):
            yield pa.RecordBatch.from_pylist(some, schema=_REPORT_ARROW)

    return repaired.mapInArrow(run, REPORT_SCHEMA)
