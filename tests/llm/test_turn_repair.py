"""Repaired conversations against a search over all edits. All chat turns here are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random

from skyledger.llm.turn_repair import cheapest_edits, repair_conversations, repair_reports

SCHEMA = "conv_id long, turn long, role string, text string, edit string"
NEXT_STATE = (2, 2, 3, 2)
KEEP = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def searched(kinds: str) -> tuple[int, str]:
    """Cheapest cost and, of the cheapest, the least letters, found by trying edits in order of cost."""
    queue, done = [(0, "", 0, 0)], set()
    while True:
        cost, edits, at, state = heapq.heappop(queue)
        if at == len(kinds) and state in (0, 3):
            return cost, edits
        if (at, state) in done:
            continue
        done.add((at, state))
        heapq.heappush(queue, (cost + 2, edits + "I", at, NEXT_STATE[state]))
        if at < len(kinds):
            kind, extra = kinds[at].lower(), int(kinds[at].isupper())
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, state))
            if kind != "x":
                heapq.heappush(queue, (cost + 2 + extra, edits + "R", at + 1, NEXT_STATE[state]))
                if (state, kind) in KEEP:
                    heapq.heappush(queue, (cost + extra, edits + "K", at + 1, KEEP[state, kind]))


def test_edits_equal_an_exhaustive_search():
    kinds = ["".join(k) for n in range(4) for k in itertools.product("suaoxSUAO", repeat=n)]
    rng = random.Random(5)
    kinds += ["".join(rng.choices("suaoxSUAO", k=rng.randint(5, 60))) for _ in range(400)]
    for k in kinds:
        assert "".join(cheapest_edits(k)) == searched(k)[1], k


def test_long_conversations_are_repaired_in_linear_space():
    edits = cheapest_edits("ua" * 30_000 + "a" + "ua" * 30_000)
    assert len(edits) == 120_002 and sorted("".join(edits).replace("K", "")) == ["I"]


def expected(rows: list[tuple]) -> dict:
    """Report of one conversation's (turn, role, text), worked out row by row."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    kinds, faults, seen = "", [], set()
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        initial = role[:1] if role[:1] in tuple("sua") else "o"
        kinds += "x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
        faults.append(fault)
    cost, audit = searched(kinds)
    lines, state, left = [], 0, iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)[1:]
        if edit == "D":
            continue
        if edit != "K":
            role = ("user", "user", "assistant", "user")[state]
        state = KEEP[state, role[:1]]
        lines.append(f"{role}:{text}")
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in itertools.pairwise(rows)]
    return {"gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(p not in ("su", "ua", "au") for p in pairs), "cost": cost, "audit": audit,
            "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}


def test_reports_equal_a_row_by_row_repair(spark):
    rng = random.Random(11)
    texts = ["Fine.", "Fine. ", "Sure", "", " \n", None, "Why?", "Ça va ! ", "x" * 40 + "1.", "x" * 40 + "0."]
    rows = [
        (conv if conv else None, rng.choice([None, *range(9)]), rng.choice(["system", "user", "assistant", "tool", "", None]),
         rng.choice(texts), "own column")
        for conv in range(40) for _ in range(rng.randint(1, 12))
    ]
    rows += [(99, 0, "user", "word " * 200_000 + ".", None)]
    reports = repair_reports(repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))).collect()
    assert len(reports) == 41
    for report in reports:
        want = expected([r[1:4] for r in rows if r[0] == report.conv_id])
        assert {k: report[k] for k in want} == want, report.conv_id


def test_repaired_rows_and_empty_table(spark):
    rows = [(1, 0, "user", "Where is it?", None), (1, 1, "user", "Here.", None), (1, 1, "user", "Here.", None)]
    out = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.edit, r.fault, r.role, r.text) for r in out] == [
        ("K", None, "user", "Where is it?"), ("R", None, "assistant", "Here."), ("D", "duplicate", "user", "Here.")]
    assert repair_reports(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
