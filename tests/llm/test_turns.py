"""Conversation repair against a search through all edits.

All turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from shelfwise.llm import turns as repair
from shelfwise.llm.tables import stored

SCHEMA = "conv_id bigint, turn bigint, role string, text string, fault string"


def cheapest(rows: list[tuple[str, str | None]]) -> tuple[int, str, list[str]]:
    """Price, edits and final role initials of the first cheapest repair, found by
    trying every edit in the order of price and spelling."""
    legal = re.compile("s?(ua)*u?")
    heap = [(0, "", 0, "")]
    while heap:
        price, edits, at, roles = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return price, edits, list(roles)
        ways = [(3, "I", at, roles + r) for r in "ua"]
        if at < len(rows):
            initial, fault = rows[at]
            extra = 3 if fault == "truncated" else 0
            ways.append((4, "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                ways += [(3 + extra, "R", at + 1, roles + r) for r in "ua"] + [(extra, "K", at + 1, roles + initial)]
        for more, edit, here, said in ways:
            if legal.fullmatch(said):
                heapq.heappush(heap, (price + more, edits + edit, here, said))
    raise AssertionError("no repair")


def search(rows: list[tuple[str, str | None]]) -> tuple[str, int]:
    """The edits that the survivors give, and the most nodes they kept at a time."""
    survivors, edits, most = repair.Survivors(), [], 0
    for initial, fault in rows:
        edits += survivors.add(repair.MOVES[initial if initial in repair.ROLES else "", fault])
        depth = 0
        for _, node in survivors.paths.values():
            steps = 0
            while node is not survivors.root:
                node, steps = node.parent, steps + 1
            depth = max(depth, steps)
        most = max(most, depth)
    return "".join([*edits, *survivors.finish()]), most


def test_survivors_find_the_first_cheapest_edits():
    rng = random.Random(3)
    for _ in range(1500):
        rows = [(rng.choice("suaxuaua"), rng.choice([None, None, None, *repair.FAULTS])) for _ in range(rng.randint(0, 6))]
        assert search(rows)[0] == cheapest(rows)[1], rows


def test_long_conversations_leave_memory_as_they_are_read():
    rng = random.Random(4)
    rows = [(rng.choice("ua"), rng.choice([None, None, None, *repair.FAULTS])) for _ in range(20_000)]
    edits, most = search(rows)
    assert len(edits.replace("I", "")) == len(rows) and most < 200
    # Only blank turns: nothing is left open at any time.
    assert search([("u", "blank")] * 5000) == ("D" * 5000, 0)


@pytest.fixture(scope="module")
def said():
    rng = random.Random(6)
    rows = [(1, None, None, None), (1, None, None, None), (2, 0, "user", ""), (3, 5, "system", "Only this."),
            (4, 0, "user", "Hi."), (4, 0, "assistant", "Hello!"), (4, 0, "user", "Hi."), (4, 7, "tool", "x.")]
    for conv in range(10, 60):
        for turn in range(rng.randint(1, 7)):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", None, ""])
            text = rng.choice(["Yes.", "No.\n", "perhaps", "a long text " * 50 + "!", None, " \t", f"turn {turn}."])
            rows.append((conv, rng.choice([turn, turn, turn, turn + 2, None]), role, text))
    return rows


def test_reports_match_the_serial_model(spark, said):
    rows = stored(spark.createDataFrame([(*r, "f") for r in said], SCHEMA).repartition(3), "turns")
    found = {r["conv_id"]: r for r in repair.repair_report(rows).collect()}
    assert len(found) == len({r[0] for r in said})
    for conv, report in found.items():
        mine = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in said if c == conv))
        seen, faults = set(), []
        for _, _, role, text in mine:
            end = text.rstrip("\x20\t\n\x0b\x0c\r")[-1:]
            faults.append("blank" if not end else "duplicate" if (role, text) in seen
                          else "truncated" if end not in ".!?" else None)
            seen.add((role, text))
        initials = [role[:1] or "-" for _, _, role, _ in mine]
        price, edits, roles = cheapest(list(zip(initials, faults, strict=True)))
        lines, at, said_so_far = [], 0, iter(roles)
        for edit in edits:
            if edit != "D":
                role = repair.ROLES[next(said_so_far)]
                lines.append(f"{role}:" if edit == "I" else f"{role}:{mine[at][3]}")
            at += edit != "I"
        numbers = [t for has, t, _, _ in mine if has]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        assert tuple(report) == (conv, gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal,
                                 price, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_no_conversations(spark):
    assert repair.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
