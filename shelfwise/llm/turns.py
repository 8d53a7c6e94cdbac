"""Repair the structure of conversations with the cheapest edits.

A model can be trained on a conversation if it is empty, or an optional system
turn is followed by pairs of a user's and an assistant's turn.  Turns can be
kept, given the role that fits, deleted or inserted, each at a price.  The
cheapest edits come from a Viterbi search over four states: nothing said yet,
or the last turn was the system's, the user's or the assistant's.

The best way into each state (its survivor) is a path in a tree of back
pointers.  Every node counts the paths that build on it; a node that no
survivor needs any more is taken out.  As soon as all survivors descend from
one node, the edits up to it are certain and leave the tree, so a conversation
passes through memory as a stream however long it is.  Among equally cheap
edits the first in alphabetical order win; for that, survivors with equal costs
are compared over everything that is still in the tree.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
PRICES = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_PRICE = 3
ROLES = {"s": "system", "u": "user", "a": "assistant"}
# A state is the last turn's initial; a conversation may end in one of ENDS.
STATES = ("", "s", "u", "a")
ENDS = ("", "a")
# What may follow each state, and the turn that an edit would put there.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
WANTED = {"": "u", "s": "u", "u": "a", "a": "u"}
BYTES_AT_ONCE = 1 << 22


def _insertions(state: str) -> dict[str, int]:
    """How many inserted turns lead from ``state`` to each state."""
    reached = {state: 0}
    for count in (1, 2):
        state = WANTED[state]
        reached.setdefault(state, count)
    return reached


def _moves(initial: str, fault: str | None) -> dict[str, dict[str, tuple[int, str]]]:
    """The price and the edits of the best way from each state to each other over
    one turn, insertions in front of it included."""
    moves: dict[str, dict[str, tuple[int, str]]] = {}
    extra = TRUNCATED_PRICE if fault == "truncated" else 0
    for start in STATES:
        best = moves[start] = {}
        for state, inserted in _insertions(start).items():
            ways = [(state, PRICES[DELETE], DELETE)]
            if fault not in ("blank", "duplicate"):
                ways.append((WANTED[state], PRICES[REROLE] + extra, REROLE))
                if initial and initial in FOLLOWERS[state]:
                    ways.append((initial, PRICES[KEEP] + extra, KEEP))
            for end, price, edit in ways:
                way = (price + inserted * PRICES[INSERT], INSERT * inserted + edit)
                best[end] = min(best.get(end, way), way)
    return moves


FAULTS = (None, "blank", "duplicate", "truncated")
MOVES = {(initial, fault): _moves(initial, fault) for initial in ("", *ROLES) for fault in FAULTS}
# A survivor is hopeless if another one can follow it for less.  Whatever comes
# after "nothing said yet" can also come after a reply, but for a system turn,
# which is then deleted.
DETOURS = [(state, end, count * PRICES[INSERT]) for state in STATES
           for end, count in _insertions(state).items() if count]
DETOURS += [("a", "s", 0)]


class Node:
    """The edits of one turn on the way to a survivor; ``builds`` holds the nodes
    that continue it, and their number is its reference count."""

    __slots__ = ("edits", "parent", "builds")

    def __init__(self, edits: str, parent: Node | None):
        self.edits, self.parent, self.builds = edits, parent, []
        if parent is not None:
            parent.builds.append(self)


class Survivors:
    """The cheapest edits of the turns so far, for every state they can end in."""

    def __init__(self):
        self.root = Node("", None)
        self.paths = {"": (0, self.root)}

    def _open_edits(self, node: Node, more: str = "") -> str:
        parts = [more]
        while node is not self.root:
            parts.append(node.edits)
            node = node.parent
        return "".join(reversed(parts))

    def _better(self, a: tuple[int, Node, str], b: tuple[int, Node, str]) -> bool:
        if a[0] != b[0]:
            return a[0] < b[0]
        return self._open_edits(a[1], a[2]) < self._open_edits(b[1], b[2])

    def _release(self, node: Node) -> None:
        while node is not self.root and not node.builds:
            node.parent.builds.remove(node)
            node = node.parent

    def add(self, moves: dict[str, dict[str, tuple[int, str]]]) -> Iterator[str]:
        """Take in one turn; yields the edits of each turn that are now certain."""
        found: dict[str, tuple[int, Node, str]] = {}
        for state, (cost, node) in self.paths.items():
            for end, (price, edits) in moves[state].items():
                way = (cost + price, node, edits)
                if end not in found or self._better(way, found[end]):
                    found[end] = way
        if "" in found and "a" in found and found[""][0] > found["a"][0] + PRICES[DELETE]:
            del found[""]
        for state, end, price in DETOURS:
            if state in found and end in found:
                cost, node, edits = found[state]
                if self._better((cost + price, node, edits), found[end]):
                    del found[end]
        before = [node for _, node in self.paths.values()]
        self.paths = {end: (cost, Node(edits, node)) for end, (cost, node, edits) in found.items()}
        for node in before:
            self._release(node)
        while len(self.root.builds) == 1:
            self.root = self.root.builds[0]
            self.root.parent = None
            yield self.root.edits

    def finish(self) -> Iterator[str]:
        """End the conversation; yields the edits still open, the last ones being
        the turns inserted at the end."""
        ends = []
        for state, (cost, node) in self.paths.items():
            count = min(n for end, n in _insertions(state).items() if end in ENDS)
            ends.append((cost + count * PRICES[INSERT], self._open_edits(node, INSERT * count), node, INSERT * count))
        _, _, node, added = min(ends, key=lambda e: e[:2])
        open_edits = [added]
        while node is not self.root:
            open_edits.append(node.edits)
            node = node.parent
        return reversed(open_edits)


def _repair(turns: Iterator[dict]) -> Iterator[dict]:
    """The edits of each conversation, whose turns must follow each other."""

    def written(edits: str, turn: dict) -> Iterator[dict]:
        nonlocal state, place
        for edit in edits:
            here = turn if edit != INSERT else {"conv_id": turn["conv_id"], "fault": None, "illegal": False}
            role, text = here.get("role"), here.get("text", "")
            if edit != DELETE:
                state = here["role"][0] if edit == KEEP else WANTED[state]
                role = role if edit == KEEP else ROLES[state]
            place += 1
            yield {**here, "place": place, "edit": edit, "role": role, "text": text}

    survivors, waiting, last = None, deque(), None
    for turn in turns:
        if survivors is None or turn["conv_id"] != last["conv_id"]:
            if survivors is not None:
                for edits in survivors.finish():
                    yield from written(edits, waiting.popleft() if waiting else last)
            survivors, state, place, last = Survivors(), "", 0, None
        initial = turn["role"][:1]
        turn["illegal"] = last is not None and last["role"][:1] + initial not in ("su", "ua", "au")
        waiting.append(turn)
        last = turn
        for edits in survivors.add(MOVES[initial if initial in ROLES else "", turn["fault"]]):
            yield from written(edits, waiting.popleft())
    if survivors is not None:
        for edits in survivors.finish():
            yield from written(edits, waiting.popleft() if waiting else last)


def _repair_batches(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for row in _repair(turn for batch in batches for turn in batch.to_pylist()):
        rows.append(row)
        size += 100 + len(row["text"])
        if size > BYTES_AT_ONCE:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def turn_fault(text: Column, repeat: Column) -> Column:
    """The first fault of a turn: ``blank`` (no word), ``duplicate`` (``repeat``),
    ``truncated`` (does not end in a full stop, exclamation or question mark)."""
    end = F.right(F.regexp_replace(text, r"[\x20\x09-\x0D]+\z", ""), F.lit(1))
    return (F.when(end == "", "blank").when(repeat, "duplicate")
            .when(~end.isin(".", "!", "?"), "truncated"))


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that mend each conversation of ``conv_id, turn, role, text``.

    Turns are read in the order of ``turn``, nulls first, equal ones by role and
    text; a null role or text counts as empty, and roles are told apart by their
    first letter.  Returns one row per edit, ``place`` giving their order:
    ``edit`` (``K`` kept, ``R`` another role, ``D`` deleted, ``I`` inserted),
    ``role`` and ``text`` as they are afterwards (as they were, if deleted),
    ``turn`` (null if inserted), ``fault`` of the original turn and ``illegal``:
    its role cannot follow the one before.  Blank turns and repetitions of an
    earlier turn are always deleted.  Other columns are not read.
    """
    empty = F.lit("")
    rows = turns.select("conv_id", "turn", F.coalesce("role", empty).alias("role"),
                        F.coalesce("text", empty).alias("text")).repartition("conv_id")
    said_before = F.row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    faults = rows.withColumn("fault", turn_fault(F.col("text"), said_before)).sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "text")
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()),
                        ("role", pa.string()), ("text", pa.large_string()), ("fault", pa.string()),
                        ("illegal", pa.bool_())])
    return faults.mapInArrow(lambda batches: _repair_batches(batches, schema),
                             "conv_id bigint, place bigint, turn bigint, edit string, role string, text string, "
                             "fault string, illegal boolean")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the edits made and a digest of the
    repaired turns."""
    edits = repair_turns(turns)
    here, was = F.col("edit"), F.col("edit") != INSERT
    price = F.coalesce(*[F.when(here == edit, F.lit(price)) for edit, price in PRICES.items()])
    unfinished = F.when((here != DELETE) & (F.col("fault") == "truncated"), TRUNCATED_PRICE).otherwise(0)
    line = F.when(here != DELETE, F.concat("role", F.lit(":"), "text"))

    def count(condition: Column) -> Column:
        return F.count_if(condition).cast("bigint")

    in_order = F.sort_array(F.collect_list(F.struct("place", "edit", line.alias("line"))))
    whole = edits.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1).alias("span"), F.array_distinct(F.collect_list("turn")).alias("numbers"),
        *[count(was & (F.col("fault") == fault)).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        count(was & F.col("illegal")).alias("illegal"), F.sum(price + unfinished).cast("bigint").alias("cost"),
        in_order.alias("edits"))
    return whole.select(
        "conv_id", F.coalesce(F.col("span") - F.size("numbers"), F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost",
        F.array_join(F.col("edits.edit"), "").alias("audit"),
        F.sha2(F.array_join(F.col("edits.line"), "\n").cast("binary"), 256).alias("repaired_sha256"))
