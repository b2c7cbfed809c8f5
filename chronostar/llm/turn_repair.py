"""Repair of conversations whose turns don't alternate, at the least cost.

A sound conversation is empty or has an optional system turn, then user and
assistant turns in pairs.  Turns are kept, given another role, deleted or inserted;
of equally cheap repairs the one whose edit letters come first in the alphabet
counts.  Where a conversation stands is one of four states, so a stretch of turns is
a table of costs between states.  A forward and a backward vector of four costs meet
in the middle of a stretch and settle the state there; both halves are then solved
alone, and no table over all turns is kept.

The same step settles the states between blocks of a very long conversation, whose
blocks are then repaired by different tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronostar.llm.tables import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# States: nothing yet, after a system, a user and an assistant turn.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
NEXT = {BEGIN: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
LEGAL_PAIRS = {"su", "ua", "au"}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# The state that an inserted or renamed turn leads to.
SPOKEN = {BEGIN: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NEVER = 1 << 60
# What it takes to end soundly from each state, all of it insertions.
END = (0, 2 * INSERT_COST, INSERT_COST, 0)
# Turns in a block, as a power of two.
BLOCK_BITS = 16
BLANKS = r"[^\x20\x09-\x0D]"

Table = tuple[tuple[tuple[int, ...], ...], tuple[tuple[int, ...], ...]]


def turn_steps(initial: str, truncated: bool) -> dict[tuple[int, int], tuple[int, str]]:
    """Cost and edit letters of the best way over one turn, between each two states.

    Insertions stand right before the turn that needs them, so none precedes a deletion.
    """
    found: dict[tuple[int, int], tuple[int, str]] = {}
    for start in STATES:
        ways = [(start, DELETE_COST, DELETE)]
        at = start
        for inserted in range(3):
            paid = inserted * INSERT_COST + truncated * TRUNCATED_COST
            if initial in NEXT[at]:
                ways.append((NEXT[at][initial], paid, INSERT * inserted + KEEP))
            ways.append((SPOKEN[at], paid + REROLE_COST, INSERT * inserted + REROLE))
            at = SPOKEN[at]
        for stop, cost, letters in ways:
            found[start, stop] = min(found.get((start, stop), (NEVER, "")), (cost, letters))
    return found


KINDS = [(initial, truncated) for initial in ("s", "u", "a", "") for truncated in (False, True)]
STEPS = [turn_steps(*kind) for kind in KINDS]


def as_table(steps: dict[tuple[int, int], tuple[int, str]]) -> Table:
    """Costs between states, and for each start the alphabetical order of the ways."""
    costs = tuple(tuple(steps.get((p, q), (NEVER, ""))[0] for q in STATES) for p in STATES)
    places = [sorted(STATES, key=lambda q: steps.get((p, q), (0, "~"))[1]) for p in STATES]
    return costs, tuple(tuple(order.index(q) for q in STATES) for order in places)


TABLES = [as_table(steps) for steps in STEPS]


# ------------------------------------------------------------- divide and conquer

def forward(tables: list[Table], first: int, last: int, start: int) -> tuple[list[int], list[int]]:
    """Least cost from ``start`` to each state, and the states' order by edit letters.

    Letters of two ways over the same turns never begin one another, so the order of
    their beginnings decides.
    """
    costs, ranks = [NEVER] * 4, [0] * 4
    costs[start] = 0
    for i in range(first, last):
        cost, order = tables[i]
        found = []
        for q in STATES:
            best = min((costs[p] + cost[p][q], ranks[p], p) for p in STATES)
            found.append((best[0], (best[1], order[best[2]][q])))
        sequence = sorted(STATES, key=lambda q: found[q][1])
        costs = [min(c, NEVER) for c, _ in found]
        ranks = [sequence.index(q) for q in STATES]
    return costs, ranks


def backward(tables: list[Table], first: int, last: int, goal: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from each state to the goal."""
    for i in range(last - 1, first - 1, -1):
        cost = tables[i][0]
        goal = tuple(min(min(cost[p][q] + goal[q] for q in STATES), NEVER) for p in STATES)
    return goal


def settle(tables: list[Table], start: int, goal: tuple[int, ...]) -> list[int]:
    """The state after each table on the best way from ``start`` to the goal."""
    found = [0] * len(tables)
    open_parts = [(0, len(tables), start, goal)] if tables else []
    while open_parts:
        first, last, start, goal = open_parts.pop()
        middle = (first + last + 1) // 2
        costs, ranks = forward(tables, first, middle, start)
        rest = backward(tables, middle, last, goal)
        crossing = min(STATES, key=lambda q: (costs[q] + rest[q], ranks[q]))
        found[middle - 1] = crossing
        if middle - first > 1:
            open_parts.append((first, middle, start, only(crossing)))
        if last > middle:
            open_parts.append((middle, last, crossing, goal))
    return found


def only(state: int) -> tuple[int, ...]:
    return tuple(0 if q == state else NEVER for q in STATES)


def joined(tables: list[Table]) -> Table:
    """One table for a whole stretch."""
    return tuple(zip(*((tuple(row) for row in forward(tables, 0, len(tables), start)) for start in STATES)))


# ------------------------------------------------------------------------ tables

def with_matches(rows: DataFrame, other: DataFrame, names: list[str], how: str = "inner") -> DataFrame:
    """Join on ``names``, nulls being equal."""
    other = other.withColumnsRenamed({name: f"other_{name}" for name in names})
    alike = reduce(Column.__and__, (F.col(name).eqNullSafe(F.col(f"other_{name}")) for name in names))
    return rows.join(other, alike, how).drop(*(f"other_{name}" for name in names))


ROW = ["conv_id", "turn", "role", "digest"]


def faulty_turns(turns: DataFrame) -> DataFrame:
    """Each distinct turn without its text: how often it occurs (``copies``) and whether
    it is ``blank``, ``seen`` earlier in its conversation or ``truncated``."""
    flags = turns.groupBy(*ROW).agg(
        F.count("*").alias("copies"),
        F.first(~F.col("text").rlike(BLANKS)).alias("blank"),
        F.first(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"),
    )
    earliest = flags.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("earliest"))
    joint = with_matches(flags, earliest, ["conv_id", "role", "digest"])
    return joint.withColumn("seen", ~F.col("turn").eqNullSafe(F.col("earliest.turn"))).drop("earliest")


def tables_of(rows: list[dict]) -> list[Table]:
    """Tables of the turns that need not go anyway."""
    return [TABLES[r["kind"]] for r in rows if r["kind"] is not None]


def conversations(block: pa.Table) -> Iterator[tuple[object, list[dict]]]:
    return groupby(sorted(block.to_pylist(), key=lambda r: r["place"]), key=lambda r: r["conv_id"])


def repair_turns(turns: DataFrame) -> DataFrame:
    """Repair ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    One row per distinct turn, in order of ``place``, and one for turns inserted at a
    conversation's end.  ``edits`` has a letter per edit: insertions before the turn,
    its own, and a deletion for each copy of it.  ``inserted`` lists the roles of
    inserted turns, which have no text.  ``new_role`` is the repaired turn's, null if it
    was deleted; ``text`` its text.  ``cost`` is that of all these edits.  ``blank``,
    ``duplicate`` and ``truncated`` count its copies by their first fault, ``illegal`` the
    pairs of neighbours that don't follow each other soundly and ``gaps`` the turn
    numbers missing before it.

    A conversation's turns go by ``turn`` (nulls first), ties by role and then in a
    fixed order.  Blank turns and those whose role and text were there before are
    deleted; a turn that doesn't end in ``.``, ``!`` or ``?`` costs extra unless deleted.
    Null roles and texts count as empty; null ids are one conversation.  Other columns
    are not read.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    initial = F.substring("role", 1, 1)
    number = F.when(initial == "s", 0).when(initial == "u", 2).when(initial == "a", 4).otherwise(6) + F.col("truncated").cast("int")
    slim = faulty_turns(rows).withColumn("kind", F.when(~F.col("blank") & ~F.col("seen"), number)).withColumn("initial", initial)
    slim = slim.orderBy(*ROW).withColumn("place", F.monotonically_increasing_id())
    slim = stored(slim.withColumn("block", F.shiftright("place", BLOCK_BITS)), "turns")

    def border_pieces(block: pa.Table) -> pa.Table:
        # Only a block's first and last conversation can go on in another block.
        pieces = [(c, list(rows)) for c, rows in conversations(block.select(["conv_id", "place", "kind", "initial", "turn"]))]
        found = []
        for conv_id, rows in pieces if len(pieces) < 3 else (pieces[0], pieces[-1]):
            costs, ranks = joined(tables_of(rows))
            known = [r["turn"] for r in rows if r["turn"] is not None]
            found.append((conv_id, block["block"][0].as_py(), [*sum(costs, ()), *sum(ranks, ())], rows[-1]["initial"], known[-1] if known else None))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found), (block.schema.field("conv_id").type, pa.int64(), pa.list_(pa.int64()), pa.string(), pa.int64()))], ["conv_id", "block", "numbers", "initial", "turn"])

    def cross(pieces: pa.Table) -> pa.Table:
        rows = sorted(pieces.to_pylist(), key=lambda r: r["block"])
        square = lambda numbers: tuple(tuple(numbers[i : i + 4]) for i in range(0, 16, 4))
        stops = settle([(square(r["numbers"]), square(r["numbers"][16:])) for r in rows], BEGIN, END)
        before = [None, *rows]
        return pa.table(
            {
                "block": pa.array([r["block"] for r in rows], pa.int64()),
                "conv_id": pieces["conv_id"],
                "start": pa.array([BEGIN, *stops[:-1]], pa.int32()),
                "stop": pa.array(stops, pa.int32()),
                "last": pa.array([r is rows[-1] for r in rows]),
                "initial": pa.array([r and r["initial"] for r in before[:-1]], pa.string()),
                "turn": pa.array([r and r["turn"] for r in before[:-1]], pa.int64()),
            }
        )

    pieces = stored(slim.groupBy("block").applyInArrow(border_pieces, f"conv_id {kind}, block long, numbers array<long>, initial string, turn long"), "turn-pieces")
    borders = pieces.groupBy("conv_id").applyInArrow(cross, f"block long, conv_id {kind}, start int, stop int, last boolean, initial string, turn long")

    def edit(block: pa.Table, borders: pa.Table) -> pa.Table:
        known = {b["conv_id"]: b for b in borders.to_pylist()}
        found = []
        for conv_id, rows in conversations(block):
            rows = list(rows)
            border = known.get(conv_id) or {"start": BEGIN, "stop": None, "last": True, "initial": None, "turn": None}
            state, before, turn = border["start"], border["initial"], border["turn"]
            states = iter(settle(tables_of(rows), state, END if border["stop"] is None else only(border["stop"])))
            for r in rows:
                cost, edits, stop = DELETE_COST, DELETE, state
                if r["kind"] is not None:
                    stop = next(states)
                    cost, edits = STEPS[r["kind"]][state, stop]
                inserted = [ROLES[state := SPOKEN[state]] for _ in range(edits.count(INSERT))]
                role = None if edits[-1] == DELETE else r["role"] if edits[-1] == KEEP else ROLES[stop]
                again = r["copies"] - 1
                gap = r["turn"] - turn - 1 if turn is not None and r["turn"] not in (None, turn) else 0
                illegal = again + (before is not None and before + r["initial"] not in LEGAL_PAIRS)
                faults = (r["copies"], 0, 0) if r["blank"] else (0, r["copies"], 0) if r["seen"] else (0, again, int(r["truncated"]))
                found.append((conv_id, r["turn"], r["role"], r["digest"], 2 * r["place"], edits + DELETE * again, inserted, role, cost + DELETE_COST * again, *faults, illegal, gap))
                state, before, turn = stop, r["initial"], turn if r["turn"] is None else r["turn"]
            if border["last"] and END[state]:
                missing = END[state] // INSERT_COST
                roles = [ROLES[state := SPOKEN[state]] for _ in range(missing)]
                found.append((conv_id, None, None, None, 2 * rows[-1]["place"] + 1, INSERT * missing, roles, None, INSERT_COST * missing, 0, 0, 0, 0, 0))
        types = [block.schema.field("conv_id").type, pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.list_(pa.string()), pa.string(), *[pa.int64()] * 6]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found), types)], EDITED)

    schema = f"conv_id {kind}, turn long, role string, digest binary, place long, edits string, inserted array<string>, new_role string, cost long, blank long, duplicate long, truncated long, illegal long, gaps long"
    EDITED = [part.split()[0] for part in schema.split(", ")]
    edits = slim.groupBy("block").cogroup(borders.groupBy("block")).applyInArrow(edit, schema)
    texts = rows.groupBy(*ROW).agg(F.first("text").alias("text"))
    return with_matches(edits, texts, ROW, "left").withColumn("text", F.when(F.col("new_role").isNotNull(), F.col("text"))).drop("digest")


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_turns``: the sums of its counts and costs, all
    edit letters (``audit``) and a digest of the repaired turns, each as role, colon and
    text, on lines of their own."""
    kind = repaired.schema["conv_id"].dataType.simpleString()
    ordered = repaired.select("conv_id", "place", "edits", "inserted", "new_role", "text", *COUNTS).repartition("conv_id").sortWithinPartitions("conv_id", "place")

    def conversation(conv_id: object, turns: Iterator[dict]) -> dict:
        digest, between, letters, sums = hashlib.sha256(), b"", [], dict.fromkeys(COUNTS, 0)
        for row in turns:
            spoken = [f"{role}:" for role in row["inserted"]]
            if row["new_role"] is not None:
                spoken.append(f"{row['new_role']}:{row['text']}")
            for turn in spoken:
                digest.update(between + turn.encode())
                between = b"\n"
            letters.append(row["edits"])
            for name in COUNTS:
                sums[name] += row[name]
        return {"conv_id": conv_id, **sums, "audit": "".join(letters), "repaired_sha256": digest.hexdigest()}

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field("conv_id"), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])
        rows = (row for batch in chain([first], batches) for row in batch.to_pylist())
        found = (conversation(conv_id, turns) for conv_id, turns in groupby(rows, key=lambda r: r["conv_id"]))
        while some := list(islice(found, 1000)):
            yield pa.RecordBatch.from_pylist(some, schema=schema)

    return ordered.mapInArrow(report, ", ".join([f"conv_id {kind}", *(f"{c} long" for c in COUNTS), "audit string", "repaired_sha256 string"]))
