"""Repair of conversations by the cheapest edits, found with a dynamic program over a shared grammar.

A conversation is a sequence of symbols, one per turn: the role's initial and
the turn's fault. A sound one reads `(s?(ua)+)?`, so four states follow it,
and every symbol is a 4 x 4 matrix: for each state before and after the turn,
the least cost and the edits that reach it. Matrices multiply in the min-plus
sense. Re-Pair replaces frequent pairs of neighbouring symbols by new symbols
(rules) in all conversations of a batch at once, until each is one symbol.
So a passage that many conversations share is worked out once, when its rule
is made.

A rule's matrix doesn't hold the edits as text but as a rope: the state in
the middle, which leads on to the entries of its two parts. It also ranks its
entries by their text. Edits for the same turns are never a prefix of one
another (each ends with the edit of a turn, not with an insertion), so the
ranks of the parts give the order of the whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm.tables import stored

SPACES = " \t\n\x0b\x0c\r"
INITIALS = "sua"  # other initials share one more code
SOUND, CUT_OFF, BLANK, REPEATED = range(4)
NO_TURN = 255
STATES = 4  # nothing yet, after system, after user, after assistant
TO_FINISH = np.array([0, 2, 1, 0])  # insertions that complete a conversation from each state
KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 0, 2, 3, 2, 1
NEVER = 1 << 40
BATCH_TURNS = 1 << 17


def _answer(state: int) -> int:
    """The state after a user or assistant turn, whichever fits: an assistant answers only a user."""
    return 3 if state == 2 else 2


def _turn_edits(code: int) -> dict[tuple[int, int], tuple[int, str]]:
    """Cheapest cost and edits of one turn, and of insertions before it, for the states before and after."""
    initial, fault = INITIALS[code // 4 : code // 4 + 1], code % 4
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before in range(STATES):
        state = before
        for inserted in range(STATES):
            ways = [(state, DELETE_COST, "D")]
            if fault in (SOUND, CUT_OFF):
                extra = CUT_OFF_COST * (fault == CUT_OFF)
                fits = {"s": state == 0, "u": state != 2, "a": state == 2}.get(initial, False)
                ways.append((_answer(state), REROLE_COST + extra, "R"))
                if fits:
                    ways.append((1 if initial == "s" else _answer(state), KEEP_COST + extra, "K"))
            for after, cost, edit in ways:
                way = (cost + INSERT_COST * inserted, "I" * inserted + edit)
                best[before, after] = min(best.get((before, after), way), way)
            state = _answer(state)
    return best


@dataclass
class Grammar:
    """Symbols with their matrices: first one per turn code, then one per rule."""

    cost: np.ndarray = field(default_factory=lambda: np.full((16, STATES, STATES), NEVER))
    rank: np.ndarray = field(default_factory=lambda: np.zeros((16, STATES, STATES), np.int64))
    parts: np.ndarray = field(default_factory=lambda: np.zeros((16, 2), np.int64))
    middle: np.ndarray = field(default_factory=lambda: np.zeros((16, STATES, STATES), np.int64))
    edits: np.ndarray = field(default_factory=lambda: np.full((16, STATES, STATES), "", object))

    def __post_init__(self) -> None:
        for code in range(16):
            found = _turn_edits(code)
            texts = sorted({edits for _, edits in found.values()})
            for at, (cost, edits) in found.items():
                self.cost[code][at], self.edits[code][at], self.rank[code][at] = cost, edits, texts.index(edits)

    def add_rules(self, pairs: np.ndarray) -> np.ndarray:
        """Multiply the matrices of each pair of symbols; the new symbols."""
        left, right = pairs.T
        cost = self.cost[left][:, :, :, None] + self.cost[right][:, None]
        order = self.rank[left][:, :, :, None] * 16 + self.rank[right][:, None]
        middle = (cost * 256 + order).argmin(2)
        at = middle[:, :, None]
        order = np.take_along_axis(order, at, 2).reshape(-1, 16)
        first = len(self.cost)
        self.cost = np.concatenate([self.cost, np.minimum(np.take_along_axis(cost, at, 2)[:, :, 0], NEVER)])
        self.rank = np.concatenate([self.rank, (order[:, :, None] > order[:, None]).sum(2).reshape(-1, STATES, STATES)])
        self.middle = np.concatenate([self.middle, middle])
        self.parts = np.concatenate([self.parts, pairs])
        return np.arange(first, len(self.cost))

    def text(self, symbols: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The edits of every turn that the symbols stand for, and which symbol each belongs to."""
        owner = np.arange(len(symbols))
        while (rule := symbols >= 16).any():
            middle = self.middle[symbols, before, after]
            copies = 1 + rule
            second = np.cumsum(copies)[rule] - 1
            rules = symbols[rule]
            symbols, before, after, owner = (np.repeat(x, copies) for x in (symbols, before, after, owner))
            symbols[second - 1], symbols[second] = self.parts[rules].T
            after[second - 1] = before[second] = middle[rule]
        return self.edits[symbols, before, after], owner


def _frequent_pairs(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which pairs to replace in one round: frequent ones first, none that can overlap another."""
    side: dict[int, int] = {}
    chosen = np.zeros(len(pairs), bool)
    for i in np.argsort(-counts, kind="stable").tolist():
        a, b = pairs[i].tolist()
        if a == b:
            chosen[i] = a not in side
            side.setdefault(a, 2)
        elif side.get(a, 0) == 0 and side.get(b, 1) == 1:
            side[a], side[b] = 0, 1
            chosen[i] = True
    return chosen


def cheapest_edits(sequences: list[np.ndarray]) -> tuple[list[int], list[str]]:
    """Cost and edits (K keep, R rerole, D delete, I insert) that make each sequence of turn codes sound."""
    grammar = Grammar()
    lengths = np.array([len(s) for s in sequences], np.int64)
    symbols = np.concatenate([np.empty(0, np.int64), *sequences]).astype(np.int64)
    owner = np.repeat(np.arange(len(sequences)), lengths)
    while len(inner := np.flatnonzero(owner[:-1] == owner[1:])):
        found, which, counts = np.unique(symbols[inner] << 32 | symbols[inner + 1], return_inverse=True, return_counts=True)
        pairs = np.stack([found >> 32, found & 0xFFFFFFFF], 1)
        chosen = _frequent_pairs(pairs, counts)
        made = np.zeros(len(pairs), np.int64)
        made[chosen] = grammar.add_rules(pairs[chosen])
        at = np.flatnonzero(chosen[which])
        # Of a run of one repeated symbol, every second pair is taken.
        starts = np.flatnonzero(np.diff(inner[at], prepend=-2) != 1)
        place = np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))
        at = at[place % 2 == 0]
        symbols[inner[at]] = made[which[at]]
        left = np.ones(len(symbols), bool)
        left[inner[at] + 1] = False
        symbols, owner = symbols[left], owner[left]
    start = np.zeros(len(symbols), np.int64)
    end = ((grammar.cost[symbols, 0] + INSERT_COST * TO_FINISH) * 16 + grammar.rank[symbols, 0]).argmin(1)
    costs = np.zeros(len(sequences), np.int64)
    costs[owner] = grammar.cost[symbols, 0, end] + INSERT_COST * TO_FINISH[end]
    edits, of = grammar.text(symbols, start, end)
    cuts = np.searchsorted(of, np.arange(len(symbols) + 1))
    audits = [""] * len(sequences)
    for i, conversation in enumerate(owner.tolist()):
        audits[conversation] = "".join(edits[cuts[i] : cuts[i + 1]]) + "I" * int(TO_FINISH[end[i]])
    return costs.tolist(), audits


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bool, pa.RecordBatch]]:
    """Rows of one conversation at a time, and whether they go on with the last one's; rows come sorted by conv_id."""
    last: object = object()
    for batch in batches:
        ids = batch.column("conv_id")
        values, missing = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((values[1:] != values[:-1]) | (missing[1:] != missing[:-1])) + 1
        for i, j in zip([0, *cuts.tolist()], [*cuts.tolist(), len(values)], strict=True):
            if i < j:
                own = None if missing[i] else int(values[i])
                yield own, own == last, batch.slice(i, j - i)
                last = own


PLAN = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string")


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, codes, gaps = [], [], []

    def solved() -> pa.RecordBatch:
        sequences = [np.concatenate(c) for c in codes]
        costs, audits = cheapest_edits(sequences)
        faults = [np.bincount(s % 4, minlength=4) for s in sequences]
        fits = np.zeros((4, 4), bool)
        fits[[0, 1, 2], [1, 2, 1]] = True
        illegal = [int((~fits[s[:-1] // 4, s[1:] // 4]).sum()) for s in sequences]
        columns = [ids, [g[1] - g[0] + 1 - g[2] if g[2] else 0 for g in gaps],
                   *([int(f[kind]) for f in faults] for kind in (BLANK, REPEATED, CUT_OFF)), illegal, costs]
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array(audits, pa.string())],
                                          [c.split()[0] for c in PLAN.split(", ")])

    waiting = 0
    for own, goes_on, rows in _runs(batches):
        if not goes_on:
            if waiting > BATCH_TURNS:
                yield solved()
                ids, codes, gaps, waiting = [], [], [], 0
            ids.append(own)
            codes.append([])
            gaps.append((0, 0, 0))
        code = rows.column("code").to_numpy()
        real = code != NO_TURN
        codes[-1].append(code[real])
        waiting += len(code)
        turns = rows.column("turn").filter(pa.array(real)).drop_null().to_numpy()
        if len(turns):
            low, high, distinct = gaps[-1] if gaps[-1][2] else (int(turns[0]), None, 0)
            distinct += int((np.diff(turns) != 0).sum()) + (high != turns[0])
            gaps[-1] = (low, int(turns[-1]), distinct)
    if ids:
        yield solved()


def _ordered(rows: DataFrame, *first: str) -> DataFrame:
    """All rows of a conversation in one partition, in order."""
    order = [F.col("conv_id"), *first, F.col("turn").asc_nulls_first(), F.col("role"), F.col("mark")]
    return rows.repartition("conv_id").sortWithinPartitions(*order)


def _marked(turns: DataFrame) -> DataFrame:
    """The turns with a digest of role and text, which also settles the order of turns of one number."""
    return turns.select("conv_id", "turn", "role", "text", F.unhex(F.md5(F.concat(
        F.length(F.coalesce("role", F.lit(" "))), F.lit(":"), F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(""))))).alias("mark"))


def repair_plans(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that repair it.

    `turns` has conv_id, turn, role and text. Returns a row per conv_id, null
    included: gaps (missing turn numbers), blank, duplicate and truncated
    (turns by their first fault), illegal (neighbouring roles that may not
    follow each other), cost and audit (an initial per edit: Keep, Rerole,
    Delete, Insert; of equally cheap ones the first in the alphabet).

    A null text is blank; a null role fits nowhere. A row with neither role
    nor text is no turn, it only names its conversation. Turns without a
    number come first; turns of one number are ordered by role, then by a
    digest of their content.
    """
    body = F.rtrim("text", F.lit(SPACES))
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    blank = F.coalesce(body, F.lit("")) == ""
    narrow = _marked(turns).select(
        "conv_id", "turn", "role", "mark", role.alias("initial"),
        (F.col("role").isNull() & F.col("text").isNull()).alias("no_turn"),
        F.when(blank, BLANK).when(~F.right(body, F.lit(1)).isin(".", "!", "?"), CUT_OFF).otherwise(SOUND).alias("fault"))
    seen = Window.partitionBy("conv_id", "mark").orderBy(F.col("turn").asc_nulls_first())
    fault = F.when((F.col("fault") != BLANK) & (F.row_number().over(seen) > 1), REPEATED).otherwise(F.col("fault"))
    code = F.when(F.col("no_turn"), NO_TURN).otherwise(4 * F.col("initial") + fault)
    coded = narrow.repartition("conv_id").select("conv_id", "turn", "role", "mark", code.cast("int").alias("code"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("mark")]
    return coded.sortWithinPartitions(*order).select("conv_id", "turn", "code").mapInArrow(_plans, PLAN)


TURNS = "conv_id long, position long, turn long, role string, text string, edit string"


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    audit, at, position, last = "", 0, 0, ""
    own_id: int | None = None

    def answer() -> str:
        return "assistant" if last == "u" else "user"

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        types = [pa.int64()] * 3 + [pa.string()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          [c.split()[0] for c in TURNS.split(", ")])

    rows: list[tuple] = []

    def put(turn: int | None, role: str, text: str, edit: str) -> None:
        nonlocal position, last
        rows.append((own_id, position, turn, role, text, edit))
        position, last = position + 1, role[:1]

    def insert() -> None:
        nonlocal at
        while audit[at : at + 1] == "I":
            put(None, answer(), "", "I")
            at += 1

    for own, goes_on, part in _runs(batches):
        if not goes_on:
            insert()
            own_id, audit, at, position, last = own, "", 0, 0, ""
            if len(rows) >= 1000:
                yield table(rows)
                rows.clear()
        for is_turn, turn, role, text in zip(*(part.column(c).to_pylist() for c in ("is_turn", "turn", "role", "text")), strict=True):
            if not is_turn:
                audit = text
                continue
            insert()
            edit = audit[at]
            at += 1
            if edit != "D":
                put(turn, role if edit == "K" else answer(), text, edit)
        if len(rows) >= 10_000:
            yield table(rows)
            rows.clear()
    insert()
    yield table(rows)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations after the edits of `plans`: a row per turn left or inserted, with its position and edit.

    A conversation's plan travels as a row of its own before its turns, so
    each is read as a stream, whatever its length. Rows of a conversation
    follow each other in order.
    """
    real = _marked(turns).where("role is not null or text is not null").withColumn("is_turn", F.lit(True))
    audits = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"),
                          F.col("audit").alias("text"), F.lit(None).cast("binary").alias("mark"), F.lit(False).alias("is_turn"))
    rows = _ordered(real.unionByName(audits), "is_turn")
    return rows.select("conv_id", "is_turn", "turn", "role", "text").mapInArrow(_repaired, TURNS)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest, started, own_id = hashlib.sha256(), False, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([own_id], pa.int64()), pa.array([digest.hexdigest()])],
                                          ["conv_id", "repaired_sha256"])

    for own, goes_on, part in _runs(batches):
        if not goes_on:
            if started:
                yield row()
            digest, started, own_id = hashlib.sha256(), False, own
        for role, text in zip(part.column("role").to_pylist(), part.column("text").to_pylist(), strict=True):
            digest.update(f"{chr(10) if started else ''}{role}:{text}".encode())
            started = True
    if started:
        yield row()


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """`repair_plans` with repaired_sha256, the digest of the repaired `role:text` lines joined by line breaks."""
    plans = stored(repair_plans(turns), "repair_plans")
    digests = repaired_turns(turns, plans).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    digests = digests.withColumnRenamed("conv_id", "repaired_id")
    nothing = hashlib.sha256().hexdigest()
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").drop("repaired_id").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.lit(nothing)))
