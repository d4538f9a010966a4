"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Turns can be kept, given another role, deleted or
inserted; the cheapest edits are looked for.

1. Each conversation becomes a string of symbols, one per turn: its role and fault.
2. Re-Pair compresses the strings of many conversations together: the most frequent
   pair of neighbours becomes a rule, until no pair occurs twice.
3. Every rule gets one min-plus transfer matrix between the states of the role
   grammar, the product of the matrices of its two halves. An entry holds the least
   cost and the edits that reach it, as a rope that shares the ropes of the halves.
   So a passage that many conversations have is worked out once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleframe.llm.turns import ORDER, gather_turns, turn_rows
from tripleframe.session import job_dir, materialize

KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST = 0, 3, 4, 3
CUT_OFF_COST = 3  # added for a turn that was cut off, unless it is deleted

WHITE = " \t\n\x0b\f\r"
FINE, BLANK, CUT_OFF = range(3)

# Symbols: a turn that must go, then whole and cut-off turns of each role.
MUST_GO, ROLES = 0, "sua?"
TERMINALS = 1 + 2 * len(ROLES)

# States of the role grammar: nothing written, after the system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ACCEPTED = (START, ASSISTANT)
WRITE = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "?": {}}

LEAF = 64  # edits up to which a rope is a plain string


class Rope:
    """A long run of edits as its two halves."""

    __slots__ = ("left", "right", "size")

    def __init__(self, left: Rope | str, right: Rope | str):
        self.left, self.right, self.size = left, right, size_of(left) + size_of(right)


def size_of(rope: Rope | str) -> int:
    return rope.size if isinstance(rope, Rope) else len(rope)


def join(left: Rope | str, right: Rope | str) -> Rope | str:
    if not size_of(left) or not size_of(right):
        return left if size_of(left) else right
    if isinstance(left, str) and isinstance(right, str) and len(left) + len(right) <= LEAF:
        return left + right
    return Rope(left, right)


def spelled(rope: Rope | str) -> str:
    parts, stack = [], [rope]
    while stack:
        top = stack.pop()
        if isinstance(top, Rope):
            stack += (top.right, top.left)
        else:
            parts.append(top)
    return "".join(parts)


def comes_first(a: Rope | str, b: Rope | str) -> bool:
    """Whether ``a`` is the smaller string. Halves that both share are skipped unread."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, Rope) and (size_of(x) >= size_of(y) or isinstance(y, str)):
            left += (x.right, x.left)
            right.append(y)
        elif isinstance(y, Rope):
            right += (y.right, y.left)
            left.append(x)
        else:
            n = min(len(x), len(y))
            if x[:n] != y[:n]:
                return x[:n] < y[:n]
            left += [x[n:]] if len(x) > n else []
            right += [y[n:]] if len(y) > n else []
    return bool(right)


Matrix = list[list[tuple[int, Rope | str] | None]]


def _better(new: tuple[int, Rope | str], old: tuple[int, Rope | str] | None) -> bool:
    return old is None or new[0] < old[0] or (new[0] == old[0] and comes_first(new[1], old[1]))


def multiply(a: Matrix, b: Matrix) -> Matrix:
    """Min-plus product; of equally cheap edits the smallest string wins.

    No two equally cheap edits of the same turns are a prefix of each other, so the
    smallest halves give the smallest whole.
    """
    product: Matrix = [[None] * 4 for _ in range(len(a))]
    for i, row in enumerate(a):
        for via, first in enumerate(row):
            for j, second in enumerate(b[via]) if first else ():
                if second:
                    old, cost = product[i][j], first[0] + second[0]
                    if old is None or cost <= old[0]:
                        new = cost, join(first[1], second[1])
                        if _better(new, old):
                            product[i][j] = new
    return product


def _symbol_matrices() -> list[Matrix]:
    """Transfer matrix of each symbol, with turns inserted before and after it where needed."""
    insert: Matrix = [[(0, "") if i == j else None for j in range(4)] for i in range(4)]
    for start in range(4):
        state = start
        for n in (1, 2):
            state = ASSISTANT if state == USER else USER
            if insert[start][state] is None:
                insert[start][state] = (n * INSERT_COST, "I" * n)
    matrices = []
    for symbol in range(TERMINALS):
        own: Matrix = [[(DELETE_COST, "D") if i == j else None for j in range(4)] for i in range(4)]
        if symbol != MUST_GO:
            role, cut_off = ROLES[(symbol - 1) // 2], (symbol - 1) % 2 * CUT_OFF_COST
            for edit, cost, to in (("K", KEEP_COST, role), ("R", REROLE_COST, "u"), ("R", REROLE_COST, "a")):
                for i, j in WRITE[to].items():
                    if _better((cost + cut_off, edit), own[i][j]):
                        own[i][j] = (cost + cut_off, edit)
        matrices.append(multiply(multiply(insert, own), insert))
    return matrices


def re_pair(strings: list[np.ndarray]) -> tuple[list[np.ndarray], list[tuple[int, int]]]:
    """Compress strings of symbols together. Rule k stands for the pair ``rules[k]``, as symbol ``TERMINALS + k``."""
    rules: list[tuple[int, int]] = []
    gap = np.array([-1])
    flat = np.concatenate([part for s in strings for part in (s, gap)]) if strings else gap
    while True:
        at = np.flatnonzero((flat[:-1] >= 0) & (flat[1:] >= 0))
        pairs, counts = np.unique(flat[at] * (TERMINALS + len(rules)) + flat[at + 1], return_counts=True)
        if not len(pairs) or counts.max() < 2:
            break
        a, b = divmod(int(pairs[counts.argmax()]), TERMINALS + len(rules))
        spots = at[(flat[at] == a) & (flat[at + 1] == b)]
        if a == b:  # in a run of one symbol, every other pair
            runs = np.flatnonzero(np.append(True, np.diff(spots) > 1))
            within = np.arange(len(spots)) - np.repeat(runs, np.diff(np.append(runs, len(spots))))
            spots = spots[within % 2 == 0]
        flat[spots] = TERMINALS + len(rules)
        flat = np.delete(flat, spots + 1)
        rules.append((a, b))
    ends = np.flatnonzero(flat < 0)
    return [flat[a:b] for a, b in zip(np.append(0, ends[:-1] + 1), ends)], rules


def cheapest_edits(strings: list[bytes]) -> dict[bytes, tuple[int, str]]:
    """Cost and edits (K keep, R new role, D delete, I insert) for each distinct string of symbols."""
    distinct = sorted(set(strings))
    packed, rules = re_pair([np.frombuffer(s, np.uint8).astype(np.int64) for s in distinct])
    matrices = _symbol_matrices()
    for a, b in rules:
        matrices.append(multiply(matrices[a], matrices[b]))
    found = {}
    for string, symbols in zip(distinct, packed):
        row: Matrix = [[(0, ""), None, None, None]]
        for symbol in symbols.tolist():
            row = multiply(row, matrices[symbol])
        best = None
        for state in ACCEPTED:
            if row[0][state] and _better(row[0][state], best):
                best = row[0][state]
        found[string] = best[0], spelled(best[1])
    return found


PLAN = "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest edits of each conversation, one row per ``conv_id``.

    ``gaps``: numbers missing between the smallest and the largest ``turn``. A turn
    counts under its first fault: ``blank``, without a visible character;
    ``duplicate``, role and text seen before in the conversation; ``truncated``, not
    ending in ``.``, ``!`` or ``?``. ``illegal``: neighbours whose roles may not follow
    each other. ``audit`` has one letter per edit, and ``cost`` is their sum.

    Turns are ordered by ``turn``, null first, ties by role and text; a null role or
    text is an empty one. Rows without ``conv_id`` are left out. ``conversations``
    names further conversations, which have no turns and need no edits. A task
    holds about 60 bytes per turn of the conversations of one Arrow batch, texts not
    included.
    """
    visible = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE))
    state = F.when(visible == "", BLANK).when(F.substring(visible, -1, 1).isin(".", "!", "?"), FINE).otherwise(CUT_OFF)
    talks = gather_turns(turn_rows(turns, state=state.cast("int")), conversations)
    initials = F.transform("turns", lambda t: F.when(F.substring(t.role, 1, 1).isin(*ROLES[:3]), F.substring(t.role, 1, 1)).otherwise("?"))
    numbers = F.filter(F.col("turns.turn"), lambda n: n.isNotNull())
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings, faults = [], []
            for roles, states, digests in zip(*(batch.column(c).to_pylist() for c in ("roles", "states", "digests"))):
                symbols, counts, seen = bytearray(), [0, 0, 0], set()
                for role, fault, digest in zip(roles, states, digests):
                    repeated = fault != BLANK and digest in seen
                    seen.add(digest)
                    counts[0] += fault == BLANK
                    counts[1] += repeated
                    counts[2] += fault == CUT_OFF and not repeated
                    gone = fault == BLANK or repeated
                    symbols.append(MUST_GO if gone else 1 + 2 * ROLES.index(role) + (fault == CUT_OFF))
                strings.append(bytes(symbols))
                faults.append([*counts, sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))])
            edits = cheapest_edits(strings)
            costs, audits = zip(*(edits[s] for s in strings)) if strings else ((), ())
            columns = [batch.column("conv_id"), *(pa.array(c, pa.int64()) for c in zip(*faults)), pa.array(costs, pa.int64()),
                       pa.array(audits, pa.string()), batch.column("gaps")]
            if strings:
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in PLAN.split(", ")] + ["gaps"])

    return (talks.select("conv_id", gaps.alias("gaps"), F.array_join(initials, "").alias("roles"), F.col("turns.state").alias("states"),
                         F.col("turns.digest").alias("digests"))
            .mapInArrow(plan, f"{PLAN}, gaps long"))


REPAIRED = "conv_id long, place long, role string, text string"


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``place`` from 0, ``role`` and ``text``.

    ``plans`` comes from ``plan_repairs`` on the same turns. Inserted turns have an
    empty text. A conversation's rows come out together and in order. Texts stream
    by, so a conversation may be of any length.
    """
    rows = turn_rows(turns, text=F.coalesce("text", F.lit("")), audit=F.lit(None).cast("string"))
    marks = plans.select("conv_id", *(F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in [*ORDER, "text"]), "audit")
    both = (rows.unionByName(marks).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER).select("conv_id", "role", "text", "audit"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, state, place, done = None, "", 0, START, 0, []

        def write(role: str, text: str) -> None:
            nonlocal state, place
            state = SYSTEM if role[:1] == "s" else USER if role[:1] == "u" else ASSISTANT
            done.append((conv, place, role, text))
            place += 1

        def insert() -> None:
            nonlocal at
            while audit[at:at + 1] == "I":
                write("assistant" if state == USER else "user", "")
                at += 1

        for batch in batches:
            for row_conv, role, text, own in zip(*(c.to_pylist() for c in batch.columns)):
                if own is not None:  # a new conversation begins with its edits
                    insert()
                    conv, audit, at, state, place = row_conv, own, 0, START, 0
                    continue
                insert()
                if audit[at] != "D":
                    write(role if audit[at] == "K" else "assistant" if state == USER else "user", text)
                at += 1
            yield _repaired(done)
            done.clear()
        insert()
        yield _repaired(done)

    return both.mapInArrow(repair, REPAIRED)


def _repaired(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()))],
                                      ["conv_id", "place", "role", "text"])


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of the newline-joined ``role:text`` lines of each conversation, as ``apply_repairs`` returns them."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, done = None, None, []
        for batch in batches:
            for row_conv, _, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if row_conv != conv:
                    if state is not None:
                        done.append((conv, state.hexdigest()))
                    conv, state = row_conv, hashlib.sha256(f"{role}:{text}".encode())
                else:
                    state.update(f"\n{role}:{text}".encode())
            yield _digests(done)
            done.clear()
        yield _digests(done + ([(conv, state.hexdigest())] if state is not None else []))

    return repaired.mapInArrow(digest, "conv_id long, repaired_sha256 string")


def _digests(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    convs, digests = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(convs, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``plan_repairs`` with the digest of each repaired conversation."""
    plans = materialize(plan_repairs(turns, conversations), job_dir(turns.sparkSession, "repair-plans"))
    digests = transcript_digests(apply_repairs(turns, plans))
    nothing = hashlib.sha256().hexdigest()
    return (plans.join(digests, "conv_id", "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.lit(nothing)))
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"))
