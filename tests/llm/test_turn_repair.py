"""Repair of made-up conversations against a search over all edits."""

import hashlib
import itertools
import random
import re

import numpy as np

from tripleframe.llm import turn_repair as repair

LEGAL = re.compile(r"(s?(ua)+)?")


def every_edit(turns, written="", cost=0, audit=""):
    """All edits with at most two turns inserted in a row, as (cost, audit, output)."""
    for added in ([], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]):
        lines, price, letters = [(r, "") for r in added], 3 * len(added), "I" * len(added)
        if not turns:
            yield price, letters, lines
            continue
        role, text, fault = turns[0]
        options = [(4, "D", [])]
        if fault not in ("blank", "duplicate"):
            late = 3 * (fault == "truncated")
            options += [(late, "K", [(role, text)]), (3 + late, "R", [("user", text)]), (3 + late, "R", [("assistant", text)])]
        for (c, a, out), (rest_c, rest_a, rest) in itertools.product(options, every_edit(turns[1:])):
            yield price + c + rest_c, letters + a + rest_a, lines + out + rest


def brute_repair(rows):
    """``rows``: (turn, role, text) in order."""
    turns, seen = [], set()
    for _, role, text in rows:
        seen_text = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        fault = "blank" if not seen_text else "duplicate" if (role, text) in seen else None if seen_text[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = [n for n, _, _ in rows if n is not None]
    faults = [sum(f == kind for _, _, f in turns) for kind in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, out = min((e for e in every_edit(turns) if LEGAL.fullmatch("".join(r[:1] or "?" for r, _ in e[2]))), key=lambda e: e[:2])
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return (gaps, *faults, illegal, cost, audit, digest)


def test_repairs_equal_a_search_over_all_edits(spark):
    rng = random.Random(3)
    rows = []
    for conv in range(70):
        for turn in sorted(rng.choices(range(9), k=rng.randint(1, 4))):
            rows.append((conv, turn or None, rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
                         rng.choice(["Yes.", "No!", "cut", "Yes. \n", " \t", None, "é?"]), 5))
    expected = {}
    for conv in range(70):
        own = [(t, r or "", x or "") for c, t, r, x, _ in rows if c == conv]
        expected[conv] = brute_repair(sorted(own, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])))
    expected[900] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", 5)], "conv_id long, turn long, role string, text string, cost int")
    ids = spark.createDataFrame([(900,), (3,), (None,)], "conv_id long")
    found = repair.repair_report(turns, ids)
    assert found.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    assert {r.conv_id: tuple(r)[1:] for r in found.collect()} == expected
    assert repair.repair_report(turns.limit(0)).count() == 0


def test_rules_give_back_the_strings():
    rng = np.random.default_rng(1)
    strings = [rng.integers(0, 3, rng.integers(0, 40)) for _ in range(60)] + [np.zeros(33, np.int64), np.zeros(0, np.int64)]
    packed, rules = repair.re_pair(strings)

    def expand(symbol):
        return [symbol] if symbol < repair.TERMINALS else [x for half in rules[symbol - repair.TERMINALS] for x in expand(half)]

    assert [[x for s in p.tolist() for x in expand(s)] for p in packed] == [s.tolist() for s in strings]
    assert sum(map(len, packed)) < sum(map(len, strings)) / 3


def test_long_conversations_share_their_passages():
    """Edits of a million turns; ropes are compared without being written out."""
    string = bytes([3, 5, 0, 5, 4] * 200_000)  # user, assistant, one to delete, assistant, cut-off user
    whole = repair.cheapest_edits([string, string[:15]])
    short = repair.cheapest_edits([string[:15]])
    assert whole[string[:15]] == short[string[:15]]
    cost, audit = whole[string]
    assert len(audit) - audit.count("I") == len(string)
    assert cost == 4 * audit.count("D") + 3 * audit.count("R") + 3 * audit.count("I") + 3 * sum(
        s == 4 and e != "D" for s, e in zip(string, audit.replace("I", "")))
