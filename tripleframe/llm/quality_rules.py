"""Document quality: fixed rules plus an isolation forest over rule statistics.

Fixed rules reject texts that are too short or mostly repeat themselves. For the
others an isolation forest looks at the same statistics as rates: random splits
isolate an unusual document after few steps, so a short mean path marks an
anomaly. The forest is grown on labelled documents of good quality, and the
threshold on its score is set on the labelled rows of both kinds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframe.llm.arrays import (SPACE, span_hashes, sums_between, text_slices, window_hashes,
                                    word_spans)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_letters", "n_upper", "n_lines"]
COUNTS_SCHEMA = ", ".join(f"{name} long" for name in COUNTS)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Bound on the labelled rows that the forest and its threshold are fitted on.
FIT_ROWS = 6000

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_UPPER = np.isin(np.arange(256), np.arange(0x41, 0x5B))
_LETTER = _UPPER | np.isin(np.arange(256), np.arange(0x61, 0x7B)) | (np.arange(256) >= 0xC3)
_CONTINUES = (np.arange(256) & 0xC0) == 0x80
_NEWLINE = np.arange(256) == 0x0A


def count_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text of an Arrow column (null: all 0)."""
    parts = [_slice_statistics(data, offsets) for _, data, offsets in text_slices(column)]
    return {name: np.concatenate([p[name] for p in parts]) if parts else np.zeros(0, np.int64)
            for name in COUNTS}


def _slice_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    lines, lines_end, first_line = word_spans(data, offsets, _NEWLINE)
    line_hashes = span_hashes(data, lines, lines_end)
    has_word = np.searchsorted(starts, lines) < np.searchsorted(starts, lines_end)

    def per_text(mask: np.ndarray) -> np.ndarray:
        return sums_between(mask[data], offsets)

    texts = len(offsets) - 1
    dup_lines, repeats = np.zeros(texts, np.int64), np.zeros(texts, np.int64)
    for i in range(texts):
        own = words[first[i]:first[i + 1]]
        if len(own) > 3:
            repeats[i] = _repeated_words(own)
        own_lines = line_hashes[first_line[i]:first_line[i + 1]][has_word[first_line[i]:first_line[i + 1]]]
        if len(own_lines) > 1:
            dup_lines[i] = len(own_lines) - _distinct(own_lines)
    return {"n_words": np.diff(first), "word_chars": per_text(~SPACE & ~_CONTINUES),
            "n_symbols": per_text(_SYMBOL), "n_dup_lines": dup_lines, "n_repeat_words": repeats,
            "n_letters": per_text(_LETTER), "n_upper": per_text(_UPPER),
            "n_lines": np.diff(first_line)}


def _distinct(hashes: np.ndarray) -> int:
    ordered = np.sort(hashes)
    return 1 + int(np.count_nonzero(ordered[1:] != ordered[:-1]))


def _repeated_words(words: np.ndarray) -> int:
    """Words covered by a window of three words that occurs at least twice."""
    windows = window_hashes(words, 3)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, windows), len(twice) - 1)] == windows)
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[at + k] = True
    return int(covered.sum())


def rates(counts: dict[str, np.ndarray]) -> np.ndarray:
    """What the forest splits on: length-free rates, one row per document.

    Rates are damped by a constant number of average words or characters, so
    that a few unusual words in a short text do not look like a habit.
    Repetition beyond a third of the text counts; a repeated heading does not.
    """
    words, chars = counts["n_words"], counts["word_chars"]
    return np.stack([
        (chars + 1000) / (words + 200), counts["n_symbols"] / (chars + 200),
        counts["n_upper"] / (counts["n_letters"] + 200),
        np.maximum(counts["n_repeat_words"] / np.maximum(words, 1), 1 / 3),
        np.maximum(counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1), 1 / 3),
    ], axis=1)


@dataclass
class IsolationForest:
    """Random split trees kept as flat arrays: one row per tree, heap order."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray  # path length at each node of the last level
    depth: int
    normal: float
    threshold: float = 1.0

    @staticmethod
    def grow(rows: np.ndarray, reach: np.ndarray, trees: int = 128, sample: int = 256, seed: int = 7) -> IsolationForest:
        """Grow trees on random samples of ``rows``.

        A cut falls up to ``reach`` (one value per feature) outside the values
        it splits, so that trees also set apart values that no row here has.
        """
        rng = np.random.default_rng(seed)
        depth = int(np.ceil(np.log2(max(2, min(sample, len(rows)))))) + 4
        features = np.zeros((trees, 2**depth - 1), np.int64)
        cuts = np.full((trees, 2**depth - 1), np.inf)
        leaves = np.zeros((trees, 2**depth))
        for t in range(trees):
            own = rows[rng.choice(len(rows), min(sample, len(rows)), replace=False)]
            stack = [(0, 0, own, None)]
            while stack:
                node, level, part, length = stack.pop()
                if level == depth:
                    leaves[t, node - (2**depth - 1)] = length if length is not None else level + _mean_path(len(part))
                    continue
                if length is None:
                    low, high = (part.min(0), part.max(0)) if len(part) else (np.zeros(1), np.zeros(1))
                    open_features = np.flatnonzero(high - low + reach > 0)
                    if len(part) <= 1 or not (high > low).any():
                        length = level + _mean_path(len(part))
                if length is None:
                    f = rng.choice(open_features)
                    cut = rng.uniform(low[f] - reach[f], high[f] + reach[f])
                    features[t, node], cuts[t, node] = f, cut
                    left = part[:, f] <= cut
                    stack += [(2 * node + 1, level + 1, part[left], None), (2 * node + 2, level + 1, part[~left], None)]
                else:  # a closed node: everything goes left, down to the last level
                    stack.append((2 * node + 1, level + 1, part[:0], length))
        return IsolationForest(features, cuts, leaves, depth, max(_mean_path(min(sample, len(rows))), 1.0))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score in (0, 1]: near 1 for documents isolated after few splits."""
        total = np.zeros(len(rows))
        index = np.arange(len(rows))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[index, features[node]] > cuts[node])
            total += leaves[node - (2**self.depth - 1)]
        return 2.0 ** (-total / len(self.leaves) / self.normal)


def _mean_path(n: int) -> float:
    """Mean path length of an unsuccessful search among n points of a random tree."""
    return 0.0 if n <= 1 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def fit_forest(counts: dict[str, np.ndarray], good: np.ndarray) -> IsolationForest | None:
    """Grow a forest on good documents and set its threshold on all labelled ones.

    The threshold keeps the balanced error smallest and, among equals, lies in
    the middle of the gap. Without good rows there is no forest and nothing is
    rejected; without bad rows the threshold lies above every good score.
    """
    usable = ~base_failures(counts)
    rows, good = rates(counts)[usable], good[usable]
    if not good.any():
        return None
    low, high = np.percentile(rows, [1, 99], axis=0)
    forest = IsolationForest.grow(rows[good], (high - low) / 10)
    scores = forest.scores(rows)
    kept, bad = np.sort(scores[good]), np.sort(scores[~good])
    if not len(bad):
        forest.threshold = float(kept[-1]) + 0.05
        return forest
    levels = np.unique(scores)
    levels = np.concatenate([levels[:1] - 0.01, (levels[1:] + levels[:-1]) / 2, levels[-1:] + 0.01])
    lost = 1 - np.searchsorted(kept, levels, "right") / len(kept)
    missed = np.searchsorted(bad, levels, "right") / len(bad)
    cost = 10 * lost + missed  # losing a good document weighs more than keeping a bad one
    best = np.flatnonzero(cost == cost.min())
    forest.threshold = float(levels[best[len(best) // 2]])
    return forest


def base_failures(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Too few words, or more than half of them inside repeated three-word windows."""
    return ((counts["n_words"] < MIN_WORDS)
            | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]))


def labelled_statistics(docs: DataFrame, labels: DataFrame, rows: int) -> tuple[dict, np.ndarray]:
    """Counts and quality labels of at most ``rows`` labelled documents, chosen by a hash of the id."""
    chosen = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "quality": batch.column("quality").cast(pa.int64()),
                 **count_statistics(batch.column("text"))})

    found = (texts.mapInArrow(measure, f"doc_id long, quality long, {COUNTS_SCHEMA}")
             .toPandas().sort_values(["doc_id", "quality", "n_words"]))
    return {name: found[name].to_numpy() for name in COUNTS}, found["quality"].to_numpy() == 1


def quality_verdicts(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS,
                     carry: list[str] | None = None) -> DataFrame:
    """Quality counts, ``base_failed``, ``anomaly`` and ``kept`` for every document.

    ``docs`` needs ``doc_id`` and ``text``; ``carry`` names the columns passed
    through (``doc_id`` by default), other columns are ignored. Every row of
    ``docs`` gives one row, repeated ids included. A null or empty text has no
    words and fails the base rules. With no usable labelled rows only the base
    rules decide.
    """
    carry = carry or ["doc_id"]
    forest = fit_forest(*labelled_statistics(docs, labels, fit_rows))
    read = carry if "text" in carry else [*carry, "text"]
    body = read.index("text")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count_statistics(batch.column(body))
            failed = base_failures(counts)
            scores = forest.scores(rates(counts)) if forest and len(failed) else np.zeros(len(failed))
            kept = ~failed & (scores <= (forest.threshold if forest else 1.0))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(carry)], *(pa.array(counts[c], pa.int64()) for c in COUNTS),
                 pa.array(failed), pa.array(scores), pa.array(kept)],
                [*carry, *COUNTS, "base_failed", "anomaly", "kept"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*carry).schema)
    return docs.select(*read).mapInArrow(judge, f"{fields}, {COUNTS_SCHEMA}, base_failed boolean, anomaly double, kept boolean")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return quality_verdicts(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "anomaly", "kept")
