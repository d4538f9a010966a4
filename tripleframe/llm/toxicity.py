"""Toxicity scores from a small recurrent network over overlapping word windows.

Each word enters with two kinds of input: how much more often the word itself,
and its character trigrams, occur in toxic than in other training documents. A
gated recurrent network reads each window of words in both directions, attention
pools its states, and the worst window decides for the text. The network is
trained in numpy on a bounded sample of labelled documents; every text is then
scored whole, with all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframe.llm.arrays import LOWER, gather_ranges, span_hashes, text_slices, word_spans

WINDOW, STRIDE = 40, 20
UNITS = 8
BATCH = 1024
INPUTS = 3
TRIGRAMS = 1 << 14
# Bounds on the labelled rows used for training: per class, and bytes of one text.
TRAIN_ROWS = 1500
TRAIN_BYTES = 20_000
REJECT_AT = 0.7

# Words are runs of letters and digits; every byte of a non-ASCII character counts as a letter.
_BREAKS = np.ones(256, bool)
_BREAKS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


@dataclass
class Lexicon:
    """Class counts of words and character trigrams over the training documents."""

    words: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    word_counts: np.ndarray = field(default_factory=lambda: np.zeros((0, 2)))
    trigram_counts: np.ndarray = field(default_factory=lambda: np.zeros((TRIGRAMS, 2)))
    totals: np.ndarray = field(default_factory=lambda: np.ones(2))

    @staticmethod
    def gather(texts: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray) -> Lexicon:
        """Count in how many documents of each class a word or trigram occurs."""
        own = [np.unique(words) for words, _ in texts]
        words, which = np.unique(np.concatenate(own), return_inverse=True)
        label = np.repeat(toxic.astype(int), [len(w) for w in own])
        counts = np.zeros((len(words), 2))
        np.add.at(counts, (which, label), 1)
        trigrams = np.zeros((TRIGRAMS, 2))
        for (_, codes), y in zip(texts, toxic.astype(int)):
            trigrams[np.unique(codes), y] += 1
        often = counts.sum(1) >= 2
        return Lexicon(words[often], counts[often], trigrams, np.bincount(toxic.astype(int), minlength=2).astype(float))

    def odds(self, counts: np.ndarray, left_out: int | None = None) -> np.ndarray:
        """Log odds of toxic against other documents, shrunk where counts are few.

        ``left_out`` is the class of a training document whose own share is
        taken out of the counts, so that it is judged like an unseen one.
        """
        totals = self.totals.copy()
        if left_out is not None:
            counts, totals[left_out] = counts.copy(), totals[left_out] - 1
            counts[:, left_out] = np.maximum(counts[:, left_out] - 1, 0)
        rates = np.log((counts + 0.5) / (totals + 1))
        support = counts.sum(1)
        return ((rates[:, 1] - rates[:, 0]) * support / (support + 4) / 4).astype(np.float32)

    def inputs(self, data: np.ndarray, offsets: np.ndarray, left_out: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Network inputs of every word, and where each text's words begin."""
        starts, ends, first = word_spans(data, offsets, _BREAKS)
        if not len(starts):
            return np.zeros((0, INPUTS), np.float32), first
        hashes, sample, which = np.unique(span_hashes(data, starts, ends, LOWER), return_index=True, return_inverse=True)
        table = np.zeros((len(hashes), INPUTS), np.float32)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            known = self.words[at] == hashes
            table[known, 0] = self.odds(self.word_counts[at[known]], left_out)
        odds = self.odds(self.trigram_counts, left_out)
        codes = trigram_codes(data)
        # Trigrams that lie inside a word; a word of one or two characters has its first one.
        begin, length = starts[sample], np.maximum(ends[sample] - starts[sample] - 2, 1)
        bounds = np.stack([begin, np.minimum(begin + length, len(data))], 1).ravel()
        values = np.append(odds[codes], np.float32(0))
        order = np.argsort(begin, kind="stable")
        pairs = bounds.reshape(-1, 2)[order].ravel()
        table[order, 1] = np.add.reduceat(values, pairs)[::2] / length[order]
        table[order, 2] = np.maximum.reduceat(values, pairs)[::2]
        return table[which], first


def trigram_codes(data: np.ndarray) -> np.ndarray:
    """A bucket for the three bytes starting at each position, letters in lower case."""
    low = np.concatenate([LOWER[data], np.zeros(2, np.uint8)]).astype(np.uint32)
    code = (low[:-2] << 16) | (low[1:-1] << 8) | low[2:]
    return ((code * np.uint32(2654435761)) >> np.uint32(32 - 14)).astype(np.int64)


def window_index(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows of all texts: first word, word count and text of each.

    A text without words has one empty window.
    """
    sizes = np.diff(first)
    counts = 1 + np.maximum(-(-(sizes - WINDOW) // STRIDE), 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    rank = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return first[text] + rank * STRIDE, np.minimum(sizes[text] - rank * STRIDE, WINDOW), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Bidirectional gated recurrent network with attention pooling."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)

        def normal(*shape: int) -> np.ndarray:
            return (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

        self.p = {"out": normal(2 * UNITS), "bias": np.zeros(1, np.float32), "attend": normal(2 * UNITS)}
        for side in "fb":
            self.p |= {f"W{side}": normal(INPUTS, 3 * UNITS), f"U{side}": normal(UNITS, 3 * UNITS),
                       f"c{side}": np.zeros(3 * UNITS, np.float32)}
        self.shift, self.slope = 0.0, 1.0

    def _read(self, side: str, inputs: np.ndarray, keep: list | None) -> np.ndarray:
        """States (steps, units, windows) of one direction, in reading order of the text.

        ``inputs`` is (steps, inputs, windows): windows lie along the last axis,
        so every operation runs over contiguous memory.
        """
        w, u, c = self.p[f"W{side}"].T, self.p[f"U{side}"].T, self.p[f"c{side}"][:, None]
        h = np.zeros((UNITS, inputs.shape[2]), np.float32)
        states = np.empty((WINDOW, UNITS, inputs.shape[2]), np.float32)
        for t in range(WINDOW) if side == "f" else range(WINDOW - 1, -1, -1):
            x, rec = w @ inputs[t] + c, u @ h
            gates = 1 / (1 + np.exp(-(x[:2 * UNITS] + rec[:2 * UNITS])))
            z, r = gates[:UNITS], gates[UNITS:]
            new = np.tanh(x[2 * UNITS:] + r * rec[2 * UNITS:])
            if keep is not None:
                keep.append((t, h, z, r, new, rec[2 * UNITS:]))
            h = new + z * (h - new)
            states[t] = h
        return states

    def forward(self, inputs: np.ndarray, start: np.ndarray, size: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Toxicity logit of each window; words past a window's end are zero inputs."""
        steps = np.arange(WINDOW)[:, None]
        inside = steps < size
        padded = np.concatenate([inputs.T, np.zeros((INPUTS, 1), np.float32)], 1)
        read = padded[:, np.where(inside, start + steps, len(inputs))].transpose(1, 0, 2).copy()
        logs = {s: [] if keep is not None else None for s in "fb"}
        states = np.concatenate([self._read(s, read, logs[s]) for s in "fb"], 1)
        raw = np.where(inside, self.p["attend"] @ states, np.float32(-1e9))
        weights = np.exp(raw - raw.max(0)) * inside
        weights /= np.maximum(weights.sum(0), 1e-9)
        pooled = (weights[:, None] * states).sum(0)
        if keep is not None:
            keep.update(read=read, logs=logs, states=states, weights=weights, pooled=pooled)
        return self.p["out"] @ pooled + self.p["bias"][0]

    def gradients(self, keep: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """Back-propagate each window's logit error through time."""
        states, weights, pooled = keep["states"], keep["weights"], keep["pooled"]
        g = {"out": pooled @ error, "bias": error.sum(keepdims=True)}
        d_pooled = self.p["out"][:, None] * error
        d_raw = weights * ((d_pooled * states).sum(1) - (d_pooled * pooled).sum(0))
        g["attend"] = (d_raw[:, None] * states).sum((0, 2))
        d_states = weights[:, None] * d_pooled + d_raw[:, None] * self.p["attend"][:, None]
        for i, side in enumerate("fb"):
            u, d_h = self.p[f"U{side}"], np.zeros_like(pooled[:UNITS])
            g |= {f"{n}{side}": np.zeros_like(self.p[f"{n}{side}"]) for n in "WUc"}
            for t, h, z, r, new, rec in reversed(keep["logs"][side]):
                d_h = d_h + d_states[t, i * UNITS:(i + 1) * UNITS]
                d_new = d_h * (1 - z) * (1 - new * new)
                d_z, d_r = d_h * (h - new) * z * (1 - z), d_new * rec * r * (1 - r)
                d_x = np.concatenate([d_z, d_r, d_new])
                d_rec = np.concatenate([d_z, d_r, d_new * r])
                g[f"W{side}"] += keep["read"][t] @ d_x.T
                g[f"c{side}"] += d_x.sum(1)
                g[f"U{side}"] += h @ d_rec.T
                d_h = d_h * z + u @ d_rec
        return g

    def window_logits(self, inputs: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Logits of any number of windows, a cache-sized part at a time."""
        logits = np.empty(len(start), np.float32)
        for i in range(0, len(start), BATCH):
            low, high = int(start[i]), int((start[i:i + BATCH] + size[i:i + BATCH]).max())
            logits[i:i + BATCH] = self.forward(inputs[low:high], start[i:i + BATCH] - low, size[i:i + BATCH])
        return logits

    def text_logits(self, inputs: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The highest logit over all windows of each text."""
        start, size, text = window_index(first)
        logits = self.window_logits(inputs, start, size)
        return np.maximum.reduceat(logits, np.searchsorted(text, np.arange(len(first) - 1)))


def train(texts: list[bytes], toxic: np.ndarray, epochs: int = 14, seed: int = 5) -> tuple[Lexicon, Network] | None:
    """Fit lexicon and network; None unless both classes have a document.

    Only a document's label is known, not which window earned it, so each epoch
    learns from the window that the network itself finds worst in each document.
    """
    if not (toxic.any() and (~toxic).any()):
        return None
    raw = [(np.frombuffer(t, np.uint8), np.array([0, len(t)])) for t in texts]
    seen = []
    for data, offsets in raw:
        starts, ends, _ = word_spans(data, offsets, _BREAKS)
        seen.append((span_hashes(data, starts, ends, LOWER), trigram_codes(data)))
    lexicon, network = Lexicon.gather(seen, toxic), Network(seed)
    parts = [lexicon.inputs(*r, left_out=int(y))[0] for r, y in zip(raw, toxic)]
    first = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    inputs = np.concatenate(parts)
    start, size, text = window_index(first)
    share = np.where(toxic, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean())).astype(np.float32)
    rng, moments, step = np.random.default_rng(seed), {k: (0.0, 0.0) for k in network.p}, 0
    words = np.concatenate([[0], np.cumsum(np.maximum(inputs[:, 0], 0))])
    logits = words[np.minimum(start + size, len(inputs))] - words[np.minimum(start, len(inputs))]
    for epoch in range(epochs):
        if epoch % 4 == 3:
            logits = network.window_logits(inputs, start, size)
        worst = np.lexsort((logits, text))[np.searchsorted(text, np.arange(len(texts)), "right") - 1]
        order = rng.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // 64)):
            keep: dict = {}
            out = network.forward(*_cut(inputs, start[worst[batch]], size[worst[batch]]), keep)
            error = (_sigmoid(out) - toxic[batch]) * share[batch] / len(batch)
            step += 1
            for name, grad in network.gradients(keep, error.astype(np.float32)).items():
                m, v = moments[name]
                m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad * grad
                moments[name] = m, v
                network.p[name] -= (0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    _calibrate(network, network.text_logits(inputs, first), toxic)
    return lexicon, network


def _cut(inputs: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Only the inputs of some windows, one window after the other."""
    return inputs[gather_ranges(start, size)], np.cumsum(size) - size, size


def _calibrate(network: Network, logits: np.ndarray, toxic: np.ndarray) -> None:
    """Place the score ``REJECT_AT`` where the training documents are best told apart."""
    levels = np.unique(logits)
    levels = np.concatenate([levels[:1] - 1, (levels[1:] + levels[:-1]) / 2, levels[-1:] + 1])
    caught = 1 - np.searchsorted(np.sort(logits[toxic]), levels) / toxic.sum()
    alarms = 1 - np.searchsorted(np.sort(logits[~toxic]), levels) / (~toxic).sum()
    gain = caught - 3 * alarms
    best = np.flatnonzero(gain == gain.max())
    network.shift = float(levels[best[len(best) // 2]])


def training_texts(docs: DataFrame, labels: DataFrame, rows: int) -> tuple[list[bytes], np.ndarray]:
    """At most ``rows`` labelled texts of each class, none longer than ``TRAIN_BYTES``."""
    usable = docs.select("doc_id", "text").where(F.octet_length("text") <= TRAIN_BYTES)
    found = []
    for toxic in (0, 1):
        chosen = (labels.where((F.col("toxic") == toxic) & F.col("doc_id").isNotNull()).select("doc_id")
                  .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
        found.append(usable.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.lit(toxic).alias("toxic")))
    table = found[0].unionAll(found[1]).toPandas().sort_values(["doc_id", "toxic", "text"])
    return [t.encode() for t in table["text"]], table["toxic"].to_numpy() == 1


def score_texts(docs: DataFrame, labels: DataFrame, carry: list[str] | None = None,
                rows: int = TRAIN_ROWS) -> DataFrame:
    """``score`` in [0, 1] of every whole text, higher for toxic ones.

    Learns from ``labels`` (doc_id, toxic) and the texts they name; only the text
    enters a score. Each input row gives one row with the columns of ``carry``
    (``doc_id`` by default). A null text is scored as an empty one. Without
    labelled texts of both classes every score is 0.
    """
    carry = carry or ["doc_id"]
    model = train(*training_texts(docs, labels, rows))
    read = carry if "text" in carry else [*carry, "text"]
    body = read.index("text")
    base = np.log(REJECT_AT / (1 - REJECT_AT))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(body)):
                scores = np.zeros(len(offsets) - 1)
                if model:
                    lexicon, network = model
                    scores = _sigmoid(base + network.text_logits(*lexicon.inputs(data, offsets)) - network.shift)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(row, len(offsets) - 1) for c in batch.columns[:len(carry)]), pa.array(scores, pa.float64())],
                    [*carry, "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*carry).schema)
    return docs.select(*read).mapInArrow(score, f"{fields}, score double")


def held_out(doc_id: str | Column) -> Column:
    """A third of all ids, by checksum, never used for training."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 3 == 1


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, with a third of the labels held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out("doc_id"))
    return score_texts(docs, labels).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= REJECT_AT).cast("int").alias("predicted"))
