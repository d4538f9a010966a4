"""Token counts of whole texts, however long.

A text longer than a chunk is encoded in overlapping chunks that keep the byte
offset of every token. Two neighbouring encodings are joined at a position that
is a token end in both and where white space follows: this vocabulary family
never joins characters across white space, so what comes after such a position
does not depend on what came before. If an overlap holds no such position, for
instance inside a long unbroken string, the overlap is widened.

For the same reason a word between white space always gives the same tokens.
The tokenizer library therefore encodes each distinct word once per task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframe.llm.arrays import gather_ranges, span_hashes, sums_between, text_slices, word_spans

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
CHUNK_BYTES = 1 << 16
OVERLAP_BYTES = 1 << 10
# Distinct words whose counts a task remembers before it starts over.
CACHED_WORDS = 1_000_000


class TokenCounter:
    """Counts tokens with a tokenizer whose tokens never span white space."""

    def __init__(self, definition: str, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        self.counts: dict[int, int] = {}
        self.ends: dict[int, np.ndarray] = {}
        self.widened = 0

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each text ``data[offsets[i]:offsets[i + 1]]``."""
        sizes = np.diff(offsets)
        long_texts = np.flatnonzero(sizes > self.chunk)
        if len(long_texts) == len(sizes):
            totals = np.zeros(len(sizes), np.int64)
        else:
            starts, ends, first = word_spans(data, offsets)
            short = np.repeat(sizes <= self.chunk, np.diff(first))
            per_word = np.zeros(len(starts), np.int64)
            per_word[short] = self._word_counts(data, starts[short], ends[short])
            totals = sums_between(per_word, first)
        for i in long_texts:
            totals[i] = self.count_long(data[offsets[i]:offsets[i + 1]])
        return totals

    def _word_counts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes, sample, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.counts) > CACHED_WORDS:
            self.counts.clear()
        found = list(map(self.counts.get, hashes.tolist()))
        new = [i for i, count in enumerate(found) if count is None]
        if new:
            raw = data.tobytes()
            words = [raw[a:b].decode() for a, b in zip(starts[sample[new]].tolist(), ends[sample[new]].tolist())]
            for i, encoding in zip(new, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
                found[i] = self.counts[int(hashes[i])] = len(encoding)
        return np.array(found, np.int64)[which]

    def count_long(self, text: np.ndarray) -> int:
        """Tokens of one text, from overlapping chunks joined at common boundaries."""
        begin, end = 0, _character_start(text, self.chunk)
        tokens = self.token_ends(text[begin:end])
        total, overlap = 0, self.overlap
        while end < len(text):
            start = max(begin, _character_start(text, end - overlap))
            stop = _character_start(text, start + self.chunk + overlap)
            following = start + self.token_ends(text[start:stop])
            common = np.intersect1d(tokens, following)
            # The last token before a cut may be part of a longer word: white space must follow.
            common = common[common < end]
            common = common[_is_space(text[common])]
            if len(common):
                joint = common[-1]
                total += int(np.searchsorted(tokens, joint, "right"))
                tokens, begin, end, overlap = following[following > joint], joint, stop, self.overlap
            else:  # nothing in common: take in more text on both sides of the cut
                self.widened += 1
                overlap *= 2
                end = _character_start(text, end + overlap)
                tokens = begin + self.token_ends(text[begin:end])
        return total + len(tokens)

    def token_ends(self, text: np.ndarray) -> np.ndarray:
        """Byte offset at which each token of a chunk ends, in order.

        A character may give several tokens, which then end at the same place.
        """
        starts, ends, _ = word_spans(text, np.array([0, len(text)]))
        hashes, sample, which = np.unique(span_hashes(text, starts, ends), return_index=True, return_inverse=True)
        if len(self.ends) > CACHED_WORDS // 10:
            self.ends.clear()
        pieces = []
        for key, a, b in zip(hashes.tolist(), starts[sample].tolist(), ends[sample].tolist()):
            known = self.ends.get(key)
            if known is None:
                word = text[a:b].tobytes().decode()
                spans = self.tokenizer.encode(word, add_special_tokens=False).offsets
                widths = np.cumsum([0, *(len(c.encode()) for c in word)])
                known = self.ends[key] = widths[[end for _, end in spans]] if spans else np.zeros(0, np.int64)
            pieces.append(known)
        lengths = np.array([len(p) for p in pieces], np.int64)
        flat = np.concatenate(pieces) if pieces else np.zeros(0, np.int64)
        sizes = lengths[which]
        at = gather_ranges((np.cumsum(lengths) - lengths)[which], sizes)
        return np.repeat(starts, sizes) + flat[at]


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def _character_start(text: np.ndarray, at: int) -> int:
    """The first character boundary at or after ``at``, at most the text's end."""
    at = min(max(at, 0), len(text))
    while at < len(text) and text[at] & 0xC0 == 0x80:
        at += 1
    return at


_COUNTERS: dict[int, TokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_path: str, carry: list[str] | None = None) -> DataFrame:
    """``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    No begin, end or padding tokens are added; special strings inside a text
    count as the tokenizer counts them by default. A null text counts as an
    empty one: 0 bytes and 0 tokens. Each input row gives one row with the
    columns of ``carry`` (``doc_id`` by default).
    """
    carry = carry or ["doc_id"]
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    shared, key = docs.sparkSession.sparkContext.broadcast(definition), hash(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _COUNTERS:
            _COUNTERS.clear()
            _COUNTERS[key] = TokenCounter(shared.value)
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(batch.num_columns - 1)):
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(row, len(offsets) - 1) for c in batch.columns[:-1]),
                     pa.array(np.diff(offsets), pa.int64()), pa.array(_COUNTERS[key].count(data, offsets), pa.int64())],
                    [*carry, "n_bytes", "n_tokens"])

    chosen = docs.select(*carry, F.col("text").alias("_counted_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*carry).schema)
    return chosen.mapInArrow(count, f"{fields}, n_bytes long, n_tokens long")


def token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return count_tokens(docs, path).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
