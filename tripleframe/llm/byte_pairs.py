"""Byte-level BPE encoding and decoding of whole texts.

A text is first cut into pieces: contractions, runs of letters, numbers or other
symbols with an optional space before them, and white space. The cuts come from
a finite automaton over codepoint classes. Each character acts on the states as a
function; functions compose associatively, so blocks of text are scanned side by
side and joined by a prefix composition. Every distinct piece is then merged once
and kept in a cache, and each token keeps its byte offset in the text.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframe.llm.arrays import gather_ranges, span_hashes, text_slices

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pieces whose tokens a task remembers before it starts over.
CACHED_PIECES = 200_000
BLOCK = 256

LETTER, NUMBER, OTHER, SPACE = range(4)
# Symbols of the automaton: classes, refined by what follows in the same text.
# A white-space character is "last" when a visible character follows; CONTRACT_n is
# an apostrophe followed by a contraction of n letters.
LAST_BLANK, LAST_SPACE, INNER_SPACE, CONTRACT_1, CONTRACT_2 = 3, 4, 5, 6, 7
TEXT_START = 8  # added to the first symbol of a text

FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHER, AFTER_BLANK, IN_SPACE, ONE_LEFT, TWO_LEFT = range(8)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state and "a piece starts here" for each symbol * 8 + state."""
    step, cut = np.zeros((16, 8), np.uint8), np.ones((16, 8), bool)
    for symbol, run in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHER)):
        step[symbol] = run
        cut[symbol, [run, AFTER_BLANK]] = False
    step[LETTER, ONE_LEFT], step[LETTER, TWO_LEFT] = FRESH, ONE_LEFT
    cut[LETTER, [ONE_LEFT, TWO_LEFT]] = False
    step[LAST_BLANK], step[LAST_SPACE], step[INNER_SPACE] = AFTER_BLANK, FRESH, IN_SPACE
    cut[INNER_SPACE, IN_SPACE] = False
    for symbol, state in ((CONTRACT_1, ONE_LEFT), (CONTRACT_2, TWO_LEFT)):
        step[symbol] = state
        step[symbol, [IN_OTHER, AFTER_BLANK]] = IN_OTHER
        cut[symbol, [IN_OTHER, AFTER_BLANK]] = False
    step[TEXT_START:] = step[:TEXT_START, FRESH:FRESH + 1]
    return step.ravel(), cut.ravel()


STEP, CUT = _automaton()
_CLASSES: list[np.ndarray] = []


def codepoint_classes() -> np.ndarray:
    """Class of every codepoint: letter, number, white space or other."""
    if not _CLASSES:
        kinds = {"L": LETTER, "N": NUMBER}
        table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)),
                            np.uint8, 0x110000)
        # Unicode White_Space.
        table[[*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
        _CLASSES.append(table)
    return _CLASSES[0]


def piece_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Indices of the codepoints that start a piece; texts are independent."""
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    classes = codepoint_classes()[points]
    first = np.zeros(n + 3, bool)
    first[text_starts[text_starts < n]] = True
    first[n:] = True
    after = np.zeros((3, n), np.uint32)  # the next two characters of the same text, else 0
    after[1, :-1] = points[1:]
    after[1][first[1:n + 1]] = 0
    after[2, :-2] = points[2:]
    after[2][first[1:n + 1] | first[2:n + 2]] = 0
    symbols = classes.copy()
    spaces = np.flatnonzero(classes == SPACE)
    ahead = np.append(classes, SPACE)[spaces + 1]
    last = (ahead != SPACE) & ~first[spaces + 1]
    symbols[spaces] = np.where(last, np.where(points[spaces] == 0x20, LAST_BLANK, LAST_SPACE), INNER_SPACE)
    quotes = np.flatnonzero(points == 0x27)
    one, two = after[1][quotes], after[2][quotes]
    symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = CONTRACT_1
    for pair in ("re", "ve", "ll"):
        symbols[quotes[(one == ord(pair[0])) & (two == ord(pair[1]))]] = CONTRACT_2
    symbols[first[:n]] += TEXT_START
    return np.flatnonzero(_scan(symbols))


def _scan(symbols: np.ndarray) -> np.ndarray:
    """Run the automaton over all symbols at once, block by block side by side."""
    n = len(symbols)
    blocks = -(-n // BLOCK)
    padded = np.full(blocks * BLOCK, INNER_SPACE, np.uint8)
    padded[:n] = symbols
    columns = np.ascontiguousarray(padded.reshape(blocks, BLOCK).T).astype(np.intp) * 8
    # What each block does to each state. Soon all states agree; then one row is enough.
    maps = np.repeat(np.arange(8, dtype=np.uint8)[:, None], blocks, 1)
    for column in columns:
        maps = STEP[column + maps]
        if len(maps) > 1 and (maps == maps[0]).all():
            maps = maps[:1]
    maps = np.repeat(maps, 8, 0) if len(maps) == 1 else maps
    reach = 1
    while reach < blocks:  # prefix composition: later block after earlier block
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach].astype(np.intp), 0)
        reach *= 2
    state = np.zeros(blocks, np.uint8)
    state[1:] = maps[FRESH, :-1]
    cuts = np.empty((BLOCK, blocks), bool)
    for i, column in enumerate(columns):
        at = column + state
        cuts[i], state = CUT[at], STEP[at]
    return cuts.T.ravel()[:n]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteCoder:
    """Encodes and decodes flat text arrays with one set of merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        # Its pattern takes a whole piece, so the library only merges pairs.
        self.merger = tiktoken.Encoding("ranks", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        spelled = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            spelled[rank] = token
        self.token_lengths = np.array([len(t) for t in spelled], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self.cache: dict[int, bytes] = {}

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and where each text's ids begin."""
        raw = data.tobytes()
        points = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
        leads = np.flatnonzero((data & 0xC0) != 0x80)
        starts = leads[piece_starts(points, np.searchsorted(leads, offsets[:-1]))]
        ends = np.append(starts[1:], len(data))[:len(starts)]
        hashes, sample, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.cache) > CACHED_PIECES:
            self.cache.clear()
        known, merge, pieces = self.cache, self.merger.encode_ordinary, []
        for key, a, b in zip(hashes.tolist(), starts[sample].tolist(), ends[sample].tolist()):
            ids = known.get(key)
            if ids is None:
                ids = known[key] = np.array(merge(raw[a:b].decode()), np.uint32).tobytes()
            pieces.append(ids)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        flat = np.frombuffer(b"".join(pieces), np.uint32)
        sizes = lengths[which]
        ids = flat[gather_ranges((np.cumsum(lengths) - lengths)[which], sizes)]
        bounds = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, offsets)]
        return ids, bounds

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all token lists in a row, and where each list's bytes begin."""
        lengths = self.token_lengths[ids]
        data = self.token_bytes[gather_ranges(self.token_starts[ids], lengths)]
        return data, np.concatenate([[0], np.cumsum(lengths)])[bounds]

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Byte offset of each token of one text."""
        lengths = self.token_lengths[ids]
        return np.cumsum(lengths) - lengths


def encode_texts(docs: DataFrame, ranks_path: str, carry: list[str] | None = None) -> DataFrame:
    """Token ids of every whole text.

    Returns the columns of ``carry`` (``doc_id`` by default) and ``ids``: the ids
    as little-endian unsigned 32-bit integers in one binary value, so
    ``numpy.frombuffer(ids, "<u4")`` reads them. A null text is encoded as an
    empty one. Each input row gives one row.
    """
    carry = carry or ["doc_id"]
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteCoder(ranks.value)  # one per task, so that its cache ends with the task
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(batch.num_columns - 1)):
                ids, bounds = coder.encode(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(row, len(offsets) - 1) for c in batch.columns[:-1]),
                     _packed(ids.astype("<u4").view(np.uint8), bounds * 4)], [*carry, "ids"])

    chosen = docs.select(*carry, F.col("text").alias("_encoded_text"))
    return chosen.mapInArrow(encode, f"{_fields(docs, carry)}, ids binary")


def decode_ids(encoded: DataFrame, ranks_path: str, carry: list[str] | None = None) -> DataFrame:
    """The bytes that each row's ``ids`` spell, as binary column ``decoded``.

    Null ids give empty bytes. ``carry`` names the columns passed through.
    """
    carry = carry or ["doc_id"]
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteCoder(ranks.value)  # one per task, so that its cache ends with the task
        for batch in batches:
            packed = batch.column(batch.num_columns - 1).cast(pa.large_binary())
            for row, data, offsets in text_slices(packed):
                text, bounds = coder.decode(np.frombuffer(data.tobytes(), "<u4"), offsets // 4)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(row, len(offsets) - 1) for c in batch.columns[:-1]), _packed(text, bounds)],
                    [*carry, "decoded"])

    chosen = encoded.select(*carry, F.col("ids").alias("_decoded_ids"))
    return chosen.mapInArrow(decode, f"{_fields(encoded, carry)}, decoded binary")


def _packed(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def _fields(df: DataFrame, carry: list[str]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*carry).schema)


def encoding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes for each document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    encoded = encode_texts(docs, path).select(
        "doc_id", "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"))
    return (decode_ids(encoded, path, ["doc_id", "n_tokens", "ids_sha256"])
            .withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded"))
