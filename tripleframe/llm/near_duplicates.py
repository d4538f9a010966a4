"""Near-duplicate documents: groups linked by the overlap of their word shingles.

1. One pass over the texts gives each document the size of its shingle set, keys
   of MinHash bands, and an odd sketch: the smallest hash of each of 2,048 bins,
   folded into a bitmap of parities. The population count of two sketches' XOR
   tells how many samples differ, hence the similarity, within about one percent.
2. Documents with equal sets form a class; only classes are compared. Those that
   share a band key meet in a bucket.
3. Sketches propose a few pairs per bucket, fewer than twice its classes: a tree of
   each cluster of clearly similar classes, and for each cluster the best pair with
   another one. The full sets confirm or refute each pair.
4. Groups that still lie apart in a bucket are settled by the full sets of all their
   classes that the sketches cannot rule out, most similar ones first. So no link
   depends on a pair that was refuted.

Large buckets are dealt to blocks. When pairs are proposed, a few classes stand in all
blocks of their bucket and so link the blocks. In the last step, members of the largest group of a
bucket are not compared with each other, so a hot bucket costs in proportion to its
size times the number of classes outside that group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripleframe.llm.arrays import LOWER, mix, span_hashes, text_slices, window_hashes, word_spans
from tripleframe.session import job_dir, materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 85  # intersection of the sets in percent of their union
BAND_ROWS = 5
MISS = 3e-5  # greatest chance that a pair at the limit shares no band
BINS = SKETCH_BITS = 2048
BUCKET_ROWS = 2048
PIVOTS = 32  # classes, on average, that stand in all blocks of a bucket
BLOCK_SHINGLES = 1 << 22  # shingles of a bucket's block, whose full sets one task may hold


def band_count(percent: int) -> int:
    """Number of bands with which a pair at ``percent`` is missed with a chance of ``MISS`` at most."""
    apart = 1 - (percent / 100) ** BAND_ROWS
    return math.ceil(math.log(MISS) / math.log(apart)) if apart > 0 else 1


@cache
def _band_codes(bands: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors and summands of the MinHash functions, and factors that join a band's values."""
    rng = np.random.default_rng(97)
    times = rng.integers(1, 2**32, (bands * BAND_ROWS, 1), dtype=np.uint32) | np.uint32(1)
    plus = rng.integers(0, 2**32, (bands * BAND_ROWS, 1), dtype=np.uint32)
    return times, plus, rng.integers(1, 2**63, (bands, BAND_ROWS), dtype=np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text of fewer than ``width`` words has its whole sequence as one shingle; one
    without words has none.
    """
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends, LOWER)
    shingles = window_hashes(words, width)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            own = np.sort(shingles[a:b - width + 1])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])]
        else:
            yield window_hashes(words[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def band_keys(shingles: np.ndarray, bands: int) -> np.ndarray:
    """One key per band: equal if all MinHash values of the band are equal."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    times, plus, codes = _band_codes(bands)
    least = np.full(bands * BAND_ROWS, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, (times * short[at:at + 2048] + plus).min(1), out=least)
    return mix((least.reshape(bands, BAND_ROWS).astype(np.uint64) * codes).sum(1, dtype=np.uint64))


def odd_sketch(shingles: np.ndarray) -> tuple[int, np.ndarray]:
    """Number of samples and parity bitmap: one sample, the smallest hash, per occupied bin."""
    bins = shingles >> np.uint64(64 - 11)
    samples = shingles[np.concatenate([[True], bins[1:] != bins[:-1]])]
    spots = (mix(samples) >> np.uint64(64 - 11)).astype(np.int64)
    return len(samples), np.packbits((np.bincount(spots, minlength=SKETCH_BITS) & 1).astype(np.uint8))


def similarity(sketch_a: np.ndarray, count_a: np.ndarray, sketch_b: np.ndarray, count_b: np.ndarray) -> np.ndarray:
    """Estimated similarity of sets from their sketches (rows of 64-bit words) and sample counts."""
    odd = np.bitwise_count(sketch_a ^ sketch_b).sum(-1, dtype=np.int64)
    differ = -SKETCH_BITS / 2 * np.log(np.maximum(1 - 2 * odd / SKETCH_BITS, 1e-3))
    both = np.maximum((count_a + count_b - differ) / 2, 0)
    only_a, only_b = np.maximum(count_a - both, 0), np.maximum(count_b - both, 0)
    # Bins where both sets have a sample, but not the same one.
    clash = (only_a * count_b + only_b * count_a) / (2 * BINS)
    return both / np.maximum(both + only_a + only_b - clash, 1)


def shortfall(counts: np.ndarray) -> np.ndarray:
    """How far below the true similarity an estimate may lie.

    In small sets a single sample weighs much: one that displaces a shared sample
    of its bin lowers the estimate by up to three samples' worth.
    """
    return 0.02 + 0.02 * np.minimum(counts / BINS, 1) + 3 / np.maximum(counts, 1)


def propose_pairs(ids: np.ndarray, counts: np.ndarray, sketches: np.ndarray, percent: int) -> np.ndarray:
    """Fewer pairs than twice the classes of a bucket, as rows (smaller id, larger id).

    Classes clearly above the limit form clusters, and each is spanned by a tree. Every
    cluster also proposes its most similar pair with another one, if the full sets could
    lie above the limit.
    """
    n, limit = len(ids), percent / 100
    margin, below = 0.02 + 0.02 * np.minimum(counts / BINS, 1), shortfall(counts)
    found = np.empty((n, n), np.float32)
    step = max(1, (1 << 18) // n)
    for at in range(0, n, step):
        part = slice(at, at + step)
        found[part] = similarity(sketches[part, None], counts[part, None], sketches[None], counts[None])
    cluster, edges = np.full(n, -1), []
    for root in range(n):
        if cluster[root] >= 0:
            continue
        cluster[root], frontier = root, [root]
        while frontier:
            at = frontier.pop()
            new = np.flatnonzero((cluster < 0) & (found[at] >= limit + np.maximum(margin[at], margin)))
            cluster[new] = root
            edges += [(at, x) for x in new.tolist()]
            frontier += new.tolist()
    for at in range(n):
        found[at, (cluster == cluster[at]) | (found[at] < limit - np.maximum(below[at], below))] = 0
    best = found.argmax(1)
    rank = np.lexsort((-found[np.arange(n), best], cluster))
    tops = rank[np.append(True, cluster[rank][1:] != cluster[rank][:-1])]
    edges += [(i, int(best[i])) for i in tops.tolist() if found[i, best[i]] > 0]
    return np.sort(ids[np.array(edges, np.int64).reshape(-1, 2)], 1)


def open_pairs(table: pa.Table, percent: int) -> np.ndarray:
    """Pairs of one bucket, as row numbers, that lie in different groups but may be linked; the most similar first.

    Of a bucket's blocks (``side``) two meet here, and only pairs across them count. A
    pair that shares several band keys counts in the bucket of the first.
    """
    groups, sides, band = (table.column(c).to_numpy() for c in ("group", "side", "band"))
    counts, sketches = table.column("samples").to_numpy().astype(np.int64), _sketches(table)
    keys = table.column("bands").combine_chunks().flatten().to_numpy().reshape(len(groups), -1)
    below, pairs, scores = shortfall(counts), [], []
    across = sides.min() != sides.max()
    step = max(1, (1 << 18) // len(groups))
    for at in range(0, len(groups), step):
        part = slice(at, at + step)
        found = similarity(sketches[part, None], counts[part, None], sketches[None], counts[None])
        near = (found >= percent / 100 - np.maximum(below[part, None], below[None])) & (groups[part, None] != groups[None])
        if across:
            near &= sides[part, None] != sides[None]
        a, b = np.nonzero(near)
        score, a = found[a, b], a + at
        once = np.flatnonzero(a < b)
        once = once[(keys[a[once]] == keys[b[once]]).argmax(1) == band[0]]
        pairs.append(np.stack([a[once], b[once]], 1))
        scores.append(score[once])
    return np.concatenate(pairs)[np.argsort(-np.concatenate(scores), kind="stable")]


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    if len(a) > len(b):
        a, b = b, a
    if 100 * len(a) < percent * len(b):
        return False
    common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def settle_pairs(table: pa.Table, percent: int) -> np.ndarray:
    """Linked groups of one bucket, found on full sets; no pair that others already imply."""
    groups = table.column("group").to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
    above: dict[int, int] = {}

    def top(group: int) -> int:
        while group in above:
            group = above[group]
        return group

    links = []
    for a, b in open_pairs(table, percent).tolist():
        one, other = top(int(groups[a])), top(int(groups[b]))
        if one != other and linked(sets[a], sets[b], percent):
            above[max(one, other)] = min(one, other)
            links.append((a, b))
    return groups[np.array(links, np.int64).reshape(-1, 2)]


def _sketches(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(table), SKETCH_BITS // 64)


def _signatures(texts: DataFrame, width: int, bands: int) -> DataFrame:
    """Per document: set size, two hashes that identify the set, band keys and sketch."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                sizes, sums, folds, keys, counts, sketches = [], [], [], [], [], []
                for shingles in shingle_sets(data, offsets, width):
                    sizes.append(len(shingles))
                    sums.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)))
                    folds.append(int(np.bitwise_xor.reduce(shingles).view(np.int64)) if len(shingles) else 0)
                    count, sketch = odd_sketch(shingles) if len(shingles) else (0, np.zeros(0, np.uint8))
                    keys.append(band_keys(shingles, bands).view(np.int64) if len(shingles) else None)
                    counts.append(count)
                    sketches.append(sketch.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(sizes)), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()),
                     pa.array(folds, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(counts, pa.int32()),
                     pa.array(sketches, pa.binary())], ["doc_id", "n_shingles", "sum", "fold", "bands", "samples", "sketch"])

    return texts.mapInArrow(sign, "doc_id long, n_shingles long, sum long, fold long, bands array<long>, samples int, sketch binary")


def _full_sets(texts: DataFrame, width: int) -> DataFrame:
    """The shingle set of each text, packed, with the two hashes that identify it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                for at, shingles in enumerate(shingle_sets(data, offsets, width), row):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(at, 1), pa.array([int(mix(shingles).sum(dtype=np.uint64).view(np.int64))]),
                         pa.array([int(np.bitwise_xor.reduce(shingles).view(np.int64))]), pa.array([shingles.tobytes()], pa.binary())],
                        ["doc_id", "sum", "fold", "shingles"])

    return texts.mapInArrow(read, "doc_id long, sum long, fold long, shingles binary")


def _per_bucket(rows: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``work`` to runs of complete buckets, each run sorted by ``bucket`` and ``id``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            buckets = held.column("bucket").to_numpy()
            whole = int(np.searchsorted(buckets, buckets[-1])) if len(buckets) else 0
            if whole:  # the last bucket may go on in the next batch
                yield from work(held.slice(0, whole)).to_batches()
                held = held.slice(whole)
        if held is not None and len(held):
            yield from work(held).to_batches()

    return rows.repartition("bucket").sortWithinPartitions("bucket", "id").mapInArrow(run, schema)


def _buckets(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """First row and size of each bucket in a table sorted by bucket."""
    keys = table.column("bucket").to_numpy()
    starts = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
    return starts, np.diff(np.append(starts, len(keys)))


def _pair_table(pairs: np.ndarray) -> pa.Table:
    return pa.table([pa.array(pairs[:, 0], pa.int64()), pa.array(pairs[:, 1], pa.int64())], ["a", "b"])


def _proposals(table: pa.Table, percent: int) -> pa.Table:
    ids, counts, sketches = table.column("id").to_numpy(), table.column("samples").to_numpy().astype(np.int64), _sketches(table)
    starts, sizes = _buckets(table)
    two = starts[sizes == 2]  # most buckets hold two classes: compare those all at once
    found = similarity(sketches[two], counts[two], sketches[two + 1], counts[two + 1])
    two = two[found >= percent / 100 - np.maximum(shortfall(counts[two]), shortfall(counts[two + 1]))]
    pairs = [np.sort(np.stack([ids[two], ids[two + 1]], 1), 1)]
    for a, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        pairs.append(propose_pairs(ids[a:a + n], counts[a:a + n], sketches[a:a + n], percent))
    return _pair_table(np.unique(np.concatenate(pairs), axis=0))


def _propose(banded: DataFrame, classes: DataFrame, percent: int, bucket_rows: int) -> DataFrame:
    """Proposed pairs (a, b) of classes that share a bucket."""
    sizes = banded.groupBy("bucket").agg(F.count("*").alias("n")).withColumn("blocks", F.ceil(F.col("n") / bucket_rows))
    in_all = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("id", F.lit("pivot")), F.col("n")) < PIVOTS)
    blocks = F.when(in_all, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(F.pmod(F.xxhash64("id"), F.col("blocks"))))
    rows = (banded.join(sizes, "bucket").select("id", "bucket", F.explode(blocks).alias("block"))
            .select("id", F.xxhash64("bucket", "block").alias("bucket")).join(classes.select("id", "samples", "sketch"), "id"))
    return _per_bucket(rows, lambda table: _proposals(table, percent), "a long, b long").distinct()


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are linked."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(*(map(partial(np.frombuffer, dtype=np.uint64), batch.column(c).to_pylist()) for c in ("left", "right")))
            yield batch.select(["a", "b"]).filter(pa.array([linked(a, b, percent) for a, b in both], pa.bool_()))

    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b").mapInArrow(check, "a long, b long"))


def _settle(banded: DataFrame, classes: DataFrame, sets: DataFrame, percent: int, bucket_rows: int) -> DataFrame:
    """Links (a, b) between ``group`` numbers that lie apart in a bucket of three classes or more.

    A bucket of two has had its only pair compared before.
    """
    weight = F.lit(1 / bucket_rows) + F.col("n_shingles") / BLOCK_SHINGLES
    sized = banded.join(classes.select("id", weight.alias("weight")), "id")
    groups = sized.groupBy("bucket", "group").agg(F.count("*").alias("n"), F.sum("weight").alias("weight"))
    apart = (groups.groupBy("bucket").agg(F.max(F.struct("n", "group", "weight")).alias("top"), F.sum("n").alias("n"),
                                          F.sum("weight").alias("weight")).where("n > 2 and n > top.n")
             .select("bucket", F.col("top.group").alias("largest"), F.ceil("top.weight").alias("inside"),
                     F.greatest(F.ceil(F.col("weight") - F.col("top.weight")), F.lit(1)).alias("outside")))
    # Blocks outside the largest group come first; they meet all blocks, those inside only meet them.
    side = F.when(F.col("group") == F.col("largest"), F.col("outside") + F.pmod(F.xxhash64("id"), F.col("inside"))).otherwise(
        F.pmod(F.xxhash64("id"), F.col("outside")))
    meets = F.when(F.col("side") < F.col("outside"), F.col("outside") + F.col("inside")).otherwise(F.col("outside"))
    rows = (banded.join(apart, "bucket").withColumn("side", side).withColumn("other", F.explode(F.sequence(F.lit(0), meets - 1)))
            .select("id", "group", "band", "side", F.xxhash64("bucket", F.least("side", "other"), F.greatest("side", "other")).alias("bucket"))
            .join(classes.select("id", "samples", "sketch", "bands"), "id"))
    columns = ["id", "group", "band", "side", "bucket", "samples", "sketch", "bands"]

    def find_open(table: pa.Table) -> pa.Table:
        kept = [a + np.unique(open_pairs(table.slice(a, n), percent)) for a, n in zip(*(x.tolist() for x in _buckets(table)))]
        return table.take(pa.array(np.concatenate(kept).astype(np.int64)))

    def settle(table: pa.Table) -> pa.Table:
        return _pair_table(np.concatenate([settle_pairs(table.slice(a, n), percent) for a, n in zip(*(x.tolist() for x in _buckets(table)))]))

    open_rows = _per_bucket(rows.select(*columns), find_open, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*columns).schema))
    return _per_bucket(open_rows.join(sets, "id"), settle, "a long, b long").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable id, ``root``, for every ``id`` that has an edge (a, b).

    Each round hangs a node's larger neighbours, then its smaller ones, below the
    smallest of them, until every node hangs directly below its root. A round is
    stored in the shared folder; edges never leave the executors.
    """
    spark = edges.sparkSession
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(),
                        job_dir(spark, "components"))

    def state_of(edges: DataFrame) -> Row:
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()

    state = state_of(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.union(edges.join(least, "a").where("root = b").select("a", "b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct(F.col("a"), F.col("root").alias("b")),
                                                                F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("e"))
        edges = materialize(small.select("e.*").where("a > b").distinct(), job_dir(spark, "components"))
        before, state = state, state_of(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))


def group_duplicates(docs: DataFrame, percent: int = MIN_PERCENT, width: int = SHINGLE_WORDS,
                     bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two documents are linked if the intersection of their sets of ``width``-word
    shingles is at least ``percent`` of the union. ``component_id`` is the smallest
    doc_id that can be reached over links; that document is ``kept``. A null, empty
    or blank text is linked with nothing. Rows that repeat a doc_id are judged by their
    own texts; a row without doc_id is kept and has no component.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialize(_signatures(texts, width, band_count(percent)), job_dir(spark, "signatures"))
    whole = signed.where("n_shingles > 0 and doc_id is not null")
    first = whole.groupBy("sum", "fold").agg(F.min("doc_id").alias("doc_id"))
    # The numbers of classes hold because they are stored at once.
    classes = materialize(whole.join(first, ["sum", "fold", "doc_id"], "left_semi").dropDuplicates(["sum", "fold"])
                          .withColumn("id", F.monotonically_increasing_id()), job_dir(spark, "classes"))
    banded = classes.select("id", F.posexplode("bands").alias("band", "key")).select("id", "band", F.xxhash64("band", "key").alias("bucket"))
    met = banded.join(banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket", "left_semi")
    met = materialize(met, job_dir(spark, "buckets"))
    asked = classes.join(met, "id", "left_semi").select("id", "doc_id", "sum", "fold")
    sets = (_full_sets(texts.join(asked, "doc_id", "left_semi"), width).join(asked, ["doc_id", "sum", "fold"])
            .dropDuplicates(["id"]).select("id", "shingles"))
    sets = materialize(sets, job_dir(spark, "sets"))
    links = materialize(_confirm(_propose(met, classes, percent, bucket_rows), sets, percent), job_dir(spark, "links"))
    groups = materialize(classes.select("id").join(connected_components(links), "id", "left")
                         .select("id", F.coalesce("root", "id").alias("group")), job_dir(spark, "groups"))
    settled = connected_components(_settle(met.join(groups, "id"), classes, sets, percent, bucket_rows))
    roots = groups.join(settled.withColumnRenamed("id", "group"), "group", "left").select("id", F.coalesce("root", "group").alias("root"))
    named = classes.join(roots, "id").select("sum", "fold", "doc_id", "root")
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component"))
    named = named.join(smallest, "root").select("sum", "fold", "component")
    return (signed.select("doc_id", "n_shingles", "sum", "fold").join(named, ["sum", "fold"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document, and whether it is the one to keep."""
    return group_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
