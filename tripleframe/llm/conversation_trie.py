"""Prefix trie of conversations: every distinct opening, with counts over its subtree.

1. Turns become 16-byte digests, and conversations are dealt to range shards by
   their sequence of digests and then by id, so that even copies of one
   conversation spread over shards.
2. Within a shard, digests become small turn ids in padded matrices. A lexsort
   orders the rows; the OR-accumulated change masks between neighbours say at which
   depth a row leaves its predecessor, that is, where nodes start; and reduceat
   adds up the nodes of each depth.
3. Nodes that reach over the bounds of shards are put together from their parts.
   For that, a task only needs to know how many turns the last row of each shard
   shares with the first row of the next one.

Every figure of a node is a sum over its members: a row that shares turns
``d .. k`` with its predecessor saves their texts in each node down to depth ``d``.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripleframe.llm.turns import gather_turns, turn_rows
from tripleframe.session import job_dir, materialize

SHARD_TURNS = 1 << 20
SLAB = 64  # turns that one padded matrix covers; longer conversations take several
OUT_ROWS = 1 << 16

NO_ENDS = hashlib.sha256().hexdigest()
FIGURES = "n_convs long, n_children long, n_leaves long, saved_tokens long"
NODE = f"conv_id long, depth long, parent_conv_id long, {FIGURES}, ends_sha256 string"
# home: the shard in which a node begins that goes on in later ones, else null.
PART = f"shard int, home int, parent_home int, ends string, {NODE}"


def turn_ids(digests: np.ndarray) -> np.ndarray:
    """Rank, from 1, of each digest (a row of two unsigned numbers) among the distinct ones."""
    order = np.lexsort((digests[:, 1], digests[:, 0]))
    ranked = digests[order]
    ids = np.ones(len(digests), np.int64)
    ids[order[1:]] += np.cumsum((ranked[1:] != ranked[:-1]).any(1))
    return ids


def _padded(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, at: int) -> np.ndarray:
    """Turns ``at .. at + SLAB`` of each row, 0 after its end."""
    steps = np.arange(min(SLAB, max(int(lengths.max(initial=0)) - at, 1)))
    inside = steps < (lengths - at)[:, None]
    return np.where(inside, np.append(ids, 0)[np.where(inside, (starts + at)[:, None] + steps, 0)], 0)


def sequence_order(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, convs: np.ndarray) -> np.ndarray:
    """Order of rows by their turns, a prefix before its extensions, then by id."""
    place = np.zeros(len(starts), np.int64)  # first place of the rows that are equal so far
    live = np.arange(len(starts))
    for at in range(0, int(lengths.max(initial=0)), SLAB):
        live = live[lengths[live] >= at]
        matrix = _padded(ids, starts[live], lengths[live], at)
        by = np.lexsort((*matrix.T[::-1], place[live]))
        live, matrix = live[by], matrix[by]
        group, index = place[live], np.arange(len(live))
        other = np.append(True, group[1:] != group[:-1])
        new = other.copy()
        new[1:] |= (matrix[1:] != matrix[:-1]).any(1)
        first_of = np.maximum.accumulate(np.where(other, index, 0))
        place[live] = group + np.maximum.accumulate(np.where(new, index, 0)) - first_of
    return np.lexsort((convs, place))


def shared_turns(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Number of leading turns that each sorted row shares with the row before it."""
    shared = np.zeros(len(starts), np.int64)
    rows, at = np.arange(1, len(starts)), 0
    both = np.minimum(lengths[1:], lengths[:-1])
    while len(rows):
        ends = both[rows - 1]
        apart = np.logical_or.accumulate(_padded(ids, starts[rows], ends, at) != _padded(ids, starts[rows - 1], ends, at), axis=1)
        same = apart.shape[1] - apart.sum(1)
        shared[rows] = np.minimum(at + same, ends)
        at += SLAB
        rows = rows[(same == apart.shape[1]) & (ends > at)]
    return shared


def shard_nodes(shard: int, bounds: dict[int, tuple[int, int]], convs: np.ndarray, lengths: np.ndarray, digests: np.ndarray,
                sizes: np.ndarray) -> Iterator[pa.Table]:
    """The nodes of one shard as ``PART`` rows.

    ``bounds`` is that of ``_shard_bounds``. ``digests`` and ``sizes`` hold the turns
    of all rows one after the other.
    """
    ids, starts = turn_ids(digests), np.cumsum(lengths) - lengths
    order = sequence_order(ids, starts, lengths, convs)
    convs, lengths, starts = convs[order], lengths[order], starts[order]
    earlier = [s for s in bounds if s < shard]
    through = np.array([min(bounds[s]) for s in earlier])
    after = next((n for s, (n, _) in bounds.items() if s > shard), -1)
    shared = shared_turns(ids, starts, lengths)
    shared[0] = bounds[shard][0]
    is_leaf = np.append(shared[1:], after) < lengths
    sums = np.append(0, np.cumsum(sizes))
    live = np.arange(len(convs))
    upper_rows = upper_convs = upper_homes = None
    rows: list[list[np.ndarray]] = []
    for depth in range(int(lengths.max(initial=0)) + 1):
        live = live[lengths[live] >= depth]
        common, first = shared[live], starts[live]
        new = common < depth
        goes_on = not new[0]  # only the first row can belong to a node of an earlier shard
        new[0] = True
        heads = np.flatnonzero(new)
        counts = np.diff(np.append(heads, len(live)))
        saved = np.where(common >= depth, sums[first + np.maximum(common, 0)] - sums[first + max(depth - 1, 0)], 0)
        ending = lengths[live] == depth
        least = np.minimum.reduceat(convs[live], heads)
        homes = np.full(len(heads), -1)
        if after >= depth:
            homes[-1] = shard
        if goes_on:
            homes[0] = earlier[np.flatnonzero(through < depth)[-1]]
        if depth:
            above = np.searchsorted(upper_rows, live[heads], "right") - 1
            parents, parent_homes = upper_convs[above], upper_homes[above]
        else:
            parents, parent_homes = np.full(1, -1), np.full(1, -1)
        ends = [",".join(map(str, convs[live[a:a + n]].tolist()))
                for a, n in zip(heads.tolist(), np.add.reduceat(ending, heads, dtype=np.int64).tolist())]
        rows.append([homes, parent_homes, np.array(ends, object), least, np.full(len(heads), depth), parents, counts,
                     np.add.reduceat((lengths[live] > depth) & (common <= depth), heads, dtype=np.int64),
                     np.add.reduceat(is_leaf[live], heads, dtype=np.int64), np.add.reduceat(saved, heads)])
        upper_rows, upper_convs, upper_homes = live[heads], least, homes
        if sum(len(r[0]) for r in rows) >= OUT_ROWS:
            yield _part_table(shard, rows)
            rows = []
    if rows:
        yield _part_table(shard, rows)


def _part_table(shard: int, rows: list[list[np.ndarray]]) -> pa.Table:
    home, parent_home, ends, conv, depth, parent, *figures = (np.concatenate(c) for c in zip(*rows))
    whole = home < 0
    hashes = [hashlib.sha256(e.encode()).hexdigest() if done else None for e, done in zip(ends.tolist(), whole.tolist())]
    columns = [pa.array(np.full(len(home), shard), pa.int32()), pa.array(home, pa.int32(), mask=whole),
               pa.array(parent_home, pa.int32(), mask=parent_home < 0), pa.array(ends, pa.string(), mask=whole),
               pa.array(conv), pa.array(depth), pa.array(parent, mask=depth == 0), *map(pa.array, figures), pa.array(hashes, pa.string())]
    return pa.table(columns, [field.split()[0] for field in PART.split(", ")])


def _shard_bounds(sharded: DataFrame) -> dict[int, tuple[int, int]]:
    """For each shard with rows, in order: turns that its first row shares with the last row
    before it (-1 in the first shard), and turns that its first and last row share.

    These are two numbers per shard; the window runs over one row per shard.
    """
    def shared(a: str, b: str) -> Column:
        apart = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
        return F.when(apart == 0, F.size(a)).otherwise(apart - 1).cast("int")

    ends = sharded.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    pairs = ends.withColumn("before", F.lag("last").over(Window.orderBy("shard"))).select(
        "shard", F.coalesce(shared("before", "first"), F.lit(-1)).alias("start"), shared("first", "last").alias("inside"))
    return {r.shard: (r.start, r.inside) for r in pairs.orderBy("shard").collect()}


def _merge_parts(parts: DataFrame) -> DataFrame:
    """One row per node that reaches over several shards.

    The ids of a node's last members come in order of shards, so their hash is
    computed while the parts stream by.
    """
    columns = [f.split()[0] for f in PART.split(", ")]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ends = None, None
        for batch in batches:
            done = []
            for part in batch.to_pylist():
                if node is None or (node["home"], node["depth"]) != (part["home"], part["depth"]):
                    if node is not None:
                        done.append(node | {"ends_sha256": ends.hexdigest()})
                    node, ends, any_end = part, hashlib.sha256(), False
                else:
                    node["conv_id"] = min(node["conv_id"], part["conv_id"])
                    for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                        node[name] += part[name]
                if part["ends"]:
                    ends.update((b"," if any_end else b"") + part["ends"].encode())
                    any_end = True
                node["ends"] = None
            yield pa.RecordBatch.from_pylist(done, batch.schema)
        if node is not None:
            yield pa.RecordBatch.from_pylist([node | {"ends_sha256": ends.hexdigest()}], batch.schema)

    return (parts.select(*columns).repartition("home", "depth").sortWithinPartitions("home", "depth", "shard")
            .mapInArrow(merge, PART))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct opening (sequence of first turns) of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; every row is a turn,
    repeated ones too. A null role or text counts as an empty one, a null turn comes
    first, and rows without ``conv_id`` are left out. ``conversations`` may name
    further conversations, which have no turns. The root is the empty opening. No
    conversations give no rows.

    Columns: ``conv_id``, the smallest conversation that starts so; ``depth``, turns
    in the opening; ``parent_conv_id``, the ``conv_id`` of the opening that is one turn
    shorter; ``n_convs``, conversations that start so; ``n_children``, openings one
    turn longer; ``n_leaves``, openings in the subtree that nothing extends;
    ``saved_tokens``, characters that storing each opening of the subtree once
    saves; ``ends_sha256``, hash of the comma-joined ids of conversations that are
    just this opening.

    A task holds one shard of about ``shard_turns`` turns, 24 bytes each, but at
    least one whole conversation.
    """
    spark = turns.sparkSession
    rows = gather_turns(turn_rows(turns, size=F.length("text")), conversations)
    rows = materialize(rows.select("conv_id", F.col("turns.digest").alias("path"), F.col("turns.size").alias("sizes")),
                       job_dir(spark, "trie-rows"))
    total = rows.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, math.ceil(total / shard_turns))
    sharded = materialize(rows.repartitionByRange(shards, "path", "conv_id").withColumn("shard", F.spark_partition_id()),
                          job_dir(spark, "trie-shards"))
    bounds = _shard_bounds(sharded)

    def build(table: pa.Table) -> pa.Table:
        paths, sizes = (table.column(c).combine_chunks() for c in ("path", "sizes"))
        digests = np.frombuffer(b"".join(paths.flatten().to_pylist()), ">u8").astype(np.uint64).reshape(-1, 2)
        lengths = paths.value_lengths().to_numpy().astype(np.int64)
        return pa.concat_tables(shard_nodes(table.column("shard")[0].as_py(), bounds, table.column("conv_id").to_numpy(),
                                            lengths, digests, sizes.flatten().to_numpy().astype(np.int64)))

    parts = materialize(sharded.groupBy("shard").applyInArrow(build, PART), job_dir(spark, "trie-parts"))
    spanning = parts.where("home is not null")
    merged = materialize(_merge_parts(spanning), job_dir(spark, "trie-merged"))
    # A parent that spans shards is looked up per shard, so no parent is a hot key.
    parents = spanning.select("shard", "home", "depth").join(merged.select("home", "depth", "conv_id"), ["home", "depth"]).select(
        "shard", F.col("home").alias("parent_home"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("found"))
    nodes = parts.where("home is null").unionByName(merged)
    return (nodes.join(parents, ["shard", "parent_home", "depth"], "left")
            .withColumn("parent_conv_id", F.coalesce("found", "parent_conv_id"))
            .select(*(field.split()[0] for field in NODE.split(", "))))
