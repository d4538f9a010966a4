"""Mix sources of a corpus to target weights.

The words of each source form one long stream, cut into equal blocks of about the
length of a training sequence. A source's last slot takes only the beginning of its
block, as many words as the target still lacks.
The mix is a row of output slots, dealt to shards. A pseudorandom permutation of all
slots decides which source each slot draws from, so the sources' counts per shard are
multinomial draws whose totals meet every source's quota. A source's slots then run
through a permutation of its block numbers, once per pass, and a join on the block
number finds the documents behind them. No block is used a second time before all
blocks of its source have been used once.

Everything runs as DataFrame expressions. Stream positions come from sums per hash
bucket, so a source that holds most of the corpus is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripleframe.session import job_dir, materialize

WEIGHTS = (5.0, 2.0, 1.0)  # by rank of the source's name, repeating
MAX_REPEATS = 3
BLOCK_WORDS = 1536  # longest block; about 2,048 tokens of prose
SHARD_SLOTS = 256
DRAW_PARTS = 4096  # ranges of draws by which slots find their source
ROUNDS = 16
BUCKET_ROWS = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def permuted(index: str, count: str, *keys: str) -> Column:
    """Position of ``index`` in a pseudorandom permutation of 0 .. ``count`` - 1.

    In each round an index may swap places with its mirror image about a random
    point. Both look at the same random bit, so the result is a permutation for
    any count. ``keys`` choose among permutations.
    """
    mirror = f"pmod(xxhash64(r, {', '.join(keys)}) % {count} - x, {count})"
    bit = f"xxhash64(r, greatest(x, {mirror}), {', '.join(keys)}) & 1"
    return F.expr(f"aggregate(sequence(1, {ROUNDS}), cast({index} as bigint), (x, r) -> if({bit} = 0, x, {mirror}))")


def document_key() -> Column:
    """Rows that agree in doc_id, source and text are one document."""
    return F.xxhash64("doc_id", "source", F.isnull("source"), "text", F.isnull("text"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MAX_REPEATS) -> DataFrame:
    """One row per source: rank, size, target, number of blocks, quota of slots, words of the last slot.

    Targets share out the size of the whole corpus by weight. None exceeds
    ``most`` times its source; what is cut off goes to the others by weight. The
    table has one row per source, so its windows stay small.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    limit = F.col("source_size") * most
    ranked = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
              .withColumn("rank", F.row_number().over(ordered) - 1)
              .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("rank") % len(weights))))
    # Sources reach their limit in order of limit / weight. One is full if the level that
    # the remaining sources would share, with all before it full, is at least its own.
    fill = Window.orderBy(limit / F.col("weight"), "rank")
    everything = Window.partitionBy(F.lit(0))
    before = F.coalesce(F.sum(limit).over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    remaining = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    full = ranked.withColumn("full", (F.sum("source_size").over(everything) - before) / remaining >= limit / F.col("weight"))
    rest = F.sum("source_size").over(everything) - F.sum(F.when(F.col("full"), limit).otherwise(0)).over(everything)
    share = rest * F.col("weight") / F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(everything)
    target = F.when(F.col("full"), limit).otherwise(share).cast("double")
    # Sums of fractions are inexact: a millionth of a block is no slot, a hundredth of a word no word.
    quota = F.when(F.col("source_size") > 0, F.col("target") * F.col("blocks") / F.col("source_size")).otherwise(0.0)
    last = (F.col("quota") - F.col("slots") + 1) * F.col("source_size") / F.col("blocks")
    return (full.withColumn("target", target)
            .withColumn("blocks", F.ceil(F.col("source_size") / BLOCK_WORDS))
            .withColumn("quota", quota)
            .withColumn("slots", F.least(F.ceil(F.col("quota") - 1e-6), most * F.col("blocks")).cast("long"))
            .withColumn("last_words", F.greatest(F.lit(1), F.ceil(last - 0.01)).cast("long"))
            .withColumn("first_slot", F.sum("slots").over(ordered) - F.col("slots"))
            .select("source", "rank", "source_size", "documents", "target", "blocks", "slots", "last_words", "first_slot"))


def draw_blocks(sources: DataFrame, slots: int, seed: int = 0) -> DataFrame:
    """The mix as rows (shard, slot, rank, block, room): which block fills each output slot, up to ``room`` words."""
    width = max(1, -(-slots // DRAW_PARTS))
    spans = sources.where("slots > 0").withColumn("part", F.explode(F.expr(
        f"sequence(first_slot div {width}, (first_slot + slots - 1) div {width})")))
    drawn = (sources.sparkSession.range(slots)
             .select(F.expr(f"id div {SHARD_SLOTS}").alias("shard"), F.col("id").alias("slot"),
                     permuted("id", f"{slots}L", f"{seed}").alias("draw"))
             .withColumn("part", F.expr(f"draw div {width}")))
    picked = drawn.join(spans, "part").where("draw >= first_slot and draw < first_slot + slots")
    picked = picked.withColumn("turn", F.col("draw") - F.col("first_slot"))
    return picked.select("shard", "slot", "rank", permuted(
        "turn % blocks", "blocks", "rank", "turn div blocks", f"{seed}").alias("block"),
        F.when(F.col("turn") == F.col("slots") - 1, F.col("last_words")).otherwise(BLOCK_WORDS).alias("room"))


def document_blocks(sizes: DataFrame, sources: DataFrame, rows: int) -> DataFrame:
    """Every piece of a document that lies in one block: (key, rank, block, place, first_word, words).

    ``place`` is the piece's first word in the block.
    """
    buckets = max(16, rows // BUCKET_ROWS)
    placed = (sizes.where("size > 0").join(sources.select("source", "rank", "source_size", "blocks"), sizes["source"].eqNullSafe(sources["source"]))
              .select("key", "size", "rank", F.expr("source_size div blocks").alias("short"),
                      F.expr("source_size % blocks").alias("longer"), F.pmod("key", F.lit(buckets)).alias("bucket")))
    totals = placed.groupBy("rank", "bucket").agg(F.sum("size").alias("total"))
    begin = F.sum("total").over(Window.partitionBy("rank").orderBy("bucket")) - F.col("total")
    inside = F.sum("size").over(Window.partitionBy("rank", "bucket").orderBy("key")) - F.col("size")
    spread = (placed.withColumn("inside", inside)
              .join(totals.select("rank", "bucket", begin.alias("begin")), ["rank", "bucket"])
              .select("key", "rank", "size", "short", "longer", (F.col("begin") + F.col("inside")).alias("start")))

    # The first ``longer`` blocks have ``short`` + 1 words, the others ``short``.
    def block_of(word: str) -> str:
        return f"if({word} < longer * (short + 1), ({word}) div (short + 1), ({word} - longer) div short)"

    return (spread.withColumn("block", F.explode(F.expr(f"sequence({block_of('start')}, {block_of('start + size - 1')})")))
            .withColumn("from", F.expr("block * short + least(block, longer)"))
            .withColumn("to", F.expr("(block + 1) * short + least(block + 1, longer)"))
            .withColumn("first_word", F.greatest(F.lit(0), F.col("from") - F.col("start")))
            .withColumn("words", F.least("size", F.col("to") - F.col("start")) - F.col("first_word"))
            .withColumn("place", F.greatest(F.lit(0), F.col("start") - F.col("from")))
            .select("key", "rank", "block", "place", "first_word", "words"))


def plan_mix(docs: DataFrame, seed: int = 0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sizes per document, targets per source, and the document pieces the mix takes.

    Pieces are (shard, slot, place, key, first_word, words): the run of words of one
    document that stands at ``place`` in an output slot. All three tables are stored in
    the session's shared folder, so that texts are measured once. A null text has
    size 0; a null source is a source of its own and comes last.
    """
    spark = docs.sparkSession
    measured = docs.select(document_key().alias("key"), "doc_id", "source",
                           F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = materialize(measured.dropDuplicates(["key"]), job_dir(spark, "mix-sizes"))
    sources = materialize(source_targets(sizes), job_dir(spark, "mix-sources"))
    totals = sources.agg(F.sum("slots"), F.sum("documents")).first()
    slots, rows = int(totals[0] or 0), int(totals[1] or 0)
    pieces = (document_blocks(sizes, sources, rows).join(draw_blocks(sources, slots, seed), ["rank", "block"])
              .where("place < room")
              .select("shard", "slot", "place", "key", "first_word", F.least("words", F.col("room") - F.col("place")).alias("words")))
    return sizes, sources, materialize(pieces, job_dir(spark, "mix-pieces"))


def mix_documents(docs: DataFrame, seed: int = 0, places: bool = False) -> DataFrame:
    """The mixed corpus in the order of its slots, with the columns of ``docs``.

    Each row is one unbroken run of a document's words, with the white space after
    them, as its ``text``; ``n_chars``, if present, follows the text. Every shard lies
    whole in one partition, sorted by slot and by place in the slot; with ``places``,
    the columns ``shard``, ``slot`` and ``place`` say where a row stands. Documents
    that the mix passes over are absent.
    """
    runs = plan_mix(docs, seed)[2].groupBy("key").agg(
        F.collect_list(F.struct("shard", "slot", "place", "first_word", "words")).alias("_runs"))
    taken = docs.withColumn("_key", document_key()).dropDuplicates(["_key"]).join(runs, F.col("_key") == F.col("key"))
    words = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")

    def cut(run: Column) -> Column:
        part = F.array_join(F.slice("_words", (run["first_word"] + 1).cast("int"), run["words"].cast("int")), "")
        text = F.when(run["words"] == F.size("_words"), F.col("text")).otherwise(part)
        return F.struct(run["shard"].alias("shard"), run["slot"].alias("slot"), run["place"].alias("place"), text.alias("text"))

    others = [c for c in docs.columns if c != "text"]
    mixed = (taken.withColumn("_words", words).select(*others, F.explode(F.transform("_runs", cut)).alias("_run"))
             .repartition("_run.shard").sortWithinPartitions("_run.shard", "_run.slot", "_run.place")
             .withColumn("text", F.col("_run.text")))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns, *(["_run.shard", "_run.slot", "_run.place"] if places else []))


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document its size, its source's size and target, and the words the mix takes."""
    sizes, sources, pieces = plan_mix(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    taken = pieces.groupBy("key").agg(F.sum("words").alias("taken"))
    return (sizes.join(sources.select(F.col("source").alias("name"), "source_size", "target"), sizes["source"].eqNullSafe(F.col("name")))
            .join(taken, "key", "left")
            .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
