from collections import Counter

from pyspark.sql import functions as F

from tripleframe.operators.text import word_count
from tripleframe.streaming.word_stream import read_batch_counts, start_word_stream


def test_word_count_matches_python(spark):
    texts = ["a b  a", "tab\there a\nb", None, " lead", "Word word"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    want = Counter(w for t in texts if t for w in t.split(" ") if w)
    assert {r.word: r["count"] for r in word_count(df).collect()} == want


def test_stream_counts_each_batch_once_and_resumes(spark, tmp_path):
    src = tmp_path / "src"
    texts = [["x y", "y"], ["z z", "x"], ["y"]]
    spark.createDataFrame([(t,) for t in texts[0]], "text string").write.parquet(str(src / "f0"))
    spark.createDataFrame([(t,) for t in texts[1]], "text string").write.parquet(str(src / "f1"))
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    q = start_word_stream(spark, str(src) + "/*", "text string", sink, ckpt, files_per_batch=1)
    q.awaitTermination()
    spark.createDataFrame([(t,) for t in texts[2]], "text string").write.parquet(str(src / "f2"))
    q = start_word_stream(spark, str(src) + "/*", "text string", sink, ckpt, files_per_batch=1)
    q.awaitTermination()
    counts = read_batch_counts(spark, sink)
    assert counts.select("batch_id").distinct().count() >= 3
    total = {r.word: r.n for r in counts.groupBy("word").agg(F.sum("count").alias("n")).collect()}
    assert total == Counter(w for batch in texts for t in batch for w in t.split(" ") if w)


def test_kmeans_laws(spark, tables_dir):
    import statistics

    from tripleframe.plans.sample_jobs import kmeans_clusters
    sample = kmeans_clusters(spark, tables_dir).collect()
    sizes = [float(r.p_size or 0) for r in spark.read.parquet(f"{tables_dir}/part.parquet").collect()]
    sd = statistics.stdev(sizes)
    scaled = [x / sd for x in sizes]
    centers = sorted({r.center for r in sample})
    assert 1 <= len(centers) <= 7 and all(0 <= r.cluster < 7 for r in sample)
    keys = {r.p_partkey: float(r.p_size or 0) / sd
            for r in spark.read.parquet(f"{tables_dir}/part.parquet").collect()}
    for r in sample:
        nearest = min(abs(keys[r.p_partkey] - c) for c in centers)
        assert abs(abs(keys[r.p_partkey] - r.center) - nearest) <= 1e-6 * max(1.0, abs(r.center))
    for c in centers:
        members = [x for x in scaled if min(centers, key=lambda k: abs(x - k)) == c]
        assert abs(statistics.mean(members) - c) <= 1e-6 * max(1.0, abs(c))


def test_stream_batches_sum_to_word_count(spark, tables_dir):
    from tripleframe.plans.sample_jobs import stream_word_count, word_count as word_count_job
    per_batch = stream_word_count(spark, tables_dir)
    summed = {r.word: r.n for r in per_batch.groupBy("word").agg(F.sum("count").alias("n")).collect()}
    assert summed == {r.word: r["count"] for r in word_count_job(spark, tables_dir).collect()}
    assert per_batch.groupBy("batch_id", "word").count().where("count > 1").count() == 0
