"""Streaming jobs: restarts neither lose nor repeat rows."""

import os
from collections import Counter

from pyspark.sql import functions as F

from termcoder.plans.coding import code_allergies
from termcoder.plans.feed import parse_feed
from termcoder.streaming import jobs


def _split_source(spark, data_dir, table, tmp_dir, parts=3):
    """Copy a table into ``parts`` files so it can arrive in several batches."""
    src = os.path.join(tmp_dir, "incoming")
    df = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
    ordered = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = os.path.join(tmp_dir, "staged", f"part{i}")
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return src, paths


def _move_in(paths, src, i):
    """Land staged file ``i`` in the source folder, the way a loader drops a file."""
    os.makedirs(src, exist_ok=True)
    for name in os.listdir(paths[i]):
        if name.endswith(".parquet"):
            os.link(os.path.join(paths[i], name), os.path.join(src, f"{i}-{name}"))


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_code_stream_restart_is_exactly_once(spark, small_dir, tmp_dir):
    src, paths = _split_source(spark, small_dir, "uncoded_allergies", tmp_dir)
    sink, ckpt = os.path.join(tmp_dir, "sink"), os.path.join(tmp_dir, "ckpt")
    dictionary = spark.read.parquet(os.path.join(small_dir, "term_dictionary.parquet"))
    for i in range(len(paths)):
        _move_in(paths, src, i)
        jobs.start_code_allergies(spark, src, dictionary, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    jobs.start_code_allergies(spark, src, dictionary, sink, ckpt).awaitTermination()
    got = rows(spark.read.parquet(sink).select("mrn", "concept_id"))
    patients = spark.read.parquet(os.path.join(small_dir, "uncoded_allergies.parquet"))
    assert got == rows(code_allergies(patients, dictionary))


def test_dedup_stream_across_restarts(spark, small_dir, tmp_dir):
    src, paths = _split_source(spark, small_dir, "uncoded_allergies", tmp_dir)
    sink, ckpt = os.path.join(tmp_dir, "sink"), os.path.join(tmp_dir, "ckpt")
    for i in range(len(paths)):
        _move_in(paths, src, i)
        jobs.start_dedup_records(spark, src, sink, ckpt).awaitTermination()
    out = spark.read.parquet(sink)
    ids = Counter(r[0] for r in out.select("record_id").collect())
    assert max(ids.values()) == 1
    patients = spark.read.parquet(os.path.join(small_dir, "uncoded_allergies.parquet"))
    assert set(ids) == {r[0] for r in patients.select("record_id").distinct().collect()}


def test_feed_stream_matches_batch_loader(spark, small_dir, tmp_dir):
    src, paths = _split_source(spark, small_dir, "allergy_feed", tmp_dir)
    out = os.path.join(tmp_dir, "out")
    for i in range(len(paths)):
        _move_in(paths, src, i)
        for q in jobs.start_feed_loader(spark, src, out + "_records", out + "_quarantine", out + "_ckpt"):
            q.awaitTermination()
    lines = spark.read.parquet(os.path.join(small_dir, "allergy_feed.parquet"))
    accepted, rejected = parse_feed(lines)
    assert rows(spark.read.parquet(out + "_records")) == rows(accepted)
    assert rows(spark.read.parquet(out + "_quarantine").select("value", "reason")) == rows(rejected)


def _entry_files(spark, tmp_dir, files):
    """Write lists of ``(record_id, mrn, allergies, entered_at, loaded_at)``, one file for each; they land later."""
    paths = []
    for i, entries in enumerate(files):
        path = os.path.join(tmp_dir, "staged", str(i))
        frame = spark.createDataFrame(entries, "record_id long, mrn string, allergies string, entered string, loaded string")
        frame.select("record_id", "mrn", "allergies", F.lit("a").alias("source_system"),
                     F.col("entered").cast("timestamp").alias("entered_at"),
                     F.col("loaded").cast("timestamp").alias("loaded_at")).coalesce(1).write.parquet(path)
        paths.append(path)
    return os.path.join(tmp_dir, "incoming"), paths


def test_hourly_counts_of_files_out_of_order(spark, tmp_dir):
    early, copy = (1, "a", "Rice,egg", "2020-01-01 10:05:00", "2020-01-01 11:00:00"), \
        (2, "b", "egg", "2020-01-01 10:30:00", "2020-01-03 10:00:00")
    src, paths = _entry_files(spark, tmp_dir, [
        [early, early],
        [(3, "c", "egg", "2020-02-01 00:00:00", "2020-02-01 00:00:00")],  # closes all hours before
        [copy, early],  # lands a month after its hour, with a row that came before
        [(4, "d", "egg", "2020-01-01 10:59:59", "2020-01-09 00:00:00"), copy],  # late
    ])
    sink, late, ckpt = (os.path.join(tmp_dir, name) for name in ("sink", "late", "ckpt"))
    closed = []
    for i in range(len(paths)):
        _move_in(paths, src, i)
        for query in jobs.start_hourly_term_counts(spark, src, sink, late, ckpt):
            query.awaitTermination()
        closed.append({(str(r.window_start), r.term): r.pieces
                       for r in jobs.hourly_counts(spark, sink, ckpt).closed().collect()})
    hour = "2020-01-01 10:00:00"
    assert closed == [{}, {(hour, "rice"): 1, (hour, "egg"): 1}] + [{(hour, "rice"): 1, (hour, "egg"): 2}] * 2
    everything = rows(jobs.hourly_counts(spark, sink, ckpt).all().selectExpr("string(window_start)", "term", "pieces"))
    assert everything == Counter([(hour, "rice", 1), (hour, "egg", 2), ("2020-02-01 00:00:00", "egg", 1)])
    assert [r.record_id for r in spark.read.parquet(late).collect()] == [4]


def test_a_replayed_batch_leaves_hourly_counts_as_they_were(spark, tmp_dir):
    _, paths = _entry_files(spark, tmp_dir, [
        [(n, "a", "egg", f"2020-01-0{n} 10:00:00", f"2020-01-0{n} 10:00:00")] for n in (1, 4, 7)])
    counts = jobs.HourlyCounts(spark, os.path.join(tmp_dir, "sink"), os.path.join(tmp_dir, "state"))
    for batch_id, path in enumerate(paths):
        for _ in range(2):
            counts.add(spark.read.parquet(path), batch_id)
    assert sorted(r.pieces for r in counts.all().collect()) == [1, 1, 1]
    assert counts.closed().count() == 2


def test_first_seen_alerts_across_restarts(spark, tmp_dir):
    at = "2020-01-01 10:00:00"
    src, paths = _entry_files(spark, tmp_dir, [
        [(3, "a", "egg", at, "2020-01-02 00:00:00"), (2, "a", "eggs,egg", at, "2020-01-02 00:00:00"),
         (1, "a", "egg", at, "2020-01-03 00:00:00"), (0, "a", "egg", at, None)],
        [(4, "a", "egg", at, "2020-01-01 00:00:00"), (5, "b", "egg", at, "2020-01-04 00:00:00")],
        [(6, "b", "egg", at, "2020-01-05 00:00:00"), (7, "b", "rice", at, "2020-01-05 00:00:00")],
    ])
    dictionary = spark.createDataFrame([("Egg", "1"), ("eggs", "1"), ("rice", "2")], "term string, concept_id string")
    sink, ckpt = os.path.join(tmp_dir, "sink"), os.path.join(tmp_dir, "ckpt")
    for i in range(len(paths)):
        _move_in(paths, src, i)
        jobs.start_first_seen_alerts(spark, src, dictionary, sink, ckpt).awaitTermination()
    got = rows(spark.read.parquet(sink).selectExpr("mrn", "concept_id", "string(first_loaded_at)", "record_id"))
    assert got == Counter([("a", "1", "2020-01-02 00:00:00", 2), ("b", "1", "2020-01-04 00:00:00", 5),
                           ("b", "2", "2020-01-05 00:00:00", 7)])


def test_alerts_are_the_only_memory_of_known_pairs(spark, tmp_dir):
    """Also if the dictionary of a restart parts concepts that had the same terms."""
    at = "2020-01-01 10:00:00"
    src, paths = _entry_files(spark, tmp_dir, [[(1, "a", "statin", at, at)], [(2, "a", "statin,x", at, at), (3, "b", "x", at, at)]])
    sink, ckpt = os.path.join(tmp_dir, "sink"), os.path.join(tmp_dir, "ckpt")
    for i, pairs in enumerate(([("statin", "1"), ("statin", "2")], [("statin", "2"), ("x", "1"), ("statin", "3")])):
        _move_in(paths, src, i)
        query = jobs.start_first_seen_alerts(spark, src, spark.createDataFrame(pairs, "term string, concept_id string"), sink, ckpt)
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    assert rows(spark.read.parquet(sink).select("mrn", "concept_id", "record_id")) == Counter(
        [("a", "1", 1), ("a", "2", 1), ("a", "3", 2), ("b", "1", 3)])
