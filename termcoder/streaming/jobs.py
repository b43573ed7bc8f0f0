"""Streaming jobs over arriving allergy rows and feed lines.

Each job reads an append-only source (a folder of Parquet or text files)
with Structured Streaming and writes to a file sink, or to a folder for each
micro-batch that a replay replaces. Together with the query's checkpoint
folder, both give exactly-once output: a
stopped query restarted with the same checkpoint resumes after the last
committed batch, neither losing nor repeating rows. Static inputs (the
dictionary) join each micro-batch; state lives in the state store, which
is checkpointed with the query.

* :func:`start_code_allergies`: code rows as they arrive (stateless).
* :func:`start_dedup_records`: pass each record id once, remembering ids
  in the state store.
* :func:`start_first_seen_alerts`: alert once per (mrn, concept); the alerts
  written so far say which pairs are known.
* :func:`start_hourly_term_counts`: per-hour term counts in event time,
  emitted when an hour closes, whatever order files land in; rows more than
  48 hours late go to a side output.
* :func:`start_feed_loader`: parse feed lines; accepted rows and rejects go
  to separate sinks.
* :func:`start_merge_stream`: drive an idempotent keyed merge (current
  lists, coded sets, list history) from arriving rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from termcoder.functions.time import MICROS_PER_HOUR, utc_hour
from termcoder.operators.joins import broadcast_if_small
from termcoder.operators.matching import every_member, explode_terms, key_dictionary, stand_ins
from termcoder.plans.feed import parse_feed
from termcoder.plans.quality import LATE_AFTER_MICROS
from termcoder.session import staged
from termcoder.sources.sinks import has_rows_to_read


def _schema(*fields) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


PATIENT_SCHEMA = _schema(("record_id", LongType()), ("mrn", StringType()),
                         ("allergies", StringType()), ("source_system", StringType()),
                         ("entered_at", TimestampType()), ("loaded_at", TimestampType()))
LINE_SCHEMA = _schema(("value", StringType()))


def read_stream(spark: SparkSession, source: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Open an append-only folder, file pattern or single file as a stream.

    A single file is read through a pattern that matches it, with its
    folder as the base path, since a stream source must be a folder.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if source.endswith(f".{fmt}"):
        parent = source.rsplit("/", 1)[0]
        reader = reader.option("basePath", parent)
        source = source + "*"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def _write(df: DataFrame, sink: str, checkpoint: str, name: str, mode: str = "append",
           available_now: bool = True) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode(mode)
              .option("path", sink).option("checkpointLocation", checkpoint).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def coded_stream(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``record_id, mrn, concept_id`` for every match of arriving rows."""
    keyed = broadcast_if_small(key_dictionary(dictionary))
    terms = explode_terms(rows, keep=("record_id",))
    return terms.join(keyed, "term").select("record_id", "mrn", "concept_id")


def start_code_allergies(spark: SparkSession, source: str, dictionary: DataFrame, sink: str,
                         checkpoint: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start coding arriving patient rows into a file sink."""
    rows = read_stream(spark, source, PATIENT_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    return _write(coded_stream(rows, dictionary), sink, checkpoint, "code_allergies",
                  available_now=available_now)


def dedup_stream(rows: DataFrame, retention: str | None = None) -> DataFrame:
    """First copy of each record id.

    By default every id seen is kept in the state store (RocksDB, spilling
    to disk and checkpointed), so a copy is dropped however late it comes
    and no row is lost when files land out of order. With ``retention``
    (for example ``"7 days"``) ids are forgotten once the arrival-time
    watermark passes them, bounding state; rows arriving behind that
    watermark are then dropped, so use it only when files land in arrival
    order.
    """
    if retention is None:
        return rows.dropDuplicates(["record_id"])
    return rows.withWatermark("loaded_at", retention).dropDuplicatesWithinWatermark(["record_id"])


def start_dedup_records(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start passing each arriving record id once into a file sink."""
    rows = read_stream(spark, source, PATIENT_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    return _write(dedup_stream(rows), sink, checkpoint, "dedup_records", available_now=available_now)


class FirstSeenAlerts:
    """One alert for each patient and concept, written by micro-batches to a folder each under ``sink``.

    The alerts are also the memory of what is known: a batch leaves out the pairs
    that earlier batches have alerted, so ``sink`` must keep them. A replayed batch
    replaces its folder. Any dictionary can be given after a restart, since concepts
    with the same terms only stand for each other within a batch.
    """

    ALERTS = "mrn string, concept_id string, first_loaded_at timestamp, record_id bigint"

    def __init__(self, dictionary: DataFrame, sink: str):
        self.spark, self.sink = dictionary.sparkSession, sink
        self.leaders, self.members = stand_ins(key_dictionary(dictionary).distinct())

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Alert the pairs that a micro-batch of patient rows codes first."""
        target = f"{self.sink}/batch_id={batch_id}"
        first = F.min(F.struct(F.col("loaded_at").isNull(), "loaded_at", "record_id")).alias("_first")
        coded = (explode_terms(batch, keep=("record_id", "loaded_at")).join(self.leaders, "term")
                 .groupBy("mrn", "concept_id").agg(first)
                 .select("mrn", "concept_id", F.col("_first.loaded_at").alias("first_loaded_at"), "_first.record_id"))
        if not batch_id:
            every_member(coded, self.members).write.mode("overwrite").parquet(target)
            return
        with staged(coded, "coded_pairs") as pairs:
            known = (self.spark.read.schema(self.ALERTS + ", batch_id bigint").parquet(self.sink)
                     .where(F.col("batch_id") < batch_id).select("mrn", "concept_id")
                     .join(broadcast_if_small(pairs.select("mrn").distinct()), "mrn", "left_semi"))
            every_member(pairs, self.members).join(known, ["mrn", "concept_id"], "left_anti").write.mode(
                "overwrite").parquet(target)


def start_first_seen_alerts(spark: SparkSession, source: str, dictionary: DataFrame, sink: str,
                            checkpoint: str, max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Start alerting once per (mrn, concept) into a Parquet table, see :class:`FirstSeenAlerts`."""
    rows = read_stream(spark, source, PATIENT_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    writer = (rows.writeStream.foreachBatch(FirstSeenAlerts(dictionary, sink).add)
              .option("checkpointLocation", checkpoint).queryName("first_seen_alerts"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _is_late():
    return (F.unix_micros("loaded_at") - F.unix_micros("entered_at")) > F.lit(LATE_AFTER_MICROS)


def _usable(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("mrn").isNotNull() & F.col("allergies").isNotNull()
                      & F.col("entered_at").isNotNull())


def on_time_entries(rows: DataFrame) -> DataFrame:
    """On-time rows, exact copies once, however far apart the copies land."""
    content = F.xxhash64("mrn", "allergies")
    return _usable(rows).where(~_is_late()).withColumn("_content", content).dropDuplicates(
        ["record_id", "entered_at", "_content"]).select("allergies", "mrn", "entered_at", "loaded_at")


class HourlyCounts:
    """Term counts by hour of entry, kept by micro-batches in three small tables.

    ``sink`` gets an hour's counts when it closes: once a row has arrived so long
    after the hour that no on-time row of it can still be loaded. ``state`` has the
    counts of open hours after the last batch and the one before, so a replayed
    batch starts from what it started from at first. A row whose file lands after
    its hour has closed is not lost: its counts follow in ``sink`` as further rows
    of the hour, and :meth:`closed` adds them up.
    """

    COUNTS = "window_start timestamp, term string, pieces bigint"
    #: The last finished batch and the newest arrival until then.
    LAST = "batch_id bigint, arrived timestamp"

    def __init__(self, spark: SparkSession, sink: str, state: str):
        self.spark, self.sink, self.state = spark, sink, state

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Count the rows of a micro-batch (see :func:`on_time_entries`)."""
        # the batch is computed once; all else starts from its counts
        added = f"{self.state}/added"
        terms = explode_terms(batch, keep=("entered_at", "loaded_at"))
        (terms.groupBy(utc_hour("entered_at").alias("window_start"), "term")
         .agg(F.count(F.lit(1)).alias("pieces"), F.max("loaded_at").alias("arrived"))
         .write.mode("overwrite").parquet(added))
        new = self.spark.read.schema(self.COUNTS + ", arrived timestamp").parquet(added)
        counts, arrived = new.drop("arrived"), new.select("arrived")
        if batch_id:
            counts = counts.unionByName(self._read("open", batch_id - 1, self.COUNTS))
            arrived = arrived.unionByName(self._read("last", batch_id - 1, self.LAST).select("arrived"))
        newest = arrived.agg(F.unix_micros(F.max("arrived"))).first()[0] or 0
        closed = F.unix_micros("window_start") + F.lit(MICROS_PER_HOUR + LATE_AFTER_MICROS) <= F.lit(newest)
        total = counts.groupBy("window_start", "term").agg(F.sum("pieces").alias("pieces"))
        total.where(closed).write.mode("overwrite").parquet(f"{self.sink}/batch_id={batch_id}")
        self._write(total.where(~closed), "open", batch_id)
        self._write(self.spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"),
                                               F.timestamp_micros(F.lit(newest)).alias("arrived")), "last", batch_id)

    def closed(self) -> DataFrame:
        """``window_start, term, pieces`` of closed hours."""
        return self._sum(self._emitted())

    def all(self) -> DataFrame:
        """``window_start, term, pieces`` of all finished batches, open hours included."""
        last = max(self._read("last", slot, self.LAST).first().batch_id
                   for slot in (0, 1) if has_rows_to_read(self.spark, f"{self.state}/last/{slot}"))
        return self._sum(self._emitted().where(F.col("batch_id") <= last).drop("batch_id").unionByName(
            self._read("open", last, self.COUNTS)))

    def _emitted(self) -> DataFrame:
        return self.spark.read.schema(self.COUNTS + ", batch_id bigint").parquet(self.sink)

    @staticmethod
    def _sum(counts: DataFrame) -> DataFrame:
        return counts.groupBy("window_start", "term").agg(F.sum("pieces").alias("pieces"))

    def _read(self, table: str, batch_id: int, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.state}/{table}/{batch_id % 2}")

    def _write(self, rows: DataFrame, table: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.state}/{table}/{batch_id % 2}")


def late_rows_stream(rows: DataFrame) -> DataFrame:
    """Rows entered more than 48 hours before they arrived."""
    return _usable(rows).where(_is_late())


def start_hourly_term_counts(spark: SparkSession, source: str, sink: str, late_sink: str,
                             checkpoint: str, max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the count query and the late-rows query; returns both.

    Read the counts with :func:`hourly_counts`.
    """
    rows = read_stream(spark, source, PATIENT_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    writer = (on_time_entries(rows).writeStream.foreachBatch(hourly_counts(spark, sink, checkpoint).add)
              .option("checkpointLocation", checkpoint + "/counts").queryName("hourly_term_counts"))
    counts = (writer.trigger(availableNow=True) if available_now else writer).start()
    late = _write(late_rows_stream(rows), late_sink, checkpoint + "/late", "late_rows",
                  available_now=available_now)
    return counts, late


def hourly_counts(spark: SparkSession, sink: str, checkpoint: str) -> HourlyCounts:
    """The tables that :func:`start_hourly_term_counts` keeps for these folders."""
    return HourlyCounts(spark, sink, checkpoint + "/hours")


def feed_streams(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected rows of an arriving feed stream."""
    return parse_feed(lines)


def start_feed_loader(spark: SparkSession, source: str, records_sink: str, quarantine_sink: str,
                      checkpoint: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Start loading arriving feed lines: records and rejects to two file sinks."""
    lines = read_stream(spark, source, LINE_SCHEMA, fmt=fmt, max_files_per_trigger=max_files_per_trigger)
    accepted, rejected = parse_feed(lines)
    a = _write(accepted, records_sink, checkpoint + "/records", "feed_records",
               available_now=available_now)
    r = _write(rejected, quarantine_sink, checkpoint + "/quarantine", "feed_quarantine",
               available_now=available_now)
    return a, r


def start_merge_stream(spark: SparkSession, source: str, merge, checkpoint: str,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True, name: str = "merge") -> StreamingQuery:
    """Feed arriving patient rows to an idempotent table merge, batch by batch.

    ``merge(batch_df)`` is one of the keyed merges (current lists, coded
    sets, list history). Those merges take a ``max`` over a version struct
    or renumber whole keys, so a micro-batch replayed after a failure leaves
    the table as it was; the checkpoint records which files were merged, so
    a restart resumes after the last committed batch.
    """
    rows = read_stream(spark, source, PATIENT_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    writer = (rows.writeStream.foreachBatch(lambda df, _batch_id: merge(df))
              .option("checkpointLocation", checkpoint).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
