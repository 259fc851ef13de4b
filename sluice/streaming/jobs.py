"""Streaming jobs: continuous cleaning, dedupe, hourly windows and keyed state.

Sinks are exactly-once under replay and restart:

* ``foreachBatch`` sinks write each micro-batch into its own
  ``batch_id=<n>`` folder with ``overwrite``, so a replayed batch replaces
  its earlier attempt instead of adding to it.
* Event-time jobs use watermarked aggregations in ``append`` mode into the
  file sink, whose metadata log commits each batch once.
* The customer snapshot has one commit per batch, computed from the one
  before it; counts and keyed state are changes per batch that add up.  So a
  replayed batch gives what it gave before.

Event time must be a ``timestamp``; ``timestamp_ntz`` columns are mapped to
the instant with the same UTC wall-clock fields, independent of the session
time zone.  Bounded replays of a table may end with one extra row flagged
true in ``marker_col`` (NULL counts as false) carrying a late event time: it
must arrive after all data, advances the watermark past every open window,
and never reaches an output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sluice.functions.text import json_of
from sluice.operators.keys import nulls_oldest
from sluice.operators.logs import parse_event_xml, parse_syslog
from sluice.plans.cleaning import validated_emails
from sluice.sources.versions import merge_snapshot


def table_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Read the Parquet files of a folder or path pattern as a stream, optionally a few files per batch."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path)


def utc_instant(ntz: Column) -> Column:
    """The instant whose UTC wall clock equals a ``timestamp_ntz`` value."""
    return F.make_timestamp(F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.minute(ntz),
                            F.date_part(F.lit("SECOND"), ntz), F.lit("UTC"))


def _batch_path(base: str, batch_id: int) -> str:
    return f"{base}/batch_id={batch_id}"


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --- continuous cleaning ------------------------------------------------------------

def clean_contacts_stream(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Email validation per micro-batch into ``sink/valid`` and ``sink/invalid``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = validated_emails(batch)
        out.write.mode("overwrite").partitionBy("route").parquet(_batch_path(f"{sink}/contacts", batch_id))

    return _run(stream.writeStream.foreachBatch(write), checkpoint, available_now)


def read_clean_contacts(spark: SparkSession, sink: str) -> DataFrame:
    df = spark.read.parquet(f"{sink}/contacts")
    return df.select("contact_id", "route", "email", "original_email", "rejection_reason", "rejected_at")


def parse_logs_stream(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Each record with its text to exactly one sink: syslog, event or dead letter."""
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.select("line_id", "value", parse_syslog(F.col("value")).alias("s"), parse_event_xml(F.col("value")).alias("e"))
        either = lambda syslog, event: F.when(F.col("s.ok"), F.col(syslog)).when(F.col("e.ok"), F.col(event))
        out = parsed.select("line_id", F.when(F.col("s.ok"), "syslog").when(F.col("e.ok"), "event").otherwise("dead_letter").alias("sink"),
                            either("s.host", "e.computer").alias("host"), either("s.event_time", "e.event_time").alias("event_time"), "value")
        out.write.mode("overwrite").partitionBy("sink").parquet(_batch_path(f"{sink}/records", batch_id))

    return _run(stream.writeStream.foreachBatch(write), checkpoint, available_now)


def read_parsed_logs(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(f"{sink}/records").select("line_id", "sink", "host", "event_time")


# --- snapshots ----------------------------------------------------------------------

def upsert_customers_stream(stream: DataFrame, snapshot: str, checkpoint: str, order_by=None,
                            available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of sign-ups into the customer snapshot by customer_id (latest row wins).

    ``read_snapshot`` reads it.  A batch rewrites only the key buckets it has rows for.
    """
    order = order_by or [*nulls_oldest(F.col("created_at")), F.col("row_id")]

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_snapshot(snapshot, batch, ["customer_id"], order, version=batch_id + 1)

    return _run(stream.writeStream.foreachBatch(merge), checkpoint, available_now)


# --- first arrivals -----------------------------------------------------------------

def arrivals(batch: DataFrame, batch_id: int, folder: str, id_col: str, ts: str, keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """The distinct rows of a micro-batch, and those of them that no earlier batch held.

    Rows are equal when all columns but ``id_col`` are; the smallest id stays, in the
    first result also for rows seen before.  A digest of each row is kept with
    ``keep`` under ``folder`` by day of ``ts``, and a batch compares only the days
    it has rows for.  So rows count once however late they or their copies come,
    and no watermark must pass before they do.
    """
    spark = batch.sparkSession
    content = [F.col(c) for c in batch.columns if c != id_col]
    once = batch.groupBy(F.md5(json_of(*content)).alias("digest"), *keep).agg(F.min(id_col).alias(id_col))
    path = _batch_path(folder, batch_id)
    once.withColumn("day", F.to_date(ts)).write.mode("overwrite").partitionBy("day").parquet(path)
    kept = spark.read.option("basePath", folder).schema(once.withColumn("day", F.to_date(ts)).withColumn("batch_id", F.lit(0)).schema).parquet(folder)
    now = kept.filter(F.col("batch_id") == batch_id)
    days = [r[0] for r in now.select("day").distinct().collect()]
    before = kept.filter((F.col("batch_id") < batch_id) & F.col("day").isin(days)).select("day", "digest")
    return now, now.join(before, ["day", "digest"], "left_anti")


def sliding_counts_stream(stream: DataFrame, sink: str, checkpoint: str, slide: str = "15 minutes", available_now: bool = True) -> StreamingQuery:
    """Events per action in steps of ``slide``, which ``read_sliding_counts`` adds up to overlapping windows."""
    def count(batch: DataFrame, batch_id: int) -> None:
        _, new = arrivals(batch, batch_id, f"{sink}/arrivals", "log_id", "created_at", ["created_at", "action_type"])
        steps = new.groupBy(F.window("created_at", slide)["start"].alias("step"), "action_type").agg(F.count(F.lit(1)).alias("events"))
        steps.write.mode("overwrite").parquet(_batch_path(f"{sink}/steps", batch_id))

    return _run(stream.writeStream.foreachBatch(count), checkpoint, available_now)


def read_sliding_counts(spark: SparkSession, sink: str, width: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Events per window and action; ``width`` is a multiple of the ``slide`` that was counted in."""
    steps = spark.read.schema("step timestamp_ntz, action_type string, events bigint").parquet(f"{sink}/steps")
    steps = steps.groupBy("step", "action_type").agg(F.sum("events").alias("events"))
    return (steps.groupBy(F.window("step", width, slide).alias("w"), "action_type").agg(F.sum("events").alias("events"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "action_type", "events"))


# --- keyed state --------------------------------------------------------------------

STATE_ACTIONS = ["create", "update", "delete"]
STATE_KEY = ["resource_type", "resource_id"]
STATE_SCHEMA = ("resource_type string, resource_id bigint, created_at timestamp_ntz, updates bigint, "
                "events array<struct<digest: string, log_id: bigint, action: string, user_id: bigint>>")


def resource_state_stream(stream: DataFrame, state: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Current state per (resource_type, resource_id) from create, update and delete events, re-sent ones once.

    A batch writes one change per resource it has events for, and nothing else:
    how many creates and updates are new, and its latest events.  These stay a
    list, as the order of events at one time hangs on their smallest ids, which a
    later copy may bring.  ``serve_resource_state`` merges the changes.
    """
    def fold(batch: DataFrame, batch_id: int) -> None:
        counted = batch.filter((F.col("status") == "success") & F.col("resource_id").isNotNull() & F.col("action_type").isin(*STATE_ACTIONS))
        now, new = arrivals(counted, batch_id, f"{state}/arrivals", "log_id", "created_at", [*STATE_KEY, "created_at", "action_type", "user_id"])
        updates = new.groupBy(*STATE_KEY).agg(F.count_if(F.col("action_type") != "delete").alias("updates"))
        latest = now.groupBy(*STATE_KEY).agg(F.max("created_at").alias("created_at")).join(updates, STATE_KEY, "left")
        event = F.struct("digest", "log_id", F.col("action_type").alias("action"), "user_id")
        changes = (now.join(latest, [*STATE_KEY, "created_at"]).groupBy(*STATE_KEY, "created_at")
                   .agg(F.coalesce(F.max("updates"), F.lit(0)).alias("updates"), F.collect_list(event).alias("events")))
        changes.write.mode("overwrite").parquet(_batch_path(f"{state}/changes", batch_id))

    return _run(stream.writeStream.foreachBatch(fold), checkpoint, available_now)


def serve_resource_state(spark: SparkSession, state: str) -> DataFrame:
    """The lookup table of resources whose last event isn't their deletion."""
    changes = spark.read.schema(STATE_SCHEMA).parquet(f"{state}/changes")
    latest = changes.groupBy(*STATE_KEY).agg(F.max("created_at").alias("created_at"), F.sum("updates").alias("updates"))
    last = (changes.drop("updates").join(latest, [*STATE_KEY, "created_at"])
            .select(*STATE_KEY, "created_at", "updates", F.explode("events").alias("e"))
            .groupBy(*STATE_KEY, "created_at", "updates", "e.digest").agg(F.min(F.struct("e.log_id", "e.action", "e.user_id")).alias("e"))
            .groupBy(*STATE_KEY, "created_at", "updates").agg(F.max("e").alias("e")))
    return last.filter(F.col("e.action") != "delete").select(
        *STATE_KEY, F.col("e.action").alias("last_action"), F.col("created_at").alias("last_at"), F.col("e.user_id").alias("last_user"), "updates")


# --- event time ---------------------------------------------------------------------

def _with_event_time(stream: DataFrame, ts: str, delay: str) -> DataFrame:
    return stream.withColumn("_event_ts", utc_instant(F.col(ts))).withWatermark("_event_ts", delay)


def deduplicated(stream: DataFrame, id_col: str, ts: str, delay: str, marker_col: str | None = None) -> DataFrame:
    """Rows whose content (every column but ``id_col``) has not occurred at a smaller id.

    A watermarked aggregation keyed by the content and its event time keeps
    ``min(id)``: exact whatever the batch boundaries, and a key's state is
    dropped once the watermark passes its event time.  Rows arriving behind
    the watermark are dropped.
    """
    timed = _with_event_time(stream, ts, delay)
    content = [c for c in stream.columns if c not in (id_col, marker_col)]
    if not marker_col:
        return timed.groupBy(*content, "_event_ts").agg(F.min(id_col).alias(id_col))
    # The marker is an aggregate, not a key: a filter on a key would be pushed
    # below the watermark and hide the marker from it.
    out = timed.groupBy(*content, "_event_ts").agg(
        F.min(id_col).alias(id_col), F.max(F.coalesce(F.col(marker_col), F.lit(False))).alias("_marker"))
    return out.filter(~F.col("_marker")).drop("_marker")


def dedupe_audit_stream(stream: DataFrame, sink: str, checkpoint: str, delay: str = "4 days",
                        marker_col: str | None = None, available_now: bool = True) -> StreamingQuery:
    cols = [c for c in stream.columns if c != marker_col]
    out = deduplicated(stream, "log_id", "created_at", delay, marker_col).select(*cols)
    return _run(out.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint, available_now)


def hourly_counts(stream: DataFrame, delay: str = "4 days", marker_col: str | None = None) -> DataFrame:
    """Events and failures per hour and action type over the deduplicated stream."""
    dedup = deduplicated(stream, "log_id", "created_at", delay, marker_col)
    grouped = dedup.groupBy(F.window("_event_ts", "1 hour"), F.date_trunc("hour", "created_at").alias("window_start"),
                            "action_type")
    counts = grouped.agg(F.count(F.lit(1)).alias("events"),
                         F.count_if(~F.coalesce(F.col("status") == "success", F.lit(False))).alias("failures"))
    return counts.select(F.col("window_start").cast("timestamp_ntz").alias("window_start"),
                         (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).cast("timestamp_ntz").alias("window_end"),
                         "action_type", "events", "failures")


def hourly_counts_stream(stream: DataFrame, sink: str, checkpoint: str, delay: str = "4 days",
                         marker_col: str | None = None, available_now: bool = True) -> StreamingQuery:
    out = hourly_counts(stream, delay, marker_col)
    return _run(out.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint, available_now)


def log_load_stream(spark: SparkSession, dialect: str, rows_per_second: int, seed: int = 42) -> DataFrame:
    """A load stream of rendered log lines from the rate source, for testing log jobs."""
    from sluice.operators import logs as L

    render = {"network": L.render_network, "cloud": L.render_cloud, "hypervisor": L.render_hypervisor,
              "windows": L.render_windows_event}[dialect]
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    rate = rate.select(F.col("value").alias("line_id"), F.col("timestamp").cast("timestamp_ntz").alias("ts"))
    return render(rate, "line_id", "ts", seed, "value").select("line_id", "value")
