"""Streaming jobs fed in several files and restarted midway must end with the
batch job's result, with nothing lost or repeated."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from sluice.plans.cleaning import validated_emails
from sluice.plans.delivery import upsert_customers
from sluice.sources.schemas import declared_schema
from sluice.sources.tables import read_table
from sluice.sources.versions import committed, merge_snapshot, read_snapshot
from sluice.streaming import jobs as S
from sluice.streaming.replay import run_to_end
from tests.helpers import rows_of


def staged_parts(spark, root, table, parts):
    """Split a table into ``parts`` Parquet files in a fresh folder, in key order."""
    stage = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
    df = read_table(spark, root, table)
    key = df.columns[0]
    df.repartitionByRange(parts, key).write.parquet(f"{stage}/all")
    files = sorted(f for f in os.listdir(f"{stage}/all") if f.endswith(".parquet"))
    os.makedirs(f"{stage}/in")
    return stage, files


def feed(stage, files):
    """Copy files into the input folder with increasing modification times, so they arrive in order."""
    existing = [os.path.getmtime(f"{stage}/in/{f}") for f in os.listdir(f"{stage}/in")]
    start = max(existing, default=os.path.getmtime(f"{stage}/all")) + 1
    for i, f in enumerate(files):
        shutil.copy(f"{stage}/all/{f}", f"{stage}/in/{f}")
        os.utime(f"{stage}/in/{f}", (start + i, start + i))


def test_clean_contacts_stream_restart(spark, small):
    stage, files = staged_parts(spark, small, "contacts", 4)
    schema = declared_schema("contacts")
    feed(stage, files[:2])
    run_to_end(S.clean_contacts_stream(S.table_stream(spark, f"{stage}/in", schema, max_files=1),
                                       f"{stage}/sink", f"{stage}/ck"))
    feed(stage, files[2:])
    run_to_end(S.clean_contacts_stream(S.table_stream(spark, f"{stage}/in", schema, max_files=1),
                                       f"{stage}/sink", f"{stage}/ck"))
    got = S.read_clean_contacts(spark, f"{stage}/sink")
    assert rows_of(got) == rows_of(validated_emails(read_table(spark, small, "contacts")))


def test_upsert_stream_equals_batch_upsert(spark, small):
    stage, files = staged_parts(spark, small, "customer_records", 5)
    schema = declared_schema("customer_records")
    feed(stage, files[:3])
    run_to_end(S.upsert_customers_stream(S.table_stream(spark, f"{stage}/in", schema, max_files=2),
                                         f"{stage}/snap", f"{stage}/ck"))
    feed(stage, files[3:])
    run_to_end(S.upsert_customers_stream(S.table_stream(spark, f"{stage}/in", schema, max_files=2),
                                         f"{stage}/snap", f"{stage}/ck"))
    got = read_snapshot(spark, f"{stage}/snap", schema)
    expected = upsert_customers(spark, small)
    assert rows_of(got.select(*expected.columns)) == rows_of(expected)


def _with_end_marker(spark, stage, schema):
    """Append two made-up end-of-input rows (far-future event time), each as its own last file.

    The first moves the watermark past every window; the second gives the
    stream one more batch in which that watermark closes them.
    """
    (spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
     .withColumn("created_at", F.lit("9000-01-01 00:00:00").cast("timestamp_ntz"))
     .withColumn("log_id", F.lit(-1).cast("bigint")).withColumn("_end", F.lit(True))
     .coalesce(1).write.parquet(f"{stage}/end"))
    marker = next(f for f in os.listdir(f"{stage}/end") if f.endswith(".parquet"))
    latest = max(os.path.getmtime(f"{stage}/in/{f}") for f in os.listdir(f"{stage}/in"))
    for i in (1, 2):
        shutil.copy(f"{stage}/end/{marker}", f"{stage}/in/zz-end{i}.parquet")
        os.utime(f"{stage}/in/zz-end{i}.parquet", (latest + 10 * i, latest + 10 * i))
    return S.table_stream(spark, f"{stage}/in", schema.add("_end", "boolean"), max_files=1)


def test_dedupe_stream_keeps_smallest_id_per_content(spark, small):
    stage, files = staged_parts(spark, small, "audit_trail", 3)
    feed(stage, files)
    run_to_end(S.dedupe_audit_stream(_with_end_marker(spark, stage, declared_schema("audit_trail")),
                                     f"{stage}/sink", f"{stage}/ck", marker_col="_end"))
    got = spark.read.schema(declared_schema("audit_trail")).parquet(f"{stage}/sink")
    raw = read_table(spark, small, "audit_trail")
    content = [c for c in raw.columns if c != "log_id"]
    expected = raw.groupBy(*content).agg(F.min("log_id").alias("log_id")).select(*raw.columns)
    assert rows_of(got) == rows_of(expected)


def test_hourly_counts_stream_equals_batch_counts(spark, small):
    stage, files = staged_parts(spark, small, "audit_trail", 3)
    feed(stage, files)
    run_to_end(S.hourly_counts_stream(_with_end_marker(spark, stage, declared_schema("audit_trail")),
                                      f"{stage}/sink", f"{stage}/ck", marker_col="_end"))
    got = spark.read.parquet(f"{stage}/sink").select("window_start", "window_end", "action_type", "events", "failures")
    raw = read_table(spark, small, "audit_trail")
    dedup = raw.groupBy(*[c for c in raw.columns if c != "log_id"]).agg(F.min("log_id").alias("log_id"))
    expected = dedup.groupBy(F.date_trunc("hour", "created_at").alias("window_start"), "action_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("status") != "success").alias("failures")).select(
        F.col("window_start").cast("timestamp_ntz").alias("window_start"),
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).cast("timestamp_ntz").alias("window_end"),
        "action_type", "events", "failures")
    assert rows_of(got) == rows_of(expected)


def test_resource_state_stream_matches_batch_fold(spark, small):
    stage, files = staged_parts(spark, small, "audit_trail", 3)
    feed(stage, files)
    run_to_end(S.resource_state_stream(S.table_stream(spark, f"{stage}/in", declared_schema("audit_trail"), max_files=1),
                                       f"{stage}/state", f"{stage}/ck"))
    got = S.serve_resource_state(spark, f"{stage}/state")
    raw = read_table(spark, small, "audit_trail")
    dedup = raw.groupBy(*[c for c in raw.columns if c != "log_id"]).agg(F.min("log_id").alias("log_id"))
    ev = dedup.filter("status = 'success' AND resource_id IS NOT NULL AND action_type IN ('create','update','delete')")
    last = ev.groupBy("resource_type", "resource_id").agg(
        F.max(F.struct("created_at", "log_id", "action_type", "user_id")).alias("l"),
        F.count_if(F.col("action_type").isin("create", "update")).alias("updates"))
    expected = last.filter("l.action_type <> 'delete'").select(
        "resource_type", "resource_id", F.col("l.action_type").alias("last_action"), F.col("l.created_at").alias("last_at"),
        F.col("l.user_id").alias("last_user"), "updates")
    assert rows_of(got) == rows_of(expected)


def audit_stream(spark, folder, batches):
    """A stream of made-up audit rows, one file and so one batch each: log_id, resource_id, action, time, user."""
    columns = "log_id long, resource_id long, action_type string, created_at timestamp_ntz, user_id long, resource_type string, status string"
    for i, rows in enumerate(batches):
        df = spark.createDataFrame([(*r[:3], dt.datetime.fromisoformat(r[3]), r[4], "file", "success") for r in rows], columns)
        df.coalesce(1).write.parquet(f"{folder}/all/{i}")
        part = next(f for f in os.listdir(f"{folder}/all/{i}") if f.endswith(".parquet"))
        os.makedirs(f"{folder}/in", exist_ok=True)
        shutil.copy(f"{folder}/all/{i}/{part}", f"{folder}/in/{i}.parquet")
        os.utime(f"{folder}/in/{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    return S.table_stream(spark, f"{folder}/in", df.schema, max_files=1)


def test_state_hangs_on_neither_order_nor_copies(spark, tmp_path):
    noon = "2024-05-01T12:00:00"
    batches = [
        [(10, 1, "create", noon, 7), (11, 1, "update", noon, 8), (12, 2, "create", noon, 7), (13, 3, "delete", noon, 7)],
        # a copy with a smaller id puts the create after the update; an older event of resource 3 comes late
        [(9, 1, "update", noon, 8), (14, 3, "create", "2024-03-01T00:00:00", 7)],
        [(15, 2, "delete", "2024-05-02T00:00:00", 7), (16, 2, "create", noon, 7)],
    ]
    run_to_end(S.resource_state_stream(audit_stream(spark, str(tmp_path), batches), f"{tmp_path}/state", f"{tmp_path}/ck"))
    assert [tuple(r)[1:] for r in S.serve_resource_state(spark, f"{tmp_path}/state").collect()] == [
        (1, "create", dt.datetime.fromisoformat(noon), 7, 2)]
    # a batch writes only the resources it has events for
    changed = spark.read.parquet(f"{tmp_path}/state/changes").groupBy("batch_id").agg(F.sort_array(F.collect_list("resource_id")))
    assert {r[0]: r[1] for r in changed.collect()} == {0: [1, 2, 3], 1: [1, 3], 2: [2]}


def test_sliding_windows_count_late_rows_and_copies_once(spark, tmp_path):
    batches = [[(1, 1, "view", "2024-05-01T12:20:00", 7), (2, 1, "view", "2024-05-01T12:59:59.999999", 7)],
               [(3, 1, "view", "2024-05-01T12:20:00", 7), (4, 1, "view", "2020-01-01T00:00:00", 7)]]
    source = audit_stream(spark, str(tmp_path), batches[:1])
    run_to_end(S.sliding_counts_stream(source, f"{tmp_path}/sink", f"{tmp_path}/ck"))
    more = audit_stream(spark, str(tmp_path / "more"), batches)
    shutil.copy(f"{tmp_path}/more/in/1.parquet", f"{tmp_path}/in/1.parquet")
    run_to_end(S.sliding_counts_stream(source, f"{tmp_path}/sink", f"{tmp_path}/ck"))
    found = {r["window_start"].isoformat(): r["events"] for r in S.read_sliding_counts(spark, f"{tmp_path}/sink").collect()}
    assert more.isStreaming and sum(found.values()) == 4 * 3
    assert found == {"2024-05-01T11:30:00": 1, "2024-05-01T11:45:00": 1, "2024-05-01T12:00:00": 2, "2024-05-01T12:15:00": 2,
                     "2024-05-01T12:30:00": 1, "2024-05-01T12:45:00": 1,
                     "2019-12-31T23:15:00": 1, "2019-12-31T23:30:00": 1, "2019-12-31T23:45:00": 1, "2020-01-01T00:00:00": 1}


def test_untouched_buckets_keep_their_files(spark, tmp_path):
    rows = spark.range(500).selectExpr("id AS k", "0 AS v")
    merge_snapshot(str(tmp_path), rows, ["k"], [F.col("v")], version=1)
    update = spark.createDataFrame([(3, 1), (900, 1)], "k long, v int")
    for _ in range(2):  # the second time as after a crash
        merge_snapshot(str(tmp_path), update, ["k"], [F.col("v")], version=2)
    before, after = committed(spark, str(tmp_path), before=2)[1], committed(spark, str(tmp_path))[1]
    assert len(before) == 64 and 1 <= sum(after[b] != before[b] for b in before) <= 2
    got = {r["k"]: r["v"] for r in read_snapshot(spark, str(tmp_path), rows.schema).collect()}
    assert got == {**dict.fromkeys(range(500), 0), 3: 1, 900: 1}
