"""Streaming jobs over a table folder, run until the available input is consumed.

Each function reads a table as a file stream, runs the streaming job with an
``availableNow`` trigger (so it can be stopped and restarted from its
checkpoint at any point), and returns the final contents of its sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.sources.schemas import declared_schema
from sluice.sources.tables import new_run_dir, table_pattern
from sluice.sources.versions import read_snapshot
from sluice.streaming import jobs as S


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_clean_contacts(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    run_dir = run_dir or new_run_dir(spark, "stream_contacts")
    source = S.table_stream(spark, table_pattern(root, "contacts"), declared_schema("contacts"))
    run_to_end(S.clean_contacts_stream(source, f"{run_dir}/sink", f"{run_dir}/checkpoint"))
    return S.read_clean_contacts(spark, f"{run_dir}/sink")


def stream_parse_logs(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    run_dir = run_dir or new_run_dir(spark, "stream_logs")
    source = S.table_stream(spark, table_pattern(root, "log_lines"), declared_schema("log_lines"))
    run_to_end(S.parse_logs_stream(source, f"{run_dir}/sink", f"{run_dir}/checkpoint"))
    return S.read_parsed_logs(spark, f"{run_dir}/sink")


def stream_upsert_customers(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    run_dir = run_dir or new_run_dir(spark, "stream_customers")
    schema = declared_schema("customer_records")
    source = S.table_stream(spark, table_pattern(root, "customer_records"), schema)
    run_to_end(S.upsert_customers_stream(source, f"{run_dir}/snapshot", f"{run_dir}/checkpoint"))
    snap = read_snapshot(spark, f"{run_dir}/snapshot", schema)
    return snap.select("customer_id", *[c for c in schema.fieldNames() if c != "customer_id"])


def stream_windows_sliding(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Audit events per action in one-hour windows that start every fifteen minutes."""
    run_dir = run_dir or new_run_dir(spark, "stream_windows")
    source = S.table_stream(spark, table_pattern(root, "audit_trail"), declared_schema("audit_trail"))
    run_to_end(S.sliding_counts_stream(source, f"{run_dir}/sink", f"{run_dir}/checkpoint"))
    return S.read_sliding_counts(spark, f"{run_dir}/sink")


def stream_resource_state(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Current state of every audited resource."""
    run_dir = run_dir or new_run_dir(spark, "stream_state")
    source = S.table_stream(spark, table_pattern(root, "audit_trail"), declared_schema("audit_trail"))
    run_to_end(S.resource_state_stream(source, f"{run_dir}/state", f"{run_dir}/checkpoint"))
    return S.serve_resource_state(spark, f"{run_dir}/state")


# Reference SQL (DuckDB dialect, tables as views).
DISTINCT_AUDIT_SQL = """
SELECT min(log_id) AS log_id, user_id, action_type, resource_type, resource_id, ip_address, user_agent, created_at,
       session_id, status
FROM audit_trail
GROUP BY user_id, action_type, resource_type, resource_id, ip_address, user_agent, created_at, session_id, status
"""

STREAM_RESOURCE_STATE_SQL = f"""
SELECT resource_type, resource_id, last.action_type AS last_action, last.created_at AS last_at, last.user_id AS last_user,
       updates
FROM (SELECT resource_type, resource_id,
             max({{'created_at': created_at, 'log_id': log_id, 'action_type': action_type, 'user_id': user_id}}) AS last,
             count(*) FILTER (WHERE action_type IN ('create', 'update')) AS updates
      FROM ({DISTINCT_AUDIT_SQL})
      WHERE status = 'success' AND resource_id IS NOT NULL AND action_type IN ('create', 'update', 'delete')
      GROUP BY resource_type, resource_id)
WHERE last.action_type <> 'delete'
"""

STREAM_WINDOWS_SLIDING_SQL = f"""
SELECT w AS window_start, w + INTERVAL 1 HOUR AS window_end, action_type, count(*) AS events
FROM (SELECT action_type, unnest([time_bucket(INTERVAL 15 MINUTE, created_at) - i * INTERVAL 15 MINUTE FOR i IN range(4)]) AS w
      FROM ({DISTINCT_AUDIT_SQL}))
GROUP BY w, action_type
"""

REFERENCE_SQL = {"stream_resource_state": STREAM_RESOURCE_STATE_SQL, "stream_windows_sliding": STREAM_WINDOWS_SLIDING_SQL}
