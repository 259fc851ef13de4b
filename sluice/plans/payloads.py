"""Payload jobs: web page cleaning, JSON flattening and validation, format
conversion, pseudonymization and cell-level change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import trim_unicode, trim_unicode_sql
from sluice.operators import logs as L
from sluice.operators import payloads as X
from sluice.operators.privacy import protect_columns
from sluice.plans.cleaning import contact_case_exprs
from sluice.sources.sinks import publish
from sluice.sources.tables import materialize, new_run_dir, read_table


def clean_web_pages(spark: SparkSession, root: str) -> DataFrame:
    """Plain text, title, title slug and URL parts of each raw page."""
    df = read_table(spark, root, "pages", spread=True)
    title = X.html_title(F.col("html"))
    return df.select("page_id", X.html_text(F.col("html")).alias("text"), title.alias("title"),
                     X.slug(title).alias("slug"), *X.url_parts(F.col("url")))


def flatten_event_props(spark: SparkSession, root: str) -> DataFrame:
    """One row per JSON leaf of each event's properties, with path, type and value."""
    return X.flatten_json(read_table(spark, root, "events", ["event_id", "props"], spread=True), "event_id", "props")


#: Lowest and highest value of event properties; None leaves a side open.
PROPERTY_BOUNDS = {"k": (0, None)}


def validated_json(df: DataFrame, id_col: str, col: str, bounds: dict | None = None, required_share: float = 0.9) -> DataFrame:
    """(id, route, errors) per row: documents that break the schema which most of them follow are ``rejected``.

    Errors read ``invalid_json``; ``missing:<path>`` for a leaf path that at
    least ``required_share`` of the documents have; ``type:<path>`` for another
    type than the commonest there, JSON null aside; and ``bound:<path>`` for a
    number outside ``bounds``, which maps paths to (lowest, highest).  NULL
    documents pass.  Equal texts are judged once, by their digest.
    """
    docs = df.select(id_col, col, F.md5(col).alias("_doc"))
    leaves = materialize(X.flatten_json(docs, "_doc", col), new_run_dir(df.sparkSession, "json-leaves"))
    is_invalid = F.col("type") == "invalid"
    documents = docs.filter(F.col(col).isNotNull()).count() - leaves.filter(is_invalid).count()
    types = leaves.filter(~is_invalid).groupBy("path", "type").agg(F.count(F.lit(1)).alias("n"))
    known = F.when(F.col("type") != "null", F.struct("n", "type"))
    paths = types.groupBy("path").agg(F.sum("n").alias("present"), F.max(known)["type"].alias("usual"), F.count(known).alias("types"))
    # no more paths than an average document has leaves, over the share
    required = [r["path"] for r in paths.filter(F.col("present") >= required_share * documents).select("path").collect()]
    # only paths of several types can hold a wrong one
    mixed = paths.filter("types > 1").select("path", "usual")
    outside = F.lit(False)
    for path, (low, high) in (bounds or {}).items():
        x = F.col("value").try_cast("double")
        broken = (x < low if low is not None else F.lit(False)) | (x > high if high is not None else F.lit(False))
        outside = outside | ((F.col("path") == path) & (F.col("type") == "number") & broken)
    error = lambda kind, when: F.collect_set(F.when(when, F.concat(F.lit(f"{kind}:"), "path")))
    judged = (leaves.join(mixed, "path", "left").groupBy("_doc")
              .agg(F.max(is_invalid).alias("invalid"), F.collect_set(F.when(F.col("path").isin(required), F.col("path"))).alias("present"),
                   F.array_sort(F.concat(error("type", (F.col("type") != F.col("usual")) & ~F.col("type").isin("null", "invalid")),
                                         error("bound", outside))).alias("broken")))
    wanted = F.array(*map(F.lit, sorted(required))).cast("array<string>")
    none = F.array().cast("array<string>")
    missing = F.transform(F.array_except(wanted, F.coalesce("present", none)), lambda p: F.concat(F.lit("missing:"), p))
    errors = (F.when(F.col(col).isNull(), none).when(F.col("invalid"), F.array(F.lit("invalid_json")))
              .otherwise(F.concat(missing, F.coalesce("broken", none))))
    return (docs.join(judged, "_doc", "left").withColumn("errors", errors)
            .select(id_col, F.when(F.size("errors") > 0, "rejected").otherwise("valid").alias("route"), "errors"))


def validate_event_props(spark: SparkSession, root: str) -> DataFrame:
    """Infer a table-wide schema for event properties, then reject rows breaking it or ``PROPERTY_BOUNDS``."""
    return validated_json(read_table(spark, root, "events", ["event_id", "props"], spread=True), "event_id", "props", PROPERTY_BOUNDS)


#: Tables of free text, with their id and text columns.
TEXT_TABLES = {"documents": ("doc_id", "text"), "incident_reports": ("report_id", "body")}


def extract_document_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Every e-mail address, URL and IPv4 address in documents and incident reports, with its position."""
    out = None
    for table, (id_col, col) in TEXT_TABLES.items():
        found = X.match_positions(read_table(spark, root, table, [id_col, col], spread=True), id_col, col)
        found = found.select(F.lit(table).alias("table_name"), F.col(id_col).alias("doc_id"), "kind", "position", "match")
        out = found if out is None else out.unionByName(found)
    return out


def converted_payloads(df: DataFrame, id_col: str = "line_id", col: str = "value") -> DataFrame:
    """JSON text of each payload: as-is JSON, the event XML as an object, or CSV fields as an array."""
    v = F.col(col)
    parsed = F.try_parse_json(v)
    is_json = parsed.isNotNull() & X.variant_kind(parsed).isin("object", "array")
    ev = L.parse_event_xml(v)
    xml_json = F.to_json(F.struct(ev["provider"].alias("provider"), ev["event_id"].alias("event_id"),
                                  ev["time_text"].alias("event_time"), ev["channel"].alias("channel"),
                                  ev["computer"].alias("computer"), ev["data"].alias("data")),
                         {"ignoreNullFields": "false"})
    is_csv = (v != "") & ~v.contains("\n") & ~v.contains("\r")
    fmt = (F.when(is_json, "json").when(ev["ok"], "xml").when(is_csv, "csv").otherwise("none"))
    out = df.select(id_col, v.alias("_v"), fmt.alias("format"), xml_json.alias("_x"))
    js = (F.when(F.col("format") == "json", F.col("_v")).when(F.col("format") == "xml", F.col("_x"))
          .when(F.col("format") == "csv", F.to_json(X.csv_fields(F.col("_v")))))
    return out.select(id_col, "format", js.alias("json"))


def convert_windows_events_to_json(spark: SparkSession, root: str) -> DataFrame:
    return converted_payloads(read_table(spark, root, "log_lines", ["line_id", "value"], spread=True))


def pseudonymized(df: DataFrame, salt: str = "test-salt") -> DataFrame:
    """Salted email hash, last-name initial, trimmed upper-case country and month of subscription."""
    email = F.lower(trim_unicode(F.col("email")))
    last = trim_unicode(F.col("last_name"))
    initial = F.upper(F.substring(last, 1, 1))
    return df.select("contact_id",
                     F.when(email != "", F.sha2(F.concat(F.lit(salt), email), 256)).alias("email_hash"),
                     F.when(initial != "", initial).alias("last_initial"),
                     F.upper(trim_unicode(F.col("country"))).alias("country"),
                     F.trunc(F.to_date("subscribed_at"), "month").alias("subscribed_month"))


def pseudonymize_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Write only the pseudonymized table; raw names and emails are never selected into it."""
    out = pseudonymized(read_table(spark, root, "contacts", ["contact_id", "email", "last_name", "country", "subscribed_at"]))
    written, _ = publish(out, "contacts_pseudonymized", route_col=None)
    return written


#: Columns of a sign-up that name a person.
PERSONAL_FIELDS = ["first_name", "last_name", "email", "phone"]


def encrypt_customer_fields(spark: SparkSession, root: str, key: str = "0123456789abcdef0123456789abcdef") -> DataFrame:
    """Sign-ups with their personal fields encrypted, as written; ``decrypt_column`` with the same key reads them.

    Every cell gets a nonce of its own, so equal values can't be told from
    their texts.  The default key is for trials.  A key shows in Spark's query
    plans and event log, so keep those as safe as the key.
    """
    out = protect_columns(read_table(spark, root, "customer_records"), {c: ("encrypt", key) for c in PERSONAL_FIELDS})
    written, _ = publish(out, "customers_encrypted", route_col=None)
    return written


DIFF_COLUMNS = ["first_name", "last_name", "email", "company", "country"]


def cell_changes(before: DataFrame, after: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """(key, column_name, before, after) for every cell that differs; NULL equals NULL."""
    b = before.select(key, *[F.col(c).alias(f"b_{c}") for c in cols])
    a = after.select(key, *[F.col(c).alias(f"a_{c}") for c in cols])
    joined = b.join(a, key, "full")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"b_{c}").cast("string").alias("before"),
                               F.col(f"a_{c}").cast("string").alias("after")) for c in cols])
    return (joined.select(key, F.explode(cells).alias("x")).select(key, "x.*")
            .filter(~F.col("before").eqNullSafe(F.col("after"))))


def contact_changes(raw: DataFrame) -> DataFrame:
    """Changelog of the casing normalization.  Both sides are projections of the
    same row, so the log is one scan with no join."""
    rules = contact_case_exprs()
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("before"), rules[c].alias("after"))
                      for c in DIFF_COLUMNS])
    return (raw.select("contact_id", F.explode(cells).alias("x")).select("contact_id", "x.*")
            .filter(~F.col("before").eqNullSafe(F.col("after"))))


def apply_changes(table: DataFrame, changes: DataFrame, key: str, side: str = "after") -> DataFrame:
    """Replay a changelog: set each logged cell to its ``after`` (or ``before``) value."""
    patch = changes.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("column_name", side))).alias("_p"))
    cols = [c for c in table.columns if c != key]
    joined = table.join(patch, key, "left")
    return joined.select(key, *[F.when(F.map_contains_key(F.coalesce("_p", F.create_map().cast("map<string,string>")), c),
                                       F.col("_p")[c]).otherwise(F.col(c)).alias(c) for c in cols])


def diff_contact_cleaning(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "contacts", ["contact_id", *DIFF_COLUMNS])
    return contact_changes(raw)


PSEUDONYMIZE_CONTACTS_SQL = f"""
SELECT contact_id,
       CASE WHEN {trim_unicode_sql('email')} <> '' THEN sha256('test-salt' || lower({trim_unicode_sql('email')})) END AS email_hash,
       CASE WHEN upper(substr({trim_unicode_sql('last_name')}, 1, 1)) <> ''
            THEN upper(substr({trim_unicode_sql('last_name')}, 1, 1)) END AS last_initial,
       upper({trim_unicode_sql('country')}) AS country,
       CAST(date_trunc('month', subscribed_at) AS DATE) AS subscribed_month
FROM contacts
"""


def _title_sql(c: str) -> str:
    return (f"array_to_string(list_transform(string_split({c}, ' '), "
            "lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ')")


DIFF_CONTACT_CLEANING_SQL = "\nUNION ALL\n".join(
    f"SELECT contact_id, '{c}' AS column_name, {c} AS before, {e} AS after FROM contacts WHERE {c} IS DISTINCT FROM {e}"
    for c, e in [("first_name", _title_sql("first_name")), ("last_name", _title_sql("last_name")),
                 ("email", "lower(email)"), ("company", _title_sql("company")), ("country", "upper(country)")])

REFERENCE_SQL = {"pseudonymize_contacts": PSEUDONYMIZE_CONTACTS_SQL, "diff_contact_cleaning": DIFF_CONTACT_CLEANING_SQL}
