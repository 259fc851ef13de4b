"""Payload conversion: HTML to text, URLs to parts, JSON to leaf rows, and
format detection.  Everything but the JSON flattener is built-in expressions;
the flattener walks documents of any depth in Arrow batches (``mapInPandas``).
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import squish

TAG_RUN = r"<[^>]*>"
ENTITY_TOKENS = r"&(?:amp|lt|gt|quot|#39|#[0-9]+|#[xX][0-9a-fA-F]+);|[^&]+|&"
# Named entities decoded, with their characters.
NAMED_ENTITIES = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'"}
MAX_CODE_POINT = 0x10FFFF

# Python helpers here run inside tasks; ship them by value so workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _code_point(n: Column) -> Column:
    safe = F.when((n >= 0) & (n <= MAX_CODE_POINT), n).otherwise(F.lit(0xFFFD))
    return F.decode(F.unhex(F.lpad(F.hex(safe), 8, "0")), "UTF-32")


def decode_entities(c: Column) -> Column:
    """Decode the five named entities and numeric (decimal, hex) references in one pass."""
    def token(t):
        out = F.when(F.lit(False), F.lit(None).cast("string"))
        for ent, ch in NAMED_ENTITIES.items():
            out = out.when(t == ent, F.lit(ch))
        dec = F.regexp_extract(t, r"^&#0*([0-9]+);\z", 1)
        hexa = F.regexp_extract(t, r"^&#[xX]0*([0-9a-fA-F]+);\z", 1)
        out = out.when(dec != "", _code_point(F.when(F.length(dec) <= 7, dec.cast("bigint")).otherwise(F.lit(-1))))
        out = out.when(hexa != "", _code_point(F.when(F.length(hexa) <= 6, F.conv(hexa, 16, 10).cast("bigint"))
                                               .otherwise(F.lit(-1))))
        return out.otherwise(t)

    decoded = F.array_join(F.transform(F.regexp_extract_all(c, F.lit(ENTITY_TOKENS), 0), token), "")
    return F.when(c.contains("&"), decoded).otherwise(c)


def html_text(c: Column) -> Column:
    """Drop every '<...>' run, decode entities, collapse white space."""
    return squish(decode_entities(F.regexp_replace(c, TAG_RUN, "")))


TITLE = r"(?is)<title(?:\s[^>]*)?>(.*?)</title>"


def html_title(c: Column) -> Column:
    return F.when(c.rlike(TITLE), html_text(F.regexp_extract(c, TITLE, 1)))


def slug(c: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(F.lower(c), "[^a-z0-9]+", "-"), "^-+|-+$", "")


def query_map(q: Column) -> Column:
    """Decoded query parameters; the first value of a repeated key wins."""
    pairs = F.filter(F.split(q, "&"), lambda p: p != "")
    entries = F.transform(pairs, lambda p: F.struct(
        F.try_url_decode(F.substring_index(p, "=", 1)).alias("k"),
        F.when(p.contains("="), F.try_url_decode(F.regexp_extract(p, "^[^=]*=(.*)$", 1))).otherwise(F.lit("")).alias("v")))
    entries = F.filter(entries, lambda e: e["k"].isNotNull())
    keys = F.array_distinct(F.transform(entries, lambda e: e["k"]))
    values = F.transform(keys, lambda k: F.element_at(F.filter(entries, lambda e: e["k"] == k), 1)["v"])
    return F.when(q.isNotNull(), F.map_from_arrays(keys, values))


def url_parts(url: Column) -> list[Column]:
    return [F.try_parse_url(url, F.lit("PROTOCOL")).alias("scheme"),
            F.lower(F.try_parse_url(url, F.lit("HOST"))).alias("host"),
            F.try_parse_url(url, F.lit("PATH")).alias("path"),
            query_map(F.try_parse_url(url, F.lit("QUERY"))).alias("query")]


# --- JSON leaves ----------------------------------------------------------------

LEAF_SCHEMA = "path string, type string, value string"


class Number(str):
    """A JSON number as written, so that no digit is lost."""


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _json_type(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, Number):
        return "number"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array"


def _storable(text: str) -> str:
    """Half of a surrogate pair has no UTF-8 form; U+FFFD stands in for it."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _compact(v) -> str:
    text = json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return text if text.isascii() or _storable(text) == text else json.dumps(v, separators=(",", ":"))


JSON_SPACE = re.compile(r"[ \t\n\r]*")
JSON_NUMBERS = {"parse_int": Number, "parse_float": Number, "parse_constant": _refuse}


def nested_json(text: str):
    """``json.loads`` for documents nested deeper than it goes: open containers wait in a list, not on the call stack."""
    scalar = json.JSONDecoder(**JSON_NUMBERS).scan_once
    skip = lambda at: JSON_SPACE.match(text, at).end()
    whole: list = []
    # expected: an item or the end of a container that was just opened ("first"), an item ("item"), or what follows one ("more")
    inside, expected, at = [whole], "item", skip(0)
    while at < len(text):
        c, holder = text[at], inside[-1]
        if len(inside) > 1 and expected != "item" and c == ("}" if isinstance(holder, dict) else "]"):
            inside.pop()
            expected, at = "more", skip(at + 1)
            continue
        if expected == "more":
            if c != "," or len(inside) == 1:
                break
            expected, at = "item", skip(at + 1)
            continue
        key = None
        if isinstance(holder, dict):
            if c != '"':
                break
            key, at = scalar(text, at)
            at = skip(at)
            if text[at:at + 1] != ":":
                break
            at = skip(at + 1)
            c = text[at:at + 1]
        if c in ("{", "["):
            value, at, expected = ({} if c == "{" else []), at + 1, "first"
            inside.append(value)
        else:
            try:
                value, at = scalar(text, at)
            except StopIteration:
                break
            expected = "more"
        if isinstance(holder, dict):
            holder[key] = value
        else:
            holder.append(value)
        at = skip(at)
    if at < len(text) or len(inside) > 1 or expected != "more":
        raise ValueError("not JSON")
    return whole[0]


def json_leaves(text: str):
    """(path, type, compact JSON value) for every leaf of a JSON document, however deep."""
    try:
        try:
            doc = json.loads(text, **JSON_NUMBERS)
        except RecursionError:
            doc = nested_json(text)
    except ValueError:
        return [(None, "invalid", None)]
    # a step is its text, the step before it and whether the path is still empty; only leaves spell out their path
    out, stack = [], [(("", None, True), doc)]
    while stack:
        step, v = stack.pop()
        if isinstance(v, dict) and v:
            for k in reversed(list(v)):
                stack.append(((k if step[2] else f".{k}", step, step[2] and not k), v[k]))
        elif isinstance(v, list) and v:
            for i in range(len(v) - 1, -1, -1):
                stack.append(((f"[{i}]", step, False), v[i]))
        else:
            parts = []
            while step:
                parts.append(step[0])
                step = step[1]
            out.append((_storable("".join(reversed(parts))), _json_type(v), v if isinstance(v, Number) else _compact(v)))
    return out


def flatten_json(df: DataFrame, id_col: str, col: str) -> DataFrame:
    """One row per JSON leaf: (id, path, type, value); NULL documents give no rows."""
    id_type = df.schema[id_col].dataType.simpleString()

    def leaves(batches):
        for pdf in batches:
            rows = [(i, *leaf) for i, t in zip(pdf[id_col], pdf[col]) if t is not None for leaf in json_leaves(t)]
            yield pd.DataFrame(rows, columns=[id_col, "path", "type", "value"])

    return df.select(id_col, col).mapInPandas(leaves, f"{id_col} {id_type}, {LEAF_SCHEMA}")


def variant_kind(v: Column) -> Column:
    """JSON type name of a variant value: string, number, boolean, null, object or array."""
    s = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None)).when(F.is_variant_null(v), "null")
            .when(s.startswith("OBJECT"), "object").when(s.startswith("ARRAY"), "array")
            .when(s == "STRING", "string").when(s == "BOOLEAN", "boolean").otherwise("number"))


# --- CSV fields -----------------------------------------------------------------

# Stands for a comma between fields while a line is taken apart.
FIELD_END = "\uffff"
# Stand for that character, and for the one they begin with, where the line holds them itself.
SPARED = [("\ufffe", "\ufffe0"), (FIELD_END, "\ufffe1")]


def csv_fields(c: Column) -> Column:
    """Comma-separated fields, honoring double quotes; quoted fields are unquoted.

    Every second stretch between double quotes is quoted, so a line is read once, whatever its length.
    """
    def unquote(f):
        for own, spare in reversed(SPARED):
            f = F.replace(f, F.lit(spare), F.lit(own))
        quoted = f.rlike(r'(?s)^".*"\z')
        inner = F.regexp_replace(F.regexp_extract(f, r'(?s)^"(.*)"\z', 1), '""', '"')
        return F.when(quoted, inner).otherwise(f)

    for own, spare in SPARED:
        c = F.replace(c, F.lit(own), F.lit(spare))
    marked = F.transform(F.split(c, '"', -1), lambda s, i: F.when(i % 2 == 0, F.translate(s, ",", FIELD_END)).otherwise(s))
    return F.transform(F.split(F.array_join(marked, '"'), FIELD_END, -1), unquote)


def unarchive(df: DataFrame, col: str, fmt: str) -> DataFrame:
    """One row per element of a packed payload: ``json_array``, ``json_map``, ``lines`` or ``csv``.

    Adds ``position`` (from 0), ``key`` (json_map only) and ``item``.  A payload
    that does not parse stays as one row with ``item`` NULL and ``_error`` set.
    """
    v = F.col(col)
    if fmt == "json_array":
        parsed = F.from_json(v, "array<string>")
    elif fmt == "json_map":
        m = F.from_json(v, "map<string,string>")
        parsed = F.when(m.isNotNull(), F.arrays_zip(F.map_keys(m).alias("k"), F.map_values(m).alias("v")))
    elif fmt == "lines":
        parsed = F.split(v, "\n", -1)
    elif fmt == "csv":
        parsed = F.transform(F.split(v, "\n", -1), lambda line: F.to_json(csv_fields(line)))
    else:
        raise ValueError(f"unknown format {fmt!r}")
    staged = df.withColumn("_items", parsed)
    staged = staged.withColumn("_error", F.when(v.isNotNull() & F.col("_items").isNull(), F.lit(f"not {fmt}")))
    out = staged.select("*", F.posexplode_outer("_items").alias("position", "_item"))
    if fmt == "json_map":
        out = out.withColumn("key", F.col("_item.k")).withColumn("item", F.col("_item.v"))
    else:
        out = out.withColumn("item", F.col("_item"))
    return out.drop("_items", "_item")


def extract_patterns(df: DataFrame, col: str, patterns: dict[str, str]) -> DataFrame:
    """One row per match of each named regex, left to right: (pattern, match_index from 1, match)."""
    found = F.array(*[F.struct(F.lit(name).alias("pattern"), F.regexp_extract_all(F.col(col), F.lit(rx), 0).alias("m"))
                      for name, rx in patterns.items()])
    per = df.select("*", F.explode(found).alias("_f"))
    return per.select(*df.columns, F.col("_f.pattern").alias("pattern"),
                      F.posexplode(F.col("_f.m")).alias("_pos", "match")).withColumn(
        "match_index", F.col("_pos") + 1).drop("_pos")


# --- match positions --------------------------------------------------------------

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}")
URL = re.compile(r"https?://[!#-;=?-~]+", re.ASCII | re.IGNORECASE)
IPV4 = re.compile(r"(?<![0-9])(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])")


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, found from their @ so that long words without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def find_urls(text: str) -> Iterator[tuple[int, int]]:
    """Web addresses without the punctuation that follows them in a sentence."""
    for m in URL.finditer(text):
        begin = m[0].index("//") + 2
        kept = begin + len(m[0][begin:].rstrip(".,;:!?)"))
        if kept > begin:
            yield m.start(), m.start() + kept


def find_ipv4(text: str) -> Iterator[tuple[int, int]]:
    return (m.span() for m in IPV4.finditer(text) if all(int(n) < 256 for n in m[0].split(".")))


FINDERS = {"email": find_emails, "url": find_urls, "ipv4": find_ipv4}


def match_positions(df: DataFrame, id_col: str, col: str, finders: dict[str, Callable[[str], Iterator[tuple[int, int]]]] = FINDERS) -> DataFrame:
    """(id, kind, position, match) for everything the finders see in ``col``; positions count code points from 1.

    Finders take a text and give start and end of each match.  Spark's own
    functions return matches without their place, so this runs in Arrow batches.
    """
    id_type = df.schema[id_col].dataType.simpleString()

    def search(batches):
        for pdf in batches:
            rows = [(i, kind, a + 1, t[a:b]) for i, t in zip(pdf[id_col], pdf[col]) if t
                    for kind, find in finders.items() for a, b in find(t)]
            yield pd.DataFrame(rows, columns=[id_col, "kind", "position", "match"])

    return df.select(id_col, col).filter(F.col(col).isNotNull()).mapInPandas(search, f"{id_col} {id_type}, kind string, position int, match string")


def normalize_timestamps(c: Column, grain: str | None = None) -> Column:
    """Mixed epoch numbers (seconds, milliseconds, microseconds by digit count) and ISO-8601
    text with an offset or 'Z', as UTC instants, optionally truncated to ``grain``."""
    digits = c.rlike(r"^-?[0-9]{1,19}\z")
    n = c.try_cast("bigint")
    size = F.length(F.regexp_replace(c, "^-", ""))
    epoch = (F.when(size <= 11, F.timestamp_seconds(n)).when(size <= 14, F.timestamp_millis(n))
             .otherwise(F.timestamp_micros(n)))
    iso = F.coalesce(F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")),
                     F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX")))
    ts = F.when(digits, epoch).otherwise(iso)
    return F.date_trunc(grain, ts) if grain else ts
