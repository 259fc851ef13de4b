"""Removal of personal data and of the terms that give it away.

Addresses and numbers are found by pattern.  A word can reveal such an entity
even where the entity itself is removed, so co-occurrence over the whole corpus
estimates how much a nearby word tells about it: the smoothed pointwise mutual
information of word and entity, as a share of the information in the entity.
Words above the threshold are removed from the documents that hold the entity.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from sluice.llm.membership import mark_likely, only_listed
from sluice.sources.tables import materialize, new_run_dir

KINDS = ("email", "ip", "card", "phone")
#: What stands in for a removed span.
GENERALISED = {"email": "<EMAIL>", "ip": "<IP>", "card": "<CARD>", "phone": "<PHONE>", "term": "<TERM>"}

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = regex.compile(r"\p{L}{2,}")

SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())]))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their @ so that long words cost no more than short ones."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def luhn(digits: str) -> bool:
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def entity_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every address and number, by kind and then position."""
    found = [("email", a, b) for a, b in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def near_words(text: str, start: int, end: int) -> list[str]:
    """Lower-case words of ``text[start:end]``, without those that its edges cut."""
    return [m[0].lower() for m in WORD.finditer(text, start, end)
            if not (m.start() == start > 0 and text[start - 1].isalpha() or m.end() == end < len(text) and text[end].isalpha())]


def contexts(text: str, spans: list[tuple[str, int, int]], near: int) -> list[dict]:
    """Each (word, entity) pair of a text once, with a digest of all words around the entity as its passage."""
    around: dict[str, list[str]] = {}
    for kind, a, b in spans:
        words = around.setdefault(f"{kind}:{text[a:b].lower()}", [])
        words += [*near_words(text, max(0, a - near), a), "", *near_words(text, b, min(len(text), b + near)), ""]
    found = []
    for entity, words in around.items():
        digest = hashlib.blake2b(" ".join(words).encode("utf-8", "surrogatepass"), digest_size=8).digest()
        passage = int.from_bytes(digest, "little", signed=True)
        found += [{"term": t, "entity": entity, "passage": passage} for t in dict.fromkeys(words)]
    return found


def words_of_texts(docs: DataFrame, copied: DataFrame) -> DataFrame:
    """(term, texts): in how many distinct texts each word stands; ``copied`` lists the hashes of texts with copies."""
    marked = mark_likely(docs.select("text", F.xxhash64("text").alias("_hash")), "_hash", copied, "_copied")
    once = marked.filter("not _copied").select("text").unionByName(marked.filter("_copied").select("text").distinct())
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    return once.select(F.explode(words).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("texts"))


def disclosing_terms(docs: DataFrame, near: int, threshold: float, doubt: float) -> DataFrame:
    """(doc_id, terms): the words to remove from each document.

    The chance of the entity where the word stands is smoothed by ``doubt`` rows
    in which the entity is as frequent as anywhere.  So one document can be
    evidence, for a word that hardly stands elsewhere, once there are enough
    texts to tell that (270 by default).  Copies of a passage, and of a text,
    count once.
    """
    run_dir = new_run_dir(docs.sparkSession, "disclosure")
    docs = docs.filter(F.col("text").isNotNull())

    def look(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("term", pa.string()), ("entity", pa.string()), ("passage", pa.int64())]))
        for batch in batches:
            found = [contexts(t, entity_spans(t), near) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("hash"), pa.array(found, kind)], ["doc_id", "hash", "pairs"])

    pairs = (may_hold_entities(docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("hash")), True)
             .mapInArrow(look, "doc_id long, hash long, pairs array<struct<term:string,entity:string,passage:long>>")
             .select("doc_id", "hash", F.inline("pairs")))
    pairs = materialize(pairs, f"{run_dir}/pairs")
    texts = materialize(docs.groupBy(F.xxhash64("text").alias("hash")).agg(F.count(F.lit(1)).alias("copies")), f"{run_dir}/texts")
    rows = float(max(2, texts.count()))
    together = (pairs.filter("term <> ''").select("term", "entity", "passage", "hash").distinct().groupBy("term", "entity")
                .agg(F.countDistinct("passage").alias("both"), F.count(F.lit(1)).alias("both_texts")))
    together = materialize(together.withColumn("_term", F.xxhash64("term")), f"{run_dir}/together")

    # (chance of the entity where the word stands) >= (chance anywhere) ** (1 - threshold) is the score passing the threshold
    given = lambda both, elsewhere, chance: (both + doubt * chance) / (both + F.greatest(elsewhere, F.lit(0)) + doubt)
    # words too common to reveal even the rarest entity go first, as they stand near very many
    most = together.groupBy("term").agg(F.max("both").alias("most"), F.max("both_texts").alias("most_texts"))
    rare = (most.join(words_of_texts(docs, texts.filter("copies > 1").select("hash")), "term", "left")
            .withColumn("texts", F.coalesce("texts", "most_texts"))
            .filter(given(F.col("most"), F.col("texts") - F.col("most_texts"), F.lit(1.0)) >= rows ** (threshold - 1)))
    rare = materialize(rare.select("term", "texts"), f"{run_dir}/rare")
    holding = pairs.select("doc_id", "entity", "passage").distinct()
    entities = materialize(holding.groupBy("entity").agg(F.countDistinct("passage").alias("passages"), F.count(F.lit(1)).alias("docs")),
                           f"{run_dir}/entities")
    chance = F.col("passages") / rows
    revealing = (only_listed(together, "_term", rare.select(F.xxhash64("term"))).join(rare, "term").join(entities, "entity")
                 .filter((chance < 1) & (given(F.col("both"), F.col("texts") - F.col("both_texts"), chance) >= F.pow(chance, F.lit(1 - threshold))))
                 .select("term", "entity", "docs"))
    revealing = materialize(revealing, f"{run_dir}/revealing")
    return materialize(occurring_terms(docs, pairs, revealing, entities), f"{run_dir}/terms")


def occurring_terms(docs: DataFrame, pairs: DataFrame, revealing: DataFrame, entities: DataFrame, parts: int = 32) -> DataFrame:
    """(doc_id, terms): words of each document that reveal one of its own entities.

    Entities with over a thousandth of all rows are fewer than 1000; what reveals
    them is repeated for each of ``parts`` parts of their documents.
    """
    common = F.col("docs") > (entities.agg(F.sum("docs")).first()[0] or 0) / 1000 + 1
    holding = (pairs.select("doc_id", "entity").distinct()
               .join(F.broadcast(entities.filter(common).select("entity", F.lit(parts).alias("parts"))), "entity", "left")
               .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1)))).drop("parts"))
    revealing = revealing.select("term", "entity", F.explode(F.when(common, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))).alias("part"))
    own = only_listed(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", holding.select("doc_id"))
    words = own.select("doc_id", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("term")).withColumn("_term", F.xxhash64("term"))
    words = (only_listed(words, "_term", revealing.select(F.xxhash64("term"))).select("doc_id", "term")
             .unionByName(pairs.select("doc_id", "term")).distinct())
    return (words.join(holding, "doc_id").join(revealing, ["term", "entity", "part"])
            .groupBy("doc_id").agg(F.collect_set("term").alias("terms")))


def may_hold_entities(docs: DataFrame, yes: bool) -> DataFrame:
    """The documents that hold a digit or an @, or all others; only the former can hold an entity."""
    holds = F.coalesce(F.col("text").rlike("[0-9@]"), F.lit(False))
    return docs.filter(holds if yes else ~holds)


def remove_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span generalised to its kind; of overlapping spans the first and longest counts."""
    out, at = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= at:
            out += [text[at:a], GENERALISED[kind]]
            at = b
        elif b > at:
            at = b
    return "".join([*out, text[at:]])


def protect_documents(docs: DataFrame, near: int = 100, threshold: float = 0.9, doubt: float = 0.75) -> DataFrame:
    """``docs`` with personal data removed from ``text``, and ``spans`` telling what was found where.

    Spans are (kind, start, end) in code points of the original text, by kind
    and position; kind ``term`` marks words that reveal an entity.  A column
    ``spans`` of the input is replaced, all others stay.  NULL texts stay NULL
    and have no spans; every row gives one row.
    """
    docs = docs.drop("spans")
    terms = disclosing_terms(docs, near, threshold, doubt).withColumnRenamed("doc_id", "_doc").withColumnRenamed("terms", "_terms")
    schema = StructType([*docs.schema.fields, StructField("spans", SPANS)])

    def sanitise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            texts, spans = [], []
            for text, listed in zip(batch.column("text").to_pylist(), batch.column("_terms").to_pylist()):
                found = entity_spans(text)
                if listed:
                    listed = set(listed)
                    inside = [s[1:] for s in found]
                    found += [("term", *m.span()) for m in WORD.finditer(text) if m[0].lower() in listed
                              and not any(a < m.end() and m.start() < b for a, b in inside)]
                texts.append(remove_spans(text, found))
                spans.append([dict(zip(("kind", "start", "end"), s)) for s in found])
            columns = {n: batch.column(n) for n in batch.schema.names} | {"text": pa.array(texts, pa.string()), "spans": pa.array(spans, kind)}
            yield pa.RecordBatch.from_arrays([columns[f.name] for f in schema], [f.name for f in schema])

    held = mark_likely(may_hold_entities(docs, True), "doc_id", terms.select("_doc"), "_likely")
    listed = held.filter("_likely").drop("_likely")
    listed = listed.join(terms, listed["doc_id"] == terms["_doc"], "left").drop("_doc")
    held = listed.unionByName(held.filter("not _likely").drop("_likely").withColumn("_terms", F.lit(None).cast("array<string>")))
    held = held.mapInArrow(sanitise, schema)
    return held.unionByName(may_hold_entities(docs, False).withColumn("spans", F.array().cast(SPANS)))
