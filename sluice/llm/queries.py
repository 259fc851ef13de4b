"""Jobs over the training-data tables: each applies one operator to a whole table.

All take (spark, root), where root is the folder of <table>.parquet files, and
return a DataFrame.  Vocabulary files lie in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.bpe import encode_texts
from sluice.llm.conversations import format_conversations
from sluice.llm.disclosure import KINDS, protect_documents
from sluice.llm.inner_product import largest_products
from sluice.llm.licenses import find_licenses
from sluice.llm.main_text import extract_main_text, with_length
from sluice.llm.manifest import fold, prove_rows, row_digest
from sluice.llm.membership import only_listed
from sluice.llm.nearest import nearest_vectors
from sluice.llm.packing import pack_documents
from sluice.llm.quality import score_quality, train_quality
from sluice.llm.secrets import KINDS as SECRET_KINDS
from sluice.llm.secrets import find_secrets
from sluice.llm.shingle_join import link_similar_texts
from sluice.llm.whitening import whiten
from sluice.sources.tables import read_table


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def search_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest vectors by cosine for every 50th vector."""
    vectors = read_table(spark, root, "embeddings", ["vec_id", "embedding"])
    return nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def search_largest_products(spark: SparkSession, root: str) -> DataFrame:
    """The 20 largest inner products for every 20th vector, over components in 64ths."""
    steps = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(64 * x.cast("double"))))
    vectors = read_table(spark, root, "embeddings", ["vec_id", "embedding"]).select("vec_id", steps.alias("vector"))
    return largest_products(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, never used for training."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1


def quality_model(docs: DataFrame, labels: DataFrame) -> tuple:
    """Trained on all labelled documents that aren't held out."""
    labels = labels.filter("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("label"))
    texts = only_listed(docs.select("doc_id", "text").filter(~held_out(F.col("doc_id"))), "doc_id", labels.select("doc_id"))
    return train_quality(texts.join(labels.hint("merge"), "doc_id"))


def score_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    model = quality_model(docs, read_table(spark, root, "labels", ["doc_id", "quality"]))
    held = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    return (score_quality(docs, model)
            .select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def format_chats(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation that isn't the beginning of a longer one, as one training text."""
    return format_conversations(read_table(spark, root, "conversations", ["conv_id", "turn", "role", "text"]))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes for every document."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    return encode_texts(read_table(spark, root, "documents", ["doc_id", "text"]), ranks, decoded=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def extract_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return with_length(extract_main_text(read_table(spark, root, "pages", ["page_id", "url", "html"])))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data: counts per kind and all spans."""
    return span_digest(protect_documents(read_table(spark, root, "documents", ["doc_id", "text"])), KINDS)


def span_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Spans per kind, a digest of all spans of these kinds, and all spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *(F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in kinds),
                        F.sha2(listed(of_kind(*kinds)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def pack_training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token sequences of at most 2048 ids."""
    return pack_documents(read_table(spark, root, "documents", ["doc_id", "text"]), vocabulary("byte_bpe_50k.tiktoken"))


def link_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return link_similar_texts(read_table(spark, root, "documents", ["doc_id", "text"]), words=3, percent=90)


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License statements in every document."""
    return find_licenses(read_table(spark, root, "documents", ["doc_id", "text"]))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the 8 strongest components, over entries in 1024ths; one row per component.

    Entries beyond 2**42 count as 2**42.  ``deviation`` is NULL where a long can't hold it.
    """
    step = lambda x: F.when(F.abs(x) < float("inf"), F.floor(F.greatest(F.least(1024 * x, F.lit(2.0 ** 52)), F.lit(-2.0 ** 52))) + 100_000)
    steps = F.transform("embedding", lambda x: step(x.cast("double")))
    white = whiten(read_table(spark, root, "embeddings", ["vec_id", "embedding"]).select("vec_id", steps.alias("vector")), components=8)
    rows = white.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error",
                        F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds credentials: counts per kind and all spans."""
    return span_digest(find_secrets(read_table(spark, root, "documents", ["doc_id", "text"])), SECRET_KINDS)


def verify_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Digest, proof and roots of every document, and whether the proof exposes a changed text.

    Every fifth document by hash is checked with its text in lower case.
    """
    docs = read_table(spark, root, "documents", ["doc_id", "source", "lang", "n_chars", "text"])
    digest = lambda text: row_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), text)
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    rows = docs.select("doc_id", "source", digest(F.col("text")).alias("digest"), F.when(changed, digest(lowered)).alias("changed"))
    proved = prove_rows(rows, group="source", key="doc_id").withColumn("folded_root", fold(F.coalesce("changed", "digest"), F.col("proof")))
    siblings = F.array_join(F.transform("proof", lambda p: F.concat(p["left"], p["right"])), "")
    return proved.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
