"""From raw documents to packed training sequences.

``run`` applies the stages in order.  Each takes (spark, docs, root), where
root is the folder of <table>.parquet files, and returns the documents it kept;
the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.disclosure import protect_documents
from sluice.llm.membership import without_listed
from sluice.llm.packing import pack_documents
from sluice.llm.quality import score_quality
from sluice.llm.queries import quality_model, vocabulary
from sluice.llm.shingle_join import link_similar_texts
from sluice.sources.tables import materialize, new_run_dir, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    model = quality_model(docs, read_table(spark, root, "labels", ["doc_id", "quality"]))
    return score_quality(docs, model).filter("score >= 0.5").drop("score")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near copies: the one with the smallest id."""
    groups = link_similar_texts(docs, words=5, percent=80)
    return without_listed(docs, "doc_id", groups.filter("doc_id <> component_id").select("doc_id"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes personal data out of the texts."""
    columns = docs.columns
    return protect_documents(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs the texts into token sequences."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("personal data", remove_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table; what a stage keeps is written before the next one reads it."""
    docs = read_table(spark, root, "documents")
    run_dir = new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, root), f"{run_dir}/stage-{k}")
    return docs
