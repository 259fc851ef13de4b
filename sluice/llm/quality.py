"""Quality classifier: a linear hinge-loss model over n-gram indicators scaled by naive Bayes.

Each text is the set of its byte trigrams, hashed, and of marks for how often
its word 4-grams repeat.  An indicator weighs as much as its log-count ratio
between the two classes, counted over all labelled texts.  Dual coordinate
descent then fits the model on a bounded sample of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sluice.llm.shingles import text_slices, word_hashes

#: Hashed trigrams, then the marks for repetition.
TRIGRAMS, MARKS = 1 << 16, 32
FEATURES = TRIGRAMS + MARKS


def indicators(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted n-gram indicators of each text."""
    hashes, at = word_hashes(texts)
    grams = np.zeros(max(0, len(hashes) - 3), np.uint64)
    for k in range(4):
        grams = grams * np.uint64(31) + hashes[k:k + len(grams)]
    present = np.zeros(TRIGRAMS, bool)
    out = []
    for text, lo, hi in zip(texts, at[:-1].tolist(), at[1:].tolist()):
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
        codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1) >> 16 if len(data) > 2 else data
        present[codes] = True
        found = np.flatnonzero(present)
        present[codes] = False
        out.append(np.concatenate((found, TRIGRAMS + np.array(repetition_marks(grams[lo:max(lo, hi - 3)]), np.int64))))
    return out


def repetition_marks(grams: np.ndarray) -> list[int]:
    """Marks for the share of repeated 4-grams, in steps, and for the count of the commonest one."""
    if not len(grams):
        return [0]
    ranked = np.sort(grams)
    first = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1], [True])))
    repeated = 1 - (len(first) - 1) / len(grams)
    most = int(np.diff(first).max())
    return [*range(1, 2 + int(repeated * 10)), *range(12, 12 + min(18, most.bit_length()))]


def class_counts(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Texts with each indicator, by label; and texts by label."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, FEATURES + 1), np.int64)
        for batch in batches:
            texts, labels = batch.column("text").to_pylist(), batch.column("label").to_pylist()
            for part in text_slices(texts):
                for label, found in zip(labels[part], indicators(texts[part])):
                    sums[label, found] += 1
                    sums[label, FEATURES] += 1
        some = np.flatnonzero(sums.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sums[0, some]), pa.array(sums[1, some])], ["feature", "low", "high"])

    rows = (labelled.mapInArrow(count, "feature long, low long, high long")
            .groupBy("feature").agg(F.sum("low"), F.sum("high")).collect())
    sums = np.zeros((2, FEATURES + 1), np.int64)
    for feature, low, high in rows:
        sums[:, feature] = low, high
    return sums[:, :FEATURES], sums[:, FEATURES]


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """log of the smoothed share of each indicator in class 1 over that in class 0."""
    shares = (counts + 1.0) / (counts + 1.0).sum(1, keepdims=True)
    return np.log(shares[1] / shares[0])


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, copies: np.ndarray, scale: np.ndarray, cost: float = 1.0,
              passes: int = 15, seed: int = 7) -> np.ndarray:
    """Weights per indicator and a bias, by dual coordinate descent; rows count with unit length.

    Each row stands for as many as ``copies`` says.  The classes weigh the same in total, so that a rare one isn't given up.
    """
    signs = np.where(labels == 1, 1.0, -1.0)
    totals = np.where(labels == 1, copies[labels == 1].sum(), copies[labels == 0].sum())
    upper = 0.5 * copies / totals * cost * len(rows)
    values = [scale[r] / max(1e-12, np.sqrt((scale[r] ** 2).sum())) for r in rows]
    weights, bias, alpha = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            step = min(max(alpha[i] - gradient / 2, 0.0), upper[i]) - alpha[i]
            if step:
                alpha[i] += step
                weights[rows[i]] += step * signs[i] * values[i]
                bias += step * signs[i]
    return np.append(weights, bias)


def train_quality(labelled: DataFrame, sample_rows: int = 8000) -> tuple[np.ndarray, np.ndarray]:
    """(scale, weights) from rows of text and label 0 or 1.

    The log-count ratios cover all rows.  The model is fitted on about
    ``sample_rows`` distinct ones, drawn by a hash of the text; one with more
    copies is likelier drawn, and stands for them all.  With one class only, or none, every text scores as that class, or 0.5.
    """
    labelled = labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label")).filter("label in (0, 1)")
    counts, totals = class_counts(labelled)
    scale = log_count_ratios(counts)
    if not totals.all():
        return scale, np.append(np.zeros(FEATURES), float(totals[1] > 0) - float(totals[0] > 0))
    share = min(1.0, sample_rows / totals.sum())
    labelled = labelled.withColumn("hash", F.xxhash64("text"))
    chosen = (labelled.groupBy("hash", "label").agg(F.count(F.lit(1)).alias("copies"))
              .filter(F.pmod("hash", F.lit(1 << 20)) < F.floor(F.col("copies") * share * (1 << 20)) + 1))
    drawn = labelled.join(F.broadcast(chosen), ["hash", "label"]).select("text", "label", "copies").distinct()

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.astype("<i4").tobytes() for x in indicators(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("copies"), pa.array(found, pa.binary())], ["label", "copies", "found"])

    rows = drawn.mapInArrow(describe, "label int, copies long, found binary").collect()
    rows.sort(key=lambda r: (r["label"], bytes(r["found"]), r["copies"]))
    copies = np.maximum([r["copies"] for r in rows], 1 / share)
    return scale, fit_hinge([np.frombuffer(r["found"], "<i4") for r in rows], np.array([r["label"] for r in rows]), copies, scale)


def score_quality(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1, higher for likelier label 1; 0.5 lies on the model's boundary.

    NULL and empty texts are scored by what an empty text shows.  Other columns stay; a ``score``
    column of the input is replaced.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scale, weights = shared.value
        squares, products, bias = scale ** 2, scale * weights[:-1], weights[-1]
        for batch in batches:
            texts, scores = batch.column("text").to_pylist(), []
            for part in text_slices(texts):
                for found in indicators(texts[part]):
                    margin = products[found].sum() / max(1e-12, np.sqrt(squares[found].sum())) + bias
                    scores.append(1 / (1 + np.exp(-4 * margin)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
