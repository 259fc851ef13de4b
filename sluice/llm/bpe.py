"""Byte-level BPE encoding and decoding of whole texts, long ones in overlapping chunks.

Encoding first splits a text into pre-tokens and merges bytes only inside
them.  A text longer than a chunk is cut into overlapping chunks that are
pre-tokenised in parallel, each from its own first character.  The split
pattern never looks back, so from the first boundary that two neighbours share
in their overlap they agree; the text is cut there and its pieces are encoded
in parallel.  Decoding concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from sluice.llm.shingles import text_batches
from sluice.sources.tables import materialize, new_run_dir

#: Split pattern of the vocabularies that this module reads.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A boundary this near to the end of a chunk may be an effect of the cut.
EDGE = 8
#: White-space runs of this length are encoded apart; the pattern matcher recurses over longer ones.
LONG_BLANK = regex.compile(r"\p{White_Space}{100000,}")


@functools.lru_cache(maxsize=4)
def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    """The vocabulary of a rank file: one line per token, base64 bytes and rank."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(ranks_path, pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of one text; names of special tokens are ordinary text."""
    if len(text) < 100_000:
        return encoding.encode_ordinary(text)
    ids: list[int] = []
    at = 0
    for run in LONG_BLANK.finditer(text):
        # the last blank belongs to what follows
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at:run.start()])
        ids += encoding._encode_single_piece(text[run.start():end].encode())
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


def decode(encoding: tiktoken.Encoding, ids: bytes) -> bytes:
    """The bytes that packed ids stand for; they need not be valid UTF-8."""
    return encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist())


def encode_texts(docs: DataFrame, ranks_path: str, chunk_chars: int = 1 << 15, overlap: int = 1024, decoded: bool = False) -> DataFrame:
    """(doc_id, ids) for every row; ids is binary, see ``pack_ids``.

    ``decoded`` adds the bytes that the ids stand for, as ``decode_ids`` does, in the same pass.
    A NULL or empty text has no ids.  Repeated rows and rows without doc_id
    give one result each; further columns are ignored.  A text whose chunks
    share no boundary, such as one endless word, is encoded in one piece.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    long = F.char_length("text") > chunk_chars + overlap
    key_type = docs.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {key_type}, ids binary{', decoded binary' if decoded else ''}"

    def finished(encoding: tiktoken.Encoding, doc_id: pa.Array, ids: list[bytes]) -> pa.RecordBatch:
        columns = {"doc_id": doc_id, "ids": pa.array(ids, pa.binary())}
        if decoded:
            columns["decoded"] = pa.array([decode(encoding, i) for i in ids], pa.binary())
        return pa.RecordBatch.from_pydict(columns)

    def encode_whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in text_batches(batches):
            yield finished(encoding, batch.column("doc_id"), [pack_ids(encode(encoding, t)) for t in batch.column("text").to_pylist()])

    def encode_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in text_batches(batches):
            ids = [pack_ids(encode(encoding, t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in ("doc_id", "row", "part")), pa.array(ids, pa.binary())],
                                             ["doc_id", "row", "part", "ids"])

    def join_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in batches:
            for i in range(batch.num_rows):
                yield finished(encoding, batch.column("doc_id")[i:i + 1], [b"".join(batch.column("ids")[i].as_py())])

    short = docs.filter(~long).mapInArrow(encode_whole, result)
    pieces = _stitched_pieces(docs.filter(long), key_type, chunk_chars, overlap)
    encoded = (pieces.repartition("row", "part")
               .mapInArrow(encode_pieces, f"doc_id {key_type}, row long, part int, ids binary")
               .groupBy("row").agg(F.first("doc_id").alias("doc_id"),
                                   F.sort_array(F.collect_list(F.struct("part", "ids")))["ids"].alias("ids")))
    return short.unionByName(encoded.select("doc_id", "ids").mapInArrow(join_pieces, result))


def boundaries(text: str) -> list[int]:
    """Where the pre-tokens of a text begin."""
    return [m.start() for m in regex.finditer(PRE_TOKEN, text)]


def _stitched_pieces(docs: DataFrame, key_type: str, chunk_chars: int, overlap: int) -> DataFrame:
    """(doc_id, row, part, text): long texts cut at true pre-token boundaries."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            names = ["doc_id", "row", "part", "chunk"]
            for i, text in enumerate(batch.column("text").to_pylist()):
                starts = range(0, len(text) - overlap, chunk_chars)
                chunks = [text[s:s + chunk_chars + overlap] for s in starts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("doc_id")[i].as_py()] * len(chunks), batch.schema.field("doc_id").type),
                     pa.array([batch.column("row")[i].as_py()] * len(chunks), pa.int64()),
                     pa.array(range(len(chunks)), pa.int32()), pa.array(chunks, pa.string())], names)

    def pre_tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Boundaries in the overlaps with the chunk before and the one after, as offsets in the overlap."""
        for batch in text_batches(batches, "chunk"):
            heads, tails = [], []
            for text in batch.column("chunk").to_pylist():
                found = boundaries(text)
                heads.append([b for b in found if b < overlap - EDGE])
                tails.append([b - chunk_chars for b in found if chunk_chars <= b < len(text) - EDGE])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(heads, pa.list_(pa.int32())), pa.array(tails, pa.list_(pa.int32()))],
                [*batch.schema.names, "head", "tail"])

    parts = f"doc_id {key_type}, row long, part int, chunk string"
    chunks = (docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(cut, parts)
              .repartition("row", "part").mapInArrow(pre_tokenise, f"{parts}, head array<int>, tail array<int>"))
    chunks = materialize(chunks, new_run_dir(docs.sparkSession, "chunks"))
    in_order, whole = Window.partitionBy("row").orderBy("part"), Window.partitionBy("row")
    cuts = (chunks.select("row", "part", "head", "tail")
            .withColumn("next", F.lead("head").over(in_order))
            .withColumn("stop", F.array_min(F.array_intersect("tail", "next")))
            .withColumn("start", F.lag("stop").over(in_order))
            .withColumn("apart", F.min(F.col("next").isNull() | F.col("stop").isNotNull()).over(whole))
            .select("row", "part", "start", "stop", "apart", F.col("next").isNull().alias("last")))
    ready = chunks.drop("head", "tail").join(cuts, ["row", "part"])
    begin = F.coalesce("start", F.lit(0))
    length = F.when(F.col("last"), F.char_length("chunk")).otherwise(F.lit(chunk_chars) + F.col("stop")) - begin
    cut_apart = ready.filter("apart").select("doc_id", "row", "part", F.substring("chunk", begin + 1, length).alias("text"))
    own = F.when(F.col("last"), F.col("chunk")).otherwise(F.substring("chunk", F.lit(1), F.lit(chunk_chars)))
    together = (ready.filter("not apart").groupBy("row")
                .agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.struct("part", own.alias("own"))))["own"].alias("all"))
                .select("doc_id", "row", F.lit(0).alias("part"), F.concat_ws("", "all").alias("text")))
    return cut_apart.unionByName(together)


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``decoded``, the bytes that the packed ``ids`` stand for; they need not be valid UTF-8."""
    schema = StructType([*encoded.schema.fields, StructField("decoded", BinaryType())])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in text_batches(batches, "ids"):
            found = [decode(encoding, ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(add, schema)
