"""Word and shingle hashes of many texts at once, and grouped reading of sorted batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that near values spread over the whole range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_STEP, _BACK)):
            steps = np.full(n + n // 4, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def word_hashes(texts: list[str | None], table: bytes | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and where each text's words begin (one more entry for the end).

    Words are runs of characters other than ASCII white space; A-Z count as a-z.
    ``table`` replaces bytes of the UTF-8 texts first, see ``bytes.translate``.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass").translate(table).lower() for t in texts]
    data = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    forward, back = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * forward[:len(data)], dtype=np.uint64, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))
    offsets = np.cumsum([1] + [len(r) + 1 for r in raw])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words.

    A text of fewer words gives one shingle, its whole word sequence; a text
    without words gives an empty set.
    """
    hashes, at = word_hashes(texts)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        runs = runs * _STEP + hashes[k:k + len(runs)]
    runs = mix(runs)
    out = []
    for lo, hi in zip(at[:-1].tolist(), at[1:].tolist()):
        if hi - lo >= words:
            out.append(np.unique(runs[lo:hi - words + 1]))
        elif hi > lo:
            whole = np.full(1, hi - lo, np.uint64)
            for k in range(lo, hi):
                whole = whole * _STEP + hashes[k:k + 1]
            out.append(mix(whole))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def text_slices(texts: list[str | None], limit: int = 1 << 21) -> Iterator[slice]:
    """Cut a batch into slices of about ``limit`` characters, one long text at least."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= limit:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def text_batches(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts of about ``limit`` bytes of text, one long text at least."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def sorted_groups(batches: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The runs of equal ``key`` in batches sorted by it, each as one frame."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1][key].iloc[0] != keys[0]:
            yield pd.concat(held)
            held = []
        bounds = [0, *cuts.tolist(), len(batch)]
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            if hi < len(batch):
                part = batch.iloc[lo:hi]
                yield pd.concat([*held, part]) if held else part
                held = []
            else:
                held.append(batch.iloc[lo:hi])
    if held:
        yield pd.concat(held)
