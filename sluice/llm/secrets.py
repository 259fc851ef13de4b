"""Search for credentials by pattern and by the formats that known credentials have.

Three patterns find credentials for sure: values assigned to a telling name,
access keys and long hexadecimal strings.  What they find in the corpus serves as
labelled examples.  For each kind an automaton is inferred: a prefix tree of
the examples whose states are merged as long as their next characters are
statistically alike.  It tells how likely a string is in that format.  Every
other long string of the corpus is then scored; it counts as a credential
where a format explains it far better than the automaton of ordinary strings.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import re
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.shingles import text_slices

KINDS = ("assign", "access", "hex")
#: Names the automaton of strings that no pattern finds.
PLAIN = "plain"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings worth scoring: at least twelve characters that credentials are made of, letters and digits among them.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.=-]{10,}[A-Za-z0-9+/_=-]")
LETTER, DIGIT = re.compile(r"[A-Za-z]"), re.compile(r"[0-9]")
#: Number of characters that a credential is made of, and an end.
SYMBOLS = 70


def class_of(c: str) -> str:
    return "digit" if c.isdigit() else "lower" if c.islower() else "upper" if c.isupper() else "sign" if c else "end"


class Automaton:
    """States with transitions by character; ``counts`` holds how often each was taken, '' for an end."""

    def __init__(self, values: Iterable[str] = ()):
        self.moves: list[dict[str, int]] = [{}]
        self.counts: list[dict[str, int]] = [{}]
        for value in values:
            state = 0
            for c in value:
                self.counts[state][c] = self.counts[state].get(c, 0) + 1
                if c not in self.moves[state]:
                    self.moves[state][c] = len(self.moves)
                    self.moves.append({})
                    self.counts.append({})
                state = self.moves[state][c]
            self.counts[state][""] = self.counts[state].get("", 0) + 1

    def shares(self, state: int) -> tuple[int, dict[str, float]]:
        """Visits of a state, and how often each character and each class of characters comes next."""
        count = self.counts[state]
        total = sum(count.values())
        found = {c: n / total for c, n in count.items()}
        for c, n in count.items():
            found[class_of(c)] = found.get(class_of(c), 0.0) + n / total
        return total, found

    def distance(self, state: int, shares: dict[str, float]) -> float:
        own = self.shares(state)[1]
        return sum(abs(own.get(c, 0.0) - shares.get(c, 0.0)) for c in {**own, **shares})

    def alike(self, one: int, other: int, doubt: float) -> bool:
        """Whether what comes next is as frequent in both states, within Hoeffding's bound, and so on below them."""
        width = math.sqrt(0.5 * math.log(2 / doubt))
        pairs = [(one, other)]
        while pairs:
            a, b = pairs.pop()
            (all_a, of_a), (all_b, of_b) = self.shares(a), self.shares(b)
            bound = width * (all_a ** -0.5 + all_b ** -0.5)
            if any(abs(of_a.get(c, 0.0) - of_b.get(c, 0.0)) > bound for c in {**of_a, **of_b}):
                return False
            pairs += [(self.moves[a][c], below) for c, below in self.moves[b].items() if c in self.moves[a]]
        return True

    def absorb(self, one: int, other: int) -> None:
        """Adds the tree below ``other`` to ``one``."""
        pairs = [(one, other)]
        while pairs:
            a, b = pairs.pop()
            for c, n in self.counts[b].items():
                self.counts[a][c] = self.counts[a].get(c, 0) + n
            for c, below in self.moves[b].items():
                if c in self.moves[a]:
                    pairs.append((self.moves[a][c], below))
                else:
                    self.moves[a][c] = below

    def merged(self, doubt: float) -> Automaton:
        """Settles the states from the start on: each new one joins the nearest settled one like it."""
        settled = [0]
        waiting = True
        while waiting:
            waiting = next(((s, c, t) for s in settled for c, t in sorted(self.moves[s].items()) if t not in settled), None)
            if waiting:
                state, c, new = waiting
                # few visits are like much; the nearest state of all is the best guess then
                shares = self.shares(new)[1]
                like = sorted((self.distance(s, shares), s) for s in settled)
                like = next((s for _, s in like if self.alike(s, new, doubt)), None)
                if like is None:
                    settled.append(new)
                else:
                    self.moves[state][c] = like
                    self.absorb(like, new)
        small, place = Automaton(), {s: i for i, s in enumerate(settled)}
        small.moves = [{c: place[t] for c, t in self.moves[s].items()} for s in settled]
        small.counts = [self.counts[s] for s in settled]
        return small


class Format:
    """Scores strings by a merged automaton: the bits needed to spell them out, fewer for likelier ones."""

    def __init__(self, moves: list[dict[str, int]], counts: list[dict[str, int]], support: float = 0.0):
        """Steps that fewer than ``support`` examples took don't count."""
        self.steps, self.ends, self.other = [], [], []
        for move, count in zip(moves, counts):
            move = {c: s for c, s in move.items() if count[c] >= support}
            rare = math.log2(2 * sum(count.values()) + 1)
            bits = {c: rare - math.log2(2 * n) for c, n in count.items()}
            # a character that never stood here goes the way of the commonest one of its class
            known = {class_of(c): (rare, s) for c, s in sorted(move.items(), key=lambda x: count[x[0]])}
            self.steps.append(known | {c: (bits[c], s) for c, s in move.items()})
            self.ends.append(bits.get("", rare))
            self.other.append(rare + math.log2(SYMBOLS))

    def bits(self, value: str, strict: bool = True) -> float:
        """A class of characters that never stood in its place is out of format; unless ``strict``, anything may follow it."""
        used, state = 0.0, 0
        for i, c in enumerate(value):
            steps = self.steps[state]
            step = steps.get(c) or steps.get(class_of(c))
            if step is None:
                return math.inf if strict else used + self.other[state] + (len(value) - i) * math.log2(SYMBOLS)
            used += step[0]
            state = step[1]
        return used + self.ends[state]


def sure_spans(text: str) -> list[tuple[int, str, int, str]]:
    """(start, kind, end, credential) of all pattern matches, by position and kind."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return [(a, KINDS[k], b, value) for a, k, b, value in sorted(found)]


def other_strings(text: str, sure: list[tuple[int, str, int, str]]) -> Iterator[tuple[int, int]]:
    """Long strings of ``text`` that touch none of the matches."""
    at = 0
    ends = sorted((a, b) for a, _, b, _ in sure)
    for m in CANDIDATE.finditer(text):
        if not (DIGIT.search(m[0]) and LETTER.search(m[0])):
            continue
        while at < len(ends) and ends[at][1] <= m.start():
            at += 1
        if all(a >= m.end() or b <= m.start() for a, b in ends[at:at + len(KINDS)]):
            yield m.span()


def example_strings(docs: DataFrame, examples: int, longest: int) -> DataFrame:
    """(kind, value): up to ``examples`` distinct strings of each kind, drawn by hash from the whole corpus.

    Each task keeps only the smallest hashes it meets, so little is shuffled.
    """
    digest = lambda value: int.from_bytes(hashlib.blake2b(value.encode(), digest_size=7).digest(), "little")

    def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn: dict[str, dict[str, int]] = {kind: {} for kind in (*KINDS, PLAIN)}
        for batch in batches:
            texts = batch.column("text")
            for text in texts.to_pylist():
                sure = sure_spans(text or "")
                values = [(kind, value) for _, kind, _, value in sure]
                values += [(PLAIN, text[a:b]) for a, b in other_strings(text or "", sure)]
                for kind, value in values:
                    if len(value) <= longest and value not in drawn[kind]:
                        drawn[kind][value] = digest(value)
                for kind, held in drawn.items():
                    if len(held) > 4 * examples:
                        drawn[kind] = dict(heapq.nsmallest(examples, held.items(), key=lambda x: x[1]))
        rows = [(kind, value, h) for kind, held in drawn.items() for value, h in heapq.nsmallest(examples, held.items(), key=lambda x: x[1])]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string()),
                                          pa.array([r[2] for r in rows], pa.int64())], ["kind", "value", "hash"])

    return docs.select("text").mapInArrow(draw, "kind string, value string, hash long").distinct()


def learn_formats(docs: DataFrame, examples: int = 2000, longest: int = 200, doubt: float = 0.05) -> dict[str, Format]:
    """The format of each kind with at least ten examples, and that of ordinary strings.

    An automaton is inferred from ``examples`` distinct strings of at most
    ``longest`` characters per kind; ``doubt`` is the chance of telling two like
    states apart.  Ordinary strings may include a few credentials that no pattern
    finds, so what is seen in under 2 percent of them isn't ordinary.
    """
    def infer(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows.sort_values(["hash", "value"])["value"][:examples]
        found = Automaton(values).merged(doubt)
        return pd.DataFrame({"kind": [rows["kind"].iloc[0]], "examples": [len(values)], "moves": [[list(m.items()) for m in found.moves]],
                             "counts": [[list(c.items()) for c in found.counts]]})

    pairs = "array<array<struct<c:string,n:int>>>"
    found = example_strings(docs, examples, longest).groupBy("kind").applyInPandas(infer, f"kind string, examples int, moves {pairs}, counts {pairs}")
    states = lambda column: [{p["c"]: p["n"] for p in state} for state in column]
    return {r["kind"]: Format(states(r["moves"]), states(r["counts"]), 0.02 * r["examples"] if r["kind"] == PLAIN else 0.0)
            for r in found.filter(f"examples >= 10 or kind = '{PLAIN}'").collect()}


def find_secrets(docs: DataFrame, margin: float = 24.0, **learning) -> DataFrame:
    """(doc_id, spans) for every row: where credentials stand in ``text``.

    Spans are (kind, start, end) in code points by start and kind.  Kinds
    ``assign``, ``access`` and ``hex`` are pattern matches; ``like_assign`` and so
    on are strings that the format of that kind explains in ``margin`` bits less
    than the ordinary one.  NULL and empty texts have no spans; repeated
    rows and rows without doc_id give one row each; further columns are ignored.
    ``learning`` goes to ``learn_formats``.
    """
    formats = docs.sparkSession.sparkContext.broadcast(learn_formats(docs, **learning))
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {f"like_{k}": f for k, f in formats.value.items() if k != PLAIN}
        plain = formats.value.get(PLAIN)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in text_slices(texts):
                spans = []
                for text in texts[part]:
                    sure = sure_spans(text or "")
                    found = [(a, KINDS.index(kind), kind, b) for a, kind, b, _ in sure]
                    for a, b in other_strings(text or "", sure) if plain and kinds else ():
                        usual = plain.bits(text[a:b], strict=False)
                        bits, kind = min((f.bits(text[a:b]), k) for k, f in kinds.items())
                        if usual - bits >= margin:
                            found.append((a, len(KINDS), kind, b))
                    spans.append([{"kind": kind, "start": a, "end": b} for a, _, kind, b in sorted(found)])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[part.start:part.stop], pa.array(spans, span)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")
