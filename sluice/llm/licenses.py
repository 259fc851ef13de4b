"""License statements in texts, found by patience alignment with known wordings.

Words that occur once in both a text and a wording anchor the alignment; the
longest run of anchors in the same order in both holds, and the gaps between
them are aligned in the same way.  The share of a wording that is matched is its
coverage.
"""

from __future__ import annotations

import bisect
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.shingles import text_slices, word_hashes

#: Terms that the BSD licenses share, and the disclaimer after them.
BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: {Redistributions of source code} must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
    ARE DISCLAIMED."""
#: GNU licenses by name, with the versions there are.
GNU = {"gpl": ("GNU General Public License", "1 2 3"), "lgpl": ("GNU Lesser General Public License", "2.1 3"),
       "agpl": ("GNU Affero General Public License", "3")}
#: Creative Commons licenses by their short and their full names.
CREATIVE_COMMONS = {"by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nd": "Attribution-NoDerivatives",
                    "by-nc": "Attribution-NonCommercial", "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
                    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives"}

#: Wordings by license; white space, case and punctuation don't matter.  Words in braces tell a license from its
#: relatives: a statement must hold them, side by side.
WORDINGS = {
    "all-rights-reserved": "All rights reserved.",
    "apache-1.1": "Licensed under the {Apache} Software License, {Version 1.1}.",
    "apache-2.0": "Licensed under the {Apache} License, {Version 2.0}.",
    "apache-2.0-notice": """Licensed under the {Apache} License, {Version 2.0} (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0.
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.""",
    "apache-2.0-text": "{Apache License} {Version 2.0}, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    "bsd-2-clause": "Licensed under the {BSD 2-Clause} License.",
    "bsd-2-clause-text": f"{BSD_TERMS} {BSD_DISCLAIMER}",
    "bsd-3-clause": "Licensed under the {BSD 3-Clause} License.",
    "bsd-3-clause-text": f"""{BSD_TERMS} {{Neither the name}} of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission. {BSD_DISCLAIMER}""",
    "bsl-1.0-notice": "Distributed under the {Boost Software License}, {Version 1.0}.",
    "cc0-1.0": "Licensed under {CC0 1.0}.",
    "cc0-1.0-notice": """To the extent possible under law, the author has {waived all copyright} and related or neighboring rights
        to this work.""",
    "cc0-1.0-text": "{CC0 1.0 Universal} Public Domain Dedication",
    "epl-1.0-notice": "made available under the terms of the {Eclipse Public License} {v1.0}",
    "epl-2.0-notice": "made available under the terms of the {Eclipse Public License} {2.0}",
    "isc-notice": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "mit": "Released under the {MIT} License.",
    "mit-licensed": "Licensed under the {MIT} License.",
    "mit-notice": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    "mpl-1.1-notice": """The contents of this file are subject to the {Mozilla Public License} {Version 1.1} (the "License"); you may
        not use this file except in compliance with the License.""",
    "mpl-2.0-notice": """This Source Code Form is subject to the terms of the {Mozilla Public License}, {v. 2.0}. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "unlicense-text": """This is free and unencumbered software released into the {public domain}. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means.""",
    "zlib-text": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
        liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for
        any purpose, including commercial applications, and to alter it and redistribute it freely""",
}
for _short, (_name, _versions) in GNU.items():
    for _version in _versions.split():
        _license = f"{_short}-{_version if '.' in _version else _version + '.0'}"
        WORDINGS |= {
            _license: f"This work is licensed under the {{{_name}}}, {{version {_version}}}.",
            f"{_license}-notice": f"""This program is free software: you can redistribute it and/or modify it under the terms of the {{{_name}}}
                as published by the Free Software Foundation, either {{version {_version}}} of the License, or (at your option) any
                later version.""",
            f"{_license}-text": f"{{{_name}}} {{Version {_version}}} Copyright (C) Free Software Foundation, Inc.",
        }
for _short, _name in CREATIVE_COMMONS.items():
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        WORDINGS |= {
            f"cc-{_short}-{_version}": f"Licensed under {{CC {_short} {_version}}}.",
            f"cc-{_short}-{_version}-notice": f"This work is licensed under a Creative Commons {{{_name} {_version}}} International License.",
        }
#: Punctuation as white space.
PLAIN = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def plain_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes as in ``word_hashes``, with punctuation read as white space."""
    return word_hashes(texts, PLAIN)


class Wording(NamedTuple):
    """Word hashes of a wording, those of its phrases in braces, and the words of which a statement holds one."""

    words: np.ndarray
    phrases: list[np.ndarray]
    telling: np.ndarray


def read_wording(text: str, least: float) -> Wording:
    phrases = [p for p in (plain_words([t])[0] for t in re.findall(r"\{(.*?)\}", text, re.DOTALL)) if len(p)]
    return Wording(plain_words([text])[0], phrases, telling_words(text, least))


def phrase_places(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where ``phrase`` begins in ``words``."""
    at = np.flatnonzero(words[:max(0, len(words) - len(phrase) + 1)] == phrase[0])
    for k in range(1, len(phrase)):
        at = at[words[at + k] == phrase[k]]
    return at


def rising_run(values: list[int]) -> list[int]:
    """Positions of the longest increasing subsequence."""
    tails, at, before = [], [], []
    for i, v in enumerate(values):
        k = bisect.bisect_left(tails, v)
        before.append(at[k - 1] if k else -1)
        tails[k:k + 1], at[k:k + 1] = [v], [i]
    run, i = [], at[-1] if at else -1
    while i >= 0:
        run.append(i)
        i = before[i]
    return run[::-1]


def aligned(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Matched positions of two word lists, in order."""
    found, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: j for j, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        anchors = [(i, place[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in place]
        if not anchors:
            # only repeated words are left: the rarest common one, where it first occurs
            common = [w for w in in_a if w in in_b]
            if not common:
                continue
            word = min(common, key=lambda w: (in_a[w] * in_b[w], a.index(w, a0)))
            anchors = [(a.index(word, a0), b.index(word, b0))]
        run = [anchors[i] for i in rising_run([j for _, j in anchors])]
        found += run
        for (i, j), (k, m) in zip([(a0 - 1, b0 - 1), *run], [*run, (a1, b1)]):
            todo.append((i + 1, k, j + 1, m))
    return sorted(found)


def telling_words(text: str, least: float) -> np.ndarray:
    """Words of a wording, long ones first as the rarer; a match of ``least`` of it can't miss them all."""
    hashes = plain_words([text])[0]
    lengths = [len(w) for w in text.encode().translate(PLAIN).split()]
    order = np.argsort(-np.array(lengths), kind="stable")
    return np.unique(hashes[order[:len(hashes) - int(np.ceil(least * len(hashes))) + 1]])


def tightened(words: list[int], pairs: list[tuple[int, int]], wording: list[int]) -> list[tuple[int, int]]:
    """The same match with its words as near to each other as the text has them."""
    places = [i for i, _ in pairs]
    for k in range(len(pairs) - 2, -1, -1):
        places[k] = max(i for i in range(places[k], places[k + 1]) if words[i] == wording[pairs[k][1]])
    for k in range(1, len(pairs)):
        places[k] = next(i for i in range(places[k - 1] + 1, places[k] + 1) if words[i] == wording[pairs[k][1]])
    return [(i, j) for i, (_, j) in zip(places, pairs)]


def matches(words: list[int], wording: list[int], start: int, end: int, need: int) -> Iterator[list[tuple[int, int]]]:
    """Matches of at least ``need`` words around ``words[start:end]``, which widens as long as that adds words."""
    n = len(wording)
    align = lambda a, b: [(a + i, j) for i, j in aligned(words[a:b], wording)]
    pairs = align(start, end)
    while start > 0 or end < len(words):
        wide = max(0, start - n), min(len(words), end + n)
        more = align(*wide)
        if len(more) <= len(pairs):
            break
        (start, end), pairs = wide, more
    todo = [(start, end, pairs)]
    while todo:
        start, end, pairs = todo.pop()
        if len(pairs) >= need:
            pairs = tightened(words, pairs, wording)
            yield pairs
            for a, b in ((start, pairs[0][0]), (pairs[-1][0] + 1, end)):
                if b - a >= need:
                    todo.append((a, b, align(a, b)))


def statements(words: np.ndarray, wordings: dict[str, Wording], least: float) -> list[tuple[str, int, int, float]]:
    """(license, first word, word after the last, coverage) of each statement; where some overlap, the one of most words."""
    found, text = set(), words.tolist()
    for name, (wording, phrases, telling) in wordings.items():
        places = [phrase_places(words, p) for p in phrases]
        if not all(map(len, places)):
            continue
        told = np.concatenate(([0], np.cumsum(np.isin(words, telling))))
        n, need = len(wording), int(np.ceil(least * len(wording)))
        hits = np.concatenate(([0], np.cumsum(np.isin(words, wording))))
        # windows only tell where to look: any passage up to three times as long as the wording lies whole in one
        starts = np.arange(0, max(1, len(words)), n)
        ends = np.minimum(starts + 4 * n, len(words))
        full = (hits[ends] - hits[starts] >= need) & (told[ends] > told[starts])
        for start, end in zip(starts[full].tolist(), ends[full].tolist()):
            for pairs in matches(text, wording.tolist(), start, end, need):
                a, b = pairs[0][0], pairs[-1][0] + 1
                firsts = [np.searchsorted(at, a) for at in places]
                if all(k < len(at) and at[k] + len(p) <= b for k, at, p in zip(firsts, places, phrases)):
                    found.add((-len(pairs), -len(pairs) / n, b - a, a, b, name))
    # none of the kept ones overlap, so in order of their places only the next on either side can be in the way
    kept: list[tuple[int, int, str, float]] = []
    for _, coverage, _, a, b, name in sorted(found):
        at = bisect.bisect_left(kept, (a,))
        if (at == 0 or kept[at - 1][1] <= a) and (at == len(kept) or b <= kept[at][0]):
            kept.insert(at, (a, b, name, -coverage))
    return [(name, a, b, coverage) for a, b, name, coverage in kept]


def find_licenses(docs: DataFrame, wordings: dict[str, str] | None = None, coverage: float = 0.8) -> DataFrame:
    """One row per statement found: doc_id, license, start_word, end_word, coverage.

    A statement matches at least ``coverage`` of a wording, and its phrases in braces.  Texts without one,
    NULL and empty texts give no row; repeated rows repeat their statements.
    Other columns are ignored.
    """
    wordings = WORDINGS if wordings is None else wordings
    known = {name: read_wording(text, coverage) for name, text in wordings.items()}
    known = {name: wording for name, wording in known.items() if len(wording.words)}
    # the words that a text must hold, all of them or one, to be worth a look
    needed = {name: (np.unique(np.concatenate(w.phrases)), np.all) if w.phrases else (w.telling, np.any) for name, w in known.items()}
    every = np.unique(np.concatenate([*(words for words, _ in needed.values()), np.zeros(0, np.uint64)]))
    needed = {name: (np.searchsorted(every, words), test) for name, (words, test) in needed.items()}

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, found = [], []
            texts = batch.column("text").to_pylist()
            for part in text_slices(texts):
                words, at = plain_words(texts[part])
                hits = np.flatnonzero(np.isin(words, every))
                holds = np.zeros((len(at) - 1, len(every)), bool)
                holds[np.searchsorted(at, hits, "right") - 1, np.searchsorted(every, words[hits])] = True
                likely: dict[int, dict[str, Wording]] = {}
                for name, (places, test) in needed.items():
                    for i in np.flatnonzero(test(holds[:, places], axis=1)).tolist():
                        likely.setdefault(i, {})[name] = known[name]
                for i, some in sorted(likely.items()):
                    for statement in statements(words[at[i]:at[i + 1]], some, coverage):
                        row.append(part.start + i)
                        found.append(statement)
            columns = list(zip(*found)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int32())), pa.array(columns[0], pa.string()),
                 pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.float64())],
                ["doc_id", "license", "start_word", "end_word", "coverage"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, license string, start_word long, end_word long, coverage double")
