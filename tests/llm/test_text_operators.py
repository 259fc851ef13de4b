"""Text operators against plain versions of themselves, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

from sluice.llm import bpe, conversations, disclosure, licenses, main_text, membership, packing, quality, shingle_join

TEXT = "doc_id long, text string, spans string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def frame(spark, texts, start=0):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts, start)], TEXT)


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 5))) for _ in range(n))


def edited(rng, text, edits):
    parts = text.split(" ")
    for _ in range(edits):
        parts[rng.randrange(len(parts))] = words(rng, 1)
    return " ".join(parts)


def plain_components(texts, k, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("k,percent", [(3, 90), (5, 80), (2, 60)])
def test_shingle_join_finds_every_link(spark, k, percent):
    rng = random.Random(k)
    texts = [None, "", " \n", "One", "one", "two words", "Two  words", "İ word here now", "a b c d e f g h i j k"]
    for n in (9, 12, 30, 60, 150, 400):
        base = words(rng, n)
        texts += [base, base.upper(), *(edited(rng, base, e) for e in range(1, 1 + n // 12)), base + " " + words(rng, n // 10)]
    passage = words(rng, 40)
    texts += [words(rng, 20) + " " + passage + " " + words(rng, 20) for _ in range(10)]
    found = shingle_join.link_similar_texts(frame(spark, texts), k, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == plain_components(texts, k, percent)


def test_shingle_join_cuts_large_cells(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_ROWS", 7)
    rng = random.Random(1)
    base = words(rng, 80)
    texts = [edited(rng, base, rng.randint(0, 4)) for _ in range(60)]
    found = shingle_join.link_similar_texts(frame(spark, texts), 3, 90).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == plain_components(texts, 3, 90)


def test_shingle_join_of_nothing(spark):
    assert shingle_join.link_similar_texts(frame(spark, [])).collect() == []


def test_listed_rows(spark):
    rows, ids = spark.range(5000).toDF("n"), spark.range(0, 5000, 7).toDF("i")
    assert {r.n for r in membership.only_listed(rows, "n", ids).collect()} >= set(range(0, 5000, 7))
    assert sorted(r.n for r in membership.without_listed(rows, "n", ids).collect()) == [i for i in range(5000) if i % 7]


def test_bpe_round_trip_with_chunks(spark):
    rng = random.Random(3)
    texts = [None, "", "a", "<|endoftext|>", "don't  you\n\n 'll 've x'r" * 40, "é ü 漢字 😀 " * 90, " " * 3000 + "x", "z" * 4000,
             *("".join(rng.choice("ab '\n1é!.st") for _ in range(900)) for _ in range(20))]
    encoded = bpe.decode_ids(bpe.encode_texts(frame(spark, texts), RANKS, chunk_chars=128, overlap=64), RANKS).collect()
    encoding = bpe.load_encoding(RANKS)
    assert len(encoded) == len(texts)
    for row in encoded:
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == encoding.encode_ordinary(text)
        assert row["decoded"] == text.encode()


def test_long_white_space_is_encoded():
    encoding = bpe.load_encoding(RANKS)
    for text in (" " * 1_200_000, "a" + "\n" * 1_200_000 + "b"):
        assert encoding.decode_bytes(bpe.encode(encoding, text)).decode() == text


def test_packing_is_gapless_and_tight(spark):
    rng = random.Random(4)
    docs = frame(spark, [None, "", *(words(rng, rng.choice([1, 5, 20, 90, 300])) for _ in range(300))])
    pieces = packing.pack_documents(docs.union(docs.limit(1)), RANKS, capacity=128).toPandas()
    sequences = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert all((s.offset == s.length.cumsum() - s.length).all() and s.length.sum() <= 128 for _, s in sequences)
    rooms = []  # first fit decreasing
    for length in sorted(pieces.length, reverse=True):
        at = next((i for i, room in enumerate(rooms) if room >= length), len(rooms))
        rooms[at:at + 1] = [(rooms[at] if at < len(rooms) else 128) - length]
    assert len(sequences) <= len(rooms)
    sizes = {i: len(bpe.load_encoding(RANKS).encode_ordinary(t or "")) + 1 for i, t, _ in docs.collect()}
    lengths = pieces.drop_duplicates(["doc_id", "piece"]).groupby("doc_id").length.sum().to_dict()
    assert lengths == sizes


def test_crossover_keeps_every_document():
    rng = random.Random(5)
    lengths = [rng.randint(1, 60) for _ in range(400)]
    plan = packing.evolve(lengths, 100, [], 1)
    other = packing.evolve(lengths, 100, [plan], 2)
    child = packing.crossover(plan, other, lengths, 100, rng)
    assert sorted(i for s in child for i in s) == list(range(400))
    assert max(sum(lengths[i] for i in s) for s in child) <= 100


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            twice = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            if (kind == "email" or kind == "ip" and all(int(p) < 256 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and twice % 10 == 0 or kind == "phone" and 9 <= len(digits) <= 15):
                yield kind, *m.span()


def test_entity_spans_equal_the_plain_patterns():
    rng = random.Random(6)
    for _ in range(20_000):
        text = "".join(rng.choice("a1.@+- 9(_5") for _ in range(rng.randint(0, 40)))
        assert disclosure.entity_spans(text) == list(plain_spans(text))


def test_revealing_words_are_removed(spark):
    rng = random.Random(7)
    # invented people and addresses; Zorblatt always stands near one address, in ever new sentences
    texts = [f"{words(rng, 6)} Zorblatt {words(rng, 3)} zo@example.com {words(rng, 5)}" for _ in range(6)]
    texts += [f"{words(rng, 30)} the {words(rng, 3)}" for _ in range(60)] + [None, "", "call +1 (222) 555-0101 now"]
    rows = {r["doc_id"]: r for r in disclosure.protect_documents(frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert "<TERM>" in rows[0]["text"] and "<EMAIL>" in rows[0]["text"] and "Zorblatt" not in rows[0]["text"]
    assert rows[20]["text"] == texts[20] and rows[20]["spans"] == []
    assert rows[66]["text"] is None and rows[68]["text"] == "call <PHONE> now"


def test_documents_lose_only_words_that_they_hold(spark):
    rng = random.Random(8)
    for n in (20, 60):
        # one made-up address in n documents; every four of them share two words beside it
        telling = [[f"{a}x{words(rng, 3)}".replace(" ", "") for a in "qrs"] for _ in range(n // 4)]
        telling = [own for own in telling for _ in range(4)]
        texts = [f"{a} zo@example.com {b} {words(rng, 60)} {c} {c}" for a, b, c in telling] + [f"{words(rng, 30)} the end" for _ in range(400)]
        found = disclosure.disclosing_terms(frame(spark, texts), near=100, threshold=0.9, doubt=0.75).collect()
        held = {r["doc_id"]: set(r["terms"]) for r in found}
        assert all(terms <= set(texts[i].split()) for i, terms in held.items())
        assert all(set(telling[i][:2]) <= held.get(i, set()) for i in range(n)) and max(map(len, held.values())) < 40


def test_words_near_rare_entities_are_removed(spark):
    rng = random.Random(11)
    # invented people and numbers: one in a single text, one in fixed wording, one in copies of a text beside a common word
    texts = [f"{words(rng, 40)} the {words(rng, 20)}" for _ in range(400)]
    texts += [f"the {words(rng, 3)} Quimbly the +1 (222) 555-0102 the"]
    texts += [f"{words(rng, 30)} the call Anna Schmidt at +1 (222) 555-0103 the {words(rng, 30)}" for _ in range(4)]
    texts += ["Vexley asks the office at +1 (222) 555-0104"] * 50 + [f"the office {words(rng, 9)}" for _ in range(30)]
    rows = {r["doc_id"]: r["text"] for r in disclosure.protect_documents(frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert "Quimbly" not in rows[400] and rows[400].startswith("the ")
    assert all("Schmidt" not in rows[i] and " the " in rows[i] for i in range(401, 405))
    assert len({rows[i] for i in range(405, 455)}) == 1 and "Vexley" not in rows[405] and "the office" in rows[405]


def test_quality_on_held_out_texts(spark):
    rng = random.Random(8)
    rows = [(words(rng, 60) if i % 4 else re.sub(" ", "!! ", words(rng, 60)), int(i % 4 > 0)) for i in range(400)]
    rows += [(" ".join(w for w in words(rng, 6).split() for _ in range(12)), 0) for _ in range(60)]
    rng.shuffle(rows)
    model = quality.train_quality(spark.createDataFrame([*rows[:300], (None, 1), ("x", None)], "text string, label int"))
    scored = quality.score_quality(spark.createDataFrame([*rows[300:], (None, -1), ("", -1)], "text string, label int"), model).collect()
    assert all(0 <= r["score"] <= 1 for r in scored) and len(scored) == 162
    assert np.mean([(r["score"] >= 0.5) == r["label"] for r in scored if r["label"] >= 0]) > 0.95


def test_quality_sample_holds_copies_once(spark, monkeypatch):
    rng, fits, fit = random.Random(12), [], quality.fit_hinge
    monkeypatch.setattr(quality, "fit_hinge", lambda rows, labels, copies, scale: fits.append(copies) or fit(rows, labels, copies, scale))
    rows = [(words(rng, 30), i % 2) for i in range(1200)] + [("one text in many copies", 1)] * 600
    quality.train_quality(spark.createDataFrame(rows, "text string, label int"), sample_rows=200)
    assert 80 < len(fits[0]) < 200 and sorted(fits[0])[-2:] == [9, 600]


def test_quality_of_one_class(spark):
    model = quality.train_quality(spark.createDataFrame([("a b", 1)], "text string, label int"))
    assert quality.score_quality(frame(spark, ["c"]), model).first()["score"] > 0.5


PAGE = """<html><head><title>t</title><script>var a="</p>"</script></head><body><header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav>
<div class="cookie notice">We use cookies</div>{}<div id="comments"><p>First! This is a long comment by a reader of the page.</div>
<footer>&copy; someone</footer>"""


@pytest.mark.parametrize("body,text", [
    ("<article><h1>A &amp;  B</h1><p>One<br>two <b>th</b>ree<p>Four &#65;&lt;</article>", "A & B\n\nOne two three\n\nFour A<"),
    ("<div class=story><h2>Head</h2><p>" + "Long text. " * 20 + "</p></div>", "Head\n\n" + ("Long text. " * 20).strip()),
    ("", ""),
])
def test_main_text(body, text):
    assert main_text.main_text(PAGE.format(body)) == text


@pytest.mark.parametrize("wrapper", ['div class="has-sidebar"', 'div id="content-sidebar-wrap"', "form", 'div class="widget"', 'main><div class="widget"'])
def test_wrappers_keep_their_article(wrapper):
    comments = '<div id="comments"><article><p>A reader says something long about the page.</article></div>'
    body = f"<{wrapper}><article><h1>A</h1><p>One two three</p></article>{comments}</{wrapper.split()[0].split('>')[0]}>"
    assert main_text.main_text(PAGE.format(body)) == "A\n\nOne two three"


@pytest.mark.parametrize("part", ["<ul>{}</ul>", "<ol>{}</ol>", "<div><ul>{}</ul></div>"])
def test_short_lists_stay_between_long_paragraphs(part):
    long, items = ("Long text. " * 27).strip(), [f"A short item number {i}" for i in range(9)]
    body = f"<div class=story><p>{long}</p>{part.format(''.join(f'<li>{i}</li>' for i in items))}<p>{long}</p></div>"
    assert main_text.main_text(PAGE.format(body)) == "\n\n".join([long, *items, long])


def test_a_short_article_beats_long_site_text():
    site = "<div><p>" + "All about this site and its many offers. " * 30 + "</p></div>"
    assert main_text.main_text(PAGE.format(f"{site}<article><h1>A</h1><p>One two</p></article>{site}")) == "A\n\nOne two"


def test_short_blocks_stay_between_long_ones():
    long = ("Long text. " * 27).strip()
    body = f"<div><p>{long}</p></div><div><p>Short <a href=x>one</a></p></div><div><a href=y>Next page</a></div><div><p>{long}</p></div>"
    assert main_text.main_text(PAGE.format(body)) == f"{long}\n\nShort one\n\n{long}"


@pytest.mark.parametrize("page", ["<a " * 350_000, "<p>x</p>" + "</a " * 250_000, "<div>" * 50_000 + "</section>" * 50_000])
def test_malformed_pages_take_no_longer(page):
    start = time.process_time()
    main_text.main_text(page)
    assert time.process_time() - start < 5


def test_main_text_of_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "plain", "x"), (4, "<article>cut &am", "x")], "page_id long, html string, text string")
    assert [r["text"] for r in main_text.extract_main_text(pages).orderBy("page_id").collect()] == ["", "", "plain", "cut &am"]


def test_snapshots_collapse(spark):
    # invented chats: 2 begins 1, 3 equals 1, 4 differs in its last turn
    chats = {1: "abcd", 2: "ab", 3: "abcd", 4: "abx", 5: "b"}
    rows = [(c, n, "user" if n % 2 == 0 else "assistant", t) for c, turns in chats.items() for n, t in enumerate(turns)]
    rows += [rows[0], (None, 0, "user", "lost"), (6, None, None, None)]
    found = conversations.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), "{role}:{text};")
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 4, 2, "user:a;assistant:b;user:c;assistant:d;"), (4, 3, 1, "user:a;assistant:b;user:x;"), (5, 1, 1, "user:b;"), (6, 1, 1, "unknown:;")]


def test_licenses(spark):
    rng = random.Random(9)
    mit = licenses.WORDINGS["mit-notice"].replace("sublicense, ", "")
    texts = [None, "", words(rng, 50) + " Released under the\nMIT license. " + words(rng, 50), "all rights reserved " * 3,
             words(rng, 400) + " " + mit + " " + words(rng, 300), "The license of the version under this work", "licensed under CC BY 4.0"]
    found = defaultdict(Counter)
    for r in licenses.find_licenses(frame(spark, texts)).collect():
        found[r["doc_id"]][r["license"]] += 1
    assert found == {2: {"mit": 1}, 3: {"all-rights-reserved": 3}, 4: {"mit-notice": 1}, 6: {"cc-by-4.0": 1}}


def test_time_for_many_statements_grows_with_their_number():
    known, took = {"mit": licenses.read_wording(licenses.WORDINGS["mit"], 0.8)}, []
    for n in (2_000, 16_000):
        start = time.process_time()
        found = licenses.statements(licenses.plain_words(["Released under the MIT License. Some words between. " * n])[0], known, 0.8)
        took.append(time.process_time() - start)
        assert [s[1] for s in found] == list(range(0, 8 * n, 8))
    assert took[1] < 24 * took[0]


def test_statement_with_insertions_at_every_offset(spark):
    line = "Released under the terms and conditions of the MIT License"
    texts = ["so " * k + line + " ok" * (k % 7) for k in range(25)]
    found = licenses.find_licenses(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["license"], r["start_word"], r["end_word"], r["coverage"]) for r in found] == [(k, "mit", k, k + 10, 1.0) for k in range(25)]


def test_licenses_and_their_relatives(spark):
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    bsd = licenses.WORDINGS["bsd-3-clause-text"]
    texts = {
        "This work is licensed under the GNU General Public License, version 2.": "gpl-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "gpl-3.0",
        "This work is licensed under the GNU General Public License, version 9.": None,
        gnu.format("General", 3): "gpl-3.0-notice", gnu.format("General", 2): "gpl-2.0-notice",
        gnu.format("Lesser General", "2.1"): "lgpl-2.1-notice", gnu.format("Affero General", 3): "agpl-3.0-notice",
        "Licensed under CC BY-ND 4.0": "cc-by-nd-4.0", "Licensed under CC BY 4.0": "cc-by-4.0", "Licensed under CC BY 3.0": "cc-by-3.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.": "mpl-2.0-notice",
        bsd: "bsd-3-clause-text", licenses.WORDINGS["bsd-2-clause-text"]: "bsd-2-clause-text", "Licensed under CC0 1.0": "cc0-1.0",
    }
    found = {i: [] for i in range(len(texts))}
    for r in licenses.find_licenses(frame(spark, list(texts))).collect():
        found[r["doc_id"]].append(r["license"])
    assert list(found.values()) == [[name] if name else [] for name in texts.values()]


@pytest.mark.parametrize("a,b,n", [("abcde", "abxde", 4), ("xxabc", "abc", 3), ("aabb", "ab", 2), ("", "a", 0), ("abab", "abab", 4)])
def test_alignment(a, b, n):
    pairs = licenses.aligned(list(a), list(b))
    assert len(pairs) == n and all(a[i] == b[j] for i, j in pairs)
    assert pairs == sorted(pairs) and len({j for _, j in pairs}) == n
