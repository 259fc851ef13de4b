"""Credential search; all credentials here are made up for the test."""

from __future__ import annotations

import random

import pytest

from sluice.llm.secrets import Automaton, Format, find_secrets, sure_spans


def spans(text):
    return [(kind, text[a:b]) for a, kind, b, _ in sure_spans(text)]


@pytest.mark.parametrize("text, found", [
    ("é password: hunter2!", [("assign", "password: hunter2")]),
    ("API_KEY='abcdef' apikey = \"abcde\"", [("assign", "API_KEY='abcdef")]),
    # the short first value uses up its text, so the second name isn't tried again
    ("token:token:abcdefg", []),
    ("pa\u017f\u017fword=abcdefg to\u212aen=abcdefg", []),
    ("AKIA" + "A1" * 8, [("access", "AKIA" + "A1" * 8)]),
    ("AKIA" + "A1" * 7 + "A", []),
    ("x" + "0a" * 12, [("hex", "0a" * 12)]),
    ("secret=" + "0a" * 12, [("assign", "secret=" + "0a" * 12), ("hex", "0a" * 12)]),
    ("", []),
])
def test_patterns(text, found):
    assert spans(text) == found


def key(rng):
    return "zq_" + "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789") for _ in range(30))


def test_automaton_learns_a_format():
    rng = random.Random(1)
    found = Automaton([key(rng) for _ in range(500)]).merged(0.05)
    assert len(found.moves) < 20
    form = Format(found.moves, found.counts)
    # 30 characters of 58 that are equally likely, an end and rounding
    assert sum(form.bits(key(rng)) for _ in range(50)) / 50 < 30 * 5.9 + 15
    assert form.bits("ab_" + "a1" * 15) == float("inf")


def test_credentials_without_a_name_are_found_by_their_format(spark):
    rng = random.Random(2)
    ordinary = ["see report-2024-{:03}.pdf and page{:02}.example.org today".format(i, i % 90) for i in range(300)]
    named = [f"token = {key(rng)}" for _ in range(200)]
    bare = [f"💥 use {key(rng)} for that" for _ in range(5)]
    texts = [*ordinary, *named, *bare, None, "", bare[0], "long " * 200_000 + key(rng)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string").repartition(5)
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(docs).collect()}
    assert len(found) == len(texts)
    assert all(found[i] == [] for i in range(300))
    assert all([s[0] for s in found[i]] == ["assign"] for i in range(300, 500))
    assert all(found[i] == [("like_assign", 6, 39)] for i in range(500, 505))
    assert found[505] == found[506] == [] and found[507] == found[500] and found[508] == [("like_assign", 1_000_000, 1_000_033)]


def test_no_documents(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert find_secrets(spark.createDataFrame([(None, None)], "doc_id long, text string")).collect()[0].spans == []
