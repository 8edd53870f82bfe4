"""Ranked search against scoring every document for every item in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from starlens.llm.ranked_search import search_documents

# Made up: common and rare words, other scripts, and signs that are no words.
WORDS = ["the", "The", "of", "sea", "ship", "x1", "naïve", "中文", "über", "--", "a-b", *(f"w{i}" for i in range(60))]


def brute_force(docs, items, best):
    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), w)
                for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    sizes = [c.total() for _, c in counted if c]
    n, words = len(sizes), sum(sizes)
    frequency = Counter(t for _, c in counted for t in c)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(terms(text))
    rows = []
    for item_id, own in wanted.items():
        scored = []
        for doc_id, c in counted:
            m = 10 + (90 * c.total() * n) // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in own if c[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(
            sorted(scored, key=lambda s: (s[0], s[1], s[2] or 0))[:best], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("pass_bytes", [1 << 20, 300])
def test_same_as_scoring_everything(spark, pass_bytes):
    draw = random.Random(5)
    docs = [(i, " ".join(draw.choices(WORDS, k=draw.choice([0, 1, 5, 40, 400])))) for i in range(400)]
    docs += [(500, None), (None, "sea ship w1"), (501, "--"), *docs[:30], *((600 + i, "the sea") for i in range(50))]
    items = [(i, " ".join(draw.choices(WORDS, k=draw.choice([1, 3, 20])))) for i in range(25)]
    items += [(30, None), (31, "..."), (None, "sea"), (3, "ship w5"), (32, "nowhere"), (33, " ".join(WORDS * 2)),
              (34, " ".join(f"w{i}" for i in range(200)))]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "2 as item_id")
    got = search_documents(table.repartition(5), spark.createDataFrame(items, "item_id long, text string"), 10, pass_bytes)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r) for r in search_documents(docs, items).collect()][0][:3] == (1, 1, 1)
