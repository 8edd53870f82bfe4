"""Texts with their middle moved to the end, against a plain reading of the rule and exact restoration."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from starlens.llm import fill_in_middle as fim

# Made up: line ends of all kinds, marks inside texts, and characters outside the basic plane.
TEXTS = ["", None, "one line", "\n", "\n\n\n", "a\nb", "a\nb\n", "x <M> y\nz", "𝄞𝄞\n中文\r\nend", "line\n" * 5000,
         *("\n".join("w" * (i * j % 7) for i in range(j)) for j in range(60))]


def by_rule(doc_id, text):
    """The expected row, from a list of lines."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return doc_id, text, "plain", len(lines), None, None
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return doc_id, f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(lines), len(prefix), len(middle)
    return doc_id, f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(lines), len(prefix), len(middle)


def test_places_of_all_lines():
    for count in (1, 2, 5, 300):
        lengths = np.arange(count) % 5 + 1
        index = fim.LineIndex(lengths)
        assert [index.place(i) for i in range(count + 1)] == [0, *np.cumsum(lengths)]
    assert len(fim.LineIndex(np.ones(300, np.int64)).lanes) > 3


def test_texts_follow_the_rule_and_can_be_put_back(spark):
    rows = [(i, t, "own") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows + rows[8:12], "doc_id long, text string, form string")
    got = fim.fill_in_middle(docs).withColumn("back", fim.original_text(F.col("text"), F.col("form"))).collect()
    assert sorted(tuple(r)[:6] for r in got) == sorted(by_rule(*r[:2]) for r in rows + rows[8:12])
    assert all(r.back == (TEXTS[r.doc_id] or "") for r in got)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_empty_tables_null_ids_and_shares(spark):
    docs = spark.createDataFrame([(None, "a\nb\nc")] * 2, "doc_id long, text string")
    assert fim.fill_in_middle(docs.limit(0)).count() == 0
    assert fim.fill_in_middle(docs).distinct().count() == 1
    many = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb").alias("text"))
    forms = {r.form: r["count"] for r in fim.fill_in_middle(many, 50, 20).groupBy("form").count().collect()}
    assert 900 < forms["plain"] < 1100 and 150 < forms["spm"] < 250
