"""Packed sequences: every token once, nearly no padding, and fills as close as trying all combinations finds."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from starlens.llm.packing import closest_fill, combine, pack_documents
from starlens.llm.token_files import tokenizer_text


def test_closest_fill_equals_all_combinations():
    draw = random.Random(2)
    for _ in range(200):
        lengths = draw.choices(range(1, 40), k=draw.randrange(9))
        room = draw.randrange(1, 90)
        best = max(s for n in range(len(lengths) + 1) for c in combinations(lengths, n) if (s := sum(c)) <= room)
        counts = Counter(lengths)
        fill = closest_fill(dict(counts), room)
        assert sum(length * n for length, n in fill.items()) == best
        assert all(counts[length] >= n > 0 for length, n in fill.items())


@pytest.mark.parametrize("lengths", [
    [], [5], [63] * 40, [33] * 500 + [31, 30, 1], [1] * 1000, [40] * 300 + [20] * 100 + [5],
    *(random.Random(i).choices(range(1, 64), k=300) for i in range(30))])
def test_all_sequences_but_the_last_are_full(lengths):
    sequences = combine(np.array(lengths, dtype=np.int64), 64)
    sizes = [sum(length for _, _, length in pieces) for pieces in sequences]
    assert all(size == 64 for size in sizes[:-1]) and all(0 < size <= 64 for size in sizes)
    covered = defaultdict(list)
    for item, start, length in (piece for pieces in sequences for piece in pieces):
        covered[item] += range(start, start + length)
    assert {item: sorted(places) for item, places in covered.items()} == {i: [*range(n)] for i, n in enumerate(lengths)}


def test_packed_documents_hold_every_token_once(spark):
    # Made up: odd texts, a very long one, and one text that makes a third of all rows.
    draw = random.Random(4)
    texts = ["", None, "a", "Don't <|endoftext|> STOP 中文 'll", "é é   x" * 20, "long text! " * 30_000,
             *(" ".join(draw.choices(["sea", "ship", "Über", "42", "..."], k=draw.randrange(900))) for _ in range(60)),
             *["the same words again " * 30] * 40]
    docs = [(i if i % 9 else None, t, i) for i, t in enumerate(texts)] + [(1, None, 0)] * 2
    table = spark.createDataFrame(docs, "doc_id long, text string, length long")
    library = Tokenizer.from_str(tokenizer_text(name="word_bpe_49k.json"))
    wanted = Counter((doc_id, tuple([*library.encode(t or "", add_special_tokens=False).ids, 1])) for doc_id, t, _ in docs)
    for group_ids in (1 << 22, 20_000):
        rows = pack_documents(table, tokenizer_text(name="word_bpe_49k.json"), group_ids=group_ids).collect()
        sequences = defaultdict(list)
        for r in rows:
            sequences[r.sequence_id].append((r.offset, r.length))
            assert len(r.ids) == 4 * r.length
        for pieces in sequences.values():
            at = 0
            for offset, length in sorted(pieces):
                assert offset == at
                at += length
            assert at <= 2048
        total = sum(len(ids) * n for (_, ids), n in wanted.items())
        assert len(sequences) <= total // 2048 + 2 + total // group_ids
        if group_ids > total:
            assert sum(r.length for r in rows) == total
        whole = Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows if r.length == r.doc_tokens)
        assert not whole - wanted
        cut = defaultdict(list)
        for r in rows:
            if r.doc_id is not None and r.doc_id != 1 and r.length < r.doc_tokens:
                cut[r.doc_id].append((r.start, r.ids))
        for doc_id, pieces in cut.items():
            ids = tuple(np.frombuffer(b"".join(p for _, p in sorted(pieces)), "<u4").tolist())
            assert wanted[doc_id, ids] == 1


def test_end_id_that_needs_more_bytes_than_the_others(spark):
    docs = spark.createDataFrame([(1, "a sea"), (2, None)], "doc_id long, text string")
    text = tokenizer_text(name="word_bpe_49k.json")
    library = Tokenizer.from_str(text)
    for row in pack_documents(docs, text, end_id=70_000).collect():
        wanted = [*library.encode("a sea" if row.doc_id == 1 else "", add_special_tokens=False).ids, 70_000]
        assert np.frombuffer(row.ids, "<u4").tolist() == wanted


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(empty, tokenizer_text(name="word_bpe_49k.json")).count() == 0
