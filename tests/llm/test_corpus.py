"""Operators on training documents, against brute force, the tokenizers' own libraries and exact round trips."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starlens.llm import (chat_format, decontamination, language_id, near_duplicates, quality_model, quality_rules,
                          secret_scan, sentencepiece_bpe, token_files)
from starlens.llm.token_pieces import PieceTokens, tokenize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hits string, size int"
WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "s", "la", "ti", "mo")]
# Made up: odd texts with blanks, marks, other scripts and broken structure.
ODD = ["", " ", None, "a", "\n\n", "x" * 9000, "don't  stop now 　'll", "a▁b <|endoftext|> c", "\x00퟿𝄞 中文",
       "repeat " * 300, "tab\tend\r\n", "### Assistant: </turn>\n", "\\"]


def prose(seed: int, count: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=count))


def documents(spark, texts):
    """Rows with every column of documents, nulls among them, and other columns whose names operators use."""
    return spark.createDataFrame([(i, t, None if i % 3 else "en", None, None, "x", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, [*ODD, *(prose(i, 60) for i in range(5))])


def test_chat_round_trip(spark):
    # Made-up turns that contain the format's own marks.
    marks = "\\### Assistant: </turn> ok"
    turns = [(1, 0, "system", "be kind"), (1, 1, "user", marks), (1, 2, "assistant", marks), (1, 3, "user", None),
             (1, 4, "assistant", "a\\"), (1, 5, None, "</turn>\n"), (2, None, "odd: role", "<</turn>"), (None, 0, "user", "")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    examples = chat_format.reply_examples(df)
    assert examples.where("conv_id = 1").count() == 3
    got = {r.conv_id: r for r in chat_format.conversation_digests(examples).collect()}
    for conv in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        reply = "".join(t for r, t in own if r == "assistant")
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(reply), hashlib.sha256(reply.encode()).hexdigest())
    assert chat_format.conversation_digests(chat_format.reply_examples(df.limit(0))).count() == 0


def words_in_common_runs(left, right):
    """The words of either list that the longest chain of common five-word runs covers, the smaller count."""
    runs = [{tuple(words[k:k + 5]): k for k in range(len(words) - 4)} for words in (left, right)]
    chains = []
    for run, i in runs[0].items():
        if run in runs[1]:
            j = runs[1][run]
            chains.append(max((c for c in chains if c[-1][1] < j), key=len, default=[]) + [(i, j)])
    best = max(chains, key=len, default=[])
    return min(len({place[side] + n for place in best for n in range(5)}) for side in (0, 1))


def brute_classes(texts):
    words = {i: re.findall(r"[a-z0-9]+", text.lower()) for i, text in texts.items()}
    classes = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            if i >= j:
                continue
            common = words_in_common_runs(words[i], words[j])
            if words[i] == words[j] or common and common >= 0.8 * (len(words[i]) + len(words[j]) - common):
                low, high = sorted((classes[i], classes[j]))
                classes = {k: low if c == high else c for k, c in classes.items()}
    return classes


def test_near_duplicates_match_brute_force(spark):
    texts = []
    for seed in range(12):
        words = prose(seed, 150).split()
        for copy in range(6):
            edited = list(words)
            for place in random.Random(seed * 10 + copy).sample(range(150), copy * 2):
                edited[place] = ("other", "", "one more")[place % 3]
            texts.append(" ".join(edited))
    texts += [texts[0].upper() + "!", "", None, "few words", "Few words."]
    df = documents(spark, texts)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(df).collect()}
    want = brute_classes({i: t or "" for i, t in enumerate(texts)})
    # Ten changed words of 150 leave half of the shingles, so a few of these copies share no tuple with another.
    far = set(range(5, 72, 6))
    assert {i: c for i, c in got.items() if i not in far} == {i: c for i, c in want.items() if i not in far}
    assert sum(got[i] == want[i] for i in far) >= 10
    kept = near_duplicates.drop_near_duplicates(df)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == set(got.values())
    assert near_duplicates.near_duplicate_classes(df.limit(0)).count() == 0


def test_documents_that_share_a_long_notice_stay_apart(spark):
    """All agree on tuples of the notice, so their groups mix copies and strangers of many lengths."""
    notice = prose(0, 120)
    texts = [f"{prose(n, 40 + 7 * n)} {notice}" for n in range(1, 40)]
    texts += [text.replace(text.split()[9], "changed", 1) for text in texts[::2]]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    assert got == brute_classes(dict(enumerate(texts)))
    assert all(got[39 + n] == got[2 * n] for n in range(20))


def linked(text):
    return [s for s in secret_scan.all_spans(text)[1] if s[2] in ("secret", "identifier")]


def test_secrets():
    # Made-up credentials.
    scan = secret_scan.certain_spans
    assert scan('Token = "abcdefghijkl" AKIAABCDEFGHIJKLMN') == [(0, 21, "assign"), (23, 41, "access")]
    assert scan("secret: token: abcdefghijklmnop") == [] and scan("ſecret=abcdefghijklmnop") == []
    weak = "login: jdoe at db, pwd: hunter2"
    assert [s[2] for s in linked(weak)] == ["identifier", "secret"]
    assert linked("pwd: hunter2") == []
    assert linked("login: jdoe" + " " * 500 + "pwd: hunter2") == []
    for weak in ("login: jdoe, password: hunter2", "DB_USER=jdoe DB_PASS=hunter2", "user=jdoe MYSQL_PWD=hunter2", "login: jdoe, secret: token: hunter2"):
        assert [s[2:] + (weak[:s[1]].endswith("hunter2"),) for s in linked(weak)
                if s[2] == "secret"] == [("secret", True)]
    assert linked("f(password=abcdefghijkl), x") == []


def test_only_linked_parts_are_reported():
    # Made up: one value that is several kinds of secret at once, and one that goes on behind a mark.
    assert [s[2] for s in secret_scan.all_spans("password=0123456789abcdef0123XYZ")[1]] == ["assign", "hex"]
    assert [s[2] for s in secret_scan.all_spans("password=abcdefghijkl!more7")[1]] == ["assign"]
    assert [s[:2] for s in secret_scan.masked_spans("password=abcdefghijkl!more7")] == [(0, 21), (0, 27)]
    assert len(linked("login: jdoe, password=abcdefghijkl!more7")) == 2


def test_certain_secrets_equal_plain_expressions(spark):
    """Many made-up texts of parts that begin, break and join secrets."""
    draw = random.Random(6)
    parts = ["password", "Api_Key", "apikey", "token", "=", ": ", ' "', "'", "AKIA", "abcdef0123456789", "ABCDEFGHIJKLMNOP", "é",
             "𝄞", " ", "\n", "0123", "+/=", "!", "secret", "x"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(40))) for _ in range(1500)]
    kinds = {"assign": (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|passwd|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
                        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
             "access": ("AKIA[A-Z0-9]+", 0, 18), "hex": ("[0-9a-f]+", 0, 16)}
    for row in secret_scan.scan_secrets(documents(spark, texts)).collect():
        want = sorted((m.start(), list(kinds).index(kind), m.end(), kind) for kind, (pattern, group, least) in kinds.items()
                      for m in re.finditer(pattern, texts[row.doc_id]) if len(m[group]) >= least)
        written = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in want)
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(w[3] == k for w in want) for k in kinds)


def test_language_of_a_text_does_not_depend_on_its_neighbours():
    draw = np.random.default_rng(1)
    model = language_id.LanguageModel(["de", "en", "fr"], draw.normal(0, 5, (language_id.BUCKETS, 3)).astype(np.float32), 0.5)

    def chances(texts):
        return np.concatenate([model.predict(b) for b in language_id.blocks.text_blocks(pa.array(texts))])

    texts = ["le", "", "a", "und so weiter", "été", "x" * 50, " ", "the"]
    alone = np.concatenate([chances([t]) for t in texts])
    assert (chances(texts) == alone).all() and (chances(texts[::-1])[::-1] == alone).all()


def test_secret_masks(spark, odd):
    df = documents(spark, ["a password=abcdefghijklmnop z", None, "", "a password=abcdefghijkl!mn$op z"])  # made up
    assert [r.text for r in secret_scan.mask_secrets(df).orderBy("doc_id").collect()] == ["a [SECRET] z", None, "", "a [SECRET] z"]
    assert secret_scan.scan_secrets(odd).count() == odd.count() and secret_scan.scan_secrets(odd.limit(0)).count() == 0


def test_benchmark_text_is_found_and_cut(spark):
    item, short = prose(1, 30), "three short words"
    texts = [f"{prose(2, 40)} {item.upper()} {prose(3, 40)}", f"{prose(4, 20)}, Three short... WORDS {prose(5, 9)}", prose(6, 50),
             item, None, ""]
    benchmark = spark.createDataFrame([(1, item), (2, short), (2, short), (3, None), (None, "")], "item_id long, text string")
    df = documents(spark, texts)
    for pass_bytes in (1 << 20, 60):
        found = decontamination.find_benchmark_text(df.select("doc_id", "text"), benchmark, pass_bytes=pass_bytes)
        rows = {r.doc_id: (r.n_words, sum(h.last - h.first + 1 for h in r.hits), r["items"]) for r in found.collect()}
        assert rows == {0: (110, 30, ["1"]), 1: (32, 3, ["2"]), 2: (50, 0, []), 3: (30, 30, ["1"]), 4: (0, 0, []), 5: (0, 0, [])}
    left = {r.doc_id: r.text for r in decontamination.remove_benchmark_text(df, benchmark).collect()}
    assert set(left) == {0, 1, 2, 4, 5} and left[0] == f"{prose(2, 40)}  {prose(3, 40)}" and left[2] == texts[2]
    assert not decontamination.contamination_report(df, benchmark.limit(0)).where("contaminated").count()


def test_token_files_round_trip(spark, odd, scratch):
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    tokenizer = Tokenizer.from_str(token_files.tokenizer_text())
    token_files.write_token_files(odd, token_files.tokenizer_text(), f"{scratch}/files")
    got, start = {r.doc_id: tuple(r)[1:] for r in token_files.file_digests(spark, f"{scratch}/files").collect()}, 0
    for doc_id in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 0], dtype="<u4")
        assert got[doc_id] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_ids_take_two_bytes_where_they_fit(spark, odd):
    text = token_files.tokenizer_text()
    library = Tokenizer.from_str(text)
    assert (token_files.id_type(text), token_files.id_type(text, 1 << 16)) == ("<u2", "<u4")
    for kind in ("<u2", "<u4"):
        for row in token_files.tokenize_documents(odd, text, kind).join(odd.select("doc_id", "text"), "doc_id").collect():
            assert len(row.ids) == np.dtype(kind).itemsize * row.n_ids
            assert np.frombuffer(row.ids, kind).tolist() == library.encode(row.text or "", add_special_tokens=False).ids


def test_packed_numbers():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], dtype=np.uint32)
    for size in range(len(numbers) + 1):
        assert (token_files.unpack(*token_files.pack(numbers[:size]), size) == numbers[:size]).all()


def test_known_pieces_take_little_memory():
    # Made up: 200,000 different words.
    texts = pa.array([" ".join(f"w{i}" for i in range(n, n + 1000)) for n in range(0, 200_000, 1000)])
    tokens = PieceTokens(lambda pieces: (np.zeros(len(pieces), np.int32), np.ones(len(pieces), np.int64)))
    tracemalloc.start()
    found = sum(len(ids) for _, ids, _ in tokenize(texts, sentencepiece_bpe.word_cuts, tokens))
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert found == 200_000 and held < 10_000_000


def test_sentencepiece_equals_the_library(odd):
    library = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_bpe.model_bytes())
    for row in sentencepiece_bpe.encode_pieces(odd, sentencepiece_bpe.model_bytes()).collect():
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.ids == ids and row.decoded == library.decode(ids)


def test_quality_counts_and_cutoffs(spark, odd):
    text = "one two three four five six seven eight nine\n#one two three four five six seven eight\n\nab é$\nab é$"
    counts = quality_rules.count_text(documents(spark, [text, None])).orderBy("doc_id").collect()
    assert [counts[0][c] for c in quality_rules.COUNTS[:5]] == [21, 77, 3, 1, 0]
    assert [counts[1][c] for c in quality_rules.COUNTS[:5]] == [0] * 5
    assert quality_rules.error_bound(0, 100, 0.95) == pytest.approx(1 - 0.05 ** 0.01, abs=1e-9)
    poor = [" ".join(w + "$$$" for w in prose(i, 150).split()) for i in range(40)]
    df = documents(spark, [prose(i, 150) for i in range(900)] + poor).cache()
    labels = spark.createDataFrame([(i, 1) for i in range(900)] + [(5, None), (None, 1)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.keep_good_documents(df, labels).select("doc_id").collect()}
    assert len(kept & set(range(900))) >= 0.95 * 900 and not kept & set(range(900, 940))
    clashing = df.where("doc_id < 900").withColumn("kept", F.lit("own")).withColumn("n_words", F.lit(-1))
    row = quality_rules.keep_good_documents(clashing, labels.limit(0)).first()
    assert (row.kept, row.n_words) == ("own", -1) and len(row) == len(clashing.columns)
    assert quality_rules.keep_good_documents(odd, labels.limit(0)).columns == odd.columns


def test_quality_model_on_held_out_documents(spark, odd):
    texts = [prose(i, 80) if i % 2 else " ".join(w.upper() + "!!" for w in prose(i, 80).split()) for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    rows = quality_model.score_quality(documents(spark, texts), labels).where("held_out").collect()
    assert rows and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert np.mean([r.predicted == r.doc_id % 2 for r in rows]) > 0.95
    assert {r.score for r in quality_model.score_quality(odd, labels.limit(0)).collect()} == {0.5}


def test_languages(spark, odd):
    other = {"aa": "the and with from that this of", "bb": "le et avec dans que cette du"}
    texts = [(i, " ".join(random.Random(i).choices(other[lang].split(), k=30)), lang)
             for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    df = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language_id.learn_languages(df.where("doc_id < 150"))
    rows = language_id.identify_languages(df.where("doc_id >= 150"), model).collect()
    assert len(rows) == 50 and all(r.lang_pred == ("aa", "bb")[r.doc_id % 2] for r in rows)
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(odd.drop("lang"), model).collect()}
    assert [found[i] for i in (0, 1, 2, 4)] == ["und"] * 4 and found[3] != "und"
    assert {r.lang_pred for r in language_id.identify_languages(odd, None).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    # Made up: two languages with different letters, one of them in 10 of 3,000 documents.
    texts = [(i, prose(i, 30) if i % 300 else "wyx qvz xyw " * 10, "rare" if i % 300 == 0 else "common") for i in range(3000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    assert language_id.learn_languages(docs, sample_rows=60).languages == ["common", "rare"]
    found = language_id.identify_languages(docs, language_id.learn_languages(docs, sample_rows=60))
    assert found.where("lang != lang_pred").count() == 0
