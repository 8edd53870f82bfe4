"""SentencePiece BPE encoding and decoding with numpy, a whole batch of words at a time.

The model's file gives the pieces and their ranks. Words are flat arrays of symbols. Every round finds
the best-ranked pair of neighbours in each word, merges it wherever it occurs in that word, and closes
the gaps, until no word has a pair that is a piece.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.blocks import Block, ranges
from starlens.llm.token_pieces import PieceTokens, tokenize

SPACE = "▁"  # how pieces write a space
NONE = np.iinfo(np.int64).max


class PieceModel:
    """A BPE model: merges symbols into pieces, and turns ids back into text.

    It covers models that leave text as it is except for a space put before it, and fall back to bytes.
    """

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.vocab_size()
        self.begin, self.end = processor.bos_id(), processor.eos_id()
        texts = [processor.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (processor.is_control(i) or processor.is_byte(i)
                                                or processor.is_unknown(i))]
        ranks = {texts[i]: rank for rank, i in enumerate(sorted(plain, key=lambda i: (-processor.get_score(i), i)))}
        self.ids = np.array([0] * len(ranks))
        self.ids[[ranks[texts[i]] for i in plain]] = plain
        self.byte_ids = np.array([next(i for i in range(size) if processor.is_byte(i) and texts[i] == f"<0x{b:02X}>")
                                  for b in range(256)])
        # Symbols are numbered by rank; characters that are no piece follow, by code point.
        self.ranks, self.known = ranks, len(ranks)
        pairs = sorted((ranks[piece[:cut]] << 32 | ranks[piece[cut:]], rank) for piece, rank in ranks.items()
                       for cut in range(1, len(piece)) if piece[:cut] in ranks and piece[cut:] in ranks)
        self.pairs, self.merged = (np.array(column, dtype=np.int64) for column in zip(*pairs, strict=True))
        # Pieces that can grow into a better-ranked one: after such a merge, the next best pair may be another.
        self.leading = np.zeros(self.known, dtype=bool)
        for part in (self.pairs >> 32, self.pairs & 0xFFFFFFFF):
            self.leading[part[self.merged < part]] = True
        written = [b"" if processor.is_control(i) else bytes([int(texts[i][3:5], 16)]) if processor.is_byte(i)
                   else processor.decode([self.byte_ids[0], i])[1:].encode() if processor.is_unknown(i)
                   else texts[i].replace(SPACE, " ").encode() for i in range(size)]
        self.lengths = np.array([len(w) for w in written])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.written = np.frombuffer(b"".join(written), dtype=np.uint8)

    def _pair_ranks(self, symbols: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The rank of the piece that each symbol forms with the next one of its word."""
        left, right = symbols[:-1], symbols[1:]
        codes = left << 32 | right
        places = np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)
        return np.where((self.pairs[places] == codes) & (words[:-1] == words[1:]), self.merged[places], NONE)

    def encode_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many ids each word has. Spaces count as ``SPACE``."""
        points = np.frombuffer("".join(texts).replace(" ", SPACE).encode("utf-32-le"), dtype=np.uint32)
        different, order = np.unique(points, return_inverse=True)
        symbols = np.array([self.ranks.get(chr(p), self.known + int(p)) for p in different], dtype=np.int64)[order]
        words = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        done = []
        while len(symbols):
            ranks = np.append(self._pair_ranks(symbols, words), NONE)
            firsts = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
            sizes = np.diff(np.append(firsts, len(words)))
            best = np.minimum.reduceat(ranks, firsts)
            active = np.repeat(best != NONE, sizes)
            done.append((words[~active], symbols[~active]))
            chosen = (ranks == np.repeat(best, sizes)) & active
            self._keep_leftmost(chosen, firsts, best)
            symbols = np.where(chosen, ranks, symbols)
            kept = active & ~np.concatenate([[False], chosen[:-1]])
            symbols, words = symbols[kept], words[kept]
        words, symbols = (np.concatenate(parts) if parts else np.zeros(0, np.int64) for parts in
                          zip(*done, strict=True)) if done else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        order = np.argsort(words, kind="stable")
        return self._to_ids(symbols[order], words[order], len(texts))

    def _keep_leftmost(self, chosen: np.ndarray, firsts: np.ndarray, best: np.ndarray) -> None:
        """Of overlapping pairs (as in ``aaa``) keep every other one from the left.

        Where the merged piece can grow into a better-ranked one, only the first pair of the word stays.
        """
        at = np.flatnonzero(chosen)
        runs = np.concatenate([[True], np.diff(at) > 1]) if len(at) else np.zeros(0, bool)
        starts = np.flatnonzero(runs)
        place = np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))
        word = np.searchsorted(firsts, at, side="right") - 1
        first = np.concatenate([[True], np.diff(word) > 0]) if len(at) else runs
        leading = self.leading[best[word]] if len(at) else runs
        chosen[at[(place % 2 == 1) | leading & ~first]] = False

    def _to_ids(self, symbols: np.ndarray, words: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Symbols as ids; a character that is no piece becomes the ids of its bytes."""
        unknown = np.flatnonzero(symbols >= self.known)
        ids = self.ids[np.where(symbols < self.known, symbols, 0)]
        if len(unknown):
            raw = [chr(s - self.known).encode() for s in symbols[unknown].tolist()]
            sizes = np.ones(len(ids), dtype=np.int64)
            sizes[unknown] = [len(r) for r in raw]
            wide = np.repeat(symbols >= self.known, sizes)
            ids, words = np.repeat(ids, sizes), np.repeat(words, sizes)
            ids[wide] = self.byte_ids[np.frombuffer(b"".join(raw), dtype=np.uint8)]
        return ids, np.bincount(words, minlength=count)

    def decode(self, ids: np.ndarray) -> str:
        """The text of one sequence of ids: without the space put before it, bad bytes replaced."""
        raw = self.written[ranges(self.starts[ids], self.lengths[ids])].tobytes()
        return raw.removeprefix(b" ").decode("utf-8", errors="replace")


def word_cuts(block: Block) -> np.ndarray:
    """Places before a run of spaces; no piece has a space after another character."""
    data = block.data
    spaces = np.flatnonzero(data == 32)
    spaces = spaces[spaces > 0]
    before = data[spaces - 1]
    mark = (before == 0x81) & (data[np.maximum(spaces - 2, 0)] == 0x96)  # a typed U+2581 counts as a space
    return spaces[(before != 32) & ~mark]


def model_bytes(path: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file, by default ``name`` in the folder that TOKENIZER_DIR names. It goes to the tasks as it is."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def _loaded(model: bytes) -> tuple[PieceModel, PieceTokens]:
    """A model and what a worker knows of its words, kept from task to task."""
    pieces = PieceModel(model)
    return pieces, PieceTokens(pieces.encode_words)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``ids``, the token ids with begin and end ids, and ``decoded``, the text read back from them.

    Other columns stay; columns that have these two names are replaced. Null and empty texts have only
    the begin and end ids, and decode to an empty text. A document of any length is encoded whole.
    """
    docs = docs.drop("ids", "decoded")
    kept = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, tokens = _loaded(shared.value)
        for batch in batches:
            at = 0
            for block, ids, counts in tokenize(batch.column("text"), word_cuts, tokens, first_prefix=" "):
                texts = np.split(ids, np.cumsum(counts)[:-1])
                framed = np.full(len(ids) + 2 * len(block), pieces.end, dtype=np.int32)
                offsets = np.concatenate([[0], np.cumsum(counts + 2)])
                framed[offsets[:-1]] = pieces.begin
                framed[ranges(offsets[:-1] + 1, counts)] = ids
                rows = batch.slice(at, len(block))
                at += len(block)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in kept),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(framed, pa.int32())),
                     pa.array([pieces.decode(t) for t in texts], pa.string())], [*kept, "ids", "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(encode, f"{schema}, ids array<int>, decoded string")


def piece_digests(encoded: DataFrame) -> DataFrame:
    """doc_id, n_tokens, and digests of the ids (as little-endian 32-bit integers) and of the decoded text."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("ids")
            ids = rows.values.to_numpy().astype("<u4", copy=False)
            ends = rows.offsets.to_numpy()
            hashes = [hashlib.sha256(ids[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_tokens"), pa.array(hashes, pa.string()),
                 batch.column("decoded_sha256")], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select(F.col("doc_id").cast("long"), "ids", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2("decoded", 256).alias("decoded_sha256")).mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the SentencePiece model in TOKENIZER_DIR, and decoded again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return piece_digests(encode_pieces(docs, model_bytes()))
