"""Tokenize many texts by tokenizing each different piece of text once.

Natural text repeats its words, so a batch of texts has far fewer different words than words. Texts are
cut where no token can reach across, Arrow finds the different pieces, a tokenizer turns new ones into
ids, and numpy puts the ids of the whole texts together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starlens.llm.blocks import Block, ranges, text_blocks

BLOCK_BYTES = 1 << 20  # the larger a block, the fewer times a frequent piece is looked up, but the more memory
AT_ONCE = 8000  # pieces given to the tokenizer; its results take far more memory than the ids
MOST_PIECES = 400_000  # a task forgets what it knows beyond so many pieces or ids, and goes on
MOST_IDS = 4_000_000


class PieceTokens:
    """The token ids of pieces seen so far, one after another in one array.

    The pieces are an Arrow array too, since a Python string for each takes several times the memory and time.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        """``encode`` maps pieces to all their ids, and to the number of ids of each piece."""
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids, self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def look_up(self, pieces: pa.LargeStringArray) -> np.ndarray:
        """The place of each piece in ``starts`` and ``counts``."""
        if len(self.known) > MOST_PIECES or len(self.ids) > MOST_IDS:
            self._forget()
        places = pc.fill_null(pc.index_in(pieces, value_set=self.known), -1).to_numpy().astype(np.int64)
        missing = np.flatnonzero(places < 0)
        if len(missing):
            new = pieces.take(pa.array(missing))
            encoded = [self.encode(new.slice(i, AT_ONCE).to_pylist()) for i in range(0, len(new), AT_ONCE)]
            ids, counts = (np.concatenate(parts) for parts in zip(*encoded, strict=True))
            places[missing] = np.arange(len(self.known), len(self.known) + len(new))
            self.known = pa.concat_arrays([self.known, new])
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.counts = np.concatenate([self.counts, counts])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        return places


def tokenize(texts: pa.Array, cuts: Callable[[Block], np.ndarray], tokens: PieceTokens,
             first_prefix: str = "", fold: Callable[[Block], np.ndarray] | None = None,
             ) -> Iterator[tuple[Block, np.ndarray, np.ndarray]]:
    """For each block of texts: the block, all ids, and the number of ids of each text.

    ``cuts`` gives the places in a block before which texts may be cut. ``first_prefix`` is put before
    each text that isn't empty. ``fold`` may give the block's bytes in a form that has fewer different
    pieces with the same ids.
    """
    for block in text_blocks(texts, BLOCK_BYTES):
        filled = np.flatnonzero(np.diff(block.bounds))
        cut = np.zeros(len(block.data), dtype=bool)
        cut[cuts(block)] = True
        cut[block.bounds[filled]] = True
        starts = np.flatnonzero(cut)
        if not len(starts):
            yield block, np.zeros(0, np.int32), np.zeros(len(block), np.int64)
            continue
        offsets = np.append(starts, len(block.data))
        data = np.ascontiguousarray(fold(block) if fold else block.data)
        pieces = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
        different, order = pieces.dictionary, pieces.indices.to_numpy()
        if first_prefix:
            heads = np.searchsorted(starts, block.bounds[filled])
            prefixed = pa.array([first_prefix + p for p in different.take(pa.array(order[heads])).to_pylist()],
                                pa.large_string()).dictionary_encode()
            order = order.copy()
            order[heads] = len(different) + prefixed.indices.to_numpy()
            different = pa.concat_arrays([different, prefixed.dictionary])
        places = tokens.look_up(different)[order]
        counts = tokens.counts[places]
        totals = np.concatenate([[0], np.cumsum(counts)])
        yield (block, tokens.ids[ranges(tokens.starts[places], counts)],
               np.diff(totals[np.searchsorted(starts, block.bounds)]))
