"""Encoding whole text columns with a public tokenizer, fast enough for a corpus.

Every split pattern of the supported tokenizers ends a piece where visible text
is followed by white space, and where an ASCII letter or digit is followed by ASCII punctuation.
Texts can be cut at those places without changing a single token.  A batch's text
is cut there, equal pieces are found with Arrow's dictionary encoding, and
only pieces that the worker doesn't remember go to the tokenizer.  It remembers pieces by
two 64-bit hashes in plain arrays, within a fixed number of bytes.  Special
tokens' strings hold no such place (the bar, which they do hold, is never cut at).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.arrow_text import slices, text_bytes, word_hashes

#: Bytes of pieces that one worker remembers before it starts anew.
REMEMBERED = 40 << 20
PIECES_AT_ONCE = 1 << 18

_SPACE, _PUNCT, _OTHER, _ALNUM = 1, 2, 3, 4
_CLASS = np.zeros(256, np.uint8)
for _c in range(0x21, 0x7F):
    _CLASS[_c] = _ALNUM if chr(_c).isalnum() else _PUNCT
_CLASS[ord("|")] = _OTHER
_CLASS[[0x20, *range(0x09, 0x0E)]] = _SPACE
# Last bytes of characters beyond ASCII: letters, unless they could end a space such as U+00A0 or U+3000.
_CLASS[0x80:0xC0] = _OTHER
_CLASS[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = 0


def cut_places(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Offsets at which the texts can be cut, the texts' own edges included."""
    kind = _CLASS[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (kind[1:] == _SPACE) & (kind[:-1] > _SPACE) | (kind[1:] == _PUNCT) & (kind[:-1] == _ALNUM)
    cut[offsets] = True
    return np.flatnonzero(cut)


class Encoder:
    """A tokenizer file with the pieces met so far; ``ids=False`` remembers their lengths only."""

    def __init__(self, path: str, ids: bool):
        from tokenizers import Tokenizer

        self.tokenizer, self.ids = Tokenizer.from_file(path), ids
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.forget()

    def forget(self) -> None:
        """Drop all pieces: ``keys`` (ascending) and ``checks`` are their hashes, ``starts`` and ``sizes`` their place in ``flat``."""
        self.keys, self.checks = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        self.starts, self.sizes, self.flat = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, self.kind)

    @classmethod
    def of(cls, path: str, ids: bool) -> "Encoder":
        """The worker's own encoder, kept between tasks for as long as the process lives."""
        import os

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task for each core
        import tokenizers

        kept = tokenizers.__dict__.setdefault("_encoders_of_this_process", {})
        if (path, ids) not in kept:
            kept[path, ids] = cls(path, ids)
        return kept[path, ids]

    def pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``flat`` the ids of each piece start, and how many they are."""
        if sum(x.nbytes for x in (self.keys, self.checks, self.starts, self.sizes, self.flat)) > REMEMBERED:
            self.forget()
        data, edges = text_bytes(texts)
        key, check = (word_hashes(data, edges[:-1], edges[1:], kind) for kind in (0, 1))
        at = np.searchsorted(self.keys, key)
        known = at < len(self.keys)
        known[known] = (self.keys[at[known]] == key[known]) & (self.checks[at[known]] == check[known])
        start, size = np.zeros(len(key), np.int32), np.zeros(len(key), np.int32)
        start[known], size[known] = self.starts[at[known]], self.sizes[at[known]]
        new = np.flatnonzero(~known)
        if not len(new):
            return start, size
        values = [self.flat]
        for i in range(0, len(new), 10_000):
            part = new[i:i + 10_000]
            found = [x.ids for x in self.tokenizer.encode_batch_fast(texts.take(pa.array(part)).to_pylist(), add_special_tokens=False)]
            size[part] = list(map(len, found))
            if self.ids:
                values.append(np.fromiter(chain.from_iterable(found), self.kind, int(size[part].sum())))
        start[new] = len(self.flat) + np.cumsum(size[new]) - size[new]
        self.flat = np.concatenate(values)
        new = new[np.argsort(key[new])]
        place = np.searchsorted(self.keys, key[new])
        self.keys, self.checks = np.insert(self.keys, place, key[new]), np.insert(self.checks, place, check[new])
        self.starts, self.sizes = np.insert(self.starts, place, start[new]), np.insert(self.sizes, place, size[new])
        return start, size

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray | None]:
        """The number of ids of each text (null: none), and all ids in a row if this encoder keeps ids."""
        data, offsets = text_bytes(column)
        cuts = cut_places(data, offsets)
        sizes, values = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
        for i in range(0, len(cuts) - 1, PIECES_AT_ONCE):
            edges = cuts[i:i + PIECES_AT_ONCE + 1]
            array = pa.Array.from_buffers(pa.large_string(), len(edges) - 1,
                                          [None, pa.py_buffer(edges - edges[0]), pa.py_buffer(data[edges[0]:edges[-1]])])
            coded = array.dictionary_encode()
            which = coded.indices.to_numpy()
            start, size = (x[which].astype(np.int64) for x in self.pieces(coded.dictionary))
            sizes.append(size)
            if self.ids:
                values.append(self.flat[np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)].astype(np.uint32))
        total = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        at = total[np.searchsorted(cuts, offsets)]
        return np.diff(at), np.concatenate(values) if self.ids else None


def token_counts(docs: DataFrame, tokenizer: str, max_tokens: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The token count of every row's whole text, without added special tokens.

    Columns: ``id_col``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` (more
    than ``max_tokens``).  Null and empty texts have no tokens; repeated rows
    stay.  ``tokenizer`` is a ``tokenizers`` JSON file that every worker can
    read.  Texts are encoded in batches of about equal bytes, long ones in pieces.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(tokenizer, ids=False)
        for batch in batches:
            for part in slices(batch, "text"):
                n, _ = encoder.encode(part.column("text"))
                size = np.diff(text_bytes(part.column("text"))[1])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(size), pa.array(n), pa.array(n > max_tokens)],
                    [id_col, "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        task, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean")
