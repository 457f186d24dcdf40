"""SentencePiece encoding and decoding through a table of distinct chunks.

In vocabularies where no piece continues past a white-space marker, a text's
segmentation is the concatenation of the segmentations of its marked words. So
each task keeps a table from marked word to ids, segments every word it has not
met yet once, and joins the ids back in the order of the words.

A null or empty text has no ids and decodes to an empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARK = "▁"
# Words kept in one task's table before it starts afresh (about 40 MB).
TABLE_WORDS = 150_000
# Characters segmented together, which bounds a task's word lists.
GROUP_CHARS = 1 << 20

_MARKED_WORD = re.compile(" +[^ ]*")


class ChunkTable:
    """Ids of distinct marked words, filled on first sight."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        if any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces):
            raise ValueError("this vocabulary has pieces that cross white-space markers")
        self.ids: dict[str, bytes] = {}

    def chunks(self, text: str) -> list[str]:
        """The marked words of ``text``; each stands without its first marker."""
        text = text.replace(MARK, " ")
        if not text:
            return []
        if "  " not in text and text[0] != " " and text[-1] != " ":
            return text.split(" ")
        return [c[1:] for c in _MARKED_WORD.findall(" " + text)]

    def learn(self, words: set[str]) -> None:
        if len(self.ids) + len(words) > TABLE_WORDS:
            self.ids = {}
        new = [w for w in words if w not in self.ids]
        for w, ids in zip(new, self.model.encode(new, num_threads=1), strict=True):
            # The library adds no marker to an empty text, but a lone space is one.
            self.ids[w] = np.array(ids if w else [self.model.piece_to_id(MARK)], np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.chunks(t) for t in texts]
        self.learn(set().union(*split))
        return [b"".join(map(self.ids.__getitem__, words)) for words in split]


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in lists of about GROUP_CHARS characters."""
    group, size = [], 0
    for i in range(len(texts)):
        text = texts[i].as_py() or ""
        group.append(text)
        size += len(text)
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    yield group


def encode(text: Column, model: bytes) -> Column:
    """Ids (array<int>) of ``text``, as the library's ``encode`` gives them."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = ChunkTable(model)
        for texts in batches:
            coded = [ids for group in _groups(texts) for ids in table.encode(group)]
            ends = np.cumsum([0, *(len(ids) // 4 for ids in coded)], dtype=np.int32)
            ids = pa.array(np.frombuffer(b"".join(coded), np.int32))
            del coded
            yield pa.ListArray.from_arrays(pa.array(ends), ids)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    # Not repeated by the optimizer when several columns derive from the ids.
    return F.arrow_udf(run, "array<int>").asNondeterministic()(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text that the library's ``decode`` makes of ``ids``."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        for lists in batches:
            rows = (lists[i].values for i in range(len(lists)))
            rows = ([] if v is None else v.to_numpy(zero_copy_only=False).tolist() for v in rows)
            texts: list[str] = []
            while part := list(islice(rows, 64)):
                texts += [processor.decode(r) if r else "" for r in part]
            yield pa.array(texts, pa.string())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "string").asNondeterministic()(ids)
