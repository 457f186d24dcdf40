"""Texts as arrays of words, so that numpy handles many texts in one step."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Characters handled together. Longer texts are cut between words.
GROUP_CHARS = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_LETTER = np.array([chr(i).isalnum() if i < 128 else True for i in range(256)])


class Words(NamedTuple):
    """Bytes of a group of texts and its words (runs of letters, digits and non-ASCII bytes)."""

    data: np.ndarray  # all bytes; a line break after each text
    text: np.ndarray  # number of each part's text
    begins: np.ndarray  # where each part begins
    start: np.ndarray  # of each word
    end: np.ndarray
    sums: np.ndarray
    inverse: np.ndarray

    def owner(self) -> np.ndarray:
        """The number of each word's text."""
        return self.text[np.searchsorted(self.begins, self.start, "right") - 1]

    def hashes(self, most: int | None = None) -> np.ndarray:
        """64-bit hashes of the words, or of their first ``most`` bytes."""
        end = self.end if most is None else np.minimum(self.end, self.start + most)
        value = (self.sums[end] - self.sums[self.start]) * self.inverse[self.start]
        value = (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return value ^ (value >> np.uint64(29))


def _parts(texts: Iterable[str]) -> Iterator[tuple[int, str]]:
    for number, text in enumerate(texts):
        while len(text) > GROUP_CHARS:
            cut = max(text.rfind(" ", 0, GROUP_CHARS), text.rfind("\n", 0, GROUP_CHARS)) + 1 or GROUP_CHARS
            yield number, text[:cut]
            text = text[cut:]
        yield number, text


def groups(texts: Iterable[str]) -> Iterator[Words]:
    """The words of ``texts``, in groups of at most twice GROUP_CHARS characters."""
    held: list[tuple[int, bytes]] = []
    size = 0
    for number, part in _parts(texts):
        held.append((number, part.encode("utf-8", "surrogatepass")))
        size += len(part)
        if size >= GROUP_CHARS:
            yield _group(held)
            held, size = [], 0
    if held:
        yield _group(held)


def _group(held: list[tuple[int, bytes]]) -> Words:
    data = np.frombuffer(b"".join(x for _, part in held for x in (part, b"\n")), np.uint8)
    lengths = np.array([len(part) + 1 for _, part in held])
    edges = np.flatnonzero(np.diff(_LETTER[data], prepend=False, append=False))
    powers = np.multiply.accumulate(np.full(len(data), _BASE, np.uint64))
    inverse = np.multiply.accumulate(np.full(len(data), pow(_BASE, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)])
    return Words(data, np.array([n for n, _ in held]), np.cumsum(lengths) - lengths, edges[::2], edges[1::2], sums, inverse)
