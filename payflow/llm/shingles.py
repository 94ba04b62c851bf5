"""Hashed words and word shingles of whole texts, computed on byte arrays."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np

PIECE = 1 << 16  # bytes that are hashed at a time
_BASE = 0x9E3779B97F4A7C15 | 1
_random = np.random.default_rng(20260101)
#: A random number for each byte; A-Z get those of a-z.
_BYTE = _random.integers(1, 1 << 63, 256, np.uint64)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(base: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(np.full(PIECE + 1, base, np.uint64)) * np.uint64(pow(base, -1, 1 << 64))


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def mixed(numbers: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers in which every bit depends on all others."""
    numbers = (numbers ^ (numbers >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    numbers = (numbers ^ (numbers >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return numbers ^ (numbers >> np.uint64(33))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word and where it starts; words stand between ASCII white space, A-Z like a-z."""
    found, starts, start = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while start < len(data):
        end = start + PIECE
        if end < len(data):  # cut at white space
            end = max(data.rfind(c, start, end + 1) for c in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c")) + 1
            if not end:  # a word longer than a piece
                space = _WHITE_SPACE.search(data, start + PIECE)
                end = space.start() if space else len(data)
                digest = hashlib.blake2b(data[start:end].lower(), digest_size=8).digest()
                found.append(np.frombuffer(digest, np.uint64))
                starts.append(np.array([start]))
                start = end
                continue
        piece = np.frombuffer(data, np.uint8, min(end, len(data)) - start, start)
        edges = np.flatnonzero(np.diff(_SPACE[piece], prepend=True, append=True))
        first, last = edges[::2], edges[1::2]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE[piece] * _UP[:len(piece)], out=sums[1:])
        found.append(mixed((sums[last] - sums[first]) * _DOWN[first]))
        starts.append(first + start)
        start = end
    return np.concatenate(found), np.concatenate(starts)


def _joined(hashes: np.ndarray, words: int) -> np.ndarray:
    total = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        total = total * np.uint64(_BASE) + hashes[k:k + len(total)]
    return mixed(total)


def shingle_sets(texts: Iterable[str | None], words: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of so many words, sorted.

    A shorter text is one shingle as a whole; a text without words has none.
    """
    for block in _blocks(texts):
        hashes, starts = word_hashes(b"\n".join(block))
        shingles = _joined(hashes, words)
        ends = np.cumsum([len(data) + 1 for data in block])
        bounds = np.concatenate([[0], np.searchsorted(starts, ends)])
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if last - first >= words:
                own = np.sort(shingles[first:last - words + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            else:
                yield _joined(hashes[first:last], last - first) if last > first else hashes[:0]


def _blocks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts as bytes, in lists of about a million bytes."""
    block, size = [], 0
    for text in texts:
        block.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(block[-1])
        if size > 1 << 20:
            yield block
            block, size = [], 0
    if block:
        yield block
