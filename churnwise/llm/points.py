"""Texts as arrays of code points, so that words and n-grams are hashed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

KNOWN = 0x20000  # code points with case and class tables; those above are letters without case


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    chars = [chr(i) for i in range(KNOWN)]
    lower = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in chars], np.uint32)
    return lower, np.array([c.isalnum() or c == "_" for c in chars])


def flatten(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points, each text followed by a line break, and the start of each text with the end of the last."""
    joined = "".join(t + "\n" for t in texts)
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), starts


def in_bounds(texts: list[str], most: int = 2_000_000) -> Iterator[list[str]]:
    """Runs of texts that have at most ``most`` code points together; a longer text is a run of its own."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > most:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def lower_case(points: np.ndarray) -> np.ndarray:
    lower, _ = _tables()
    return np.where(points < KNOWN, lower[np.minimum(points, KNOWN - 1)], points)


def word_points(points: np.ndarray) -> np.ndarray:
    """Whether each code point is a letter, a digit or an underscore."""
    _, word = _tables()
    return word[np.minimum(points, KNOWN - 1)] | (points >= KNOWN)


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    return edges[::2], edges[1::2] - edges[::2]


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 32-bit numbers by two rounds of multiplying and folding."""
    out = values.astype(np.uint32) + np.uint32(salt * 0x9E3779B1 & 0xFFFFFFFF)
    out *= np.uint32(0x7FEB352D)
    out ^= out >> np.uint32(15)
    out *= np.uint32(0x846CA68B)
    out ^= out >> np.uint32(16)
    return out


def gram_hashes(points: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` code points that begin at each position."""
    out = np.zeros(max(0, len(points) - size + 1), np.uint32)
    for i in range(size):
        out = out * np.uint32(0x01000193) + points[i : i + len(out)]
    return mix(out, size)


def run_hashes(points: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Running sums of hashed code points and places in their run.

    The difference of two entries is the hash of what lies between them: entry
    ``start + n`` minus entry ``start`` is the hash of a run's first ``n``.
    """
    place = np.zeros(len(points), np.uint32)
    total = int(lengths.sum())
    within = np.arange(total) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    place[np.repeat(starts, lengths) + within] = within + 1
    return np.concatenate([np.zeros(1, np.uint32), np.cumsum(mix(points * np.uint32(0x01000193) + place), dtype=np.uint32)])
