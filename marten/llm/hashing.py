"""Hashed text features, computed over whole batches with numpy.

A text is read as its UTF-8 bytes.  Features are byte n-grams and, if wanted,
whole words, each hashed into ``2 ** bits`` slots.  A linear model over the
mean of a text's features needs one table of weights per output, and the score
of a text of any length is a running sum, so no count vector is ever built.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PIECE = 1 << 18  # characters worked on at once; longer texts are summed piece by piece
_MIX = np.uint32(0x9E3779B1)
_BYTE = np.random.default_rng(20240229).integers(1, 1 << 32, 256, dtype=np.uint64).astype(np.uint32)
_PLACE = np.random.default_rng(20240301).integers(1, 1 << 31, 64, dtype=np.uint64).astype(np.uint32) | np.uint32(1)


@dataclass(frozen=True)
class Features:
    orders: tuple[int, ...]  # lengths of the byte n-grams
    words: bool  # whole words too
    bits: int

    @property
    def size(self) -> int:
        return 1 << self.bits


def _pieces(texts: list[str]) -> tuple[list[str], np.ndarray]:
    parts: list[str] = []
    owner: list[int] = []
    for i, text in enumerate(texts):
        at = 0
        while at < len(text) or at == 0:
            end = at + PIECE
            if end < len(text):
                cut = max(text.rfind(" ", at + 1, end), text.rfind("\n", at + 1, end))
                end = cut if cut > at else end
            parts.append(text[at:end])
            owner.append(i)
            at = end
    return parts, np.array(owner, dtype=np.int64)


def slots(texts: list[str], features: Features):
    """Yield ``(slot ids, owner)`` groups: ``owner`` is the index of the text each feature is from."""
    parts, owner = _pieces(texts)
    pad = b" " * max([1, *features.orders])
    first = 0
    while first < len(parts):
        last, size = first, 0
        while last < len(parts) and (last == first or size < PIECE):
            size += len(parts[last])
            last += 1
        # spaces before each text (and after the last) keep n-grams from reaching into the next
        raw = [pad + p.encode("utf-8", "replace") for p in parts[first:last]]
        buf = np.frombuffer(b"".join(raw) + pad, dtype=np.uint8)
        lengths = np.array([len(r) for r in raw])
        who = np.repeat(owner[first:last], lengths)
        n = len(who)
        shift = np.uint32(32 - features.bits)
        for order in features.orders:
            h = np.full(n, order, dtype=np.uint32)
            for k in range(order):
                h = (h ^ _BYTE[buf[k : k + n]]) * _MIX
                h ^= h >> np.uint32(15)
            yield ((h * _MIX) >> shift).astype(np.int64), who
        if features.words:
            inside = buf[:n] > 32
            begins = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
            if len(begins):
                run = np.cumsum(np.bincount(begins, minlength=n)) - 1
                place = (np.arange(n) - begins[np.maximum(run, 0)]) & 63
                value = np.where(inside, _BYTE[buf[:n]] * _PLACE[place], np.uint32(0))
                h = np.add.reduceat(value, begins, dtype=np.uint32)
                h ^= h >> np.uint32(16)
                yield ((h * _MIX) >> shift).astype(np.int64), who[begins]
        first = last


def mean_scores(texts: list[str], features: Features, weights: np.ndarray) -> np.ndarray:
    """Mean weight of each text's features, one column per row of ``weights``."""
    total = np.zeros((len(texts), len(weights)))
    count = np.zeros(len(texts))
    for ids, who in slots(texts, features):
        starts = np.flatnonzero(np.concatenate(([True], who[1:] != who[:-1])))
        owners = who[starts]
        count[owners] += np.diff(np.append(starts, len(who)))
        for k, table in enumerate(weights):
            total[owners, k] += np.add.reduceat(table[ids], starts, dtype=np.float64)
    return total / np.maximum(count, 1)[:, None]


def mean_counts(text: str, features: Features) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct slots and the share of its features in each."""
    ids, n = np.unique(np.concatenate([ids for ids, _ in slots([text], features)]), return_counts=True)
    return ids, n / n.sum()
