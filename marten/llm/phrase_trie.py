"""Counts of word sequences within a task: hash containers under a shallow trie of word ids.

A phrase is one number that holds its words' ids.  Phrases with the same digit in
their first word's id share a container, a table of distinct phrases and counts.
A container that grows too large bursts: its phrases move to containers of their
own by a digit of the next word.  When all containers together hold too much,
the largest subtree leaves the task as a sorted run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

DIGIT = 15  # the part of a word id that picks a branch: its last four bits
BURST = 1 << 18  # distinct phrases in a container before it bursts
HELD = 1 << 22  # phrases in all containers before a subtree is spilled

Run = tuple[np.ndarray, np.ndarray]  # phrases and counts


def merged(parts: list[Run]) -> Run:
    """Distinct phrases with the sums of their counts, by a hash table."""
    table = pa.table({"phrase": np.concatenate([p[0] for p in parts]), "n": np.concatenate([p[1] for p in parts])})
    table = table.group_by("phrase", use_threads=False).aggregate([("n", "sum")])
    return table["phrase"].to_numpy(), table["n_sum"].to_numpy()


class PhraseTrie:
    """Phrases of ``length`` word ids, each below ``2 ** bits``."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.bits = 63 // length
        self.containers: dict[tuple[int, ...], list[Run]] = {}
        self.sizes: dict[tuple[int, ...], int] = {}
        self.burst: set[tuple[int, ...]] = {()}

    def packed(self, ids: list[np.ndarray]) -> np.ndarray:
        phrase = ids[0]
        for part in ids[1:]:
            phrase = (phrase << self.bits) | part
        return phrase

    def unpacked(self, phrases: np.ndarray) -> list[np.ndarray]:
        return [(phrases >> self.bits * k) & ((1 << self.bits) - 1) for k in reversed(range(self.length))]

    def add(self, phrases: np.ndarray, counts: np.ndarray, path: tuple[int, ...] = ()) -> None:
        if not len(phrases):
            return
        if path in self.burst:
            digit = ((phrases >> self.bits * (self.length - 1 - len(path))) & DIGIT).astype(np.uint8)
            order = np.argsort(digit, kind="stable")
            ends = np.cumsum(np.bincount(digit, minlength=DIGIT + 1))
            for d, part in enumerate(np.split(order, ends[:-1])):
                self.add(phrases[part], counts[part], (*path, d))
            return
        parts = self.containers.setdefault(path, [])
        parts.append((phrases, counts))
        self.sizes[path] = self.sizes.get(path, 0) + len(phrases)
        if self.sizes[path] > BURST and len(parts) > 1:
            parts[:] = [merged(parts)]
            self.sizes[path] = len(parts[0][0])
            if self.sizes[path] > BURST // 2 and len(path) < self.length:
                del self.containers[path], self.sizes[path]
                self.burst.add(path)
                self.add(*parts[0], path)

    def spilled(self, most: int = HELD) -> Iterator[Run]:
        """Take out the largest subtrees, each as a sorted run, until at most ``most`` phrases are left."""
        while self.sizes and sum(self.sizes.values()) > most:
            trees: dict[int, int] = {}
            for path, size in self.sizes.items():
                trees[path[0]] = trees.get(path[0], 0) + size
            top = max(trees, key=trees.__getitem__)
            paths = [p for p in self.sizes if p[0] == top]
            phrases, counts = merged([part for p in paths for part in self.containers.pop(p)])
            for p in paths:
                del self.sizes[p]
            order = np.argsort(phrases)
            yield phrases[order], counts[order]
