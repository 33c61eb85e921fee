"""Token ids of whole texts under a word-level BPE vocabulary, one encoding per distinct word.

The vocabulary drops white space and never merges across it, so the ids of a
text are the ids of its space-separated chunks in a row.  A chunk met before is
looked up; new chunks are encoded together.  Chunks of Latin letters, digits
and ASCII signs go through a rank-based encoder over the same merges, which is
about ten times faster; all others through the tokenizer itself.
"""

from __future__ import annotations

import json
import re

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

WORD_END = "</w>"
MOST_KEPT = 900_000  # chunks remembered before the table starts afresh; bounds memory, not results
LONGEST_KEPT = 64

# Letters whose lower case and composed form depend on no neighbour.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def _byte_of_sign() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and number the rest from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; one instance serves one task."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        signs = _byte_of_sign()
        ranks = {}
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        for token, rank in vocabulary.items():
            if token in special:
                continue
            ends = token.endswith(WORD_END) and token != WORD_END
            core = token[: -len(WORD_END)] if ends else token
            ranks[bytes(signs[c] for c in core) + b"\0" * ends] = rank  # a zero byte closes a word
            self.ends[rank] = ends
        self.ranked = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})
        self.special = tuple(special)
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, chunks: set[str]) -> None:
        plain, counts, words, others = [], [], [], []
        for chunk in chunks:
            if _PLAIN.fullmatch(chunk) and not ("<|" in chunk and any(s in chunk for s in self.special)):
                found = _WORDS.findall(chunk.lower())
                plain.append(chunk)
                counts.append(len(found))
                words += found
            else:
                others.append(chunk)
        if words:
            ids = np.array(self.ranked.encode_ordinary("\0".join(words) + "\0"), dtype="<u4")
            word_ends = np.flatnonzero(self.ends[ids]) + 1
            cuts = (4 * word_ends[np.cumsum(counts) - 1]).tolist()
            raw = ids.tobytes()
            start = 0
            for chunk, end in zip(plain, cuts):
                self.known[chunk] = raw[start:end]
                start = end
        for chunk in others:
            self.known[chunk] = self._exact(chunk)

    def _exact(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > MOST_KEPT:
            self.known = {"": b""}
        known = self.known
        split = [t.replace("\n", " ").split(" ") for t in texts]
        new = set().union(*split) - known.keys()
        self._learn(new)
        out = [b"".join(map(known.__getitem__, chunks)) for chunks in split]
        for chunk in new:
            if len(chunk) > LONGEST_KEPT:
                del known[chunk]
        return out
