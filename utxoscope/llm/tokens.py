"""Fast exact tokenization with a word-level BPE of the ``tokenizers`` library.

The vocabulary's pre-tokenizer never joins characters across a space, so a text
is the sequence of its space-separated chunks. Natural text repeats its chunks;
a short one is encoded once per worker and remembered, within a fixed number.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

CACHE_ENTRIES = 300_000
CACHE_LENGTH = 32


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable
    ones stand for themselves, the others are moved to 256 and up."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}


class WordEncoder:
    """Encodes texts to the same ids as ``Tokenizer.encode`` without added special tokens."""

    #: Ends a word in place of the vocabulary's own mark, and separates chunks that are
    #: encoded in one call. Lower-cased text holds neither.
    END, NEXT = "A", "B"

    def __init__(self, path: str):
        import regex
        import tiktoken

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        added = self.whole.get_added_tokens_decoder()
        self.special = [t.content for t in added.values()]
        mark, byte_of = self.whole.model.end_of_word_suffix, byte_symbols()
        ranks = {}
        for token, i in self.whole.get_vocab().items():
            if i not in added:
                word = token.removesuffix(mark)
                ranks[bytes(map(byte_of.__getitem__, word)) + self.END.encode() * (word != token)] = i
        self.words = tiktoken.Encoding("words", pat_str=f"[^{self.END}{self.NEXT}]+{self.END}|{self.NEXT}", mergeable_ranks=ranks, special_tokens={})
        self.next_id = ranks[self.NEXT.encode()]
        self.piece = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
        # printable Latin text, where lower case and character classes leave no doubt
        self.simple = regex.compile("[!-~¡-įı-ɏ]*").fullmatch
        self.chunks: dict[str, bytes] = {"": b""}

    def _chunks(self, chunks: list[str]) -> Iterator[tuple[str, bytes]]:
        """The ids of every chunk."""
        simple, marked = [], []
        for c in chunks:
            if not self.simple(c):
                yield c, array("I", self.whole.encode(c, add_special_tokens=False).ids).tobytes()
                continue
            plain = c.lower()
            simple.append(c)
            marked.append(plain if plain.isalpha() else self.END.join(self.piece.findall(plain)))
        ids = np.array(self.words.encode_ordinary((self.END + self.NEXT).join([*marked, ""])), "<u4")
        raw, start = ids.tobytes(), 0
        for c, end in zip(simple, (np.flatnonzero(ids == self.next_id) * 4).tolist()):
            yield c, raw[start:end]
            start = end + 4

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if any(s in text for s in self.special):
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        chunks = text.replace("\n", " ").split(" ")
        known = self.chunks
        try:
            return b"".join([known[c] for c in chunks])
        except KeyError:
            pass
        if len(known) >= CACHE_ENTRIES:
            known.clear()
        long = {}
        for c, ids in self._chunks([c for c in {*chunks} if c not in known]):
            (known if len(c) <= CACHE_LENGTH else long)[c] = ids
        return b"".join([known[c] if c in known else long[c] for c in chunks])


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)
