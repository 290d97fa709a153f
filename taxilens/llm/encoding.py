"""Token ids of whole texts as packed bytes, from a tokenizer file of the tokenizers library.

Vocabularies cut text at white space before anything else, so a text is encoded
chunk by chunk and each distinct chunk goes through the library once a worker. Special
strings are found before that, so a text that holds one is encoded in one piece.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A Latin word before white space or common punctuation; else what stands between white space;
#: else white space, of which a word takes the last character. No vocabulary merges across these cuts.
CHUNKS = re.compile(
    rf" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+(?=[{SPACE}.,;:!?]|\Z)| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
LETTERS = [c for c in map(chr, range(256)) if c.isalpha() and c not in "ªµº"]
PLAIN_WORD = re.compile(f" ?[{''.join(LETTERS)}]+")
#: Chunks after which a new generation of the cache begins (two are kept), and texts encoded at once.
CACHED, AT_ONCE = 450_000, 64


class PackedEncoder:
    """Encodes texts to ids in machine (little-endian) order, two bytes each where the vocabulary allows, else four."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.typecode = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype(self.typecode)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # How the vocabulary writes Latin letters, and a space before them, when it comes to merging.
        self.written = str.maketrans({letter: self.prepared(letter) for letter in LETTERS})
        self.space = self.prepared(" a").removesuffix("a")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def prepared(self, word: str) -> str:
        normalizer = self.tokenizer.normalizer
        [(piece, _)] = self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(word) if normalizer else word)
        return piece

    def learn(self, chunks: set[str]) -> None:
        """Remember the packed ids of chunks, from the older generation of the cache or the library."""
        self.known.update([(c, self.older[c]) for c in chunks if c in self.older])
        new, merge = [], self.tokenizer.model.tokenize
        for chunk in chunks.difference(self.older):
            if PLAIN_WORD.fullmatch(chunk):  # one piece for the vocabulary, so only the merging is left to do
                written = self.space + chunk[1:].translate(self.written) if chunk[0] == " " else chunk.translate(self.written)
                self.known[chunk] = array(self.typecode, [token.id for token in merge(written)]).tobytes()
            else:
                new.append(chunk)
        for chunk, encoding in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[chunk] = array(self.typecode, encoding.ids).tobytes()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Packed ids of each text, without begin or end ids; a null text is empty."""
        for some in range(0, len(texts), AT_ONCE):
            if len(self.known) > CACHED:
                self.known, self.older = {}, self.known
            cut = [None if any(s in (text or "") for s in self.special) else CHUNKS.findall(text or "") for text in texts[some : some + AT_ONCE]]
            self.learn(set().union(*filter(None, cut)).difference(self.known))
            for text, chunks in zip(texts[some : some + AT_ONCE], cut):
                if chunks is None:
                    yield array(self.typecode, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
                else:
                    yield b"".join(map(self.known.__getitem__, chunks))


@lru_cache(1)
def packed_encoder(tokenizer_json: str) -> PackedEncoder:
    """The encoder of this worker, kept from task to task."""
    return PackedEncoder(tokenizer_json)


def crc32_of_ids(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
