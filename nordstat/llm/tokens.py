"""Token ids of whole texts by a public vocabulary file, for use inside tasks."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

DOCUMENT_END = (0).to_bytes(4, "little")
ID_BYTES = 4

# Lower-case Latin letters, then ASCII marks other than the apostrophe, which can join the letters after it.
_PLAIN_WORD = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
# Byte-level vocabularies write each byte as one visible character: bytes that have none take those from U+0100 on.
_UNSEEN = [*range(33), *range(127, 161), 173]
_BYTE_SIGNS = {byte: 256 + k for k, byte in enumerate(_UNSEEN)}


class WordEncoder:
    """Encodes texts with a byte-level tokenizer that drops white space and lower-cases.

    Such a tokenizer encodes each white-space separated word on its own, so
    every distinct word is encoded once and remembered, ASCII letters in lower
    case. Once ``limit`` words are remembered, all are forgotten and learnt anew.
    """

    def __init__(self, path: str, limit: int = 800_000):
        self.tokenizer = Tokenizer.from_file(path)
        # Strings such as <|endoftext|> in a document are ordinary text.
        self.tokenizer.encode_special_tokens = True
        self.merges = self.tokenizer.model
        self.limit = limit
        self.known: dict[str, bytes] = {}
        # Digits are always tokens of their own, so a zero can mark where a word ends.
        self.mark = self.tokenizer.encode("0", add_special_tokens=False).ids

    def encode(self, texts: pa.Array, together: int = 1024) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers, and the closing id."""
        for at in range(0, len(texts), together):
            split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.slice(at, together), "")))
            words = split.flatten().dictionary_encode()
            found = self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())
            ids, sizes = np.frombuffer(b"".join(found), dtype="<u4"), np.array([len(x) // ID_BYTES for x in found], dtype=np.int64)
            # Every word of the texts is replaced by its run of ids.
            word = words.indices.to_numpy()
            ends = np.concatenate([[0], np.cumsum(sizes[word])])
            shift = (np.cumsum(sizes) - sizes)[word] - ends[:-1]
            raw = ids[np.arange(ends[-1]) + np.repeat(shift, sizes[word])].tobytes()
            for start, end in pairwise((ends[split.offsets.to_numpy()] * ID_BYTES).tolist()):
                yield raw[start:end] + DOCUMENT_END

    def _look_up(self, words: list[str]) -> list[bytes]:
        if len(self.known) > self.limit:
            self.known.clear()
        found = list(map(self.known.get, words))
        fresh = [at for at, ids in enumerate(found) if ids is None]
        others = []
        for word in map(words.__getitem__, fresh):
            plain = _PLAIN_WORD.fullmatch(word)
            if plain:
                letters, marks = plain.groups()
                self.known[word] = self._merge(letters) + self._merge(marks) if marks else self._merge(letters)
            else:
                others.append(word)
        self.known.update(self._encode_words(others))
        for at in fresh:
            found[at] = self.known[words[at]]
        return found

    def _merge(self, part: str) -> bytes:
        """The ids of letters or marks alone, which the tokenizer would neither change nor split."""
        if part not in self.known:
            signs = part if part.isascii() else part.encode().decode("latin-1").translate(_BYTE_SIGNS)
            ids = [token.id for token in self.merges.tokenize(signs)]
            self.known[part] = struct.pack(f"<{len(ids)}I", *ids)
        return self.known[part]

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids. Many words are encoded as one text, with a marked end after each."""
        plain = [word for word in words if "0" not in word]
        lines = [plain[at:at + 512] for at in range(0, len(plain), 512)]
        texts = [" 0 ".join([*line, ""]) for line in lines]
        for line, found in zip(lines, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, dtype="<u4")
            ends = (np.flatnonzero(ids == self.mark[0]) * ID_BYTES).tolist()
            raw, start = ids.tobytes(), 0
            for word, end in zip(line, ends, strict=True):
                yield word, raw[start:end]
                start = end + ID_BYTES
        marked = [word for word in words if "0" in word]
        for word, ids in zip(marked, self.tokenizer.encode_batch_fast(marked, add_special_tokens=False)):
            yield word, np.array(ids.ids, dtype="<u4").tobytes()


_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process; what it remembers serves later tasks too."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
