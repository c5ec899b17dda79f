"""Token counts of whole texts under a unigram segmentation.

A word (pre-token) is cut into vocabulary pieces so that the sum of the pieces'
scores is highest. The best score of every prefix depends on that prefix alone,
so the distinct words go into a trie whose nodes hold the score and the number
of pieces of the best segmentation up to there: a shared prefix is scored once,
and the node where a word ends holds its token count.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# The split pattern published with the rank files of byte-level vocabularies.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_WORD = 10_000  # bytes; longer words hardly share a prefix, so they stay out of the trie


def read_scores(path: str) -> dict[bytes, float]:
    """Unigram log scores of a rank file's pieces: frequency falls as 1 / (rank + 2.7), after Zipf and Mandelbrot."""
    with open(path, "rb") as lines:
        ranks = (line.split() for line in lines if line.strip())
        return {base64.b64decode(piece): -math.log(int(rank) + 2.7) for piece, rank in ranks}


class ForwardTrie:
    """Best segmentations of all prefixes of the words seen so far."""

    def __init__(self, scores: dict[bytes, float], limit: int = 1_500_000):
        self.scores, self.limit = scores, limit
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10.0
        self.counts: dict[str, int] = {}
        self._clear()

    def _clear(self) -> None:
        self.children: dict[int, int] = {}  # by 256 * parent + byte
        self.score, self.pieces = [0.0], [0]
        self.counts.clear()

    def _next(self, text: bytes, end: int, scores: list[float], pieces: list[int]) -> tuple[float, int]:
        """Score and pieces of the prefix up to ``end``; both lists end with the prefix one byte shorter."""
        best, count = scores[-1] + self.unknown, pieces[-1] + 1
        for back in range(min(end, self.longest), 0, -1):
            piece = self.scores.get(text[end - back:end])
            if piece is not None and scores[-back] + piece > best:
                best, count = scores[-back] + piece, pieces[-back] + 1
        return best, count

    def count(self, word: str) -> int:
        """Number of tokens of ``word``; a byte without a piece is a token of its own."""
        text, scores, pieces = word.encode("utf-8", "replace"), [0.0], [0]
        if len(text) > LONG_WORD:
            return self._count_long(text)
        if len(self.score) > self.limit:
            self._clear()
        parent = 0
        for end, byte in enumerate(text, 1):
            node = self.children.get(parent << 8 | byte)
            if node is None:
                node = self.children[parent << 8 | byte] = len(self.score)
                best, count = self._next(text, end, scores, pieces)
                self.score.append(best)
                self.pieces.append(count)
            scores.append(self.score[node])
            pieces.append(self.pieces[node])
            parent = node
        self.counts[word] = pieces[-1]
        return pieces[-1]

    def _count_long(self, text: bytes) -> int:
        """The same count outside the trie, with only as many prefixes in memory as a piece can reach back."""
        scores, pieces = [0.0], [0]
        for end in range(1, len(text) + 1):
            best, count = self._next(text, end, scores, pieces)
            scores.append(best)
            pieces.append(count)
            if len(scores) > 2 * self.longest:
                del scores[:-self.longest], pieces[:-self.longest]
        return pieces[-1]


_tries: dict[str, ForwardTrie] = {}


def forward_trie(ranks_path: str) -> ForwardTrie:
    """The trie of this worker process, which later tasks go on filling."""
    if ranks_path not in _tries:
        _tries[ranks_path] = ForwardTrie(read_scores(ranks_path))
    return _tries[ranks_path]


def count_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``n_words`` (pre-tokens) and ``n_tokens`` of every document.

    A NULL or empty text has none of either. Needs no shuffle; each worker
    keeps a trie of bounded size, started afresh when full, with the same counts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, words_of = forward_trie(ranks_path), regex.compile(PRE_TOKENS).findall
        for batch in batches:
            words = [words_of(text or "") for text in batch["text"].to_pylist()]
            known = {word: trie.counts.get(word) or trie.count(word) for word in set(chain.from_iterable(words))}
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_words": [len(found) for found in words],
                "n_tokens": [sum(map(known.__getitem__, found)) for found in words]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n_words long, n_tokens long")
