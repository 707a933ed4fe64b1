"""Token ids of texts by byte-level byte-pair encoding, and the texts back from the ids.

A text is cut into pieces by the vocabulary's split pattern.  The distinct new
pieces of a whole slice of the corpus are encoded together: an index from token
pair to all its places hands out the merges in rank order, and after a merge
only the pairs with its two neighbours are looked up again.  Every piece then
has its ids, and a text's ids are those of its pieces in turn.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpipe.llm.words import slices

#: How the vocabularies' authors cut texts before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: Pieces that a task remembers with their ids; beyond it starts anew, which only costs time.
MOST_KNOWN = 1 << 18
#: Bytes of text whose new pieces are encoded together.
SLICE_BYTES = 1 << 22
#: Pairs that are looked up at once; each takes some 60 bytes meanwhile.
_PAIRS = 1 << 18


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Each token's bytes and rank from a ``.tiktoken`` file, by default the one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Numbers(dict):
    """Numbers pieces in the order in which they are first looked up."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class Encoder:
    """Encodes texts by a vocabulary and remembers the pieces that it has met."""

    def __init__(self, ranks: dict[bytes, int]):
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int32)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]
        # Every way to make a token from two others, sorted by that pair.
        pairs = [
            (ranks[token[:cut]] * len(self.lengths) + ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self.pairs, self.merged = np.array(sorted(pairs), np.int64).reshape(-1, 2).T.copy()
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair makes, or -1."""
        pair = left * np.int64(len(self.lengths)) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], -1)

    def replay_merges(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of non-empty pieces, one after the other, and the bounds of each piece's ids.

        All pieces lie in one run of bytes.  The token that starts at byte ``i``
        is ``token[i]`` and ends before ``end[i]``; the one that ends before
        ``i`` starts at ``start[i]``.
        """
        data = np.frombuffer(b"".join(pieces), np.uint8)
        size = len(data)
        place = np.int32 if size < 1 << 31 else np.int64
        token, end, start = self.byte_ids[data], np.arange(1, size + 1, dtype=place), np.arange(-1, size, dtype=place)
        edges = np.cumsum([0, *map(len, pieces)])
        is_edge = np.zeros(size + 1, bool)
        is_edge[edges] = True
        places: dict[int, list[np.ndarray]] = {}
        due: list[int] = []

        def index(left: np.ndarray, right: np.ndarray) -> None:
            """Note where pairs of neighbours can merge, under the token that they make."""
            made = self._merges(token[left], token[right])
            order = np.argsort(made, kind="stable")
            made, left = made[order], left[order]
            steps = np.flatnonzero(np.diff(made, prepend=-1)).tolist()
            for first, last, rank in zip(steps, [*steps[1:], len(made)], made[steps].tolist()):
                if rank not in places:
                    places[rank] = []
                    heappush(due, rank)
                places[rank].append(left[first:last])

        right = np.flatnonzero(~is_edge[:-1]).astype(place)
        for first in range(0, len(right), _PAIRS):
            index(right[first : first + _PAIRS] - 1, right[first : first + _PAIRS])
        while due:
            rank = heappop(due)
            left = np.unique(np.concatenate(places.pop(rank)))
            middle, right = end[left], left + self.lengths[rank]
            # An earlier merge may have taken either half.
            there = (middle > 0) & (middle < right)
            there[there] = end[middle[there]] == right[there]
            left, middle, right = left[there], middle[there], right[there]
            if not len(left):
                continue
            # Of places that overlap in a chain, as in "aaaa", every second one merges.
            chained = np.concatenate([[False], middle[:-1] == left[1:]])
            at = np.arange(len(left))
            free = (at - np.maximum.accumulate(np.where(chained, 0, at))) % 2 == 0
            left, middle, right = left[free], middle[free], right[free]
            token[left], end[left], end[middle], start[right] = rank, right, 0, left
            before, after = left[~is_edge[left]], left[~is_edge[right]]
            index(np.concatenate([start[before], after]), np.concatenate([before, end[after]]))
        tokens = np.flatnonzero(end)
        return token[tokens].astype(np.uint32), np.searchsorted(tokens, edges)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as little-endian unsigned 32-bit integers; a null is an empty text."""
        return pa.array([ids for first, stop in slices(texts, SLICE_BYTES) for ids in self._encode(texts[first:stop])], pa.binary())

    def _encode(self, texts: pa.Array) -> Iterator[bytes]:
        if len(self.numbers) > MOST_KNOWN:
            self._forget()
        number = self.numbers.__getitem__
        rows = [np.fromiter(map(number, self.split(text.as_py() or "")), np.int32) for text in texts]
        new = [piece.encode() for piece in islice(self.numbers, len(self.bounds) - 1, None)]
        if new:
            ids, bounds = self.replay_merges(new)
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + bounds[1:]])
            self.ids = np.concatenate([self.ids, ids])
        return (self._ids_of(row).astype("<u4").tobytes() for row in rows)

    def _ids_of(self, pieces: np.ndarray) -> np.ndarray:
        first, counts = self.bounds[pieces], self.bounds[pieces + 1] - self.bounds[pieces]
        ends = np.cumsum(counts)
        return self.ids[np.repeat(first - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", to: str = "tokens") -> DataFrame:
    """Add a binary column with each whole text's ids as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids.  Special tokens written out in a text are
    ordinary text.  All rows and other columns stay; a column already named
    ``to`` is replaced.
    """

    encoder = Encoder(ranks)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(encoder.encode, batches)

    return docs.withColumn(to, encode(text))


def decode_tokens(docs: DataFrame, ranks: dict[bytes, int], tokens: str = "tokens", to: str = "decoded") -> DataFrame:
    """Add a binary column with the bytes that ids from :func:`encode_texts` stand for.

    Ids cut from the middle of a text may give bytes that are no valid text.
    Null is no ids, and an id that the vocabulary lacks fails the job.
    """

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        written = {rank: token for token, rank in ranks.items()}
        for column in batches:
            ids = (np.frombuffer(row or b"", "<u4").tolist() for row in column.to_pylist())
            yield pa.array([b"".join(map(written.__getitem__, row)) for row in ids], pa.binary())

    return docs.withColumn(to, decode(tokens))
