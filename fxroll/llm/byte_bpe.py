"""Byte-level BPE: texts to token ids and back, from a file of token ranks.

A minimal perfect hash finds the pre-tokens that are tokens themselves. All
others are merged from single bytes, with a heap of mergeable pairs over a
linked list.
"""

from __future__ import annotations

import base64
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

#: How texts are split for the rank files; every match is encoded by itself.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct pre-tokens whose ids a worker keeps; beyond that it starts anew.
KEPT = 2_000_000
#: Characters split at once, so that a very long text never stands as one list of pieces.
STRETCH = 1_000_000
_ODD = 0x9E3779B97F4A7C15
_MASK = 2**64 - 1


class PerfectHash:
    """Maps each of n keys to its own slot below n; other keys land anywhere.

    Keys fall into small buckets. Each bucket, largest first, takes the first
    shift that sends its keys to free slots; buckets of one key name a free slot.
    """

    def __init__(self, size: int, shift: list[int]) -> None:
        self.size, self.buckets, self.shift = size, len(shift), shift

    @classmethod
    def of(cls, keys: list[bytes]) -> "PerfectHash":
        n = len(keys)
        self = cls(n, [0] * (n // 4 + 1))
        hashes = np.array([xxh3_64_intdigest(k) for k in keys], np.uint64)
        order = np.argsort(hashes % np.uint64(self.buckets), kind="stable")
        cuts = np.searchsorted(hashes[order] % np.uint64(self.buckets), np.arange(self.buckets + 1, dtype=np.uint64))
        free = np.ones(n, bool)
        sizes = np.diff(cuts)
        for b in np.argsort(-sizes, kind="stable"):
            if sizes[b] < 2:
                break
            h, shift = hashes[order[cuts[b] : cuts[b + 1]]], 0
            while True:
                tries = np.arange(shift, shift + 64, dtype=np.uint64)[:, None]
                slots = self._slots(h[None], tries)
                fits = free[slots].all(axis=1) & (np.diff(np.sort(slots, axis=1), axis=1) > 0).all(axis=1)
                if fits.any():
                    k = int(fits.argmax())
                    self.shift[b], _ = shift + k, free.__setitem__(slots[k], False)
                    break
                shift += 64
        left = np.flatnonzero(free)
        for slot, b in zip(left.tolist(), np.flatnonzero(sizes == 1).tolist(), strict=True):
            self.shift[b] = ~slot
        return self

    def _slots(self, h: np.ndarray, shift: np.ndarray) -> np.ndarray:
        x = (h ^ (shift * np.uint64(_ODD))) * np.uint64(_ODD)
        return ((x >> np.uint64(32)) % np.uint64(self.size)).astype(np.int64)

    def __call__(self, key: bytes) -> int:
        h = xxh3_64_intdigest(key)
        shift = self.shift[h % self.buckets]
        if shift < 0:
            return ~shift
        return ((((h ^ (shift * _ODD & _MASK)) * _ODD) & _MASK) >> 32) % self.size


def _packed(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


def _parsed(ranks: bytes) -> dict[bytes, int]:
    pairs = [line.split() for line in ranks.splitlines() if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class ByteCodec:
    """Encodes and decodes with the tokens of a rank file (base64 token and rank per line)."""

    def __init__(self, ranks: bytes, shift: tuple[int, ...] | None = None) -> None:
        self.ranks = _parsed(ranks)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        keys = list(self.ranks)
        self.find = PerfectHash(len(keys), list(shift)) if shift else PerfectHash.of(keys)
        self.slots: list[tuple[bytes, int]] = [(b"", -1)] * len(keys)
        for key in keys:
            self.slots[self.find(key)] = (key, self.ranks[key])
        self.kept: dict[str, bytes] = {}

    def merged(self, piece: bytes) -> list[int]:
        """Merge neighbours of lowest rank first, leftmost on ties, until none is a token."""
        rank, n = self.ranks.get, len(piece)
        end = list(range(1, n + 1))  # where the part that starts here ends; 0: merged into another
        before = list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, stop = heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            before[stop] = i
            if stop < n and (r := rank(piece[i : end[stop]])) is not None:
                heappush(heap, (r, i, end[stop]))
            if i and (r := rank(piece[before[i] : stop])) is not None:
                heappush(heap, (r, before[i], stop))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : end[i]]])
            i = end[i]
        return ids

    def _ids(self, piece: str) -> bytes:
        raw = piece.encode()
        key, rank = self.slots[self.find(raw)]
        ids = _packed([rank] if key == raw else self.merged(raw))
        if len(self.kept) >= KEPT:
            self.kept.clear()
        self.kept[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        kept, out = self.kept, []
        for pieces in _pieces(text):
            out.append(b"".join([kept.get(p) or self._ids(p) for p in pieces]))
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def _splitter():
    return regex.compile(SPLIT)


def _pieces(text: str) -> Iterator[list[str]]:
    """The matches of ``SPLIT``, in lists of bounded size.

    No match reaches across a space between two letters, so long texts are cut there.
    """
    start = 0
    while len(text) - start > STRETCH:
        cut = start + STRETCH
        while (cut := text.find(" ", cut)) > 0 and not (text[cut - 1].isalpha() and text[cut + 1 : cut + 2].isalpha()):
            cut += 1
        if cut < 0:
            break
        yield _splitter().findall(text[start:cut])
        start = cut
    yield _splitter().findall(text[start:] if start else text)


@lru_cache(maxsize=2)
def codec(ranks: bytes, shift: tuple[int, ...] | None = None) -> ByteCodec:
    """One codec for all tasks of a worker, so that they share what it keeps."""
    return ByteCodec(ranks, shift)


@lru_cache(maxsize=2)
def _rank_file(path: str) -> tuple[bytes, tuple[int, ...]]:
    """A rank file's content and the shifts of its perfect hash, which workers then need not search."""
    with open(path, "rb") as f:
        ranks = f.read()
    return ranks, tuple(PerfectHash.of(list(_parsed(ranks))).shift)


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids``: the whole text's ids as little-endian unsigned 32-bit integers.

    Strings of special tokens are ordinary text. A null text counts as empty and
    gives no ids. An existing ``token_ids`` is replaced.
    """
    file = _rank_file(ranks_path)
    return docs.withColumn("token_ids", F.udf(lambda value: codec(*file).encode(value or ""), "binary")(F.col(text)))


def decode_texts(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``: the bytes that ``token_ids`` stand for; null ids give no bytes."""
    file = _rank_file(ranks_path)
    return encoded.withColumn("decoded", F.udf(lambda ids: codec(*file).decode(ids or b""), "binary")("token_ids"))
