"""Benchmark passages in documents, found by greedy string tiling.

Seeds are runs of words that a document shares with a benchmark item, matched by
Karp-Rabin hashes. Seeds in step with each other join to matches. The longest
match is marked first, and what it covers is taken from the others, until no
match of the least length is left. The share of the item that the tiles cover is
its coverage, so a passage whose sentences were put in another order counts too.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxroll.llm.shingles import NOT_WORD, run_hashes, word_hashes

#: Words of the shortest tile.
LEAST_RUN = 5
#: Characters of benchmark text that go to every worker at once.
BLOCK_CHARS = 8_000_000
_BITS = 22


def words_of(text: str) -> np.ndarray:
    """Hashes of the lower-case words; punctuation and white space only separate."""
    return word_hashes(text.lower().encode(), NOT_WORD)


def tiles(doc_at: np.ndarray, item_at: np.ndarray, least: int = LEAST_RUN) -> list[tuple[int, int, int]]:
    """Greedy tiling from the seeds: (document word, item word, length), longest first.

    ``doc_at`` and ``item_at`` are the positions of equal runs of ``least`` words.
    No word of either side is in two tiles; equally long matches go by position.
    """
    step = doc_at.astype(np.int64) - item_at
    order = np.lexsort((doc_at, step))
    d, i, step = doc_at[order].astype(np.int64), item_at[order].astype(np.int64), step[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(step) != 0) | (np.diff(d) != 1)]))
    lengths = np.diff(np.concatenate([first, [len(d)]])) + least - 1
    heap = [(-int(n), int(d[k]), int(i[k])) for n, k in zip(lengths, first, strict=True)]
    heapify(heap)
    doc_marked: set[int] = set()
    item_marked: set[int] = set()
    found = []
    while heap:
        n, at, of = heappop(heap)
        free = [at + k not in doc_marked and of + k not in item_marked for k in range(-n)]
        if all(free):
            found.append((at, of, -n))
            doc_marked.update(range(at, at - n))
            item_marked.update(range(of, of - n))
            continue
        start = None
        for k, ok in enumerate([*free, False]):
            if ok and start is None:
                start = k
            elif not ok and start is not None:
                if k - start >= least:
                    heappush(heap, (start - k, at + start, of + start))
                start = None
    return found


class Benchmark:
    """Seeds of a block of benchmark items, sorted for lookup."""

    def __init__(self, items: list[tuple[int, str]], least: int = LEAST_RUN) -> None:
        words = [words_of(text) for _, text in items]
        runs = [run_hashes(w, least) for w in words]
        self.least, self.ids, self.sizes = least, [i for i, _ in items], [len(w) for w in words]
        hashes = np.concatenate([np.empty(0, np.uint64), *runs])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(runs)), [len(r) for r in runs])[order]
        self.at = np.concatenate([np.empty(0, np.int64), *[np.arange(len(r)) for r in runs]])[order]
        self.seen = np.zeros(1 << _BITS, bool)
        self.seen[hashes >> np.uint64(64 - _BITS)] = True

    def coverage(self, text: str, share: float) -> list[tuple[int, int, int, float]]:
        """Items of which at least ``share`` is in the text: id, words matched, words, coverage."""
        runs = run_hashes(words_of(text), self.least)
        at = np.flatnonzero(self.seen[runs >> np.uint64(64 - _BITS)])
        low, high = np.searchsorted(self.hashes, runs[at]), np.searchsorted(self.hashes, runs[at], "right")
        at, low, n = at[high > low], low[high > low], (high - low)[high > low]
        if not len(at):
            return []
        rows = np.repeat(low - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        at, item, item_at = np.repeat(at, n), self.item[rows], self.at[rows]
        found = []
        for k in np.unique(item).tolist():
            here = item == k
            # Tiles cover no item word that no seed covers.
            most = len(np.unique(item_at[here][:, None] + np.arange(self.least)))
            if most >= share * self.sizes[k]:
                matched = sum(length for _, _, length in tiles(at[here], item_at[here], self.least))
                if matched >= share * self.sizes[k]:
                    found.append((self.ids[k], matched, self.sizes[k], matched / self.sizes[k]))
        return found


def mark_contamination(docs: DataFrame, benchmark: DataFrame, share: float = 0.8, text: str = "text",
                       item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add ``leaks``: the benchmark items of which the text holds at least ``share``.

    An array of (item_id, matched_words, item_words, coverage), empty for clean
    documents. Items with fewer than five words are common phrases and never
    match, nor do null texts. The benchmark goes out in blocks of about
    ``BLOCK_CHARS`` characters, each scanned against all documents. An existing
    column ``leaks`` is replaced.
    """
    items = benchmark.select(F.col(item).alias("item_id"), F.col(item_text).alias("text")).filter("text IS NOT NULL")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    leaks = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        leaks.append(_leaks(Benchmark([tuple(r) for r in rows]), share)(F.col(text)))
    return docs.withColumn("leaks", F.concat(*leaks))


def _leaks(part: Benchmark, share: float):
    @F.udf("array<struct<item_id:long,matched_words:int,item_words:int,coverage:double>>")
    def leaks(value):
        return part.coverage(value, share) if value else []

    return leaks
