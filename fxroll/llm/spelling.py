"""Words grouped with their commonest spelling.

Words stand in a trie by how often they hold the letters of each group in
``LEVELS``. One changed letter moves at most one unit from one count to another,
so a depth-first search that may spend one surplus and one deficit reaches every
near word. The words of the leaves it ends in are then compared letter by letter.
A deficit may only follow a surplus, so that of two near words one finds the other.

Spark deals the trie's subtrees to tasks by their top levels. Words are sent to
the subtrees that they could reach, and none is ever held whole by one machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxroll.llm.graph import stored

#: Letters counted together on each level; the last level counts all other letters.
LEVELS = ["ea", "ti", "on", "sr", "lh", "dcu", "mgbfp", ""]
#: A subtree is divided by one more level if it has more words than this, or more than its share.
SUBTREE_WORDS = 25_000
_LARGEST_SHARE, _SMALL = 0.05, 1000
#: Counts are joined to one number in this base. Larger counts can make two subtrees share a number, which does no harm.
_BASE = 13
#: Up to this length, equal numbers in the next higher base mean equal counts.
_MOST = 127
_LEVEL_OF = {ord(letter): chr(i) for i, letters in enumerate(LEVELS) for letter in letters}
_OTHER = len(LEVELS) - 1


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) < len(b):
        a, b = b, a
    if a == b or len(a) - len(b) > 1:
        return False
    same = 0
    for x, y in zip(a, b):
        if x != y:
            break
        same += 1
    return a[same + 1 :] == b[same + (len(a) == len(b)) :]


def letter_counts(word: str) -> list[int]:
    """How many letters of each level's group the word holds."""
    levels = word.translate(_LEVEL_OF)
    counts = [levels.count(chr(i)) for i in range(_OTHER)]
    return [*counts, len(word) - sum(counts)]


#: A word, its count, the number of near words found so far, and the commonest of them as (-count, word).
Entry = list


def _note(entry: Entry, n: int, word: str) -> None:
    entry[2] += 1
    if entry[3] is None or (-n, word) < entry[3]:
        entry[3] = (-n, word)


class Leaf:
    """Words with equal counts, found by their first or last letters: one edit leaves one of both halves intact."""

    def __init__(self, length: int) -> None:
        self.half = (length - 1) // 2
        self.starts: dict[str, list[Entry]] = {}
        self.ends: dict[str, list[Entry]] = {}

    def add(self, entry: Entry) -> None:
        word = entry[0]
        self.starts.setdefault(word[: self.half], []).append(entry)
        self.ends.setdefault(word[len(word) - self.half :], []).append(entry)

    def near(self, word: str) -> list[Entry]:
        start = word[: self.half]
        same_start, same_end = self.starts.get(start), self.ends.get(word[len(word) - self.half :])
        found = [other for other in same_start if one_edit_apart(word, other[0])] if same_start else []
        if same_end and self.half:
            found += [other for other in same_end if not other[0].startswith(start) and one_edit_apart(word, other[0])]
        return found


class CountTrie:
    """Words arranged by their letter counts, one level after the other."""

    def __init__(self) -> None:
        self.root: dict = {}
        self.entries: list[Entry] = []

    def add(self, word: str, n: int) -> None:
        node, (*path, last) = self.root, letter_counts(word)
        for count in path:
            node = node.setdefault(count, {})
        if last not in node:
            node[last] = Leaf(len(word))
        self.entries.append([word, n, 0, None])
        node[last].add(self.entries[-1])

    def leaves(self, counts: list[int]) -> tuple[Leaf | None, list[Leaf]]:
        """The leaf with these counts, and those with one surplus, alone or before one deficit."""
        equal, found, open_nodes = None, [], [(self.root, 0, 1, 0)]
        while open_nodes:
            node, level, surplus, deficit = open_nodes.pop()
            if level == len(counts):
                if surplus:
                    equal = node
                else:
                    found.append(node)
                continue
            count, child = counts[level], node.get
            if (same := child(count)) is not None:
                open_nodes.append((same, level + 1, surplus, deficit))
            if surplus and (more := child(count + 1)) is not None:
                open_nodes.append((more, level + 1, 0, 1))
            if deficit and (fewer := child(count - 1)) is not None:
                open_nodes.append((fewer, level + 1, 0, 0))
        return equal, found


_FOUND = "word string, n long, n_near long, near_n long, near string"


def _table(entries: list[Entry]) -> pd.DataFrame:
    rows = [(word, n, near, *((-best[0], best[1]) if best else (None, None))) for word, n, near, best in entries]
    return pd.DataFrame(rows, columns=["word", "n", "n_near", "near_n", "near"]).astype({"near_n": "Int64"})


def _search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Near words of each word within each subtree: their number, and the commonest.

    Rows come by subtree: first its own words, then those that search it, with
    equal counts together. Only one subtree is in memory. What a search finds
    counts for both words.
    """
    trie, here, known, equal, leaves = CountTrie(), None, None, None, []
    for batch in batches:
        found = []
        columns = (batch[c].tolist() for c in ("subtree", "searches", "counts", "word", "n"))
        for subtree, searches, counts, word, n in zip(*columns):
            if subtree != here:
                found += trie.entries
                trie, here, known = CountTrie(), subtree, None
            if not searches:
                trie.add(word, n)
                continue
            if counts != known or len(word) > _MOST:
                known, (equal, leaves) = counts, trie.leaves(letter_counts(word))
            near = [other for other in equal.near(word) if word < other[0]] if equal else []
            for leaf in leaves:
                near += leaf.near(word)
            if near:
                own = [word, n, 0, None]
                for other in near:
                    _note(own, other[1], other[0])
                    _note(other, n, word)
                found.append(own)
        yield _table(found)
    yield _table(trie.entries)


def _levels(word: str) -> list[Column]:
    """The same counts as :func:`letter_counts`, as columns."""
    counts = [F.length(word) - F.length(F.translate(word, letters, "")) for letters in LEVELS[:_OTHER]]
    return [*counts, F.length(word) - sum(counts, F.lit(0))]


def _number(counts: list[Column], base: int = _BASE) -> Column:
    return sum((count.cast("long") * base**i for i, count in enumerate(counts)), F.lit(0).cast("long"))


def _depth(words: DataFrame) -> int:
    """The fewest top levels that leave every subtree small enough, or all levels."""
    tops = F.posexplode(F.array(*[_number(_levels("word")[:d]) for d in range(len(LEVELS))])).alias("depth", "subtree")
    sizes = words.select(tops).groupBy("depth", "subtree").count().groupBy("depth").agg(F.max("count").alias("most"), F.sum("count").alias("all"))
    fit = [r.depth for r in sizes.collect() if r.most <= min(SUBTREE_WORDS, max(_SMALL, _LARGEST_SHARE * r.all))]
    return min(fit, default=len(LEVELS))


def near_words(words: DataFrame) -> DataFrame:
    """Per word of ``words`` (``word``, ``n``; each word once): how many others are one edit apart, and the commonest.

    Returns ``word``, ``n``, ``n_near``, ``near_n`` and ``near``; of equally
    common ones the first in code-point order.
    """
    depth = _depth(words)
    steps = [_BASE**i for i in range(depth)]
    moves = [0, *steps, *[more - fewer for i, more in enumerate(steps) for fewer in steps[i + 1 :]]]
    routes = F.array(*[F.struct(F.lit(m).cast("long").alias("move"), F.lit(i > 0).alias("searches")) for i, m in enumerate([0, *moves])])
    levels = _levels("word")
    counts = _number([F.least(level, F.lit(_MOST)) for level in levels], _MOST + 1)
    placed = words.select("word", "n", _number(levels[:depth]).alias("top"), counts.alias("counts"))
    routed = placed.select("*", F.inline(routes)).select((F.col("top") + F.col("move")).alias("subtree"), "searches", "counts", "word", "n")
    partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = routed.repartition(partitions, "subtree").sortWithinPartitions("subtree", "searches", "counts").mapInPandas(_search, _FOUND)
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("rank"), "near"))).alias("best")
    merged = found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best)
    return merged.select("word", "n", "n_near", (-F.col("best.rank")).alias("near_n"), F.col("best.near").alias("near"))


def _roots(forms: DataFrame) -> DataFrame:
    """Per word that has a form, the last one when forms are followed: ``word``, ``root``."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(
            roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
            "roots")
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots


def letter_runs(docs: DataFrame, text: str = "text", least_length: int = 1) -> DataFrame:
    """Every run of Latin letters as a row with column ``word`` in place of the text; A-Z become lower case.

    Runs shorter than ``least_length``, null and empty texts give no rows. Other columns stay.
    """
    letters = F.lit(f"[A-Za-zÀ-ÿ]{{{least_length},}}")
    runs = F.explode(F.regexp_extract_all(F.col(text), letters, F.lit(0))).alias("word")
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "word")]
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(*others, runs).withColumn("word", lower)


def group_spellings(occurrences: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Words, and for each the commoner spelling that it is probably a slip of.

    ``occurrences`` has a row for each place of a ``word``. Words of at least
    ``least_length`` characters and ``least_count`` places take part; nulls do not.
    A word's ``form`` is the commonest word one edit apart, if at least ``ratio``
    times as common; ``root`` is where following forms ends. Returns ``word``,
    ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    counted = occurrences.filter(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    words = stored(counted.filter(F.col("n") >= least_count), "words")
    slip = F.col("near_n") >= ratio * F.col("n")
    judged = stored(
        near_words(words).select(
            "word", F.when(slip, F.col("near")).alias("form"), "n", "n_near", F.when(slip, F.col("near_n")).alias("form_n")),
        "forms")
    roots = _roots(judged.filter("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
