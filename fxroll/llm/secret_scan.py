"""Credentials in texts: fixed patterns plus strings that their surroundings cannot explain.

The patterns find assignments to sensitive names, access keys and long
hexadecimal strings. Beyond these, a string near a sensitive word is a secret if
it is news to a compressor: zstandard, primed with a dictionary of the corpus's
own words, compresses the surroundings with and without the string, and the
bytes that the string adds are measured against its length. Of a private key
block all lines are secret.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import pairwise

import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxroll.llm.spans import Span, digest, gaps, joined

KINDS = ("assign", "access", "hex")
#: Compressed bytes that a secret adds per character of its own, at least.
MIN_NOVELTY = 0.72
#: Characters before and after a candidate that count as its surroundings.
AROUND = 160

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_SENSITIVE = re.compile(r"passw|passphrase|secret|token|credential|api[ _-]?key|private[ _-]key|access[ _-]key|bearer", re.I | re.A)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.~!@#$%^&*-]{12,}")
#: Mail addresses often stand before a credential, as its owner.
_ADDRESS = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]+\.?")
_STRING = re.compile(r"[A-Za-z0-9+/_=.~!@#$%^&*-]*")
#: A candidate starts at most so many characters after its sensitive word, or ends as many before it.
REACH = 60
_KEY_EDGE = re.compile(r"-----(BEGIN|END) ([A-Z0-9 ]*)-----")
#: What may stand between two strings of one list or of one wrapped value.
_BETWEEN = re.compile(r"""(?:[\s"'`,;|()\[\]{}<>]|\\[nrt]?)*+""")
_LINE = re.compile(r"[A-Za-z0-9+/_=-]++(?![^\s\"'`,;\\])")
#: Lines of a wrapped value are at least so long, but for the last.
LEAST_LINE = 32


def pattern_spans(text: str) -> list[Span]:
    """Spans that the fixed patterns find, by start, then by kind as in ``KINDS``."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return _ordered(found)


def _ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


@lru_cache(maxsize=2)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    primed = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(dictionary) >= 8 else None
    return zstandard.ZstdCompressor(level=9, dict_data=primed, write_content_size=False, write_checksum=False)


def novelty(before: str, candidate: str, after: str, dictionary: bytes) -> float:
    """Compressed bytes that the candidate adds to its surroundings, per byte of its own."""
    compress = _compressor(dictionary).compress
    own = candidate.encode()
    return (len(compress(before.encode() + own + after.encode())) - len(compress((before + after).encode()))) / len(own)


def _mixed(candidate: str) -> bool:
    """Whether the string has a digit and letters, as made-up strings do and words do not."""
    return any(c.isdigit() for c in candidate) and any(c.isalpha() for c in candidate)


def _plain(around: str) -> str:
    """Surroundings without strings that may be secrets themselves, since these make each other look familiar."""
    return _CANDIDATE.sub(lambda m: "" if _mixed(m[0]) else m[0], around)


def _key_bodies(text: str) -> list[tuple[int, int]]:
    """What stands between the first and last line of each private key block."""
    found, edges = [], list(_KEY_EDGE.finditer(text))
    for begin, end in pairwise(edges):
        if begin[1] == "BEGIN" and "PRIVATE KEY" in begin[2] and end[1] == "END":
            if any(_mixed(m[0]) for m in _CANDIDATE.finditer(text, begin.end(), end.start())):
                found.append((begin.end(), end.start()))
    return found


def _wrapped_end(text: str, start: int, end: int, high: int) -> int:
    """Where a value ends that goes on in further lines of the same length and a shorter last one."""
    width, lines = end - start, 1
    while width >= LEAST_LINE:
        between = _BETWEEN.match(text, end, high)
        line = _LINE.match(text, between.end(), high)
        if not line or len(line[0]) > width or not ("\n" in between[0] or "\\n" in between[0]):
            break
        if len(line[0]) < width:
            return line.end() if lines > 1 or line[0].endswith("=") or _mixed(line[0]) else end
        end, lines = line.end(), lines + 1
    return end


def novel_spans(text: str, taken: list[Span], dictionary: bytes) -> list[Span]:
    """Incompressible strings near a sensitive word and whole private keys, outside the spans of ``taken``.

    They are values given to a sensitive name in free notation, so their kind is
    ``assign``. Strings that directly follow a found one are tested however far
    the word is, and a value that is wrapped over several lines is one span.
    """
    words = [m.span() for m in _SENSITIVE.finditer(text)]
    if not words:
        return []
    found, bodies = [], _key_bodies(text)
    for low, high in gaps(len(text), taken) if bodies else []:
        for start, end in bodies:
            piece = text[max(low, start) : min(high, end)].strip()
            if piece:
                s = text.index(piece, max(low, start))
                found.append(("assign", s, s + len(piece)))

    def secret_end(m: re.Match, high: int) -> int | None:
        s, e = m.start(), m.start() + len(m[0].rstrip(".!-"))
        s += text[max(0, s - 1) : s + 1] in ("\\n", "\\r", "\\t")
        if e - s >= 12 and _mixed(text[s:e]) and novelty(_plain(text[max(0, s - AROUND) : s]), text[s:e], _plain(text[e : e + AROUND]), dictionary) >= MIN_NOVELTY:
            e = _wrapped_end(text, s, e, high)
            found.append(("assign", s, e))
            return e
        return None

    for low, high in gaps(len(text), [*taken, *(("assign", *body) for body in bodies)]):
        done = low
        for first, last in words:
            if first - REACH >= high:
                break
            # A string before the word is tested whole, so one that the word is part of is left to the search after it.
            at = max(done, first - REACH)
            while done < at < high and _STRING.match(text, at - 1, at).end() == at:
                at -= 1
            while at < min(high, first) and (m := _CANDIDATE.search(text, at, high)) and m.end() <= first:
                at = done = max(m.end(), not _ADDRESS.fullmatch(m[0]) and secret_end(m, high) or 0)
            at, reach = max(last, done), last + REACH
            while at < min(high, reach) and (m := _CANDIDATE.search(text, at, high)) and m.start() < reach:
                end = secret_end(m, high)
                at = done = max(m.end(), end or 0)
                if end:
                    reach = max(reach, _BETWEEN.match(text, at, high).end() + 1)
    return found


def word_dictionary(docs: DataFrame, text: str = "text", words: int = 6000) -> bytes:
    """The commonest words and identifiers of a corpus, most common last, to prime the compressor.

    A word counts once for each document that holds it, over all documents. The
    commonest are chosen on the executors; only they reach the driver.
    """
    common = (
        docs.select(F.explode(F.array_distinct(F.split(text, r"[^\p{L}_]+"))).alias("word"))
        .filter(F.length("word").between(3, 40))
        .groupBy("word").count().orderBy(F.desc("count"), "word").limit(words)
        .agg(F.collect_list(F.struct("count", "word")).alias("words")).first().words
    )
    return " ".join(r["word"] for r in sorted(common, key=lambda r: (-r["count"], r["word"]), reverse=True)).encode()


def find_secrets(docs: DataFrame, dictionary: bytes, text: str = "text") -> DataFrame:
    """Add ``secrets``: spans of the fixed patterns and all spans, found in the whole text.

    ``secrets.plain`` and ``secrets.all`` are arrays of (kind, start, end), by
    start, then kind; positions are code points, ends exclusive. A null text
    counts as empty. An existing column ``secrets`` is replaced.
    """
    span = "array<struct<kind:string,start:int,end:int>>"

    @F.udf(f"struct<plain:{span},all:{span}>")
    def scan(value):
        if not value:
            return [], []
        plain = pattern_spans(value)
        return plain, _ordered(plain + novel_spans(value, plain, dictionary))

    return docs.withColumn("secrets", scan(F.col(text)))


def mask_secrets(found: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every span of ``secrets.all`` in the text by ``mask``; overlapping spans by one."""

    @F.udf("string")
    def masked(value, spans):
        return mask.join(value[s:e] for s, e in _kept(len(value), spans)) if spans else value

    return found.withColumn(text, masked(F.col(text), F.col("secrets.all")))


def _kept(length: int, spans: list[Span]) -> list[tuple[int, int]]:
    """What is kept around merged spans; empty at an end that a span touches."""
    kept, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if start > at or not kept:
            kept.append((at, start))
        at = max(at, end)
    return [*kept, (at, length)]


def digest_columns(found: DataFrame) -> DataFrame:
    """Per document: pattern spans by kind, their digest, and all spans as text."""

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets.plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS),
        F.udf(digest, "string")("secrets.plain").alias("base_sha256"), F.udf(joined, "string")("secrets.all").alias("spans"))
