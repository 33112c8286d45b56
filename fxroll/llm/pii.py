"""Personal data in texts: fixed patterns plus a semi-Markov conditional random field.

The patterns find addresses, cards and phone numbers in their plain notation.
What they leave is searched by the random field for looser notations
(``(020) 7946 0123``, ``jo [at] mail.example``). It scores whole segments, so a
feature can ask for a segment's digit count or check sum, and a dynamic program
over segments of at most ``MAX_TOKENS`` tokens chooses boundaries and types
together.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxroll.llm.spans import Span, digest, gaps, joined

KINDS = ("email", "ip", "card", "phone")
MAX_TOKENS = 20
#: Weight of the found labelling against its best rival with the segment left out, in log odds.
MIN_MARGIN = 1.0

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
# Inside a digit run no match can begin that does not begin at the run's start.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> list[Span]:
    """Matches of local part, ``@`` and dotted domain, found from each ``@`` in linear time."""
    found, free = [], 0
    for m in _DOMAIN.finditer(text):
        at = m.start()
        floor = max(free, text.rfind("@", 0, at) + 1)
        start = at - _LOCAL.match(text[floor:at][::-1]).end()
        if start < at:
            found.append(("email", start, m.end()))
            free = m.end()
    return found


def pattern_spans(text: str) -> list[Span]:
    """Spans in plain notation, by kind as in ``KINDS``, then by start.

    Matches of one kind never overlap. An address part above 255, a card
    number failing its check sum and a phone number outside 9 to 15 digits are
    left out.
    """
    found = _emails(text) if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


# --- The random field -------------------------------------------------------------------------

_TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|\s+|.", re.S)
#: A stretch worth decoding: from a digit or at sign on, with what is joined to it.
_TRIGGER = re.compile(r"[0-9@]|[\[(]at[\])]")
_REACH = re.compile(r"(?:\S|(?<=at[\])]) |(?<=dot[\])]) | (?= ?[0-9(+\[.]|dot |at ))*")
_CUES = {"tel": 0, "phone": 0, "call": 0, "mobile": 0, "fax": 0, "card": 1, "visa": 1, "credit": 1,
         "mail": 2, "email": 2, "contact": 2, "write": 2, "ip": 3, "host": 3, "server": 3}
#: Tokens before a segment in which a cue counts.
CUE_REACH = 6
N_FEATURES = 34
#: Tokens that are decoded at once, at most.
STRETCH = 240
_WORD = re.compile(r"[^\W_]*")


def _features(text: str, start: int, end: int, cue: int | None) -> list[int]:
    """Numbers of the features that hold for the segment as a whole."""
    s = text[start:end]
    groups = re.findall("[0-9]+", s)
    digits = "".join(groups)
    n = len(digits)
    letters = any(c.isalpha() for c in s)
    at = "@" in s or bool(re.search(r"[\[(]at[\])]", s))
    f = [0, 1 + min(6, sum(n >= k for k in (1, 4, 7, 9, 13, 16, 20)))]
    f += [8] * at + [9] * letters + [10] * (s[0] in "(+") + [11] * (len(groups) == 4)
    f += [12] * (13 <= n <= 19 and luhn(digits))
    f += [13] * (len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups))
    f += [14] * (start > 0 and text[start - 1].isalnum()) + [15] * (end < len(text) and text[end].isalnum())
    f += [16] * (len(groups) >= 3) + [17] * (len(groups) == 1) + [18] * (" " in s)
    f += [19] * ("." in s) + [20] * ("-" in s) + [21] * any(c in s for c in ":/,;=%#*&$|_")
    f += [22] * bool(re.search(r"(?:@|[\[(]at[\])]) ?[A-Za-z0-9-]+(?:\.| ?[\[(]dot[\])] ?)[A-Za-z]{2,}$", s))
    f += [23] * (9 <= n <= 12 and not letters) + [24] * (len(groups) > 5)
    f += [25] * (bool(groups) and 2 <= len(groups[0]) <= 4 and len(groups[-1]) in (3, 4))
    f += [27] * bool(re.match(r"[A-Za-z0-9._+-]+ ?(?:@|[\[(]at)", s)) + [32] * digits.startswith("0")
    f += [26] * (s[0] == "(" and ")" in s and 3 <= len(groups) <= 4)
    f += [33] * (9 <= n <= 13 and not letters and 3 <= len(groups) <= 5 and all(2 <= len(g) <= 4 for g in groups[1:]) and len(groups[-1]) == 4)
    if cue is not None:
        f.append(28 + cue)
    return f


def _lattice(text: str) -> tuple[list[re.Match], list[tuple[int, int]], np.ndarray]:
    """Tokens, the segments that may be an entity (first and last token), and their features."""
    tokens = list(_TOKEN.finditer(text))
    segments, rows, cue, cue_at = [], [], None, -9
    edge = [t[0].isalnum() for t in tokens]
    for i, t in enumerate(tokens):
        if t[0].lower() in _CUES:
            cue, cue_at = _CUES[t[0].lower()], i
        if not (edge[i] or t[0] in "(+"):
            continue
        seen = False
        for j in range(i, min(len(tokens), i + MAX_TOKENS)):
            seen |= tokens[j][0][0] in "0123456789@" or tokens[j][0] == "at"
            if seen and edge[j] and j - i >= 1:
                segments.append((i, j))
                row = np.zeros(N_FEATURES)
                row[_features(text, t.start(), tokens[j].end(), cue if i - cue_at <= CUE_REACH else None)] = 1
                rows.append(row)
    return tokens, segments, np.array(rows).reshape(-1, N_FEATURES)


def _logsum(x: np.ndarray, axis: int | None = None) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + (top.max() if axis is None else np.squeeze(top, axis))


class SegmentField:
    """Weights by kind and feature, and by pairs of neighbouring labels (0: no entity)."""

    def __init__(self) -> None:
        self.weights = np.zeros((len(KINDS), N_FEATURES))
        self.moves = np.zeros((len(KINDS) + 1, len(KINDS) + 1))

    def _sweep(self, n: int, segments: list, scores: np.ndarray, backward: bool = False) -> np.ndarray:
        """Log weight of all labellings up to (or from) each token boundary, by the label next to it."""
        best = np.full((n + 1, len(KINDS) + 1), -1e9)
        best[n if backward else 0, 0] = 0.0
        by_edge: dict[int, list[int]] = {}
        for k, (i, j) in enumerate(segments):
            by_edge.setdefault(i if backward else j + 1, []).append(k)
        for at in (range(n - 1, -1, -1) if backward else range(1, n + 1)):
            if backward:
                best[at, :] = self.moves[:, 0] + best[at + 1, 0]
                for k in by_edge.get(at, ()):
                    after = best[segments[k][1] + 1, :]
                    for y in range(len(KINDS)):
                        best[at, :] = np.logaddexp(best[at, :], self.moves[:, y + 1] + scores[k, y] + after[y + 1])
            else:
                best[at, 0] = _logsum(best[at - 1] + self.moves[:, 0])
                for k in by_edge.get(at, ()):
                    came = best[segments[k][0]][:, None] + self.moves[:, 1:]
                    best[at, 1:] = np.logaddexp(best[at, 1:], _logsum(came, 0) + scores[k])
        return best

    def fit(self, examples: list[tuple[str, list[Span]]], epochs: int = 8, rate: float = 0.4) -> "SegmentField":
        """Raise the likelihood of the given labellings by adaptive gradient steps."""
        lattices = [(*_lattice(text), spans) for text, spans in examples]
        size_w, size_m = np.full_like(self.weights, 1e-2), np.full_like(self.moves, 1e-2)
        for _ in range(epochs):
            for tokens, segments, rows, spans in lattices:
                if not segments:
                    continue
                scores = rows @ self.weights.T
                ahead = self._sweep(len(tokens), segments, scores)
                behind = self._sweep(len(tokens), segments, scores, backward=True)
                total = _logsum(ahead[-1])
                gold = {(s, e): KINDS.index(kind) for kind, s, e in spans}
                grad = np.zeros_like(self.weights)
                move = np.zeros_like(self.moves)
                for k, (i, j) in enumerate(segments):
                    into = ahead[i][:, None] + self.moves[:, 1:] + scores[k] + behind[j + 1, 1:] - total
                    p = np.exp(into)
                    move[:, 1:] -= p
                    share = -p.sum(0)
                    y = gold.get((tokens[i].start(), tokens[j].end()))
                    if y is not None:
                        share[y] += 1
                        move[0, y + 1] += 1
                    grad += share[:, None] * rows[k]
                grad -= 0.0005 * self.weights
                size_w += grad**2
                size_m += move**2
                self.weights += rate * grad / np.sqrt(size_w)
                self.moves[:, 1:] += (rate * move / np.sqrt(size_m))[:, 1:]
        return self

    def decode(self, text: str) -> list[Span]:
        """The best labelling's entities whose score exceeds ``MIN_MARGIN``."""
        tokens, segments, rows = _lattice(text)
        if not segments:
            return []
        scores = rows @ self.weights.T
        n = len(tokens)
        best = np.full((n + 1, len(KINDS) + 1), -1e9)
        best[0, 0] = 0.0
        back: dict[tuple[int, int], tuple[int, int, int]] = {}
        ending: dict[int, list[int]] = {}
        for k, (_, j) in enumerate(segments):
            if scores[k].max() > 0:
                ending.setdefault(j + 1, []).append(k)
        for at in range(1, n + 1):
            came = best[at - 1] + self.moves[:, 0]
            back[at, 0] = (at - 1, int(came.argmax()), -1)
            best[at, 0] = came.max()
            for k in ending.get(at, ()):
                i = segments[k][0]
                for y in range(len(KINDS)):
                    came = best[i] + self.moves[:, y + 1]
                    if came.max() + scores[k, y] > best[at, y + 1]:
                        best[at, y + 1] = came.max() + scores[k, y]
                        back[at, y + 1] = (i, int(came.argmax()), k)
        found, at, y = [], n, int(best[n].argmax())
        while at > 0:
            i, before, k = back[at, y]
            if k >= 0 and scores[k, y - 1] + self.moves[before, y] > MIN_MARGIN:
                found.append((KINDS[y - 1], tokens[i].start(), tokens[segments[k][1]].end()))
            at, y = i, before
        return found[::-1]

    def decode_long(self, text: str) -> list[Span]:
        """As ``decode``, in stretches of bounded length.

        They overlap, so that each entity lies whole in one of them, with its cue.
        """
        edges = [t.start() for t in _TOKEN.finditer(text)]
        found, first, free = [], 0, 0
        while first + STRETCH < len(edges):
            low = edges[first]
            # What starts here or later may go on beyond the stretch; the next one decides it.
            open_from = first + STRETCH - MAX_TOKENS
            first = open_from - CUE_REACH - 1
            for kind, s, e in self.decode(text[low : edges[open_from + MAX_TOKENS]]):
                if free <= low + s < edges[open_from]:
                    found.append((kind, low + s, low + e))
                    free = low + e
                    if free > edges[first]:
                        first = min(first, bisect_left(edges, low + s))
        low = edges[first] if edges else 0
        return found + [(kind, low + s, low + e) for kind, s, e in self.decode(text[low:]) if low + s >= free]


def labelled_examples(count: int = 350, seed: int = 7) -> list[tuple[str, list[Span]]]:
    """Labelled lines from made-up templates: entities in loose notation among look-alikes."""
    rng = np.random.default_rng(seed)

    def num(n: int) -> str:
        return "".join(map(str, rng.integers(0, 10, n)))

    def word() -> str:
        return "".join(rng.choice(list("aeiourstlnmdp"), rng.integers(2, 9)))

    def pick(*choices):
        return choices[rng.integers(len(choices))]

    def card() -> str:
        body = "4" + num(14)
        body += next(str(d) for d in range(10) if luhn(body + str(d)))
        return pick(".", "/", "  ").join(body[i : i + 4] for i in (0, 4, 8, 12))

    def phone() -> str:
        return pick(f"({num(3)}) {num(3)}-{num(4)}", f"({num(3)}) {num(4)} {num(4)}", f"0{num(3)} {num(3)} {num(4)}",
                    pick("-", ".").join((num(3), num(3), num(4))), f"00{num(2)} {num(3)} {num(3)} {num(3)}",
                    f"+{rng.integers(1, 99)}/{num(3)}/{num(3)}/{num(4)}")

    made = {
        "email": lambda: f"{word()}{pick('', num(2))} {pick('[at]', '(at)')} {word()}{pick('.', ' [dot] ', ' (dot) ')}{pick('com', 'org', 'net', 'de')}",
        "ip": lambda: pick(" . ", "[.]", "(.)").join(str(rng.integers(0, pick(10, 256))) for _ in range(4)),
        "card": card,
        "phone": phone,
    }
    cues = {"email": ["mail", "contact", "write"], "ip": ["host", "ip"], "card": ["card", "visa"], "phone": ["tel", "call", "phone"]}
    other = [
        lambda: num(rng.integers(1, 18)), lambda: f"20{num(2)}-0{rng.integers(1, 9)}-{rng.integers(10, 29)}",
        lambda: f"{rng.integers(10, 23)}:{rng.integers(10, 59)}", lambda: f"{num(1)}.{num(1)}.{num(2)}",
        lambda: f"{num(3)},{num(3)}.{num(2)}", lambda: f"{word()}{num(3)}", lambda: f"{num(6)}{word()}{num(4)}",
        lambda: f"{num(3)} {word()} {num(4)}", lambda: f"@{word()}", lambda: f"({num(4)})",
        lambda: f"{num(2)} {num(2)} {num(2)}", lambda: f"{num(3)} {num(3)} {num(3)}", lambda: f"20{num(2)}-0{num(1)}-1{num(1)} 1{num(1)}:{num(2)}", lambda: f"{num(4)} {num(4)} {num(4)} {num(4)}", lambda: f"{word()}@{word()}",
        lambda: f"({num(1)}) {word()} ({num(1)})", lambda: bytes(rng.integers(0, 256, rng.integers(8, 24)).tolist()).hex(), lambda: f"{num(4)}-{num(4)}", lambda: f"{word()} (at) {word()}",
    ]
    examples = []
    for _ in range(count):
        kind = pick(*KINDS, *[None] * 5)
        text = " ".join(word() for _ in range(rng.integers(0, 3)))
        if kind and rng.random() < 0.4:
            text += " " + pick(*cues[kind])
        text = (text + " ").lstrip()
        entity = made[kind]() if kind else pick(*other)()
        spans = [(kind, len(text), len(text) + len(entity))] if kind else []
        if entity[0] not in "(+" and not entity[0].isalnum():
            spans = []
        examples.append((text + entity + pick("", ".", ", ") + " " + word(), spans))
    return examples


@lru_cache(maxsize=1)
def default_field() -> SegmentField:
    return SegmentField().fit(labelled_examples())


def loose_spans(text: str, taken: list[Span], field: SegmentField) -> list[Span]:
    """Entities that the random field finds where no span of ``taken`` lies."""
    found = []
    for low, high in gaps(len(text), taken):
        at = low
        while m := _TRIGGER.search(text, at, high):
            # What stands before the trigger gives the segment's left part and its cue.
            start = max(at, m.start() - 40)
            while start > 0 and start < m.start() and text[start - 1].isalnum():
                start += 1
            if start > 0 and text[start - 1].isalnum():  # a run too long for an entity
                at = max(m.end(), _WORD.match(text, m.start(), high).end())
                continue
            end = min(high, _REACH.match(text, m.start(), high).end() + 1)
            end = _WORD.match(text, end, high).end()
            found += [(kind, start + s, start + e) for kind, s, e in field.decode_long(text[start:end])]
            at = max(end, m.end())
    return found


def _ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame, text: str = "text", field: SegmentField | None = None) -> DataFrame:
    """Add ``pii``: the spans in plain notation and all spans, found in the whole text.

    ``pii.plain`` and ``pii.all`` are arrays of (kind, start, end), by kind, then
    start; positions are code points, ends exclusive. A null text counts as
    empty and has no spans. Rows are neither merged nor dropped; an existing
    column ``pii`` is replaced.
    """
    model = field or default_field()
    span = "array<struct<kind:string,start:int,end:int>>"

    @F.udf(f"struct<plain:{span},all:{span}>")
    def scan(value):
        if not value:
            return [], []
        plain = pattern_spans(value)
        return plain, _ordered(plain + loose_spans(value, plain, model))

    return docs.withColumn("pii", scan(F.col(text)))


def digest_columns(found: DataFrame) -> DataFrame:
    """Per document: plain spans by kind, their digest, and all spans as text."""

    def count(kind: str) -> Column:
        return F.size(F.filter("pii.plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS),
        F.udf(digest, "string")("pii.plain").alias("base_sha256"), F.udf(joined, "string")("pii.all").alias("spans"))
