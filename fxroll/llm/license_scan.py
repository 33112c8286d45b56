"""Licences named or quoted in texts, found by ordered rules over their words.

Every rule is a regular expression over the lower-case words of a text. It runs
only where the text holds all of the rule's key words. Rules have a rank: an
identifier tells more than a quoted clause, a clause more than a name with a
version, and that more than a bare name. A detection that lies within one of at
least its own rank is left out, so "GNU General Public License version 3" is one
licence, not three.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that are always reported, wherever their words stand in a row.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

TAG, CLAUSE, VERSION, NAME, HINT = range(5)
#: How sure a detection of each rank is, and one by a phrase alone.
SURE = {TAG: 1.0, CLAUSE: 0.95, VERSION: 0.9, NAME: 0.7, HINT: 0.4}

_VERSION = "(?: license)?(?: version| v)? ?"
#: What a notice may say before the name.
_NOTICE = "(?:(?:licensed|released|distributed|available) under (?:the terms of )?(?:the |an? )?)?"

#: Licences with versions: label, key word, names and versions. A dot is a space between words.
VERSIONED = [
    ("agpl", "affero", "gnu affero general public license|affero general public license|affero gpl", "1.0 3.0 3"),
    ("agpl", "agpl", "gnu agpl|agpl", "1.0 3.0 3"),
    ("lgpl", "lesser", "gnu lesser general public license|lesser general public license", "2.1 3.0 3"),
    ("lgpl", "license", "gnu library general public license|library general public license", "2.0 2"),
    ("lgpl", "lgpl", "gnu lgpl|lgpl", "2.0 2.1 3.0 2 3"),
    ("gpl", "license", "gnu general public license|general public license", "1.0 2.0 3.0 1 2 3"),
    ("gpl", "gpl", "gnu gpl|gpl", "1.0 2.0 3.0 1 2 3"),
    ("gfdl", "license", "gnu free documentation license|free documentation license", "1.1 1.2 1.3"),
    ("apache", "apache", "apache software license|apache license|apache public license|apache", "1.0 1.1 2.0 2"),
    ("mpl", "mozilla", "mozilla public license", "1.0 1.1 2.0"),
    ("mpl", "mpl", "mpl", "1.0 1.1 2.0"),
    ("epl", "eclipse", "eclipse public license", "1.0 2.0"),
    ("edl", "eclipse", "eclipse distribution license", "1.0"),
    ("eupl", "european", "european union public licen[cs]e", "1.0 1.1 1.2"),
    ("eupl", "eupl", "eupl", "1.0 1.1 1.2"),
    ("cddl", "cddl", "cddl", "1.0 1.1"),
    ("cddl", "license", "common development and distribution license", "1.0 1.1"),
    ("cpl", "license", "common public license", "1.0"),
    ("cpal", "license", "common public attribution license", "1.0"),
    ("artistic", "artistic", "perl artistic license|artistic license|clarified artistic license", "1.0 2.0"),
    ("bsl", "boost", "boost software license", "1.0"),
    ("busl", "license", "business source license", "1.0 1.1"),
    ("sspl", "license", "server side public license", "1"),
    ("osl", "license", "open software license", "1.0 1.1 2.0 2.1 3.0"),
    ("afl", "license", "academic free license", "1.1 1.2 2.0 2.1 3.0"),
    ("ecl", "license", "educational community license", "1.0 2.0"),
    ("ofl", "license", "sil open font license|open font license", "1.0 1.1"),
    ("odbl", "license", "open database license", "1.0"),
    ("odc-by", "license", "open data commons attribution license", "1.0"),
    ("php", "php", "php license", "3.0 3.01"),
    ("python", "python", "python software foundation license|python license", "2 2.0"),
    ("qpl", "license", "q public license", "1.0"),
    ("zpl", "zope", "zope public license", "1.1 2.0 2.1"),
    ("ms-pl", "microsoft", "microsoft public license", "1.0"),
    ("cecill", "cecill", "cecill", "1.0 1.1 2.0 2.1"),
    ("mulanpsl", "mulan", "mulan permissive software license", "1 2"),
    ("openrail", "license", "open responsible ai license", "1.0"),
]

#: Licences without versions: label, key word and names.
UNVERSIONED = [
    ("mit", "mit", "mit license|mit licence|mit x11 license"),
    ("mit", "expat", "expat license"),
    ("mit-0", "mit", "mit no attribution(?: license)?"),
    ("isc", "isc", "isc license|isc licence"),
    ("0bsd", "0bsd", "0bsd"),
    ("bsd-2-clause", "bsd", "2 clause bsd|bsd 2 clause|two clause bsd|simplified bsd license"),
    ("bsd-2-clause", "freebsd", "freebsd license"),
    ("bsd-3-clause", "bsd", "3 clause bsd|bsd 3 clause|three clause bsd|new bsd license|modified bsd license|revised bsd license"),
    ("bsd-4-clause", "bsd", "4 clause bsd|bsd 4 clause|original bsd license"),
    ("bsd", "bsd", "bsd license|bsd licence|bsd style license"),
    ("zlib", "zlib", "zlib license|zlib libpng license"),
    ("unlicense", "unlicense", "the unlicense|unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware", "beerware license|beerware"),
    ("openssl", "openssl", "openssl license"),
    ("ruby", "ruby", "ruby license"),
    ("curl", "curl", "curl license"),
    ("postgresql", "postgresql", "postgresql license"),
    ("vim", "vim", "vim license"),
    ("ncsa", "ncsa", "university of illinois ncsa open source license|ncsa license"),
    ("w3c", "w3c", "w3c software notice and license|w3c license"),
    ("json", "json", "json license"),
    ("ijg", "jpeg", "independent jpeg group license"),
    ("cc0-1.0", "cc0", "cc0 1 0(?: universal)?|cc0"),
    ("public-domain", "domain", "(?:released|placed|dedicated|is) (?:in|into|to) the public domain|public domain dedication"),
]

#: The Creative Commons licences: the parts of their names after "by", and their versions.
COMMONS_PARTS = {
    "": "", "-sa": " share ?alike", "-nc": " non ?commercial", "-nd": " no ?deriv(?:ative)?s(?: works)?",
    "-nc-sa": " non ?commercial share ?alike", "-nc-nd": " non ?commercial no ?deriv(?:ative)?s(?: works)?",
}
COMMONS_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]

#: Sentences that stand in one licence's text only: label, key word and words.
CLAUSES = [
    ("mit", "granted", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "granted", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display"),
    ("zlib", "altered", "altered source versions must be plainly marked as such"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("bsl-1.0", "executable", "machine executable object code generated by a source language processor"),
    ("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("agpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("apache-2.0", "compliance", "you may not use this file except in compliance with the license"),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license"),
    ("wtfpl", "fuck", "you just do what the fuck you want to"),
    ("proprietary", "proprietary", "proprietary and confidential"),
    ("proprietary", "unauthorized", "unauthorized (?:copying|reproduction|distribution)[^.]{0,60} (?:is )?(?:strictly )?prohibited"),
]

#: Wording that speaks of some licence without naming one.
HINTS = [
    ("copyright", "copyright", "copyright (?:c |by )?(?:19|20)[0-9]{2}"),
    ("licensed", "licensed", "licensed under (?:the terms of )?(?:the|a|an) (?:[a-z0-9]+ ){1,4}licen[cs]e"),
    ("licensed", "released", "released under (?:the terms of )?(?:the|a|an) (?:[a-z0-9]+ ){1,4}licen[cs]e"),
]

#: Bytes of words in lower case; every other byte becomes a space. Bytes above 127 belong to words.
_WORDS = bytes(b | 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


class Rule(NamedTuple):
    rank: int
    label: str
    key: bytes
    pattern: re.Pattern


class Detection(NamedTuple):
    label: str
    first_word: int
    end_word: int
    rank: int


def _rule(rank: int, label: str, key: str, words: str) -> Rule:
    return Rule(rank, label, key.encode(), re.compile(f" {_NOTICE if rank in (VERSION, NAME) else ''}(?:{words})(?= )".encode()))


def _spaced(version: str) -> str:
    return version.replace(".", " ")


@lru_cache(maxsize=1)
def rules() -> tuple[Rule, ...]:
    """All rules, the most telling ones first."""
    made = []
    for label, key, names, versions in VERSIONED:
        for version in versions.split():
            full = f"{label}-{version if '.' in version or label in ('sspl', 'mulanpsl', 'python') else version + '.0'}"
            tag = _spaced(f"{label}-{version}".replace("-", " "))
            made.append(_rule(TAG, full, "spdx", f"spdx license identifier {tag}(?: only| or later)?"))
            made.append(_rule(VERSION, full, key, f"(?:{names}){_VERSION}{_spaced(version)}(?: or(?: any)? later(?: version)?| only)?"))
        made.append(_rule(NAME, label, key, names if label != "apache" else "apache license|apache software license"))
    for label, key, names in UNVERSIONED:
        made.append(_rule(TAG, label, "spdx", f"spdx license identifier {_spaced(label).replace('-', ' ')}"))
        made.append(_rule(NAME, label, key, names))
    for part, words in COMMONS_PARTS.items():
        short = part.replace("-", " ")
        names = f"creative commons attribution{words}(?: international| unported| generic)?"
        for version in COMMONS_VERSIONS:
            full, v = f"cc-by{part}-{version}", _spaced(version)
            made.append(_rule(TAG, full, "spdx", f"spdx license identifier cc by{short} {v}"))
            made.append(_rule(TAG, full, "creativecommons", f"creativecommons org licenses by{short} {v}"))
            made.append(_rule(VERSION, full, "cc", f"cc by{short}{_VERSION}{v}"))
            made.append(_rule(VERSION, full, "creative", f"{names}{_VERSION}{v}(?: international| unported| generic)?"))
        made.append(_rule(NAME, f"cc-by{part}", "cc", f"cc by{short}"))
        made.append(_rule(NAME, f"cc-by{part}", "creative", names))
    made += [_rule(CLAUSE, *clause) for clause in CLAUSES] + [_rule(HINT, *hint) for hint in HINTS]
    return tuple(sorted(made, key=lambda rule: rule.rank))


def _found(words: list[bytes]) -> Iterator[Detection]:
    """What the rules find, by place: the start that comes first, then the longest, then the rank."""
    by_key = _rules_by_key()
    present = by_key.keys() & set(words)
    if not present:
        return
    line, spots = b" %b " % b" ".join(words), []
    for rule in (rule for key in sorted(present) for rule in by_key[key]):
        spots += [(m.start(), -m.end(), rule.rank, rule.label) for m in rule.pattern.finditer(line)]
    # Words are counted from one detection to the next, so a long text is passed once.
    at = first = 0
    for start, end, rank, label in sorted(spots):
        first += line.count(b" ", at, start)
        at = start
        yield Detection(label, first, first + line.count(b" ", start, -end), rank)


@lru_cache(maxsize=1)
def _rules_by_key() -> dict[bytes, list[Rule]]:
    grouped: dict[bytes, list[Rule]] = {}
    for rule in rules():
        grouped.setdefault(rule.key, []).append(rule)
    return grouped


def detect(words: list[bytes]) -> list[Detection]:
    """Licences in a text's words; a detection within one of the same or a better rank is left out."""
    kept, reach = [], [0] * (HINT + 1)
    for found in _found(words):
        if found.end_word > max(reach[: found.rank + 1]):
            kept.append(found)
        reach[found.rank] = max(reach[found.rank], found.end_word)
    return kept


def _phrases(words: list[bytes]) -> list[Detection]:
    line, found = b" %b " % b" ".join(words), []
    for phrase, label in PHRASES.items():
        sought, at, first = b" %b " % phrase.encode(), 0, 0
        while (start := line.find(sought, at)) >= 0:
            first += line.count(b" ", at, start)
            found.append(Detection(label, first, first + phrase.count(" ") + 1, NAME))
            at, first = start + 1, first + 1
    return sorted(found, key=lambda d: (d.first_word, d.label))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``licenses``: a struct of ``n_words``, ``phrases``, ``detections`` and ``score``.

    ``phrases`` holds every place of the fixed phrases, ``detections`` what the
    rules find, both with label, first word and end word (exclusive, from 0).
    ``score`` says how sure the surest is; 0 without any. A null text counts as
    empty. An existing column ``licenses`` is replaced.
    """
    place = "array<struct<label:string,first_word:long,end_word:long>>"

    @F.udf(f"struct<n_words:long,phrases:{place},detections:{place},score:double>")
    def scan(raw):
        words = (raw or b"").translate(_WORDS).split()
        phrases, detections = _phrases(words), detect(words)
        score = max((SURE[d.rank] for d in [*phrases, *detections]), default=0.0)
        return len(words), [d[:3] for d in phrases], [d[:3] for d in detections], score

    return docs.withColumn("licenses", scan(F.col(text).cast("binary")))
