"""Fill-in-the-middle texts, licences and spelling groups on small made-up rows and on whole documents."""

import hashlib
import random
import re
from collections import Counter

import pytest

from fxroll.llm import fill_in_middle as fim
from fxroll.llm import license_scan, queries, spelling
from fxroll.sources.tables import read_table

UNIT = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", " \n", "word", "  two words ", "a<P>b c", "<S> <M>", "é ü　x ß", "x" * 5000 + " y", "a < P > b <", "\x00 a\x1f"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rearranged(doc_id, text):
    """n, form, lengths and output of one document, worked out with plain strings."""
    units = UNIT.findall(text)
    draw = [int(sha(f"42:{doc_id}")[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or draw[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(d % (len(units) + 1) for d in draw[:2])
    first, middle, last = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if draw[3] % 100 < 80:
        return len(units), "spm", len(first), len(middle), f"<S>{last}<P>{first}<M>{middle}"
    return len(units), "psm", len(first), len(middle), f"<P>{first}<S>{last}<M>{middle}"


def test_rearranged_texts_equal_plain_slicing(spark):
    rows = [(i, ODD[i % len(ODD)], "extra") for i in range(150)] + [(3, "again and again", None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, fim string")
    found = fim.restore_texts(fim.rearrange_texts(docs)).collect()
    assert len(found) == len(rows)
    for r in found:
        text = r.text or ""
        assert tuple(r.fim[c] for c in ("units", "form", "prefix_chars", "middle_chars", "output")) == rearranged(r.doc_id, text)
        assert r.restored == text
    assert fim.restore_texts(fim.rearrange_texts(docs.limit(0))).count() == 0
    nameless = spark.createDataFrame([(None, "some words")], "doc_id long, text string")
    assert fim.restore_texts(fim.rearrange_texts(nameless)).first().restored == "some words"


@pytest.mark.parametrize("form", [fim.PREFIX_FIRST, fim.SUFFIX_FIRST])
def test_every_cut_is_undone(form):
    text = "ab <é>".encode()
    for last in range(len(text) + 1):
        for first in range(last + 1):
            assert fim.restored(fim.rearranged(text, first, last, form), form) == text


def test_rearranged_documents_digests(spark, small):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, small, "documents").collect()}
    found = queries.rearranged_documents(spark, small).collect()
    assert len(found) == len(texts) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        n, form, first, middle, output = rearranged(r.doc_id, texts[r.doc_id])
        assert tuple(r) == (r.doc_id, n, form, first, middle, sha(output), sha(texts[r.doc_id]))


def phrase_places(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    places = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    return len(words), sorted(places)


LICENSED = {
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
    "under the GNU General Public License, version 3 or any later version": "gpl,gpl-3.0",
    "GNU Lesser General Public License v2.1": "gpl,lgpl-2.1",
    "Released under the MIT License. All rights reserved.": "mit,reserved",
    "// SPDX-License-Identifier: Apache-2.0": "apache-2.0",
    "https://creativecommons.org/licenses/by-sa/3.0/": "cc-by-sa-3.0",
    "Redistribution and use in source and binary forms, with or without\n * modification, are permitted": "bsd",
    "Er kommt mit der Lizenz, general remarks are public": "",
    "cc by cc by": "cc-by",
    "ALL RIGHTS  RESERVED é": "reserved",
}


def test_licences_in_notices(spark, scratch_dir):
    texts = [*LICENSED, None, "", "mit " * 3000 + "License"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licenses string")
    rows.write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r for r in queries.document_licenses(spark, scratch_dir).collect()}
    for i, text in enumerate(texts):
        n_words, places = phrase_places(text or "")
        starts = [start for start, _ in places]
        assert found[i][1:5] == (n_words, len(places), min(starts, default=None), max(starts, default=None))
        assert found[i].base_labels == ",".join(sorted({label for _, label in places}))
        assert found[i].labels == LICENSED.get(text, "mit" if text and len(text) > 999 else "")
        assert (found[i].score > 0) == bool(found[i].labels) and found[i].score <= 1
    assert license_scan.scan_licenses(rows.limit(0)).count() == 0


def test_phrases_of_all_documents(spark, small):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, small, "documents").collect()}
    for r in queries.document_licenses(spark, small).collect():
        n_words, places = phrase_places(texts[r.doc_id])
        assert (r.n_words, r.n_base, r.base_labels) == (n_words, len(places), ",".join(sorted({label for _, label in places})))


def test_rules_run_where_their_key_word_stands():
    rules = license_scan.rules()
    assert len(rules) > 300 and [r.rank for r in rules] == sorted(r.rank for r in rules)
    for rule in rules:
        names = re.sub(rb"\(\?:[^()]*\)\?", b"", rule.pattern.pattern)
        assert rule.key in names, rule


def detections(words):
    """Which detections lie within none of the same or a better rank, by comparing all with all."""
    found = list(license_scan._found(words))
    return [
        d for i, d in enumerate(found)
        if not any(
            o.first_word <= d.first_word and o.end_word >= d.end_word and o.rank <= d.rank
            and ((o.first_word, o.end_word, o.rank) != (d.first_word, d.end_word, d.rank) or j < i)
            for j, o in enumerate(found) if j != i)
    ]


def test_contained_detections_are_left_out():
    rng = random.Random(3)
    parts = "gnu general public license version 3 cc by nc sa 4 0 mit apache 2 licensed under the spdx identifier gpl lesser".split()
    for _ in range(300):
        words = [rng.choice(parts).encode() for _ in range(60)]
        assert license_scan.detect(words) == detections(words)


def spellings(counts, ratio=10):
    """Form, root, near words and the form's count of each word, by comparing all words with all."""
    near = {w: [o for o in counts if abs(len(o) - len(w)) < 2 and spelling.one_edit_apart(w, o)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_one_edit_apart_equals_all_edits():
    rng = random.Random(1)
    for _ in range(500):
        a, b = ("".join(rng.choice("ab") for _ in range(rng.randint(1, 5))) for _ in range(2))
        edits = {a[:i] + c + a[i + d :] for i in range(len(a) + 1) for c in ("", "a", "b") for d in (0, 1)} - {a}
        assert spelling.one_edit_apart(a, b) == (b in edits)


@pytest.mark.parametrize("subtree_words", [10, 10**6])
def test_spellings_equal_all_pairs(spark, monkeypatch, subtree_words):
    monkeypatch.setattr(spelling, "SUBTREE_WORDS", subtree_words)
    rng = random.Random(7)
    words = {"".join(rng.choice("aeinstrlé") for _ in range(rng.randint(7, 9))): rng.choice([2, 3, 40, 500]) for _ in range(80)}
    for word in list(words):
        for n in (2, 30, 30):
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", "x", "ab"]) + word[i + 1 :]
            words[word] = n
    words["a" * 3000] = words["a" * 2999] = 2
    rows = [(w,) for w, n in words.items() for _ in range(n)] + [("aaaaaaab",), ("short",), ("short",), (None,), (None,)]
    found = spelling.group_spellings(spark.createDataFrame(rows, "word string")).collect()
    kept = {w: n for w, n in words.items() if len(w) >= 7}
    assert {r.word: tuple(r)[1:] for r in found} == spellings(kept) and len(found) == len(kept)
    assert any(r.root not in (r.word, r.form) for r in found)


def test_letter_runs_of_odd_texts(spark):
    rows = [(1, "Äpfel É-mail aB1cd", "w"), (2, None, "w"), (3, "", "w"), (4, "1 2", "w")]
    docs = spark.createDataFrame(rows, "id long, text string, word string")
    assert Counter(map(tuple, spelling.letter_runs(docs).collect())) == Counter((1, w) for w in ["Äpfel", "É", "mail", "ab", "cd"])
    assert spelling.group_spellings(spelling.letter_runs(docs.limit(0))).count() == 0
