"""Token counts and ids against the tokenizers' own libraries, over odd made-up texts."""

import random

import numpy as np
import pytest

from fxroll.llm import byte_bpe, token_counts


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = ["".join(rng.choice("ab'stredl  \n\t 1٣é😀ß.,\x1c\x85\xa0İ<|endoftext|>") for _ in range(rng.randint(0, 40))) for _ in range(4000)]
    return [*made, "", "a<|endoftext|>b", "x" * 5000, " " * 3000, "It's THE end."]


def test_ids_equal_the_library_and_decode_again(texts, tokenizer_dir):
    import tiktoken

    codec = byte_bpe.ByteCodec((tokenizer_dir / "byte_bpe_multi_50k.tiktoken").read_bytes())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=codec.ranks, special_tokens={})
    for text in texts:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_every_key_has_its_own_slot():
    keys = [str(k).encode() for k in range(5000)]
    assert sorted(map(byte_bpe.PerfectHash.of(keys), keys)) == list(range(5000))


def test_long_texts_are_split_alike(monkeypatch):
    text = "one two, 3 four's  five " * 50
    whole = byte_bpe._splitter().findall(text)
    monkeypatch.setattr(byte_bpe, "STRETCH", 40)
    assert [p for part in byte_bpe._pieces(text) for p in part] == whole


def test_counts_equal_the_library(texts, tokenizer_dir):
    from tokenizers import Tokenizer

    path = str(tokenizer_dir / "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    counts = token_counts.PieceCounts(open(path, encoding="utf-8").read())
    for text in texts:
        assert counts.count(text) == len(library.encode(text, add_special_tokens=False).ids), text


def test_null_and_empty_texts_have_no_tokens(spark, tokenizer_dir):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (2, "the the", 5)], "doc_id long, text string, n_tokens int")
    counted = token_counts.count_tokens(docs, str(tokenizer_dir / "word_bpe_49k.json"))
    assert sorted(r.n_tokens for r in counted.collect()) == [0, 0, 2]
    ranks = str(tokenizer_dir / "byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode_texts(byte_bpe.encode_texts(docs, ranks), ranks)
    assert sorted(bytes(r.decoded) for r in decoded.collect()) == [b"", b"", b"the the"]
