"""Token counts of texts under a public tokenizer, without making token ids.

A tokenizer with word ends never joins across white space, so a text's count is
the sum over its white-space separated pre-tokens. Each distinct pre-token is
counted once and its count is joined to the pre-token's frequency in each document.
"""

from __future__ import annotations

import os
from collections import Counter
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct pre-tokens whose counts a worker keeps; beyond that it starts anew.
KEPT = 600_000
#: Marks that always end a pre-token of ASCII letters.
_STOPS = b".,;:!?"


class PieceCounts(dict):
    """Tokens of each distinct pre-token (as bytes), counted when first met."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def learn(self, pieces: list[bytes]) -> None:
        """Count pre-tokens not met before; plain ones need no normalising."""
        plain = [p for p in pieces if p.isalpha() and p.islower()]
        other = [p for p in pieces if not (p.isalpha() and p.islower())]
        tokenize = self.tokenizer.model.tokenize
        self.update((p, len(tokenize(p.decode()))) for p in plain)
        encoded = self.tokenizer.encode_batch_fast([p.decode() for p in other], add_special_tokens=False)
        self.update(zip(other, map(len, encoded), strict=True))

    def count(self, text: str) -> int:
        """Tokens of the whole text: frequency times count, summed over distinct pre-tokens."""
        data = text.encode()
        # Case never matters, but for strings of special tokens such as <|end|>.
        frequency = Counter((data if b"<|" in data else data.lower()).split())
        for piece in [p for p in frequency if p[-1] in _STOPS and p not in self and p[:-1].isalpha()]:
            n = frequency.pop(piece)
            frequency[piece[:-1]] += n
            frequency[piece[-1:]] += n
        if len(self) > KEPT:
            self.clear()
        if unknown := [p for p in frequency if p not in self]:
            self.learn(unknown)
        return sum(n * self[p] for p, n in frequency.items())


@lru_cache(maxsize=2)
def piece_counts(tokenizer_json: str) -> PieceCounts:
    return PieceCounts(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the length of each whole text under the tokenizer file.

    The tokenizer must split at white space and drop it. No begin, end or other
    special tokens are added; special strings inside a text count as the library
    reads them. A null text counts as empty. An existing ``n_tokens`` is replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    count = F.udf(lambda value: piece_counts(tokenizer_json).count(value) if value else 0, "long")
    return docs.withColumn("n_tokens", count(F.col(text)))
