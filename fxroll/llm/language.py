"""Language identification with a convolutional network over bytes.

Texts are cut into windows of fixed length. Filters of several widths slide over
a window's embedded bytes, each filter keeps its largest response, and a softmax
over these gives the window's language. A text's probabilities are the geometric
mean over all its windows, weighted by their bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
DEPTH = 8
#: Windows that one pass of the network takes, which bounds its memory.
BATCH = 512
UNKNOWN = "und"
#: Letters, and numbers that are not digits, such as fractions.
_LETTER = re.compile(r"[^\W\d_]")


def windows(data: bytes) -> np.ndarray:
    """Consecutive windows of ``data``, the last one filled up with zero bytes."""
    return np.frombuffer(data + bytes(-len(data) % WINDOW), np.uint8).reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    @classmethod
    def new(cls, languages: list[str], seed: int = 0) -> "ByteNetwork":
        rng = np.random.default_rng(seed)

        def made(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        pooled = FILTERS * len(WIDTHS)
        return cls(languages, made(256, DEPTH, scale=0.5), [made(w * DEPTH, FILTERS, scale=(w * DEPTH) ** -0.5) for w in WIDTHS],
                   np.zeros(pooled, np.float32), made(pooled, len(languages), scale=0.1), np.zeros(len(languages), np.float32))

    def _responses(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each width: the embedded byte runs and the filters' responses to them."""
        embedded = self.embedding[data]
        for width, weights in zip(WIDTHS, self.filters, strict=True):
            n = WINDOW - width + 1
            runs = np.concatenate([embedded[:, i : i + n] for i in range(width)], axis=2)
            yield runs, (runs.reshape(-1, width * DEPTH) @ weights).reshape(len(data), n, FILTERS)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled + self.bias, 0) @ self.output + self.offset
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        return self._softmax(np.concatenate([r.max(axis=1) for _, r in self._responses(data)], axis=1))

    def fit(self, data: np.ndarray, labels: np.ndarray, epochs: int = 8, rate: float = 0.005, seed: int = 0) -> "ByteNetwork":
        """Minimise the cross entropy with Adam over shuffled batches of windows."""
        rng = np.random.default_rng(seed)
        params = [self.embedding, *self.filters, self.bias, self.output, self.offset]
        first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
        for _ in range(epochs):
            for at in np.array_split(rng.permutation(len(data)), max(1, len(data) // 64)):
                x, y = data[at], labels[at]
                seen = list(self._responses(x))
                where = [r.argmax(axis=1) for _, r in seen]
                pooled = np.concatenate([r.max(axis=1) for _, r in seen], axis=1)
                active = np.maximum(pooled + self.bias, 0)
                slope = self._softmax(pooled)
                slope[np.arange(len(y)), y] -= 1
                slope /= len(y)
                back = (slope @ self.output.T) * (active > 0)
                embed, filters, rows = np.zeros_like(self.embedding), [], np.arange(len(x))[:, None]
                for k, (width, weights) in enumerate(zip(WIDTHS, self.filters, strict=True)):
                    g = back[:, k * FILTERS : (k + 1) * FILTERS]
                    best = seen[k][0][rows, where[k]]
                    filters.append(np.einsum("bf,bfd->df", g, best))
                    into = g[:, :, None] * weights.T[None]
                    for i in range(width):
                        np.add.at(embed, x[rows, where[k] + i], into[:, :, i * DEPTH : (i + 1) * DEPTH])
                step += 1
                for p, m, v, g in zip(params, first, second, [embed, *filters, back.sum(0), active.T @ slope, slope.sum(0)], strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language of the whole text and its probability."""
        if not text or not self.languages or not any(m[0].isalpha() for m in _LETTER.finditer(text)):
            return UNKNOWN, 0.0
        data = text.encode()
        cut, total = windows(data), np.zeros(len(self.languages))
        for at in range(0, len(cut), BATCH):
            p = self.probabilities(cut[at : at + BATCH])
            filled = np.minimum(WINDOW, len(data) - WINDOW * np.arange(at, at + len(p)))
            total += filled @ np.log(p + 1e-9)
        mean = np.exp((total - total.max()) / len(data))
        best = int(total.argmax())
        return self.languages[best], float(mean[best] / mean.sum())


def fit_languages(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
                  per_language: int = 400, excerpt: int = 512) -> ByteNetwork:
    """Train on at most ``per_language`` labelled rows of each language.

    Rows are drawn by a hash of ``key``; of each, an excerpt of ``excerpt``
    characters from a hashed position is learnt. Rows without text or language
    are left out. Without any row the network knows no language.
    """
    draw = F.xxhash64(F.col(key), F.lit(11))
    start = F.pmod(F.xxhash64(F.col(key), F.lit(12)), F.greatest(F.length(text) - excerpt, F.lit(1))) + 1
    rows = (
        labelled.filter(F.col(text).isNotNull() & F.col(language).isNotNull())
        .select(F.col(language).alias("language"), F.substr(text, start.cast("int"), F.lit(excerpt)).alias("part"), draw.alias("draw"))
        .withColumn("place", F.row_number().over(Window.partitionBy("language").orderBy("draw", "part")))
        .filter(F.col("place") <= per_language)
        .select("language", "part")
        .collect()
    )
    languages = sorted({r.language for r in rows})
    rng = np.random.default_rng(5)
    data, labels = [], []
    for r in sorted(rows):
        part = r.part.encode()
        for at in range(0, max(1, len(part) - WINDOW // 2), WINDOW):
            # Some windows are learnt short, as the ends of texts are.
            length = WINDOW if rng.random() < 0.6 else int(rng.integers(6, WINDOW))
            data.append(part[at : at + WINDOW][:length].ljust(WINDOW, b"\0"))
            labels.append(languages.index(r.language))
    network = ByteNetwork.new(languages)
    return network.fit(np.frombuffer(b"".join(data), np.uint8).reshape(-1, WINDOW), np.array(labels)) if data else network


def identify_language(docs: DataFrame, network: ByteNetwork, text: str = "text") -> DataFrame:
    """Add ``language_id`` (language, score) for the whole text of every row.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the network knows no language. An existing column of that name is
    replaced.
    """
    # A filter on the result would otherwise have Spark judge every text twice, in two Python workers.
    predict = F.udf(lambda value: network.predict(value), "struct<language:string,score:double>").asNondeterministic()
    return docs.withColumn("language_id", predict(F.col(text)))
