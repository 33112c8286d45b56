"""URLs allowed or blocked by rules, and by boosted trees where no rule fits.

The trees judge a URL by its wording alone: length, depth, share of digits,
entropy, parameters and how its host's suffix was judged. They are trained on the
URLs that the rules have labelled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Characters whose shares make up the entropy.
_ALPHABET = _LOWER + "0123456789-._~/%?=&#+"


def url_parts(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (after the first ``://``, A-Z lower-cased) and ``path``; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return urls.withColumns({
        "host": F.translate(host, _UPPER, _LOWER),
        "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1),
    })


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest of the rules ``host/path`` that fits ``host`` and ``path``, else null.

    A rule holds for its host and all subdomains, and for paths that begin with its own.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))) & F.startswith(F.col("path"), F.lit(slash + path))
        found = F.when(fits, rule).otherwise(found)
    return found


def lexical_features(url: str = "url") -> dict[str, Column]:
    """Numbers that describe a URL's wording; 0 for a null URL."""
    text = F.coalesce(F.translate(F.col(url), _UPPER, _LOWER), F.lit(""))
    length = F.length(text)

    def count(characters: str, of: Column = text) -> Column:
        return F.length(of) - F.length(F.translate(of, characters, ""))

    shares = [count(c) / F.greatest(length, F.lit(1)) for c in _ALPHABET]
    query = F.regexp_extract(text, r"\?([^#]*)", 1)
    return {
        "length": length,
        "host_length": F.length("host"),
        "host_labels": count(".", F.col("host")),
        "host_hyphens": count("-", F.col("host")),
        "host_digits": count("0123456789", F.col("host")),
        "depth": count("/", F.col("path")),
        "path_length": F.length("path"),
        "digit_ratio": count("0123456789") / F.greatest(length, F.lit(1)),
        "entropy": reduce(lambda a, p: a - F.when(p > 0, p * F.log2(p)).otherwise(0.0), shares, F.lit(0.0)),
        "parameters": count("=", query),
        "secure": F.startswith(text, F.lit("https")).cast("int"),
    }


def suffix(host: str = "host") -> Column:
    """The last two labels of a host, or what there is."""
    return F.substring_index(host, ".", -2)


class UrlModel:
    """Boosted trees and the suffix statistics that they were trained with."""

    def __init__(self, trees: GBTClassificationModel | None, suffixes: dict[str, float], prior: float) -> None:
        self.trees, self.suffixes, self.prior = trees, suffixes, prior

    def with_features(self, urls: DataFrame) -> DataFrame:
        known = F.create_map(*[F.lit(x) for pair in (self.suffixes or {"": self.prior}).items() for x in pair])
        columns = lexical_features() | {"suffix_blocked": F.coalesce(known[suffix()], F.lit(self.prior))}
        named = {f"_{name}": value.cast("double") for name, value in columns.items()}
        return VectorAssembler(inputCols=list(named), outputCol="_features").transform(urls.withColumns(named)).drop(*named)

    def judge(self, urls: DataFrame, name: str = "blocked") -> DataFrame:
        """Add the probability that a URL is one to block, as column ``name``."""
        if self.trees is None:
            return urls.withColumn(name, F.lit(self.prior))
        scored = self.trees.transform(self.with_features(urls))
        return scored.withColumn(name, vector_to_array("_probability")[1]).drop("_features", "_raw", "_probability", "_prediction")


def fit_urls(labelled: DataFrame, rows: int = 20_000, suffixes: int = 500, trees: int = 12, depth: int = 4) -> UrlModel:
    """Train on about ``rows`` labelled URLs, drawn at random row by row, however often a URL repeats.

    ``labelled`` holds ``url``, ``host``, ``path`` and ``label`` (1: block). The
    statistics cover the ``suffixes`` commonest host suffixes of all labelled
    URLs. With one label only, every URL gets that label; without any, 0.
    """
    by_suffix = labelled.groupBy(suffix().alias("suffix")).agg(F.count("*").alias("n"), F.sum("label").alias("blocked"))
    total, blocked = by_suffix.agg(F.sum("n"), F.sum("blocked")).first()
    if not total or blocked in (0, total):
        return UrlModel(None, {}, float(bool(blocked)))
    prior = blocked / total
    common = by_suffix.orderBy(F.desc("n"), "suffix").limit(suffixes).collect()
    model = UrlModel(None, {r["suffix"]: (r["blocked"] + prior) / (r["n"] + 1) for r in common}, prior)
    sample = model.with_features(labelled.filter(F.rand(1) * total < rows))
    fitted = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_prediction", maxIter=trees,
                           maxDepth=depth, stepSize=0.3, seed=1).fit(sample.select("_features", "label").coalesce(4))
    for column, setter in (("_raw", "setRawPredictionCol"), ("_probability", "setProbabilityCol")):
        getattr(fitted, setter)(column)
    model.trees = fitted
    return model


def filter_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row.

    The longest fitting rule decides. URLs that no rule fits are judged by trees
    trained on those that a rule does; null URLs have no host and are judged so
    too. Existing columns of these names are replaced.
    """
    ruled = url_parts(pages).withColumn("rule", fitting_rule(rules))
    verdict = F.lit(None).cast("string")
    for rule, said in rules.items():
        verdict = F.when(F.col("rule") == rule, said).otherwise(verdict)
    ruled = ruled.withColumn("verdict", verdict)
    labelled = ruled.filter("verdict IS NOT NULL").withColumn("label", (F.col("verdict") == BLOCK).cast("double"))
    judged = fit_urls(labelled).judge(ruled, "_blocked")
    by_model = F.when(F.col("_blocked") >= 0.5, BLOCK).otherwise(ALLOW)
    return judged.withColumn("verdict", F.coalesce("verdict", by_model)).drop("_blocked")
