"""The operators of this package applied to whole tables of a table folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxroll.llm import (
    byte_bpe, decontamination, fill_in_middle, language, license_scan, pii, secret_scan, sharding, token_counts, url_filter,
    vector_graph,
)
from fxroll.sources.tables import read_table, spread

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
URL_RULES = {
    "com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block",
}
TOKEN_LIMIT = 2048


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spread(read_table(spark, tables, "documents"))


def _size(text: str = "text") -> Column:
    """Bytes of a text in UTF-8; none for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts and digest of plain notations, and all spans."""
    return pii.digest_columns(pii.find_personal_data(_documents(spark, tables).select("doc_id", "text")))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by a network that never saw the held-out fifth."""
    docs = _documents(spark, tables).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    network = language.fit_languages(docs.filter(~held_out))
    found = language.identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), network)
    return found.select("doc_id", "held_out", F.col("language_id.language").alias("lang_pred"), "language_id.score")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context."""
    docs = _documents(spark, tables).select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file(WORD_TOKENIZER))
    return counted.select("doc_id", _size().alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in eight shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = read_table(spark, tables, "documents").select("doc_id", (_size() + 1).alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(sized, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document: counts and digest of the fixed patterns, and all spans."""
    docs = _documents(spark, tables).select("doc_id", "text")
    return secret_scan.digest_columns(secret_scan.find_secrets(docs, secret_scan.word_dictionary(docs)))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest others, by inner product, of every twentieth embedding."""
    vectors = read_table(spark, tables, "embeddings").select("vec_id", "embedding")
    return vector_graph.nearest(vectors, F.col("vec_id") % 20 == 0, k=20)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold at least four fifths of a benchmark item, with the item and its coverage."""
    docs = _documents(spark, tables).select("doc_id", "text")
    marked = decontamination.mark_contamination(docs, read_table(spark, tables, "benchmark"))
    return marked.select("doc_id", F.inline("leaks"))


def document_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded and decoded again: number and digest of its ids, digest of the decoded bytes."""
    ranks = tokenizer_file(BYTE_RANKS)
    encoded = byte_bpe.encode_texts(_documents(spark, tables).select("doc_id", "text"), ranks).drop("text")
    return byte_bpe.decode_texts(encoded, ranks).select(
        "doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's URL allowed or blocked, by rule or by its wording."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def rearranged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as fill-in-the-middle training sees it: form, lengths, and digests of output and restored text."""
    docs = fill_in_middle.rearrange_texts(_documents(spark, tables).select("doc_id", "text"))
    return fill_in_middle.restore_texts(docs).select(
        "doc_id", F.col("fim.units").alias("n"), "fim.form", "fim.prefix_chars", "fim.middle_chars",
        F.sha2(F.col("fim.output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences in every document: places of the fixed phrases, and all labels."""
    found = license_scan.scan_licenses(_documents(spark, tables).select("doc_id", "text"))

    def labels(column: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(column)), ",")

    places = "licenses.phrases.first_word"
    return found.select(
        "doc_id", "licenses.n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels(F.col("licenses.phrases.label")).alias("base_labels"),
        labels(F.concat("licenses.phrases.label", "licenses.detections.label")).alias("labels"), "licenses.score")
