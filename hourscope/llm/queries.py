"""The text operators applied to whole tables, with production settings.

Each function takes the session and a folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourscope.llm.bpe import Tokenizer, token_count
from hourscope.llm.byte_tokens import RankedTokenizer
from hourscope.llm.divergence import source_divergence
from hourscope.llm.html_text import extract_main_text
from hourscope.llm.language_id import language_of, learn_languages
from hourscope.llm.line_dedup import drop_repeated_lines
from hourscope.llm.mixing import mix_sources
from hourscope.llm.neighbour_graph import nearest_neighbours
from hourscope.llm.shingle_join import similarity_groups
from hourscope.llm.suffix_index import drop_repeated_passages
from hourscope.llm.url_filter import Rule, judge_urls

URL_RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]

#: Batches in which documents are indexed and compared with earlier ones; the indexes of the first two are merged.
PASSAGE_BATCHES = 4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def byte_bpe(spark: SparkSession, path: str | None = None) -> Tokenizer:
    """The byte-level tokenizer at ``path``, or else in the folder that ``TOKENIZER_DIR`` names."""
    return Tokenizer(spark, path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier one."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def filtered_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the allow and block list on every page's URL."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def coded_digests(spark: SparkSession, data_dir: str, tokens: Tokenizer | RankedTokenizer) -> DataFrame:
    ids = read_table(spark, data_dir, "documents").select("doc_id", tokens.encode(F.col("text")).alias("ids"))
    return ids.select(
        "doc_id", token_count(F.col("ids")).alias("n_tokens"), sha256(F.col("ids")).alias("ids_sha256"),
        sha256(tokens.decode(F.col("ids"))).alias("decoded_sha256"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return coded_digests(spark, data_dir, byte_bpe(spark))


def ranked_token_digests(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The same with the multilingual ranks at ``path``, or else in the folder that ``TOKENIZER_DIR`` names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return coded_digests(spark, data_dir, RankedTokenizer(spark, path))


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's word choice is from the other sources of its language, and its ten most telling terms."""
    return source_divergence(read_table(spark, data_dir, "documents"), least_documents=10, top=10)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document by a mix of one and a half times all words, sources weighing 5, 2, 1 in turn."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs, weights=[5, 2, 1], share=1.5, max_epochs=2)
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", extract_main_text(spark, F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    known = learn_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(known, F.col("text"), spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def documents_without_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes or more that an earlier one has."""
    left = drop_repeated_passages(read_table(spark, data_dir, "documents"), least=50, batches=PASSAGE_BATCHES)
    return left.select(
        F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth one."""
    found = nearest_neighbours(read_table(spark, data_dir, "embeddings"), every=50, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 85 percent of their four-word shingles."""
    groups = similarity_groups(read_table(spark, data_dir, "documents"), words=4, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
