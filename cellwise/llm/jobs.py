"""Named jobs over a folder of tables, each ``(spark, data_dir) -> DataFrame``.

They apply the operators of this package with production parameters to whole
tables. Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm import byte_bpe, decontamination, line_dedup, manifest, ngram_join, passage_dedup, quality, sharding, string_dedup
from cellwise.llm import token_counts, top_k, url_filter, whitening
from cellwise.runtime import reliable_checkpoint
from cellwise.sources.tables import read_table

BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"

# Which sites and languages to crawl: verdict, host with all hosts below it, start of the path.
URL_RULES = (
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"), ("block", "net", "/fr/"),
)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode the ids again, and give digests of both."""
    ranks = tokenizer_file(BPE_RANKS)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs = byte_bpe.decoded(byte_bpe.encoded(docs, ranks), ranks)
    return docs.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents whose sets of 4-word shingles have a Jaccard similarity of 0.85 or more."""
    return ngram_join.near_duplicates(read_table(spark, data_dir, "documents"), words=4, percent=85).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 35 words that documents share or repeat, and give digests of what is left."""
    docs = passage_dedup.drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every document and mark those over the context limit."""
    return token_counts.token_counts(read_table(spark, data_dir, "documents"), tokenizer_file(PIECE_MODEL))


def drop_page_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of every web page without those that much of its site repeats."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", line_dedup.host_of(F.col("url")).alias("host"), line_dedup.html_lines(F.col("html")).alias("text")
    )
    return line_dedup.drop_boilerplate(reliable_checkpoint(spark)(pages), "host")  # the HTML is taken apart once


def find_benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or edited, with the items and their similarity."""
    return decontamination.contaminated(*(read_table(spark, data_dir, name) for name in ("documents", "benchmark")))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into eight shards of near-equal bytes, copies of a text together."""
    shards = sharding.shard_by_bytes(read_table(spark, data_dir, "documents"), n_shards=8)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with a model learned from the labelled ones."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return quality.with_quality(docs.select("doc_id", "text"), labels).select("doc_id", "held_out", "score", "predicted")


def drop_document_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove strings of 100 bytes that occur earlier in the documents, and give digests of what is left."""
    docs = string_dedup.drop_repeated_strings(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", top_k.quantized(F.col("embedding")).alias("vector"))
    return top_k.top_k(vectors, F.col("vec_id") % 50 == 0, k=5).select("query_id", "rank", "vec_id", "score")


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings in whitened coordinates: up to 16 principal components of unit variance."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", whitening.quantized(F.col("embedding"), 64, 1000000).alias("vector"))
    return whitening.whitened(vectors)


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL rules allow each web page, and by which rule."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A manifest of all documents, tried out on copies of which half have lost their line ends.

    ``folded_root`` is the root that the proof gives for the copy, and ``verified`` whether it is the true one.
    """
    docs = read_table(spark, data_dir, "documents")

    def leaf(text: Column) -> Column:
        return manifest.digest(*(manifest.field(value) for value in (F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)))

    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    copy = F.when(changed & F.contains("text", F.lit("\n")), leaf(F.replace("text", F.lit("\n"), F.lit(""))))
    proofs = manifest.manifest(docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"), copy.alias("copy")), "source", "doc_id", "leaf")
    proofs = proofs.withColumn("folded_root", manifest.folded(F.coalesce("copy", "leaf"), F.col("path")))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
