"""Corpus jobs: each reads the tables of a data folder and returns one result for every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglens.llm.decontamination import contained_items
from ratinglens.llm.fill_in_middle import fill_in_middle, restore_text
from ratinglens.llm.packing import pack_pieces, read_tokenizer, token_pieces
from ratinglens.llm.quality_classifier import classify_quality
from ratinglens.llm.quality_rules import quality_rules
from ratinglens.llm.secret_scan import scan_secrets
from ratinglens.llm.sharding import place_on_shards
from ratinglens.llm.simhash import simhash_groups
from ratinglens.llm.substring_dedup import drop_repeated_passages
from ratinglens.llm.suffix_dedup import drop_repeated_bytes
from ratinglens.llm.url_filter import filter_urls
from ratinglens.llm.vector_codes import codebooks_digest, compress_vectors, with_label_errors
from ratinglens.sources.tables import table_path

SHARDS = tuple(f"shard-{i:03d}" for i in range(64))
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return read(spark, data_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics, base rules and the n-gram score's verdict for every document."""
    return quality_rules(read(spark, data_dir, "documents"), trusted_documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, by doc_id."""
    return place_on_shards(read(spark, data_dir, "documents"), SHARDS).select("doc_id", "slot", "shard", "n_chars")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, at most two bits apart."""
    return simhash_groups(read(spark, data_dir, "documents"), shingle_words=3, max_distance=2)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may enter the corpus, judged by its URL."""
    return filter_urls(read(spark, data_dir, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, with the share of its shingles found."""
    return contained_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in sequences of 4096 tokens, with a checksum of its token ids."""
    pieces = token_pieces(read(spark, data_dir, "documents"), read_tokenizer())
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(checked)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the credentials in every document.

    Places are listed as kind:start:end; the checksum covers those that the
    patterns found, so it does not change with the trained network.
    """
    found = scan_secrets(read(spark, data_dir, "documents"))
    by_pattern = F.filter("found", lambda span: span["kind"] != "learned")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), count("learned"),
                        F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier passage of 20 words, and a checksum of the rest."""
    return drop_repeated_passages(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_quality_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that every document is good and not toxic, from its text and the record of its source."""
    labels = read(spark, data_dir, "labels").select(
        "doc_id", "toxic", F.when((F.col("quality") == 1) & (F.col("toxic") == 0), 1).otherwise(0).alias("good"))
    return classify_quality(read(spark, data_dir, "documents"), labels)


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of all documents rearranged for gap filling, with checksums of the new text and of the text rebuilt from it."""
    return fill_in_middle(read(spark, data_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of 16 bytes for every usable embedding, with its error and its label's, and a checksum of the codebooks."""
    codes, codebooks = compress_vectors(read(spark, data_dir, "embeddings"))
    return with_label_errors(codes).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of every document repeat 50 bytes of an earlier document, and a checksum of the rest."""
    return drop_repeated_bytes(read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
