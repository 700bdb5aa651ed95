"""The corpus jobs: each takes a session and the folder of the corpus tables.

Tables are Parquet: ``documents`` (doc_id, text, source), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text), ``labels`` (doc_id, quality, toxic) and ``embeddings``
(vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.llm.centroids import cluster_vectors, whole_vectors
from venuelens.llm.combination_packing import pack_combinations, tokenized_texts
from venuelens.llm.decontamination import contaminated_documents
from venuelens.llm.fill_in_middle import fill_in_middle, original_text
from venuelens.llm.fingerprints import edit_fingerprints, hex_fingerprint
from venuelens.llm.html_text import main_text
from venuelens.llm.packing import pack_pieces, tokenized_pieces
from venuelens.llm.passages import repeated_passages
from venuelens.llm.quality import OrdinalModel, fit_grades, with_grades
from venuelens.llm.repeated_strings import without_repeats
from venuelens.llm.sharding import interleave_shards
from venuelens.llm.simhash import near_duplicate_groups
from venuelens.llm.warc import normalise_archives, read_index, read_records, write_archives
from venuelens.session import scratch_path

TOXIC, POOR, GOOD = range(3)
SEQUENCE_TOKENS = 2048


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer in ``folder``, by default the word-level one in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 24 shards with equal row counts and the corpus's mixture.

    ``law`` names what the shards hold equal; adding a shard moves rows between all of
    them, so ``grown_shard`` is null.
    """
    shards = interleave_shards(_table(spark, folder, "documents"), shards=24)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")


def pack_corpus(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Every document's tokens in sequences of 2048, with a checksum of each piece's ids."""
    pieces = tokenized_pieces(_table(spark, folder, "documents"), tokenizer_file(tokenizer_folder),
                              SEQUENCE_TOKENS)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length",
                                     F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS)


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its similarity."""
    return contaminated_documents(_table(spark, folder, "documents"),
                                  _table(spark, folder, "benchmark"))


def fingerprint_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    found = edit_fingerprints(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_chars", "edited_sha256",
                        hex_fingerprint(F.col("signature")).alias("fingerprint"),
                        hex_fingerprint(F.col("edited_signature")).alias("edited_fingerprint"),
                        "near_edited", "near_next")


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text(_table(spark, folder, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def archive_pages(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Archive every page, make the archives seekable and read every record back."""
    out = out_folder or scratch_path(spark, "archives")
    written = write_archives(_table(spark, folder, "pages"), f"{out}/streams")
    seekable = normalise_archives(written, f"{out}/streams", f"{out}/records")
    return read_records(read_index(seekable, f"{out}/records"), f"{out}/records").drop("payload")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(_table(spark, folder, "documents"), words_per_shingle=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def fit_quality(spark: SparkSession, folder: str) -> OrdinalModel:
    """Grades from the labels: toxic text below poor text below good text."""
    grade = F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, POOR).when(
        F.col("quality") == 1, GOOD)
    return fit_grades(_table(spark, folder, "documents"), _table(spark, folder, "labels").select(
        "doc_id", grade.alias("grade")))


def grade_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, and whether it is more likely good than not."""
    graded = with_grades(_table(spark, folder, "documents").select("doc_id", "text"),
                         fit_quality(spark, folder), GOOD).drop("text")
    return graded.withColumn("keep", F.col("tail_probability") >= 0.5)


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without strings of 200 bytes that occur again."""
    found = without_repeats(_table(spark, folder, "documents"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The passages of every document that nearly repeat an earlier document's."""
    return repeated_passages(_table(spark, folder, "documents"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Eight k-means clusters of the embeddings with 64 components, in steps of 1/1024."""
    vectors = whole_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding", dimensions=64, scale=1024)
    return cluster_vectors(vectors, clusters=8, rounds=10, seed=3).withColumnRenamed("id", "vec_id")


def pack_corpus_exactly(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Every document's tokens in sequences of 1024 without padding, with checksums of the ids."""
    texts = tokenized_texts(_table(spark, folder, "documents"), tokenizer_file(tokenizer_folder, "byte_bpe_50k.json"))
    return pack_combinations(texts, window=1024).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def rearrange_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Documents cut for fill-in-the-middle training, with hashes of the output and of the
    text that is got back from it."""
    return fill_in_middle(_table(spark, folder, "documents"), seed=42).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(), 256).alias("restored_sha256"))
