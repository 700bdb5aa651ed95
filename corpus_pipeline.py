"""From raw documents to packed training sequences.

Five stages run in order, each on the Parquet table that the one before it wrote.  A
document leaves the corpus when it is graded poor or toxic, nearly repeats another or
holds a benchmark item; strings that occur in several documents are cut out.

Null and empty texts are graded like blank ones; those that stay are copies of each other,
so one of them is left, and it is packed as a single closing token.  Rows without an id are
treated like others.  An empty table of documents gives no rows.  Further columns of the
documents are carried along to the packing, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuelens.llm.decontamination import without_items
from venuelens.llm.jobs import GOOD, SEQUENCE_TOKENS, fit_quality, tokenizer_file
from venuelens.llm.packing import pack_pieces, tokenized_pieces
from venuelens.llm.quality import graded_at_least
from venuelens.llm.repeated_strings import drop_repeats
from venuelens.llm.simhash import one_of_each_group
from venuelens.session import scratch_path


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good than not, by a model of the labelled ones."""
    return graded_at_least(docs, fit_quality(spark, sf_dir), GOOD)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    return one_of_each_group(docs, words_per_shingle=3, max_bits=3)


def repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without strings of 200 bytes that occur more than once."""
    return drop_repeats(docs, length=200)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in as few sequences of 2048 as possible."""
    return pack_pieces(tokenized_pieces(docs, tokenizer_file(), SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", quality),
    ("SimHash near-dedup", near_duplicates),
    ("suffix-array dedup", repeated_strings),
    ("benchmark decontamination", benchmark_leaks),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, writing each stage's table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
