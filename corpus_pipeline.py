"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage works on all that the one before it kept; its result is written as
Parquet to the shared work folder and read again, so a lost executor costs one
stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loadwright.llm.decontamination import remove_contaminated
from loadwright.llm.lines import remove_repeated_lines
from loadwright.llm.neardup import keep_one_of_each
from loadwright.llm.packing import pack_tokens
from loadwright.llm.quality import filter_documents
from loadwright.session import shuffles_removed, unique_suffix, work_path


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return filter_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that resemble an earlier line out of the texts."""
    return remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and give each piece, with its ids, its place in a sequence."""
    return pack_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", reject_poor),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed pieces.

    Whole training sequences are the ``ids`` (little-endian unsigned 32-bit) of the
    rows of a sequence_id, by offset. Once a stage is written, its shuffle files and
    the result of the one before it are removed.
    """
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    folder = work_path(spark, f"corpus-{unique_suffix()}")
    for name, stage in STAGES:
        written = f"{folder}/{name}"
        result = stage(spark, docs, sf_dir)
        with shuffles_removed(spark):
            result.select("*").write.parquet(written)
        if before:
            remove_folder(spark, before)
        docs, before = spark.read.parquet(written), written
    return docs


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a stage's folder, in whatever store it lies."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
