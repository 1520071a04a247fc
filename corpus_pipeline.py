"""From raw documents to training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents it keeps, with the columns
they came with; the last returns the packed pieces. ``run`` applies them in order, storing each
result in the shared checkpoint folder, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.decontamination import count_words, remove_contaminated
from huddle.llm.line_dedup import remove_repeated_lines
from huddle.llm.minhash import near_duplicates
from huddle.llm.packing import pack
from huddle.llm.quality_classifier import score_quality
from huddle.llm.queries import GOOD_SCORE, default_tokenizer, fit_document_quality
from huddle.llm.storage import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_document_quality(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    good = score_quality(docs, model).where(F.col("score") >= GOOD_SCORE).select("doc_id")
    return docs.join(good, "doc_id", "left_semi").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without lines that occur earlier; those that lose their last word go."""
    cleaned = remove_repeated_lines(docs).where((F.col("n_removed") == 0) | (count_words(F.col("text")) > 0))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return remove_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' pieces in sequences of 2048 tokens."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``source_dir`` and return the packed pieces."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
