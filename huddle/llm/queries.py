"""The training-text operators applied to whole tables: each function takes ``(spark, source_dir)``.

``source_dir`` holds ``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings`` as ``<name>.parquet``. The
folder of public tokenizer files comes from the environment variable ``TOKENIZER_DIR`` of the process that starts the job.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.decontamination import count_words, find_contamination
from huddle.llm.html_extract import extract_main_text
from huddle.llm.line_dedup import remove_repeated_lines
from huddle.llm.minhash import near_duplicates
from huddle.llm.ngram_lm import score_texts
from huddle.llm.outliers import STATISTICS, flag_outliers
from huddle.llm.packing import pack
from huddle.llm.periodic_runs import periodic_runs
from huddle.llm.pivot_clustering import cluster_vectors
from huddle.llm.quality_classifier import QualityModel, fit_quality, score_quality
from huddle.llm.simhash import near_fingerprints
from huddle.llm.storage import stored
from huddle.llm.substring_dedup import remove_repeated_passages
from huddle.llm.token_files import read_token_files, write_token_files
from huddle.llm.tokens import read_tokenizer
from huddle.session import run_folder

#: The score from which a text counts as good.
GOOD_SCORE = 0.3


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A stable split of documents by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def default_tokenizer() -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's group of near copies (three quarters of its 5-word shingles in common), and whether it is the one to keep."""
    return near_duplicates(_table(spark, source_dir, "documents"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document lie in 10-word passages of the benchmark, and a digest of the items they are from."""
    docs = _table(spark, source_dir, "documents")
    found = find_contamination(docs, _table(spark, source_dir, "benchmark")).withColumnRenamed("id", "doc_id")
    joined = docs.select("doc_id", count_words(F.col("text")).alias("n_words")).join(found, "doc_id", "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def quality_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of each document, and whether plain rules and its distance from texts of its language and source let it stay."""
    found = flag_outliers(_table(spark, source_dir, "documents"))
    return found.select("doc_id", *STATISTICS, "base_failed", "distance", "kept")


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log-probability of each document under counts and n-grams of six sevenths of all documents; the others are held out."""
    docs = _table(spark, source_dir, "documents")
    scores = score_texts(docs, train=_fold(7) != 2)
    return scores.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = pack(_table(spark, source_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's text without the lines that earlier documents, or the document itself, hold in the same or similar words."""
    return remove_repeated_lines(_table(spark, source_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of each web page."""
    pages = extract_main_text(_table(spark, source_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document lies in 50-word passages that begin in an earlier document, and a digest of what is left."""
    cleaned = remove_repeated_passages(_table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as compressed token files, and read back where each document's tokens lie."""
    folder = run_folder(spark, "token-files")
    write_token_files(_table(spark, source_dir, "documents"), folder, default_tokenizer())
    read = read_token_files(spark.read.parquet(folder))
    return read.select(F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def fit_document_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn ``quality`` from the labelled documents outside the held-out fifth."""
    return fit_quality(docs, labels.where(_fold(5) != 0))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is of good quality, by a classifier that never sees a fifth of the labels."""
    docs = _table(spark, source_dir, "documents")
    scores = score_quality(docs, fit_document_quality(docs, _table(spark, source_dir, "labels")))
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """How often each text falls into repeating itself, its longest such stretch, and digests of all of them and of the text without them."""
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("short"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = found.select("doc_id", "runs", "text", F.when(F.size("runs") > 0, longest).alias("longest"), lines.alias("lines"))
    length, start, period = F.col("longest.length"), -F.col("longest.before"), -F.col("longest.short")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.concat(F.array_join("lines", "\n"), F.when(F.size("runs") > 0, F.lit("\n")).otherwise("")).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each embedding's cluster and squared distance to its centroid, with the spread of its cluster and of all."""
    assigned, centroids = cluster_vectors(_table(spark, source_dir, "embeddings"))
    assigned = stored(assigned, "clusters")
    spread = {r["cluster"]: r["spread"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    rows = [(j, spread[j], sum(spread.values()), digests[j]) for j in spread]
    of_cluster = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row a cluster, 16 at most.
    return assigned.join(F.broadcast(of_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def similar_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's 64-bit fingerprint, and its group of documents with fingerprints at most four bits apart."""
    found = near_fingerprints(_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
