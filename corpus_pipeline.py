"""A training corpus from raw documents, in five stages.

Each stage reads what the one before it kept, written as Parquet in between:
poor texts go, then lines that repeat others, then near-duplicate documents,
then documents with benchmark text; what remains is cut into pieces for
training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.llm import decontamination, fuzzy_lines, near_duplicates, piece_sampling, quality_classifier
from playstats.session import fresh_dir, table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality_classifier.train_quality_model(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return quality_classifier.score_quality(rows, model).filter("predicted = 1").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that nearly repeat earlier ones; documents of which nothing but white space is left go too.

    Null texts and texts that were empty before stay. ``n_chars``, if there is one, counts what is left.
    """
    cut = fuzzy_lines.remove_similar_lines(docs).filter(r"size(removed) = 0 or text rlike '\\S'")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold passages of benchmark items."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the sampled SentencePiece ids of each text."""
    return piece_sampling.encode_documents(docs, piece_sampling.default_model())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_text),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's rows."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        target = fresh_dir(spark, f"corpus/{name}")
        stage(spark, docs, sf_dir).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
