"""Turn raw documents into clean, tokenised training text in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps; the next one
reads what it wrote. All but the last return the columns of `documents`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inningflow.llm import bpe, decontaminate, line_dedup, quality, simhash
from inningflow.llm.queries import documents, rank_file
from inningflow.sources.store import work_root


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy."""
    return quality.keep_good(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that other documents repeat; `n_chars`, where there is one, follows the text."""
    cut = line_dedup.dedup_lines(docs)
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        same = F.col("text").eqNullSafe(F.col("doc.text"))
        changed["n_chars"] = F.when(same, F.col("doc.n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain benchmark questions."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the texts' token ids; an earlier `token_ids` column is replaced, as its ids may be of other texts."""
    return docs.withColumn("token_ids", bpe.encode(F.col("text"), rank_file()))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over `documents`; each one's output is written to the shared job folder."""
    docs = documents(spark, tables_dir)
    folder = f"{work_root(spark)}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
