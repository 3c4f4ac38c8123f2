"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

Every job reads its whole table and returns one row per row of it, repeats included.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inningflow.llm import (
    alignment, bpe, decontaminate, language_model, line_dedup, mixing, quality, repeats, secrets, sharding, simhash, urls,
)

SHARDS = 16
URL_RULES = [
    urls.Rule("org/", "allow"),
    urls.Rule("example.org/es/", "block"),
    urls.Rule("example.org/en/1", "block"),
    urls.Rule("com/fr/", "allow"),
    urls.Rule("com/de/", "block"),
]


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def rank_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def piece_file() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials per document: counts of the known formats, their digest, and all spans."""
    kinds = F.array(*map(F.lit, secrets.KINDS))
    found = secrets.find_secrets(documents(spark, tables_dir))
    base = F.filter("spans", lambda s: s["rank"] < 3)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["rank"] + 1), s["start"], s["end"])), ",")
    count = lambda rank: F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        _sha256(listed(base)).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document under a bigram model of the corpus."""
    return language_model.score_texts(documents(spark, tables_dir))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest doc_id of its group."""
    groups = simhash.duplicate_groups(documents(spark, tables_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements of each document, its failed rules as bits, and the standard policy's verdict."""
    rows = quality.ledger(documents(spark, tables_dir))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(F.col("failed"), quality.BASE)).alias("base_failed"),
        quality.passes(F.col("failed"), quality.STANDARD).alias("kept"), "n_lines", "failed",
    )


def shared_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each document, how many other documents made redundant, and a digest of the rest."""
    cut = line_dedup.dedup_lines(documents(spark, tables_dir))
    return cut.select("doc.doc_id", "n_lines", "n_dropped", _sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each document with the byte-level vocabulary and decode it again."""
    both = documents(spark, tables_dir).select("doc_id", bpe.round_trip(F.col("text"), rank_file()).alias("tokens"))
    return both.select("doc_id", "tokens.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 16 shards with nearly the same number of bytes."""
    docs = documents(spark, tables_dir).select(
        "doc_id", "text", sharding.row_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page's address by the site rules, or by its spelling."""
    return urls.judge(spark.read.parquet(f"{tables_dir}/pages.parquet"), URL_RULES)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Runs of repeating words per document: how many, the one with most rounds, and digests of all
    runs and of the text with each run cut to its first round."""
    found = docs.select("doc_id", repeats.find_runs(F.col("text")).alias("t")).select("doc_id", "t.runs", "t.collapsed")
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = found.select("doc_id", "runs", most.alias("most"), _sha256(F.array_join(lines, "")).alias("runs_sha256"), _sha256(F.col("collapsed")).alias("collapsed_sha256"))
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).cast("long").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of two tokenizers aligned over each document, weighed by how often they meet in the corpus."""
    aligned = documents(spark, tables_dir).select("doc_id", alignment.align(F.col("text"), rank_file(), piece_file()).alias("t"))
    digest = F.when(F.col("t.n_a") > 0, _sha256(F.col("t.groups"))).otherwise("")
    rows = aligned.select("doc_id", "t.n_a", "t.n_b", "t.n_groups", "t.n_links", digest.alias("groups_sha256"), "t.links", "t.times")
    counted = alignment.count_links(rows)
    return counted.select("row.doc_id", "row.n_a", "row.n_b", "row.n_groups", "row.n_links", "n_best", "count_sum", "row.groups_sha256")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents so that their sources come in proportion 5 to 2 to 1, in turn."""
    return mixing.mix(documents(spark, tables_dir)).select("doc.doc_id", "size", "source_size", "target", "taken")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items each document contains."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontaminate.find_leaks(documents(spark, tables_dir), benchmark)
    return found.select("doc.doc_id", (F.size("items") > 0).alias("contaminated"), F.col("items").alias("item_ids"))
