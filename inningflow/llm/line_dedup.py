"""Drop lines that many documents share, keeping one document's copy.

A line's key is the line without ASCII white space at both ends and with A-Z lower-cased.
A key of at least `min_chars` characters found in at least `min_documents` documents loses
all its lines except those of the largest doc_id that holds it. Only 128-bit hashes of the
keys, ids and positions are shuffled; each text is cut and joined again on its own row.

A null or empty text is one empty line. Rows without an id count as one document whose id is
below all others; rows that share an id count as one document.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = b" \t\n\x0b\x0c\r"


def line_hashes(text: Column, min_chars: int) -> Column:
    """Array with a 16-byte hash for each line of a text, null where the key is too short."""

    def key_hash(line: bytes) -> bytes | None:
        key = line.strip(_SPACE).lower()
        if len(key) < min_chars or len(key.decode("utf-8", "replace")) < min_chars:
            return None
        return xxhash.xxh3_128_digest(key)

    @F.arrow_udf("array<binary>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([[key_hash(x) for x in (t.as_py() or b"").split(b"\n")] for t in texts], pa.list_(pa.binary()))

    return run(text.cast("binary"))


def shared_lines(docs: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """Rows (doc_id, body, drop): positions of the lines to drop, per id and text hash.

    Keys are first reduced to one row per document, then counted per key, so a line that is in
    every document is counted from partial sums. The shared keys are written before the join, so
    that Spark can split a line that very many documents hold over several tasks.
    """
    lines = (
        docs.select("doc_id", F.xxhash64("text").alias("body"), F.posexplode(line_hashes(F.col("text"), min_chars)).alias("pos", "key"))
        .where("key is not null")
    )
    holders = lines.groupBy("key", "doc_id").agg(F.lit(1).alias("one"))
    shared = (
        holders.groupBy("key").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents).select("key", "keeper").checkpoint()
    )
    return (
        lines.join(shared, "key").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "body").agg(F.collect_set("pos").alias("drop"))
    )


def dedup_lines(docs: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """`docs` as (doc, text, n_lines, n_dropped): the row, its new text and line counts."""
    drops = shared_lines(docs, min_chars, min_documents).toDF("drop_id", "drop_body", "drop")
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("body"))
    joined = rows.join(drops, F.col("doc.doc_id").eqNullSafe(F.col("drop_id")) & (F.col("body") == F.col("drop_body")), "left")
    cut = joined.select("doc", "drop", F.split(F.coalesce("doc.text", F.lit("")), "\n", -1).alias("lines"))
    kept = F.array_except(F.sequence(F.lit(1), F.size("lines")), F.transform("drop", lambda p: p + 1))
    return cut.select(
        "doc",
        F.when(F.col("drop").isNull(), F.col("doc.text"))
        .otherwise(F.array_join(F.transform(kept, lambda p: F.element_at("lines", p)), "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("drop").isNull(), 0).otherwise(F.size("drop")).cast("long").alias("n_dropped"),
    )
