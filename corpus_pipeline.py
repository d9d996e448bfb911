"""Training sequences from raw documents, stage by stage.

Documents that fail the quality rules go, then passages that earlier documents have, then
near-duplicates; the rest is mixed to the weights of its sources and packed into sequences.
Each stage is written to the shared folder before the next one reads it.

Missing texts count as empty. The quality rules drop both, so later stages meet them only when they
are called alone: they then keep them and pack the end mark. Rows that repeat an identifier are told apart
by their text, and equal rows are near-duplicates of each other. Other columns may have any names
and pass through all stages but the last. An empty table gives an empty result at every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm.common import SPACES, WORD
from railpulse.llm.line_dedup import remove_shared_lines
from railpulse.llm.mixing import mix_sources
from railpulse.llm.packing import pack_documents
from railpulse.llm.quality import judged
from railpulse.llm.queries import cyclic_weights, good_documents
from railpulse.llm.simhash import near_duplicates
from railpulse.session import scratch_path
from railpulse.sources.tables import read_table


def _bundled(docs: DataFrame) -> DataFrame:
    """Identifier, text and the other columns as one, whose names then can't clash with an operator's."""
    others = [F.lit(0).alias("none"), *(F.col(c) for c in docs.columns if c not in ("doc_id", "text"))]
    return docs.select("doc_id", "text", F.struct(*others).alias("others"))


def _unbundled(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with the length of the text as it is now."""
    now = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.select(*(now.get(c, F.col("others")[c]).alias(c) for c in docs.columns))


def _key() -> F.Column:
    """Tells documents apart even where their identifiers repeat or are missing."""
    return F.struct(F.col("doc_id").isNull().alias("unknown"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("mark"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    found = judged(_bundled(docs), good_documents(spark, sf_dir), keep=("others",))
    return _unbundled(found.where("kept"), docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; those of which no word is left go."""
    rest = remove_shared_lines(_bundled(docs))
    return _unbundled(rest.where((F.col("n_removed") == 0) | F.col("text").rlike(WORD)), docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    keyed = _bundled(docs).withColumn("key", _key())
    first = near_duplicates(keyed, shingle=3, max_distance=2, id_col="key").where("first").select(F.col("doc_id").alias("key"))
    return _unbundled(keyed.join(first, "key", "left_semi").dropDuplicates(["key"]), docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; one that it takes in part is cut to these words."""
    keyed = _bundled(docs).withColumn("key", _key())
    sized, pieces = mix_sources(keyed.withColumn("source", F.col("others")["source"]), cyclic_weights(docs), id_col="key")
    takes = pieces.join(sized.select("row", F.col("doc_id").alias("key"), "size"), "row").groupBy("key", "pass")
    takes = takes.agg(F.min("first_word").alias("first_word"), F.sum("n_words").alias("n_words"), F.max("size").alias("size"))
    words = F.split(F.regexp_replace("text", f"^{SPACES}", ""), SPACES)
    part = F.array_join(F.slice(words, (F.col("first_word") + 1).cast("int"), F.col("n_words").cast("int")), " ")
    taken = keyed.join(takes, "key").withColumn("text", F.when(F.col("n_words") >= F.col("size"), F.col("text")).otherwise(part))
    return _unbundled(taken, docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all documents in sequences of 4,096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2, window=4096)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, "corpus_pipeline", name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
