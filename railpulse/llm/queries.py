"""Jobs that apply one corpus operator each to the ``documents`` table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm import exact_dedup, language_model, line_dedup, mixing, packing, personal_data, quality, simhash, substring_dedup, whitening
from railpulse.sources.tables import read_table


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat the whole text of an earlier one."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash groups over 3-word shingles, two bits apart at most."""
    docs = read_table(spark, tables_dir, "documents")
    return simhash.near_duplicates(docs, shingle=3, max_distance=2).drop("first")


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the line blocks that an earlier one has, with counts."""
    return line_dedup.remove_shared_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...] = (3, 1, 2)) -> dict[str | None, float]:
    """Weights for the sources of ``docs`` by repeating a cycle over their names, a missing name last."""
    names = sorted((r.source for r in docs.select("source").distinct().collect()), key=lambda name: (name is None, name or ""))
    return {name: cycle[i % len(cycle)] for i, name in enumerate(names)}


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of one and a half times the corpus takes from each document."""
    docs = read_table(spark, tables_dir, "documents")
    sized, pieces = mixing.mix_sources(docs, cyclic_weights(docs), share=1.5, most=2.0)
    return mixing.words_taken(sized, pieces).select("doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Training sequences of 4,096 tokens; ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file, end_id=2, window=4096)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all documents, learnt from nine tenths of them."""
    return language_model.language_model_scores(read_table(spark, tables_dir, "documents"))


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers of the documents labelled good and harmless."""
    return read_table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the figures behind the verdict."""
    docs = read_table(spark, tables_dir, "documents")
    return quality.judged(docs, good_documents(spark, tables_dir)).drop("text")


def personal_data_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the documents hold personal data."""
    return personal_data.personal_data(read_table(spark, tables_dir, "documents"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in 50-byte strings that earlier documents have, and a digest of the rest."""
    found = substring_dedup.remove_repeated_strings(read_table(spark, tables_dir, "documents"), length=50)
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 leading principal components of all embeddings, each with a variance of one."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"), components=16, steps=64, origin=1_000_000)
