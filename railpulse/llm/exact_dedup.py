"""Exact duplicates by sorting the corpus on its normalised texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.llm.common import SPACES, text_or_empty
from railpulse.session import checkpoint_root

#: A text is common if it holds more than this fraction of the rows, so there are fewer than
#: 1,024 common texts in a corpus of any size.
COMMON_SHARE = 1 / 1024

#: Splitters are sampled on so many leading characters and a hash of the whole text, as whole
#: texts would be too much for Spark's driver; the hash also parts texts that begin alike.
LEAD = 64


def normalised(text: str | Column) -> Column:
    """The text with every run of ASCII white space replaced by one space."""
    return F.regexp_replace(text_or_empty(text), SPACES, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Mark every document with the first document of the same text.

    The rows are range-partitioned on the normalised text by sampled splitters and sorted, which
    puts equal texts next to each other; a run ends where two neighbours differ anywhere in
    their full text. The copies of a common text are dealt over many ranges by a second sort key,
    and the heads of these runs are compared once more.

    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest identifier of the text),
    ``group_size``, ``kept`` and ``text_sha256``. Missing texts equal empty ones. Of rows that
    also share their identifier one is kept. Missing identifiers come last, so ``keep_id`` is
    null only where no row of the text has an identifier. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.select(F.col(id_col).alias("doc_id"), normalised(text_col).alias("body"))
    rows = rows.withColumn("lead", F.substring("body", 1, LEAD)).withColumn("mark", F.xxhash64("body"))
    n_rows = docs.count()
    common = [r.mark for r in rows.groupBy("mark").count().where(F.col("count") > n_rows * COMMON_SHARE).where("count > 1").collect()]

    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(ranges)).cast("int")
    slot = F.when(F.col("mark").isin(common), spread) if common else F.lit(None).cast("int")
    run = Window.partitionBy("lead", "mark", "slot", "body")
    in_order = run.orderBy(F.col("doc_id").asc_nulls_last())
    runs = (
        rows.withColumn("slot", slot)
        .repartitionByRange("lead", "mark", "slot")
        .select(
            "doc_id",
            "slot",
            F.sha2("body", 256).alias("text_sha256"),
            F.first("doc_id").over(in_order).alias("head_id"),
            F.row_number().over(in_order).alias("place"),
            F.count("*").over(run).alias("run_size"),
        )
        .checkpoint()
    )

    # One head for each slot of a common text: a few rows for fewer than 1,024 texts.
    heads = runs.where("slot is not null and place = 1")
    first_head = F.min(F.struct(F.col("head_id").isNull(), "head_id", "slot"))
    merged = heads.groupBy("text_sha256").agg(first_head.alias("first"), F.sum("run_size").alias("text_size"))
    of_text = F.col("slot").isNotNull()
    return runs.join(F.broadcast(merged), "text_sha256", "left").select(
        "doc_id",
        F.when(of_text, F.col("first.head_id")).otherwise(F.col("head_id")).alias("keep_id"),
        F.when(of_text, F.col("text_size")).otherwise(F.col("run_size")).cast("long").alias("group_size"),
        ((F.col("place") == 1) & (~of_text | (F.col("slot") == F.col("first.slot")))).alias("kept"),
        "text_sha256",
    )
