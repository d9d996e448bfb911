"""Mixing of sources to target weights along a low-discrepancy schedule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm.common import WORD, running_totals, stretch_count, text_or_empty, with_row_id

#: A mix has at least so many slots, so that even a small source gets many blocks.
LEAST_SLOTS = 1 << 16

#: Words in a block of a large mix.
BLOCK_WORDS = 4096

POINT_BITS = 52


def source_targets(sizes: list[int], weights: list[float], total: float, most: float = 2.0) -> list[float]:
    """Share ``total`` by weight, none above ``most`` times its size; what is over goes to the others."""
    targets = [0.0] * len(sizes)
    open_sources = {i for i, weight in enumerate(weights) if weight > 0}
    while open_sources:
        left = total - sum(targets)
        weight = sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if left * weights[i] / weight >= most * sizes[i]}
        for i in full or open_sources:
            targets[i] = most * sizes[i] if full else left * weights[i] / weight
        open_sources = open_sources - full if full else set()
    return targets


def van_der_corput(number: str | Column) -> Column:
    """The number's binary digits mirrored behind the point: evenly spread in [0, 1) at any length."""
    mirrored = F.rpad(F.reverse(F.bin(number)), POINT_BITS, "0")
    return F.conv(mirrored, 2, 10).cast("double") / (1 << POINT_BITS)


def mix_sources(docs: DataFrame, weights: dict[str | None, float], share: float = 1.5, most: float = 2.0, seed: int = 42, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """Mix sources in proportion to their weights, ``share`` times as many words as there are.

    The shuffled documents of a source form one line of words, cut into blocks of equal length.
    The slots of the mix get their source from a van der Corput point on the cumulative targets,
    which keeps every stretch of the mix close to the weights, and take the blocks of that
    source in turn. No block is taken more than ``most`` times.

    Returns two tables. ``sized``, one row per document: ``row``, ``doc_id``, ``source``, ``size``
    in words, ``source_size`` and ``target`` of its source. ``pieces``, the mix itself: ``slot``,
    ``pass`` (0 when a block is first taken), ``row``, ``first_word`` and ``n_words`` of a document.

    A missing source is a source of its own. Sources without a weight are left out, and
    documents without words have no pieces. ``weights`` and the total of each source pass
    through Spark's driver; these are a few numbers for each source. The same rows, weights and
    seed give the same mix.
    """
    spark = docs.sparkSession
    size = F.regexp_count(text_or_empty(text_col), F.lit(WORD)).cast("long")
    shuffled = F.xxhash64(F.lit(seed), F.col(id_col), F.xxhash64(text_col))
    sized = with_row_id(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"), shuffled.alias("place")))

    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    totals = {r.source: r.size for r in found}
    names = sorted(totals, key=lambda name: (name is None, name or ""))
    sizes = [totals[name] for name in names]
    targets = source_targets(sizes, [weights.get(name, 0) for name in names], share * sum(sizes), most)
    total = sum(targets)
    block = max(1, min(BLOCK_WORDS, int(total // LEAST_SLOTS)))
    n_slots = round(total / block)
    blocks = [-(-size // block) for size in sizes]
    sources = spark.createDataFrame(
        [(i, name, size, float(target), n) for i, (name, size, target, n) in enumerate(zip(names, sizes, targets, blocks))],
        "number int, source string, source_size long, target double, n_blocks long",
    )
    sized = sized.join(F.broadcast(sources), sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])

    bounds = [sum(targets[: i + 1]) / total for i in range(len(targets) - 1)] if total else []
    point = van_der_corput("slot")
    number = F.size(F.filter(F.lit(bounds), lambda bound: bound <= point)) if bounds else F.lit(0)
    slots = spark.range(n_slots).select(F.col("id").alias("slot"), number.alias("number"), F.lit(1).alias("one"))
    slots = slots.withColumn("stretch", F.floor(F.col("slot") * stretch_count(n_slots) / max(1, n_slots)))
    turns = running_totals(slots, "number", "stretch", ["slot"], "one", "turn").join(F.broadcast(sources), "number")
    taken = turns.select("slot", "number", (F.col("turn") % F.col("n_blocks")).alias("block"), F.floor(F.col("turn") / F.col("n_blocks")).alias("pass"))

    stretches = stretch_count(max((r.docs for r in found), default=0))
    stretch = F.shiftrightunsigned("place", 64 - (stretches - 1).bit_length())
    line = running_totals(sized.where("size > 0").withColumn("stretch", stretch), "number", "stretch", ["place", "doc_id", "row"], "size", "start")
    end = F.col("start") + F.col("size")
    cut = line.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((end - 1) / block))))
    first = F.greatest(F.col("start"), F.col("block") * block)
    pieces = (
        cut.select("row", "number", "block", (first - F.col("start")).alias("first_word"), (F.least(end, (F.col("block") + 1) * block) - first).alias("n_words"))
        .join(taken.where(F.col("pass") < most), ["number", "block"])
        .select("slot", "pass", "row", "first_word", "n_words")
    )
    return sized.select("row", "doc_id", "source", "size", "source_size", "target"), pieces


def words_taken(sized: DataFrame, pieces: DataFrame) -> DataFrame:
    """How many words the mix takes from each document, repeats counted, beside ``sized``."""
    taken = pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return sized.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))
