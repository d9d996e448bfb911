"""Near-duplicates by 64-bit SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.llm.common import byte_texts, with_row_id
from railpulse.llm.graph import components

BITS = 64

#: Shingles of a text whose bits are held at a time.
SHINGLES_AT_ONCE = 1 << 18


def fingerprint(words: list[bytes], shingle: int) -> int:
    """SimHash over the XXH64 of every shingle, repeats included; no words give zero.

    A bit is set if it is set in more than half of the hashes. Texts shorter than a shingle
    count as one shingle. The result is a signed 64-bit number.
    """
    if not words:
        return 0
    tuples = zip(*(words[i:] for i in range(min(shingle, len(words)))))
    n, ones = 0, np.zeros(BITS, np.int64)
    for hashes in batched(map(partial(xxhash.xxh64_digest, seed=42), map(b" ".join, tuples)), SHINGLES_AT_ONCE):
        n += len(hashes)
        ones += np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8).reshape(-1, BITS // 8), axis=1).sum(axis=0, dtype=np.int64)
    majority = 2 * ones > n
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def _fingerprints(shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.lower().split(), shingle) for text in byte_texts(batch)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "print"])

    return run


def close_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(node, other)`` that connect all distinct fingerprints at most ``max_distance`` bits apart.

    Every fingerprint is sent to all numbers within half the distance, so two close ones meet
    at a number between them. All fingerprints that meet at one number are within the distance
    of each other and number no more than the ball around it has points, whatever the size of
    the corpus; a link from each to the smallest one there therefore keeps them connected.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: both fingerprints walk half of it")
    flips = [reduce(lambda a, b: a | 1 << b, bits, 0) for n in range(max_distance // 2 + 1) for bits in combinations(range(BITS), n)]
    signed = [f - (1 << BITS) if f >> (BITS - 1) else f for f in flips]
    balls = prints.select("print", F.explode(F.lit(signed)).alias("flip")).select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("meeting"))
    met = balls.select("print", F.min("print").over(Window.partitionBy("meeting")).alias("other"))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= max_distance
    return met.where((F.col("print") != F.col("other")) & near).select(F.col("print").alias("node"), "other").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document its SimHash fingerprint and its group of near-duplicates.

    Words are compared in lower case (A-Z only). Documents are linked if their fingerprints
    differ in at most ``max_distance`` bits, and ``component_id`` is the smallest identifier that
    can be reached over links.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits),
    ``component_id`` and ``first`` (true for one row of each group, the one that stays). Texts
    without words have fingerprint zero and are linked like any other. A group in which no
    row has an identifier has a null ``component_id``.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    rows = with_row_id(texts.mapInArrow(_fingerprints(shingle), f"doc_id {id_type}, print long"))

    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row"))
    prints = rows.groupBy("print").agg(first.alias("first"))
    groups = components(close_fingerprints(prints.select("print"), max_distance))
    rooted = prints.join(groups, prints["print"] == groups["node"], "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    heads = rooted.groupBy("root").agg(F.min("first").alias("head"))
    named = rooted.join(heads, "root").select("print", "head")
    return rows.join(named, "print").select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("head.doc_id").alias("component_id"),
        (F.col("row") == F.col("head.row")).alias("first"),
    )
