"""Quality rules: what a text looks like, and how much its words resemble trusted texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.common import byte_texts
from railpulse.llm.hashed_counts import paired, word_hashes

BUCKETS = 1 << 16

#: Added to the counts of every bucket, in proportion to the raw corpus.
SMOOTHING = 1.0

#: Trusted documents whose words are counted at most.
MOST_TRUSTED = 20_000

#: The least mean log ratio, in nats for each n-gram, of a text that stays. On labelled documents that
#: were held out, no good one was below it, and nearly all poor ones were.
LEAST_RATIO = -0.15

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\r\x0b\x0c"


def _buckets(words: np.ndarray) -> np.ndarray:
    """Buckets of the words and pairs of neighbouring words."""
    return (np.append(words, paired(words[:-1], words[1:])) >> np.uint64(48)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text, is_trusted in zip(byte_texts(batch), batch.column("trusted").to_pylist()):
            found = np.bincount(_buckets(word_hashes(text.lower().split())), minlength=BUCKETS)
            raw += found
            if is_trusted:
                trusted += found
    used = np.flatnonzero(raw)
    yield pa.record_batch([pa.array(used), pa.array(raw[used]), pa.array(trusted[used])], ["bucket", "raw", "trusted"])


def repeated_words(words: np.ndarray, window: int = WINDOW) -> int:
    """Words that lie in a window that occurs more than once, its first occurrence included."""
    if len(words) <= window:
        return 0
    grams = words[: len(words) - window + 1]
    for i in range(1, window):
        grams = paired(grams, words[i : len(words) - window + 1 + i])
    ordered = np.argsort(grams)
    same = grams[ordered[1:]] == grams[ordered[:-1]]
    starts = np.concatenate([ordered[1:][same], ordered[:-1][same]])
    if not len(starts):
        return 0
    covered = np.zeros(len(words), bool)
    for i in range(window):
        covered[starts + i] = True
    return int(covered.sum())


def text_figures(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, lines equal to an earlier one, words in repeated windows."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.split(None, 1)]
    in_words = text.translate(None, SPACE)
    return (
        len(words),
        len(in_words.decode("utf-8", "replace")),
        len(in_words) - len(in_words.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(word_hashes(words)),
    )


def _judge(ratios) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = byte_texts(batch)
            figures = [text_figures(text) for text in texts]
            likeness = []
            for text in texts:
                found = _buckets(word_hashes(text.lower().split()))
                likeness.append(float(ratios.value[found].mean()) if len(found) else 0.0)
            columns = [pa.array(column, pa.int64()) for column in zip(*figures)] or [pa.array([], pa.int64())] * 5
            yield pa.record_batch([*batch.columns, *columns, pa.array(likeness, pa.float64())], names=[*batch.schema.names, *FIGURES, "likeness"])

    return run


FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judged(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Judge every document by fixed rules and by its likeness to trusted ones.

    ``trusted`` lists identifiers of good documents; up to 20,000 of them, chosen by a hash, give
    the target's word counts. Words and word pairs fall into 65,536 buckets, and the likeness
    of a text is the mean log ratio between the bucket's share in the target and in the whole
    corpus. A document stays if it has at least 10 words, at most a fifth of them in repeated
    windows of 5 words, and a likeness of at least -0.15.

    Returns one row per input row: ``doc_id``, the five figures of ``text_figures``,
    ``likeness``, ``base_failed``, ``kept`` and the columns named in ``keep``. Missing texts have no
    words. Without trusted documents in the corpus only the fixed rules hold.
    """
    sample = trusted.select(F.col(id_col).alias("trusted_id")).distinct().orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(MOST_TRUSTED)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    flagged = texts.join(F.broadcast(sample), F.col("doc_id") == F.col("trusted_id"), "left").select("text", F.col("trusted_id").isNotNull().alias("trusted"))
    counts = flagged.mapInArrow(_count, "bucket long, raw long, trusted long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")).toPandas()

    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counts["bucket"]], target[counts["bucket"]] = counts["raw"], counts["trusted"]
    prior = SMOOTHING * (raw + 1) / (raw + 1).mean()
    share = lambda n: (n + prior) / (n + prior).sum()
    ratios = np.log(share(target) / share(raw)) if target.any() else np.zeros(BUCKETS)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *keep)
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
    model = docs.sparkSession.sparkContext.broadcast(ratios)
    found = rows.mapInArrow(_judge(model), f"{columns}, {', '.join(f'{name} long' for name in FIGURES)}, likeness double")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("likeness") >= LEAST_RATIO))
