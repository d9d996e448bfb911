"""Language-model scores from the word counts of a corpus and filters of its pair counts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.bundles import bundled, different_keys, in_partitions, packed_keys, range_count, ranges_of, rows_of, unbundled, unpacked_keys
from railpulse.llm.common import byte_texts, small_batches, with_row_id
from railpulse.llm.hashed_counts import LEVELS, CountFilter, paired, word_hashes
from railpulse.session import checkpoint_root

#: Added to every count of a single token.
SMOOTHING = 0.1

#: How many tokens after a token outweigh what all tokens say about the next one.
PRIOR_TOKENS = 200.0

#: Count of a pair that is read from the filter with so many levels.
READ_COUNTS = np.concatenate([[0], LEVELS])

END, START = word_hashes([b"\n", b"\r"])  # no word can be equal to these


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts one after the other, the token before each, and the texts' lengths."""
    hashed = [np.append(word_hashes(text.lower().split()), END) for text in texts]
    lengths = np.array([len(x) for x in hashed], np.int64)
    tokens = np.concatenate([np.array([START]), *hashed])
    before = tokens[:-1].copy()
    before[(np.cumsum(lengths) - lengths)] = START
    return tokens[1:], before, lengths


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a few MB of texts into one value each."""
    for batch in small_batches(batches):
        n_train = batch.num_rows - sum(batch.column("held_out").to_pylist())
        size = sum(map(len, byte_texts(batch)))
        yield pa.record_batch([pa.array([bundled(batch)], pa.binary()), pa.array([n_train]), pa.array([size])], ["data", "n_train", "size"])


def _asked(ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The different words and pairs of each bundle by key range, with their counts in training texts.

    Words have the ranges from 0 on, pairs those from ``ranges`` on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundles in batches:
            for row, data in zip(bundles.column("row").to_pylist(), bundles.column("data")):
                texts = unbundled(data.as_py())
                tokens, before, lengths = _tokens(byte_texts(texts))
                trained = np.repeat(~np.array(texts.column("held_out").to_pylist(), bool), lengths)
                for first, keys in ((0, tokens), (ranges, paired(before, tokens))):
                    keys, place = different_keys(keys)
                    n = np.bincount(place[trained], minlength=len(keys)).astype("<u4")
                    found, starts = ranges_of(keys, ranges)
                    packed = [list(map(packed_keys, np.split(keys, starts[1:]))), [part.tobytes() for part in np.split(n, starts[1:])]]
                    columns = [pa.array(np.full(len(found), row)), pa.array(found.astype(np.int64) + first), *(pa.array(x, pa.binary()) for x in packed)]
                    yield pa.record_batch(columns, ["row", "range", "keys", "n"])

    return run


def _answered(ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What each bundle needs to know of its keys. The rows of a range come together.

    For words these are their counts over the whole corpus. The counts of pairs are entered in
    the range's filter, which answers with the levels that a pair reaches, a byte for each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key_range, rows in groupby(rows_of(batches), key=lambda r: r[1]):
            bundles, _, keys, n = zip(*rows)
            keys = list(map(unpacked_keys, keys))
            sizes = list(map(len, keys))
            codes, found = pd.factorize(np.concatenate(keys))
            total = np.bincount(codes, np.frombuffer(b"".join(n), "<u4"), len(found)).astype(np.int64)
            known = total if key_range < ranges else CountFilter.of(found, total).levels(found).astype(np.uint8)
            answers = [zstandard.compress(part.tobytes(), 1) for part in np.split(known[codes], np.cumsum(sizes)[:-1])]
            once = np.arange(len(bundles)) == 0  # the range's own figures stand in its first row
            columns = [pa.array(bundles), pa.array(np.full(len(bundles), key_range)), pa.array(answers, pa.binary()), pa.array(once * np.count_nonzero(total)), pa.array(once * total.sum())]
            yield pa.record_batch(columns, ["row", "range", "data", "n_different", "n_tokens"])

    return run


def _score(ranges: int, n_train: int, n_different: int, n_texts: int, prior: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Score the texts of each bundle, which comes first and is followed by its answers in the order of the ranges."""
    total = n_train + SMOOTHING * (n_different + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(rows_of(batches), key=lambda r: r[0]):
            texts = unbundled(next(rows)[2])
            parts: tuple[list[bytes], list[bytes]] = ([], [])
            for _, key_range, data in rows:
                parts[key_range >= ranges].append(zstandard.decompress(data))
            tokens, before, lengths = _tokens(byte_texts(texts))
            starts = np.cumsum(lengths) - lengths
            single = np.frombuffer(b"".join(parts[0]), np.int64)[different_keys(tokens)[1]]
            pair = READ_COUNTS[np.frombuffer(b"".join(parts[1]), np.uint8)[different_keys(paired(before, tokens))[1]]]

            history = np.append(n_texts, single[:-1])
            history[starts] = n_texts
            share = (single + SMOOTHING) / total
            pair = np.minimum(pair, np.minimum(history, single))  # a filter may read too high
            chance = (pair + prior * share) / (history + prior)
            columns = {
                "doc_id": texts.column("doc_id"),
                "held_out": texts.column("held_out"),
                "n_tokens": pa.array(lengths),
                "n_known": pa.array(np.add.reduceat((single > 0).astype(np.int64), starts)),
                "train_tokens": pa.array(np.full(len(lengths), n_train)),
                "base_score": pa.array(np.add.reduceat(np.log10(share), starts)),
                "score": pa.array(np.add.reduceat(np.log10(chance), starts)),
            }
            yield pa.record_batch(list(columns.values()), list(columns))

    return run


def language_model_scores(docs: DataFrame, held_out: str = "pmod(crc32(cast(doc_id as string)), 10) = 0", id_col: str = "doc_id", text_col: str = "text", prior: float = PRIOR_TOKENS) -> DataFrame:
    """Score every document with a model of word pairs learnt from those that aren't held out.

    Tokens are the lower-case (A-Z) words of a text and one end. Texts are packed into bundles of
    a few MB. Each bundle asks for its different tokens and pairs of neighbours, and gets answers
    from the tasks that hold one range of keys each. Tokens are counted exactly. The counts of
    pairs are kept in Bloom filters by powers of the square root of 2, one filter for each range,
    so every pair of a corpus of any size is entered and no task holds more than a range or a
    bundle. A token's probability is its share after the token before it, to which ``prior``
    tokens are added that are spread like all tokens.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (log10 probability by the counts of single
    tokens) and ``score`` (by the model). ``held_out`` is an SQL condition on ``doc_id``; a missing
    identifier is never held out. Empty and missing texts have the end token only.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("held_out", F.coalesce(F.expr(held_out), F.lit(False)))
    bundles = with_row_id(texts.mapInArrow(_bundle, "data binary, n_train long, size long"))
    corpus = bundles.agg(F.count("*").alias("bundles"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_train", "size"))).first()
    ranges = range_count(corpus["size"])

    asked = bundles.select("row", "data").mapInArrow(_asked(ranges), "row long, range long, keys binary, n binary")
    counts = in_partitions(asked, 2 * ranges, "range").mapInArrow(_answered(ranges), "row long, range long, data binary, n_different long, n_tokens long").checkpoint()
    single = counts.where(F.col("range") < ranges).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_tokens", "n_different"))).first()

    parts = bundles.select("row", F.lit(-1).cast("long").alias("range"), "data").union(counts.select("row", "range", "data"))
    by_bundle = in_partitions(parts, corpus["bundles"], "row", "range")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return by_bundle.mapInArrow(_score(ranges, single["n_tokens"], single["n_different"], corpus["n_train"], prior), schema)
