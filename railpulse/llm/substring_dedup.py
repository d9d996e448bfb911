"""Removal of long byte strings that an earlier document has, found by suffix sorting."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.common import byte_texts, small_batches, text_or_empty
from railpulse.llm.hashed_counts import LEVELS, CountFilter, paired

#: Stands for a missing identifier: such documents are later than all others.
LAST = (1 << 63) - 1

#: The runs of an anchor in fewer documents than this are sorted by one task, a few MB at most.
COMMON = 1 << 16

#: Windows in a run at most, so that long stretches of one character are cut into equal parts.
LONGEST_RUN = 1 << 10

#: Digests of runs whose bytes a task remembers to have sent.
KEPT_DIGESTS = 1 << 20

BATCH_BYTES = 1 << 20
KEY_BYTES = "<u4"


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, the first byte highest; zeros follow the end."""
    word = np.append(data, np.zeros(7, np.uint8)).astype(np.uint64)
    for n in (1, 2, 4):
        word = (word[:-n] << np.uint64(8 * n)) | word[n:]
    return word


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def anchored_runs(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows of ``length`` bytes with the same anchor: anchor, text, start and number of windows.

    A window's anchor is the smallest hash of the shorter strings in it. It depends on the
    window's bytes only, so equal windows have equal anchors wherever they are, while
    neighbouring windows mostly share one.
    """
    sizes = np.array([len(text) for text in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if sizes.max(initial=0) < length:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3
    gram = 2 * length // 5
    word = _eight_bytes(data)
    n_grams = len(data) - gram + 1
    hashes = word[:n_grams]
    for at in sorted({*range(8, gram - 7, 8), gram - 8}):
        hashes = paired(hashes, word[at : at + n_grams])
    anchors = _sliding_min(hashes, length - gram + 1)

    text_of = np.repeat(np.arange(len(texts)), sizes)
    inside = text_of[: len(anchors)] == text_of[length - 1 :]
    begins = inside.copy()
    begins[1:] &= (anchors[1:] != anchors[:-1]) | ~inside[:-1] | (text_of[1 : len(anchors)] != text_of[: len(anchors) - 1])
    starts = np.flatnonzero(begins)
    ends = np.cumsum(sizes) - length + 1
    text = text_of[starts]
    n_windows = np.minimum(np.append(starts[1:], len(data)), ends[text]) - starts
    parts = -(-n_windows // LONGEST_RUN)
    before = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * LONGEST_RUN
    starts, text, n_windows = (np.repeat(x, parts) for x in (starts, text, n_windows))
    return anchors[starts], text, starts + before - (np.cumsum(sizes) - sizes)[text], np.minimum(n_windows - before, LONGEST_RUN)


def _split_key(anchors: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """A bucket from the upper half of each anchor, and its lower half."""
    return ((anchors >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32), anchors & np.uint64(0xFFFFFFFF)


def _joined_key(bucket: np.ndarray, rest: np.ndarray) -> np.ndarray:
    return paired(bucket.astype(np.uint64), rest.astype(np.uint64))


def _anchors(length: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The anchors of a batch by bucket, once for each text that has them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, BATCH_BYTES):
            anchors, text, _, _ = anchored_runs(byte_texts(batch), length)
            order = np.lexsort((text, anchors))
            anchors, text = anchors[order], text[order]
            new = np.ones(len(anchors), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
            bucket, rest = _split_key(anchors[new], buckets)
            found, first = np.unique(bucket, return_index=True)
            packed = [part.astype(KEY_BYTES).tobytes() for part in np.split(rest, first[1:])] if len(found) else []
            yield pa.record_batch([pa.array(found.astype(np.int64)), pa.array(packed, pa.binary())], ["bucket", "anchors"])

    return run


def _shared(rows: pd.DataFrame) -> pd.DataFrame:
    anchors, n = np.unique(np.frombuffer(b"".join(rows["anchors"]), KEY_BYTES), return_counts=True)
    keys = _joined_key(np.full(len(anchors), rows["bucket"].iloc[0]), anchors)
    return pd.DataFrame({"key": keys.view(np.int64), "n": n})[n > 1]


def _digests(pieces: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64).view(np.int64)


def _segments(length: int, buckets: int, shards: int, shared, common_level: int, common: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The runs whose anchor more than one document has: either those of common anchors or all others.

    The bytes of a run are sent once by each task, which remembers a bounded number of digests;
    later runs with the same bytes go to the same shard and name their digest instead.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in small_batches(batches, BATCH_BYTES):
            texts = byte_texts(batch)
            anchors, text, start, n_windows = anchored_runs(texts, length)
            keys = _joined_key(*_split_key(anchors, buckets))
            level = shared.value.levels(keys, common_level)
            wanted = level >= common_level if common else (level >= 2) & (level < common_level)
            keys, text, start, size = keys[wanted], text[wanted], start[wanted], n_windows[wanted] + length - 1
            pieces = [texts[t][a : a + n] for t, a, n in zip(text.tolist(), start.tolist(), size.tolist())]
            digests = _digests(pieces)
            if len(sent) > KEPT_DIGESTS:
                sent.clear()
            for i, digest in enumerate(digests.tolist()):
                if digest in sent:
                    pieces[i] = None
                else:
                    sent.add(digest)
                    if not common:  # the shard can tell it from the bytes
                        digests[i] = 0
            rows = pa.array(text)
            columns = {
                "shard": pa.array((keys % np.uint64(shards)).astype(np.int64)),
                "digest": pa.array(digests),
                "doc": batch.column("doc").take(rows),
                "mark": batch.column("mark").take(rows),
                "start": pa.array(start.astype(np.int32)),
                "segment": pa.array(pieces, pa.binary()),
            }
            yield pa.record_batch(list(columns.values()), list(columns))

    return run


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The rank of each position by the ``length`` bytes that follow it; equal strings have equal ranks.

    Positions are sorted by eight bytes first. Then each round sorts the positions of a tie by
    the ranks that the positions behind the compared bytes have, which doubles these bytes.
    """
    key, known = _eight_bytes(data), 8
    rank = np.zeros(len(data) + length, np.int64)
    positions = np.arange(len(data))
    base = np.zeros(len(data), np.int64)
    while True:
        order = np.argsort(key, kind="stable")
        key, positions, base = key[order], positions[order], base[order]
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        first = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        # A tie keeps the places that it had, so ranks of separate ties stay apart.
        tie = np.ones(len(key), bool)
        tie[1:] = base[1:] != base[:-1]
        tie_first = np.maximum.accumulate(np.where(tie, np.arange(len(key)), 0))
        rank[positions] = base + first[group] - tie_first + (known == 8)
        sizes = np.diff(np.append(first, len(key)))
        if known == length:
            return rank[: len(data)]
        open_ones = (sizes > 1)[group]
        positions = positions[open_ones]
        step = min(known, length - known)
        base = rank[positions]
        key = base.astype(np.uint64) * np.uint64(len(rank) + 1) + rank[positions + step].astype(np.uint64)
        known += step
        if not len(positions):
            return rank[: len(data)]


def _repeats(length: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For the runs of one shard, the stretches that lie in strings of earlier documents."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        doc, start = rows["doc"].to_numpy(), rows["start"].to_numpy()
        with_bytes = np.flatnonzero(rows["segment"].notna())
        digest = rows["digest"].to_numpy(copy=True)
        digest[with_bytes] = _digests(rows["segment"].to_numpy()[with_bytes])
        digests, segment_of = np.unique(digest, return_inverse=True)
        sender = np.zeros(len(digests), np.int64)
        sender[segment_of[with_bytes]] = with_bytes
        segments = rows["segment"].to_numpy()[sender]
        holder = np.full(len(digests), LAST)
        np.minimum.at(holder, segment_of, doc)

        sizes = np.fromiter(map(len, segments), np.int64, len(segments))
        ranks = suffix_ranks(np.frombuffer(b"".join(segments), np.uint8), length)
        segment = np.repeat(np.arange(len(sizes)), sizes)
        offset = np.arange(len(segment)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        window = offset <= np.repeat(sizes, sizes) - length
        segment, offset, ranks = segment[window], offset[window], ranks[window]
        first = np.full(ranks.max() + 1, LAST)
        np.minimum.at(first, ranks, holder[segment])
        first = first[ranks]
        new = np.ones(len(first), bool)
        new[1:] = (first[1:] != first[:-1]) | (segment[1:] != segment[:-1])
        at = np.flatnonzero(new)
        n = np.diff(np.append(at, len(first)))

        # Each run takes over the stretches of its segment, which follow each other in ``at``.
        n_stretches = np.bincount(segment[at], minlength=len(sizes))
        taken = n_stretches[segment_of]
        row = np.repeat(np.arange(len(rows)), taken)
        within = np.arange(len(row)) - np.repeat(np.cumsum(taken) - taken, taken)
        stretch = (np.cumsum(n_stretches) - n_stretches)[segment_of[row]] + within
        gone = first[at[stretch]] < doc[row]
        row, stretch = row[gone], stretch[gone]
        begin = start[row] + offset[at[stretch]]
        return pd.DataFrame({"doc": doc[row], "mark": rows["mark"].to_numpy()[row], "start": begin, "end": begin + n[stretch] + length - 1})

    return run


def _common_repeats(runs: DataFrame, length: int) -> DataFrame:
    """What ``_repeats`` finds, for anchors in so many documents that one task can't hold their runs.

    Runs with the same bytes are reduced to one before their windows are compared across tasks.
    """
    segments = runs.groupBy("shard", "digest").agg(F.min("doc").alias("doc"), F.first("segment", ignorenulls=True).alias("segment"))
    offsets = F.sequence(F.lit(0), F.length("segment") - length)
    window = F.transform(offsets, lambda i: F.struct(i.alias("offset"), F.substring(F.col("segment"), i + 1, F.lit(length)).alias("bytes")))
    windows = segments.select("shard", "digest", "doc", F.explode(window).alias("window")).select("shard", "digest", "doc", "window.*")
    firsts = windows.groupBy("bytes").agg(F.min("doc").alias("first"))
    solved = windows.join(firsts, "bytes").groupBy("shard", "digest").agg(F.collect_list(F.struct("offset", "first")).alias("windows"))
    gone = F.explode(F.filter("windows", lambda w: w["first"] < F.col("doc")))
    found = runs.join(solved, ["shard", "digest"]).select("doc", "mark", "start", gone.alias("window"))
    begin = F.col("start") + F.col("window.offset")
    return found.select("doc", "mark", begin.alias("start"), (begin + length).alias("end"))


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as Zstandard frames, which take less room in a shuffle than Spark's own compression."""
    frames = zstandard.ZstdCompressor(level=3, write_checksum=False)
    for batch in batches:
        texts = pa.array(map(frames.compress, byte_texts(batch)), pa.binary())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    frames = zstandard.ZstdDecompressor()
    for batch in batches:
        kept, n_bytes, n_spans = [], [], []
        for text, gone in zip(map(frames.decompress, byte_texts(batch)), batch.column("gone").to_pylist()):
            rest, at, spans = [], 0, 0
            for start, end in sorted((span["start"], span["end"]) for span in gone or ()):
                if start > at or not spans:
                    rest.append(text[at:start])
                    spans += 1
                at = max(at, end)
            kept.append(b"".join([*rest, text[at:]]))
            n_bytes.append(len(text))
            n_spans.append(spans)
        removed = [n - len(rest) for n, rest in zip(n_bytes, kept)]
        numbers = [pa.array(column, pa.int64()) for column in (n_bytes, removed, n_spans)]
        yield pa.record_batch([batch.column("doc_id"), *numbers, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", common: int = COMMON) -> DataFrame:
    """Remove each byte that lies in a string of ``length`` bytes which an earlier document has too.

    Strings are compared as they are in the input, whatever else is removed. They are sharded by an anchor
    that depends on their bytes only, so equal strings meet in one shard. Anchors that one
    document has are left out by a filter of bounded size, and each shard sorts the suffixes of
    its segments once, however many documents have them. Anchors that ``common`` documents or
    more have are compared by Spark's grouping instead, so that no shard grows with them.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept`` (the remaining bytes, which may begin or end within a character).
    Identifiers are whole numbers. Documents without one are later than all others, and rows that share an
    identifier take nothing from each other. Missing texts are empty.
    """
    if length < 40:
        raise ValueError("length must be at least 40, as anchors are strings of 16 bytes or more")
    spark = docs.sparkSession
    n_docs = docs.count()
    buckets, shards = max(256, n_docs >> 16), max(64, n_docs >> 10)
    text = text_or_empty(text_col)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("doc"), F.xxhash64(text).alias("mark"), text.alias("text"))

    anchors = rows.select("text").mapInArrow(_anchors(length, buckets), "bucket long, anchors binary")
    shared = anchors.groupBy("bucket").applyInPandas(_shared, "key long, n long").checkpoint()
    most = shared.agg(F.count("*").alias("n"), F.max("n").alias("most")).first()
    known = spark.sparkContext.broadcast(CountFilter.build(shared, 4 * most.n))
    has_common = (most.most or 0) >= common
    # Without common anchors the level is out of reach, so no misread count can stray there.
    common_level = int(np.searchsorted(LEVELS, common, side="right")) if has_common else len(LEVELS) + 1

    def runs(of_common: bool) -> DataFrame:
        found = _segments(length, buckets, shards, known, common_level, of_common)
        return rows.mapInArrow(found, "shard long, digest long, doc long, mark long, start int, segment binary")

    spans = runs(False).groupBy("shard").applyInPandas(_repeats(length), "doc long, mark long, start int, end int")
    if has_common:
        spans = spans.union(_common_repeats(runs(True), length))
    gone = spans.groupBy("doc", "mark").agg(F.collect_set(F.struct("start", "end")).alias("gone"))
    found = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("doc"), F.xxhash64(text).alias("mark"))
    id_type = found.schema["doc_id"].dataType.simpleString()
    found = found.mapInArrow(_compressed, f"doc_id {id_type}, text binary, doc long, mark long")
    return found.join(gone, ["doc", "mark"], "left").select("doc_id", "text", "gone").mapInArrow(_cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
