"""Removal of passages that a document shares, line by line, with an earlier one."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from railpulse.llm.bundles import bundled, in_partitions, packed_keys, range_count, ranges_of, rows_of, unbundled, unpacked_keys
from railpulse.llm.common import byte_texts, small_batches, text_or_empty, with_row_id
from railpulse.llm.hashed_counts import paired

#: Passages with so many words hardly recur by chance, so one of them is enough to link two documents.
RARE_WORDS = 5

#: Two characters of a script that is written without spaces count as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]{2}")

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def longest_rising(values: list[int]) -> list[int]:
    """Indexes of a longest strictly rising subsequence, found by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        tops[pile : pile + 1] = [value]
        piles[pile : pile + 1] = [i]
        before.append(piles[pile - 1] if pile else -1)
    found, i = [], piles[-1] if piles else -1
    while i >= 0:
        found.append(i)
        i = before[i]
    return found[::-1]


def _n_words(line: bytes) -> int:
    """Words of a line, as far as ``RARE_WORDS``."""
    n = len(line.split(None, RARE_WORDS))
    if n < RARE_WORDS and not line.isascii():
        n += len(UNSPACED.findall(line.decode("utf-8", "replace")))
    return min(n, RARE_WORDS)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)), dtype=np.uint64)


def _occurrence(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """How many equal lines of its document precede each line."""
    order = np.lexsort((doc, hashes))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (doc[order[1:]] != doc[order[:-1]])
    at = np.arange(len(order))
    found = np.empty(len(order), np.int64)
    found[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return found


def passages(lines: list[list[bytes]]) -> pd.DataFrame:
    """The single lines and the shortest blocks of lines that are rare enough to be looked up.

    ``first`` and ``last`` count the lines of all texts. For each line there are the shortest
    blocks that end and that begin with it and have at least two lines and ``RARE_WORDS`` words.
    Together these cover every line of any longer block, so a block that two documents share is
    found whole. Single lines are told apart by how many equal ones precede them in their text.
    """
    sizes = np.array([len(text) for text in lines], np.int64)
    doc, ends = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes)
    every = [line for text in lines for line in text]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, every), np.uint64, len(every))
    words = np.fromiter(map(_n_words, every), np.int64, len(every))
    at = np.arange(len(every))

    total = np.append(0, np.cumsum(words))
    begin = np.minimum(np.searchsorted(total, total[1:] - RARE_WORDS, side="right") - 1, at - 1)
    end = np.maximum(np.searchsorted(total, total[:-1] + RARE_WORDS) - 1, at + 1)
    back, on = begin >= (ends - sizes)[doc], end < ends[doc]
    blocks = np.unique(np.concatenate([begin[back] * len(at) + at[back], at[on] * len(at) + end[on]]))
    first, last = blocks // max(1, len(at)), blocks % max(1, len(at))
    summed = np.append(np.uint64(0), np.cumsum(hashes * _powers(_BASE, len(at))[:-1], dtype=np.uint64))
    block_marks = paired((summed[last + 1] - summed[first]) * _powers(_INVERSE, len(at))[first], (last - first).astype(np.uint64))

    alone = np.flatnonzero(words >= RARE_WORDS)
    line_marks = paired(hashes, ~_occurrence(hashes, doc).astype(np.uint64))[alone]
    first, last = np.append(first, alone), np.append(last, alone)
    return pd.DataFrame({"mark": np.append(block_marks, line_marks), "doc": doc[first], "first": first, "last": last, "place": first - (ends - sizes)[doc[first]]})


def _first_holders(found: pd.DataFrame, number: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different marks in rising order, the first document and place of each, and the mark of each passage."""
    order = np.lexsort((found["place"], number[found["doc"]], found["mark"]))
    marks = found["mark"].to_numpy()[order]
    new = np.ones(len(marks), bool)
    new[1:] = marks[1:] != marks[:-1]
    mark_of = np.empty(len(marks), np.int64)
    mark_of[order] = np.cumsum(new) - 1
    holder = order[new]
    return marks[new], number[found["doc"].to_numpy()[holder]], found["place"].to_numpy()[holder], mark_of


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack sorted documents, a few MB at a time, with numbers that rise from document to document."""
    number, last = TaskContext.get().partitionId() << 40, None
    for batch in small_batches(batches):
        numbers = []
        for key in batch.column("key").to_pylist():
            number, last = number + (key != last), key
            numbers.append(number)
        texts = pa.record_batch([batch.column("others"), batch.column("text"), pa.array(numbers, pa.int64())], ["others", "text", "number"])
        yield pa.record_batch([pa.array([bundled(texts)], pa.binary()), pa.array([sum(map(len, byte_texts(batch)))])], ["data", "size"])


def _described(data: bytes) -> tuple[pa.RecordBatch, list[list[bytes]], np.ndarray, pd.DataFrame]:
    texts = unbundled(data)
    lines = [text.split(b"\n") for text in byte_texts(texts)]
    return texts, lines, texts.column("number").to_numpy(), passages(lines)


def _asked(ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The different passages of each bundle by key range, with the first document and place that has them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, data in rows_of(batches):
            _, _, number, found = _described(data)
            marks, holder, place, _ = _first_holders(found, number)
            if len(marks):
                ranges_found, starts = ranges_of(marks, ranges)
                packed = [list(map(pack, np.split(values, starts[1:]))) for pack, values in ((packed_keys, marks), (_packed, holder - number[0]), (_packed, place))]
                columns = [pa.array(np.full(len(starts), row)), pa.array(ranges_found.astype(np.int64)), pa.array(np.full(len(starts), number[0])), *(pa.array(x, pa.binary()) for x in packed)]
                yield pa.record_batch(columns, ["row", "range", "number", "marks", "holder", "place"])

    return run


def _answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each bundle, the first holders of its passages in the whole corpus. A range's rows come in the order of the documents."""
    for key_range, rows in groupby(rows_of(batches), key=lambda r: r[1]):
        bundles, _, numbers, marks, holders, places = zip(*rows)
        marks = list(map(unpacked_keys, marks))
        ends = np.cumsum(list(map(len, marks)))
        codes, found = pd.factorize(np.concatenate(marks))
        holder = np.concatenate([_unpacked(part) + number for part, number in zip(holders, numbers)])
        first = np.empty(len(found), np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]
        earlier = holder[first[codes]] < holder
        place = np.concatenate(list(map(_unpacked, places)))
        answers = [np.where(earlier, values[first[codes]], -1) for values in (holder, place)]
        packed = [[_packed(part) for part in np.split(values, ends[:-1])] for values in answers]
        yield pa.record_batch([pa.array(bundles), pa.array(np.full(len(bundles), key_range)), *(pa.array(x, pa.binary()) for x in packed)], ["row", "range", "data", "place"])


def _gone(found: pd.DataFrame, number: np.ndarray, holder: np.ndarray, place: np.ndarray, n_lines: int) -> np.ndarray:
    """Which lines go: those of shared blocks, and single ones that stand in the same order in their first holder."""
    shared = holder < number[found["doc"]]
    found, holder, place = found[shared], holder[shared], place[shared]
    first, last = found["first"].to_numpy(), found["last"].to_numpy()
    block = last > first
    change = np.bincount(first[block], minlength=n_lines + 1) - np.bincount(last[block] + 1, minlength=n_lines + 1)
    gone = np.cumsum(change)[:n_lines] > 0

    doc, line, holder, place = (x[~block] for x in (found["doc"].to_numpy(), first, holder, place))
    order = np.lexsort((line, holder, doc))
    doc, line, holder, place = (x[order] for x in (doc, line, holder, place))
    new = np.flatnonzero((np.diff(doc) != 0) | (np.diff(holder) != 0)) + 1
    for start, end in zip([0, *new.tolist()], [*new.tolist(), len(doc)]):
        gone[line[start:end][longest_rising(place[start:end].tolist())]] = True
    return gone


def _remaining(columns: list[str], text_col: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The documents of each bundle, which comes first and is followed by its answers in the order of the ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(rows_of(batches), key=lambda r: r[0]):
            texts, lines, number, found = _described(next(rows)[2])
            _, own_holder, own_place, mark_of = _first_holders(found, number)
            answers = [(_unpacked(data), _unpacked(place)) for _, _, data, place in rows]
            holder, place = (np.concatenate(x) for x in zip(*answers)) if answers else (own_holder, own_place)
            place, holder = np.where(holder < 0, own_place, place), np.where(holder < 0, own_holder, holder)
            gone = _gone(found, number, holder[mark_of], place[mark_of], sum(map(len, lines))).tolist()

            kept, n_removed, at = texts.column("text").to_pylist(), [], 0
            for i, text in enumerate(lines):
                out = gone[at : at + len(text)]
                at += len(text)
                n_removed.append(sum(out))
                if n_removed[-1]:
                    kept[i] = b"\n".join(line for line, is_gone in zip(text, out) if not is_gone).decode("utf-8", "replace")
            others = texts.column("others")
            values = [pa.array(kept, pa.string()) if c == text_col else others.field(c) for c in columns]
            yield pa.record_batch([*values, pa.array(list(map(len, lines)), pa.int64()), pa.array(n_removed, pa.int64())], [*columns, "n_lines", "n_removed"])

    return run


def remove_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Delete from each document the blocks of lines that an earlier document has in the same order.

    A block of two or more neighbouring lines with at least five words together goes if any
    earlier document has it. A single line of five words or more is compared with its first
    holder only: the lines that a document shares with such a holder are aligned by patience
    sorting; aligned lines go, and single lines that only moved stay. In scripts without spaces
    two characters count as a word. The first holder of a passage keeps it.

    Returns the input columns with the remaining text, and ``n_lines`` and ``n_removed`` in place
    of any columns of these names. Documents count as earlier by identifier, missing ones last.
    Rows with the same identifier and text are one document and don't lose lines to each other.
    A document that nothing is removed from keeps its text exactly, null included; one that
    loses every line keeps an empty text. Lines repeated within a document stay unless an
    earlier document has them as often.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    key = F.struct(F.col(id_col).isNull().alias("unknown"), F.col(id_col).alias("id"), F.xxhash64(text_or_empty(text_col)).alias("mark"))
    others = F.struct(*(F.col(c) for c in columns if c != text_col))
    ordered = docs.select(others.alias("others"), F.col(text_col).alias("text"), key.alias("key")).sort("key")
    bundles = with_row_id(ordered.mapInArrow(_bundle, "data binary, size long"))
    size = bundles.agg(F.count("*").alias("bundles"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")).first()
    ranges = range_count(size["bytes"])

    asked = bundles.select("row", "data").mapInArrow(_asked(ranges), "row long, range long, number long, marks binary, holder binary, place binary")
    answers = in_partitions(asked, ranges, "range", "row").mapInArrow(_answered, "row long, range long, data binary, place binary")
    parts = bundles.select("row", F.lit(-1).cast("long").alias("range"), "data", F.lit(None).cast("binary").alias("place")).union(answers)
    by_bundle = in_partitions(parts, size["bundles"], "row", "range")
    schema = StructType([*(docs.schema[c] for c in columns), StructField("n_lines", LongType()), StructField("n_removed", LongType())])
    return by_bundle.mapInArrow(_remaining(columns, text_col), schema)
