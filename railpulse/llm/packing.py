"""Packing of tokenised documents into training sequences of equal length."""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railpulse.llm.common import running_totals, small_batches, stretch_count, with_row_id

#: Lengths are matched in steps of a window's 256th part.
STEPS = 256

#: Words whose ids a Python worker keeps at most.
KEPT_WORDS = 600_000

ID_BYTES = 4

#: Characters of a very long text that are encoded at a time, up to the next white space.
PART_LENGTH = 8 << 20

#: Text that is encoded at a time otherwise.
BATCH_BYTES = 4 << 20

SPACE = re.compile(r"[\x20\t-\r]")


class WordEncoder:
    """Ids of texts, worked out once for each different word of a batch.

    For tokenizers that drop white space and lower their input's case, so that the ids of a
    text are the ids of its words. A full stop or comma after a letter is a token of its own
    and is set apart, as that leaves fewer different words to encode.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row as unsigned 32-bit numbers, and how many each text has."""
        texts = pc.fill_null(texts, "")
        special = pc.match_substring(texts, "<|")  # special tokens are written this way, in lower case only
        words = pc.ascii_split_whitespace(pc.if_else(special, texts, pc.ascii_lower(texts)))
        coded = words.flatten().dictionary_encode()
        ids = self._ids_of(coded.dictionary.to_pylist())
        sizes = np.array([len(x) for x in ids], np.int64) // ID_BYTES
        flat, starts = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(sizes) - sizes

        codes = coded.indices.to_numpy(zero_copy_only=False)
        taken = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(taken)])
        places = np.arange(ends[-1]) + np.repeat(starts[codes] - ends[:-1], taken)
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        return flat[places], np.diff(ends[bounds])

    def _ids_of(self, words: list[str]) -> list[bytes]:
        new = [word for word in words if word not in self.known]
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known.clear()
            new = words
        marked = [word for word in new if len(word) > 1 and word[-1] in ".," and "a" <= word[-2] <= "z"]
        self._remember({*new, *(word[:-1] for word in marked), ".", ","}.difference(marked, self.known))
        self.known.update((word, self.known[word[:-1]] + self.known[word[-1]]) for word in marked)
        return [self.known[word] for word in words]

    def _remember(self, words: set[str]) -> None:
        plain = [word for word in words if word.isascii() and word.isalpha() and word.islower()]  # needs no preparation
        other = list(words.difference(plain))
        ids = [[token.id for token in self.tokenizer.model.tokenize(word)] for word in plain]
        ids += [x.ids for x in self.tokenizer.encode_batch_fast(other, add_special_tokens=False)]
        self.known.update((word, struct.pack(f"<{len(x)}I", *x)) for word, x in zip([*plain, *other], ids))


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each Python worker, so that its words outlive a task."""
    return WordEncoder(tokenizer_json)


def _parts(text: str | None) -> list[str | None]:
    """A very long text in parts that end before white space."""
    if text is None or len(text) <= PART_LENGTH:
        return [text]
    parts, start = [], 0
    while start < len(text):
        space = SPACE.search(text, start + PART_LENGTH)
        end = space.start() if space else len(text)
        parts.append(text[start:end])
        start = end
    return parts


def _pieces(tokenizer_json, end_id: int, window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut each document's ids into whole windows and a rest."""
    end = end_id.to_bytes(ID_BYTES, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json.value).encode
        for batch in small_batches(batches, BATCH_BYTES):
            index, rows = [], []
            texts = batch.column("text")
            if batch.num_rows == 1:  # only a batch of its own can hold a very long text
                encoded = [encode(pa.array([part], pa.string()))[0] for part in _parts(texts[0].as_py())]
                ids, counts = np.concatenate(encoded), [sum(map(len, encoded))]
            else:
                ids, counts = encode(texts)
            data, first = memoryview(ids.tobytes()), 0
            for i, count in enumerate(counts):
                last, doc_tokens = first + int(count) * ID_BYTES, int(count) + 1
                for start in range(0, doc_tokens, window):
                    length = min(window, doc_tokens - start)
                    piece = data[first + start * ID_BYTES : min(last, first + (start + length) * ID_BYTES)]
                    mark = zlib.crc32(piece) if len(piece) == length * ID_BYTES else zlib.crc32(end, zlib.crc32(piece))
                    index.append(i)
                    rows.append((start, length, mark, doc_tokens))
                first = last
            numbers = [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * 4
            yield pa.record_batch([batch.column("doc_id").take(pa.array(index, pa.int64())), *numbers], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return run


def combinations_filling(steps: int) -> list[tuple[int, ...]]:
    """Lengths that fill a window of ``steps`` exactly: any three, or two repeated as often as needed."""
    threes = [(steps - a - b, a, b) for b in range(1, steps // 3 + 1) for a in range(b, (steps - b) // 2 + 1)]
    pairs = {
        tuple(sorted([a] * n + [rest // m] * m, reverse=True))
        for a in range(1, steps + 1)
        for n in range(1, steps // a + 1)
        for rest in [steps - a * n]
        for m in range(1, 17)
        if rest and rest % m == 0
    }
    return [(steps,), *dict.fromkeys(threes + sorted(pairs))]


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``x >= 0`` with the smallest ``|a x - b|``, by the active-set method.

    Columns enter while they lower the error, and leave when their weight would fall below
    zero. At most as many weights as ``a`` has rows differ from zero.
    """
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * len(b)):
        gain = np.where(active, 0, a.T @ (b - a @ x))
        if gain.max() <= 1e-9 * max(1, b.max()):
            break
        active[gain.argmax()] = True
        while True:
            fit = np.zeros_like(x)
            fit[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            falling = active & (fit <= 0)
            if not falling.any():
                break
            step = (x[falling] / np.maximum(x[falling] - fit[falling], 1e-300)).min()
            x += step * (fit - x)
            active &= x > 1e-12 * max(1, b.max())
            x[~active] = 0
        x = fit
    return x


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths go together and how often, for ``counts[s]`` pieces of length ``s`` steps.

    The repeat counts of the filling combinations are fitted to the counts, rounded down, and
    what is left is packed greedily, the longest piece that fits first. The plan's length is
    bounded by the number of combinations, not by the number of pieces.
    """
    steps, left = len(counts) - 1, counts.astype(np.int64)
    usable = [c for c in combinations_filling(steps) if all(counts[s] for s in c)]
    plan = []
    if usable:
        uses = np.stack([np.bincount(c, minlength=steps + 1) for c in usable], axis=1)
        for i in np.flatnonzero((repeats := nonnegative_least_squares(uses.astype(float), counts.astype(float))) >= 1):
            n = min(int(repeats[i] + 1e-9), *(left[s] // uses[s, i] for s in usable[i]))
            if n:
                plan.append((usable[i], int(n)))
                left -= n * uses[:, i]
    while left.any():
        free, chosen, rest = steps, [], left.copy()
        while len(fitting := np.flatnonzero(rest[: free + 1])):
            s = int(fitting[-1])
            chosen.append(s)
            rest[s] -= 1
            free -= s
        used = left - rest
        n = int((left[used > 0] // used[used > 0]).min())
        plan.append((tuple(chosen), n))
        left -= n * used
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]], steps: int) -> pd.DataFrame:
    """Where the pieces of each length go: runs of pieces by rank, a sequence for each piece."""
    used, first, runs = [0] * (steps + 1), 0, []
    for lengths, n in plan:
        for place, s in enumerate(lengths):
            runs.append((s, used[s], first, place))
            used[s] += n
        first += n
    return pd.DataFrame(runs, columns=["steps", "from_rank", "first_sequence", "place"]).sort_values(["steps", "from_rank"])


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack whole documents into sequences of at most ``window`` tokens with little padding.

    Documents are only cut where they are longer than a window. Each then gives whole windows
    and a rest, and the rests are put together by ``plan_sequences`` from the counts of their
    lengths, which are at most 256 numbers for a corpus of any size.

    Returns one row per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset``. Every
    document ends with ``end_id``, so one without text gives a piece of one token. Rows that
    share an identifier, or have none, are packed one by one.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = spark.sparkContext.broadcast(file.read())
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    cut = texts.mapInArrow(_pieces(tokenizer_json, end_id, window), f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long")
    steps = min(STEPS, window)
    pieces = with_row_id(cut.withColumn("steps", F.ceil(F.col("length") * steps / window).cast("int")))

    counts = np.zeros(steps + 1, np.int64)
    for r in pieces.groupBy("steps").count().collect():
        counts[r["steps"]] = r["count"]
    places = _places(plan_sequences(counts), steps)
    starts = places["steps"].to_numpy() * (1 << 48) + places["from_rank"].to_numpy()
    table = spark.sparkContext.broadcast((starts, places["from_rank"].to_numpy(), places["first_sequence"].to_numpy(), places["place"].to_numpy()))

    @F.pandas_udf("sequence_id long, place long")
    def assigned(length_steps: pd.Series, rank: pd.Series) -> pd.DataFrame:
        starts, from_rank, first_sequence, place = table.value
        i = np.searchsorted(starts, length_steps.to_numpy(np.int64) * (1 << 48) + rank.to_numpy(np.int64), side="right") - 1
        return pd.DataFrame({"sequence_id": first_sequence[i] + rank.to_numpy() - from_rank[i], "place": place[i]})

    stretched = pieces.withColumn("one", F.lit(1)).withColumn("stretch", F.pmod(F.xxhash64("row"), F.lit(stretch_count(int(counts.max())))))
    ranked = running_totals(stretched, "steps", "stretch", ["row"], "one", "rank").withColumn("to", assigned("steps", "rank"))
    before = Window.partitionBy("to.sequence_id").orderBy("to.place").rowsBetween(Window.unboundedPreceding, -1)
    return ranked.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        F.col("to.sequence_id").alias("sequence_id"),
        F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long").alias("offset"),
    )
