"""Spelling variants: words that differ by one character from a much more common word."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.llm.common import byte_texts
from railpulse.session import checkpoint_root

#: Letters of Western European languages, once A to Z are in lower case.
LETTERS = "a-zÀ-ÿ"

#: Stands behind the last letter of a word in its rotations. It is no letter.
END = "$"

#: Different words that a task counts before it hands them on.
MOST_COUNTED = 500_000


def _counted(least_length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    runs = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def handed_on(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in byte_texts(batch):
                counts.update(runs.findall(text.lower().decode()))
                if len(counts) > MOST_COUNTED:
                    yield handed_on(counts)
                    counts.clear()
        yield handed_on(counts)

    return run


def word_counts(docs: DataFrame, least_length: int = 6, text_col: str = "text") -> DataFrame:
    """How often (``n``) each ``word`` of at least ``least_length`` letters occurs, A to Z in lower case."""
    found = docs.select(F.col(text_col).alias("text")).mapInArrow(_counted(least_length), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _rotations(words: DataFrame) -> DataFrame:
    """Every rotation of the marked words as a ``key``, whole and without its last letter.

    ``whole`` tells them apart. Where one letter of a word is left out, the key is the same for all words that have
    another letter there, and equals a whole rotation of the word that has none. Leaving out either of two
    equal neighbours gives the same word; only the last of them is marked as ``counts``.
    """
    marked, place = F.concat("word", F.lit(END)), F.col("place")
    turned = words.withColumn("place", F.explode(F.sequence(F.lit(0), F.length("word"))))
    turned = turned.withColumn("key", F.concat(F.substring(marked, place + 1, F.length(marked)), F.substring(marked, F.lit(1), place)))
    without = F.substring("key", F.lit(1), F.length("key") - 1)
    cut_differs = F.right("key", F.lit(1)) != F.left("key", F.lit(1))
    forms = F.array(
        F.struct(F.col("key"), F.lit(True).alias("whole"), F.lit(True).alias("counts")),
        F.struct(without.alias("key"), F.lit(False).alias("whole"), cut_differs.alias("counts")),
    )
    return turned.select("word", "n", (place == 0).alias("first"), F.explode(F.when(place == 0, F.slice(forms, 1, 1)).otherwise(forms)).alias("r")).select("word", "n", "first", "r.*")


def near_words(words: DataFrame) -> DataFrame:
    """For every word with its count ``n``: how many others are one letter away (``n_near``), and the commonest (``best``).

    The rotations are sorted. Words with the same key are all near each other, and there is at most one for
    each letter and one without, so a group is no larger than the alphabet. Its first two words
    and its counts tell all that its members need to know, and no pairs are written.
    """
    together = Window.partitionBy("key")
    by_count = together.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct((-F.col("n")).alias("order"), "word")
    grouped = _rotations(words).select(
        "*",
        F.count("*").over(by_count).alias("size"),
        F.first(entry).over(by_count).alias("top"),
        F.nth_value(entry, 2).over(by_count).alias("second"),
        F.count_if("whole").over(by_count).alias("wholes"),
        F.count_if(~F.col("whole") & F.col("counts")).over(by_count).alias("shorter_by_one"),
    )
    others = F.when(F.col("whole"), F.col("shorter_by_one")).otherwise(F.col("size") - F.col("wholes") - 1 + F.when(F.col("counts"), F.col("wholes")).otherwise(0))
    other = F.when(F.col("top.word") != F.col("word"), F.col("top")).otherwise(F.col("second"))
    found = grouped.where("size > 1 or (whole and first)").groupBy("word").agg(F.first("n").alias("n"), F.sum(others).alias("n_near"), F.min(other).alias("best"))
    return found.select("word", "n", "n_near", F.col("best.word").alias("best"), (-F.col("best.order")).alias("best_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the last one. Every round doubles the steps, so a few suffice."""
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5, text_col: str = "text") -> DataFrame:
    """Group the words of a corpus by the spelling they most likely stand for.

    Words are runs of letters, A to Z in lower case, with at least ``least_length`` letters and ``least_count``
    occurrences. Two are near if one inserted, deleted or replaced letter makes them equal.

    Returns one row per word: ``word``; ``form``, the near word that occurs most (of equally common ones the first in
    code-point order) if that is at least ``times`` as often, else null; ``root``, reached from the word by following
    forms, or the word itself; ``n``; ``n_near``, the number of near words; and ``form_n``. Missing and empty texts have
    no words, repeated rows count repeatedly, and a table without words gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    words = word_counts(docs, least_length, text_col).where(F.col("n") >= least_count).checkpoint()
    is_form = F.col("best_n") >= times * F.col("n")
    found = near_words(words).select("word", F.when(is_form, F.col("best")).alias("form"), "n", "n_near", F.when(is_form, F.col("best_n")).alias("form_n")).checkpoint()
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.col("n_near").cast("long").alias("n_near"), "form_n")
