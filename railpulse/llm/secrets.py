"""Secrets in texts: candidates by shape, and a random forest that removes the false ones."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys and tokens are long and have a digit. The bounds keep the search linear.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/=_-]*[0-9])[A-Za-z0-9+/=_-]{16,}")

#: What equals signs set apart. Those at the end are padding and belong to the value.
PART = re.compile(r"[^=]+(?:=+$)?")

CONTEXT = 80

#: Labelled findings that the forest learns from at most.
MOST_LABELLED = 20_000

FEATURES = ["length", "digit_share", "different_share", "transition", "dictionary_share", "in_path", "assigned", "cue"]

_WORDS = re.compile(r"[^\W\d_]{3,}")
_OTHER_CHARACTER = 27
_DIGIT = 26


def _classes(text: str) -> np.ndarray:
    """Letters as 0-25 whatever their case, digits as 26, all else as 27."""
    code = np.frombuffer(text.lower().encode("ascii", "replace"), np.uint8).astype(np.int64)
    letter = (code >= 97) & (code <= 122)
    return np.where(letter, code - 97, np.where((code >= 48) & (code <= 57), _DIGIT, _OTHER_CHARACTER))


@dataclass
class Surroundings:
    """What the words around labelled findings tell: a dictionary, character transitions and cue words."""

    dictionary: frozenset[str]
    transitions: np.ndarray
    cues: dict[str, float]

    @classmethod
    def learn(cls, findings: pd.DataFrame) -> Surroundings:
        words = Counter(word.lower() for text in pd.concat([findings["before"], findings["after"]]) for word in _WORDS.findall(text))
        counts = np.ones((_OTHER_CHARACTER + 1,) * 2)
        for word, n in words.items():
            classes = _classes(word)
            np.add.at(counts, (classes[:-1], classes[1:]), n)
        seen, secret = Counter(), Counter()
        for before, is_secret in zip(findings["before"], findings["is_secret"]):
            if near := _WORDS.findall(before):
                seen[near[-1].lower()] += 1
                secret[near[-1].lower()] += bool(is_secret)
        share = float(findings["is_secret"].mean()) if len(findings) else 0.0
        cues = {word: (secret[word] + 5 * share) / (n + 5) for word, n in seen.items()}
        return cls(frozenset(words), np.log(counts / counts.sum(axis=1, keepdims=True)), cues | {"": share})

    def features(self, value: str, before: str, after: str) -> list[float]:
        classes = _classes(value)
        known = sum(len(word) for word in _WORDS.findall(value) if word.lower() in self.dictionary)
        near = _WORDS.findall(before)
        return [
            float(len(value)),
            float((classes == _DIGIT).mean()),
            len(set(value)) / len(value),
            float(self.transitions[classes[:-1], classes[1:]].mean()),
            known / len(value),
            float(value.count("/") > 1 or before.endswith((".", "/", "\\")) or after.startswith((".", "/", "\\"))),
            float(before.rstrip(" \"'`").endswith(("=", ":"))),
            self.cues.get(near[-1].lower() if near else "", self.cues[""]),
        ]


def candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Where keys and tokens may be. In ``name=value`` it is the value, unless no part has their shape."""
    for match in CANDIDATE.finditer(text):
        parts = [part.span() for part in PART.finditer(match[0]) if CANDIDATE.fullmatch(part[0])]
        for start, end in parts or [(0, len(match[0]))]:
            yield match.start() + start, match.start() + end


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "end", "value", "before", "after"]
    for batch in batches:
        index, rows = [], []
        for i, text in enumerate(batch.column("text").to_pylist()):
            for start, end in candidate_spans(text or ""):
                index.append(i)
                rows.append((start, end, text[start:end], text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]))
        columns = list(zip(*rows)) or [[]] * 5
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        yield pa.record_batch([batch.column("doc_id").take(pa.array(index, pa.int64())), *map(pa.array, columns, types)], names)


def secret_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Everything shaped like a key or token: ``doc_id``, ``start`` and ``end`` in code points, ``value``, ``before``, ``after``."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_found, f"doc_id {id_type}, start long, end long, value string, before string, after string")


def _described(surroundings) -> Callable[[pd.Series, pd.Series, pd.Series], pd.Series]:
    def features(value: pd.Series, before: pd.Series, after: pd.Series) -> pd.Series:
        return pd.Series([surroundings.value.features(*row) for row in zip(value, before, after)], dtype=object)

    return F.pandas_udf(features, "array<double>")


def scan_secrets(docs: DataFrame, labelled: DataFrame, least: float = 0.5, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in all documents, without what labelled findings show to be false alarms.

    ``labelled`` has earlier findings as ``value``, ``before``, ``after`` (the text around it) and
    ``is_secret``. A random forest learns from up to 20,000 of them, chosen by a hash. It sees a
    candidate's length and characters, how usual its character pairs are in words, how much of
    it words cover, whether it is part of a path or assigned to a name, and the word before it.

    Returns one row per candidate: ``doc_id``, ``start``, ``end`` (exclusive), ``value``, ``probability`` and
    ``is_secret``. Documents without candidates, missing and empty texts have no rows. If all
    labels agree, or there are none, their share is every candidate's probability.
    """
    spark = docs.sparkSession
    order = F.xxhash64("value", "before", "after")
    sample = labelled.select("value", "before", "after", F.col("is_secret").cast("boolean").alias("is_secret")).where("value != '' and is_secret is not null")
    findings = sample.fillna("").orderBy(order, "value").limit(MOST_LABELLED).toPandas()
    candidates = secret_candidates(docs, id_col, text_col)
    share = float(findings["is_secret"].mean()) if len(findings) else 0.0
    if share in (0.0, 1.0):
        scored = candidates.withColumn("probability", F.lit(share))
    else:
        surroundings = Surroundings.learn(findings)
        rows = [(surroundings.features(*row), float(label)) for *row, label in findings[["value", "before", "after", "is_secret"]].itertuples(index=False)]
        train = spark.createDataFrame(rows, "features array<double>, label double").select(array_to_vector("features").alias("features"), "label")
        forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=seed).fit(train)
        described = _described(spark.sparkContext.broadcast(surroundings))("value", "before", "after")
        scored = forest.transform(candidates.withColumn("features", array_to_vector(described)))
        scored = scored.withColumn("probability", vector_to_array("probability")[1])
    return scored.select("doc_id", "start", "end", "value", "probability", (F.col("probability") >= least).alias("is_secret"))
