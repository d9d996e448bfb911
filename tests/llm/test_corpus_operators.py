"""Corpus operators against brute force, on small texts that the tests make up."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from railpulse.llm import packing
from railpulse.llm.exact_dedup import exact_duplicates
from railpulse.llm.hashed_counts import LEVELS, CountFilter
from railpulse.llm.language_model import PRIOR_TOKENS, language_model_scores
from railpulse.llm.line_dedup import longest_rising, remove_shared_lines
from railpulse.llm.mixing import mix_sources, source_targets, words_taken
from railpulse.llm.packing import nonnegative_least_squares, pack_documents
from railpulse.llm.personal_data import personal_data
from railpulse.llm.quality import judged
from railpulse.llm.secrets import candidate_spans, scan_secrets
from railpulse.llm.simhash import near_duplicates
from railpulse.llm.substring_dedup import remove_repeated_strings

LAST = 1 << 63


def rows_of(corpus):
    return [(r.doc_id, (r.text or "")) for r in corpus.collect()]


def test_exact_duplicates(corpus):
    groups = defaultdict(list)
    for doc_id, text in rows_of(corpus):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    want = Counter((i, min((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
    found = exact_duplicates(corpus).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)


def test_near_duplicates(spark):
    base = [f"word{i}" for i in range(400)]
    texts = [" ".join(base), " ".join([*base, "more"]), " ".join(base[:200]), "", None, "A b"]
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}

    def simhash(text):
        words = (text or "").lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [simhash(text) for text in texts]
    assert [found[i].fingerprint for i in range(6)] == [f"{p:016x}" for p in prints]
    assert found[3].component_id == found[4].component_id == 3


def test_near_duplicates_by_distance(spark):
    chance, texts = random.Random(5), []
    for group in range(12):
        words = [f"w{chance.randrange(10**6)}" for _ in range(1500)]
        for _ in range(5):
            texts.append(" ".join(words))
            words[chance.randrange(1500)] = f"edit{len(texts)}"
    found = [r for r in sorted(near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())]
    prints = [int(r.fingerprint, 16) for r in found]
    apart = Counter((p ^ q).bit_count() for p, q in combinations(prints, 2))
    assert apart[1] and apart[2] and apart[3]
    root = list(range(len(texts)))
    for _ in texts:  # the smallest number spreads by one link each time
        root = [min(root[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    assert [r.component_id for r in found] == root and len(set(root)) > 12
    assert sum(r.first for r in found) == len(set(root))


def test_shared_lines(spark, corpus):
    assert longest_rising([3, 1, 2, 5, 4]) in ([1, 2, 4], [1, 2, 3])
    found = {r.doc_id: r for r in remove_shared_lines(corpus.where("doc_id in (9, 10, 4, 5)")).collect()}
    assert found[10].text == "intro words that nobody else has\nlast" and found[10].n_removed == 2
    assert found[9].n_removed == 0 and found[4].text is None and found[5].text == ""
    assert remove_shared_lines(corpus).count() == corpus.count()


def left_of(spark, *texts):
    return [r.text for r in sorted(remove_shared_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())]


def test_shared_short_lines(spark):
    verse, chinese = "\n".join("one two three four five six seven".split()), "春眠不覺曉\n處處聞啼鳥\n夜來風雨聲"
    assert left_of(spark, verse, f"mine\n{verse}\nalso mine", chinese, f"mine\n{chinese}")[1::2] == ["mine\nalso mine", "mine"]


def test_shared_repeated_lines(spark):
    line = "a line of more than five words"
    assert left_of(spark, f"{line}\na\n{line}\nb\n{line}", f"{line}\nc\n{line}\nd\n{line}\ne\n{line}")[1] == f"c\nd\ne\n{line}"


def test_shared_lines_of_later_holders(spark):
    x, y = "the first line of five words", "another line of five words here"
    assert left_of(spark, f"{x}\n{y}", f"{y}\n{x}", f"{y}\n{x}")[2] == ""


@pytest.mark.parametrize("common", [2, 1 << 16])
def test_repeated_strings(corpus, common):
    rows = [(LAST if i is None else i, t.encode()) for i, t in rows_of(corpus)]
    first = {}
    for i, t in rows:
        for k in range(len(t) - 49):
            first[t[k : k + 50]] = min(first.get(t[k : k + 50], LAST), i)
    want = Counter()
    for i, t in rows:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 49):
            if first[t[k : k + 50]] < i:
                gone[k : k + 50] = True
        want[i, bytes(np.frombuffer(t, np.uint8)[~gone])] += 1
    found = remove_repeated_strings(corpus, common=common).collect()
    assert Counter((LAST if r.doc_id is None else r.doc_id, bytes(r.kept)) for r in found) == want


def test_language_model(corpus):
    docs = corpus.where("doc_id is not null and text != 'repeated identifier'")
    rows = dict(rows_of(docs))
    tokens = {i: [*t.encode().lower().split(), b"\n"] for i, t in rows.items()}
    counts = Counter(w for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in t)
    total = sum(counts.values())
    pairs = Counter(p for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 10 for p in zip([None, *t], t))
    counts_before = counts | {None: sum(zlib.crc32(str(i).encode()) % 10 > 0 for i in tokens)}
    share = lambda w: (counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))
    for r in language_model_scores(docs).collect():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens[r.doc_id])
        assert r.train_tokens == total and math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.n_known == sum(w in counts for w in tokens[r.doc_id]) and r.score < 0
        t = tokens[r.doc_id]
        known = lambda n: max((x for x in LEVELS.tolist() if x <= n), default=0)
        score = sum(math.log10((known(pairs[b, w]) + PRIOR_TOKENS * share(w)) / (counts_before.get(b, 0) + PRIOR_TOKENS)) for b, w in zip([None, *t], t))
        assert math.isclose(r.score, score, rel_tol=1e-9)  # pairs seen once count too


def test_filtered_counts():
    chance = np.random.default_rng(3)
    keys, n = chance.integers(0, 1 << 63, 40_000).astype(np.uint64), chance.integers(0, 3_000, 40_000)
    levels = CountFilter.of(keys, n).levels(keys)
    reached = np.searchsorted(LEVELS, n, side="right")
    assert (levels >= reached).all() and (levels > reached).mean() < 0.01
    assert not CountFilter.of(keys[:0], n[:0]).levels(keys).any()


def test_personal_data(spark):
    # All addresses and numbers are made up for the test.
    known = [f"mail: user{i}@example.org" for i in range(6)]
    texts = ["ä a@b.de, 1.2.3.4 and 256.1.1.1", "4111 1111 1111 1111 / +49 30 1234567", "1 " * 5000, None, "mail: karl77(at)example", *known]
    found = [r for r in sorted(personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())]
    assert [r.spans for r in found[:4]] == ["email:2:8,ip:10:17", "card:0:19,phone:22:36", "", ""]
    assert found[4].spans == "email:6:23" and found[4].n_email == 0
    assert found[0].base_sha256 == hashlib.sha256(found[0].spans.encode()).hexdigest()


def test_cues_before_unseen_notations(spark):
    # All addresses and numbers are made up for the test.
    phones = [f"phone: +49 30 12345{i:02}" for i in range(12)] + [f"phone: 030/76543{i:02}" for i in range(8)]
    plain = [f"at 10.0.0.{i}" for i in range(6)] + [f"{cue} 2024-01-{i:02}" for i in range(10, 20) for cue in ("at", "on")]
    texts = [*phones, *plain]
    found = [r.spans for r in sorted(personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())]
    assert all(found[:20]) and found[12] == "phone:7:18"
    assert all(found[20:26]) and not any(found[26:])


def test_packing(spark, corpus):
    assert np.allclose(nonnegative_least_squares(np.array([[1.0, 1], [0, 1]]), np.array([1.0, 2])), [0, 1.5])
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, docs = Tokenizer.from_file(path), corpus.where("doc_id != 3")
    found, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, path, end_id=2, window=256).collect():
        found[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in rows_of(docs):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted(found[doc_id], key=lambda r: r.start)
        assert sum(r.length for r in pieces) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in pieces)
    for pieces in sequences.values():
        ends = [sum(length for _, length in sorted(pieces)[:i]) for i in range(len(pieces) + 1)]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 256


def test_long_texts_are_encoded_in_parts(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setattr(packing, "PART_LENGTH", 40)
    text = "Some WORDS, here. " * 30 + "x" * 90 + "\tend.\n"
    parts = packing._parts(text)
    assert "".join(parts) == text and len(parts) > 10
    with open(path, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    ids = [i for part in parts for i in encoder.encode(pa.array([part]))[0].tolist()]
    assert ids == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_mixing(corpus):
    assert source_targets([10, 100, 100], [3, 1, 2], 315) == pytest.approx([20, 295 / 3, 590 / 3])
    runs = [sorted((r.row, r.taken, r.size, r.source_size, r.target, r.source or "") for r in words_taken(*mix_sources(corpus, {None: 1, "s1": 2, "s2": 1})).collect()) for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == corpus.count()
    taken = Counter()
    for _, words, size, _, target, source in runs[0]:
        assert words <= 2 * size
        taken[source, target] += words
    assert all(abs(words - target) <= 5 for (_, target), words in taken.items())


def test_quality_keeps_clean_texts(spark):
    clean = [" ".join(f"word{(i * k) % 97}" for i in range(1, 60)) for k in range(1, 40)]
    junk = [" ".join(f"word{(i * k) % 97}&&&" for i in range(1, 60)) for k in range(1, 6)]
    docs = spark.createDataFrame(list(enumerate([*clean, *junk, None, "a b " * 20])), "doc_id long, text string")
    found = {r.doc_id: r for r in judged(docs, docs.where("doc_id < 39").select("doc_id")).collect()}
    assert all(found[i].kept for i in range(39)) and not any(found[i].kept for i in range(39, 46))
    assert found[45].n_repeat_words == 40 and found[44].n_words == 0


def test_secret_scan(spark):
    # Tokens and serial numbers are made up for the test.
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    labelled = [(key(i), "here the token = \"", "\" and", True) for i in range(40)] + [(str(10**15 + i * 7919), "part number ", " in stock", False) for i in range(40)]
    labelled = spark.createDataFrame(labelled, "value string, before string, after string, is_secret boolean")
    docs = spark.createDataFrame([(1, f'set token = "{key(99)}" now'), (2, "part number 1000000000424242 in stock"), (3, None)], "doc_id long, text string")
    assert {r.doc_id: r.is_secret for r in scan_secrets(docs, labelled).collect()} == {1: True, 2: False}


def test_secret_values_without_names():
    # Keys are made up for the test.
    key = "3f9a" * 8
    texts = [f"API_KEY={key}", f"?access_token={key}&a=b", f"{key}==", f"{key}={key}"]
    assert [[text[a:b] for a, b in candidate_spans(text)] for text in texts] == [[key], [key], [f"{key}=="], [key, key]]


def test_empty_tables(spark, corpus):
    none = corpus.limit(0)
    assert exact_duplicates(none).count() == near_duplicates(none).count() == remove_shared_lines(none).count() == 0
    assert remove_repeated_strings(none).count() == language_model_scores(none).count() == personal_data(none).count() == 0
    assert pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2).count() == 0
    assert words_taken(*mix_sources(none, {})).count() == judged(none, none.select("doc_id")).count() == 0
