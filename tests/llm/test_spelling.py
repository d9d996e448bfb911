"""Spelling variants against brute force, on words that the tests make up."""

import random
import re
from collections import Counter

from railpulse.llm.spelling import spelling_variants

FORMS = "word string, form string, root string, n long, n_near long, form_n long"


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def by_hand(texts, least_length=6, least_count=5, times=5):
    lower = lambda text: re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    counts = Counter(word for text in texts for word in re.findall("[a-zÀ-ÿ]+", lower(text)))
    words = {word: n for word, n in counts.items() if len(word) >= least_length and n >= least_count}
    near = {word: [other for other in words if one_apart(word, other)] for word in words}
    best = {word: min(others, key=lambda other: (-words[other], other), default=None) for word, others in near.items()}
    forms = {word: other if other and words[other] >= times * words[word] else None for word, other in best.items()}

    def root(word):
        return root(forms[word]) if forms[word] else word

    return sorted((word, forms[word] or "", root(word), n, len(near[word]), words[forms[word]] if forms[word] else None) for word, n in words.items())


def test_variants(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("aÄä") for _ in range(rng.randint(5, 7))) for _ in range(400)]
    weights = [2 ** rng.randint(0, 9) for _ in words]
    texts = [" ".join(rng.choices(words, weights, k=300)) + rng.choice([".", "1b", " \n"]) for _ in range(60)]
    chain = " ".join(word for i, word in enumerate(["copper", "coppery", "copperyx", "copperyxy"]) for _ in range(5 * 6 ** (3 - i)))
    texts += [None, "", "short words only", chain, "WORDS" * 30_000, "÷×÷×÷× ẞẞẞẞẞẞ İİİİİİ " * 6]
    want = by_hand(texts, times=2)
    table = spark.createDataFrame([(text, 1, "x") for text in texts], "text string, n int, word string")
    found = sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(table, times=2).collect())
    assert found == want and sum(form != "" for _, form, *_ in want) > 30
    assert ("copperyxy", "copperyx", "copper", 5, 1, 30) in found


def test_no_words(spark):
    for texts in ([], [None, "", "a b c", "single occurrences"]):
        assert spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).count() == 0
