"""Hash trees of texts that the tests make up."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from railpulse.llm.text_tree import compare_versions, likeness, text_tree

PAGE = "First paragraph. It has two sentences.\nSecond one!\n\n\nA new section here.\nIts end"


def compared(spark, pairs):
    table = spark.createDataFrame([(i, a, b, "x") for i, (a, b) in enumerate(pairs)], "i int, old string, new string, leaves string")
    return sorted(compare_versions(table, "old", "new").collect())


def test_roots_are_equal_only_for_equal_texts(spark):
    texts = [None, "", " ", "a", "a\n", "\na", "a\n\n", "a\n\nb", "a\nb", "ab", "a b.", "b. a", "x. " * 9000, "x. " * 9001, "9" * 200_000, PAGE, PAGE]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select("i", text_tree("text")["root"].alias("root")).collect()
    assert len({r.root for r in rows}) == len({t or "" for t in texts})
    assert rows[-1].root == rows[-2].root and rows[0].root == rows[1].root


def test_edits_are_located(spark):
    changed = PAGE.replace("new", "NEW")
    found = compared(spark, [(PAGE, PAGE), (PAGE, changed), (changed, PAGE), (PAGE, PAGE + "."), (PAGE, ""), (None, PAGE), (PAGE, "Oh. " + PAGE)])
    second = PAGE.index("A new")
    assert [r.first_edit for r in found] == [None, second, second, PAGE.index("Its"), 0, 0, 0]
    assert found[0].likeness == 1 and found[4].likeness == found[5].likeness == 0 and found[0].leaves == "x"
    assert found[1].likeness == pytest.approx(2 * (len(PAGE) - 20) / (2 * len(PAGE) + 1)) and found[6].likeness > 0.9


def test_repeated_leaves_count_as_often_as_both_have_them(spark):
    one, other = ["a.", "b.", "a.", "a.", "c."], ["a.", "c.", "a.", "d.", "d."]
    common = sum((Counter(one) & Counter(other)).values())
    table = spark.createDataFrame([("".join(one), "".join(other))], "a string, b string")
    assert table.select(likeness(text_tree("a"), text_tree("b"))).first()[0] == pytest.approx(2 * 2 * common / 21)


def test_empty_table(spark):
    assert compare_versions(spark.createDataFrame([], "a string, b string"), "a", "b").count() == 0


def test_long_texts_half_replaced(spark):
    line = lambda i: f"line {i} has some words of its own, and a few more.\n"
    old = "".join(map(line, range(20_000)))
    new = old[: len(old) // 2] + "".join(line(i) for i in range(50_000, 60_000))
    found = compared(spark, [(old, new)])[0]
    assert 0.49 < found.likeness < 0.51 and len(old) // 2 - 60 <= found.first_edit <= len(old) // 2
