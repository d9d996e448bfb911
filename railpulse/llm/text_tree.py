"""Fingerprints of texts as hash trees over their sections, paragraphs and sentences."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm.common import text_or_empty

#: A section ends after blank lines, a paragraph after a line break. Both keep what ends them.
SECTION_ENDS = r"(?<=\n\n)(?!\n|\z)"
PARAGRAPH_ENDS = r"(?<=\n)(?!\z)"

#: A leaf is a sentence, or 80 characters of a longer one, with the marks and spaces behind it.
LEAF = r"[^.!?\n]{1,80}[.!?\n\x20]{0,40}|[.!?\n]{1,40}"

#: The lowest bits of a leaf's code hold its length, the others its hash.
LENGTH_BITS = 7


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _coded(hashed: Column, length: Column) -> Column:
    return F.shiftleft(F.shiftright(hashed, LENGTH_BITS), LENGTH_BITS).bitwiseOR(length.cast("long"))


def _length(codes: Column) -> Column:
    """Characters in the leaves of these codes."""
    return F.aggregate(codes, F.lit(0).cast("long"), lambda total, code: total + code.bitwiseAND(F.lit((1 << LENGTH_BITS) - 1)))


def text_tree(text: str | Column) -> Column:
    """The hash tree of a text: ``root``, and its ``sections`` with a ``hash`` and ``paragraphs`` each.

    A paragraph has its ``hash``, its ``length`` in characters and the codes of its ``leaves``. Roots are
    equal if and only if the texts are. A missing text is an empty one.
    """

    def paragraph(part: Column) -> Column:
        leaves = F.transform(F.regexp_extract_all(part, F.lit(LEAF), F.lit(0)), lambda leaf: _coded(F.xxhash64(leaf), F.length(leaf)))
        return F.struct(F.sha2(part, 256).alias("hash"), F.length(part).cast("long").alias("length"), leaves.alias("leaves"))

    def branch(children: Column, name: str) -> Column:
        hashed = F.sha2(F.array_join(F.transform(children, lambda child: child["hash"]), ""), 256)
        return F.struct(hashed.alias("hash"), children.alias(name))

    sections = F.transform(
        F.split(text_or_empty(text), SECTION_ENDS, -1),
        lambda section: _let(F.transform(F.split(section, PARAGRAPH_ENDS, -1), paragraph), lambda children: branch(children, "paragraphs")),
    )
    return _let(_let(sections, lambda children: branch(children, "sections")), lambda tree: F.struct(tree["hash"].alias("root"), tree["sections"].alias("sections")))


def _leaves(tree: Column) -> Column:
    """The codes of all leaves, where every further occurrence of a leaf gets a code of its own."""
    codes = F.flatten(F.transform(tree["sections"], lambda section: F.flatten(F.transform(section["paragraphs"], lambda p: p["leaves"]))))

    def numbered(ordered: Column) -> Column:
        begins = F.filter(F.transform(ordered, lambda code, i: F.when((i == 0) | (code != F.get(ordered, i - 1)), i)), lambda i: i.isNotNull())
        runs = lambda starts: F.transform(starts, lambda start, k: F.slice(ordered, start + 1, F.coalesce(F.get(starts, k + 1), F.size(ordered)) - start))
        low = (1 << LENGTH_BITS) - 1
        return F.flatten(F.transform(_let(begins, runs), lambda run: F.transform(run, lambda code, i: F.when(i == 0, code).otherwise(_coded(F.xxhash64(code, i), code.bitwiseAND(F.lit(low)))))))

    return _let(F.array_sort(codes), numbered)


def likeness(one: Column, other: Column) -> Column:
    """How much of two texts is alike by their trees, from 0 to 1: twice the characters in common leaves over all characters.

    Only equal texts reach 1. Leaves count wherever they stand, so moved paragraphs stay alike.
    """

    def shared(a: Column, b: Column) -> Column:
        return 2.0 * _length(F.array_intersect(a, b)) / (_length(a) + _length(b) + 1)

    compared = _let(_leaves(one), lambda a: _let(_leaves(other), lambda b: shared(a, b)))
    return F.when(one["root"] == other["root"], 1.0).otherwise(compared)


def _first_difference(one: Column, other: Column) -> Column:
    """The place, from 0, of the first branch in which two lists of branches differ, or their shorter length."""
    same = F.zip_with(one, other, lambda a, b: F.coalesce(a == b, F.lit(False)))
    place = F.array_position(same, False).cast("int") - 1
    return F.when(place >= 0, place).otherwise(F.size(one))


def first_edit(one: Column, other: Column) -> Column:
    """The character at which the first differing leaf of ``one`` begins, found from the root down; null for equal texts."""
    hashes = lambda branches: F.transform(branches, lambda branch: branch["hash"])

    def within(a: Column, b: Column, deeper: Callable[[Column, Column], Column], length: Callable[[Column], Column]) -> Column:
        def at(i: Column) -> Column:
            before = F.aggregate(F.slice(a, F.lit(1), i), F.lit(0).cast("long"), lambda total, branch: total + length(branch))
            return before + F.coalesce(deeper(F.get(a, i), F.get(b, i)), F.lit(0).cast("long"))

        return _let(_first_difference(hashes(a), hashes(b)), at)

    def in_leaves(a: Column, b: Column) -> Column:
        return _let(_first_difference(a["leaves"], b["leaves"]), lambda i: _length(F.slice(a["leaves"], F.lit(1), i)))

    section_length = lambda section: F.aggregate(section["paragraphs"], F.lit(0).cast("long"), lambda total, p: total + p["length"])
    in_section = lambda a, b: within(a["paragraphs"], b["paragraphs"], in_leaves, lambda p: p["length"])
    return F.when(one["root"] != other["root"], within(one["sections"], other["sections"], in_section, section_length))


def compare_versions(texts: DataFrame, old: str, new: str) -> DataFrame:
    """Fingerprint two versions of each text and tell how alike they are and where the first edit is.

    Adds ``old_root`` and ``new_root`` (equal if and only if the texts are), ``likeness`` and ``first_edit``
    to the columns of ``texts``, which may be named anything else.
    """
    return (
        texts.withColumn("_old", text_tree(old))
        .withColumn("_new", text_tree(new))
        .withColumn("old_root", F.col("_old.root"))
        .withColumn("new_root", F.col("_new.root"))
        .withColumn("likeness", likeness(F.col("_old"), F.col("_new")))
        .withColumn("first_edit", first_edit(F.col("_old"), F.col("_new")))
        .drop("_old", "_new")
    )
