"""Every stage of the corpus pipeline on odd rows, which the tests make up."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, kept string, size int, others string, n_words int"


def prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    passage = prose(99, 60)
    texts = [prose(i) for i in range(20)] + [prose(3), prose(4) + " more", f"{prose(30)}\n{passage}", f"{prose(31)}\n{passage}", None, "", " ", "a b " * 40, prose(50, 60_000), "9" * 100_000]
    rows = [(i, text, "en", ["s1", "s2", None][i % 3], len(text or ""), 7, "x", 7, "y", 7) for i, text in enumerate(texts)]
    rows += [rows[5], (None, prose(60), None, None, None, None, None, None, None, None), (None, None, None, None, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    return docs.cache(), str(folder)


def stage(spark, tables, name, docs=None):
    found = dict(corpus_pipeline.STAGES)[name](spark, tables[0] if docs is None else docs, tables[1])
    if name != "packing":
        assert found.columns == tables[0].columns
    return found.collect()


def test_quality_rules(spark, tables):
    found = stage(spark, tables, "quality_rules")
    ids = [r.doc_id for r in found]
    assert set(range(24)) <= set(ids) and ids.count(5) == 2 and not {24, 25, 26, 27, 29} & set(ids)
    assert all((r.row, r.kept, r.size, r.others) == (7, "x", 7, "y") for r in found if r.doc_id is not None)


def test_line_dedup(spark, tables):
    found = {r.doc_id: r.text for r in stage(spark, tables, "line_dedup")}
    assert found[22].count("\n") == 1 and found[23] == prose(31) and 20 not in found and found[28] == prose(50, 60_000)


def test_near_dedup(spark, tables):
    found = [r.doc_id for r in stage(spark, tables, "near_dedup")]
    assert 3 in found and 20 not in found and found.count(5) == 1 and set(range(20)) <= set(found)


def test_source_mix(spark, tables):
    found = stage(spark, tables, "source_mix")
    taken = {}
    for r in found:
        taken[r.source] = taken.get(r.source, 0) + len((r.text or "").split())
    sizes = {}
    for r in tables[0].collect():
        sizes[r.source] = sizes.get(r.source, 0) + len((r.text or "").split())
    assert set(taken) == set(sizes) and all(taken[s] <= 2 * sizes[s] for s in sizes)
    assert all(r.n_chars == len(r.text) for r in found if r.text is not None)


def test_packing(spark, tables):
    found = stage(spark, tables, "packing")
    assert {r.doc_id for r in found} == {*range(30), None}
    per_sequence = {}
    for r in found:
        per_sequence[r.sequence_id] = per_sequence.get(r.sequence_id, 0) + r.length
    assert max(per_sequence.values()) <= 4096


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_empty_table(spark, tables, name):
    assert stage(spark, tables, name, tables[0].limit(0)) == []


def test_whole_pipeline(spark, tables):
    found = corpus_pipeline.run(spark, tables[1]).collect()
    assert found and {r.doc_id for r in found} >= set(range(19))
