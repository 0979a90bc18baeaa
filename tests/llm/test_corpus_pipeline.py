"""Each stage of the corpus pipeline on rows made up for the tests: missing ids and texts, repeated rows, odd columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, row string, block int, own string, _first int"


def prose(seed, n=80):
    make = random.Random(seed)
    return " ".join(make.choice(["the", "of", f"w{make.randrange(5000)}", f"w{make.randrange(5000)}"]) for _ in range(n))


@pytest.fixture
def table(spark):
    def make(rows):
        return spark.createDataFrame([(i, text, "en", "web", "r", 1, "o", 2) for i, text in rows], COLUMNS)

    return make


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i))


def test_clean_texts_in_any_language_and_case_pass_the_rules(spark, table):
    english = "The river runs through the old town and it is known for its bridges, which were built by hand long ago."
    russian = "Река течёт через старый город и известна своими мостами, которые были построены вручную много лет назад жителями этих мест, и люди любят их."
    polish = "Rzeka płynie przez stare miasto i słynie ze swoich mostów, które dawno temu zbudowali ręcznie mieszkańcy, a ludzie wciąż chętnie tędy spacerują każdego dnia."
    rows = [(1, english), (2, english.upper()), (3, russian), (4, polish), (5, None), (6, ""), (7, "xq zv " * 3), (8, prose(1).replace("the", "zz").replace("of", "qq"))]
    assert ids(pipeline.keep_good_texts(spark, table(rows), "")) == [1, 2, 3, 4]


def test_one_of_each_group_stays(spark, table):
    base, other, third = prose(1), prose(2), prose(3)
    near = base.rsplit(" ", 1)[0] + " changed"
    rows = [(5, base), (3, near), (None, base), (None, other), (None, other), (8, third), (8, third), (9, None), (10, ""), (11, prose(4, 60_000))]
    kept = pipeline.keep_one_of_similar(spark, table(rows), "")
    assert kept.columns == table([]).columns
    assert ids(kept) == [3, 8, 9, 10, 11, None]
    assert ids(pipeline.keep_one_of_similar(spark, table([]), "")) == []


def test_documents_with_benchmark_items_go(spark, table, tmp_path):
    item = prose(7, 30)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    inside = f"{prose(8)} {item} {prose(9)}"
    rows = [(1, inside), (None, inside), (2, prose(8)), (None, prose(9)), (3, None), (4, "")]
    assert ids(pipeline.drop_leaked_items(spark, table(rows), str(tmp_path))) == [2, 3, 4, None]


def test_mixing_and_sharding_keep_the_columns_given(spark, table):
    docs = table([(i, prose(i), ) for i in range(60)] + [(None, None)])
    mixed = pipeline.sample_mixture(spark, docs, "")
    assert mixed.columns == [*docs.columns, "copies"]
    assert {(r.row, r.own) for r in mixed.collect()} == {("r", "o")}
    placed = pipeline.place_in_shards(spark, docs, "")
    assert placed.columns == [*docs.columns, "shard", "slot"]
    rows = placed.collect()
    assert len(rows) == 61 and {(r.row, r.block, r._first) for r in rows} == {("r", 1, 2)}
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
