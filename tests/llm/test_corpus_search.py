"""Similar documents, leaked items and repeated passages, with texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from vantage.llm import jaccard_join
from vantage.llm.components import connected_components
from vantage.llm.decontamination import find_leaked_items
from vantage.llm.jaccard_join import similar_components
from vantage.llm.line_dedup import remove_repeated_lines
from vantage.llm.set_links import common_counts


def prose(seed, n):
    make = random.Random(seed)
    return [f"w{make.randrange(5000)}" for _ in range(n)]


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected_components(texts, size, percent):
    sets, parent = [shingles(t, size) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return [root(i) for i in range(len(texts))], [len(s) for s in sets]


def test_components_match_all_pairs(docs_of):
    make, texts = random.Random(3), [None, "", "  ", "One two", "one  TWO", "one two three"]
    for group in range(6):
        base = prose(group, make.choice([12, 60, 300]))
        texts += [" ".join(base)] * 2
        for _ in range(12):
            copy = list(base)
            for _ in range(make.randint(0, 4)):
                copy[make.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    components, sizes = expected_components(texts, 4, 85)
    rows = similar_components(docs_of(*texts), words=4, percent=85).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (sizes[i], components[i]) for i in range(len(texts))
    }


def test_copies_add_nothing_to_the_search(docs_of, monkeypatch):
    rows = {}

    def counted(df, label, stored=jaccard_join.stored):
        found = stored(df, label)
        rows.setdefault(label, []).append(found.count())
        return found

    monkeypatch.setattr(jaccard_join, "stored", counted)
    # Made-up texts: ten pairs that differ in a last word.
    texts = [" ".join(prose(i, 100)) + end for i in range(10) for end in ("", " end")]
    for copies in (1, 4):
        found = {r.doc_id: r.component_id for r in similar_components(docs_of(*texts * copies)).collect()}
        assert found == {i: i % 20 // 2 * 2 for i in range(20 * copies)}
    assert rows["shared-signatures"][0] == rows["shared-signatures"][1] > 0


def test_long_texts_leave_out_few_signatures_and_only_frequent_ones(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FREQUENT", 2)
    # Signatures 0 to 9 have three documents each, of which one is short; 10 has two.
    rows = [(s, d, size) for s in range(10) for d, size in ((1, 5000), (2, 5000), (3, 20))] + [(10, 1, 5000), (10, 2, 5000)]
    kept = jaccard_join._without_frequent(spark.createDataFrame(rows, "signature long, doc_id long, n_shingles long"), 80)
    kept = {(r.signature, r.doc_id) for r in kept.collect()}
    left_out = jaccard_join.LEFT_OUT_SIGNATURES
    assert kept == {(s, 3) for s in range(10)} | {(s, d) for s in range(left_out, 11) for d in (1, 2)}


def test_no_documents_have_no_components(docs_of):
    assert similar_components(docs_of("a").filter("doc_id < 0")).count() == 0


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (60, 60)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 41)} | {(51, 50)}


def test_leaked_items_are_found_in_long_texts(spark, docs_of):
    items = [" ".join(prose(100 + i, n)) for i, n in enumerate((5, 7, 12, 30, 60))]
    long_text = prose(1, 3000)
    docs = docs_of(*[" ".join([*long_text[:1500], item.upper(), *long_text[1500:]]) for item in items], " ".join(long_text), None, "")
    rows = [*enumerate(items), (7, None), (8, "")]
    found = find_leaked_items(docs, spark.createDataFrame(rows, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(len(items))]
    assert all(r.n_found == r.n_shingles for r in found)


def test_later_occurrences_of_a_passage_are_removed(docs_of):
    passage = "".join(f"Sentence {i} of a passage that repeats.\n" for i in range(4))
    rows = remove_repeated_lines(docs_of("Own start.\n" + passage, passage + "Own end.", None, "", "A. B. C. A. B. C.")).collect()
    texts = {r.doc_id: (r.text, r.n_removed) for r in rows}
    assert texts == {0: ("Own start.\n" + passage, 0), 1: ("Own end.", 4), 2: (None, 0), 3: ("", 0), 4: ("A. B. C. A. B. C.", 0)}


def test_passages_inside_sentences_are_removed(docs_of):
    passages = [" ".join(prose(500 + i, 50)) for i in range(12)]
    around = lambda i, text: " ".join([*prose(600 + i, 15), text, *prose(700 + i, 15)]) + "."
    rows = remove_repeated_lines(docs_of(*passages, *[around(i, p) for i, p in enumerate(passages)])).collect()
    texts = {r.doc_id: r.text for r in rows}
    assert [texts[i] for i in range(12)] == passages
    for i, passage in enumerate(passages):
        left = texts[12 + i].split()
        assert left[:15] == prose(600 + i, 15) and " ".join(left[-15:]) == " ".join(prose(700 + i, 15)) + "."
        assert len(left) - 30 <= 25, passage


def test_indented_and_short_lines_are_removed(docs_of):
    code = "".join(f"    {a}{i} = {i}\n" for i, a in enumerate("abcdefghijklmnopqrst"))
    rows = remove_repeated_lines(docs_of("First:\n" + code + "  end", "Second:\n" + code + "    other\n")).collect()
    assert {r.doc_id: r.text for r in rows} == {0: "First:\n" + code + "  end", 1: "Second:\n    other\n"}


def test_long_passages_of_short_lines_are_removed(docs_of):
    words = iter(prose(800, 300))
    poem = "".join(f"{a[:4]} {b[:4]} {c[:4]}\n" for a, b, c in zip(words, words, words, strict=True))
    rows = remove_repeated_lines(docs_of("One.\n" + poem, "Two.\n" + poem)).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in rows} == {0: ("One.\n" + poem, 0), 1: ("Two.\n", 100)}


def test_texts_just_too_different_are_not_linked_and_some_links_among_them_are_found(docs_of):
    base, make = prose(900, 250), random.Random(9)
    texts = []
    for i in range(120):  # any two of these differ in more words than the limit allows
        copy = list(base)
        for at in make.sample(range(250), 7):
            copy[at] = f"own{i}x{at}"
        texts.append(" ".join(copy))
    texts += [" ".join(text.split()[:-1]) for text in texts[5:15]]
    components, _ = expected_components(texts, 4, 85)
    assert {r.doc_id: r.component_id for r in similar_components(docs_of(*texts), 4, 85).collect()} == dict(enumerate(components))


def test_common_counts_equal_set_intersections():
    make = np.random.default_rng(5)
    sides = [[np.unique(make.integers(0, 30_000, make.integers(0, 9000))).astype(np.uint64) for _ in range(7)] for _ in "ab"]
    flat = [(np.concatenate(side), np.r_[0, np.cumsum([len(x) for x in side])]) for side in sides]
    assert common_counts(*flat).tolist() == [[len(np.intersect1d(a, b)) for b in sides[1]] for a in sides[0]]


def test_repeated_passages_in_odd_rows(spark):
    passage = " ".join(prose(950, 80))
    texts = [(3, passage), (3, passage), (3, "Other. " + passage), (5, passage), (None, "é " * 40_000 + passage), (9, "x" * 500_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "7 as version", "8 as own", "9 as n_lines")
    rows = remove_repeated_lines(docs).collect()
    left = {i: sorted(len(r.text.split()) for r in rows if r.doc_id == i) for i in (None, 3, 5, 9)}
    # The row without an id comes first and keeps the passage. A few words may stay at either end of later ones.
    assert left[None][0] >= 80 and left[9] == [1] and left[5][0] <= 20 and left[3][-1] <= 21
    assert left[3][0] == left[3][1] and {(r.version, r.own) for r in rows} == {(7, 8)}
    assert remove_repeated_lines(docs.limit(0)).count() == 0
