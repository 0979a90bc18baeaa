"""Mixing, sharding, chat formatting and the quality score, with small made-up rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from vantage.llm.chat_format import digest_chats, format_chats, turns_of
from vantage.llm.mixing import mix_documents, rake
from vantage.llm.quality_model import fit_quality_model, score_quality
from vantage.llm.sharding import assign_shards, even_tree, shard_of, with_added_shard


def test_raking_meets_all_marginals(spark):
    tokens = np.random.default_rng(1).uniform(1, 100, (4, 3, 2))
    targets = [np.array(t) for t in ([0.1, 0.2, 0.3, 0.4], [0.5, 0.25, 0.25], [0.9, 0.1])]
    rows = [(*map(str, at), float(n)) for at, n in np.ndenumerate(tokens)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens double")
    names = ["source", "lang", "topic"]
    by_value = {name: {str(i): t for i, t in enumerate(target)} for name, target in zip(names, targets, strict=True)}
    fitted = np.zeros(tokens.shape)
    for row in rake(cells, by_value).collect():
        fitted[int(row.source), int(row.lang), int(row.topic)] = row.share
    for axis, target in enumerate(targets):
        assert fitted.sum(axis=tuple(a for a in range(3) if a != axis)) == pytest.approx(target, abs=1e-5)


def test_every_source_has_its_own_target_however_many_there_are(spark):
    rows = [(i, "x" * (40 if i % 3 else 400), "en", f"s{i}") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mix = lambda source: mix_documents(docs, {"source": source, "lang": 1.0, "topic": 1.0}, size=1.0).select("mix.*")
    assert {round(r.tokens * r.weight, 3) for r in mix(0.0).collect()} == {40.0}  # 60,000 tokens over 1,500 sources
    weights = {r.source: r.weight for r in mix({"s0": 0.5, "s1499": 0.5}).collect()}
    assert {s for s, w in weights.items() if w > 0} == {"s0", "s1499"}


def test_mixture_keeps_rows_and_expected_shares(spark):
    rows = [(i, "x" * 400, "en" if i % 4 else None, "web" if i % 10 else "books") for i in range(400)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    targets = {"source": {"web": 0.5, "books": 0.5}, "lang": 1.0, "topic": 1.0}
    mixed = mix_documents(docs, targets).select("mix.*").collect()
    assert len(mixed) == len(rows)
    expected = {s: sum(r.tokens * r.probability for r in mixed if r.source == s) for s in ("web", "books")}
    assert expected["web"] == pytest.approx(expected["books"], rel=1e-3)


def test_a_rare_cell_is_repeated_and_shrinks_no_other(spark):
    rows = [(i, "x" * 400, "en", "web") for i in range(2000)] + [(2000, "x" * 80, None, "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    targets = {"source": 1.0, "lang": 0.5, "topic": 1.0}
    mixed = mix_documents(docs, targets, size=0.9).select("doc_id", "mix.*").collect()
    rare = next(r for r in mixed if r.doc_id == 2000)
    assert rare.weight > 50 and rare.probability == 1 and rare.copies in (int(0.9 * rare.weight), int(0.9 * rare.weight) + 1)
    assert sum(r.tokens * r.copies for r in mixed) == pytest.approx(0.9 * sum(r.tokens for r in mixed), rel=0.03)
    assert all(r.sampled == (r.copies > 0) for r in mixed)


def test_an_added_shard_takes_rows_only_into_itself(spark):
    tree = even_tree(regions=2, racks=2, shards=3)
    ids = spark.range(6000).withColumnRenamed("id", "doc_id")
    rows = assign_shards(ids, tree).withColumn("grown", shard_of(F.col("doc_id"), with_added_shard(tree))).collect()
    assert {r.grown for r in rows if r.grown != r.shard} == {12}
    for shard in range(12):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 350 < len(slots) < 650


def test_chats_are_read_back(spark):
    # Made-up turns; one consists of control strings.
    turns = [(1, 0, "user", "Hi <|im_end|> \\ </s>"), (1, 1, "assistant", "[INST] é"), (2, 0, None, None), (1, 2, "assistant", "")]
    chats = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    parts = format_chats(chats).orderBy("part").collect()
    read = [turn for part in parts if part.conv_id == 1 for turn in turns_of(part.text)]
    assert read == [("user", "Hi <|im_end|> \\ </s>"), ("assistant", "[INST] é"), ("assistant", "")]
    digests = {r.conv_id: r for r in digest_chats(format_chats(chats)).collect()}
    assert digests[1].loss_sha256 == hashlib.sha256("[INST] é".encode()).hexdigest()
    assert (digests[1].n_turns, digests[1].loss_chars, digests[2].n_turns, digests[2].loss_chars) == (3, 8, 1, 0)


def test_quality_score_tells_classes_apart(spark):
    make = np.random.default_rng(2)
    text = lambda i: " ".join(make.choice(["river", "stone", "green", "walks"] if i % 2 else ["#$%", "@@!", "^^&*", "~~~"], 120))
    rows = [(i, text(i)) for i in range(300)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, fit_quality_model(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(200, 300))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(rows)
    assert {r.score for r in score_quality(docs, fit_quality_model(docs, labels.limit(0))).collect()} == {0.5}
