"""Exact and near duplicates against plain statements of what they are."""

from __future__ import annotations

import random
from collections import Counter

import duckdb

from ledgerstream.llm import exact_dedup, near_dedup
from ledgerstream.llm.near_dedup import bag_minhash, linked_texts, shingle_bags

from .conftest import ENGLISH, words


def test_exact_duplicates_equal_the_sql(docs, no_docs):
    found = exact_dedup.exact_duplicates(docs, block_chars=64).toPandas()
    documents = docs.select("doc_id", "text").toPandas()  # DuckDB reads it by its name
    different = duckdb.sql(
        f"SELECT count(*) FROM (({exact_dedup.DUPLICATE_DOCUMENTS_SQL}) EXCEPT ALL SELECT * FROM found)"
    )
    assert len(found) == docs.count() and different.fetchall() == [(0,)]
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_dropping_copies_keeps_one_whole_row(docs):
    kept = exact_dedup.drop_exact_duplicates(docs)
    ids = Counter(r["doc_id"] for r in kept.collect())
    assert kept.columns == docs.columns
    assert ids[101] == 1 and not ids[100] and not ids[50]  # the longest of the copies
    assert ids[107] == 2 and ids[None] == 1  # different texts under one id; a repeated row


def _similarity(a: str, b: str) -> float:
    bags = [Counter(zip(*[t.split()[i:] for i in range(5)], strict=False)) for t in (a, b)]
    return sum((bags[0] & bags[1]).values()) / sum((bags[0] | bags[1]).values())


def test_near_classes_join_what_is_alike(docs, rows):
    found = {(r["doc_id"], r["class_id"]) for r in near_dedup.near_classes(docs).collect()}
    assert {(50, 50), (100, 50), (101, 50), (102, 50)} <= found
    assert {(103, 103), (104, 103), (105, 103)} <= found
    others = {i for i in range(60) if i != 50}
    assert {(i, i) for i in others} <= found


def test_near_copies_are_found_among_texts_of_the_same_passages(spark):
    # Made-up texts, each of 14 out of 24 passages; the last ones have a near copy.
    draw = random.Random(5)
    passages = [words(1000 + i, 12, ENGLISH) for i in range(24)]
    texts = [" ".join(passages[p] for p in sorted(draw.sample(range(24), 14))) for _ in range(6000)]
    pairs = range(4500, 6000)
    copies = [texts[i].rsplit(" ", 28)[0] + " with another end" for i in pairs]
    assert min(_similarity(texts[i], copy) for i, copy in zip(pairs, copies, strict=True)) >= 0.8
    docs = spark.createDataFrame(list(enumerate(texts + copies)), "doc_id long, text string")
    classes = {r["doc_id"]: r["class_id"] for r in near_dedup.near_classes(docs).collect()}
    assert [i for i in pairs if classes[i] != classes[i + 1500]] == []


def test_signatures_estimate_weighted_similarity():
    texts = []
    for seed in range(200):
        text = words(seed, 150, ENGLISH)
        changed = text.split()
        for at in range(0, seed % 8 * 10, 10):
            changed[at] = f"new{at}"
        texts += [text + " again and again" * 20, " ".join(changed) + " again and again" * 20]
    signatures = bag_minhash(*shingle_bags([t.encode() for t in texts]))
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    true = [_similarity(a, b) for a, b in zip(texts[::2], texts[1::2], strict=True)]
    assert abs((estimates - true).mean()) < 0.01
    assert abs(estimates - true).max() < 0.2


def test_links_join_chains_but_not_strangers():
    import numpy as np

    chain = [np.arange(i, i + 100, dtype=np.uint32) for i in (0, 8, 16, 1000)]
    links = linked_texts(chain, 0.8)
    assert {frozenset(p) for p in links} == {frozenset((0, 1)), frozenset((1, 2))}
