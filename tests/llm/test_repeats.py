"""Shared lines, spelling variants and periodic runs against plain statements of what they are."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from ledgerstream.llm import periodic_runs, shared_lines, spelling

from .conftest import SCHEMA

NOTICE = "This notice is made up for the test and stands in many documents."


@pytest.fixture(scope="module")
def noticed(spark, rows):
    """The odd documents, some of which share lines."""
    found = []
    for i, (doc_id, text, *others) in enumerate(rows):
        if text and i % 3 == 0:
            text = f"{text}\n \t{NOTICE.upper() if i % 2 else NOTICE}\r\nÉtude {i % 7} of a line that only few documents may hold\n"
        if text and i % 12 == 0:
            text = f"{NOTICE}\n{NOTICE}\n\n{text}"
        found.append((doc_id, text, *others))
    return spark.createDataFrame(found, SCHEMA).repartition(3)


def test_shared_lines_equal_the_sql(noticed, no_docs):
    documents = noticed.where("doc_id <> 107").select("doc_id", "text")
    kept = shared_lines.drop_shared_lines(documents)
    found = kept.selectExpr("doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256").toPandas()
    documents = documents.toPandas()  # DuckDB reads it by its name
    different = duckdb.sql(f"SELECT count(*) FROM (({shared_lines.SHARED_LINES_SQL}) EXCEPT ALL SELECT * FROM found)")
    assert different.fetchall() == [(0,)]
    assert len(found) == len(documents) and found["n_dropped"].sum() > 20
    assert shared_lines.drop_shared_lines(no_docs).count() == 0


def test_shared_lines_keep_columns_and_rows(noticed):
    renamed = noticed.withColumnRenamed("size", "n_lines")
    found = shared_lines.drop_shared_lines(renamed)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "kept", "n_lines", "n_dropped"]
    assert found.count() == noticed.count()


def test_a_shared_line_stays_in_the_greatest_id_only(spark):
    texts = [(i, f"{NOTICE}\nOwn line {i}\n{NOTICE}") for i in range(4)] + [(None, NOTICE)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["n_dropped"]) for r in shared_lines.drop_shared_lines(docs).collect()}
    assert found == {
        **{i: (f"Own line {i}", 2) for i in range(3)},
        3: (f"{NOTICE}\nOwn line 3\n{NOTICE}", 0),
        None: ("", 1),
    }


def _is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _variants(texts: list[str]) -> set[tuple]:
    upper = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w.translate(upper) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if _is_near(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 5 * counts[w] else None for w, f in form.items()}
    found = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        found.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return found


def test_spelling_variants_equal_a_comparison_of_all_words(spark, no_docs):
    draw = random.Random(3)
    texts = []
    for _ in range(60):
        word = "".join(draw.choices("abÉé", k=draw.randint(6, 9)))
        for n in (130, 25, 5):  # each slip is rarer, so forms lead on to forms
            texts += [f"{word}, {word.upper() if word.isascii() else word}-"] * n
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "a", "é", "bb"]) + word[at + 1 :]
    texts += ["", None, "x" * 5000 + " 日本語 " + "x" * 5001] * 5
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    expected = _variants([t or "" for t in texts])
    assert any(form and root != form for _, form, root, *_ in expected)
    for part_words in (20_000, 25):
        assert {tuple(r) for r in spelling.spelling_variants(docs, part_words=part_words).collect()} == expected
    assert spelling.spelling_variants(no_docs).count() == 0


def _runs(words: list) -> list[tuple[int, int, int]]:
    """Every run, found by comparing each word with the one a period later, for each period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _repetitive(draw: random.Random) -> list[int]:
    """Made-up words of few kinds in which stretches of all sizes repeat, with breaks."""
    words, size = [0], draw.randint(100, 700)
    while len(words) < size:
        kind = draw.randrange(4)
        if kind == 0:
            start = draw.randrange(len(words))
            words += words[start : start + draw.randint(1, 200)] * draw.randint(1, 3)
        elif kind == 1:
            block = [draw.randrange(2) for _ in range(draw.randint(1, 9))]
            part = (block * 40)[: draw.randint(10, 200)]
            words += part * draw.randint(1, 3)
        elif kind == 2:
            words += [draw.randrange(3) for _ in range(draw.randint(1, 100))]
        else:
            words.append(draw.randrange(3))
    return words


def test_runs_equal_a_scan_of_all_periods():
    for seed in range(150):
        words = _repetitive(random.Random(seed))
        assert periodic_runs.find_runs(np.array([*words, 99]), len(words)) == _runs(words), seed


def test_runs_of_documents(docs, rows, no_docs):
    found = periodic_runs.periodic_runs(docs).collect()
    assert len(found) == len(rows)
    expected = Counter()
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        runs = _runs(words) if len(words) < 5000 else []
        expected[doc_id, len(runs)] += 1
    assert Counter((r["doc_id"], r["n_runs"]) for r in found) == expected
    same = next(r for r in found if r["doc_id"] == 108)
    assert (same["start"], same["length"], same["period"], same["collapsed"]) == (0, 300, 1, "same")
    assert periodic_runs.periodic_runs(no_docs).count() == 0


def test_runs_do_not_cross_texts():
    texts = [b"a b " * 5, b"a b " * 5, b"", b"a b " * 6]
    found = list(periodic_runs.runs_of_texts(texts))
    assert [runs for runs, _ in found] == [[], [], [], [(0, 12, 2)]]
    assert found[3][1] == b"a b"
