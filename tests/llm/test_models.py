"""Models that learn from the documents: scores, languages, quality and toxicity."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerstream.llm import language_id, lm_scoring, quality, toxicity
from ledgerstream.llm.byte_contexts import ContextTrie, joined_windows, summed, word_contexts, word_windows
from ledgerstream.llm.votes import fit_votes

from .conftest import ENGLISH, GERMAN, words


def test_next_byte_chances_add_up_to_one():
    windows, _ = word_windows([b"the", b"then", b"that", b"a", b"banana", b""])
    trie = ContextTrie(windows, np.ones(len(windows)))
    for context in (b"\0\0\0\0 t", b"\0\0 the", b"zzzzzz", b"\0anana"):
        following = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)])
        assert math.isclose((10 ** trie.log_chances(following)).sum(), 1)


def test_scores_count_tokens_and_favour_what_training_holds(docs, no_docs, rows):
    out = F.col("doc_id").isin(0, 100, 103)
    found = {r["doc_id"]: r for r in lm_scoring.score_texts(docs, out).collect()}
    tokens = [(i, (t or "").lower().encode().split() + [b""]) for i, t, *_ in rows]
    seen = Counter(w for i, ws in tokens if i not in (0, 100, 103) for w in ws)
    total = seen.total() + len(seen) + 1
    for i, ws in tokens:
        if i not in (107, None):
            row = found[i]
            assert (row["n_tokens"], row["n_known"]) == (len(ws), sum(w in seen for w in ws))
            assert math.isclose(row["base_score"], sum(math.log10((seen[w] + 1) / total) for w in ws))
    assert found[100]["score"] > 0.5 * found[100]["base_score"]  # a copy of a training text
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in found.values())
    assert lm_scoring.score_texts(no_docs, out).count() == 0


def test_the_last_step_shuffles_nothing_but_texts_and_answers(docs, capsys):
    lm_scoring.score_texts(docs, F.col("doc_id") < 5).explain("simple")
    plan = capsys.readouterr().out
    assert "FlatMapCoGroupsInArrow" in plan and "Join" not in plan
    assert plan.count("Exchange") == 2


def test_the_trie_in_parts_scores_texts_as_one_trie_would(spark):
    # Made-up texts in which each word leads to the next; none of these words ends a passage.
    draw = np.random.default_rng(3)
    chain = [f"{a}{b}" for a, b in zip(("lo", "mira", "t", "sen", "unda"), ("x", "kel", "", "o", "ris"), strict=True)]
    texts = [" ".join(chain[(i + k) % 5] for k in range(40 + i)) for i in range(30)]
    shuffled = [" ".join(draw.permutation(t.split())) for t in texts[:10]]
    rows = [(i, t) for i, t in enumerate(texts + shuffled)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r["score"] for r in lm_scoring.score_texts(docs, (F.col("doc_id") < 5) | (F.col("doc_id") >= 30)).collect()}

    def windows(text: str) -> np.ndarray:
        words = [*text.encode().split(), b""]
        parts = word_contexts(words)
        across = joined_windows(parts.heads, parts.tails, np.arange(len(words)))
        return np.concatenate([parts.inner, across[across >= 0]])

    learned = np.concatenate([windows(t) for t in texts[5:]])
    trie = ContextTrie(*summed(learned, np.ones(len(learned))))
    unseen_passage = math.log10(25 / 50)  # each of 25 training texts is a passage of its own
    for i, text in rows[:5] + rows[30:]:
        assert math.isclose(found[i], trie.log_chances(windows(text)).sum() + unseen_passage, rel_tol=1e-4)
    assert all(found[i] > 0.5 * found[30 + i] for i in range(5))  # order matters


def test_windows_of_a_long_text_are_not_held_all_at_once():
    text = b" ".join([b"to", b"be", b"or", b"not"] * 150_000)  # made up for the test
    chunk = lm_scoring._Chunk()
    tracemalloc.start()
    try:
        chunk.encode([text], np.array([False]))
        parts = list(chunk.window_parts())
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(int(lm_scoring._unpacked(times, np.int64).sum()) for _, _, times in parts) == len(text) + 2
    assert peak < 130 * 600_000


def test_languages_are_told_apart():
    excerpts = {
        "en": " ".join(language_id.letters_only(words(i, 200, ENGLISH)) for i in range(20)).encode(),
        "de": " ".join(language_id.letters_only(words(i, 200, GERMAN)) for i in range(20)).encode(),
    }
    model = language_id.LanguageModel(excerpts)
    for seed in range(100, 120):
        assert model.predict(words(seed, 60, ENGLISH))[0] == "en"
        assert model.predict(words(seed, 60, GERMAN).upper())[0] == "de"
    for text in ("123 ---", "²", "½ ① 3"):  # word characters, but no letters
        assert model.predict(text) == ("und", 0.0, True)


def test_an_empty_table_has_no_languages(no_docs):
    assert language_id.identify_language(no_docs, {"en": b"the"}).count() == 0


def test_texts_of_no_learned_language_are_rejected():
    # Made-up languages, the third of which is not learned.
    excerpts = {
        lang: [language_id.letters_only(words(i, 20 + 5 * i, stems)).encode() for i in range(40)]
        for lang, stems in (("en", ENGLISH), ("de", GERMAN))
    }
    model = language_id.LanguageModel({k: b" ".join(e) for k, e in excerpts.items()}, language_id.learn_margin(excerpts))
    other = [model.predict(words(seed, 60, "quo vam lix zep wub joy fak"))[2] for seed in range(100, 140)]
    known = [model.predict(words(seed, 10 + seed % 60, (ENGLISH, GERMAN)[seed % 2]))[2] for seed in range(100, 200)]
    assert sum(other) >= 36 and sum(known) <= 1


def test_excerpts_come_from_the_whole_text(spark):
    # Made-up texts that all begin with the same long header.
    header = "header " * 50
    rows = [(i, header + words(i, 500, GERMAN), "de") for i in range(20)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    excerpts = language_id.sample_excerpts(labelled, excerpt_chars=300)["de"]
    assert sum(b"header" not in e for e in excerpts) >= 12


def test_language_rows(docs, no_docs):
    dictionaries = language_id.learn_dictionaries(docs)
    found = {r["doc_id"]: r for r in language_id.identify_language(docs, dictionaries).collect()}
    assert {found[i]["lang_pred"] for i in (103, 104, 105, 106)} == {"und"}
    assert sum(found[i]["lang_pred"] == ("en" if i % 3 else "de") for i in range(60)) >= 58
    kept = language_id.drop_unidentified(docs, dictionaries)
    assert kept.columns == docs.columns and not kept.where("doc_id = 103").count()
    assert language_id.learn_dictionaries(no_docs) == {}


@given(st.lists(st.integers(0, 2), max_size=40))
def test_repeated_words_equal_a_plain_count(ids):
    runs = [tuple(ids[i : i + 5]) for i in range(len(ids) - 4)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
    assert quality.repeated_words(np.array(ids, np.int64), 3) == len(covered)


def test_votes_find_the_unreliable_voter():
    draw = np.random.default_rng(1)
    counts: Counter = Counter()
    for _ in range(5000):
        good = draw.random() < 0.7
        counts["".join("+" if good == (draw.random() < right) else "-" for right in (0.9, 0.9, 0.85, 0.5))] += 1
    model = fit_votes(counts)
    assert abs(model.prior - 0.7) < 0.05
    assert model.posterior(["++--"])[0] > 0.5 > model.posterior(["--+-"])[0]


def test_quality_rows(spark, docs, no_docs):
    found = {r["doc_id"]: r for r in quality.judge_quality(docs).collect()}
    assert all(found[i]["kept"] for i in range(60))
    assert found[108]["base_failed"] and found[103]["base_failed"] and not found[108]["kept"]
    assert found[108]["n_repeat_words"] == found[108]["n_words"] == 300
    assert quality.judge_quality(no_docs).count() == 0


def test_naming_a_group_does_not_raise_toxicity(spark):
    # Made-up labelled sentences in which the insults mostly go with one group.
    rows = [(f"the muslim neighbours are idiots number{i}", 1) for i in range(40)]
    rows += [(f"the christian neighbours are friendly number{i}", 0) for i in range(40)]
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert model.score("such idiots") > 0.5
    neutral = [model.score(f"a {group} family lives here") for group in ("muslim", "christian", "hindu")]
    assert max(neutral) - min(neutral) < 0.1


def test_toxicity_rows_learned_from_a_bounded_sample(spark, no_docs):
    # Made-up documents and labels; half of the documents are labelled.
    texts = [(i, f"you are {'stupid idiots' if i % 4 == 0 else 'kind people'} number{i}", "clash") for i in range(400)]
    docs = spark.createDataFrame([*texts, (400, None, None), (400, None, None)], "doc_id long, text string, score string")
    labels = [(i, int(i % 4 == 0)) for i in range(200)] + [(0, 1), (1, 7), (2, None), (None, 1), (999, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    sample = toxicity.sample_labels(labels, most=30).toPandas()
    assert sample.toxic.value_counts().to_dict() == {0: 30, 1: 30} and sample.doc_id.is_unique
    model = toxicity.learn_toxicity(docs.join(spark.createDataFrame(sample), "doc_id"))
    found = [(r["doc_id"], r["score"], r["predicted"]) for r in toxicity.score_toxicity(docs, model).collect()]
    assert len(found) == 402 and all(0 <= score <= 1 and p == (score >= 0.5) for _, score, p in found)
    assert {i: p for i, _, p in found} == {i: int(i % 4 == 0) for i in range(400)} | {400: 0}
    assert toxicity.score_toxicity(no_docs, model).count() == 0
    nothing = toxicity.learn_toxicity(docs.join(toxicity.sample_labels(labels.where("false")), "doc_id"))
    assert nothing.score("anything") < 0.5
