"""Packing as an exact round trip; mixing against its targets."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerstream.llm import mixing, packing
from ledgerstream.llm.workspace import Workspace


def test_pieces_carry_the_tokenizers_ids_and_fill_sequences(docs, no_docs, rows):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    found = packing.pack_documents(docs, packing.default_tokenizer()).toPandas()
    expected = []
    for row in rows:
        ids = np.array([*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start : start + 4096]
            expected.append((-1 if row[0] is None else row[0], piece, start, len(part), zlib.crc32(part.tobytes())))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    got = found[columns].fillna({"doc_id": -1}).astype("int64").itertuples(index=False, name=None)
    assert sorted(got) == sorted(expected)
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= 4096
    assert packing.pack_documents(no_docs, packing.default_tokenizer()).count() == 0


def test_word_by_word_ids_equal_whole_text_ids():
    text = "It's <|endoftext|> É é ẞ ΑΣ, don't-stop here 12.5% \x0b\x1c end of 日本語 <|ENDOFTEXT|>"
    whole = Tokenizer.from_file(packing.default_tokenizer()).encode(text, add_special_tokens=False).ids
    found = packing.WordTokenizer(os.path.join(packing.default_tokenizer())).encode([text.encode()])
    assert np.frombuffer(found[0], "<u4").tolist() == whole


@given(st.lists(st.integers(1, 50), max_size=60))
def test_fills_use_every_piece_once(lengths):
    counts = np.bincount(lengths, minlength=51)
    fills = packing.best_two_fit(counts, 50)
    used = np.zeros(51, int)
    for times, taken in fills:
        assert sum(taken) <= 50
        used += times * np.bincount(taken, minlength=51)
    assert used.tolist() == counts.tolist()


def test_a_smallest_piece_gives_way_to_two_that_fit_better():
    counts = np.bincount([60, 30, 21, 19], minlength=101)
    assert packing.best_two_fit(counts, 100)[0] == (1, [60, 21, 19])


def test_permutation_is_one():
    for n in (1, 2, 7, 1000):
        assert sorted(mixing.permuted(np.arange(n), n, 5)) == list(range(n))


def test_targets_stop_at_three_times_a_source():
    targets = mixing.capped_targets({"a": 10, "b": 90, None: 100}, {"a": 8, "b": 1, None: 1})
    assert targets == {"a": 30.0, "b": 85.0, None: 85.0}
    assert mixing.cyclic_weights(["b", None, "a", "c"]) == {"a": 1, "b": 2, "c": 3, None: 1}


def test_mix_comes_near_its_targets_and_repeats_itself(docs):
    mix = mixing.mix_sources(docs, block_words=16)
    found = mixing.taken_words(mix).toPandas()
    assert len(found) == docs.count()
    assert (found.taken <= 3 * found["size"]).all()
    for target, own in found.groupby("target"):
        share = target * own.source_size.nunique()
        assert abs(own.taken.sum() - share) <= 16 * own.source_size.nunique() + 16
    again = mixing.taken_words(mixing.mix_sources(docs, block_words=16)).toPandas()
    assert sorted(found.taken) == sorted(again.taken)
    texts = mixing.mixed_texts(docs, mix)
    assert texts.columns == docs.columns
    assert abs(sum(len(r["text"].split()) for r in texts.collect()) - found.taken.sum()) <= 10


def test_a_small_source_leaves_documents_whole(spark):
    # Made-up documents of 20 numbered words; one source has only three of them.
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(20)), "small" if i < 3 else f"big{i % 2}") for i in range(1003)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, lambda names: {name: 1.0 + (name == "big1") for name in names})
    pieces = [r["text"] for r in mixing.mixed_texts(docs, mix).collect()]
    whole = {text for _, text, _ in rows}
    assert sum(piece not in whole for piece in pieces) <= 6  # at most where a source's draw begins and ends
    found = mixing.taken_words(mix).toPandas()
    for target, own in found.groupby("target"):
        assert abs(own.taken.sum() - target) <= 0.01 * target + 1


def test_blocks_keep_their_size_whatever_the_input():
    assert [mixing.block_size(n) for n in (0, 100, 5_241, 131_072, 10**12)] == [1, 1, 40, 1024, 1024]


def test_a_mix_does_not_depend_on_how_the_rows_are_split(docs, no_docs):
    mixes = [
        mixing.taken_words(mixing.mix_sources(docs.repartition(parts, "n_chars"), block_words=16)) for parts in (1, 7)
    ]
    first, second = ([(r["doc_id"] or -1, r["size"], r["taken"]) for r in mix.collect()] for mix in mixes)
    assert sorted(first) == sorted(second)
    assert mixing.taken_words(mixing.mix_sources(no_docs)).count() == 0


def test_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    texts = spark.range(5000).coalesce(1).selectExpr("string(id) AS text")
    stored = Workspace(spark, "batches").store_from_texts(texts.mapInArrow(sizes, "n long"), "sizes")
    assert [r.n for r in stored.collect()] == [1000] * 5
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_ids_stay_the_same_when_words_are_forgotten(monkeypatch, rows):
    path = packing.default_tokenizer()
    monkeypatch.setattr(packing, "CACHED_WORDS", 50)
    tokenizer, plain = packing.WordTokenizer(path), Tokenizer.from_file(path)
    # Made-up words: letters that lower-casing splits, marks, digits, and a special token's name.
    odd = "İstanbul été don't x2y größe. ǅ ªº 한국어 <|endoftext|> ...end"
    texts = [*(r[1] for r in rows if r[1] and r[0] != 107), odd, odd.replace(" ", ". ")]
    for text in texts + texts:
        ids = np.frombuffer(tokenizer.encode([text.encode()])[0], "<u4").tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids


def test_a_worker_forgets_words_before_they_fill_its_memory(monkeypatch):
    def learn(self, words):
        self.known.update(dict.fromkeys(words, b""))

    monkeypatch.setattr(packing.WordTokenizer, "_learn", learn)
    tokenizer = packing.WordTokenizer(packing.default_tokenizer())
    for start in range(0, 900_000, 50_000):
        tokenizer.encode([b" ".join(b"w%d" % i for i in range(start, start + 50_000))])
        assert sum(len(held) for held in vars(tokenizer).values() if isinstance(held, dict)) <= 650_000
