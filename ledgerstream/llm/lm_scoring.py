"""Language-model scores by prediction by partial matching.

A trie of byte contexts, which run on from word to word, predicts each byte of a text from
the bytes before it: the longest known context is asked first, and shorter ones after an
escape, without the bytes already ruled out.  Far longer contexts are kept as passages: runs
of words between words that a hash picks.  A passage that other training documents hold is
predicted whole; else an escape is charged and its bytes are coded one by one.

All contexts of the training documents count, so the model grows with the corpus.  It never
lies in one place: documents are encoded in chunks, each of which lists the byte windows
(a context and the byte after it) that it has.  Windows are dealt into parts by the three
bytes before the last one, and each part of the trie is built and asked by itself.  The
chunk's documents are then added up from the answers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_contexts import ContextTrie, counted, joined_windows, looked_up, summed, word_contexts
from .workspace import Workspace, held_out, read_documents, text_slices, utf8_texts

#: Text that shares one numbering of words.
CHUNK_BYTES = 16 << 20
#: One word in so many ends a passage.
PASSAGE_WORDS = 32
#: Parts that the trie is dealt into.
TRIE_PARTS = 512
#: Bytes of the windows that are counted over all parts: 256 ** 3 different ones at most.
SHARED_BYTES = 3
#: Words whose windows are held at once.
WORDS_AT_ONCE = 50_000
#: Words of text whose windows are looked at together.
TOKENS_AT_ONCE = 100_000
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Chunk:
    """Numbers for the words and passages of some documents, and their training counts."""

    def __init__(self) -> None:
        self.words: dict[bytes, int] = {b"": 0}
        self.passages: dict[int, int] = {}
        self.hashes = np.zeros(1, np.uint64)
        self.trained_words, self.trained_passages = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.used_passages = np.zeros(0, np.int64)
        self.contexts = [word_contexts([b""])]
        self.across = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.bytes = 0

    def encode(self, texts: list[bytes], out: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """Each text's word numbers, the end included, and (passage number, words) pairs."""
        number, split = self.words, [t.lower().split() for t in texts]
        known = len(number)
        for words in split:
            words.append(b"")
        sizes = np.array([len(w) for w in split], np.int64)
        ids = np.fromiter((number.setdefault(w, len(number)) for ws in split for w in ws), np.int32, int(sizes.sum()))
        new = list(number)[known:]
        self.contexts += [word_contexts(new[at : at + WORDS_AT_ONCE]) for at in range(0, len(new), WORDS_AT_ONCE)]
        self.hashes = np.append(self.hashes, np.fromiter(map(xxhash.xxh3_64_intdigest, new), np.uint64, len(new)))
        ends = np.cumsum(sizes)
        hashes = self.hashes[ids]
        last = hashes % np.uint64(PASSAGE_WORDS) == 1
        last[ends - 1] = True
        starts = np.concatenate([[0], np.flatnonzero(last)[:-1] + 1])
        lengths = np.diff(np.append(starts, len(ids)))
        place = (np.arange(len(ids)) - np.repeat(starts, lengths)).astype(np.uint64)
        keys = np.add.reduceat(_mixed(hashes + _mixed((place + np.uint64(1)) * GOLDEN)), starts)
        passages = self.passages
        runs = np.empty((len(starts), 2), np.int32)
        runs[:, 0] = [passages.setdefault(k, len(passages)) for k in keys.tolist()]
        runs[:, 1] = lengths
        owner = np.searchsorted(ends, starts, side="right")
        self.trained_words = _added(self.trained_words, ids[np.repeat(~out, sizes)], len(number))
        self.trained_passages = _added(self.trained_passages, runs[~out[owner], 0], len(passages))
        self.used_passages = _added(self.used_passages, runs[:, 0], len(passages))
        heads, tails = (np.concatenate([getattr(c, part) for c in self.contexts]) for part in ("heads", "tails"))
        trained = np.repeat(~out, sizes)
        found = [counted(w, trained[at : at + len(w)]) for at, w in _windows_across(heads, tails, ids)]
        self.across = summed(*map(np.concatenate, zip(self.across, *found, strict=True)))
        self.bytes += sum(map(len, texts))
        cut = np.searchsorted(owner, np.arange(len(texts) + 1))
        word_parts = [_packed(ids[e - s : e]) for s, e in zip(sizes, ends, strict=True)]
        return word_parts, [runs[a:b].tobytes() for a, b in zip(cut, cut[1:], strict=False)]

    def window_parts(self) -> Iterator[tuple[int, bytes, bytes]]:
        """Each part of the trie that the texts need: its number, windows and their times in training."""
        first, found = 0, [self.across]
        for c in self.contexts:
            found.append(summed(c.inner, self.trained_words[first + c.inner_word]))
            first += len(c.tails)
        windows, times = summed(*map(np.concatenate, zip(*found, strict=True)))
        part = _mixed((windows >> 8 & (1 << 8 * SHARED_BYTES) - 1).astype(np.uint64) * GOLDEN) % np.uint64(TRIE_PARTS)
        order = np.argsort(part, kind="stable")
        parts, first = np.unique(part[order], return_index=True)
        for number, places in zip(parts.tolist(), np.split(order, first[1:]), strict=True):
            yield number, _packed(windows[places]), _packed(times[places])

    def keys(self) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """Words, then passages as a blank and a hash: key, number, times in training, recurs.

        Passages have odd numbers, words even ones.
        """
        keys = [*self.words, *(b" " + k.to_bytes(8, "big") for k in self.passages)]
        number = np.concatenate([2 * np.arange(len(self.words)), 2 * np.arange(len(self.passages)) + 1]).astype(np.int32)
        used = np.concatenate([np.ones(len(self.words), np.int64), self.used_passages])
        return keys, number, np.concatenate([self.trained_words, self.trained_passages]), used


def _windows_across(heads: np.ndarray, tails: np.ndarray, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The first windows of each word, for a stretch of words at a time, and where it starts."""
    for at in range(0, len(ids), TOKENS_AT_ONCE):
        # The word before the first one is needed too.
        yield at, joined_windows(heads, tails, ids[max(at - 1, 0) : at + TOKENS_AT_ONCE])[min(at, 1) :]


def _packed(values: np.ndarray) -> bytes:
    """Numbers with all low bytes first, then the next, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def _unpacked(data: bytes, dtype: type = np.int32) -> np.ndarray:
    parts = np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(parts.T).view(dtype).ravel()


def _added(counts: np.ndarray, ids: np.ndarray, size: int) -> np.ndarray:
    more = np.bincount(ids, minlength=size)
    more[: len(counts)] += counts
    return more


def _encoder(id_type: pa.DataType):
    """Turns documents into rows of encoded documents, of their chunk's keys and of its windows."""
    fields = [
        ("chunk", pa.int64()), ("_id", id_type), ("out", pa.bool_()), ("words", pa.binary()), ("runs", pa.binary()),
        ("key", pa.binary()), ("number", pa.int32()), ("trained", pa.int64()),
        ("used", pa.int64()), ("part", pa.int32()), ("windows", pa.binary()), ("times", pa.binary()),
    ]
    schema = pa.schema(fields)

    def rows(size: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [columns[f.name] if f.name in columns else pa.nulls(size, f.type) for f in schema], schema=schema
        )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        chunk, number = _Chunk(), TaskContext.get().partitionId() << 32

        def asked() -> Iterator[pa.RecordBatch]:
            keys, ids, trained, used = chunk.keys()
            for at in range(0, len(keys), 100_000):
                part = slice(at, at + 100_000)
                size = len(keys[part])
                yield rows(
                    size,
                    chunk=pa.array(np.full(size, number)),
                    key=pa.array(keys[part], pa.binary()),
                    number=pa.array(ids[part]),
                    trained=pa.array(trained[part]),
                    used=pa.array(used[part]),
                )
            parts, windows, times = zip(*chunk.window_parts(), strict=True)
            yield rows(
                len(parts),
                chunk=pa.array(np.full(len(parts), number)),
                part=pa.array(parts, pa.int32()),
                windows=pa.array(windows, pa.binary()),
                times=pa.array(times, pa.binary()),
            )

        for batch in text_slices(batches, "_text", max_bytes=2 << 20):
            out = batch.column("out").to_numpy(zero_copy_only=False)
            words, runs = chunk.encode(utf8_texts(batch, "_text"), out)
            yield rows(
                len(batch),
                chunk=pa.array(np.full(len(batch), number)),
                _id=batch.column("_id"),
                out=batch.column("out"),
                words=pa.array(words, pa.binary()),
                runs=pa.array(runs, pa.binary()),
            )
            if chunk.bytes >= CHUNK_BYTES:
                yield from asked()
                chunk, number = _Chunk(), number + 1
        if chunk.bytes or len(chunk.trained_words):
            yield from asked()

    return encode


def _joined(column: pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype), *(_unpacked(data, dtype) for data in column.to_pylist())])


def window_chances(asked: DataFrame, work: Workspace) -> DataFrame:
    """The probability of each window's last byte after the others, for every chunk that asks.

    ``asked`` has one row per chunk and part of the trie: windows, and their times in
    training, as packed integers.  Returns chunk, windows and chances (log10).  Chunks are
    gathered in blocks: a task holds what one block asks of one part, at any corpus size.
    """

    def add(table: pa.Table) -> pa.Table:
        windows, times = summed(_joined(table.column("windows")), _joined(table.column("times")))
        first = table.select(["part", "block"]).slice(0, 1)
        return first.append_column("windows", pa.array([_packed(windows)])).append_column("times", pa.array([_packed(times)]))

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = _joined(batch.column("windows")) & (1 << 8 * SHARED_BYTES) - 1
            shorter, times = summed(windows, _joined(batch.column("times")))
            yield pa.RecordBatch.from_arrays([pa.array(shorter), pa.array(times)], names=["window", "times"])

    asked = asked.withColumn("block", F.shiftright("chunk", 38))
    counts = work.store(
        asked.groupBy("part", "block").applyInArrow(add, "part int, block long, windows binary, times binary"), "windows"
    )
    short = counts.select("windows", "times").mapInArrow(shorten, "window long, times long")
    short = short.groupBy("window").agg(F.sum("times").alias("times")).where("times > 0").toArrow()
    shortest = ContextTrie(short.column("window").to_numpy(), short.column("times").to_numpy(), SHARED_BYTES - 1)
    shared = work.spark.sparkContext.broadcast(shortest)

    def predict(table: pa.Table) -> pa.Table:
        windows, times = summed(_joined(table.column("windows")), _joined(table.column("times")))
        trie = ContextTrie(windows[times > 0], times[times > 0], shorter=shared.value)
        chances = trie.log_chances(windows).astype(np.float32)
        return pa.table({"part": table.column("part")[:1], "known": [_packed(windows)], "chances": [_packed(chances)]})

    def answer(asked: pa.Table, model: pa.Table) -> pa.Table:
        known, chances = _joined(model.column("known")), _joined(model.column("chances"), np.float32)
        found = [_packed(chances[np.searchsorted(known, _unpacked(w, np.int64))]) for w in asked.column("windows").to_pylist()]
        return asked.select(["chunk", "windows"]).append_column("chances", pa.array(found, pa.binary()))

    model = counts.groupBy("part").applyInArrow(predict, "part int, known binary, chances binary")
    model = counts.select("part", "block").join(work.store(model, "trie"), "part")
    both = asked.groupBy("part", "block").cogroup(model.groupBy("part", "block"))
    return both.applyInArrow(answer, "chunk long, windows binary, chances binary")


def score_texts(docs: DataFrame, out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: log10 of its text's probability, learned where ``out`` is false.

    Text is lower-cased (A-Z) and read as words and one end.  Returns the id,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that training has), ``train_tokens``,
    ``base_score`` (of smoothed token counts) and ``score``.  A training document's own
    passages don't count for it.  A null text is an empty one, of its end alone; repeated
    rows are documents of their own; an empty table gives no rows.
    """
    work = Workspace(docs.sparkSession, "lm-scoring")
    docs = docs.select(F.col(id_col).alias("_id"), F.coalesce(out, F.lit(False)).alias("out"), F.col(text_col).alias("_text"))
    id_type = docs.schema["_id"].dataType.simpleString()
    arrow_type = docs.select("_id").limit(0).toArrow().schema.field("_id").type
    encoded = work.store(
        docs.mapInArrow(
            _encoder(arrow_type),
            f"chunk long, _id {id_type}, out boolean, words binary, runs binary, key binary, number int, trained long, "
            "used long, part int, windows binary, times binary",
        ),
        "encoded",
    )
    asked = encoded.where("key is not null")
    counts = work.store(asked.groupBy("key").agg(F.sum("trained").alias("count"), F.sum("used").alias("used")), "counts")
    is_passage = F.coalesce(F.substring("key", 1, 1) == F.lit(b" "), F.lit(False))
    total = {
        r[0]: (r[1] or 0, r[2])
        for r in counts.groupBy(is_passage).agg(F.sum("count"), F.count(F.when(F.col("count") > 0, 1))).collect()
    }
    tokens, different = total.get(False, (0, 0))
    passages, different_passages = total.get(True, (0, 0))
    # A passage that occurs once in all documents tells none of them anything.
    needed = counts.where(~is_passage | ((F.col("used") > 1) & (F.col("count") > 0))).select("key", "count")
    answers = asked.select("chunk", "key", "number").join(needed, "key").select("chunk", "key", "number", "count")
    # Stored, so that Spark can remove what was shuffled for the join before it shuffles the answers.
    answers = work.store(answers, "answers")
    windows = encoded.where("windows is not null").select("chunk", "part", "windows", "times")
    answers = answers.unionByName(work.store(window_chances(windows, work), "chances"), allowMissingColumns=True)

    def add_up(texts: pa.Table, found: pa.Table) -> pa.Table:
        texts = texts.combine_chunks()
        by_bytes = found.filter(pc.is_valid(found.column("windows")))
        windows, chances = _joined(by_bytes.column("windows")), _joined(by_bytes.column("chances"), np.float32)
        order = np.argsort(windows)
        windows, chances = windows[order], chances[order].astype(float)
        found = found.filter(pc.is_valid(found.column("number")))
        number, count = found.column("number").to_numpy(), found.column("count").to_numpy()
        kind, number = number % 2 == 1, number // 2
        order = np.flatnonzero(~kind)[np.argsort(number[~kind])]
        word_count, names = count[order], found.column("key").take(order).to_pylist()
        parts = [word_contexts(names[at : at + WORDS_AT_ONCE]) for at in range(0, len(names), WORDS_AT_ONCE)]
        heads, tails = (np.concatenate([getattr(p, part) for p in parts]) for part in ("heads", "tails"))
        inside = [np.bincount(p.inner_word, looked_up(windows, chances, p.inner), len(p.tails)) for p in parts]

        # All texts of the chunk lie end to end: their words, and the passages that those form.
        ids = [_unpacked(words) for words in texts.column("words").to_pylist()]
        sizes = np.array([len(i) for i in ids])
        starts, ids = np.cumsum(sizes) - sizes, np.concatenate(ids)
        word_score = np.concatenate(inside)[ids]
        for at, across in _windows_across(heads, tails, ids):
            scores = np.zeros(across.shape)
            scores[across >= 0] = looked_up(windows, chances, across[across >= 0])
            word_score[at : at + len(across)] += scores.sum(axis=1)
        seen = word_count[ids]

        runs = [np.frombuffer(r, np.int32).reshape(-1, 2) for r in texts.column("runs").to_pylist()]
        run_sizes = np.array([len(r) for r in runs])
        (which, lengths), owner = np.concatenate(runs).T.astype(np.int64), np.repeat(np.arange(len(runs)), run_sizes)
        out = texts.column("out").to_numpy(zero_copy_only=False)
        passage_count = np.zeros(1 + which.max(), np.int64)
        passage_count[number[kind]] = count[kind]
        _, at, own = np.unique(owner * len(passage_count) + which, return_inverse=True, return_counts=True)
        times = np.maximum(passage_count[which] - np.where(out[owner], 0, own[at]), 0)
        all_passages = max(1, passages + different_passages)
        escape = np.log(different_passages / all_passages) if different_passages else 0.0
        with np.errstate(divide="ignore"):
            whole = np.log(times / all_passages)
        by_words = np.add.reduceat(word_score, np.cumsum(lengths) - lengths) * np.log(10)
        run_score = np.logaddexp(whole, by_words + escape) / np.log(10)
        return pa.table(
            {
                "_id": texts.column("_id"),
                "held_out": texts.column("out"),
                "n_tokens": pa.array(sizes, pa.int64()),
                "n_known": pa.array(np.add.reduceat((seen > 0).astype(np.int64), starts)),
                "train_tokens": pa.array(np.full(len(sizes), tokens), pa.int64()),
                "base_score": pa.array(np.add.reduceat(np.log10((seen + 1) / (tokens + different + 1)), starts)),
                "score": pa.array(np.add.reduceat(run_score, np.cumsum(run_sizes) - run_sizes)),
            }
        )

    texts = encoded.where("words is not null").select(F.col("chunk").alias("part"), "_id", "out", "words", "runs")
    result = f"_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return (
        texts.groupBy("part").cogroup(answers.groupBy("chunk")).applyInArrow(add_up, result).withColumnRenamed("_id", id_col)
    )


def scored_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning from six sevenths of them."""
    return score_texts(read_documents(spark, data_dir), held_out("doc_id", 7, 2))
