"""Mix sources to target weights by drawing fixed-length blocks.

The words of each source lie end to end in a pseudorandom order of its documents and are
cut into blocks of a fixed number of words.  A source's target says how many block slots
it gets; a multinomial draw deals these slots over the output shards.  A pseudorandom
permutation of the block indices then fills the slots, so each block of a source is used
equally often, give or take one.  Slots and blocks meet in a join by block index.

A source too small to meet its target in such blocks is cut finer.  Its slots take
neighbouring blocks from a drawn one on, so that its documents still come out whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .workspace import WORD_PATTERN, Workspace, read_documents, row_keys, running_start

MOST_REPEATS = 3
SLOTS_PER_SHARD = 1 << 16
BLOCK_WORDS = 1024
#: A source of fewer blocks than this is cut finer, to come within half a percent of its target.
LEAST_BLOCKS = 128


def cyclic_weights(names: list[str | None]) -> dict[str | None, float]:
    """Weights 1, 2, 3 repeating over the names in code-point order, null last."""
    ordered = sorted(names, key=lambda s: (s is None, s or ""))
    return {name: float(1 + i % 3) for i, name in enumerate(ordered)}


def capped_targets(sizes: dict, weights: dict, most_repeats: float = MOST_REPEATS) -> dict:
    """Share out the total size by weight, no source above ``most_repeats`` times its size.

    What a capped source can't take goes to the others by weight, until none is above.
    A source of weight 0 gets nothing.
    """
    targets = {name: 0.0 for name in sizes}
    rest, open_ = float(sum(sizes.values())), {name for name in sizes if weights.get(name, 0) > 0}
    while open_:
        share = rest / sum(weights[name] for name in open_)
        full = {name for name in open_ if share * weights[name] > most_repeats * sizes[name]}
        for name in full or open_:
            targets[name] = float(most_repeats * sizes[name]) if full else share * weights[name]
            rest -= targets[name]
        open_ = open_ - full if full else set()
    return targets


def block_size(size: int, block_words: int = BLOCK_WORDS) -> int:
    """Words to a block of a source of ``size`` words: ``block_words``, fewer only if it is too small."""
    return min(block_words, max(1, size // LEAST_BLOCKS))


def permuted(index: np.ndarray, n: int, seed: int) -> np.ndarray:
    """A pseudorandom permutation of 0..n-1, computed for single indices.

    Four Feistel rounds permute the next even power of two; values of n or more go
    through again until they fall below n.
    """
    half = max(1, (int(n - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = [np.uint64(xxhash.xxh3_64_intdigest(f"{seed}/{r}".encode()) | 1) for r in range(4)]
    value = index.astype(np.uint64)
    todo = np.arange(len(value))
    while len(todo):
        left, right = value[todo] >> np.uint64(half), value[todo] & mask
        for key in keys:
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            mixed *= key
            left, right = right, left ^ (mixed >> np.uint64(64 - half) & mask)
        value[todo] = left << np.uint64(half) | right
        todo = todo[value[todo] >= n]
    return value.astype(np.int64)


def draw_slots(spark: SparkSession, sources: list[tuple], shards: int, seed: int) -> DataFrame:
    """(source_no, shard, turn, block) for every slot of the mix.

    ``sources`` has (source_no, blocks, slots, in_a_row).  Each source's slots are dealt
    over the shards by one multinomial draw, and filled in passes over its blocks:
    permuted, or in a row from a drawn block on.
    """
    schema = "source_no int, shard int, first long, slots long, blocks long, in_a_row boolean"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for no, blocks, slots, in_a_row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts = np.random.default_rng([seed, no]).multinomial(slots, np.full(shards, 1 / shards))
                used = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(used), no, np.int32)),
                        pa.array(used.astype(np.int32)),
                        pa.array((np.cumsum(counts) - counts)[used]),
                        pa.array(counts[used]),
                        pa.array(np.full(len(used), blocks)),
                        pa.array(np.full(len(used), in_a_row)),
                    ],
                    names=["source_no", "shard", "first", "slots", "blocks", "in_a_row"],
                )

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for no, shard, first, slots, blocks, in_a_row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                slot = np.arange(first, first + slots)
                turn = slot // blocks
                if in_a_row:
                    block = (slot + np.random.default_rng([seed, no, 1]).integers(blocks)) % blocks
                else:
                    block = np.empty(slots, np.int64)
                    for t in np.unique(turn):
                        block[turn == t] = permuted(slot[turn == t] % blocks, blocks, seed + 1000 * int(t) + no)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(slots, no, np.int32)), pa.array(np.full(slots, shard, np.int32)), pa.array(turn), pa.array(block)],
                    names=["source_no", "shard", "turn", "block"],
                )

    dealt = spark.createDataFrame(sources, "source_no int, blocks long, slots long, in_a_row boolean").mapInArrow(deal, schema)
    return dealt.repartition("source_no", "shard").mapInArrow(fill, "source_no int, shard int, turn long, block long")


class Mix:
    """A mix of documents, drawn once.

    ``docs``: the documents' ids, sizes, sources and targets, with a ``_row`` number.
    ``parts``: (_row, block, from_word, words), how documents lie in their source's blocks.
    ``slots``: (source_no, shard, turn, block), the blocks the mix takes; a source whose
    target exceeds its size begins another turn through its blocks.
    """

    def __init__(self, docs: DataFrame, parts: DataFrame, slots: DataFrame):
        self.docs, self.parts, self.slots = docs, parts, slots

    def taken_parts(self) -> DataFrame:
        """The parts that the mix takes, each with its shard, as often as it is taken."""
        return self.parts.join(self.slots, ["source_no", "block"])


def mix_sources(
    docs: DataFrame,
    weights=cyclic_weights,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    block_words: int = BLOCK_WORDS,
    seed: int = 17,
) -> Mix:
    """Draw a mix as large as all documents whose sources come near their targets.

    ``weights`` maps the list of source names to a weight for each.  A null source is a
    source of its own; a null text has size 0; repeated rows count as often as they
    occur.  The driver holds one row per source.  The same rows give the same mix, however
    they are split into files; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "mixing")
    sized = work.store(
        docs.select(
            F.monotonically_increasing_id().alias("_row"),
            F.col(id_col).alias("_id"),
            *row_keys(id_col, text_col),
            F.col(source_col).alias("_source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    sizes = {r[0]: r[1] for r in sized.groupBy("_source").agg(F.sum("size")).collect()}
    targets = capped_targets(sizes, weights(list(sizes)))
    table, plan = [], []
    for no, name in enumerate(sorted(sizes, key=lambda s: (s is None, s or ""))):
        own_words = block_size(sizes[name], block_words)
        blocks = -(-sizes[name] // own_words)
        slots = round(blocks * targets[name] / sizes[name]) if blocks else 0
        table.append((name, no, sizes[name], targets[name], own_words))
        if slots:
            plan.append((no, blocks, slots, own_words < block_words))
    source_type = sized.schema["_source"].dataType
    columns = T.StructType(
        [
            T.StructField("_name", source_type),
            T.StructField("source_no", T.IntegerType()),
            T.StructField("source_size", T.LongType()),
            T.StructField("target", T.DoubleType()),
            T.StructField("block_words", T.LongType()),
        ]
    )
    sources = F.broadcast(spark.createDataFrame(table, columns))
    known = sized.join(sources, F.col("_source").eqNullSafe(F.col("_name")), "left").drop("_name")
    placed = running_start(known, ["source_no"], "size", ["_id", "size", "_hash"], "first_word").where("size > 0")
    own_words = F.col("block_words")
    last = F.floor((F.col("first_word") + F.col("size") - 1) / own_words).cast("long")
    begin = F.greatest(F.col("block") * own_words, F.col("first_word"))
    end = F.least((F.col("block") + 1) * own_words, F.col("first_word") + F.col("size"))
    parts = placed.withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("first_word") / own_words).cast("long"), last))
    ).select("_row", "source_no", "block", (begin - F.col("first_word")).alias("from_word"), (end - begin).alias("words"))
    shards = max(1, sum(slots for _, _, slots, _ in plan) // SLOTS_PER_SHARD)
    return Mix(known, parts, draw_slots(spark, plan, shards, seed))


def taken_words(mix: Mix, id_col: str = "doc_id") -> DataFrame:
    """One row per document: its size, its source's size and target, and the words taken."""
    taken = mix.taken_parts().groupBy("_row").agg(F.sum("words").alias("taken"))
    return mix.docs.join(taken, "_row", "left").select(
        F.col("_id").alias(id_col),
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
    )


_WORD = re.compile(WORD_PATTERN)


def _stretches(text: str, parts: list[tuple[int, int]]) -> Iterator[str]:
    """The stretches of text that (first word, words) parts cover, adjoining parts as one."""
    starts = [m.start() for m in _WORD.finditer(text)]
    starts[0] = 0
    starts.append(len(text))
    first = end = None
    for word, words in [*sorted(parts), (-1, 0)]:
        if word != end:
            if end is not None:
                yield text[starts[first] : starts[end]]
            first = word
        end = word + words


def mixed_texts(docs: DataFrame, mix: Mix, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mix as documents, with all columns of ``docs``.

    A source with a target above its size repeats its documents whole; the rest of a
    target is made of the stretches that lie in the blocks drawn.  Documents without
    words are never drawn.
    """
    parts = F.collect_list(F.struct("from_word", "words"))
    taken = mix.taken_parts().groupBy("_row", "turn").agg(parts.alias("parts"))
    taken = taken.groupBy("_row").agg(F.collect_list("parts").alias("turns"))
    taken = mix.docs.select("_row", "_key", "_hash").join(taken, "_row").dropDuplicates(["_key", "_hash"])
    whole = docs.select(F.struct("*").alias("row"), *row_keys(id_col, text_col))
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(names, batch.column("row").flatten(), strict=True))
            rows, found = [], []
            for i, (text, turns) in enumerate(zip(columns[text_col], batch.column("turns").to_pylist(), strict=True)):
                for turn in turns:
                    for stretch in _stretches(text.as_py(), [(p["from_word"], p["words"]) for p in turn]):
                        rows.append(i)
                        found.append(stretch)
                if len(rows) > 1000 or i == len(batch) - 1:
                    taken = {name: column.take(pa.array(rows, pa.int32())) for name, column in columns.items()}
                    taken[text_col] = pa.array(found, columns[text_col].type)
                    yield pa.RecordBatch.from_pydict(taken)
                    rows, found = [], []

    return whole.join(taken, ["_key", "_hash"]).select("row", "turns").mapInArrow(cut, docs.schema)


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents so that their sources weigh 1, 2, 3 in turn."""
    return taken_words(mix_sources(read_documents(spark, data_dir)))
