"""Near duplicates by BagMinHash signatures of five-word shingles.

A text is a bag of shingles: how often one occurs counts.  BagMinHash draws, for every
shingle and dyadic range of counts, a Poisson process over time whose points each fall on
a signature slot and a count; a slot keeps the earliest point within the text's counts.
Two texts agree in a slot with exactly their weighted Jaccard similarity.  Since all slots
fill early, only points up to a short time are drawn, far fewer than slots times words.

Bands of slots lead to candidates: the texts of a bucket gather around one leader, another
in every band.  Those that the leader turns away, and those that it holds only loosely,
gather among themselves by their signatures.  So each pair that shares a bucket and whose
signatures are near comes into one group.  The bags of each group are then compared exactly,
and texts joined by links of at least the threshold form a class.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .workspace import Workspace, read_documents, rows_named, text_slices, utf8_texts

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_ROWS = 25, 5
SLOTS = BANDS * BAND_ROWS
#: Leaders below this estimate don't tie a bucket's texts together.
LOOSE_ESTIMATE = 0.5
#: Signatures of texts at the threshold agree at least this much, but for one pair in millions.
NEAR_ESTIMATE = 0.6
#: Whatever is near a text with this estimate or more is tied to the same leader, as
#: signatures that differ in shares a and b of their slots differ from each other in a + b at most.
CLOSE_ESTIMATE = LOOSE_ESTIMATE + 1 - NEAR_ESTIMATE
#: Signatures of one bucket compared in one task; larger buckets are compared tile against tile.
TILE_TEXTS = 4096
#: Bytes of bags compared in one task; larger groups are compared tile against tile.
TILE_BYTES = 8 << 20
#: Bits of the filter that spares most other texts the way to the candidates: 16 MB at most.
FILTER_BITS = 1 << 27
#: Bytes of text hashed at once; drawing signatures takes some forty times as much memory.
HASHED_BYTES = 1 << 20

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_bags(texts: list[bytes], words_each: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys (text number << 48 | shingle hash), repeats included, and bag sizes.

    A text of fewer words than a shingle has one shingle of all its words.
    """
    split = [t.split() for t in texts]
    counts = np.array([len(w) for w in split], np.int64)
    words = np.fromiter((xxhash.xxh3_64_intdigest(w) for ws in split for w in ws), np.uint64, int(counts.sum()))
    owner = np.repeat(np.arange(len(texts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))  # words to the text's end
    padded = np.concatenate([words, np.zeros(words_each, np.uint64)])
    hashes = np.zeros(len(words), np.uint64)
    for i in range(words_each):
        hashes = _mix(hashes * GOLDEN + np.where(left > i, padded[i : i + len(words)], np.uint64(i)))
    first = np.repeat(np.cumsum(counts) - counts, counts) == np.arange(len(words))
    whole = (left >= words_each) | first & (left < words_each)
    keys = owner[whole].astype(np.uint64) << np.uint64(48) | hashes[whole] >> np.uint64(16)
    keys.sort()
    return keys, np.bincount(owner[whole], minlength=len(texts))


def bag_minhash(keys: np.ndarray, sizes: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """Signatures (texts x slots) of the bags from ``shingle_bags``; empty bags stay infinite."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    weight = np.diff(np.append(starts, len(keys)))
    owner, shingle = (keys[starts] >> np.uint64(48)).astype(np.int64), keys[starts] & np.uint64((1 << 48) - 1)
    # Counts (0,1], (1,2], (2,4], (4,8] ... each have a process of their own.
    ranges = 1 + np.ceil(np.log2(np.maximum(weight, 1))).astype(np.int64)
    at = np.repeat(np.arange(len(starts)), ranges)
    level = np.arange(len(at)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    low = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    width = np.maximum(low, 1)
    seeds = _mix(shingle[at] * GOLDEN + level.astype(np.uint64))
    best = np.full(len(sizes) * slots, np.inf)
    until = (np.log(slots) + 4) / np.maximum(sizes, 1)
    todo = sizes > 0
    while todo.any():
        use = todo[owner[at]]
        text, seed, lo, wide, most = owner[at][use], seeds[use], low[use], width[use], weight[at][use]
        time = np.zeros(len(text))
        while len(text):
            seed = seed + GOLDEN
            drawn = _mix(seed)
            time = time - np.log(((drawn >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / (slots * wide)
            on = time <= until[text]
            text, seed, lo, wide, most, time = text[on], seed[on], lo[on], wide[on], most[on], time[on]
            place = _mix(drawn[on] + GOLDEN)
            slot = (place & np.uint64(0xFFFFFFFF)) % np.uint64(slots)
            inside = lo + ((place >> np.uint64(32)) % wide.astype(np.uint64)).astype(np.int64) < most
            np.minimum.at(best, text[inside] * slots + slot[inside].astype(np.int64), time[inside])
        todo &= np.isinf(best.reshape(-1, slots)).any(axis=1)
        until[todo] *= 2
    return best.reshape(-1, slots)


def _bag_elements(keys: np.ndarray) -> np.ndarray:
    """One 32-bit element per shingle occurrence: the n-th occurrence of a shingle is its own."""
    new = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
    nth = np.arange(len(keys)) - np.flatnonzero(new)[np.cumsum(new) - 1] if len(keys) else np.zeros(0, np.int64)
    shingle = keys & np.uint64((1 << 48) - 1)
    return (_mix(shingle + nth.astype(np.uint64) * GOLDEN) >> np.uint64(32)).astype(np.uint32)


def linked_texts(bags: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Links that join every pair of bags of at least ``threshold``, directly or through others.

    Walks each class from text to text and compares only with texts that no class has yet.
    """
    links = []
    sizes = np.array([len(b) for b in bags])
    _, codes = np.unique(np.concatenate(bags), return_inverse=True)
    ends = np.cumsum(sizes)
    own = [codes[e - s : e] for s, e in zip(sizes, ends, strict=True)]
    mark = np.zeros(int(codes.max()) + 1, bool)
    free = np.arange(len(bags))
    while len(free) > 1:
        queue, free = [int(free[0])], free[1:]
        held = np.concatenate([own[i] for i in free])
        starts = np.concatenate([[0], np.cumsum(sizes[free])[:-1]])
        open_ = np.ones(len(free), bool)
        while queue and open_.any():
            text = queue.pop()
            mark[own[text]] = True
            common = np.add.reduceat(mark[held], starts, dtype=np.int64)
            mark[own[text]] = False
            near = open_ & (common >= threshold * (sizes[free] + sizes[text] - common) - 1e-9)
            open_ &= ~near
            found = free[near].tolist()
            links += [(text, other) for other in found]
            queue += found
            if open_.sum() * 2 < len(free):
                free = free[open_]
                if not len(free):
                    break
                held = np.concatenate([own[i] for i in free])
                starts = np.concatenate([[0], np.cumsum(sizes[free])[:-1]])
                open_ = np.ones(len(free), bool)
        free = free[open_] if len(free) else free
    return links


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the words, signature bytes and band keys of each text."""
    for batch in text_slices(batches, "_text", HASHED_BYTES):
        texts = utf8_texts(batch, "_text")
        keys, sizes = shingle_bags(texts)
        slots = bag_minhash(keys, sizes).view(np.uint64)
        salted = _mix(slots + np.arange(SLOTS, dtype=np.uint64) * GOLDEN)
        bands = _mix(salted.reshape(len(texts), BANDS, BAND_ROWS).sum(axis=2)).view(np.int64)
        some = sizes > 0
        offsets = np.concatenate([[0], np.cumsum(np.where(some, BANDS, 0))]).astype(np.int32)
        marks = (salted & np.uint64(255)).astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("_id"),
                batch.column("_hash"),
                pa.array([hashlib.blake2b(b" ".join(t.split()), digest_size=16).digest() for t in texts], pa.binary()),
                pa.array([m.tobytes() for m in marks], pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands[some].ravel())),
            ],
            names=["_id", "_hash", "digest", "signature", "bands"],
        )


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "_text", HASHED_BYTES):
        keys, sizes = shingle_bags(utf8_texts(batch, "_text"))
        parts = np.split(_bag_elements(keys), np.cumsum(sizes)[:-1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), pa.array([p.tobytes() for p in parts], pa.binary())], names=["node", "bag"]
        )


def _estimates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SLOTS) for c in ("sa", "sb"))
        alike = pa.array((a == b).mean(axis=1))
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), alike, batch.column("keys")], names=["a", "b", "alike", "keys"]
        )


def near_signatures(signatures: np.ndarray) -> np.ndarray:
    """For each signature the first one of its group; near ones share a group, directly or through others."""
    first = np.arange(len(signatures))
    free = first.copy()
    while len(free):
        head, queue, free = free[0], [free[0]], free[1:]
        while queue and len(free):
            same = (signatures[free] == signatures[queue.pop()]).sum(axis=1, dtype=np.uint8)
            near = same >= NEAR_ESTIMATE * SLOTS
            first[free[near]] = head
            queue += free[near].tolist()
            free = free[~near]
    return first


def _gathered(table: pa.Table) -> pa.Table:
    nodes = table.column("node").to_numpy()
    signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, SLOTS)
    first = near_signatures(signatures)
    joined = first != np.arange(len(nodes))
    return pa.table({"a": nodes[joined], "b": nodes[first[joined]]})


def _ties_without_leader(judged: DataFrame, marks: DataFrame, work: Workspace) -> DataFrame:
    """Ties (a, b) among the texts of a bucket that its leader turned away or holds loosely."""
    left = judged.where(F.col("alike") < CLOSE_ESTIMATE).select(
        F.col("a").alias("node"), F.explode("keys").alias("key"), (F.col("alike") < LOOSE_ESTIMATE).alias("away")
    )
    buckets = left.groupBy("key").agg(F.count("*").alias("texts"), F.max("away").alias("away"))
    buckets = buckets.where("texts > 1 AND away").select("key", F.ceil(F.col("texts") / TILE_TEXTS).cast("int").alias("tiles"))
    buckets = work.store(buckets, "left-buckets")
    tile = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    dealt = (
        left.join(buckets, "key")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("key", F.least(tile, "other").alias("i"), F.greatest(tile, "other").alias("j"), "node")
        .join(marks, "node")
    )
    return dealt.groupBy("key", "i", "j").applyInArrow(_gathered, "a long, b long")


def _perhaps_among(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose (_id, _hash) may be among ``wanted``: all that are, few others.

    A bitmap of fixed size is sent to all tasks.  With very many wanted rows it fills up and
    lets more others pass, which the join that follows drops.
    """

    def place(*columns: str) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(FILTER_BITS)) + 1

    marked = place("_from", "_as")
    bitmaps = wanted.groupBy(F.bitmap_bucket_number(marked).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(marked)).alias("_bits")
    )
    own = place("_id", "_hash")
    bit = F.bitmap_bit_position(own).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    near = docs.join(F.broadcast(bitmaps), F.bitmap_bucket_number(own) == F.col("_bucket"))
    return near.where(F.getbit(byte, bit % 8) == 1).select(*docs.columns)


def near_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per document with the class of near duplicates that it belongs to.

    Returns the id, ``class_id`` (the smallest id of the class), ``class_size`` in
    documents, ``class_texts`` (different texts among them) and ``kept``, true for one
    document of each class.  Words are case-sensitive.  Texts with the same words are one
    text; null, empty and blank texts are one class; a text of under five words matches
    only the same words.  An empty table gives no rows.  Pairs at the threshold share a
    band with probability over 0.9999, and surer the more alike they are.
    """
    return _classed(docs, id_col, text_col, threshold).drop("_key", "_hash").withColumnRenamed("_id", id_col)


def _classed(docs: DataFrame, id_col: str, text_col: str, threshold: float) -> DataFrame:
    work = Workspace(docs.sparkSession, "near-dedup")
    docs = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_hash"), F.col(text_col).alias("_text"))
    id_type = docs.schema["_id"].dataType.simpleString()
    prints = work.store_from_texts(
        docs.mapInArrow(
            _fingerprints, f"_id {id_type}, _hash long, digest binary, signature binary, bands array<long>"
        ),
        "fingerprints",
    )
    source = F.min(F.struct(F.col("_id").isNull(), F.col("_id"), F.col("_hash"))).alias("source")
    texts = prints.groupBy("digest").agg(source, F.first("signature").alias("signature"), F.first("bands").alias("bands"))
    texts = work.store(texts.withColumn("node", F.monotonically_increasing_id()), "texts")

    # Each bucket ties its texts to one leader, another order in every band.
    banded = texts.select("node", F.posexplode("bands").alias("band", "key"))
    leaders = banded.groupBy("band", "key").agg(
        F.min(F.struct(F.xxhash64("node", "band").alias("order"), "node")).alias("leader"), F.count("*").alias("texts")
    )
    leaders = work.store(leaders.where("texts > 1").select("band", "key", F.col("leader.node").alias("b")), "leaders")
    ties = banded.join(leaders, ["band", "key"]).where("node <> b")
    ties = ties.groupBy(F.col("node").alias("a"), "b").agg(F.collect_list("key").alias("keys"))
    marks = texts.select("node", "signature")
    judged = ties.join(marks.toDF("a", "sa"), "a").join(marks.toDF("b", "sb"), "b")
    judged = work.store(judged.mapInArrow(_estimates, "a long, b long, alike double, keys array<long>"), "judged")
    held = judged.where(F.col("alike") >= LOOSE_ESTIMATE).select("a", "b")
    ties = work.store(held.unionByName(_ties_without_leader(judged, marks, work)).distinct(), "ties")
    leading = ties.select(F.col("b").alias("a"), "b").distinct()
    members = ties.unionByName(leading).select(F.col("a").alias("node"), F.col("b").alias("leader"))

    # Only candidates' texts are read again, one document for each text.
    wanted = members.select("node").distinct().join(texts, "node")
    wanted = work.store(wanted.select("node", F.col("source._id").alias("_from"), F.col("source._hash").alias("_as")), "wanted")
    chosen = _perhaps_among(docs, wanted).join(wanted, F.col("_id").eqNullSafe(F.col("_from")) & (F.col("_hash") == F.col("_as")))
    bags = work.store_from_texts(chosen.select("node", "_text").mapInArrow(_bags, "node long, bag binary").dropDuplicates(["node"]), "bags")
    sizes = members.join(bags.select("node", F.length("bag").alias("bytes")), "node")
    tiles = work.store(
        sizes.groupBy("leader").agg(F.ceil(F.sum("bytes") / TILE_BYTES).cast("int").alias("tiles")), "tiles"
    )
    tile = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    dealt = (
        members.join(tiles, "leader")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("leader", F.least(tile, "other").alias("i"), F.greatest(tile, "other").alias("j"), "node")
        .join(bags, "node")
    )

    def link(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        found = linked_texts([np.frombuffer(b, np.uint32) for b in table.column("bag").to_pylist()], threshold)
        first = np.arange(len(nodes))  # each class as a star around the text it was walked from
        for text, other in found:
            first[other] = first[text]
        joined = first != np.arange(len(nodes))
        return pa.table({"a": nodes[joined], "b": nodes[first[joined]]})

    links = dealt.groupBy("leader", "i", "j").applyInArrow(link, "a long, b long")
    classes = connected_components(links, work, "classes")

    named = prints.select("_id", "_hash", "digest").join(texts.select("digest", "node"), "digest")
    named = named.join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = work.store(named.select(F.monotonically_increasing_id().alias("_row"), "_id", "_hash", "node", "root"), "named")
    first = F.min(F.struct(F.col("_id").isNull(), F.col("_id"), F.col("_row"))).alias("first")
    per_text = named.groupBy("root", "node").agg(first, F.count("*").alias("copies"))
    summary = work.store(
        per_text.groupBy("root").agg(
            F.min("first").alias("first"), F.sum("copies").alias("class_size"), F.count("*").alias("class_texts")
        ),
        "summary",
    )
    return named.join(summary, "root").select(
        "_id",
        F.col("first._id").alias("class_id"),
        "class_size",
        "class_texts",
        (F.col("first._row") == F.col("_row")).alias("kept"),
        F.coalesce(F.col("_id").cast("string"), F.lit("")).alias("_key"),
        "_hash",
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents that stay when each class of near duplicates keeps one, with all columns."""
    return rows_named(docs, _classed(docs, id_col, text_col, threshold).where("kept"), id_col, text_col)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near duplicates among all documents, and which document of each stays."""
    return near_classes(read_documents(spark, data_dir))
