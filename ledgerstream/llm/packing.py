"""Best-fit packing of tokenised documents into fixed-length sequences.

Documents are tokenised where they lie, and only longer ones than a sequence are cut.
Which lengths share a sequence depends on nothing but how many pieces there are of each
length, at most one number per length.  The best-two-fit rule works on these counts: it
fills a sequence greedily with the longest pieces that fit, then replaces its smallest
piece by two others that fill the gap more tightly, and repeats that filling for as long
as the counts last.  Each piece then finds its place by its rank among the pieces of its
length, so neither documents nor ids pass through one task.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .workspace import Workspace, read_documents, running_start, text_slices, utf8_texts

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Words in each of a worker's two stores, about 150 bytes each.
CACHED_WORDS = 250_000
#: Bytes of text split into words at once; the words take some ten times as much memory.
SPLIT_BYTES = 1 << 20
PUNCTUATION = string.punctuation.encode()


class WordTokenizer:
    """Token ids of texts under a tokenizer that splits at white space and before punctuation.

    Each word is encoded without its closing punctuation, and its ids kept as
    little-endian 32-bit integers, so a text's ids are the joined ids of its words.  When
    the store of words is full, it becomes the older one; words used again are copied from it.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def encode(self, texts: list[bytes]) -> list[bytes]:
        # Lower-casing ASCII first changes no id, as the vocabulary is lower case, except
        # in the names of special tokens, which begin with "<|".
        split = [(t if b"<|" in t else t.lower()).split() for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.older, self.known = self.known, {}
        known, older = self.known, self.older
        new = set().union(*split).difference(known)
        again = [word for word in new if word in older]
        known.update(zip(again, map(older.__getitem__, again), strict=True))
        whole, closed = set(), []
        for word in new.difference(again):
            stem = word.rstrip(PUNCTUATION)
            if len(stem) < len(word) and stem[-1:].isalnum() and b"<|" not in word:
                closed.append((word, stem, word[len(stem) :]))
            else:
                whole.add(word)
        self._learn(list(whole.union(*(parts[1:] for parts in closed)).difference(known)))
        for word, stem, end in closed:
            known[word] = known[stem] + known[end]
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def _learn(self, words: list[bytes]) -> None:
        """Encode words of letters together, which is faster, and others one by one."""
        letters, others = [], []
        for word in words:
            (letters if word.decode().isalpha() else others).append(word)
        for start in range(0, len(letters), 1000):
            part = letters[start : start + 1000]
            ids = np.array(self._ids([b" ".join(part)])[0], "<u4")
            ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
            if len(ends) == len(part):
                self._keep(part, ids.tobytes(), [0, *ends.tolist()])
            else:  # a letter that the tokenizer takes for something else, or no marks at words' ends
                others += part
        for start in range(0, len(others), 10_000):
            part = others[start : start + 10_000]
            ids = self._ids(part)
            joined = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
            self._keep(part, joined, [4 * n for n in accumulate(map(len, ids), initial=0)])

    def _ids(self, texts: list[bytes]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]

    def _keep(self, words: list[bytes], joined: bytes, cuts: list[int]) -> None:
        self.known.update(zip(words, (joined[a:b] for a, b in pairwise(cuts)), strict=True))


@lru_cache(maxsize=1)
def worker_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, which keeps the words it knows from task to task."""
    return WordTokenizer(path)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, sequence_tokens: int) -> DataFrame:
    """Each document's ids with an end id, cut into pieces: id, piece, start, length, ids_crc32."""
    end, step = np.array([END_ID], "<u4").tobytes(), 4 * sequence_tokens
    id_type = docs.schema[id_col].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(tokenizer_path)
        for batch in text_slices(batches, text_col, SPLIT_BYTES):
            rows, cut = [], []
            for i, ids in enumerate(tokenizer.encode(utf8_texts(batch, text_col))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append(i)
                    cut.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            piece, start, length, crc = zip(*cut, strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(id_col).take(pa.array(rows, pa.int32())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(crc, pa.int64()),
                ],
                names=["_id", "piece", "start", "length", "ids_crc32"],
            )

    schema = f"_id {id_type}, piece int, start long, length long, ids_crc32 long"
    return docs.select(id_col, text_col).mapInArrow(pieces, schema)


def best_two_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """Fill sequences from ``counts[length]`` pieces; returns (how many, their lengths).

    Greedy filling takes the longest piece that fits the gap.  Then the smallest piece
    is exchanged for the two pieces left over that fill its place and the gap best, if
    they fill more of it than the piece did.
    """
    left = counts.astype(np.int64).copy()
    lengths = np.arange(capacity + 1)
    fills = []

    def longest_upto() -> np.ndarray:
        return np.maximum.accumulate(np.where(left > 0, lengths, 0))

    fit = longest_upto()
    while fit[capacity]:
        taken: list[int] = []
        gap = capacity
        while gap and (piece := int(fit[gap])):
            taken.append(piece)
            gap -= piece
            left[piece] -= 1
            if not left[piece]:
                fit = longest_upto()
        if gap and len(taken) > 1:
            smallest = taken[-1]
            room = gap + smallest
            first = np.flatnonzero(left[: room + 1] > 0)
            second = fit[room - first]
            alone = (second == first) & (left[first] < 2)
            second[alone] = fit[first[alone] - 1]
            both = np.where(second > 0, first + second, 0)
            if both.size and both.max() > smallest:
                best = int(both.argmax())
                pair = sorted((int(first[best]), int(second[best])), reverse=True)
                left[smallest] += 1
                taken[-1:] = pair
                for piece in pair:
                    left[piece] -= 1
                fit = longest_upto()
        uses = np.bincount(taken, minlength=capacity + 1)
        used = np.flatnonzero(uses)
        more = int((left[used] // uses[used]).min())
        if more:
            left[used] -= more * uses[used]
            fit = longest_upto()
        fills.append((1 + more, taken))
    return fills


def _places(fills: list[tuple[int, list[int]]], capacity: int) -> dict[str, np.ndarray]:
    """For runs of ranks within a length: the first sequence, the place in it, pieces per sequence."""
    next_rank = np.zeros(capacity + 1, np.int64)
    sequence, runs = 0, []
    for times, taken in fills:
        offset = 0
        for length in dict.fromkeys(taken):
            each = taken.count(length)
            runs.append((length, next_rank[length], sequence, offset, each))
            next_rank[length] += times * each
            offset += each * length
        sequence += times
    runs.sort()
    columns = np.array(runs, np.int64).reshape(-1, 5).T
    return dict(zip(("length", "rank", "sequence", "offset", "each"), columns, strict=True))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack all documents into as few sequences of ``sequence_tokens`` as the rule finds.

    Returns a row per piece: the id, ``piece`` (from 0), ``start`` in the document's ids,
    ``length``, ``ids_crc32`` of the ids, ``sequence_id`` and ``offset`` there.  Sequences
    are filled without gaps from offset 0.  A null or empty text has its end id alone;
    repeated rows are packed as often as they occur; an empty table gives no rows.

    The driver handles one count per length and the patterns found from them, whatever
    the number of documents.
    """
    work = Workspace(docs.sparkSession, "packing")
    pieces = work.store_from_texts(tokenized_pieces(docs, tokenizer_path, id_col, text_col, sequence_tokens), "pieces")
    counts = np.zeros(sequence_tokens + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        counts[length] = count
    runs = _places(best_two_fit(counts, sequence_tokens), sequence_tokens)
    ranked = running_start(
        pieces.withColumn("_one", F.lit(1)), ["length"], "_one", ["_id", "piece", "start", "ids_crc32"], "rank"
    ).drop("_one")
    shared = docs.sparkSession.sparkContext.broadcast(runs)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = shared.value
        most = int(run["rank"].max(initial=0)) + 1
        starts = run["length"] * most + run["rank"]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(starts, length * most + np.minimum(rank, most - 1), side="right") - 1
            nth = rank - run["rank"][at]
            sequence = run["sequence"][at] + nth // run["each"][at]
            offset = run["offset"][at] + nth % run["each"][at] * length
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    columns = ["_id", "piece", "start", "length", "ids_crc32", "rank"]
    ranked = ranked.select(*columns)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.drop("rank").schema)
    placed = ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")
    return placed.withColumnRenamed("_id", id_col)


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences with the public 49k word vocabulary."""
    return pack_documents(read_documents(spark, data_dir), default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
