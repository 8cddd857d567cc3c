"""Spelling variants: words of a corpus that differ by one letter, led to their common form.

The vocabulary is searched with an FM-index in both directions.  If two words differ by one
letter, one half of the searched word stands unchanged at the same end of the other.  So a
search matches one half exactly and then reads on over the rest, allowing one error; a second
search does the same from the other end.

For each direction the vocabulary is sorted by the end where searches begin and cut into
parts of a bounded size, each with an index of its own.  A word is looked up in the one or
few parts that hold words with the half it matches first, so neither an index nor its work
grows with the corpus.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .workspace import Workspace, text_slices, texts

MIN_LETTERS = 6  # of a word in the vocabulary
MIN_COUNT = 5
DOMINANCE = 5  # how many times as frequent a word's form must be
PART_WORDS = 20_000
SEARCHED_AT_ONCE = 4096

# Latin-1 has one byte for each letter of words.  A-Z turn to lower case, À-ÿ stay, the rest parts words.
_LETTERS = bytes(
    i + 32 if 65 <= i <= 90 else i if 97 <= i <= 122 or i >= 0xC0 else 32 for i in range(256)
)


def letter_runs(text: str) -> list[bytes]:
    """The longest runs of A-Z, a-z and À-ÿ of a text, in Latin-1 with A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split(b" ")


def count_words(docs: DataFrame, text_col: str, min_letters: int, max_held: int = 500_000) -> DataFrame:
    """(word, n) of the words of at least ``min_letters`` letters; each task adds up its own first."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def counts() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in held]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        for batch in text_slices(batches, text_col):
            for text in texts(batch, text_col):
                held.update(w for w in letter_runs(text) if len(w) >= min_letters)
            if len(held) > max_held:
                yield counts()
                held.clear()
        yield counts()

    partial = docs.select(text_col).mapInArrow(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


class FMIndex:
    """Finds words by reading them from their last letter to their first.

    The words lie one after the other with a 0 before each and after the last.  An interval
    of ranks stands for all suffixes that begin with what was read so far.
    """

    def __init__(self, words: list[bytes]):
        text = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8).astype(np.int64)
        self.size = len(text)
        order = _suffix_order(text)
        before = text[order - 1]
        self.letters = np.unique(text)[1:]
        # Sorted by letter and rank, an entry's place is the rank of its suffix with that letter in front.
        self.steps = np.sort(before * (self.size + 1) + np.arange(self.size))
        # The suffixes that begin with a 0 come first: these ranks lead to words.
        self.words = np.cumsum(text == 0)[order[: len(words) + 1]] - 1

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals with one more letter in front."""
        first = letter * (self.size + 1)
        return np.searchsorted(self.steps, first + low), np.searchsorted(self.steps, first + high)

    def one_off(self, queries: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) that differ by one letter left of the query's last half.

        A pair can come more than once.
        """
        lengths = np.array([len(q) for q in queries], np.int64)
        starts = np.cumsum(lengths) - lengths
        letters = np.frombuffer(b"".join(queries), np.uint8).astype(np.int64)
        query = np.arange(len(queries))
        low, high = self.extend(np.zeros(len(queries), np.int64), np.zeros_like(query), np.full_like(query, self.size))
        exact = (query, lengths.copy(), low, high)  # query, letters still to read, interval
        changed = tuple(np.zeros(0, np.int64) for _ in range(4))
        found = []
        while len(exact[0]) or len(changed[0]):
            query, left, low, high = changed
            done = left == 0
            if done.any():
                low_word, high_word = self.extend(np.zeros(done.sum(), np.int64), low[done], high[done])
                hit = high_word > low_word
                found.append((query[done][hit], self.words[low_word[hit]]))
            changed = self._read(tuple(part[~done] for part in changed), starts, letters)

            query, left, low, high = exact
            free = left <= lengths[query] - lengths[query] // 2
            changed = _joined(changed, *self._errors(tuple(part[free] for part in exact), starts, letters))
            exact = self._read(tuple(part[left > 0] for part in exact), starts, letters)
        return _joined((np.zeros(0, np.int64), np.zeros(0, np.int64)), *found)

    def _read(self, states, starts, letters):
        """The states after the next letter of their queries, if any word has it."""
        query, left, low, high = states
        low, high = self.extend(letters[starts[query] + left - 1], low, high)
        alive = high > low
        return query[alive], left[alive] - 1, low[alive], high[alive]

    def _errors(self, states, starts, letters):
        """The states after one error: a letter missing, replaced or added in the word found."""
        query, left, low, high = states
        more = left > 0
        missing = (query[more], left[more] - 1, low[more], high[more])
        n = len(self.letters)
        query, left, low, high = (np.repeat(part, n) for part in states)
        letter = np.tile(self.letters, len(states[0]))
        low, high = self.extend(letter, low, high)
        alive = high > low
        query, left, low, high, letter = query[alive], left[alive], low[alive], high[alive], letter[alive]
        other = (left > 0) & (letters[starts[query] + np.maximum(left, 1) - 1] != letter)
        replaced = (query[other], left[other] - 1, low[other], high[other])
        return missing, replaced, (query, left, low, high)


def _joined(*states):
    return tuple(np.concatenate(part) for part in zip(*states, strict=True))


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Where the suffixes of a text begin, in sorted order, by doubling the length compared."""
    rank, length = text, 1
    while True:
        following = np.full(len(text), -1, np.int64)
        following[:-length] = rank[length:]
        key = rank * (len(text) + 257) + following + 1
        order = np.argsort(key, kind="stable")
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.append(0, np.diff(key[order]) != 0))
        length *= 2
        if rank[order[-1]] == len(text) - 1 or length >= len(text):
            return order


def _searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search one part of the vocabulary, given its words and the ones looked up there."""
    table = pa.Table.from_batches(batches)
    backwards = table.column("backwards")[0].as_py()
    words, counts, indexed = (table.column(c).to_pylist() for c in ("word", "n", "indexed"))
    coded = [w.encode("latin-1")[:: -1 if backwards else 1] for w in words]
    inside = [i for i, known in enumerate(indexed) if known]
    sought = [i for i, known in enumerate(indexed) if not known]
    if not inside:
        return
    index = FMIndex([coded[i] for i in inside])
    for start in range(0, len(sought), SEARCHED_AT_ONCE):
        group = sought[start : start + SEARCHED_AT_ONCE]
        pairs = np.unique(np.stack(index.one_off([coded[i] for i in group]), 1), axis=0).tolist()
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([words[group[q]] for q, _ in pairs], pa.string()),
                pa.array([words[inside[w]] for _, w in pairs], pa.string()),
                pa.array([counts[inside[w]] for _, w in pairs], pa.int64()),
            ],
            ["word", "near", "near_n"],
        )


def _parts(vocabulary: DataFrame, backwards: bool, part_words: int, work: Workspace) -> DataFrame:
    """The vocabulary cut into parts, and beside each part the words to look up in it."""
    name = "backwards" if backwards else "forwards"
    # A search begins at a word's last letter, or read backwards at its first.
    key = F.col("word") if backwards else F.reverse("word")
    parts = 1 + vocabulary.count() // part_words
    sorted_words = vocabulary.withColumn("key", key).repartitionByRange(parts, "key")
    cut = work.store(sorted_words.withColumn("part", F.spark_partition_id()), f"parts-{name}")
    # One row for each part, as for Spark's own range partitions.
    firsts = sorted((r["first"], r["part"]) for r in cut.groupBy("part").agg(F.min("key").alias("first")).collect())
    borders, numbers = [f for f, _ in firsts], [p for _, p in firsts]

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, whole in enumerate(batch.column("key").to_pylist()):
                half = whole[: len(whole) // 2]
                # All words that begin with this half lie from here up to the next greater half.
                first = max(0, bisect.bisect_right(borders, half) - 1)
                last = bisect.bisect_left(borders, half + "\U0010ffff")
                rows += [row] * (last - first)
                found += numbers[first:last]
            picked = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [picked.column("word"), picked.column("n"), pa.array(found, pa.int32())], ["word", "n", "part"]
            )

    sought = cut.select("word", "n", "key").mapInArrow(route, "word string, n long, part int")
    both = cut.select("word", "n", "part", F.lit(True).alias("indexed")).unionByName(sought.withColumn("indexed", F.lit(False)))
    return both.withColumn("backwards", F.lit(backwards))


def near_words(vocabulary: DataFrame, work: Workspace, part_words: int = PART_WORDS) -> DataFrame:
    """(word, near, near_n) for all words of (word, n) that differ by one letter, each way."""
    parts = _parts(vocabulary, False, part_words, work).unionByName(_parts(vocabulary, True, part_words, work))
    found = parts.groupBy("part", "backwards").applyInArrow(
        lambda table: pa.Table.from_batches(_searched(table.to_batches()), NEAR), "word string, near string, near_n long"
    )
    return found.distinct()  # an error between the halves is found from both ends


NEAR = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])


def _with_roots(forms: DataFrame, work: Workspace) -> DataFrame:
    """Add ``root``, the last word when forms are followed.

    Each round doubles how far a word looks.  Forms are ever more frequent, so the way ends.
    """
    current = work.store(forms.withColumn("root", F.coalesce("form", "word")), "roots-0")
    step = 0
    while True:
        step += 1
        leading = current.select(F.col("word").alias("_via"), F.col("root").alias("_next")).where("_via <> _next")
        turned = current.join(leading, F.col("root") == F.col("_via"), "left")
        moved = turned.withColumn("_moved", F.col("_next").isNotNull()).withColumn("root", F.coalesce("_next", "root"))
        following = work.store(moved.drop("_via", "_next"), f"roots-{step}")
        if following.where("_moved").isEmpty():
            return following.drop("_moved")
        current = following.drop("_moved")


def spelling_variants(
    docs: DataFrame,
    text_col: str = "text",
    min_letters: int = MIN_LETTERS,
    min_count: int = MIN_COUNT,
    dominance: int = DOMINANCE,
    part_words: int = PART_WORDS,
) -> DataFrame:
    """Each word of the vocabulary with the form that it is a variant of.

    Words are the longest runs of A-Z, a-z and À-ÿ, with A-Z in lower case, that have at
    least ``min_letters`` letters and occur ``min_count`` times in all texts.  Two words are
    near if one letter inserted, deleted or replaced makes one the other.  A word's ``form``
    is its most frequent near word (the first in code-point order among equals), if that is
    at least ``dominance`` times as frequent, and else null; ``root`` is where forms lead in
    the end, or the word itself.

    Returns word, form, root, n, n_near and form_n.  Null and empty texts have no words,
    repeated rows count each time, and an empty table gives no rows.  Other columns of
    ``docs`` are not read.
    """
    if min_letters < 2:
        raise ValueError("words of one letter have no half to match")
    work = Workspace(docs.sparkSession, "spelling")
    counted = count_words(docs.select(F.col(text_col).alias("text")), "text", min_letters)
    vocabulary = work.store(counted.where(F.col("n") >= min_count), "vocabulary")
    near = near_words(vocabulary, work, part_words)
    # The greatest count first, then the least word.
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best")
    )
    dominant = -F.col("best.minus") >= dominance * F.col("n")
    forms = vocabulary.join(best, "word", "left").select(
        "word",
        F.when(dominant, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(dominant, -F.col("best.minus")).alias("form_n"),
    )
    return _with_roots(forms, work).select("word", "form", "root", "n", "n_near", "form_n")
