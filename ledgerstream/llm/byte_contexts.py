"""Prediction by partial matching over the bytes of texts read as words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Bytes of context.  A context and the byte after it fit one integer.
ORDER = 5
WORD_END, TEXT_END = b" ", b"\n"


def word_windows(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the words with the ``ORDER`` bytes before it, as integers, and where words start.

    A word is read after a blank and ends with one; the empty word stands for the text's
    end.  What precedes the blank is left open, as zeros.
    """
    before = b"\0" * (ORDER - 1) + WORD_END
    data = np.frombuffer(b"".join(before + (w + WORD_END if w else TEXT_END) for w in words), np.uint8).astype(np.int64)
    sizes = np.array([len(w) + 1 if w else 1 for w in words], np.int64)
    starts = np.cumsum(sizes) - sizes
    at = np.arange(int(sizes.sum())) + np.repeat(ORDER * np.arange(1, len(words) + 1), sizes)
    windows = np.zeros(len(at), np.int64)
    for back in range(ORDER, -1, -1):
        windows = windows << 8 | data[at - back]
    return windows, starts


class WordContexts(NamedTuple):
    """What words bring to the windows of the texts that they make up."""

    #: Windows that lie inside a word, and the word of each.
    inner: np.ndarray
    inner_word: np.ndarray
    #: For each word its first windows, which the word before completes; -1 past its end.
    heads: np.ndarray
    #: For each word its last bytes, as the next word's context; 0 for a text's end.
    tails: np.ndarray


def word_contexts(words: list[bytes]) -> WordContexts:
    windows, starts = word_windows(words)
    sizes = np.diff(np.append(starts, len(windows)))
    word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
    place = np.arange(len(windows)) - starts[word]
    inside = place >= ORDER - 1
    heads = np.full((len(words), ORDER - 1), -1, np.int64)
    heads[word[~inside], place[~inside]] = windows[~inside]
    last = windows[starts + sizes - 1]
    tails = np.where(last & 255 == TEXT_END[0], 0, last >> 8 & (1 << 8 * (ORDER - 1)) - 1)
    return WordContexts(windows[inside], word[inside], heads, tails)


def joined_windows(heads: np.ndarray, tails: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The first windows of each word of a text, with the end of the word before in them.

    ``ids`` are places in ``heads`` and ``tails``, of one text or of several with their
    ends.  One row for each word; -1 past a word's end.
    """
    before = np.zeros(len(ids), np.int64)
    before[1:] = tails[ids[:-1]]
    shifts = 8 * np.arange(2, ORDER + 1)
    return heads[ids] | before[:, None] << shifts & (1 << 8 * (ORDER + 1)) - 1


def summed(windows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different windows in order, and the sum of the counts of each."""
    order = np.argsort(windows)
    windows = windows[order]
    first = np.flatnonzero(np.diff(windows, prepend=-1))
    return windows[first], np.add.reduceat(counts[order], first)


def counted(windows: np.ndarray, trained: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different windows of some words in order, and how many belong to trained words."""
    there = windows >= 0
    marked = np.sort((windows << 1 | trained[:, None])[there])
    first = np.flatnonzero(np.diff(marked >> 1, prepend=-1))
    return marked[first] >> 1, np.add.reduceat(marked & 1, first)


def looked_up(known: np.ndarray, values: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The value of each window; all are known.  Windows are asked in order, which is much faster."""
    result = np.empty(len(windows), values.dtype)
    for at in range(0, len(windows), 1 << 16):
        part = windows[at : at + (1 << 16)]
        # A window has 48 bits, which leaves 16 for its place.
        place = (np.sort(part.astype(np.uint64) << 16 | np.arange(len(part), dtype=np.uint64)) & 0xFFFF).astype(np.int64)
        result[at + place] = values[np.searchsorted(known, part[place])]
    return result


class ContextTrie:
    """How often each byte follows each context of 0 to ``ORDER`` bytes, as sorted arrays.

    A byte is looked for under the longest known context.  If it never followed there,
    the escape probability is charged and the next shorter context asked, in which all
    bytes already ruled out are excluded.  Each different byte seen under a context counts
    half a time for it and half a time for the escape.

    A trie may take the levels of its shortest contexts from another one.  The windows then
    only need to be complete for each longer context that they have.
    """

    def __init__(self, windows: np.ndarray, counts: np.ndarray, longest: int = ORDER, shorter: ContextTrie | None = None):
        self.levels = [] if shorter is None else list(shorter.levels)
        for order in range(len(self.levels), longest + 1):
            seen, at = np.unique(windows & (1 << 8 * (order + 1)) - 1, return_inverse=True)
            times = np.bincount(at, counts, minlength=len(seen))
            contexts, first = np.unique(seen >> 8, return_index=True)
            if len(seen):
                total, kinds = np.add.reduceat(times, first), np.diff(np.append(first, len(seen)))
            else:
                total, kinds = np.zeros(0), np.zeros(0, np.int64)
            # How often the bytes known here follow the next shorter context.
            below = np.zeros(len(seen))
            if order and len(seen):
                shorter_seen, shorter_times = self.levels[-1][:2]
                below = shorter_times[np.searchsorted(shorter_seen, seen & (1 << 8 * order) - 1)]
            excluded = np.add.reduceat(below, first) if len(seen) else below
            self.levels.append((seen, times, contexts, total, kinds, excluded))

    def log_chances(self, windows: np.ndarray) -> np.ndarray:
        """log10 of the probability of each window's last byte after the bytes before it."""
        result = np.zeros(len(windows))
        left = np.arange(len(windows))
        excluded, ruled_out = np.zeros(len(windows)), np.zeros(len(windows))
        for order in reversed(range(len(self.levels))):
            seen, times, contexts, total, kinds, below = self.levels[order]
            if not len(seen) or not len(left):
                continue
            symbol = windows[left] & (1 << 8 * (order + 1)) - 1
            context = np.minimum(np.searchsorted(contexts, symbol >> 8), len(contexts) - 1)
            known = contexts[context] == symbol >> 8
            mass, new = total[context] - excluded[left], kinds[context] - ruled_out[left]
            open_ = known & (new > 0)
            place = np.minimum(np.searchsorted(seen, symbol), len(seen) - 1)
            hit = open_ & (seen[place] == symbol)
            result[left[hit]] += np.log10((times[place[hit]] - 0.5) / mass[hit])
            escaped = open_ & ~hit
            result[left[escaped]] += np.log10(0.5 * new[escaped] / mass[escaped])
            excluded[left[known]], ruled_out[left[known]] = below[context[known]], kinds[context[known]]
            left = left[~hit]
        result[left] -= np.log10(np.maximum(256 - ruled_out[left], 1))
        return result
