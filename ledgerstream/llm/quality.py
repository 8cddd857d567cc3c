"""Quality filtering by weakly supervised rules.

Each rule votes for or against a text or abstains.  How reliable each rule is follows
from how the rules agree over all documents, and a text is kept by its probability of
being good instead of by passing every rule.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .votes import fit_votes
from .workspace import Workspace, read_documents, text_slices

SYMBOLS = b"#*$%&|<>"
_NOT_LETTERS = (string.digits + string.punctuation + string.whitespace).encode()
_PUNCTUATION = string.punctuation.encode()
_PUNCTUATION_RUN = re.compile(b"[" + re.escape(string.punctuation).encode() + b"]{2,}")
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20


def repeated_words(ids: np.ndarray, distinct: int, window: int = WINDOW) -> int:
    """Words covered by runs of ``window`` words that occur at least twice."""
    if len(ids) <= window:
        return 0
    codes, most = ids, distinct
    for i in range(1, window):
        if most * distinct >= 1 << 62:  # renumber, so that codes stay exact
            found, codes = np.unique(codes, return_inverse=True)
            most = len(found)
        codes = codes[:-1] * distinct + ids[i:]
        most *= distinct
    found, codes, times = np.unique(codes, return_inverse=True, return_counts=True)
    if len(found) == len(codes):
        return 0
    again = np.flatnonzero(times[codes] > 1)
    edges = np.zeros(len(ids) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + window, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def measures(text: str) -> dict[str, int]:
    """Counts that the rules judge a text by."""
    data = text.encode()
    words = data.split()
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return {
        "n_bytes": sum(map(len, words)),
        "n_letters": len(data.translate(None, _NOT_LETTERS)),
        "n_runs": len(_PUNCTUATION_RUN.findall(data)),
        "n_bare": len(words) - len(data.translate(None, _PUNCTUATION).split()),
        "n_words": len(words),
        "word_chars": len(text) - len(data) + sum(map(len, words)),
        "n_symbols": sum(map(data.count, (SYMBOLS[i : i + 1] for i in range(len(SYMBOLS))))),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(ids, len(numbers)),
        "n_distinct": len(numbers),
        "n_upper": sum(map(bytes.isupper, words)),
        "n_ends": sum(w.endswith((b".", b"!", b"?", b'."', b".)")) for w in words),
    }


def _vote(value: float, good: tuple[float, float], bad: tuple[float, float]) -> str:
    """+ inside ``good``, - outside ``bad``, 0 between them."""
    return "+" if good[0] <= value <= good[1] else "0" if bad[0] <= value <= bad[1] else "-"


def rule_votes(m: dict[str, int]) -> str:
    """One vote per rule; shares are of a text's words or lines."""
    n = m["n_words"]
    if not n:
        return "-" + "0" * 10
    any_ = float("inf")
    return "".join(
        (
            _vote(n, (50, any_), (LEAST_WORDS, any_)),
            _vote(m["word_chars"] / n, (3, 11), (2, 16)),
            _vote(m["n_symbols"] / n, (0, 0.05), (0, 0.2)),
            _vote(m["n_letters"] / m["n_bytes"], (0.85, 1), (0.7, 1)),
            _vote(m["n_runs"] / n, (0, 0.05), (0, 0.3)),
            _vote(m["n_bare"] / n, (0, 0.05), (0, 0.2)),
            _vote(m["n_upper"] / n, (0, 0.1), (0, 0.4)),
            _vote(m["n_repeat_words"] / n, (0, 0.1), (0, 0.3)),
            _vote(m["n_dup_lines"] / m["n_lines"], (0, 0.1), (0, 0.4)) if m["n_lines"] > 2 else "0",
            _vote(m["n_ends"] / n, (0.01, 0.35), (0.002, 0.6)) if n >= 50 else "0",
            _vote(m["n_distinct"] / n, (0.25, 1), (0.1, 1)) if 50 <= n <= 5000 else "0",
        )
    )


#: A bad text is taken to break two rules in five, a good one hardly any, until the
#: votes over all texts say better.
TRUSTED_RULES = (0.6, 0.97)
#: The measures that are returned, in this order.
REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its counts, the rules' votes, and whether to keep it.

    ``base_failed`` marks texts under ten words or with over a fifth of their words in
    repeated runs; these go whatever the votes say.  The rest stay if the votes make a
    good text at least as likely as a bad one (``good``).  Null and empty texts have no
    words and fail.  An empty table gives no rows.
    """
    work = Workspace(docs.sparkSession, "quality")
    id_type = docs.schema[id_col].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            found = [measures(t or "") for t in batch.column(text_col).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(id_col),
                    *(pa.array([m[name] for m in found], pa.int64()) for name in REPORTED),
                    pa.array([rule_votes(m) for m in found]),
                ],
                names=[id_col, *REPORTED, "votes"],
            )

    schema = f"`{id_col}` {id_type}, {', '.join(f'{name} long' for name in REPORTED)}, votes string"
    measured = work.store(docs.select(id_col, text_col).mapInArrow(measure, schema), "measures")
    # At most one count per pattern of votes reaches the driver.
    counts = {r["votes"]: r["count"] for r in measured.groupBy("votes").count().collect()}
    good = fit_votes(counts, 0.8, TRUSTED_RULES).posterior(list(counts))
    table = docs.sparkSession.createDataFrame(
        [(p, float(g)) for p, g in zip(counts, good, strict=True)], "votes string, good double"
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    return (
        measured.join(F.broadcast(table), "votes")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("good") >= 0.5))
        .select(id_col, *REPORTED, "base_failed", "kept", "votes", "good")
    )


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_documents(spark, data_dir))
