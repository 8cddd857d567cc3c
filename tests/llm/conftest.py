"""Small made-up documents with the oddities that real corpora have."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string"


def words(seed: int, n: int, stems: str) -> str:
    """Made-up prose: n words of two or three of the given syllables, in lines."""
    draw = random.Random(seed)
    found = ["".join(draw.choices(stems.split(), k=draw.randint(2, 3))) for _ in range(n)]
    return "\n".join(" ".join(found[i : i + 12]) + "." for i in range(0, n, 12))


ENGLISH, GERMAN = "the ing tion er and ou sh", "ein sch ung der keit ver ich"


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    found = []
    for i in range(60):
        lang, stems = ("en", ENGLISH) if i % 3 else ("de", GERMAN)
        found.append((i, words(i, 40 + 5 * i, stems), lang, f"site{i % 4}"))
    base = found[50][1]
    edited = base.replace(base.split()[100], "changed", 1)
    found += [
        (100, base, "en", "site0"),  # an exact copy
        (101, "  " + base.replace("\n", " \t\n"), "en", "site1"),  # a copy but for white space, and longer
        (102, edited, "en", "site2"),  # a near copy
        (103, None, None, None),
        (104, "", "en", "site0"),
        (105, " \n\t ", "en", None),
        (106, "12345 --- 678", None, "site1"),
        (107, words(7, 9000, ENGLISH), "en", "site3"),  # over one block and one sequence
        (107, words(8, 9000, ENGLISH), "en", "site3"),  # the same id again
        (None, "No id here, but words.", "en", "site3"),
        (None, "No id here, but words.", "en", "site3"),  # a fully repeated row
        (108, "same " * 300, "en", "site0"),
        (109, "x" * 50_000, "en", "site1"),
    ]
    return [(i, t, lang, source, None if t is None else len(t), "clash", "clash") for i, t, lang, source in found]


@pytest.fixture(scope="session")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
