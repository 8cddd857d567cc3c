"""Language identification by compression.

For each language a zstandard raw-content dictionary holds excerpts of labelled texts.  A
text is compressed with each dictionary in turn, and the one that makes it smallest names
its language.  When two languages come out nearly equal, the text is rejected.  How near
that is, the labelled texts tell: each is compressed without its own part of the dictionary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .workspace import held_out, read_documents, text_slices, texts

#: What a dictionary is made of: excerpts of so many texts a language, so long at most.
SAMPLE_TEXTS = 128
EXCERPT_CHARS = 2000
#: Texts are compressed in pieces, so that the dictionary counts all along a long text.
PIECE_CHARS = 4096
#: Texts of each language that the margin is learned from.
MARGIN_TEXTS = 64
LEVEL = 3
UNKNOWN = "und"

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str) -> str:
    """The text's letters in lower case, with one space for anything between them."""
    return _NOT_LETTERS.sub(" ", text.lower()).strip()


def sample_excerpts(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_texts: int = SAMPLE_TEXTS,
    excerpt_chars: int = EXCERPT_CHARS,
) -> dict[str, list[bytes]]:
    """Different excerpts for each language, from a hash sample of its labelled texts.

    At most ``sample_texts`` excerpts of ``excerpt_chars`` reach the driver for each
    language.  Rows without a text or language teach nothing.
    """
    labelled = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not counts:
        return {}
    # The hash threshold leaves about twice the texts needed, wherever they lie.
    spread = float(1 << 32)
    draw = F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1 << 32)) / spread
    wanted = F.lit(False)
    for lang, count in counts.items():
        wanted = wanted | ((F.col(lang_col) == lang) & (draw < 2 * sample_texts / count))
    # A drawn place keeps headers that many texts share from filling the dictionary.
    places = F.greatest(F.char_length(text_col) - excerpt_chars, F.lit(0)) + 1
    place = (F.pmod(F.xxhash64(F.lit("place"), id_col, text_col), places) + 1).cast("int")
    ranked = labelled.where(wanted).select(
        F.col(lang_col).alias("lang"), draw.alias("draw"), F.substring(text_col, place, F.lit(excerpt_chars)).alias("excerpt")
    )
    chosen: dict[str, list[str]] = {lang: [] for lang in counts}
    for row in ranked.orderBy("draw", "excerpt").toLocalIterator():
        excerpts = chosen[row["lang"]]
        if len(excerpts) < sample_texts:
            excerpts.append(letters_only(row["excerpt"]))
    return {lang: [e.encode() for e in dict.fromkeys(excerpts)] for lang, excerpts in sorted(chosen.items())}


def learn_dictionaries(labelled: DataFrame, **options) -> dict[str, bytes]:
    """A dictionary for each language; ``options`` are those of ``sample_excerpts``."""
    return {lang: b" ".join(excerpts) for lang, excerpts in sample_excerpts(labelled, **options).items()}


def learn_languages(labelled: DataFrame, **options) -> tuple[dict[str, bytes], float]:
    """The dictionaries, and the margin below which a text is rejected."""
    excerpts = sample_excerpts(labelled, **options)
    return {lang: b" ".join(e) for lang, e in excerpts.items()}, learn_margin(excerpts)


def learn_margin(excerpts: dict[str, list[bytes]]) -> float:
    """Half the margin that 99 in 100 labelled texts reach in their own language.

    The margin is a share of the compressed size.  Each text is left out of its language's
    dictionary while it is compressed.  Texts taken for another language don't count.
    """
    packers = {lang: _compressor(b" ".join(e)) for lang, e in excerpts.items()}
    margins = []
    for lang, own in excerpts.items():
        for i, text in enumerate(own[:MARGIN_TEXTS]):
            others = [len(packer.compress(text)) for name, packer in packers.items() if name != lang]
            if text and others and len(own) > 1:
                size = len(_compressor(b" ".join(own[:i] + own[i + 1 :])).compress(text))
                margins.append(min(others) / size - 1)
    margins = [m for m in margins if m > 0]
    return float(np.quantile(margins, 0.01)) / 2 if margins else 0.0


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary or b" ", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False, write_dict_id=False)


class LanguageModel:
    """Tells languages apart by their dictionaries."""

    def __init__(self, dictionaries: dict[str, bytes], least_margin: float = 0.0):
        self.names = sorted(dictionaries)
        self.packers = [_compressor(dictionaries[name]) for name in self.names]
        self.least_margin = least_margin

    def predict(self, text: str) -> tuple[str, float, bool]:
        """The language, the score, and whether the text is rejected."""
        text = letters_only(text)
        # Superscripts, fractions and circled numbers count as word characters, but not as letters.
        if not self.names or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        pieces = [text[i : i + PIECE_CHARS].encode() for i in range(0, len(text), PIECE_CHARS)]
        sizes = [sum(len(p.compress(piece)) for piece in pieces) for p in self.packers]
        best = min(sizes)
        following = sorted(sizes)[1] if len(sizes) > 1 else 2 * best
        more = following - best
        return self.names[sizes.index(best)], 1 / (1 + 2.0 ** -min(more, 60)), more <= self.least_margin * best


def identify_language(
    docs: DataFrame,
    dictionaries: dict[str, bytes],
    id_col: str = "doc_id",
    text_col: str = "text",
    least_margin: float = 0.0,
) -> DataFrame:
    """One row per document: its language, a score from 0 to 1, and whether it is rejected.

    ``score`` rises from 0.5, when the two best languages tie (the first by name wins),
    towards 1.  A null text, or one without a letter, is ``und`` with score 0 and
    rejected, as is one whose next language needs at most the share ``least_margin`` more
    bytes than the best.  With one language learned, every text with a letter is of that language.
    Columns besides the id and text are not read.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(dictionaries, least_margin)
        for batch in text_slices(batches, text_col):
            lang, score, rejected = zip(*map(model.predict, texts(batch, text_col)), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array(lang, pa.string()), pa.array(score), pa.array(rejected)],
                names=[id_col, "lang_pred", "score", "rejected"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        predict, f"`{id_col}` {id_type}, lang_pred string, score double, rejected boolean"
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text", least_margin: float = 0.0
) -> DataFrame:
    """The documents whose language can be told, with all columns."""

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(dictionaries, least_margin)
        for batch in text_slices(batches, text_col):
            yield batch.filter(pa.array([not model.predict(t)[2] for t in texts(batch, text_col)]))

    return docs.mapInArrow(identified, docs.schema)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_documents(spark, data_dir)
    out = held_out("doc_id", 5, 0)
    dictionaries, least_margin = learn_languages(docs.where(~out))
    found = identify_language(docs, dictionaries, least_margin=least_margin)
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score", "rejected")
