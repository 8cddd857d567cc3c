"""Personal data in texts, by weakly supervised span classification.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers.  Loose ones
add candidates such as spelled-out addresses and numbers in national formats.  Regex,
gazetteer and context labelers vote on every candidate; expectation-maximisation over all
of them estimates how far each labeler can be trusted, and a final classifier, trained on
those posteriors, decides about the loose candidates.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .spans import Span, listed, listed_digest
from .votes import fit_votes
from .workspace import Workspace, read_documents, text_slices, texts

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

# Candidates that only the vote can admit.
_SPELLED_EMAIL = re.compile(
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{2,64} ?[\[(]? ?\b(?:at|AT)\b ?[\])]? ?[A-Za-z0-9-]{2,63}"
    r"(?: ?[\[(]? ?\b(?:dot|DOT)\b ?[\])]? ?[A-Za-z0-9-]{2,63})+"
)
_SPLIT_IP = re.compile(r"(?<![0-9.])[0-9]{1,3}(?:(?:\[\.\]|\(\.\)| dot )[0-9]{1,3}){3}(?![0-9])")
_NATIONAL_PHONE = re.compile(r"(?<![0-9A-Za-z+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9A-Za-z-])")

#: Gazetteers: top-level domains, and the first digits of card issuers.
TOP_LEVEL_DOMAINS = frozenset("com org net edu gov io info biz de fr es uk eu it nl us ca au in jp cn br ru ch at be".split())
CARD_PREFIXES = ("4", "34", "37", "51", "52", "53", "54", "55", "6011", "65")
#: Words shortly before a span that speak for a kind; those of the other kinds speak against it.
CONTEXT = {
    "email": ("mail", "contact", "write to", "reach", "address"),
    "ip": ("ip", "server", "host", "login from", "address"),
    "card": ("card", "visa", "mastercard", "payment", "pay with"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "whatsapp"),
}
CONTEXT_CHARS = 30
#: How far labelers keep the trust they start with; few of them speak about each candidate.
ANCHOR = 0.5


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """Leftmost matches of each kind that don't overlap and pass the kind's check."""
    found: list[Span] = []
    free = 0  # where the next address may begin
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        before = text[max(free, text.rfind("@", free, m.start()) + 1) : m.start()]
        if local := len(before) - len(before.rstrip(_LOCAL)):
            found.append((m.start() - local, 0, m.end()))
            free = m.end()
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return found


def loose_spans(text: str) -> list[Span]:
    """Further candidates, to be voted on."""
    found = []
    if " dot " in text or "dot]" in text or "dot)" in text or "DOT" in text:
        found += [(m.start(), 0, m.end()) for m in _SPELLED_EMAIL.finditer(text)]
    if "[.]" in text or "(.)" in text or " dot " in text:
        found += [(m.start(), 1, m.end()) for m in _SPLIT_IP.finditer(text)]
    found += [(m.start(), 3, m.end()) for m in _NATIONAL_PHONE.finditer(text)]
    return found


def labeler_votes(text: str, span: Span, strict: bool) -> str:
    """Votes of the strict pattern, the digits, the gazetteer, the context, and the borders.

    What any span of its kind must have is no sign that it is one, so those labelers vote
    against a span without it and else abstain.
    """
    start, kind, end = span
    found = text[start:end]
    digits = _NOT_DIGITS.sub("", found)
    before = text[max(0, start - CONTEXT_CHARS) : start].lower()
    if kind == 0:
        known = "+" if re.split(r"[^A-Za-z0-9-]+", found)[-1].lower() in TOP_LEVEL_DOMAINS else "-"
        shape = "0" if 6 <= len(found) <= 80 else "-"
    elif kind == 1:
        parts = [int(p[:9]) for p in re.findall("[0-9]+", found)]
        known = "0" if parts[0] not in (0, 127) and parts[0] < 240 else "-"
        shape = "+" if all(p <= 255 for p in parts) else "-"
    elif kind == 2:
        known, shape = "+" if digits.startswith(CARD_PREFIXES) else "-", "+" if len(digits) in (15, 16) else "0"
    else:
        known, shape = "+" if found.startswith(("+", "(")) else "0", "0" if 9 <= len(digits) <= 13 else "-"
    own = any(word in before for word in CONTEXT[KINDS[kind]])
    border = text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
    return "".join(("+" if strict else "0", shape, known, "+" if own else "-", "-" if border else "0"))


def _design(patterns: list[tuple[int, str]]) -> np.ndarray:
    """Classifier inputs: the kind, each labeler's vote, and a constant."""
    kinds = np.eye(len(KINDS))[[kind for kind, _ in patterns]]
    votes = np.array([["-0+".index(v) - 1 for v in p] for _, p in patterns], float)
    return np.hstack([kinds, votes, np.ones((len(patterns), 1))])


def train_classifier(counts: dict[tuple[int, str], int]) -> dict[tuple[int, str], float]:
    """The probability of being personal data, for every (kind, votes) that occurs.

    Labelers are estimated for each kind by expectation-maximisation, apart for what the
    strict patterns find: among those nearly all are personal data, which says nothing about
    the loose candidates.  A logistic classifier over all kinds then learns the posteriors,
    weighted by how often each pattern occurs, which carries over what rare patterns can't
    tell by themselves.
    """
    patterns = sorted(counts)
    if not patterns:
        return {}
    target = np.zeros(len(patterns))
    for group in {(kind, votes[0]) for kind, votes in patterns}:
        own = [i for i, (kind, votes) in enumerate(patterns) if (kind, votes[0]) == group]
        votes = {patterns[i][1]: counts[patterns[i]] for i in own}
        target[own] = fit_votes(votes, anchor=ANCHOR, smoothing=0.01).posterior(list(votes))
    inputs, weight = _design(patterns), np.array([counts[p] for p in patterns], float)
    weight /= weight.sum()
    factors = np.zeros(inputs.shape[1])
    for _ in range(50):  # Newton steps with a small ridge
        chance = 1 / (1 + np.exp(-np.clip(inputs @ factors, -30, 30)))
        slope = inputs.T @ (weight * (chance - target)) + 1e-3 * factors
        bend = (inputs * (weight * chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(len(factors))
        factors -= np.linalg.solve(bend, slope)
    chance = 1 / (1 + np.exp(-np.clip(inputs @ factors, -30, 30)))
    return dict(zip(patterns, chance.tolist(), strict=True))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its personal data by kind.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count what the strict patterns find,
    and ``base_sha256`` is the digest of its listing.  ``spans`` lists these and the loose
    candidates that the classifier takes for personal data, ``n_more`` of them.  A null
    text counts as empty and has none; repeated rows give a row each, and an empty table none.
    """
    work = Workspace(docs.sparkSession, "personal-data")
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            rows = []
            for text in texts(batch, text_col):
                strict = strict_spans(text)
                kinds = [kind for _, kind, _ in strict]
                taken = [(s, e) for s, _, e in strict]
                loose = [c for c in loose_spans(text) if all(c[2] <= s or e <= c[0] for s, e in taken)]
                rows.append(
                    (
                        *map(kinds.count, range(4)),
                        listed_digest(strict, KINDS),
                        [(*s, labeler_votes(text, s, True), True) for s in sorted(strict)]
                        + [(*s, labeler_votes(text, s, False), False) for s in loose],
                    )
                )
            *plain, spans = zip(*rows, strict=True)
            fields = [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("votes", pa.string()), ("strict", pa.bool_())]
            named = [[dict(zip(("start", "kind", "end", "votes", "strict"), s, strict=True)) for s in found] for found in spans]
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), *map(pa.array, plain), pa.array(named, pa.list_(pa.struct(fields)))],
                names=[id_col, *names, "found"],
            )

    names = [*(f"n_{kind}" for kind in KINDS), "base_sha256"]
    plain = f"`{id_col}` {id_type}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string"
    span = "struct<start: int, kind: int, end: int, votes: string, strict: boolean>"
    scanned = work.store(docs.select(id_col, text_col).mapInArrow(scan, f"{plain}, found array<{span}>"), "candidates")
    # The driver sees how often each pattern of votes occurs, at most 243 a kind.
    patterns = scanned.select(F.explode("found").alias("s")).groupBy("s.kind", "s.votes").count()
    counts = Counter({(r["kind"], r["votes"]): r["count"] for r in patterns.collect()})
    chance = train_classifier(counts)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, more = [], []
            for found in batch.column("found").to_pylist():
                kept = [s for s in found if s["strict"] or chance[s["kind"], s["votes"]] >= 0.5]
                lists.append(listed([(s["start"], s["kind"], s["end"]) for s in kept], KINDS))
                more.append(sum(not s["strict"] for s in kept))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(lists, pa.string()), pa.array(more, pa.int64())],
                names=[id_col, *names, "spans", "n_more"],
            )

    return scanned.mapInArrow(decide, f"{plain}, spans string, n_more long")


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document."""
    return find_personal_data(read_documents(spark, data_dir))
