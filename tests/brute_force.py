"""Plain-Python models of the jobs, row by row, used to check the Spark results."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections import defaultdict
from datetime import datetime, timezone
from decimal import Decimal

import pyarrow.parquet as pq

B64 = re.compile(r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")


def _no_duplicate_keys(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _reject_constant(_):
    raise ValueError("not JSON")


def parse_json(text):
    """One whole JSON document, or None."""
    if text is None:
        return None
    try:
        return ("ok", json.loads(text, object_pairs_hook=_no_duplicate_keys, parse_constant=_reject_constant))
    except (ValueError, RecursionError):
        return None


def decode_cents(enc):
    if not isinstance(enc, str) or not enc or not B64.match(enc):
        return None
    try:
        raw = base64.b64decode(enc, validate=True)
    except binascii.Error:
        return None
    if not 1 <= len(raw) <= 8:
        return None
    value = Decimal(int.from_bytes(raw, "big", signed=True)).scaleb(-2)
    if abs(value) >= Decimal("1e13"):
        return None
    return value


def parse_instant(text):
    if not isinstance(text, str):
        return None
    try:
        ts = datetime.fromisoformat(text)
    except ValueError:
        return None
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc).replace(tzinfo=None)


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def change_of(doc, key):
    """(key, op, lsn, source_ms, after) of a change document, or None."""
    if not isinstance(doc, dict):
        return None
    p = doc.get("payload")
    if not isinstance(p, dict):
        return None
    op = p.get("op")
    src = p.get("source")
    lsn = src.get("lsn") if isinstance(src, dict) else None
    if op not in ("r", "c", "u", "d") or type(lsn) is not int or not -(2**63) <= lsn < 2**63:
        return None
    side = p.get("before") if op == "d" else p.get("after")
    k = _text(side.get(key)) if isinstance(side, dict) else None
    after = p.get("after") if isinstance(p.get("after"), dict) else {}
    ms = src.get("ts_ms") if type(src.get("ts_ms")) is int else None
    return k, op, lsn, ms, after


def _order(item):
    lsn, op, payload = item
    return (lsn, op != "r", op, tuple((v is not None, v) for v in payload))


def fact_rows(raw_docs):
    """Fact rows {transaction_id: (account_id, type, amount, at, description, merchant)}."""
    best = {}
    for text in raw_docs:
        parsed = parse_json(text)
        if parsed is None:
            continue
        ch = change_of(parsed[1], "transaction_id")
        if ch is None or ch[0] is None:
            continue
        k, op, lsn, _, after = ch
        if op == "d":
            payload = (None,) * 6
        else:
            payload = (
                _text(after.get("account_id")),
                _text(after.get("transaction_type")),
                decode_cents(after.get("amount")),
                parse_instant(after.get("transaction_date")),
                _text(after.get("description")),
                _text(after.get("merchant_name")),
            )
        item = (lsn, op, payload)
        if k not in best or _order(item) > _order(best[k]):
            best[k] = item
    return {k: v[2] for k, v in best.items() if v[1] != "d"}


def bronze_docs(data_dir):
    return pq.read_table(f"{data_dir}/bronze_rows.parquet", columns=["raw_json"]).column(0).to_pylist()


def hourly(fact):
    sums = defaultdict(Decimal)
    for row in fact.values():
        at, amount = row[3], row[2]
        if at is None:
            continue
        hour = at.replace(minute=0, second=0, microsecond=0)
        sums[hour] += amount if amount is not None else Decimal(0)
    return dict(sums)


KEYS = {"customers": "customer_id", "accounts": "account_id", "acc_transactions": "transaction_id"}


def feed_rows(data_dir):
    return pq.read_table(f"{data_dir}/change_feed.parquet").to_pylist()


def classify(row):
    """(status, op, lsn, record_key, doc) of one broker message."""
    v = row["value"]
    if v is None:
        return "tombstone", None, None, None, None
    try:
        text = v.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None, None, None, None
    parsed = parse_json(text)
    if parsed is None:
        return "bad_json", None, None, None, None
    table = row["topic"].split(".")[-1]
    ch = change_of(parsed[1], KEYS.get(table, "\0"))
    if ch is None:
        return "no_change", None, None, None, None
    key = ch[0] if table in KEYS else None
    return "ok", ch[1], ch[2], key, parsed[1]


def messages(data_dir):
    """{(topic, partition, offset): (status, op, lsn, record_key, doc, timestamp)}."""
    out = {}
    for row in feed_rows(data_dir):
        ident = (row["topic"], row["partition"], row["offset"])
        out[ident] = (*classify(row), row["timestamp"])
    return out


def winner(changes):
    """The winning (lsn, op) of a set of (op, lsn) changes."""
    return max(((lsn, op != "r", op) for op, lsn in changes))


UUID = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")
NUMBER = re.compile(r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$")


def money_text(text):
    """Half-up cents of a decimal text, or None when not a storable number."""
    from decimal import ROUND_HALF_UP, InvalidOperation

    if text is None:
        return None
    m = NUMBER.match(text)
    if not m:
        return None
    try:
        value = Decimal(m.group(1)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if abs(value) >= Decimal("1e13"):
        return None
    return value


def table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def validate(rows, spec, parent_keys=None):
    """[(row, sorted violations)] following a column spec:
    {col: dict(required, uuid, max, money, allowed, unique)} and optional (fk, keys)."""
    from collections import Counter

    counts = {c: Counter(r[c] for r in rows if r[c] is not None) for c, s in spec.items() if s.get("unique")}
    out = []
    for r in rows:
        v = set()
        for c, s in spec.items():
            x = r[c]
            if s.get("required") and x is None:
                v.add(f"required:{c}")
            if s.get("uuid") and x is not None and not UUID.match(x):
                v.add(f"type:{c}")
            if s.get("max") and x is not None and len(x) > s["max"]:
                v.add(f"type:{c}")
            if s.get("money") and x is not None and money_text(x) is None:
                v.add(f"type:{c}")
            if s.get("allowed") and x is not None and x not in s["allowed"]:
                v.add(f"domain:{c}")
            if s.get("unique") and x is not None and counts[c][x] > 1:
                v.add(f"unique:{c}")
        if parent_keys is not None:
            fk, keys = parent_keys
            if r[fk] is not None and r[fk] not in keys:
                v.add(f"reference:{fk}")
        out.append((r, sorted(v)))
    return out


CUSTOMER_SPEC = {
    "customer_id": dict(required=True, uuid=True, unique=True),
    "first_name": dict(required=True, max=50),
    "last_name": dict(required=True, max=50),
    "email": dict(required=True, max=100, unique=True),
    "phone_number": dict(max=50),
    "city": dict(max=50),
    "country": dict(max=50),
}
ACCOUNT_SPEC = {
    "account_id": dict(required=True, uuid=True, unique=True),
    "customer_id": dict(uuid=True),
    "account_number": dict(required=True, max=50, unique=True),
    "account_type": dict(max=50, allowed={"savings", "checking", "loan"}),
    "balance": dict(money=True),
    "currency": dict(max=3),
    "status": dict(max=15),
}
TRANSACTION_SPEC = {
    "transaction_id": dict(required=True, uuid=True, unique=True),
    "account_id": dict(uuid=True),
    "transaction_type": dict(max=30, allowed={"deposit", "withdrawal", "transfer", "payment"}),
    "amount": dict(required=True, money=True),
    "merchant_name": dict(max=100),
}
