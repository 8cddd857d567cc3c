"""Past states of accounts, also of one that holds most rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerstream.operators import past_state

START = datetime(2026, 1, 1)
CHANGE = (
    "account_id string, op string, lsn bigint, source_at timestamp, customer_id string, account_number string, "
    "account_type string, balance decimal(15,2), currency string, status string, created_at timestamp"
)


def _changes(seed: int) -> list[tuple]:
    """Made-up account changes, four fifths of them of one account and many out of log order."""
    draw = random.Random(seed)
    found = []
    for lsn in range(1500):
        account = draw.choice(["hot"] * 8 + ["a", "b"])
        at = None if lsn % 97 == 0 else START + timedelta(minutes=max(0, lsn + draw.randint(-200, 200)))
        op = draw.choice("rccuuuuud")
        details = [None] * 7 if op == "d" else ["c", "n", "savings", Decimal(lsn), "USD", f"s{lsn % 5}", START]
        found.append((account, op, lsn // 2, at, *details))
    return found + found[:50] + [(None, "u", 5, START, "c", "n", None, None, None, None, None)]


def _order(change: tuple) -> tuple:
    _, op, lsn, _, *details = change
    return lsn, op != "r", op, [(d is not None, d) for d in (details[5], details[3])]


def test_transactions_meet_the_account_of_their_time(spark):
    changes = _changes(1)
    draw = random.Random(2)
    rows = [
        (f"t{i}", draw.choice(["hot"] * 8 + ["a", "b", "unknown"]), START + timedelta(minutes=draw.randint(-5, 1700)), Decimal(i))
        for i in range(1200)
    ]
    rows += [("no account", None, START, None), ("no time", "hot", None, None)]
    expected = {}
    for name, account, at, amount in rows:
        known = [c for c in changes if at and account and c[0] == account and c[3] and c[3] <= at]
        best = max(known, key=_order, default=(None,) * 11)
        expected[name] = (account, at, amount, best[2], best[9], best[7])
    fact = spark.createDataFrame(rows, "transaction_id string, account_id string, transaction_at timestamp, amount decimal(15,2)")
    made = spark.createDataFrame(changes, CHANGE)
    for partitions in (1, 5, 40):
        found = past_state.with_past_account(fact, made, partitions).collect()
        assert len(found) == len(rows)
        assert {r[0]: tuple(r)[1:] for r in found} == expected, partitions


def test_accounts_at_several_instants_equal_one_replica_each(spark):
    changes = _changes(3)
    instants = [START + timedelta(minutes=m) for m in (-10, 0, 300, 301, 900, 5000)]
    expected = set()
    for instant in instants:
        for account in ("hot", "a", "b"):
            known = [c for c in changes if c[0] == account and c[3] and c[3] <= instant]
            if known:
                best = max(known, key=_order)
                if best[1] != "d":
                    expected.add((instant, account, best[7], best[9]))
    micros = [int((i - datetime(1970, 1, 1)).total_seconds() * 1_000_000) for i in instants]
    found = past_state.accounts_at(spark.createDataFrame(changes, CHANGE), micros)
    found = found.select(F.timestamp_micros("_instant").alias("at"), "account_id", "balance", "status").collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_no_extracts_give_no_rows(spark):
    snapshots = spark.createDataFrame([], CHANGE.replace("op string, lsn bigint, source_at", "snapshot_at"))
    assert past_state.reconcile_accounts(snapshots, spark.createDataFrame(_changes(4), CHANGE)).count() == 0
