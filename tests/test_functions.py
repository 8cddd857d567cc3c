"""Column functions: base64 money, decimal text, JSON validity, time buckets."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerstream.functions.jsondoc import is_json_document, parse_document
from ledgerstream.functions.money import decode_cents, encode_cents, parse_money_text
from ledgerstream.functions.text import flatten_lines, is_uuid_text
from ledgerstream.functions.timefmt import parse_instant, utc_day, utc_hour

BASE64_CASES = [
    ("AA==", "0.00"),
    ("/w==", "-0.01"),
    ("fw==", "1.27"),
    ("gA==", "-1.28"),
    ("AIA=", "1.28"),
    ("/38=", "-1.29"),
    ("MDk=", "123.45"),
    ("z8c=", "-123.45"),
    ("AMNQ", "500.00"),
    ("AMNR", "500.01"),
    ("A41+pMZ//w==", "9999999999999.99"),
    ("/HKBWzmAAQ==", "-9999999999999.99"),
    ("", None),
    ("!!", None),
    ("AAAAAAAAAAAA", None),  # nine bytes
    ("MDk", None),  # missing padding
    ("M Dk=", None),
    (None, None),
]


def test_decode_cents(spark):
    df = spark.createDataFrame(BASE64_CASES, "enc string, expected string")
    rows = df.select("enc", "expected", decode_cents("enc").alias("v")).collect()
    for r in rows:
        want = None if r.expected is None else Decimal(r.expected)
        assert r.v == want, r.enc


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=-(10**15) + 1, max_value=10**15 - 1), min_size=1, max_size=20))
def test_encode_decode_round_trip(spark, cents):
    values = [(Decimal(c).scaleb(-2),) for c in cents]
    df = spark.createDataFrame(values, "v decimal(15,2)")
    out = df.select("v", encode_cents("v").alias("e")).select("v", "e", decode_cents("e").alias("back"))
    for r in out.collect():
        assert r.back == r.v
        # minimal two's complement: no redundant leading byte
        import base64

        raw = base64.b64decode(r.e)
        assert int.from_bytes(raw, "big", signed=True) == int(r.v * 100)
        if len(raw) > 1:
            assert not (raw[0] == 0 and raw[1] < 0x80) and not (raw[0] == 0xFF and raw[1] >= 0x80)


MONEY_TEXT = [
    ("1.005", "1.01"),
    ("-1.005", "-1.01"),
    ("12.5", "12.50"),
    ("  171.56 ", "171.56"),
    ("1e3", "1000.00"),
    ("100", "100.00"),
    ("12,50", None),
    ("abc", None),
    ("", None),
    (None, None),
    ("10000000000000", None),
    ("9999999999999.994", "9999999999999.99"),
    ("9999999999999.995", None),
    ("+7", "7.00"),
]


def test_parse_money_text(spark):
    df = spark.createDataFrame(MONEY_TEXT, "t string, expected string")
    for r in df.select("t", "expected", parse_money_text("t").alias("v")).collect():
        want = None if r.expected is None else Decimal(r.expected)
        assert r.v == want, r.t


JSON_CASES = [
    ('{"a":1}', True),
    (' {"a":1} ', True),
    ('{"a":1}\n', True),
    ("123", True),
    ("null", True),
    ("[1,2]", True),
    ('{"a":1} x', False),
    ('{"a":1}] junk [', False),
    ('{"a":1}} junk {', False),
    ('{"a":1}, {"b":2}', False),
    ('{"a":1}{"b":2}', False),
    ("{bad", False),
    ('{"schem', False),
    ("", False),
    (None, False),
    ("{'a':1}", False),
]


def test_is_json_document(spark):
    df = spark.createDataFrame(JSON_CASES, "t string, ok boolean")
    for r in df.select("t", "ok", is_json_document("t").alias("got")).collect():
        assert r.got == r.ok, r.t


def test_documents_are_parsed_once(spark):
    df = spark.createDataFrame(JSON_CASES, "t string, ok boolean").select("t", "ok", parse_document("t").alias("doc"))
    assert df._jdf.queryExecution().analyzed().toString().count("try_parse_json(") == 1
    for r in df.select("t", "ok", F.col("doc").isNotNull().alias("got")).collect():
        assert r.got == r.ok, r.t


def test_time_buckets(spark):
    df = spark.createDataFrame(
        [("2026-02-07T09:59:59.999999Z",), ("2026-02-07T10:00:00Z",), ("2026-02-07T23:30:00.5+02:00",)],
        "t string",
    )
    out = df.select(parse_instant("t").alias("ts")).select(
        utc_hour("ts").alias("h"), utc_day("ts").alias("d")
    )
    rows = out.collect()
    assert rows[0].h == datetime(2026, 2, 7, 9) and rows[1].h == datetime(2026, 2, 7, 10)
    assert rows[2].h == datetime(2026, 2, 7, 21) and str(rows[2].d) == "2026-02-07"


def test_text_rules(spark):
    df = spark.createDataFrame(
        [("a\n\nb", "00000000-0000-4000-8000-0000000000A1"), (None, "not-a-uuid")], "addr string, id string"
    )
    rows = df.select(flatten_lines("addr").alias("f"), is_uuid_text("id").alias("u")).collect()
    assert rows[0].f == "a  b" and rows[0].u is True
    assert rows[1].f is None and rows[1].u is False


def test_work_dir_without_configured_checkpoint_folder(spark, monkeypatch):
    from ledgerstream import session as session_module

    class NoCheckpointConf:
        def get(self, key, default=None):
            return default if key == "spark.checkpoint.dir" else spark.sparkContext.getConf().get(key, default)

    sc = spark.sparkContext
    monkeypatch.setattr(sc, "getConf", lambda: NoCheckpointConf())
    monkeypatch.setattr(sc, "getCheckpointDir", lambda: None)
    registered = []
    monkeypatch.setattr(sc, "setCheckpointDir", lambda d: registered.append(d))
    folder = session_module.work_dir(spark)
    assert registered == [folder]


def test_uuid_text_admits_no_final_newline(spark):
    from ledgerstream.functions.text import is_uuid_text

    key = "00000000-1111-2222-3333-444444444444"
    rows = spark.createDataFrame([(key,), (key + "\n",)], "k string").select(is_uuid_text("k").alias("ok")).collect()
    assert [r.ok for r in rows] == [True, False]
