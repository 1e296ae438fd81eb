"""Topic decoding checked against a plain-Python decoder of the same rules,
over the stored topic dumps (which hold truncated, empty and odd payloads)
and over hand-made payloads."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barsmith.plans import topic
from barsmith.schemas import RECORD_SCHEMA
from barsmith.sources import topic as T

NUMERIC = ("size", "price", "grossValue", "homeNotional", "foreignNotional")
ALLOWED_TOP = {"table", "action", "data"}
ALLOWED_TRADE = {
    "timestamp", "symbol", "side", "size", "price", "tickDirection",
    "trdMatchID", "grossValue", "homeNotional", "foreignNotional", "trdType",
}
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _time(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int) or (isinstance(v, str) and v.lstrip("-").isdigit()):
        return EPOCH + dt.timedelta(milliseconds=int(v))
    if isinstance(v, str):
        try:
            t = dt.datetime.fromisoformat(v)
        except ValueError:
            return None
        return t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)
    return None


def _number_ok(v):
    if v is None:
        return True
    if isinstance(v, bool):
        return False
    if isinstance(v, (int, float)):
        return True
    if isinstance(v, str):
        try:
            float(v)
            return True
        except ValueError:
            return False
    return False


def decode_one(value: bytes | None, strict: bool = False):
    """Returns (accepted, trades) for one record under the decoding rules."""
    if value is None:
        return False, []
    try:
        msg = json.loads(value.decode("utf-8", "replace"))
    except ValueError:
        return False, []
    if not isinstance(msg, dict) or not isinstance(msg.get("data"), list):
        return False, []
    out = []
    for t in msg["data"]:
        if not isinstance(t, dict) or t.get("timestamp") is None or _time(t["timestamp"]) is None:
            return False, []
        if not all(_number_ok(t.get(f)) for f in NUMERIC):
            return False, []
        if strict and set(t) - ALLOWED_TRADE:
            return False, []
        out.append(t)
    if strict and set(msg) - ALLOWED_TOP:
        return False, []
    return True, out


def expected(records: pd.DataFrame, strict=False):
    distinct = records.drop_duplicates(["partition", "offset"])
    acc, rows = {}, []
    for r in distinct.itertuples(index=False):
        ok, trades = decode_one(r.value, strict)
        acc[(r.partition, r.offset)] = ok
        for i, t in enumerate(trades):
            ts = _time(t["timestamp"])
            ts = ts.replace(microsecond=ts.microsecond // 1000 * 1000)
            rows.append(
                (r.partition, r.offset, i, ts, t.get("symbol"), t.get("side"),
                 float(t.get("size") or 0), float(t.get("price") or 0))
            )
    return acc, rows


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def dump(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    return d, pd.read_parquet(f"{d}/trade_messages.parquet")


def test_accept_and_reject_match_python(spark, dump):
    d, records = dump
    want, _ = expected(records)
    got = {(r.partition, r.offset): r.accepted for r in topic.strict_message_check(spark, d).collect()}
    strict_want, _ = expected(records, strict=True)
    assert got == strict_want
    rejected = {(r.partition, r.offset) for r in topic.reject_messages(spark, d).collect()}
    assert rejected == {k for k, ok in want.items() if not ok}


def test_trades_match_python(spark, dump):
    d, records = dump
    _, rows = expected(records)
    got = topic.decode_trades(spark, d).toPandas()
    assert len(got) == len(rows)
    want = pd.DataFrame(rows, columns=["partition", "offset", "position", "timestamp", "symbol", "side", "size", "price"])
    key = ["partition", "offset", "position"]
    merged = got.merge(want, on=key, suffixes=("", "_want"))
    assert len(merged) == len(want)
    stamp = pd.to_datetime(merged["timestamp_want"], utc=True).dt.tz_localize(None)
    assert (merged["timestamp"].astype("datetime64[us]") == stamp.astype("datetime64[us]")).all()
    for c in ("symbol", "side"):
        assert ((merged[c] == merged[f"{c}_want"]) | (merged[c].isna() & merged[f"{c}_want"].isna())).all()
    for c in ("size", "price"):
        assert (merged[c] - merged[f"{c}_want"]).abs().max() < 1e-9


def test_seq_is_unique_and_follows_arrival(spark, dump):
    d, _ = dump
    got = topic.decode_trades(spark, d).toPandas()
    assert got["seq"].is_unique
    by_seq = got.sort_values("seq")[["arrival_ts", "partition", "offset", "position"]].reset_index(drop=True)
    by_arrival = got.sort_values(["arrival_ts", "partition", "offset", "position"])[
        ["arrival_ts", "partition", "offset", "position"]
    ].reset_index(drop=True)
    pd.testing.assert_frame_equal(by_seq, by_arrival)


def test_event_time_is_greatest_trade_time(spark, dump):
    d, records = dump
    want, _ = expected(records)
    got = topic.message_event_time(spark, d).toPandas()
    trades = topic.decode_trades(spark, d).toPandas()
    greatest = trades.groupby(["partition", "offset"]).agg(n=("position", "size"), t=("timestamp", "max")).reset_index()
    merged = got.merge(greatest, on=["partition", "offset"])
    assert len(merged) == len(got) == len(greatest)
    assert (merged["trades"] == merged["n"]).all()
    assert (merged["event_time"] == merged["t"]).all()


# Payloads made up for the test: one per decoding rule.
CASES = [
    (b"{oops", False, 0),
    (b'{"info": "hello"}', False, 0),
    (b"{}", False, 0),
    (b'{"table":"trade","action":"insert","data":[]}', True, 0),
    (b'{"data":[null]}', False, 0),
    (b'{"data":[{"symbol":"S0","price":1.0}]}', False, 0),
    (b'{"data":[{"timestamp":"2024-01-01T00:00:10.000Z","price":"abc"}]}', False, 0),
    (b'{"data":[{"timestamp":"2024-01-01T00:00:10.000Z","price":"100.5","size":2}]}', True, 1),
    (b'{"data":[{"timestamp":1704067210000,"extra":1}]}', True, 1),
    (b'{"data":[{"timestamp":"2024-01-01T00:00:10.000Z","grossValue":3000000000}]}', True, 1),
    (b'  \n {"data":[{"timestamp":"2024-01-01T00:00:10.123456Z"}]}', True, 1),
    (b'[{"data":[]}]', False, 0),
    (b'{"data":{"timestamp":"x"}}', False, 0),
    (b'{"data":[{"timestamp":"2024-01-01T00:00:10Z"}],"data2":1}', True, 1),
    (None, False, 0),
    (b'{"data":[{"timestamp":"2024-01-01T00:00:10Z","price":"\xff"}]}', False, 0),
]


def test_decoding_rules_on_made_up_payloads(spark):
    rows = [(v, 0, i, dt.datetime(2024, 1, 1, 0, 0, 11)) for i, (v, _, _) in enumerate(CASES)]
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    d = T.decode_records(records)
    reasons = {r.offset: r.reason for r in d.select("offset", "reason").collect()}
    trades = T.decoded_trades(d).toPandas()
    for i, (v, ok, n) in enumerate(CASES):
        assert (reasons[i] is None) == ok, (v, reasons[i])
        assert (trades["offset"] == i).sum() == n, v
        py_ok, py_trades = decode_one(v)
        assert py_ok == ok and len(py_trades) == n
    t = trades.set_index("offset")
    assert t.loc[7, "price"] == 100.5 and t.loc[7, "size"] == 2.0
    assert t.loc[8, "timestamp"] == pd.Timestamp("2024-01-01 00:00:10")
    assert t.loc[9, "grossValue"] == 3_000_000_000
    assert t.loc[10, "timestamp"] == pd.Timestamp("2024-01-01 00:00:10.123")
    assert t.loc[8, "price"] == 0.0 and t.loc[8, "size"] == 0.0


def test_strict_refuses_unknown_fields(spark):
    rows = [
        (b'{"data":[{"timestamp":1704067210000,"extra":1}]}', 0, 0, dt.datetime(2024, 1, 1)),
        (b'{"data":[],"keys":[1]}', 0, 1, dt.datetime(2024, 1, 1)),
        (b'{"table":"t","action":"a","data":[{"timestamp":1704067210000,"symbol":"S"}]}', 0, 2, dt.datetime(2024, 1, 1)),
    ]
    got = {r.offset: r.accepted for r in T.strict_check(T.decode_records(spark.createDataFrame(rows, RECORD_SCHEMA), strict=True)).collect()}
    assert got == {0: False, 1: False, 2: True}


def test_rejects_keep_raw_text(spark):
    rows = [(b'{"data":[null]}', 3, 7, dt.datetime(2024, 1, 1)), (b'{"data":[null]}', 3, 7, dt.datetime(2024, 1, 1))]
    rej = T.rejected_records(T.decode_records(spark.createDataFrame(rows, RECORD_SCHEMA))).collect()
    assert len(rej) == 1
    assert rej[0].payload == '{"data":[null]}' and rej[0].reason
    assert (rej[0].partition, rej[0].offset) == (3, 7)


def test_decode_plan_parses_once(spark, data_root):
    plan = T.decoded_trades(T.decode_records(topic.records(spark, f"{data_root}/sf0.001")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1


TRADE = '{"timestamp": "%s", "symbol": "S", "side": "Buy", "size": 1, "price": %s}'


@pytest.mark.parametrize(
    "payload",
    [
        "{'data': []}",
        '{"data": []} garbage',
        '{"data": []}{"data": [',
        '{"data": []},{"data": []}',
        '{"data": [' + TRADE % ("2024-05-13T00:00:00Z", '"12d"') + "]}",
        '{"data": [' + TRADE % ("2024-05-13T00:00:00Z", '"NaN"') + "]}",
        '{"data": [' + TRADE % ("2024-05-13T00:00:00Z", '"Infinity"') + "]}",
        '{"data": [' + TRADE % ("10:00", "1") + "]}",
        '{"data": [' + TRADE % ("T10:00:00", "1") + "]}",
    ],
)
def test_lenient_payloads_are_rejected(spark, payload):
    from barsmith.sources.topic import parse_records

    # Deliberately malformed messages, made up for the test.
    rows = spark.createDataFrame([(payload,)], "value string").selectExpr(
        "cast(value as binary) value", "0 partition", "0L offset", "timestamp'2024-05-13' timestamp"
    )
    assert parse_records(rows).first().reason is not None


def test_forms_of_iso_times(spark):
    from barsmith.sources.topic import parse_timestamp

    noon = "2024-05-10 12:00:00"
    forms = {
        "2024-05-10T12:00:00Z": noon,
        "2024-05-10T17:00:00+05": noon,
        "2024-05-10T17:30:00+05:30": noon,
        "2024-05-10T17:30:00+0530": noon,
        "2024-05-10T12:00": noon,
        "20240510T120000Z": noon,
        "20240510T1200Z": noon,
        "20240510T173000.000+0530": noon,
        "2024-05-10T12:00:00,25Z": f"{noon}.25",
        "2024-05-10": "2024-05-10 00:00:00",
        "1715342400000": noon,
        "2024-5-1": None,
        "2024-05-10T1:00:00Z": None,
        "2024-05-10T12:00:00+5": None,
        "2024-13-10": None,
        "202405T120000Z": None,
        "noon": None,
        "": None,
    }
    rows = spark.createDataFrame([(text,) for text in forms], "text string")
    got = {r.text: r.at for r in rows.select("text", parse_timestamp(F.col("text")).cast("string").alias("at")).collect()}
    assert got == forms
