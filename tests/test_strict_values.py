"""Values at the edge of what a job accepts. All rows are made up for the tests."""

from eventide.plans.alerts import decode_netsec
from eventide.sources.files import read_delimited, write_delimited
from eventide.sources.logs import decode_messages, ok_logs

LOG = '{"level":"INFO","dateTime":"2025-09-01T00:00:00Z","source":"s","tag":"t","content":{"rt":"5"}}'


def test_text_after_the_object_makes_a_message_bad(spark):
    values = [LOG, f" {LOG}\n", LOG + " tail", LOG + LOG, f"{LOG},{LOG}", f"[{LOG}]", LOG[:-1], "", None]
    raw = spark.createDataFrame(list(enumerate(values)), "msg_offset long, value string").selectExpr(
        "msg_offset", "timestamp'2025-09-01' AS recv_time", "value")
    found = {r["msg_offset"]: r["status"] for r in decode_messages(raw).collect()}
    assert [found[i] for i in range(len(values))] == ["ok", "ok"] + ["bad"] * 7
    assert ok_logs(raw.union(raw)).count() == 2


def test_sensor_messages_with_tails_or_far_times(spark):
    def message(time, tail=""):
        return f'{{"sensor":"a","payload":{{"ruleid":1,"sip":"x","dip":"y","timestamp":{time}}}}}{tail}'

    rows = [(1, message(1756684800000)), (2, message(1756684800000, " tail")), (3, message(1756684800000000000))]
    found = decode_netsec(spark.createDataFrame(rows, "msg_offset long, value string")).orderBy("msg_offset").collect()
    assert [(r["msg_offset"], r["event_time"] is None) for r in found] == [(1, False), (3, True)]


def test_delimited_text_keeps_spaces_and_tells_empty_from_null(spark, tmp_path):
    rows = [("a", "  both  "), ("b", ""), ("c", None), ("d", " "), ("e", "x#y$z"), ("f", 'say "hi"'), ("g", "%"), ("%h", "% not a comment"), ("$", "$#")]
    df = spark.createDataFrame(rows, "id string, name string")
    write_delimited(df, str(tmp_path / "out"))
    assert sorted(map(tuple, read_delimited(spark, str(tmp_path / "out"), df.schema).collect())) == sorted(rows)


def test_metrics_take_content_of_any_type(spark):
    values = [LOG, LOG.replace('"5"', "12.5"), LOG.replace('"rt":"5"', '"rt":"5","region":null'), LOG.replace('"2025-09-01T00:00:00Z"', "5"),
              LOG.replace('{"rt":"5"}', '"text"')]
    raw = spark.createDataFrame(list(enumerate(values)), "msg_offset long, value string").selectExpr(
        "msg_offset", "timestamp'2025-09-01' AS recv_time", "value")
    assert {r["msg_offset"]: r["content"]["rt"] for r in ok_logs(raw, labelled=False).collect()} == {0: "5", 1: "12.5", 2: "5"}
    assert [r["msg_offset"] for r in ok_logs(raw).collect()] == [0]
