from __future__ import annotations

import pytest

from faultline.functions import exact as E
from faultline.functions import fmt
from faultline.functions import text as X

TEMPLATES = [
    ("timed out after 12ms", "timed out after <n>ms"),
    ("timed out after 999ms", "timed out after <n>ms"),
    ("Timeout after 3021ms calling 'search' at /tmp/x.py:42", "timeout after <n>ms calling <str> at <path>"),
    ("Object at 0x7fAB12", "object at <hex>"),
    ("Object at 0X1F", "object at <n>x<n>f"),
    ("job 123e4567-e89b-12d3-a456-426614174000 lost", "job <uuid> lost"),
    ("GET https://a.test/v1/x failed", "get https:/<path> failed"),
    ("no file '/tmp/a.txt' here", "no file '<path> here"),
    ("can't open 'x'", "can<str>x'"),
    ("v1.2.3 gave -4", "v<n>.<n> gave -<n>"),
    ("id a1b2c3", "id a<n>b<n>c<n>"),
    ("\tA \n B C\x1f", "a b c"),
    ("code ٤٢", "code <n>"),
    (None, ""),
    ("", ""),
]


def test_message_templates(spark):
    df = spark.createDataFrame([(m,) for m, _ in TEMPLATES], "m string")
    got = [r.t for r in df.select(X.message_template("m").alias("t")).collect()]
    assert got == [t for _, t in TEMPLATES]


def test_long_path_does_not_overflow(spark):
    msg = "bad " + "/a" * 20_000
    df = spark.createDataFrame([(msg,)], "m string")
    assert df.select(X.message_template("m").alias("t")).first().t == "bad <path>"


def test_fingerprints(spark):
    rows = [("TimeoutError", "search", "agent_a", "timed out after 12ms"),
            ("TimeoutError", "search", "agent_b", "timed out after 999ms"),
            (None, None, None, None),
            ("  TimeoutError ", " search", "agent_a\t", "timed out after 7ms")]
    df = spark.createDataFrame(rows, "t string, tool string, agent string, m string")
    got = [r.f for r in df.select(X.fingerprint("t", "tool", "agent", "m").alias("f")).collect()]
    assert got == ["8475b08117c37737", "8c869638c7214d06", "f502931fe7df3f13", "8475b08117c37737"]


def test_innermost_frame(spark):
    tb = ('Traceback (most recent call last):\n  File "/a.py", line 3, in outer\n    x()\n'
          '  File "/b.py", line 14, in explode\n    raise KeyError\nKeyError: 1\n')
    df = spark.createDataFrame([(tb,), ("no frames",), (None,)], "tb string")
    got = [r.f for r in df.select(X.innermost_frame("tb").alias("f")).collect()]
    assert got == ["explode (/b.py:14)", None, None]


@pytest.mark.parametrize("num,den,expected", [
    (1, 32, 0.0313), (1, 160, 0.0063), (0, 0, 0.0), (1, 2, 0.5), (2, 3, 0.6667), (5, 5, 1.0),
    (123_456_789, 987_654_321, 0.125),
])
def test_rate_half_up(spark, num, den, expected):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    assert df.select(E.rate_half_up("n", "d").alias("r")).first().r == expected


def test_plain_numbers(spark):
    values = [10.0, 0.0001, 1e7, 0.3, 0.25, 0.4643, 1.0, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.s for r in df.select(fmt.plain_number("v").alias("s")).collect()]
    assert got == ["10.0", "0.0001", "10000000.0", "0.3", "0.25", "0.4643", "1.0", "0.0"]


def test_text_after_the_json_value_is_invalid(spark):
    from faultline import session
    from faultline.functions import json as J

    session.prepare(spark)
    cases = {'{"a":1} x': False, '{"a":1}}': False, "1 2 3": False, '1,0] x': False, "": False,
             '{"a":1,"a":2}': True, ' {"a":[1]} ': True, "null": True, '"text"': True}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", J.is_valid("t").alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == cases
