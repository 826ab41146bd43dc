"""Subjects in the charsets of older mail programs."""

import base64
from email.header import Header

import pytest
from pyspark.sql import functions as F

from courier.functions.subjects import decode_subject


@pytest.mark.parametrize(
    "charset,text",
    [("windows-1252", "Preis: 5 €, „gut“"), ("iso-8859-15", "5 € für Œuvre"), ("koi8-r", "Привет"), ("windows-1251", "Привет"), ("iso-8859-2", "Łódź")],
)
def test_single_byte_charsets(spark, charset, text):
    written = Header(text, charset, maxlinelen=1000).encode()
    assert "=?" in written
    assert spark.createDataFrame([(written,)], "s string").select(decode_subject(F.col("s"))).first()[0] == text


@pytest.mark.parametrize(
    "charset,text",
    [("shift_jis", "会議の予定"), ("gb2312", "会议安排"), ("euc-kr", "회의 일정"), ("big5", "會議安排"), ("iso-2022-jp", "会議の予定"), ("cp1252", "5 € „gut“")],
)
def test_other_charsets(spark, charset, text):
    raw = text.encode(charset)
    b = f"=?{charset}?B?{base64.b64encode(raw).decode()}?="
    q = f"Re: =?{charset}?q?{''.join(f'={byte:02X}' for byte in raw)}?= ok"
    rows = spark.createDataFrame([(b,), (q,)], "s string").select(decode_subject(F.col("s"))).collect()
    assert [r[0] for r in rows] == [text, f"Re: {text} ok"]


def test_unknown_charsets_stay_as_written(spark):
    written = ["=?no-such?B?g2WDWIN0?=", "=?no-such?Q?a=20b?=", "=?shift_jis?B?g?="]
    rows = spark.createDataFrame([(w,) for w in written], "s string").select(decode_subject(F.col("s"))).collect()
    assert [r[0] for r in rows] == written
