"""Hand-built messages: ingest variants, the five published responses and the matching matrix."""

import pytest
from pyspark.sql import functions as F

from courier.operators import ingest, responses, traffic
from courier.schema import EMAIL_SCHEMA

# Made-up messages for these tests; the "bad byte" variant is corrupted on purpose.
BASE = (
    "Message-ID: <1@example.com>\n"
    "Date: Fri, 26 Oct 2001 09:22:54 -0700 (PDT)\n"
    "From: a@example.com\n"
    "To: b@example.com,\n c@example.com\n"
    "Subject: Plan\n"
    "Cc: d@example.com\n"
    "Bcc: d@example.com\n"
    "X-To: Somebody Else\n"
    "\n"
    "To: quoted@example.com\n"
)
ALL = ["b@example.com", "c@example.com", "d@example.com"]


def _swap(text, old, new):
    assert old in text
    return text.replace(old, new, 1)


VARIANTS = {
    "base": (BASE, ("<1@example.com>", "a@example.com", ALL, "Plan", 1004113374)),
    "crlf": (BASE.replace("\n", "\r\n"), ("<1@example.com>", "a@example.com", ALL, "Plan", 1004113374)),
    "lower names": (
        BASE.replace("From:", "from:").replace("To:", "to:", 1).replace("Subject:", "subject:"),
        ("<1@example.com>", "a@example.com", ALL, "Plan", 1004113374),
    ),
    "bad byte": (BASE + "\udcff", ("<1@example.com>", "a@example.com", ALL, "Plan", 1004113374)),
    "no id": (_swap(BASE, "Message-ID: <1@example.com>\n", ""), (None, "a@example.com", ALL, "Plan", 1004113374)),
    "two senders": (
        _swap(BASE, "From: a@example.com", "From: a@example.com, z@example.com"),
        ("<1@example.com>", "a@example.com", ALL, "Plan", 1004113374),
    ),
    "display name": (
        _swap(BASE, "From: a@example.com", "From: Ann <a@example.com>"),
        ("<1@example.com>", "Ann <a@example.com>", ALL, "Plan", 1004113374),
    ),
    "sender header": (
        _swap(BASE, "From: a@example.com", "Sender: s@example.com"),
        ("<1@example.com>", "s@example.com", ALL, "Plan", 1004113374),
    ),
    "no sender": (_swap(BASE, "From: a@example.com\n", ""), "bad_sender"),
    "broken sender": (_swap(BASE, "From: a@example.com", "From: <broken"), "bad_sender"),
    "no recipients": (
        _swap(_swap(_swap(BASE, "To: b@example.com,\n c@example.com\n", ""), "Cc: d@example.com\n", ""),
              "Bcc: d@example.com\n", ""),
        ("<1@example.com>", "a@example.com", [], "Plan", 1004113374),
    ),
    "broken cc": (
        _swap(BASE, "Cc: d@example.com", "Cc: <broken"),
        ("<1@example.com>", "a@example.com", [], "Plan", 1004113374),
    ),
    "quoted comma": (
        _swap(_swap(_swap(BASE, "To: b@example.com,\n c@example.com", 'To: "Doe, J" <j@example.com>'),
                    "Cc: d@example.com\n", ""), "Bcc: d@example.com\n", ""),
        ("<1@example.com>", "a@example.com", ['"Doe, J" <j@example.com>'], "Plan", 1004113374),
    ),
    "empty subject": (
        _swap(BASE, "Subject: Plan", "Subject:"),
        ("<1@example.com>", "a@example.com", ALL, "", 1004113374),
    ),
    "no subject": (
        _swap(BASE, "Subject: Plan\n", ""),
        ("<1@example.com>", "a@example.com", ALL, None, 1004113374),
    ),
    "encoded subject": (
        _swap(BASE, "Subject: Plan", "Subject: =?UTF-8?Q?Caf=C3=A9?="),
        ("<1@example.com>", "a@example.com", ALL, "Café", 1004113374),
    ),
    "two encoded words": (
        _swap(BASE, "Subject: Plan", "Subject: =?UTF-8?B?Q2Fm?= =?UTF-8?Q?=C3=A9_x?= tail"),
        ("<1@example.com>", "a@example.com", ALL, "Café x tail", 1004113374),
    ),
    "latin1 word": (
        _swap(BASE, "Subject: Plan", "Subject: Re: =?ISO-8859-1?Q?caf=E9?= plan"),
        ("<1@example.com>", "a@example.com", ALL, "Re: café plan", 1004113374),
    ),
    "malformed word": (
        _swap(BASE, "Subject: Plan", "Subject: =?UTF-8?B?###?= x =?X-UNKNOWN?Q?a?="),
        ("<1@example.com>", "a@example.com", ALL, "=?UTF-8?B?###?= x =?X-UNKNOWN?Q?a?=", 1004113374),
    ),
    "no date": (_swap(BASE, "Date: Fri, 26 Oct 2001 09:22:54 -0700 (PDT)\n", ""), "bad_date"),
    "junk date": (_swap(BASE, "Date: Fri, 26 Oct 2001 09:22:54 -0700 (PDT)", "Date: junk"), "bad_date"),
}


@pytest.fixture(scope="module")
def parsed(spark):
    rows = []
    for name, (text, _) in VARIANTS.items():
        content = text.encode("utf-8", "surrogateescape")
        rows.append((f"file:/archive/1/{name}.txt", bytearray(content)))
    files = spark.createDataFrame(rows, "path string, content binary")
    out = ingest.parse_with_reasons(ingest.decode_text(files)).collect()
    return {r.msg_key.split("/")[-1][:-4]: r for r in out}


@pytest.mark.parametrize("name", list(VARIANTS))
def test_ingest_variant(parsed, name):
    expected = VARIANTS[name][1]
    r = parsed[name]
    if isinstance(expected, str):
        assert r.reason == expected
    else:
        assert r.reason is None
        assert (r.email_id, r.sender, list(r.recipients), r.subject, r.sent_ts) == expected


DATES = {
    "Tue, 5 Mar 2019 14:03:11 -0800 (PST)": 1551823391,
    "5 Mar 2019 14:03:11 -0800": 1551823391,
    "Tue, 5 Mar 2019 14:03 -0800": 1551823380,
    "Tue, 5 Mar 19 14:03:11 -0800": 1551823391,
    "Tue, 5 Mar 99 14:03:11 +0000": 920642591,
    "Tue, 5 Mar 2019 14:03:11 PST": 1551823391,
    "Tue, 5 Mar 2019 14:03:11 GMT": 1551794591,
    "  Tue,  5 Mar 2019  14:03:11  -0800  ": 1551823391,
    "Sat, 31 Dec 2016 23:59:60 +0000": 1483228800,
    "Tue, 30 Feb 2019 14:03:11 -0800": None,
    "Tue, 5 Foo 2019 14:03:11 -0800": None,
    "Tue, 5 Mar 2019 24:03:11 -0800": None,
    "Tue, 5 Mar 2019 14:03:11 XYZ": None,
    "5 Mar 2019 14:03": None,
    "junk": None,
    "": None,
}


def test_dates(spark):
    df = spark.createDataFrame([(k,) for k in DATES], "date_hdr string").withColumn("msg_key", F.col("date_hdr"))
    got = {r.msg_key: r.sent_ts for r in ingest.parse_sent_time(df).collect()}
    assert got == DATES


def _emails(spark, rows):
    return spark.createDataFrame(
        [(k, f"<{k}>", s, sorted(set(r)), subj, ts) for k, s, r, subj, ts in rows], EMAIL_SCHEMA
    )


# The five published fastest responses, with placeholder addresses.
GOLDEN = [
    ("g1", "a", ["b"], "CONFIDENTIAL Personnel issue", 1004112816),
    ("g2", "b", ["a"], "RE: CONFIDENTIAL Personnel issue", 1004113138),
    ("g3", "a", ["b"], "RE: CONFIDENTIAL Personnel issue", 1004113374),
    ("g4", "c", ["d"], "CONFIDENTIAL - Residential in CA", 987165000),
    ("g5", "d", ["c"], "Re: CONFIDENTIAL - Residential in CA", 987165240),
    ("g6", "e", ["d"], "Eeegads...", 989502660),
    ("g7", "d", ["e"], "RE: Eeegads...", 989502900),
    ("g8", "f", ["g", "h"], "ISO-NE failure", 976716180),
    ("g9", "g", ["f"], "Re: ISO-NE failure", 976716540),
]
GOLDEN_ANSWER = [("g2", "g3", 236), ("g4", "g5", 240), ("g6", "g7", 240), ("g1", "g2", 322), ("g8", "g9", 360)]


def test_golden_responses(spark):
    emails = _emails(spark, GOLDEN)
    for fn in (responses.fastest_responses_exact, responses.fastest_responses_keyed):
        rows = fn(emails, 5).orderBy("rank").collect()
        assert [(r.original_key, r.response_key, r.response_seconds) for r in rows] == GOLDEN_ANSWER
        assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]
    cmp = responses.compare_response_rankings(emails, 5).collect()
    assert len(cmp) == 5 and all(r.agrees for r in cmp)


# (case, original subject, response subject, responder, response recipients, delay, exact, keyed)
MATRIX = [
    ("plain reply", "Plan", "Re: Plan", "b", ["a"], 60, True, True),
    ("reply to all", "Plan", "RE: Plan", "b", ["a", "c"], 60, True, True),
    ("no prefix", "Plan", "Plan", "b", ["a"], 60, True, True),
    ("reply to a reply", "Re: Plan", "Re: Plan", "b", ["a"], 60, True, True),
    ("a year later", "Plan", "Re: Plan", "b", ["a"], 31536000, True, True),
    ("stacked prefix", "Re: Plan", "Re: Re: Plan", "b", ["a"], 60, True, False),
    ("forward", "Plan", "FW: Plan", "b", ["a"], 60, True, False),
    ("suffix", "Plan", "Re: Plan v2", "b", ["a"], 60, True, False),
    ("no space", "Plan", "Re:Plan", "b", ["a"], 60, True, False),
    ("empty original", "", "Lunch", "b", ["a"], 60, True, False),
    ("both empty", "", "", "b", ["a"], 60, True, True),
    ("prefix case differs", "RE: Plan", "Re: Plan", "b", ["a"], 60, False, False),
    ("subject case differs", "Plan", "Re: plan", "b", ["a"], 60, False, False),
    ("prefix removed", "Re: Plan", "Plan", "b", ["a"], 60, False, False),
    ("wildcard is literal", "P_an", "Re: Plan", "b", ["a"], 60, False, False),
    ("same second", "Plan", "Re: Plan", "b", ["a"], 0, False, False),
    ("earlier", "Plan", "Re: Plan", "b", ["a"], -60, False, False),
    ("self reply", "Plan", "Re: Plan", "a", ["a"], 60, False, False),
    ("outsider", "Plan", "Re: Plan", "z", ["a"], 60, False, False),
    ("not sent back", "Plan", "Re: Plan", "b", ["c"], 60, False, False),
    ("missing subject", None, "Re: Plan", "b", ["a"], 60, False, False),
]


@pytest.mark.parametrize("case", MATRIX, ids=[c[0] for c in MATRIX])
def test_matching_matrix(spark, case):
    _, o_subj, r_subj, responder, r_rcpt, delay, exact, keyed = case
    emails = _emails(spark, [
        ("o", "a", ["a", "b", "c"], o_subj, 1000000),
        ("r", responder, r_rcpt, r_subj, 1000000 + delay),
    ])
    pair = ("o", "r")
    got_exact = {(r.original_key, r.response_key) for r in responses.match_responses_exact(emails).collect()}
    got_keyed = {(r.original_key, r.response_key) for r in responses.match_responses_keyed(emails).collect()}
    assert (pair in got_exact) == exact
    assert (pair in got_keyed) == keyed
    missed = {(r.original_key, r.response_key) for r in responses.keyed_missed_pairs(emails).collect()}
    assert (pair in missed) == (exact and not keyed)


def test_direct_and_broadcast_classes(spark):
    emails = _emails(spark, [
        ("m1", "a", ["b"], "x", 1),
        ("m2", "a", ["b", "B"], "x", 2),
        ("m3", "a", [], "x", 3),
        ("m4", "a", ["a"], None, 4),
    ])
    assert {(r.msg_key, r.recipient) for r in traffic.direct_emails(emails).collect()} == {("m1", "b"), ("m4", "a")}
    assert {r.msg_key for r in traffic.broadcast_emails(emails).collect()} == {"m2"}
    assert {(r["class"], r.messages) for r in traffic.mail_class_counts(emails).collect()} == {
        ("direct", 2), ("broadcast", 1), ("none", 1)
    }
