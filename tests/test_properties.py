"""Properties: rendering messages and parsing them back is the identity; results do not depend on partitioning."""

import base64
import time

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from courier.operators import ingest, responses, traffic

# Addresses, subjects and dates below are generated for the test, not real mail.
LOCAL = st.text(alphabet="abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-", min_size=1, max_size=12)
LABEL = st.text(alphabet="abcdefghijklmnopqrstuvwxyz0123456789-", min_size=1, max_size=8)
DOMAIN = st.lists(LABEL, min_size=1, max_size=3).map(".".join)
BARE = st.builds(lambda l, d: f"{l}@{d}", LOCAL, DOMAIN)
WORDS = st.lists(st.text(alphabet="abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ'.-", min_size=1, max_size=8), min_size=1, max_size=3)
ADDRESS = st.one_of(
    BARE,
    st.builds(lambda w, a: f"{' '.join(w)} <{a}>", WORDS, BARE),
    st.builds(lambda w, a: f'"{", ".join(w)}" <{a}>', WORDS, BARE),
)
SUBJECT = st.text(
    alphabet=st.characters(blacklist_categories=("Cc", "Cs"), blacklist_characters="  \x85"),
    max_size=40,
).filter(lambda s: not s[:1].isspace() and "=?" not in s)
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
DAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

MESSAGE = st.fixed_dictionaries(
    {
        "sender": ADDRESS,
        "to": st.lists(ADDRESS, min_size=0, max_size=4),
        "cc": st.lists(ADDRESS, max_size=3),
        "subject": st.one_of(st.none(), SUBJECT),
        "encode": st.booleans(),
        "epoch": st.integers(min_value=0, max_value=4102444800),
        "offset": st.integers(min_value=-12 * 60, max_value=14 * 60).map(lambda m: m - m % 15),
        "crlf": st.booleans(),
        "weekday": st.booleans(),
    }
)


def render(m):
    local = time.gmtime(m["epoch"] + m["offset"] * 60)
    sign = "+" if m["offset"] >= 0 else "-"
    zone = f"{sign}{abs(m['offset']) // 60:02d}{abs(m['offset']) % 60:02d}"
    date = f"{local.tm_mday} {MONTHS[local.tm_mon - 1]} {local.tm_year} {local.tm_hour:02d}:{local.tm_min:02d}:{local.tm_sec:02d} {zone}"
    if m["weekday"]:
        date = f"{DAYS[local.tm_wday]}, {date}"
    lines = ["Message-ID: <x@example.com>", f"Date: {date}", f"From: {m['sender']}"]
    if m["to"]:
        lines.append("To: " + ",\n\t".join(m["to"]))
    if m["cc"]:
        lines.append("Cc: " + ", ".join(m["cc"]))
    if m["subject"] is not None:
        subject = m["subject"]
        if m["encode"] and subject:
            subject = "=?UTF-8?B?" + base64.b64encode(subject.encode()).decode() + "?="
        lines.append("Subject: " + subject)
    text = "\n".join(lines) + "\n\nTo: quoted@example.com\nbody\n"
    return text.replace("\n", "\r\n") if m["crlf"] else text


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(MESSAGE, min_size=5, max_size=25))
def test_render_then_parse_is_identity(spark, messages):
    rows = [(f"file:/archive/1/m{i}.txt", bytearray(render(m).encode())) for i, m in enumerate(messages)]
    files = spark.createDataFrame(rows, "path string, content binary")
    got = {r.msg_key: r for r in ingest.parse_with_reasons(ingest.decode_text(files)).collect()}
    for i, m in enumerate(messages):
        r = got[f"file:/archive/1/m{i}.txt"]
        assert r.reason is None
        assert r.sender == m["sender"]
        assert list(r.recipients) == sorted(set(m["to"] + m["cc"]))
        assert r.subject == m["subject"]
        assert r.sent_ts == m["epoch"]


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from courier.sources.journal import emails_from_journal

    log = spark.read.parquet(f"{small_dir}/message_log.parquet")
    one = emails_from_journal(log.coalesce(1))
    many = emails_from_journal(log.repartition(13))
    for fn in (traffic.direct_counts, traffic.broadcast_counts, responses.response_times, responses.valid_responses):
        assert sorted(fn(one).collect()) == sorted(fn(many).collect())
