"""Address pairs that write to each other all the time, and fastest responses that are slow."""

from pyspark.sql import functions as F

from courier.operators import responses
from courier.schema import EMAIL_SCHEMA

from .conftest import bag


def _emails(spark, rows):
    return spark.createDataFrame([(f"k{i:05d}", None, a, b, "s", ts) for i, (a, b, ts) in enumerate(rows)], EMAIL_SCHEMA)


def test_busy_pair_is_divided_and_keeps_its_pairs(spark, monkeypatch):
    rows = [("a", ["b"], 10 * i) for i in range(300)] + [("b", ["a", "c"], 10 * i + 5) for i in range(300)] + [("c", ["b"], 9999)]
    emails = _emails(spark, rows).cache()
    plain = bag(responses.match_responses_exact(emails).collect())
    keyed = bag(responses.match_responses_keyed(emails).collect())
    monkeypatch.setattr(responses, "TASK_COMPARISONS", 10_000)
    o, r = responses.original_side(emails), responses.response_side(emails)
    busy = responses._busy_groups(o, r, [("original_sender", "r_recipient"), ("o_recipient", "responder")])
    assert {(x.g0, x.g1): x.parts for x in busy.collect()} == {("a", "b"): 9, ("b", "a"): 9}
    assert bag(responses.match_responses_exact(emails).collect()) == plain
    assert bag(responses.match_responses_keyed(emails).collect()) == keyed


def test_few_rows_are_sent_twice_when_one_address_writes_far_more(spark, monkeypatch):
    # 5 messages there and 2,000 back: cutting only the 5 would send the 2,000 to every part.
    rows = [("a", ["b"], i) for i in range(5)] + [("b", ["a"], 10 + i) for i in range(2000)]
    emails = _emails(spark, rows).cache()
    monkeypatch.setattr(responses, "TASK_COMPARISONS", 1_000)
    o, r = responses.original_side(emails), responses.response_side(emails)
    for busy in responses._busy_groups(o, r, [("original_sender", "r_recipient"), ("o_recipient", "responder")]).collect():
        there, back = (5, 2000) if busy.g0 == "a" else (2000, 5)
        assert busy.o_parts * busy.r_parts >= busy.parts == 10
        assert there * busy.r_parts + back * busy.o_parts <= 2 * (there + back)
    assert responses.match_responses_exact(emails).count() == 5 * 2000


def test_candidates_of_a_common_subject_are_spread_over_tasks(spark, monkeypatch):
    # 200 senders write to b under one subject, and b writes to each under the same one.
    rows = [(f"a{i}", ["b"], i) for i in range(200)] + [("b", [f"a{i}"], 100 + i) for i in range(200)]
    emails = _emails(spark, rows).cache()
    plain = bag(responses.valid_responses(emails).collect())
    # Each of b's messages with each one to b, and each sender's with the one from b.
    assert len(plain) == 200 * 200 + 200
    monkeypatch.setattr(responses, "TASK_COMPARISONS", 2_000)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        divided = responses.valid_responses(emails)
        assert bag(divided.collect()) == plain
        per_task = divided.groupBy(F.spark_partition_id()).count().collect()
        assert len(per_task) >= 4 and max(row["count"] for row in per_task) < 20_000
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_fastest_responses_may_be_months_apart(spark):
    month = 30 * 86400
    rows = [("a", ["b"], 0), ("b", ["a"], 2 * month), ("c", ["d"], 0), ("d", ["c"], month), ("e", ["f"], 0), ("f", ["e"], 7)]
    emails = _emails(spark, rows)
    for find in (responses.fastest_responses_exact, responses.fastest_responses_keyed):
        assert [r.response_seconds for r in find(emails, 1).collect()] == [7]
        assert [r.response_seconds for r in find(emails, 3).orderBy("rank").collect()] == [7, month, 2 * month]


def test_only_messages_near_an_answer_are_searched_for_the_fastest(spark):
    # c never answers and f answers late, so neither their mail nor what they got needs to be paired.
    rows = [("a", ["b", "c"], 100), ("b", ["a"], 130), ("a", ["c"], 131), ("e", ["f"], 0), ("f", ["e"], 500), ("b", ["b"], 131)]
    emails = _emails(spark, rows)
    for with_key in (False, True):
        assert {r.msg_key for r in responses._near_answers(emails, 60, with_key).collect()} == {"k00000", "k00001"}
