"""Work that grows with the messages, not with the pairs of originals and responses."""

import pytest
from pyspark.sql import functions as F

from courier.operators import responses, threads
from courier.schema import EMAIL_SCHEMA


@pytest.fixture(scope="module")
def emails(spark):
    # Made up: 30 messages without a subject text, each answered by all 20 messages back, which have their own subjects.
    rows = [(f"o{i:02d}", None, "a", ["b"], "", i) for i in range(30)]
    rows += [(f"r{i:02d}", None, "b", ["a"], f"subject {i}", 20 + i) for i in range(20)]
    return spark.createDataFrame(rows, EMAIL_SCHEMA).cache()


def test_an_original_has_one_thread_link_for_a_recipient(emails):
    assert threads.thread_links(emails).count() <= 30 + 20
    assert {(x.thread_key, x.thread_size) for x in threads.reply_threads(emails).collect()} == {("o00", 50)}


def test_waits_are_summed_up_for_each_response(emails):
    waits, pairs = responses.response_waits(emails), responses.response_times(emails)
    assert waits.count() == 20
    measures = [F.sum("responses"), F.min("min_seconds"), F.max("max_seconds")]
    seconds = F.col("response_seconds")
    assert waits.agg(*measures).first()[:] == pairs.agg(F.count("*"), F.min(seconds), F.max(seconds)).first()[:]


def test_unanswered_mail_is_left_out_before_the_walk_through_time(spark, emails):
    # Made up: c and d write to each other under subjects of their own, so nothing there is an answer.
    others = [(f"c{i}", None, "c", ["d"], f"north {i}", i) for i in range(9)] + [(f"d{i}", None, "d", ["c"], f"south {i}", 50 + i) for i in range(9)]
    with_others = emails.unionByName(spark.createDataFrame(others, EMAIL_SCHEMA))
    assert responses._in_time(with_others).count() == 30 + 20
    assert responses.response_waits(with_others).count() == 20
