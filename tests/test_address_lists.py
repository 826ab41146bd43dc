"""Splitting long and odd address lists."""

import time

import pytest
from pyspark.sql import functions as F

from courier.functions.headers import address_set, first_address, split_addresses


@pytest.mark.parametrize(
    "value,want",
    [
        ("a@x.com, b@x.com", ["a@x.com", "b@x.com"]),
        ('"Lee, Ann" <a@x.com>,b@x.com', ['"Lee, Ann" <a@x.com>', "b@x.com"]),
        (",a@x.com,,", ["", "a@x.com", "", ""]),
        ("", [""]),
        ('a@x.com, "b', ["a@x.com", '"b']),
    ],
)
def test_lists_split_outside_quotes(spark, value, want):
    row = spark.createDataFrame([(value,)], "v string").select(split_addresses(F.col("v")).alias("p"), first_address(F.col("v")).alias("f")).first()
    assert row.p == want
    assert row.f == (want[0] if "@" in want[0] else None)


@pytest.mark.parametrize("form", ["p{0}@x.example", '"Name, {0}" <p{0}@x.example>'])
def test_twenty_thousand_recipients_take_seconds(spark, form):
    value = ", ".join(form.format(i) for i in range(20_000))
    start = time.time()
    rows = spark.createDataFrame([(value,)], "v string").select(F.size(address_set(F.array("v"))).alias("n")).collect()
    assert rows[0].n == 20_000
    assert time.time() - start < 30
