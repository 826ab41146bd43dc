"""Threads, chain depth and approximate answers against brute-force computations."""

import collections
import math

import pytest

from courier.operators import responses, threads, traffic
from courier.sources.journal import emails_from_journal


@pytest.fixture(scope="module")
def corpora(spark, table_dirs):
    out = []
    for d in table_dirs:
        emails = emails_from_journal(spark.read.parquet(f"{d}/message_log.parquet")).cache()
        out.append((emails, emails.collect()))
    return out


def brute_pairs(rows):
    """Every ordered pair by the definition, with a nested loop over the subject holders."""
    have = [r for r in rows if r.subject is not None]
    by_sender = collections.defaultdict(list)
    for r in have:
        by_sender[r.sender].append(r)
    pairs = set()
    for o in have:
        for rcpt in o.recipients:
            for r in by_sender.get(rcpt, []):
                if (
                    r.sender != o.sender
                    and o.sender in r.recipients
                    and r.sent_ts > o.sent_ts
                    and o.subject in r.subject
                ):
                    pairs.add((o.msg_key, r.msg_key))
    return pairs


def test_exact_join_equals_nested_loop(corpora):
    for emails, rows in corpora:
        got = {(r.original_key, r.response_key) for r in responses.match_responses_exact(emails).collect()}
        assert got == brute_pairs(rows)
        keyed = {(r.original_key, r.response_key) for r in responses.match_responses_keyed(emails).collect()}
        assert keyed <= got


def test_reply_threads_and_depth(corpora):
    for emails, rows in corpora:
        pairs = brute_pairs(rows)
        parent = {r.msg_key: r.msg_key for r in rows}

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for a, b in pairs:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        members = collections.defaultdict(list)
        for k in parent:
            members[find(k)].append(k)
        want = {k: (min(members[find(k)]), len(members[find(k)])) for k in parent}
        got = {r.msg_key: (r.thread_key, r.thread_size) for r in threads.reply_threads(emails).collect()}
        assert got == want

        ts = {r.msg_key: r.sent_ts for r in rows}
        depth = collections.defaultdict(int)
        for o, r in sorted(pairs, key=lambda p: ts[p[1]]):
            depth[r] = max(depth[r], depth[o] + 1)
        got_depth = {r.msg_key: r.depth for r in threads.reply_chain_depth(emails).collect()}
        assert got_depth == {k: depth.get(k, 0) for k in parent}


def test_thread_stats(corpora):
    emails, rows = corpora[0]
    stats = threads.thread_stats(emails).collect()
    thread_rows = threads.reply_threads(emails).collect()
    sizes = collections.Counter(r.thread_key for r in thread_rows)
    assert {s.thread_key: s.messages for s in stats} == {k: v for k, v in sizes.items() if v >= 2}
    for s in stats:
        assert s.first_ts <= s.last_ts and s.max_depth >= 1 and 1 <= s.senders <= s.messages


def test_connected_components_on_a_chain_and_a_star(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    star = [("s000", f"s{i:03d}") for i in range(1, 30)]
    edges = spark.createDataFrame(chain + star, "src string, dst string")
    got = {r.node: r.root for r in threads.connected_components(edges).collect()}
    assert all(v == "n000" for k, v in got.items() if k.startswith("n")) and len(got) == 71
    assert all(v == "s000" for k, v in got.items() if k.startswith("s"))


def test_approx_top_within_bounds(corpora):
    for emails, rows in corpora:
        direct = collections.Counter(r.recipients[0] for r in rows if len(r.recipients) == 1)
        n_total = sum(direct.values())
        ranked = sorted(direct.values(), reverse=True)
        c_n = ranked[2] if len(ranked) >= 3 else 0
        got = traffic.approx_top_direct_recipients(emails, 3).collect()
        assert len(got) == min(3, len(direct))
        for r in got:
            assert abs(r.estimated_count - direct[r.recipient]) <= 0.001 * n_total
            assert direct[r.recipient] >= c_n - 0.002 * n_total


def test_approx_distinct_correspondents(corpora):
    for emails, rows in corpora:
        exact = collections.defaultdict(set)
        for r in rows:
            exact[r.sender].update(r.recipients)
        want = {s: len(v) for s, v in exact.items() if v}
        got = {r.sender: r.estimated_recipients for r in traffic.approx_distinct_correspondents(emails).collect()}
        assert set(got) == set(want)
        for s, d in want.items():
            if d <= 100:
                assert got[s] == d
            else:
                assert abs(got[s] - d) <= math.ceil(0.05 * d)


def test_response_quantiles_within_bounds(corpora):
    for emails, rows in corpora:
        secs = sorted(r.response_seconds for r in responses.keyed_response_times(emails).collect())
        m = len(secs)
        got = {r.quantile: r.response_seconds for r in responses.approx_response_seconds_quantiles(emails).collect()}
        assert set(got) == {0.5, 0.9, 0.99}
        for q, v in got.items():
            if m == 0:
                assert v is None
                continue
            assert v in secs
            assert sum(1 for s in secs if s < v) <= q * m + 0.01 * m
            assert sum(1 for s in secs if s <= v) >= q * m - 0.01 * m


def test_plans_have_no_nested_loops_or_python(spark, corpora):
    emails, _ = corpora[0]
    for df in (
        responses.match_responses_exact(emails),
        responses.match_responses_keyed(emails),
        responses.valid_responses(emails),
        traffic.direct_counts(emails),
        traffic.broadcast_counts(emails),
        responses.fastest_responses_exact(emails),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_ingest_plan_has_no_python(spark, small_dir):
    from courier.operators import ingest
    from courier.sources.files import scan_mail_files

    files = spark.read.parquet(f"{small_dir}/mail_files.parquet")
    parsed = ingest.parse_with_reasons(ingest.decode_text(scan_mail_files(files)))
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_top_n_ties_break_by_address(spark):
    from courier.schema import EMAIL_SCHEMA

    rows = [(f"m{i}", None, "s", [addr], "x", i) for i, addr in enumerate(["b", "a", "c", "a", "b", "c", "d"])]
    emails = spark.createDataFrame(rows, EMAIL_SCHEMA)
    got = [(r["rank"], r.recipient, r.direct_count) for r in traffic.top_direct_recipients(emails, 3).collect()]
    assert sorted(got) == [(1, "a", 2), (2, "b", 2), (3, "c", 2)]


def test_latency_median_of_a_hot_responder(spark):
    from courier.schema import EMAIL_SCHEMA

    # Made-up mail: one message from a to b, then 20,000 answers from b, one per second,
    # and a second year holding three answers.
    n = 20000
    rows = [("o", None, "a", ["b"], "plan", 0)]
    rows += [(f"r{i:05d}", None, "b", ["a"], "Re: plan", i) for i in range(1, n + 1)]
    year2 = 366 * 86400
    rows += [("o2", None, "a", ["b"], "late", year2)] + [(f"s{i}", None, "b", ["a"], "late", year2 + i) for i in (5, 9, 7)]
    emails = spark.createDataFrame(rows, EMAIL_SCHEMA).repartition(8)
    got = {(r.responder, r.year): r for r in responses.responder_latency_by_year(emails).collect()}
    assert set(got) == {("b", 1970), ("b", 1971)}
    hot = got[("b", 1970)]
    assert (hot.responses, hot.min_seconds) == (n, 1)
    # Latencies are 1..n, so the lower median is n/2; the summary may miss it by n/10000 ranks.
    assert abs(hot.median_seconds - n // 2) <= n // 10000
    small = got[("b", 1971)]
    assert (small.responses, small.min_seconds, small.median_seconds) == (3, 5, 7)
