"""Pairing messages with their responses.

``r`` answers ``o`` when ``r``'s subject contains ``o``'s subject literally and
case-sensitively, ``r`` is strictly later, comes from another sender who was
one of ``o``'s recipients, and names ``o``'s sender among its recipients.
Null subjects never pair; the empty subject is contained in every subject.

The exhaustive definition is a theta join, but its two address conditions
become equalities once recipients are exploded on both sides:
``o.recipient = r.sender`` and ``o.sender = r.recipient``.  Because
recipient sets are distinct, each valid pair meets exactly one edge on each
side, so the equi-join needs no ``distinct``.  The cost is the sum over
address pairs of count(a->b) x count(b->a).  Two addresses that write to each
other all the time, such as two auto-responders, would keep one task busy for
long, so the messages of such a pair are cut into parts on both sides, and each
two parts meet in a task.

The keyed shortcut adds the reply key (lower-cased subject with a single
``re: `` prefix) to the join key.  Its pairs are exactly the exhaustive pairs
whose two reply keys are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courier.functions.subjects import reply_key
from courier.operators.keys import filter_by_keys
from courier.operators.traffic import send_day
from courier.schema import PAIR_COLUMNS, TIMED_PAIR_COLUMNS
from courier.sources.journal import EMAILS_CTE as _E


# Comparisons of messages that one task makes for one address pair, or one reply key and responder.
TASK_COMPARISONS = 20_000_000
# Busy groups that are broadcast; more of them are joined by a shuffle.
BROADCAST_PAIRS = 100_000
# Time spans, in seconds, in which the fastest responses are looked for before all pairs are.
SPANS = (60, 3600, 7 * 86400)


def reply_keys(emails: DataFrame) -> DataFrame:
    """``msg_key``, ``sender`` and the ``reply_key`` of the subject (null for a null subject)."""
    return emails.select("msg_key", "sender", reply_key(F.col("subject")).alias("reply_key"))


def recipient_edges(emails: DataFrame) -> DataFrame:
    """One row per message and distinct recipient with the message's reply key."""
    return emails.select(
        "msg_key",
        "sender",
        F.explode("recipients").alias("recipient"),
        reply_key(F.col("subject")).alias("reply_key"),
    )


def original_side(emails: DataFrame, with_key: bool = False) -> DataFrame:
    """Original side: one row per message and recipient other than the sender."""
    cols = [
        F.col("msg_key").alias("original_key"),
        F.col("email_id").alias("original_id"),
        F.col("sender").alias("original_sender"),
        F.col("subject").alias("original_subject"),
        F.col("sent_ts").alias("original_ts"),
        F.explode("recipients").alias("o_recipient"),
    ]
    if with_key:
        cols.append(reply_key(F.col("subject")).alias("o_reply_key"))
    side = emails.where(F.col("subject").isNotNull() & (F.size("recipients") > 0)).select(*cols)
    # A self-addressed edge can never meet a response from another sender.
    return side.where(F.col("o_recipient") != F.col("original_sender"))


def response_side(emails: DataFrame, with_key: bool = False) -> DataFrame:
    """Response side: one row per message and recipient other than the sender."""
    cols = [
        F.col("msg_key").alias("response_key"),
        F.col("email_id").alias("response_id"),
        F.col("sender").alias("responder"),
        F.col("subject").alias("response_subject"),
        F.col("sent_ts").alias("response_ts"),
        F.explode("recipients").alias("r_recipient"),
    ]
    if with_key:
        cols.append(reply_key(F.col("subject")).alias("r_reply_key"))
    side = emails.where(F.col("subject").isNotNull() & (F.size("recipients") > 0)).select(*cols)
    return side.where(F.col("r_recipient") != F.col("responder"))


def _answers() -> F.Column:
    """The conditions left after the address equalities of the join."""
    return (
        F.col("response_subject").contains(F.col("original_subject"))
        & (F.col("response_ts") > F.col("original_ts"))
        & (F.col("responder") != F.col("original_sender"))
    )


def _busy_groups(o: DataFrame, r: DataFrame, same: list[tuple[str, str]]) -> DataFrame:
    """Groups of equal ``same`` columns with more comparisons than one task should make, and into how many ``parts`` to divide them.

    ``o_parts`` and ``r_parts`` say into how many each side is cut.  Each part of one side meets each of the other, so
    the larger side is cut more often and few rows are sent twice.
    """
    there = o.groupBy(*(F.col(left).alias(f"g{i}") for i, (left, _) in enumerate(same))).agg(F.count(F.lit(1)).alias("there"))
    back = r.groupBy(*(F.col(right).alias(f"g{i}") for i, (_, right) in enumerate(same))).agg(F.count(F.lit(1)).alias("back"))
    parts = F.ceil(F.col("there") * F.col("back") / F.lit(TASK_COMPARISONS)).cast("int")
    groups = [f"g{i}" for i in range(len(same))]
    busy = there.join(back, groups).withColumn("parts", parts).where(F.col("parts") > 1)
    cuts = F.ceil(F.sqrt(F.col("parts") * F.col("there") / F.col("back"))).cast("int")
    busy = busy.withColumn("o_parts", F.least("parts", cuts))
    return busy.select(*groups, "parts", "o_parts", F.ceil(F.col("parts") / F.col("o_parts")).cast("int").alias("r_parts"))


def _divided_join(o: DataFrame, r: DataFrame, busy_on: list[tuple[str, str]], same: list[tuple[str, str]] | None = None) -> DataFrame:
    """``o`` and ``r`` joined where the columns of ``busy_on`` and ``same`` are equal.

    Both sides of a busy group of ``busy_on`` are cut into parts, and each two parts meet in a task.
    """
    busy = _busy_groups(o, r, busy_on)
    same = [*busy_on, *(same or [])]
    few = busy.limit(BROADCAST_PAIRS + 1).collect()
    if few:
        if len(few) <= BROADCAST_PAIRS:
            busy = F.broadcast(o.sparkSession.createDataFrame(few, busy.schema))
        mine = [F.col(left) == F.col(f"g{i}") for i, (left, _) in enumerate(busy_on)]
        theirs = [F.col(right) == F.col(f"g{i}") for i, (_, right) in enumerate(busy_on)]
        o_parts, r_parts = F.coalesce("o_parts", F.lit(1)), F.coalesce("r_parts", F.lit(1))
        o = o.join(busy, mine, "left").withColumn("o_part", F.pmod(F.xxhash64("original_key"), o_parts))
        o = o.withColumn("o_other", F.explode(F.sequence(F.lit(0), r_parts - 1))).drop(*busy.columns)
        r = r.join(busy, theirs, "left").withColumn("r_part", F.pmod(F.xxhash64("response_key"), r_parts))
        r = r.withColumn("r_other", F.explode(F.sequence(F.lit(0), o_parts - 1))).drop(*busy.columns)
        same += [("o_part", "r_other"), ("o_other", "r_part")]
    return o.join(r, [o[left] == r[right] for left, right in same], "inner")


def _address_join(o: DataFrame, r: DataFrame, same: list[tuple[str, str]] | None = None) -> DataFrame:
    """Pairs whose addresses match crosswise, and whose columns in ``same`` are equal, that meet the other conditions."""
    return _divided_join(o, r, [("original_sender", "r_recipient"), ("o_recipient", "responder")], same).where(_answers())


ASKED = ["original_sender", "o_recipient"]
BETWEEN = ["low", "high"]


def _sent(emails: DataFrame, *columns: str) -> DataFrame:
    """One row per message with a subject and recipient other than the sender."""
    sent = emails.where(F.col("subject").isNotNull() & (F.size("recipients") > 0))
    return sent.select("sender", F.explode("recipients").alias("recipient"), *columns).where(F.col("recipient") != F.col("sender"))


def _both_ways(sent: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``sent`` by direction: what the lower of two addresses wrote to the higher, and what came back.

    The addresses become ``low`` and ``high``, and all columns are named ``up_...`` and ``down_...``.
    """
    others = [c for c in sent.columns if c not in ("sender", "recipient")]

    def side(way: str, low: str, high: str) -> DataFrame:
        names = {"low": low, "high": high} | {c: c for c in others}
        return sent.where(F.col(low) < F.col(high)).select(*[F.col(c).alias(f"{way}_{name}") for name, c in names.items()])

    return side("up", "sender", "recipient"), side("down", "recipient", "sender")


def answered_subjects(emails: DataFrame, *first_and_last: str) -> DataFrame:
    """Subjects between two addresses of which one answers the other.

    ``first`` is the earliest original under the one subject and ``last`` the latest
    response under the other, each as a struct of ``ts`` and the columns asked for.  The distinct
    subjects between two addresses are matched once, for both directions, however many messages bear them.
    """

    def subjects(sent: DataFrame, way: str) -> DataFrame:
        message = F.struct(F.col(f"{way}_sent_ts").alias("ts"), *[F.col(f"{way}_{c}").alias(c) for c in first_and_last])
        # Dealt out by the two addresses alone, the rows serve the sums and the join.
        addresses = [f"{way}_{c}" for c in BETWEEN]
        by_subject = sent.repartition(*addresses).groupBy(*addresses, f"{way}_subject")
        return by_subject.agg(F.min(message).alias(f"{way}_first"), F.max(message).alias(f"{way}_last"))

    up, down = _both_ways(_sent(emails, "subject", "sent_ts", *first_and_last))
    up, down = subjects(up, "up"), subjects(down, "down")
    down_answers = F.col("down_subject").contains(F.col("up_subject")) & (F.col("down_last.ts") > F.col("up_first.ts"))
    up_answers = F.col("up_subject").contains(F.col("down_subject")) & (F.col("up_last.ts") > F.col("down_first.ts"))
    met = up.join(down, [up[f"up_{c}"] == down[f"down_{c}"] for c in BETWEEN]).where(down_answers | up_answers)

    def matched(original: str, response: str, answers) -> F.Column:
        addresses = ("up_low", "up_high") if original == "up" else ("up_high", "up_low")
        return F.when(answers, F.struct(
            F.col(addresses[0]).alias("original_sender"), F.col(addresses[1]).alias("o_recipient"),
            F.col(f"{original}_subject").alias("original_subject"), F.col(f"{response}_subject").alias("response_subject"),
            F.col(f"{original}_first").alias("first"), F.col(f"{response}_last").alias("last"),
        ))

    found = F.array(matched("up", "down", down_answers), matched("down", "up", up_answers))
    return met.select(F.explode(F.array_compact(found)).alias("m")).select("m.*")


def _in_time(emails: DataFrame) -> DataFrame:
    """Originals that may be answered, and the responses whose subjects answer them, by addresses and original subject.

    A row has an ``original_key`` or a ``response_key``, and its ``ts``.  A response comes once for each original
    subject that it answers, however many originals bear it, so this grows with the messages and not with the pairs.
    """
    bears = ["sender", "recipient", "subject"]
    asked, answer = (
        F.struct(F.col(a).alias("sender"), F.col(b).alias("recipient"), F.col(c).alias("subject"), F.lit(is_original).alias("is_original"))
        for a, b, c, is_original in [(*ASKED, "original_subject", True), (*ASKED[::-1], "response_subject", False)]
    )
    roles = answered_subjects(emails).select("original_subject", F.explode(F.array(asked, answer)).alias("m"))
    roles = roles.select("m.*", "original_subject").repartition(*bears).distinct()
    sent = emails.where(F.col("subject").isNotNull()).select(
        "sender", F.explode("recipients").alias("recipient"), "subject", "msg_key", F.col("sent_ts").alias("ts")
    ).where(F.col("recipient") != F.col("sender"))
    is_original = F.col("is_original")
    return sent.join(roles, bears).select(
        F.when(is_original, F.col("sender")).otherwise(F.col("recipient")).alias("original_sender"),
        F.when(is_original, F.col("recipient")).otherwise(F.col("sender")).alias("o_recipient"),
        "original_subject",
        F.when(is_original, F.col("msg_key")).alias("original_key"),
        F.when(~is_original, F.col("msg_key")).alias("response_key"),
        "ts",
    )


def response_waits(emails: DataFrame) -> DataFrame:
    """The exhaustive pairs summed up for each response and original subject that it answers.

    ``responses`` is the number of pairs, ``min_seconds`` and ``max_seconds`` are their least and greatest wait.
    """
    is_original = F.col("original_key").isNotNull()
    # In the same second responses come first, as only earlier originals are answered.
    before = Window.partitionBy(*ASKED, "original_subject").orderBy("ts", is_original).rowsBetween(Window.unboundedPreceding, 0)
    asked = F.when(is_original, F.col("ts"))
    rows = _in_time(emails).withColumns(
        {"responses": F.count(asked).over(before), "latest": F.max(asked).over(before), "earliest": F.min(asked).over(before)}
    )
    return rows.where(~is_original & (F.col("responses") > 0)).select(
        "original_sender", F.col("o_recipient").alias("responder"), "response_key", "responses",
        (F.col("ts") - F.col("latest")).alias("min_seconds"), (F.col("ts") - F.col("earliest")).alias("max_seconds"),
    )


def exact_pairs_with_keys(emails: DataFrame) -> DataFrame:
    """Exhaustive pairs plus ``same_key``: whether the two reply keys are equal."""
    o = original_side(emails, with_key=False)
    r = response_side(emails, with_key=False)
    same = (reply_key(F.col("original_subject")) == reply_key(F.col("response_subject"))).alias("same_key")
    return _address_join(o, r).select(*PAIR_COLUMNS, same)


def match_exact_between(originals: DataFrame, candidates: DataFrame) -> DataFrame:
    """Exhaustive pairs with the original taken from ``originals`` and the response from ``candidates``."""
    return _address_join(original_side(originals, False), response_side(candidates, False)).select(*PAIR_COLUMNS)


def match_keyed_between(originals: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keyed pairs with the original taken from ``originals`` and the response from ``candidates``."""
    o = original_side(originals, with_key=True)
    r = response_side(candidates, with_key=True)
    return _address_join(o, r, [("o_reply_key", "r_reply_key")]).select(*PAIR_COLUMNS)


def match_responses_exact(emails: DataFrame) -> DataFrame:
    """Every ordered pair (o, r) where r answers o; no time limit, no first-reply rule."""
    return match_exact_between(emails, emails)


def match_responses_keyed(emails: DataFrame) -> DataFrame:
    """Pairs the reply-key shortcut finds: equal reply keys and every response condition."""
    return match_keyed_between(emails, emails)


def keyed_missed_pairs(emails: DataFrame) -> DataFrame:
    """Exhaustive pairs that the reply-key shortcut misses (their reply keys differ).

    One join instead of an anti join of two pair sets: keyed pairs are exactly
    the exhaustive pairs with equal reply keys.
    """
    return exact_pairs_with_keys(emails).where(~F.col("same_key")).select(*PAIR_COLUMNS)


def with_response_seconds(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("response_seconds", F.col("response_ts") - F.col("original_ts"))


def response_times(emails: DataFrame) -> DataFrame:
    """Exhaustive pairs with ``response_seconds`` (always at least 1)."""
    return with_response_seconds(match_responses_exact(emails)).select(*TIMED_PAIR_COLUMNS)


def email_first_responses(emails: DataFrame) -> DataFrame:
    """For every message sent to someone else: its first response, if any, and the wait for it.

    Of responses in the same second the least key is first.  The messages between two
    addresses are walked through backwards in time, so the pairs aren't built.
    """
    is_original = F.col("original_key").isNotNull()
    after = Window.partitionBy(*ASKED, "original_subject").orderBy(F.desc("ts"), ~is_original).rowsBetween(Window.unboundedPreceding, 0)
    answer = F.when(~is_original, F.struct("ts", "response_key", F.col("o_recipient").alias("responder")))
    rows = _in_time(emails).withColumn("next", F.min(answer).over(after)).where(is_original & F.col("next").isNotNull())
    best = F.min(F.struct("next.ts", "next.response_key", "next.responder", F.col("next.ts") - F.col("ts")))
    first = rows.groupBy(F.col("original_key").alias("msg_key")).agg(best.alias("first"))
    asked = emails.where(F.exists("recipients", lambda address: address != F.col("sender"))).select("msg_key")
    found = first.select("msg_key", F.inline(F.array("first")).alias("ts", "first_response_key", "first_responder", "response_seconds"))
    return asked.join(found, "msg_key", "left").select(
        "msg_key", F.col("first_response_key").isNotNull().alias("answered"), "first_response_key", "first_responder", "response_seconds"
    )


def keyed_response_times(emails: DataFrame) -> DataFrame:
    return with_response_seconds(match_responses_keyed(emails)).select(*TIMED_PAIR_COLUMNS)


def _fastest_order() -> list:
    return [F.asc("response_seconds"), F.asc("original_key"), F.asc("response_key")]


def fastest(timed_pairs: DataFrame, n: int) -> DataFrame:
    """First ``n`` timed pairs by latency, then keys; ``rank`` from 1."""
    limited = timed_pairs.orderBy(*_fastest_order()).limit(n)
    ranked = limited.withColumn("rank", F.row_number().over(Window.orderBy(*_fastest_order())).cast("long"))
    return ranked.select("rank", *TIMED_PAIR_COLUMNS)


def _near_answers(emails: DataFrame, seconds: int, with_key: bool) -> DataFrame:
    """Keys of the messages that were sent at most ``seconds`` before or after one the other way between the same two addresses.

    All pairs at most ``seconds`` apart lie among them.  Every message goes once to each of its correspondents'
    groups, with no more than its key, time and direction.
    """
    sent = emails.where(F.col("subject").isNotNull()).select(
        "msg_key", "sender", F.explode("recipients").alias("recipient"), F.col("sent_ts").alias("ts"), *(["subject"] if with_key else [])
    ).where(F.col("recipient") != F.col("sender"))
    between = [F.least("sender", "recipient"), F.greatest("sender", "recipient")]
    # Two groups with the same hash only let a few messages more through.
    group = F.xxhash64(*between, *([reply_key(F.col("subject"))] if with_key else []))
    sent = sent.select(group.alias("g"), (F.col("sender") < F.col("recipient")).alias("up"), "ts", "msg_key")
    earlier = Window.partitionBy("g").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("g").orderBy(F.desc("ts")).rowsBetween(Window.unboundedPreceding, 0)
    up, down = F.when(F.col("up"), F.col("ts")), F.when(~F.col("up"), F.col("ts"))
    asked = F.when(F.col("up"), F.max(down).over(earlier)).otherwise(F.max(up).over(earlier))
    answered = F.when(F.col("up"), F.min(down).over(later)).otherwise(F.min(up).over(later))
    times = sent.select("msg_key", "ts", asked.alias("asked"), answered.alias("answered"))
    near = (F.col("ts") - F.col("asked") <= seconds) | (F.col("answered") - F.col("ts") <= seconds)
    return times.where(near).select("msg_key").distinct()


def _pairs_within(emails: DataFrame, seconds: int, with_key: bool) -> DataFrame:
    """Timed pairs at most ``seconds`` apart: a response falls into the same span of time as its original or the next.

    Spans are eight times as long, so that few originals lie near enough to the end of one to be needed in the next.
    """
    o, r = original_side(emails, with_key), response_side(emails, with_key)
    length = 8 * seconds
    spans = F.array(F.floor(F.col("original_ts") / length), F.floor((F.col("original_ts") + seconds) / length))
    o = o.withColumn("o_span", F.explode(F.array_distinct(spans)))
    r = r.withColumn("r_span", F.floor(F.col("response_ts") / length))
    same = [("o_recipient", "responder"), ("original_sender", "r_recipient"), ("o_span", "r_span")]
    same += [("o_reply_key", "r_reply_key")] if with_key else []
    pairs = o.join(r, [o[left] == r[right] for left, right in same]).where(_answers())
    return with_response_seconds(pairs).where(F.col("response_seconds") <= seconds).select(*TIMED_PAIR_COLUMNS)


def _fastest_responses(emails: DataFrame, n: int, with_key: bool) -> DataFrame:
    """The ``n`` fastest pairs, without building the slow ones where there are enough fast ones.

    If ``n`` pairs lie within a span, the fastest do.
    """
    for seconds in SPANS:
        near = _near_answers(emails, seconds, with_key).persist()
        try:
            found = fastest(_pairs_within(filter_by_keys(emails, near, "msg_key"), seconds, with_key), n)
            rows = found.collect()
        finally:
            near.unpersist()
        if len(rows) == n:
            return emails.sparkSession.createDataFrame(rows, found.schema)
    return fastest(keyed_response_times(emails) if with_key else response_times(emails), n)


def fastest_responses_exact(emails: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` fastest of all pairs."""
    return _fastest_responses(emails, n, with_key=False)


def fastest_responses_keyed(emails: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` fastest of the pairs that the reply-key shortcut finds."""
    return _fastest_responses(emails, n, with_key=True)


def compare_rankings(exact: DataFrame, keyed: DataFrame) -> DataFrame:
    """Rank-by-rank comparison of two ranked pair lists (at most n rows each)."""
    x = exact.select("rank", F.col("original_key").alias("exact_original_key"), F.col("response_key").alias("exact_response_key"))
    k = keyed.select("rank", F.col("original_key").alias("keyed_original_key"), F.col("response_key").alias("keyed_response_key"))
    agrees = F.col("exact_original_key").eqNullSafe(F.col("keyed_original_key")) & F.col(
        "exact_response_key"
    ).eqNullSafe(F.col("keyed_response_key"))
    return x.join(k, "rank", "full").select(
        "rank", "exact_original_key", "exact_response_key", "keyed_original_key", "keyed_response_key", agrees.alias("agrees")
    )


def compare_response_rankings(emails: DataFrame, n: int = 5) -> DataFrame:
    """Whether the keyed shortcut returns the same n fastest responses as the exhaustive definition."""
    return compare_rankings(fastest_responses_exact(emails, n), fastest_responses_keyed(emails, n))


def valid_responses(emails: DataFrame) -> DataFrame:
    """Every keyed candidate (o, r) with each response condition as a boolean.

    Candidates: distinct messages with non-null subjects, equal reply keys and
    ``r.sender`` among ``o``'s recipients (self-addressed mail included).  Where one
    responder has very many messages under one reply key, several tasks share them.
    """
    base = emails.where(F.col("subject").isNotNull())
    o = base.select(
        F.col("msg_key").alias("original_key"),
        F.col("sender").alias("original_sender"),
        F.col("subject").alias("original_subject"),
        F.col("sent_ts").alias("original_ts"),
        F.explode("recipients").alias("o_recipient"),
        reply_key(F.col("subject")).alias("o_reply_key"),
    )
    r = base.select(
        F.col("msg_key").alias("response_key"),
        F.col("sender").alias("responder"),
        F.col("subject").alias("response_subject"),
        F.col("sent_ts").alias("response_ts"),
        F.col("recipients").alias("r_recipients"),
        reply_key(F.col("subject")).alias("r_reply_key"),
    )
    cand = _divided_join(o, r, [("o_reply_key", "r_reply_key"), ("o_recipient", "responder")])
    cand = cand.where(F.col("original_key") != F.col("response_key"))
    contained = F.col("response_subject").contains(F.col("original_subject"))
    later = F.col("response_ts") > F.col("original_ts")
    other = F.col("responder") != F.col("original_sender")
    answered = F.array_contains("r_recipients", F.col("original_sender"))
    return cand.select(
        "original_key",
        "response_key",
        contained.alias("contained"),
        later.alias("later"),
        other.alias("other_sender"),
        answered.alias("answered"),
        (contained & later & other & answered).alias("valid"),
    )


def responder_latency_summary(emails: DataFrame) -> DataFrame:
    """Per responder: exhaustive responses sent, fastest and slowest response seconds."""
    return response_waits(emails).groupBy("responder").agg(
        F.sum("responses").alias("responses"), F.min("min_seconds").alias("min_seconds"), F.max("max_seconds").alias("max_seconds")
    )


def responder_latency_by_year(emails: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per responder and UTC year of the response: responses, fastest and approximate median seconds.

    The median is the lower median (the ceil(n/2)-th smallest latency) taken
    from a ``percentile_approx`` summary, so a responder holding a large share
    of all pairs is combined map-side in bounded memory rather than gathered
    into one task.  Its rank error is at most ``n / accuracy``; groups of
    fewer than ``accuracy / 2`` pairs get the exact lower median.
    """
    return (
        response_times(emails)
        .groupBy("responder", F.year(send_day(F.col("response_ts"))).alias("year"))
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.min("response_seconds").alias("min_seconds"),
            F.percentile_approx("response_seconds", F.lit(0.5), accuracy).cast("long").alias("median_seconds"),
        )
        .select("responder", F.col("year").cast("int"), "responses", "min_seconds", "median_seconds")
    )


def address_pair_reply_counts(emails: DataFrame) -> DataFrame:
    """Exhaustive pairs per ordered (original_sender, responder) with the fastest latency."""
    waits = response_waits(emails).groupBy("original_sender", "responder")
    return waits.agg(F.sum("responses").alias("pairs"), F.min("min_seconds").alias("fastest_seconds"))


def approx_response_seconds_quantiles(
    emails: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of keyed response times (values that occur among the pairs).

    ``percentile_approx`` merges per-partition Greenwald-Khanna summaries; with
    ``accuracy`` 10000 the rank error is at most 0.01 % of the pairs.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = keyed_response_times(emails).agg(F.percentile_approx("response_seconds", qs, accuracy).alias("v"))
    rows = F.transform(
        qs, lambda q, i: F.struct(q.alias("quantile"), F.get(F.col("v"), i).cast("long").alias("response_seconds"))
    )
    return agg.select(F.inline(rows))


# Reference SQL (DuckDB) over the journal's email table E.


def _reply_key_sql(s: str) -> str:
    return f"CASE WHEN starts_with(lower({s}), 're: ') THEN lower({s}) ELSE 're: ' || lower({s}) END"


_PAIRS_CTE = _E + f"""
, edges AS (SELECT msg_key, sender, unnest(recipients) AS rcpt FROM e WHERE subject IS NOT NULL)
, exact_pairs AS (
  SELECT o.msg_key AS original_key, r.msg_key AS response_key, o.email_id AS original_id, r.email_id AS response_id,
         o.sender AS original_sender, r.sender AS responder, o.subject AS original_subject,
         r.subject AS response_subject, o.sent_ts AS original_ts, r.sent_ts AS response_ts,
         {_reply_key_sql('o.subject')} = {_reply_key_sql('r.subject')} AS same_key
  FROM edges a JOIN edges b ON a.rcpt = b.sender AND a.sender = b.rcpt
  JOIN e o ON o.msg_key = a.msg_key JOIN e r ON r.msg_key = b.msg_key
  WHERE r.sender <> o.sender AND r.sent_ts > o.sent_ts AND contains(r.subject, o.subject))
"""

_PAIR_COLS = ", ".join(PAIR_COLUMNS)
_TIMED = f"{_PAIR_COLS}, response_ts - original_ts AS response_seconds"

MATCH_RESPONSES_EXACT_SQL = _PAIRS_CTE + f"SELECT {_PAIR_COLS} FROM exact_pairs"

MATCH_RESPONSES_KEYED_SQL = _PAIRS_CTE + f"SELECT {_PAIR_COLS} FROM exact_pairs WHERE same_key"

KEYED_MISSED_PAIRS_SQL = _PAIRS_CTE + f"SELECT {_PAIR_COLS} FROM exact_pairs WHERE NOT same_key"

RESPONSE_TIMES_SQL = _PAIRS_CTE + f"SELECT {_TIMED} FROM exact_pairs"

_FASTEST = """
SELECT CAST(row_number() OVER (ORDER BY response_seconds, original_key, response_key) AS BIGINT) AS rank, *
FROM (SELECT {cols} FROM exact_pairs {where}) ORDER BY response_seconds, original_key, response_key LIMIT 5
"""

FASTEST_RESPONSES_EXACT_SQL = _PAIRS_CTE + _FASTEST.format(cols=_TIMED, where="")

FASTEST_RESPONSES_KEYED_SQL = _PAIRS_CTE + _FASTEST.format(cols=_TIMED, where="WHERE same_key")

COMPARE_RESPONSE_RANKINGS_SQL = _PAIRS_CTE + """
, x AS (SELECT row_number() OVER (ORDER BY response_ts - original_ts, original_key, response_key) AS rank,
               original_key, response_key FROM exact_pairs
        ORDER BY response_ts - original_ts, original_key, response_key LIMIT 5)
, k AS (SELECT row_number() OVER (ORDER BY response_ts - original_ts, original_key, response_key) AS rank,
               original_key, response_key FROM exact_pairs WHERE same_key
        ORDER BY response_ts - original_ts, original_key, response_key LIMIT 5)
SELECT CAST(coalesce(x.rank, k.rank) AS BIGINT) AS rank,
       x.original_key AS exact_original_key, x.response_key AS exact_response_key,
       k.original_key AS keyed_original_key, k.response_key AS keyed_response_key,
       (x.original_key IS NOT DISTINCT FROM k.original_key AND x.response_key IS NOT DISTINCT FROM k.response_key)
         AS agrees
FROM x FULL OUTER JOIN k ON x.rank = k.rank
"""

RESPONDER_LATENCY_SUMMARY_SQL = _PAIRS_CTE + """
SELECT responder, count(*) AS responses, min(response_ts - original_ts) AS min_seconds,
       max(response_ts - original_ts) AS max_seconds
FROM exact_pairs GROUP BY responder
"""

# Exact lower median; equal to the summary's answer for groups under accuracy / 2 pairs.
RESPONDER_LATENCY_BY_YEAR_SQL = _PAIRS_CTE + """
SELECT responder, CAST(year(DATE '1970-01-01' + CAST(floor(response_ts / 86400) AS INTEGER)) AS INTEGER) AS year,
       count(*) AS responses, min(response_ts - original_ts) AS min_seconds,
       quantile_disc(response_ts - original_ts, 0.5) AS median_seconds
FROM exact_pairs GROUP BY ALL
"""

ADDRESS_PAIR_REPLY_COUNTS_SQL = _PAIRS_CTE + """
SELECT original_sender, responder, count(*) AS pairs, min(response_ts - original_ts) AS fastest_seconds
FROM exact_pairs GROUP BY original_sender, responder
"""

REPLY_KEYS_SQL = _E + f"SELECT msg_key, sender, {_reply_key_sql('subject')} AS reply_key FROM e"

RECIPIENT_EDGES_SQL = _E + f"""
SELECT msg_key, sender, unnest(recipients) AS recipient, {_reply_key_sql('subject')} AS reply_key FROM e
"""

VALID_RESPONSES_SQL = _E + f"""
, k AS (SELECT *, {_reply_key_sql('subject')} AS rk FROM e WHERE subject IS NOT NULL)
SELECT o.msg_key AS original_key, r.msg_key AS response_key,
       contains(r.subject, o.subject) AS contained, r.sent_ts > o.sent_ts AS later,
       r.sender <> o.sender AS other_sender, list_contains(r.recipients, o.sender) AS answered,
       contains(r.subject, o.subject) AND r.sent_ts > o.sent_ts AND r.sender <> o.sender
         AND list_contains(r.recipients, o.sender) AS valid
FROM k o JOIN k r ON o.rk = r.rk AND o.msg_key <> r.msg_key
WHERE list_contains(o.recipients, r.sender)
"""

EMAIL_FIRST_RESPONSES_SQL = _E + """
, pairs AS (
  SELECT o.msg_key AS original_key, r.msg_key AS response_key, r.sender AS responder, r.sent_ts, r.sent_ts - o.sent_ts AS seconds
  FROM e o JOIN e r ON list_contains(o.recipients, r.sender) AND list_contains(r.recipients, o.sender)
  WHERE contains(r.subject, o.subject) AND r.sent_ts > o.sent_ts AND r.sender <> o.sender),
firsts AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY original_key ORDER BY sent_ts, response_key) = 1)
SELECT msg_key, response_key IS NOT NULL AS answered, response_key AS first_response_key, responder AS first_responder,
       seconds AS response_seconds
FROM e LEFT JOIN firsts ON msg_key = original_key
WHERE len(list_filter(recipients, lambda a: a <> sender)) > 0
"""
