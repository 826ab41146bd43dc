"""Conversation threads over the exhaustive response pairs.

Both algorithms are iterative DataFrame jobs.  Every round is checkpointed to
the cluster's shared checkpoint folder, so lineage stays one round deep and a
lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courier.operators.responses import ASKED, answered_subjects, original_side, response_side


def _star_round(edges: DataFrame) -> DataFrame:
    """One large-star then one small-star step over edges ``(u, v)`` with ``v < u``.

    Large-star links every neighbour above a node to the least member of the
    node's closed neighbourhood; small-star links a node and its lower
    neighbours to the least of them.  Both keep components intact, and
    alternating them reaches a forest of stars around each component's least
    member in O(log^2 n) rounds (Kiveris et al., 2014).
    """
    sym = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = sym.groupBy("u").agg(F.min("v").alias("m"))
    large = (
        sym.where(F.col("v") > F.col("u"))
        .join(least, "u")
        .select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
        .distinct()
    )
    lows = large.groupBy("u").agg(F.min("v").alias("m"))
    small = large.join(lows, "u").select(
        F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")
    )
    return small.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that has an edge; root is the least node of its component.

    ``edges`` has string columns ``src`` and ``dst``; direction is ignored.
    """
    current = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
        .checkpoint()
    )
    while True:
        current = _star_round(current).checkpoint()
        parents = current.select(F.col("u").alias("v")).distinct()
        # Converged when every edge points at a node that has no parent: a star forest.
        if current.join(parents, "v", "left_semi").isEmpty():
            break
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _answering(responses: DataFrame) -> DataFrame:
    """Responses by the addresses of what they may answer."""
    return responses.select(
        F.col("r_recipient").alias("original_sender"), F.col("responder").alias("o_recipient"), "response_subject", "response_key", "response_ts"
    )


def thread_links(emails: DataFrame) -> DataFrame:
    """Some of the exhaustive pairs, as ``src`` and ``dst``, that join the same messages into threads as all of them.

    Every original links to the latest response that any matching subject has, if that
    is later, and every response to the earliest original of each subject that it
    answers, if that is earlier.  Those two are a pair themselves, so all pairs lie
    within what this connects, with one link for each original and recipient.
    """
    o, r = original_side(emails), response_side(emails)
    matched = answered_subjects(emails, "msg_key")
    up = o.select(*ASKED, "original_subject", "original_key", "original_ts").join(
        matched.groupBy(*ASKED, "original_subject").agg(F.max("last").alias("last")), [*ASKED, "original_subject"]
    )
    down = _answering(r).join(matched.select(*ASKED, "response_subject", "first"), [*ASKED, "response_subject"])
    up = up.where(F.col("last.ts") > F.col("original_ts")).select(F.col("original_key").alias("src"), F.col("last.msg_key").alias("dst"))
    down = down.where(F.col("response_ts") > F.col("first.ts")).select(F.col("first.msg_key").alias("src"), F.col("response_key").alias("dst"))
    return up.unionByName(down)


def reply_threads(emails: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """``msg_key``, ``thread_key`` (least key of its component) and ``thread_size`` per message."""
    if pairs is None:
        edges = thread_links(emails)
    else:
        edges = pairs.select(F.col("original_key").alias("src"), F.col("response_key").alias("dst"))
    comps = connected_components(edges)
    labelled = emails.select("msg_key").join(
        comps.select(F.col("node").alias("msg_key"), "root"), "msg_key", "left"
    ).select("msg_key", F.coalesce("root", "msg_key").alias("thread_key"))
    sizes = labelled.groupBy("thread_key").agg(F.count(F.lit(1)).alias("thread_size"))
    return labelled.join(sizes, "thread_key").select("msg_key", "thread_key", "thread_size")


def reply_chain_depth(emails: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """``msg_key`` and ``depth``: edges on the longest response chain ending at the message.

    Level k holds the messages reached by some chain of exactly k edges.  Each
    level is contained in the one before (drop a chain's first edge), so a
    message's depth is the number of levels holding it.  A message is in the next
    level if it is later than the earliest original of this level that it answers, so
    no pairs are built: originals with the same addresses and subject form a group, and
    a response is kept once for each group that it answers.
    """
    if pairs is None:
        asked, answers = _answer_groups(emails)
    else:
        asked = pairs.select(F.struct("original_key").alias("g"), F.col("original_key").alias("node"), F.lit(0).alias("ts")).distinct()
        answers = pairs.select(F.struct("original_key").alias("g"), F.col("response_key").alias("node"), F.lit(1).alias("ts"))
    asked, answers = asked.checkpoint(), answers.checkpoint()
    counts = answers.select("node").distinct().select("node", F.lit(1).cast("long").alias("k"))
    rounds = 0
    while not answers.isEmpty():
        rounds += 1
        reached = asked.join(answers.select("node").distinct(), "node", "left_semi")
        if rounds % 8 == 0:
            asked = reached = reached.checkpoint()
        earliest = reached.groupBy("g").agg(F.min("ts").alias("first_ts"))
        answers = answers.join(earliest, "g").where(F.col("ts") > F.col("first_ts")).select("g", "node", "ts").checkpoint()
        counts = counts.unionByName(answers.select("node").distinct().select("node", F.lit(1).cast("long").alias("k")))
        if rounds % 8 == 0:
            counts = counts.groupBy("node").agg(F.sum("k").alias("k")).checkpoint()
    depth = counts.groupBy("node").agg(F.sum("k").alias("depth"))
    return (
        emails.select("msg_key")
        .join(depth.select(F.col("node").alias("msg_key"), "depth"), "msg_key", "left")
        .select("msg_key", F.coalesce("depth", F.lit(0)).cast("long").alias("depth"))
    )


def _answer_groups(emails: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Originals and responses as ``g``, ``node`` and ``ts``: a response answers the earlier originals of its groups.

    A group is named by its earliest original and the recipient.
    """
    o, r = original_side(emails), response_side(emails)
    matched = answered_subjects(emails, "msg_key").withColumn("g", F.struct("first.msg_key", "o_recipient"))
    groups = matched.groupBy(*ASKED, "original_subject").agg(F.first("g").alias("g"))
    asked = o.join(groups, [*ASKED, "original_subject"]).select("g", F.col("original_key").alias("node"), F.col("original_ts").alias("ts"))
    answers = _answering(r).join(matched.select(*ASKED, "response_subject", "g", "first"), [*ASKED, "response_subject"])
    answers = answers.where(F.col("response_ts") > F.col("first.ts"))
    return asked, answers.select("g", F.col("response_key").alias("node"), F.col("response_ts").alias("ts"))


def thread_stats(emails: DataFrame) -> DataFrame:
    """Per thread of two or more messages: size, distinct senders, time span and deepest chain."""
    threads = reply_threads(emails).where(F.col("thread_size") >= 2)
    depth = reply_chain_depth(emails)
    members = threads.join(emails.select("msg_key", "sender", "sent_ts"), "msg_key").join(depth, "msg_key")
    return members.groupBy("thread_key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("sender").alias("senders"),
        F.min("sent_ts").alias("first_ts"),
        F.max("sent_ts").alias("last_ts"),
        F.max("depth").alias("max_depth"),
    )
