"""How central each address is in the mail network: PageRank over who writes to whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courier.session import scratch_path
from courier.sources.sinks import write_table

DAMPING = 0.85
# Round after which scores are moved to where they are heading.
LEAP_AFTER = 8


def correspondent_pagerank(emails: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """``address`` and ``score`` for every sender and recipient; scores sum to 1.

    An address passes its score on to those it writes to, in proportion to the
    messages they get from it; one that writes to nobody passes it on to all.  What
    is passed on is damped, and the rest is shared evenly.

    Every score is within ``tolerance`` of the exact one, relatively.  A round shrinks
    the summed error to ``DAMPING`` of what it was or less, so after a round that
    changed scores by d in total it is at most d * DAMPING / (1 - DAMPING); rounds end
    when that is small beside the least possible score.  Addresses that write only to each
    other settle slowly: what still changes shrinks by ``DAMPING`` a round, perhaps with
    changing sign, so after some rounds the sum of all such changes to come is added at
    once.  The bound holds from any scores.  Each round is written to the
    shared folder, so a lost executor costs one round at most.
    """
    spark = emails.sparkSession
    mail = emails.select("sender", F.explode_outer("recipients").alias("recipient"))
    pairs = mail.groupBy("sender", "recipient").agg(F.count(F.lit(1)).alias("n"))
    pairs = write_table(pairs, scratch_path(spark, "mail-pairs"))
    sent = pairs.where(F.col("recipient").isNotNull())
    total = sent.groupBy("sender").agg(F.sum("n").alias("sent"))
    edges = sent.join(total, "sender").select("sender", "recipient", (F.col("n") / F.col("sent")).alias("share"))
    edges = write_table(edges, scratch_path(spark, "mail-shares"))
    addresses = pairs.select(F.explode(F.array("sender", "recipient")).alias("address")).where("address is not null").distinct()
    silent = addresses.join(total.select(F.col("sender").alias("address"), F.lit(False).alias("silent")), "address", "left")
    scores = silent.select("address", F.coalesce("silent", F.lit(True)).alias("silent"))
    scores = write_table(scores, scratch_path(spark, "mail-addresses"))
    count = scores.count()
    if count == 0:
        return scores.select("address", F.lit(0.0).alias("score"))
    scores = scores.withColumn("old", F.lit(1.0 / count)).withColumn("score", F.col("old"))
    idle = [scores.where("silent").count() / count]
    leap = DAMPING**2 / (1 - DAMPING**2)
    while True:
        passed = edges.join(scores.select(F.col("address").alias("sender"), "score"), "sender")
        passed = passed.groupBy(F.col("recipient").alias("address")).agg(F.sum(F.col("score") * F.col("share")).alias("passed"))
        even = (1 - DAMPING + DAMPING * idle[-1]) / count
        new = F.lit(even) + DAMPING * F.coalesce("passed", F.lit(0.0))
        scores = scores.select("address", "silent", F.col("old").alias("before"), F.col("score").alias("old")).join(passed, "address", "left")
        scores = write_table(scores.select("address", "silent", "before", "old", new.alias("score")), scratch_path(spark, "mail-scores"))
        idle_score = F.sum(F.when(F.col("silent"), F.col("score")).otherwise(0.0)).alias("idle")
        after = scores.agg(F.sum(F.abs(F.col("score") - F.col("old"))).alias("changed"), idle_score).first()
        idle.append(after["idle"])
        if after["changed"] * DAMPING / (1 - DAMPING) <= tolerance * (1 - DAMPING) / count:
            return scores.select("address", "score")
        if len(idle) == LEAP_AFTER + 1:
            scores = scores.withColumn("score", F.col("score") + (F.col("score") - F.col("before")) * leap)
            idle.append(idle[-1] + (idle[-1] - idle[-3]) * leap)
