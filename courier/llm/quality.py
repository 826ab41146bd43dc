"""Quality rules that stop at the first one a document breaks, cheapest rejections first.

What a rule costs and how much it rejects is measured on a sample.  Rules are then
tried in the order of rejections per second, so most bad documents leave before the
dear rules run.  The order changes the time taken, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courier.session import scratch_path
from courier.sources.sinks import write_table

# Documents, about, on which rules are tried out.
SAMPLE_DOCS = 4000
WINDOW = 5
SYMBOLS = "#*$%&|<>"
_BLANKS = r"[ \t\n\x0B\f\r]+"


@dataclass(frozen=True)
class Rule:
    """``broken`` is true for documents to reject; null counts as false."""

    name: str
    broken: Column


@dataclass(frozen=True)
class RuleEstimate:
    rule: Rule
    seconds: float
    rejected: float

    @property
    def worth(self) -> float:
        """Share of documents rejected per second."""
        return self.rejected / self.seconds


def _count_chars(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` needs it, also inside its own functions."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie within any ``WINDOW`` words in a row that occur twice or more."""

    def window(words: Column, start: Column) -> list[Column]:
        return [F.get(words, start + i) for i in range(WINDOW)]

    def covered(found: Column) -> Column:
        def same(one: Column, i: Column) -> Column:
            other = F.get(found, i)
            return F.coalesce((one["code"] == other["code"]) & (one["more"] == other["more"]), F.lit(False))

        starts = F.transform(F.filter(found, lambda one, i: same(one, i - 1) | same(one, i + 1)), lambda one: one["at"])
        return F.aggregate(
            F.sort_array(starts),
            F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
            lambda state, at: F.struct(at.alias("last"), (state["n"] + F.least(F.lit(WINDOW), at - state["last"])).alias("n")),
            lambda state: state["n"],
        )

    def closely(codes: Column) -> Column:
        # 96 bits for each window; only texts with a repeated code get here.
        more = F.transform(codes, lambda code, i: F.struct(code.alias("code"), F.hash(*window(words, i)).alias("more"), i.alias("at")))
        return _with(F.sort_array(more), covered)

    places = F.sequence(F.lit(0), F.size(words) - WINDOW)
    codes = F.transform(places, lambda i: F.xxhash64(*window(words, i)))
    repeated = _with(codes, lambda codes: F.when(F.size(F.array_distinct(codes)) < F.size(codes), closely(codes)).otherwise(0))
    return F.when(F.size(words) > WINDOW, repeated).otherwise(0)


def measure_text(docs: DataFrame) -> DataFrame:
    """``docs`` with measures of its ``text``, for rules to use.

    ``n_words`` and ``word_chars`` count words and the characters in them;
    ``n_symbols`` counts marks of markup and money; ``n_lines`` lines with a word and
    ``n_dup_lines`` those equal to an earlier one; ``n_repeat_words`` words within any
    five words in a row that the text has twice or more.  A null text has none.
    Columns of ``docs`` with these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, _BLANKS), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    by_word = _with(words, lambda words: F.struct(F.size(words).alias("n"), _repeated_words(words).alias("repeat")))
    by_line = _with(lines, lambda lines: F.struct(F.size(lines).alias("n"), F.size(F.array_distinct(lines)).alias("distinct")))
    # In columns of their own, so that they are worked out once for all measures.
    counted = docs.withColumns({"_by_word": by_word, "_by_line": by_line})
    by_word, by_line = F.col("_by_word"), F.col("_by_line")
    measured = {
        "n_words": by_word["n"],
        "word_chars": F.length(F.translate(text, " \t\n\x0b\f\r", "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_lines": by_line["n"],
        "n_dup_lines": by_line["n"] - by_line["distinct"],
        "n_repeat_words": by_word["repeat"],
    }
    return counted.withColumns({name: value.cast("long") for name, value in measured.items()}).drop("_by_word", "_by_line")


def too_short_or_repetitive() -> Column:
    """Fewer than ten words, or more than a fifth of them within repeated runs of five."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def default_rules() -> list[Rule]:
    """Rules for prose in any language with letters; they use the columns of :func:`measure_text` and the text."""
    text, words = F.col("text"), F.col("n_words")
    return [
        Rule("symbols", 10 * F.col("n_symbols") > words),
        Rule("word length", ~F.col("word_chars").between(2 * words, 15 * words)),
        Rule("repeated lines", 10 * F.col("n_dup_lines") > 3 * F.col("n_lines")),
        Rule("exclamations", 4 * _count_chars(text, "!") > words),
        Rule("few letters", 10 * _count_chars(text, r"\p{L}") < 7 * F.col("word_chars")),
        Rule("capitals", 2 * _count_chars(text, r"\p{Lu}") > F.col("word_chars")),
        Rule("cut lines", 10 * F.size(F.regexp_extract_all(text, F.lit(r"(?m)(?:\.\.\.|…)\s*$"), F.lit(0))) > 3 * F.col("n_lines")),
        Rule("list items", 10 * F.size(F.regexp_extract_all(text, F.lit(r"(?m)^\s*[-*•]"), F.lit(0))) > 9 * F.col("n_lines")),
    ]


def estimate_rules(docs: DataFrame, rules: list[Rule], sample_docs: int = SAMPLE_DOCS) -> list[RuleEstimate]:
    """What each rule costs and rejects on about ``sample_docs`` documents, most rejections per second first.

    Documents that are too short or repetitive don't count.  A rule's cost is the time
    it adds to reading the sample, the lesser of two runs.
    """
    share = min(1.0, sample_docs / max(docs.count(), 1))
    measured = measure_text(docs.select("text").sample(share, seed=0))
    sample = write_table(measured, scratch_path(docs.sparkSession, "rule-sample")).where(~too_short_or_repetitive())

    def run(broken: Column) -> tuple[float, float]:
        taken = []
        for _ in range(2):
            start = time.perf_counter()
            rejected = sample.agg(F.avg(F.coalesce(broken, F.lit(False)).cast("int")).alias("share")).first()["share"]
            taken.append(time.perf_counter() - start)
        return min(taken), rejected or 0.0

    idle, _ = run(F.length("text") < 0)
    estimates = []
    for rule in rules:
        seconds, rejected = run(rule.broken)
        estimates.append(RuleEstimate(rule, max(seconds - idle, 0.001), rejected))
    return sorted(estimates, key=lambda estimate: -estimate.worth)


def passes_all(rules: list[Rule], rejected: Column | None = None) -> Column:
    """Whether a document breaks none of ``rules``, tried in this order; rows that are ``rejected`` already try none."""
    verdict = F.when(F.lit(False) if rejected is None else rejected, False)
    for rule in rules:
        verdict = verdict.when(rule.broken, False)
    return verdict.otherwise(True)


def judge_documents(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """``docs`` with its measures, ``base_failed`` (too short or repetitive) and ``kept`` (breaks no rule either).

    Rules are tried in the order that :func:`estimate_rules` finds.  A null or
    empty text has no words and isn't kept; repeated rows get the same verdict; an
    empty table gives an empty result.
    """
    measured = measure_text(docs).withColumn("base_failed", too_short_or_repetitive())
    rules = default_rules() if rules is None else rules
    ordered = [estimate.rule for estimate in estimate_rules(docs, rules)]
    return measured.withColumn("kept", passes_all(ordered, F.col("base_failed")))
