"""Toxicity scores from compression: does a dictionary of toxic text shorten a word more than one of ordinary text?

Two zstandard dictionaries are made from labelled texts: the ordinary one is
trained by zstandard, and the toxic one adds the words that toxic texts use far
more often.  Every word of a text is a window that is compressed with both, and
what the toxic dictionary saves is its evidence.  How many words of a text pass
each of a few thresholds decides its score, through a logistic curve calibrated
on labelled texts by toxic words learnt from others.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courier.llm.memory import releasing

GRAM = 5
# Windows stand between two marks that both dictionaries hold.  Without them a
# single word is too short: zstandard stores such blocks as they are, and looks
# for no match in a block's last eight bytes.
MARK = b'X+5yB_8gH^1mD ="'
THRESHOLDS = range(2, 8)
MOST_WORDS = 400_000
FOLDS = 5


def words_of(text: str) -> list[str]:
    """The text's words without full stops and commas."""
    return text.replace(".", " ").replace(",", " ").split()


def _grams(word: str) -> set[str]:
    return {word, *(word[i : i + GRAM] for i in range(len(word) - GRAM + 1))}


def telling_words(toxic: list[str], ordinary: list[str]) -> Counter:
    """Words that hold a run of letters which toxic texts use far more often, with how many toxic texts have them.

    Most of a toxic text reads like any other; a dictionary trained on all of it
    would learn the common words only.  A word or a run of five letters is
    telling when the log-likelihood ratio of the texts that have it is over 14,
    which chance reaches about once in 5,000 runs.  That lets in some words by
    chance, which the calibrated curve allows for; a stricter test would miss the
    words of languages with few toxic texts.
    """
    counts = []
    for texts in (toxic, ordinary):
        seen: Counter = Counter()
        for text in texts:
            seen.update(set().union(*map(_grams, set(words_of(text)))))
        counts.append(seen)
    n_toxic, n_ordinary = len(toxic), len(ordinary)

    def telling(a: int, b: int) -> bool:
        if a * n_ordinary <= 4 * b * n_toxic:
            return False
        share = (a + b) / (n_toxic + n_ordinary)
        return 2 * (a * math.log(a / (n_toxic * share)) + (b * math.log(b / (n_ordinary * share)) if b else 0)) > 14

    grams = {gram for gram, a in counts[0].items() if telling(a, counts[1][gram])}
    found: Counter = Counter()
    for text in toxic:
        found.update(word for word in set(words_of(text)) if not grams.isdisjoint(_grams(word)))
    return found


def train_ordinary(texts: list[str], size: int) -> bytes:
    """A zstandard dictionary of ordinary text; texts too few to train on are the dictionary themselves."""
    import zstandard

    samples = [text[i : i + 200].encode() for text in texts for i in range(0, len(text), 200)]
    whole = b" ".join(samples)
    if len(whole) <= size:
        return whole
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return whole[:size]


@dataclass
class ToxicityModel:
    """Two dictionaries and the logistic curve; ``constant`` is every text's score where labels of a class are missing."""

    toxic: bytes = b""
    ordinary: bytes = b""
    weights: np.ndarray | None = None
    constant: float = 0.0

    def evidence(self) -> Callable[[str], list[float]]:
        """A function from a text to what its words' savings say: counts and shares above each threshold, and length."""
        import zstandard

        def length_with(content: bytes) -> Callable[[bytes], int]:
            settings = zstandard.ZstdCompressionParameters.from_level(
                3,
                min_match=3,
                strategy=zstandard.STRATEGY_BTLAZY2,
                hash_log=17,
                chain_log=17,
                search_log=4,
                window_log=18,
                write_content_size=False,
                write_checksum=False,
                write_dict_id=False,
            )
            raw = zstandard.ZstdCompressionDict(content + MARK, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            compress = zstandard.ZstdCompressor(dict_data=raw, compression_params=settings).compress
            return lambda window: len(compress(window))

        ordinary, toxic = length_with(self.ordinary), length_with(self.ordinary + b" " + self.toxic)
        known: dict[str, int] = {}

        def saved(word: str) -> int:
            window = MARK + word.encode() + b" " + MARK[:8]
            known[word] = value = ordinary(window) - toxic(window)
            return value

        def evidence(text: str) -> list[float]:
            if len(known) > MOST_WORDS:
                known.clear()
            words = words_of(text)
            savings = Counter(known[word] if word in known else saved(word) for word in words)
            above = [sum(n for value, n in savings.items() if value >= least) for least in THRESHOLDS]
            return [1.0, math.log1p(len(words)), *map(math.log1p, above), *(10 * n / (len(words) + 20) for n in above)]

        return evidence

    def scorer(self) -> Callable[[str], float]:
        """A function from a text to its score between 0 and 1."""
        if self.weights is None:
            return lambda text: self.constant
        evidence, weights = self.evidence(), self.weights
        return lambda text: float(1 / (1 + np.exp(-np.clip(np.dot(evidence(text), weights), -500, 500))))


def fit_logistic(rows: np.ndarray, labels: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression with a squared penalty on all but the first column, by Newton's method."""
    weights = np.zeros(rows.shape[1])
    damping = np.full(rows.shape[1], penalty)
    damping[0] = 1e-6
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -500, 500)))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + np.diag(damping), rows.T @ (p - labels) + damping * weights)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def toxic_dictionary(toxic: list[str], ordinary: list[str], size: int) -> bytes:
    """The telling words; those most often met stand last, where references to them are shortest."""
    ranked = sorted((n, word) for word, n in telling_words(toxic, ordinary).items() if n > 1)
    return b" ".join(word.encode() for _, word in ranked)[-size:]


def fit_toxicity(toxic: list[str], ordinary: list[str], toxic_bytes: int = 32_768, ordinary_bytes: int = 114_688) -> ToxicityModel:
    """Train the dictionaries on all texts.

    The curve is calibrated on all of them too: each fifth is judged by the
    toxic words of the other four.
    """
    if len(toxic) < 4 or len(ordinary) < 4:
        return ToxicityModel(constant=len(toxic) / max(1, len(toxic) + len(ordinary)))
    known = train_ordinary(ordinary, ordinary_bytes)
    rows, labels = [], []
    for fold in range(FOLDS):
        seen = [[text for i, text in enumerate(texts) if i % FOLDS != fold] for texts in (toxic, ordinary)]
        evidence = ToxicityModel(toxic_dictionary(*seen, toxic_bytes), known).evidence()
        for label, texts in ((1.0, toxic), (0.0, ordinary)):
            rows += map(evidence, texts[fold::FOLDS])
            labels += [label] * len(texts[fold::FOLDS])
    return ToxicityModel(toxic_dictionary(toxic, ordinary, toxic_bytes), known, fit_logistic(np.array(rows), np.array(labels)))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def even_shares(counts: list[int], most: int) -> list[int]:
    """How many to take of each group, ``most`` in all: small groups whole, and equally many of the others."""
    shares = [0] * len(counts)
    for done, group in enumerate(sorted(range(len(counts)), key=counts.__getitem__)):
        shares[group] = min(counts[group], most // (len(counts) - done))
        most -= shares[group]
    return shares


def labelled_texts(docs: DataFrame, labels: DataFrame, toxic: int, most: int) -> list[str]:
    """Texts of at most ``most`` training documents with this label, chosen by a hash of their ids.

    Where ``docs`` has a column ``lang``, every language gives equally many, or
    all it has.
    """
    ids = (
        labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .where((F.col("toxic") == toxic) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id")
    )
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in docs.columns else F.lit("")
    texts = docs.where(F.col("text").isNotNull())
    known = texts.select("doc_id", lang.alias("lang")).join(ids, "doc_id").groupBy("doc_id").agg(F.max("lang").alias("lang"))
    counts = [(row.lang, row["count"]) for row in known.groupBy("lang").count().orderBy("lang").collect()]
    shares = even_shares([n for _, n in counts], most)
    # A language taken whole comes first; of the others, each text's turn comes the sooner the larger their share.
    pace = [(name, 0.0 if share == n else n / max(share, 0.5)) for (name, n), share in zip(counts, shares)]
    paces = docs.sparkSession.createDataFrame(pace, "lang string, pace double")
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) * F.col("pace")
    chosen = known.join(F.broadcast(paces), "lang").orderBy(turn, F.xxhash64("doc_id"), "doc_id").limit(most).select("doc_id")
    rows = texts.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return [row.text for row in rows.groupBy("doc_id").agg(F.max("text").alias("text")).orderBy(F.xxhash64("doc_id")).collect()]


def train_toxicity(docs: DataFrame, labels: DataFrame, most_toxic: int = 1000, most_ordinary: int = 3000) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents that are not held out.

    ``most_toxic`` and ``most_ordinary`` bound the texts that the driver reads;
    accuracy hardly changes with more.
    """
    return fit_toxicity(labelled_texts(docs, labels, 1, most_toxic), labelled_texts(docs, labels, 0, most_ordinary))


def text_toxicity(text: Column, model: ToxicityModel) -> Column:
    """How likely a text is toxic, from 0 to 1; only the text goes to Python."""

    @releasing
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = model.scorer()
        for texts in batches:
            yield pd.Series([of(text if isinstance(text, str) else "") for text in texts], dtype="float64")

    # Called nondeterministic, so that a filter on the score doesn't work it out a second time.
    return F.pandas_udf(score, "double", F.PandasUDFType.SCALAR_ITER).asNondeterministic()(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``score``: how likely the whole text is toxic, from 0 to 1.

    Needs a column ``text``; a ``score`` that ``docs`` brings is replaced, and
    other columns are kept.  Null and empty texts are scored as texts without
    words; equal texts have equal scores; an empty table stays empty.
    """
    return docs.drop("score").withColumn("score", text_toxicity(F.col("text"), model))
