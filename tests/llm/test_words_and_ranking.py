"""Collocations, quality rules and ranked search on small tables built here, against plain versions."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courier.llm import neighbours, phrases, quality, search

DOCS = "doc_id bigint, text string, lang string, score double, rank string, n int, item string"


def _rows(texts):
    return [(i, text, lang, 0.5, "kept", 7, "kept") for i, text, lang in texts]


@pytest.fixture(scope="module")
def texts():
    """Texts over few words, so that phrases repeat; also null, empty, repeated and very long ones."""
    rng = random.Random(3)
    words = ["red", "Green", "blue", "été", "x1", "day", "Off", "梦", "a\0b", "n/a"]
    ends = [" ", " ", " ", " ", "  ", "\t", ", ", ". ", "\n", "!", " \r\n"]

    def text(n):
        return "".join(w + rng.choice(ends) for w in rng.choices(words, weights=range(10, 0, -1), k=n))

    rows = [(i, text(60), ["en", "de", None][i % 3]) for i in range(60)]
    rows += [(100, None, "en"), (101, "", "en"), (102, " \t\n", None), (103, text(20_000), "en"), (None, text(30), "en")]
    rows += [(104, "one of a kind " * 40, "fr"), (105, "#,#;#", "de")]
    return rows + rows[:5]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(_rows(texts), DOCS).repartition(4)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _collocations(texts, least, most):
    found, n = defaultdict(Counter), Counter()
    for _, text, lang in texts:
        for piece in re.split("[.,;:!?\n-\r]", _lower(text)):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for length in range(1, 5):
                found[lang or "und"].update(tuple(words[i : i + length]) for i in range(len(words) - length + 1))
    rows = []
    for lang, counts in found.items():
        candidates = {phrase: a for phrase, a in counts.items() if len(phrase) > 1 and a >= least}
        inner = {
            q[i : i + length]
            for q, a in candidates.items()
            for length in range(2, len(q))
            for i in range(len(q) - length + 1)
            if 100 * a >= 80 * candidates[q[i : i + length]]
        }
        ranked = []
        for phrase in candidates.keys() - inner:
            a = candidates[phrase]
            parts = [(counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(parts))
            ranked.append((-score, -a, " ".join(phrase).encode(), *parts[k]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(rows)


@pytest.mark.parametrize("sample", [0.5, 0.0001])
def test_collocations_are_exact_whatever_the_sample(docs, texts, sample):
    got = sorted(tuple(row) for row in phrases.mine_collocations(docs, 8, 200, sample).collect())
    assert got == _collocations(texts, 8, 200) and len({row[0] for row in got}) > 2


def test_collocations_with_a_crowded_map(docs, texts, monkeypatch):
    monkeypatch.setattr(phrases, "MAP_BITS", 64)
    got = sorted(tuple(row) for row in phrases.mine_collocations(docs, 8, 200).collect())
    assert got == _collocations(texts, 8, 200)


def _measures(text):
    text = text or ""
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {i + j for i, window in enumerate(windows) if counts[window] > 1 for j in range(5)}
    symbols = sum(text.count(mark) for mark in "#*$%&|<>")
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_measures_and_verdicts(spark, docs, texts):
    rules = quality.default_rules()
    judged = quality.judge_documents(docs, rules).where(F.col("n") == 7).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = Counter((row["doc_id"], *(row[name] for name in names)) for row in judged)
    assert got == Counter((i, *_measures(text)) for i, text, _ in texts)
    # The verdict equals every rule tried on every document.
    measured = quality.measure_text(docs)
    broken = F.coalesce(quality.too_short_or_repetitive(), F.lit(False))
    for rule in rules:
        broken = broken | F.coalesce(rule.broken, F.lit(False))
    every = Counter((row["doc_id"], not row["broken"]) for row in measured.select("doc_id", broken.alias("broken")).collect())
    assert Counter((row["doc_id"], row["kept"]) for row in judged) == every


def test_rules_keep_prose_and_reject_junk(spark):
    rng = random.Random(5)
    prose = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(200)) + "."
    junk = {
        1: prose.upper(),
        2: prose.replace(" ", "!! "),
        3: prose.replace(" ", " # "),
        4: " ".join(str(rng.random()) for _ in range(80)),
        5: "\n".join([prose[:30] + str(i // 4) for i in range(12)]),
    }
    rows = [(0, prose, "en"), (6, None, None), *((i, text, "en") for i, text in junk.items())]
    judged = quality.judge_documents(spark.createDataFrame(_rows(rows), DOCS))
    assert {row["doc_id"]: row["kept"] for row in judged.collect()} == {i: i == 0 for i in range(7)}


def test_rules_are_ordered_by_rejections_per_second(docs):
    slow = F.size(F.regexp_extract_all(F.repeat("text", 20), F.lit("[a-z]+"), F.lit(0))) < 0
    rules = [quality.Rule("slow", slow), quality.Rule("all", F.col("n_words") > 0)]
    first, last = quality.estimate_rules(docs, rules)
    assert (first.rule.name, first.rejected, last.rejected) == ("all", 1.0, 0.0)


def _ranking(texts, items, k):
    term = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
    found = [(i, Counter(term.findall(_lower(text)))) for i, text, _ in texts]
    found = [(i, counts, sum(counts.values())) for i, counts in found if counts]
    n_docs, length = len(found), sum(n for _, _, n in found)
    df = Counter(t for _, counts, _ in found for t in counts)
    terms = defaultdict(set)
    for item, text in items:
        terms[item] |= set(term.findall(_lower(text)))
    rows = []
    for item, wanted in terms.items():
        scores = []
        for i, counts, n in found:
            m = 50 + 50 * n * n_docs // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                for t in wanted & counts.keys()
            )
            scores += [(-score, -(2**63) if i is None else i, i)] if score else []
        rows += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:k], 1)]
    return Counter(rows)


@pytest.mark.parametrize("item_terms", [200_000, 2])
def test_search_equals_scoring_every_document(spark, docs, texts, monkeypatch, item_terms):
    monkeypatch.setattr(search, "ITEM_TERMS", item_terms)
    monkeypatch.setattr(search, "RANGE_DOCS", 16)
    monkeypatch.setattr(search, "FIRST_READ", 2)
    items = [(1, "Red x1; red"), (2, "été 梦 kind"), (3, None), (4, ""), (5, "absent"), (None, "a B n/a"), (1, "green"), (6, texts[3][1])]
    table = spark.createDataFrame([(*item, "kept") for item in items], "item_id int, text string, score string")
    got = Counter(tuple(row) for row in search.rank_documents(docs, table, 7).collect())
    assert got == _ranking(texts, items, 7) and len(got) > 20


def test_large_ids_stay_exact(spark):
    rows = [((1 << 53) + i, f"red day number{i}", "en") for i in range(1, 8, 2)] + [(None, "blue", "en")]
    items = spark.createDataFrame([((1 << 53) + 1, "red number3")], "item_id bigint, text string")
    got = search.rank_documents(spark.createDataFrame(_rows(rows), DOCS).coalesce(1), items).collect()
    assert [row["doc_id"] - (1 << 53) for row in got] == [3, 1, 5, 7] and got[0]["item_id"] == (1 << 53) + 1


def test_empty_tables(spark, no_docs, docs):
    items = spark.createDataFrame([(1, "red")], "item_id int, text string")
    assert phrases.mine_collocations(no_docs).isEmpty()
    assert quality.judge_documents(no_docs).isEmpty()
    assert search.rank_documents(no_docs, items).isEmpty()
    assert search.rank_documents(docs, items.limit(0)).isEmpty()


def test_neighbours_keep_large_ids(spark):
    rng = random.Random(4)
    rows = [((1 << 53) + 2 * i + 1, [rng.gauss(0, 1) for _ in range(8)]) for i in range(12)]
    table = spark.createDataFrame([*rows, (None, [1.0] * 8)], "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_vectors(table, table.where(f"vec_id <= {rows[1][0]}")).collect()
    assert {row["query_id"] for row in found} == {rows[0][0], rows[1][0]} and len(found) == 10
    assert {row["vec_id"] for row in found} <= {i for i, _ in rows}


def test_phrases_are_counted_without_a_python_object_each():
    every = np.full(1 << 10, 255, np.uint8)
    found = {}
    for names, length, hashes, counts in phrases._count_chunk([b"Tea and tea, and tea and"], "en", every, None, 2):
        assert isinstance(names, pa.Array) and len(names) == len(hashes)
        found |= {(length, name): n for name, n in zip(names.to_pylist(), counts.tolist(), strict=True)}
    assert found == {(0, b""): 6, (1, b"tea"): 3, (1, b"and"): 3, (2, b"tea and"): 2, (2, b"and tea"): 2}
