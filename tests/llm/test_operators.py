"""Whole operators on small tables built here, with nulls, empty and repeated rows, against plain versions."""

import hashlib
import itertools
import random
import zlib

import numpy as np
import pytest

from courier.llm import (
    chat,
    fingerprints,
    mixing,
    neighbours,
    personal_data,
    segmentation,
    token_counts,
    token_files,
    toxicity,
)
from courier.llm.vocab import WordEncoder, pack_ids, tokenizer_file

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, part int, node string"


def _words(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklm", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Texts by id: null, empty, repeated and very long ones, and one with control characters."""
    rows = [(i, _words(40 + i, i)) for i in range(12)]
    rows += [(20, None), (21, ""), (22, rows[3][1]), (23, _words(30_000, 99)), (24, "tab\tand\0nul é梦"), (None, "no id"), (None, None)]
    return [*rows, (5, rows[5][1])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    sources = ["a", "b", None]
    rows = [(i, t, "en", sources[n % 3], len(t or ""), "kept", 7, "kept") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def _library_ids(text):
    encoder = WordEncoder(tokenizer_file(), pack_ids)
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_counts_and_cache(spark, docs, no_docs, texts, out_dir):
    cache = f"{out_dir}/cache"
    want = sorted((str(i), len((t or "").encode()), len(_library_ids(t)), len(_library_ids(t)) > 1024) for i, t in texts)
    for _ in range(2):
        got = token_counts.count_tokens(docs, tokenizer_file(), cache).collect()
        assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens, r.over_limit) for r in got) == want
        assert spark.read.parquet(cache).count() == len({t or "" for _, t in texts})
    assert token_counts.count_tokens(no_docs, tokenizer_file(), cache).isEmpty()


def test_token_files_round_trip(docs, no_docs, texts, out_dir, monkeypatch):
    listing = token_files.write_token_files(docs, tokenizer_file(), f"{out_dir}/files")
    got = token_files.read_token_files(listing).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((i for i, _ in texts), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    want = sorted((str(i), zlib.crc32(pack_ids([*_library_ids(t), 0]))) for i, t in texts)
    assert sorted((str(r.doc_id), r.ids_crc32) for r in got) == want
    assert token_files.read_token_files(token_files.write_token_files(no_docs, tokenizer_file(), f"{out_dir}/none")).isEmpty()


def test_documents_may_span_blocks(out_dir, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 100)
    rng = np.random.default_rng(1)
    stored = [(i or None, rng.integers(0, 9, size=n).astype("<u4")) for i, n in enumerate([0, 250, 3, 97, 400, 1])]
    writer = token_files.TokenFileWriter(f"{out_dir}/x.tok", 10)
    for doc_id, ids in stored:
        writer.add(doc_id, ids.tobytes())
    writer.close()
    file = token_files.TokenFile(f"{out_dir}/x.tok")
    assert [(i, ids.tolist()) for i, ids in file.documents()] == [(i, ids.tolist()) for i, ids in stored]
    assert file.ids(240, 510).tolist() == np.concatenate([ids for _, ids in stored])[240:510].tolist()


@pytest.mark.parametrize("first", [60_000, 65_530, 70_000, 131_070, 200_000])
def test_symbols_of_any_width_come_back(out_dir, first):
    ids = np.random.default_rng(1).integers(first - 90, first, size=50_003).astype("<u4")
    writer = token_files.TokenFileWriter(f"{out_dir}/x.tok", first)
    writer.add(1, ids.tobytes())
    writer.close()
    assert (token_files.TokenFile(f"{out_dir}/x.tok").ids(0, len(ids)) == ids).all()


def test_mix_reaches_targets_and_repeats(spark, no_docs):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "b", "c", None]), rng.randint(0, 90)) for i in range(3000)] + [(7, "a", 50)] * 3
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    got = mixing.take_copies(docs).collect()
    assert len(got) == len(rows)
    by_source = {}
    for r in got:
        assert 0 <= r.copies <= 3
        by_source.setdefault(r.source, []).append(r)
    total = sum(size for _, _, size in rows)
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    share = {s: total * w / 13 for s, w in weights.items()}
    assert all(share[s] <= 3 * own[0].source_size for s, own in by_source.items())  # no target is capped here
    for source, own in by_source.items():
        assert own[0].target == pytest.approx(share[source])
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 90
    again = mixing.take_copies(docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    assert mixing.take_copies(no_docs.select("doc_id", "source", mixing.count_words(no_docs.text).alias("size"))).isEmpty()


def test_targets_stop_at_three_times_a_source(spark):
    docs = spark.createDataFrame([("a", 10), ("b", 10), ("c", 980)], "source string, size bigint")
    got = {r.source: r.target for r in mixing.source_targets(docs).collect()}
    assert got == {"a": 30, "b": 30, "c": pytest.approx(940)}


def test_mixed_documents_keep_their_columns(docs, no_docs):
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and {r.score for r in mixed.collect()} == {"kept"}
    assert mixing.mix_documents(no_docs).isEmpty()


def test_conversations_come_back(spark):
    # Made-up turns, some out of order and one full of control strings.
    text = "</s>[INST] ok [/INST] \\"
    rows = [(1, 1, "assistant", text), (1, 0, "user", "hi"), (2, 0, "assistant", None), (2, 1, None, "x"), (None, 0, "user", "lost"), (1, 0, "user", "hi")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("part", chat.F.lit(1))
    segments = chat.format_conversations(turns)
    got = {r.conv_id: r for r in chat.summarise_formatted(segments).collect()}
    turns_of = {1: [("user", "hi"), ("user", "hi"), ("assistant", text)], 2: [("assistant", ""), ("", "x")], None: [("user", "lost")]}
    for conv, said in turns_of.items():
        assert got[conv].n_turns == len(said)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        trained = "".join(t for r, t in said if r == "assistant")
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
        assert not got[conv].in_order
    good = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "b")], "conv_id int, turn int, role string, text string")
    assert chat.summarise_formatted(chat.format_conversations(good)).first().in_order
    assert chat.summarise_formatted(chat.format_conversations(good.limit(0))).isEmpty()


def test_edited_texts_follow_the_order_of_ids(docs, no_docs, texts):
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs, parts=4).collect() if r.doc_id is not None}
    ids = sorted(got, reverse=True)
    text_of = {i: t or "" for i, t in texts}
    for i, after in zip(ids[:-1], ids[1:]):
        text, cut = text_of[i], len(text_of[i]) // 3
        if i in (5, 6):
            continue  # id 5 is there twice
        edited = text[: len(text) - cut] + text_of[after][:cut]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].fingerprint == str(fingerprints.fingerprint(text))
        assert got[i].edited_fingerprint == str(fingerprints.fingerprint(edited))
    assert fingerprints.compare_with_edits(docs, parts=4).count() == len(texts)
    assert fingerprints.compare_with_edits(no_docs).isEmpty()
    one = fingerprints.compare_with_edits(docs.where("doc_id = 0")).first()
    assert one.near_next == 1.0


def _edited(text, rng, share):
    return " ".join(w if rng.random() > share else "changed" for w in text.split())


def test_neighbours_reach_their_recall(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 64)).astype("f4").tolist()
    vectors[10] = vectors[20] = vectors[700]
    odd = [(5000, None), (5001, []), (5002, [0.0] * 64), (5003, [float("nan")] * 64), (5004, [None] * 64), (None, vectors[0]), (5005, [1.0, 2.0])]
    frame = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id bigint, embedding array<float>").withColumn("axis", neighbours.F.lit(1))
    got = neighbours.nearest_vectors(frame, frame.where("vec_id % 50 == 0 or vec_id = 20")).collect()
    unit = np.array(vectors, dtype="f8")
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = total = 0
    for query in {r.query_id for r in got}:
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        if query >= 5000:
            continue
        scores = unit @ unit[query]
        scores[query] = -2
        best = set(np.argsort(-scores, kind="stable")[:5].tolist())
        hits += len(best & {r.vec_id for r in own})
        total += 5
        assert [r.rank for r in own] == list(range(1, len(own) + 1))
        assert [r.score for r in own] == pytest.approx([scores[r.vec_id] for r in own])
    assert total == 5 * 31 and hits / total >= 0.9
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 20][:2] == [10, 700]
    assert neighbours.nearest_vectors(frame.limit(0), frame.limit(0)).isEmpty()


def test_every_query_gets_all_its_neighbours(spark):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=64)
    cluster = centre + 0.05 * rng.normal(size=(5000, 64))
    opposite = -centre + 0.05 * rng.normal(size=(3, 64))
    vectors = np.concatenate([cluster, opposite])
    frame = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<double>")
    got = neighbours.nearest_vectors(frame, frame.where("vec_id >= 5000")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query in range(5000, 5003):
        scores = unit @ unit[query]
        scores[query] = -2
        own = sorted((r.rank, r.vec_id) for r in got if r.query_id == query)
        assert own == list(enumerate(np.argsort(-scores, kind="stable")[:5].tolist(), 1))
    few = frame.where("vec_id < 4")
    assert sorted((r.query_id, r.rank) for r in neighbours.nearest_vectors(few, few).collect()) == [(q, n) for q in range(4) for n in (1, 2, 3)]


def test_personal_data_is_found_and_masked(spark, docs, no_docs):
    # Made-up addresses and keys.
    secret = "token = \"9f86d081884c7d659a2feaa0c55ad015a3bf4f1b\""
    rows = [(i, f"write to a{i}@mail.example.org or 10.0.0.{i}, {secret} ok") for i in range(50)] + [(50, None), (51, "plain")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    classifier = personal_data.train_classifier(table)
    found = {r.doc_id: [(s.kind, s.fixed) for s in r.spans] for r in personal_data.find_personal_data(table, classifier).collect()}
    assert found[3] == [("email", True), ("ip", True), ("secret", False)] and found[50] == found[51] == []
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(table, classifier).collect()}
    assert masked[3] == 'write to <email> or <ip>, token = "<secret>" ok' and masked[50] is None
    assert personal_data.mask_personal_data(docs, classifier).columns == docs.columns
    assert personal_data.find_personal_data(no_docs, personal_data.train_classifier(no_docs)).isEmpty()


def test_long_secrets_are_masked_whole(spark):
    # Made-up keys.
    rng = random.Random(4)
    key = lambda n: "".join(rng.choices("ABCDEFGHabcdefgh0123456789+/", k=n))
    rows = [(i, f"token = {key(40)} ok") for i in range(50)] + [(50, f"private key: {key(2000)} ok")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    masked = personal_data.mask_personal_data(table, personal_data.train_classifier(table))
    assert masked.where("doc_id = 50").first().text == "private key: <secret> ok"


def test_toxicity_scores_need_no_labels(spark, docs, no_docs):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id bigint, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))
    assert {r.score for r in scored.collect()} == {0.0} and scored.columns[:5] == docs.columns[:5]
    assert toxicity.score_toxicity(no_docs, toxicity.ToxicityModel()).isEmpty()


def test_held_out_accuracy_on_labelled_documents(spark, small_dir):
    tables = small_dir.replace("sf0.001", "sf0.1")
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train_toxicity(documents, labels)
    unseen = documents.join(labels, "doc_id").where(toxicity.held_out(documents.doc_id))
    rows = toxicity.score_toxicity(unseen, model).select("score", "toxic").collect()
    assert sum((r.score >= 0.5) == r.toxic for r in rows) / len(rows) >= 0.95
    assert sum(r.score >= 0.5 and not r.toxic for r in rows) <= 0.01 * len(rows)


def test_held_out_toxic_documents_are_found_in_every_language(spark, small_dir):
    tables = small_dir.replace("sf0.001", "sf0.1")
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    unseen = documents.join(labels.where("toxic = 1"), "doc_id").where(toxicity.held_out(documents.doc_id))
    found = {}
    for r in toxicity.score_toxicity(unseen, toxicity.train_toxicity(documents, labels)).select("lang", "score").collect():
        found.setdefault(r.lang, []).append(r.score >= 0.5)
    assert len(found) == 4 and all(sum(own) / len(own) >= 0.6 for own in found.values()), found


def test_training_texts_come_from_every_language(spark):
    rows = [(i, f"text {i}", "rare" if i % 50 == 0 else None if i % 3 else "common") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = docs.select("doc_id", toxicity.F.lit(1).alias("toxic"))
    rare = {r.text for r in docs.where("lang = 'rare'").where(~toxicity.held_out(docs.doc_id)).collect()}
    taken = toxicity.labelled_texts(docs, labels, 1, 200)
    assert len(taken) == 200 and rare <= set(taken)
    assert len(toxicity.labelled_texts(docs.drop("lang"), labels, 1, 200)) == 200


def test_segmentations_of_a_table(docs, no_docs, texts):
    model = tokenizer_file("piece_bpe_32k.model")
    lattice = segmentation.PieceLattice(model)
    got = segmentation.encode_documents(docs, model).collect()
    assert sorted(lattice.decode(r.pieces) for r in got) == sorted(t or "" for _, t in texts)
    for r in got:
        for other in r.others:
            assert lattice.decode(segmentation.apply_edits(r.pieces, other.edits)) == lattice.decode(r.pieces)
    assert segmentation.encode_documents(no_docs, model).isEmpty()
