"""The parts that work on one text or one array, against plain versions of the same thing."""

import functools
import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courier.llm import chat, fingerprints, grammar, neighbours, personal_data, segmentation, toxicity, vocab


def test_words_encode_like_whole_texts():
    encoder = vocab.WordEncoder(vocab.tokenizer_file(), vocab.pack_ids, most_words=50)
    parts = [" ", "  ", "\n", "\t", "a", "Äpfel", "don't", "x.", "12", " ", "<|endoftext|>", "word", "梦", "###"]
    random.seed(3)
    texts = ["", *("".join(random.choices(parts, k=random.randint(1, 12))) for _ in range(2000))]
    plain = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    for text, words, want in zip(texts, encoder.encode(texts), plain, strict=True):
        assert b"".join(words) == vocab.pack_ids(want.ids), repr(text)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 5), max_size=400), st.integers(0, 400), st.integers(0, 400))
def test_grammar_gives_back_any_range(ids, a, b):
    ids = np.array(ids, dtype="<u4")
    packed = grammar.compress(ids, 6, least=2)
    assert (packed.expand() == ids).all()
    assert (packed.expand(min(a, b), max(a, b)) == ids[min(a, b) : max(a, b)]).all()
    assert len(packed.symbols) <= len(ids)


def test_pairs_are_replaced_until_none_is_frequent():
    rng = np.random.default_rng(2)
    for ids in (np.tile(rng.integers(0, 500, size=1000), 200), rng.integers(0, 300, size=200_000), np.zeros(5000)):
        packed = grammar.compress(ids.astype("<u4"), 500)
        assert (packed.expand() == ids).all()
        _, counts = np.unique(np.stack([packed.symbols[:-1], packed.symbols[1:]]), axis=1, return_counts=True)
        assert max(counts, default=0) < 6


def test_escaped_text_has_no_control_strings_and_comes_back():
    template = chat.ChatTemplate()
    controls = template.controls(chat.ESCAPE)
    marks = [mark for pair in [*template.marks.values(), template.other] for mark in pair]
    random.seed(1)
    for _ in range(3000):
        text = "".join(random.choices([*marks, "\\", "<", "/s>", "[", "INST]", "x"], k=6))
        escaped = template.escape(text, controls)
        assert not any(mark in escaped for mark in marks)
        assert chat.unescape(escaped) == text


def test_formatted_turns_are_read_back_from_their_marks():
    template = chat.ChatTemplate()
    escapes, controls = template.controls(chat.ESCAPE), template.controls()
    marks = [mark for pair in [*template.marks.values(), template.other] for mark in pair]
    random.seed(7)
    for _ in range(1000):
        # Made-up turns full of control strings, some of roles that the template lacks.
        said = lambda: "".join(random.choices([*marks, "\\", "<", "[", "x", "\n"], k=random.randint(0, 5)))
        turns = [(random.choice(["user", "assistant", "system", "", "tool", said()]), said()) for _ in range(3)]
        formatted = ""
        for role, text in turns:
            before, after = template.around(role, escapes)
            formatted += before + template.escape(text, escapes) + after
        assert list(template.read(formatted, controls)) == turns
    for wrong in ("[INST]hi</s>", "hi", "[INST]hi[/INST]x", "[/INST]hi", "[TURN]a[/TURN]", "[INST]hi"):
        with pytest.raises(ValueError):
            list(template.read(wrong, controls))


def test_fingerprints_add_up():
    a, b, c = "one two three four", "five six", "seven eight nine"
    whole = fingerprints.fingerprint("\n".join([a, b, c]))
    assert str(whole) == str(fingerprints.fingerprint("\n".join([c, a, b])))
    assert str(whole - fingerprints.fingerprint(b)) == str(fingerprints.fingerprint(f"{a}\n{c}"))
    text = "alpha beta\ngamma delta epsilon\nzeta"
    for keep in range(len(text) + 1):
        edited = fingerprints.replace_end(text, fingerprints.fingerprint(text), keep, "new\nend")
        assert str(edited) == str(fingerprints.fingerprint(text[:keep] + "new\nend"))


def test_likeness_follows_shared_text():
    random.seed(2)
    words = [str(random.random()) for _ in range(1200)]
    first = fingerprints.fingerprint(" ".join(words[:600]))
    assert first.likeness(fingerprints.fingerprint(" ".join(words[:400] + words[600:800]))) == pytest.approx(2 / 3, abs=0.2)
    assert first.likeness(fingerprints.fingerprint(" ".join(words[600:]))) < 0.25
    assert first.likeness(first) == 1.0


def test_blank_lines_and_repeated_words_do_not_distort_likeness():
    random.seed(8)
    paragraph = lambda: " ".join(str(random.random()) for _ in range(8))
    first, other = ("\n\n".join(paragraph() for _ in range(100)) for _ in range(2))
    assert fingerprints.fingerprint(first).likeness(fingerprints.fingerprint(other)) < 0.25
    often = fingerprints.fingerprint("word " * 40_000)
    assert often.likeness(fingerprints.fingerprint("word " * 26_667)) == pytest.approx(12 / 13, abs=0.01)


def _common_in_order(a, b):
    rows = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, j in itertools.product(range(len(a)), range(len(b))):
        rows[i + 1][j + 1] = rows[i][j] + 1 if a[i] == b[j] else max(rows[i][j + 1], rows[i + 1][j])
    return rows[-1][-1]


def test_rotations_keep_lengths_and_probes_start_with_the_own_axis():
    vectors = np.random.default_rng(0).normal(size=(50, 20))
    rows = neighbours.rotated(vectors, 3)
    norms = np.linalg.norm(rows, axis=1) / np.linalg.norm(vectors, axis=1)
    assert np.allclose(norms, norms[0])
    own = neighbours.closest_axes(rows, 1)[:, 0]
    assert all(axis in probes for axis, probes in zip(own, neighbours.closest_axes(rows, 5)))


def test_fixed_patterns_equal_plain_regexes():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    random.seed(1)
    for _ in range(20000):
        text = "".join(random.choices("a12.@-_ %", k=random.randint(0, 24)))
        want = {("email", *m.span()) for m in email.finditer(text)}
        want |= {("ip", *m.span()) for m in ip.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))}
        assert {span for span in personal_data.base_spans(text) if span[0] in ("email", "ip")} == want


def test_fixed_patterns_check_their_numbers():
    # Made-up numbers; the first card number has a right check digit.
    text = "pay 4111 1111-1111 1111 or 4111111111111112, call +1 (555) 010-9999, not +123, at 300.1.1.1"
    assert [(kind, text[a:b]) for kind, a, b in personal_data.base_spans(text)] == [
        ("card", "4111 1111-1111 1111"),
        ("phone", "+1 (555) 010-9999"),
    ]
    assert personal_data.base_spans("1" * 50_000 + ".2.3.4") == []


def test_reliable_labelers_win():
    # Made-up votes: form and context agree on true spans, the gazetteer is noise.
    patterns = {"secret:111-1": 80, "secret:1-1-1": 300, "secret:0--00": 250, "secret:01-0-": 40}
    classifier = personal_data.fit_classifier(personal_data.Counter(patterns))
    assert [classifier.keeps(p) for p in patterns] == [True, True, False, False]
    assert personal_data.SpanClassifier().spans("") == []


def test_masking_joins_overlapping_spans():
    assert personal_data.mask_text("abcdefgh", [("ip", 1, 4), ("card", 3, 6), ("phone", 6, 7)]) == "a<ip><phone>h"


@functools.cache
def _lattice():
    return segmentation.PieceLattice(vocab.tokenizer_file("piece_bpe_32k.model"), n=6)


def _all_segmentations(lattice, word):
    found = []

    def extend(at, score, ids):
        if at == len(word):
            found.append((score, ids))
        for end in range(at + 1, len(word) + 1):
            if word[at:end] in lattice.scores:
                piece, more = lattice.scores[word[at:end]]
                extend(end, score + more, (*ids, piece))

    extend(0, 0.0, ())
    return sorted(found, reverse=True)


def test_segmentations_are_the_best_ones_in_order():
    lattice = _lattice()
    for text in ("thinking", "onanwh", "a the an", "it is  so"):
        want = _all_segmentations(lattice, " " + text)[:6]
        (best_score, [(_, _, best)]), *others = lattice.encode(text)
        got = [(best_score, best), *((score, tuple(segmentation.apply_edits(best, edits))) for score, edits in others)]
        assert [score for score, _ in got] == pytest.approx([score for score, _ in want])
        assert len({ids for _, ids in got}) == len(got)


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=40))
def test_every_segmentation_decodes_to_its_text(text):
    lattice = _lattice()
    (_, first), *others = lattice.encode(text)
    best = first[0][2] if first else ()
    assert lattice.decode(best) == text
    for _, edits in others:
        assert lattice.decode(segmentation.apply_edits(best, edits)) == text


def test_toxicity_model_tells_unseen_texts_apart():
    random.seed(0)
    syllables = ["ta", "ri", "mo", "ne", "lu", "ska", "pe"]
    word = lambda: "".join(random.choices(syllables, k=random.randint(2, 4)))
    text = lambda extra: " ".join(random.sample([word() for _ in range(60)] + extra, 60 + len(extra)))
    insults = ["grumblox", "vexnitch", "zorkwad"]  # made up for this test
    toxic = [text(random.choices(insults, k=3)) for _ in range(100)]
    ordinary = [text([]) for _ in range(300)]
    score = toxicity.fit_toxicity(toxic[:80], ordinary[:240]).scorer()
    right = [score(t) >= 0.5 for t in toxic[80:]] + [score(t) < 0.5 for t in ordinary[240:]]
    assert sum(right) / len(right) > 0.95
    assert 0 <= score("") < 0.5
    assert toxicity.fit_toxicity([], ordinary).scorer()("any") == 0.0


def test_toxic_words_of_a_small_language_are_learnt():
    random.seed(6)
    word = lambda letters: "".join(random.choices(letters, k=random.randint(4, 9)))
    text = lambda letters, extra: " ".join([word(letters) for _ in range(60)] + extra)
    # Made-up insults of a large and a small language; a toxic text has three of its language.
    large, small = ["grumblox", "vexnitch", "zorkwad"], ["quillthop", "wyxomund", "jivverank", "zuqfolly", "hyggwort", "kwimbash"]
    toxic = [text("abcdefghi", random.sample(large, 3)) for _ in range(300)] + [text("mnoprstuv", random.sample(small, 3)) for _ in range(12)]
    ordinary = [text("abcdefghi", []) for _ in range(800)] + [text("mnoprstuv", []) for _ in range(100)]
    random.shuffle(toxic)
    random.shuffle(ordinary)
    score = toxicity.fit_toxicity(toxic, ordinary).scorer()
    assert sum(score(text("mnoprstuv", random.sample(small, 3))) >= 0.5 for _ in range(50)) >= 45
    assert sum(score(text("mnoprstuv", [])) >= 0.5 for _ in range(50)) <= 2


def test_small_groups_are_taken_whole():
    assert toxicity.even_shares([900, 10, 400, 0], 500) == [245, 10, 245, 0]
    assert toxicity.even_shares([3, 4], 100) == [3, 4]
    assert toxicity.even_shares([], 100) == []


def test_further_segmentations_are_looked_for_only_where_they_can_matter(monkeypatch):
    lattice = segmentation.PieceLattice(vocab.tokenizer_file("piece_bpe_32k.model"))
    words = "the water under old bridges runs slowly towards another distant harbour \u2603".split()
    for word in words:
        score, pieces, loss = lattice.best_of_word(" " + word)
        (best_score, best), *others = lattice.segment_word(" " + word)
        assert (score, pieces) == (best_score, best)
        assert loss == (best_score - others[0][0] if others else float("inf"))
    looked_at = []
    search = lattice.segment_word
    monkeypatch.setattr(lattice, "segment_word", lambda word: looked_at.append(word) or search(word))
    lattice.encode(" ".join(sorted(words, key=lambda word: lattice.best_of_word(" " + word)[2])))
    assert 0 < len(looked_at) <= 2
