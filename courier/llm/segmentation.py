"""The n best segmentations of a text into SentencePiece pieces, by A* search.

The pieces that match somewhere in a text form a lattice.  A forward Viterbi pass
gives the best score of reaching every position.  These scores are exact
estimates of what is left when the lattice is searched backward from its end, so
A* finishes the segmentations in order, best first, and looks at hardly anything
else.

No piece crosses from one word to the next, so words have lattices of their own,
solved once per task however often a word occurs.  The best segmentations of a
whole text differ from its best one in a few words only; a second search of the
same kind puts them together.
"""

from __future__ import annotations

import heapq
import math
import re
from bisect import insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courier.llm.exact_ids import map_with_exact_ids
from courier.llm.memory import releasing

# The character that stands for a space in the pieces of a model file.
SPACE = "▁"
# Words with the spaces before them, or spaces at the end of a text.
_WORDS = re.compile(" *[^ ]+| +")
# The same, with Latin letters and digits apart from all other signs, for vocabularies whose pieces never mix them.
LATIN = "A-Za-z0-9À-ÖØ-öø-ɏ"
_FINE_WORDS = re.compile(f" *(?:[{LATIN}]+|[^{LATIN} ]+)| +")
_MIXED = re.compile(f"[{LATIN}][^{LATIN} ]|[^{LATIN} ][{LATIN}]")
MOST_WORDS = 100_000

#: A segmentation: its score and its piece ids.
Segmentation = tuple[float, tuple[int, ...]]


class PieceLattice:
    """Encodes to and decodes from the pieces of a SentencePiece model file.

    Scores are log-probabilities of pieces.  A model of the BPE type stores merge
    ranks instead; the piece of rank r then counts as having a probability in
    proportion to 1 / (r + 1), as word frequencies do.  Characters that no piece
    has are spelled in bytes, and so is the character that marks spaces in the
    file, so every text decodes to itself.
    """

    def __init__(self, path: str, n: int = 3):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.n = n
        self.texts = [model.id_to_piece(i).replace(SPACE, " ") for i in range(size)]
        self.bytes: dict[int, int] = {}
        scores = {}
        for i, piece in enumerate(self.texts):
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                scores[piece] = (i, model.get_score(i))
        ranks = any(score < -1000 for _, score in scores.values())
        total = math.log(sum(1 / (r + 1) for r in range(size)))
        self.scores = {
            piece: (i, -math.log(1 + min(-score, size)) - total if ranks else score) for piece, (i, score) in scores.items()
        }
        self.byte_score = min(score for _, score in self.scores.values()) - 1
        self.byte_values = {i: value for value, i in self.bytes.items()}
        self.longest = max(map(len, self.scores))
        # Every beginning of a piece, with the piece's id and score where it is one itself.
        self.table: dict[str, tuple[int, float] | tuple[()]] = {piece[:i]: () for piece in self.scores for i in range(1, len(piece))}
        self.table |= self.scores
        # The same by character: the score and id of the piece that ends there, if one does, and the characters that may follow.
        self.trie: dict[str, tuple[float, int | None, dict]] = {}
        for text in sorted(self.table, key=len):
            node = self.trie
            for char in text[:-1]:
                node = node[char][2]
            piece, score = self.table[text] or (None, 0.0)
            node[text[-1]] = score, piece, {}
        self.split = (_WORDS if any(map(_MIXED.search, self.scores)) else _FINE_WORDS).findall
        # Best segmentations of words, with what the next one loses; the next ones only of words where they were needed.
        self.known: dict[str, tuple[float, tuple[int, ...], float]] = {}
        # Those remembered before ``known`` was last full, so that common words stay known.
        self.known_before: dict[str, tuple[float, tuple[int, ...], float]] = {}
        self.known_others: dict[str, list[Segmentation]] = {}

    def best_of_word(self, word: str) -> tuple[float, tuple[int, ...], float]:
        """Score and pieces of the best segmentation of a word, and by how much the next one scores less."""
        size, trie, scores, longest = len(word), self.trie, self.scores, self.longest
        best, second = [0.0, *[-math.inf] * size], [-math.inf] * (size + 1)
        came: list[tuple[int, int | tuple[int, ...]]] = [(0, ())] * (size + 1)
        for start in range(size):
            reached, end, longer = best[start], start, trie
            for char in word[start : start + longest]:
                found = longer.get(char)
                if found is None:
                    break
                end += 1
                piece_score, piece, longer = found
                if piece is not None:
                    score = reached + piece_score
                    if score > best[end]:
                        second[end], best[end], came[end] = best[end], score, (start, piece)
                    elif score > second[end]:
                        second[end] = score
            if word[start] not in scores:
                ids = tuple(self.bytes[value] for value in word[start].encode())
                score, end = reached + self.byte_score * len(ids), start + 1
                if score > best[end]:
                    second[end], best[end], came[end] = best[end], score, (start, ids)
                elif score > second[end]:
                    second[end] = score
        # The next best segmentation leaves the best one at a single place.
        at, loss, pieces = size, math.inf, []
        while at:
            if best[at] - second[at] < loss:
                loss = best[at] - second[at]
            at, ids = came[at]
            if isinstance(ids, tuple):
                pieces += reversed(ids)
            else:
                pieces.append(ids)
        return best[size], tuple(pieces[::-1]), best[size] - (best[size] - loss)

    def segment_word(self, word: str) -> list[Segmentation]:
        """The ``n`` best segmentations of a word, best first."""
        piece_at, longest, size, n = self.table.get, self.longest, len(word), self.n
        best = [0.0, *[-math.inf] * size]
        # Pieces by the position where they end: the score of the best path through them, start, ids.
        ending: list[list[tuple[float, int, int | tuple[int, ...]]]] = [[] for _ in best]
        for start in range(size):
            reached = best[start]
            for end in range(start + 1, min(start + longest, size) + 1):
                piece = piece_at(word[start:end])
                if piece is None:
                    break
                if piece:
                    score = reached + piece[1]
                    ending[end].append((score, start, piece[0]))
                    if score > best[end]:
                        best[end] = score
            if word[start] not in self.scores:
                ids = tuple(self.bytes[value] for value in word[start].encode())
                score = reached + self.byte_score * len(ids)
                ending[start + 1].append((score, start, ids))
                best[start + 1] = max(best[start + 1], score)
        found: list[Segmentation] = []
        # Every open path can be finished at exactly its loss, so none worse than the n-th best loss seen is needed.
        open_paths, losses = [(0.0, size, ())], [0.0]
        while open_paths and len(found) < n:
            loss, at, behind = heapq.heappop(open_paths)
            while at:
                top, straight = best[at], None
                for score, start, ids in ending[at]:
                    if score == top and straight is None:
                        straight = start, (ids, behind)
                    elif len(losses) < n or loss + top - score < losses[-1]:
                        insort(losses, loss + top - score)
                        del losses[n:]
                        heapq.heappush(open_paths, (loss + top - score, start, (ids, behind)))
                at, behind = straight
            pieces: list[int] = []
            while behind:
                ids, behind = behind
                pieces += ids if isinstance(ids, tuple) else (ids,)
            found.append((best[size] - loss, tuple(pieces)))
        return found

    def encode(self, text: str) -> list[tuple[float, list[tuple[int, int, tuple[int, ...]]]]]:
        """The ``n`` best segmentations of a text, best first.

        Each is its score and the edits that make it from the best one: the first
        piece replaced, how many are, and the ids in their place.  The first has
        one edit that writes all ids.  An empty text has one segmentation without
        pieces.
        """
        if not text:
            return [(0.0, [])]
        if len(self.known) > MOST_WORDS:
            self.known_before, self.known = self.known, {}
            self.known_others.clear()
        known = self.known
        ids: list[int] = []
        total, changes, most = 0.0, [], math.inf if self.n > 1 else 0.0
        for word in self.split(" " + text):
            try:
                score, pieces, loss = known[word]
            except KeyError:
                score, pieces, loss = known[word] = self.known_before.get(word) or self.best_of_word(word)
            if loss < most:
                others = self.known_others.get(word)
                if others is None:
                    others = self.known_others[word] = self.segment_word(word)[1:]
                # Only the n - 1 cheapest changes can matter: any other is worse than each of them alone.
                for other, instead in others:
                    insort(changes, (score - other, len(ids), len(pieces), instead))
                del changes[self.n - 1 :]
                most = changes[-1][0] if len(changes) == self.n - 1 else math.inf
            total += score
            ids += pieces
        return [(total, [(0, 0, tuple(ids))]), *self._combined(total, changes)]

    def _combined(self, total: float, cheapest: list[tuple[float, int, int, tuple[int, ...]]]):
        """The next best segmentations: sets of changes to different words, by what they cost together."""
        found, open_sets = [], [(cost, (i,)) for i, (cost, *_) in enumerate(cheapest)]
        heapq.heapify(open_sets)
        while open_sets and len(found) < self.n - 1:
            cost, chosen = heapq.heappop(open_sets)
            found.append((total - cost, sorted(cheapest[i][1:] for i in chosen)))
            for i in range(chosen[-1] + 1, len(cheapest)):
                if all(cheapest[i][1] != cheapest[j][1] for j in chosen):
                    heapq.heappush(open_sets, (cost + cheapest[i][0], (*chosen, i)))
        return found

    def decode(self, ids: list[int]) -> str:
        """The text that a segmentation stands for."""
        parts = [bytes([self.byte_values[i]]) if i in self.byte_values else self.texts[i].encode() for i in ids]
        return b"".join(parts).decode(errors="replace")[1:]


def apply_edits(ids: list[int], edits: list[tuple[int, int, list[int]]]) -> list[int]:
    """The ids of another segmentation, from those of the best one and the edits that lead to it."""
    out, at = [], 0
    for start, dropped, instead in edits:
        out += [*ids[at:start], *instead]
        at = start + dropped
    return out + list(ids[at:])


def encode_documents(docs: DataFrame, model: str, n: int = 3) -> DataFrame:
    """The ``n`` best segmentations of every row of ``docs``.

    Returns ``doc_id``, ``score`` and ``pieces`` of the best one, and ``others``:
    the next ones in order, each with its ``score`` and the ``edits`` that make it
    from the best (see :func:`apply_edits`).  Needs ``doc_id`` and ``text``;
    others are ignored.  A null text counts as empty and has one segmentation,
    without pieces; null ids and repeated rows are kept; an empty table gives an
    empty result.
    """
    edits = "array<struct<at:int,dropped:int,pieces:array<int>>>"
    schema = f"score double, pieces array<int>, others array<struct<score:double,edits:{edits}>>"

    @releasing
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = PieceLattice(model, n)
        for batch in batches:
            for low in range(0, len(batch), 500):
                part, rows = batch.iloc[low : low + 500], []
                for text in part["text"]:
                    (score, best), *others = lattice.encode(text)
                    rows.append((score, list(best[0][2]) if best else [], [_as_row(*other) for other in others]))
                frame = pd.DataFrame(rows, columns=["score", "pieces", "others"])
                frame.insert(0, "doc_id", part["doc_id"].to_numpy())
                yield frame

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return map_with_exact_ids(rows, encode, "doc_id", schema)


def _as_row(score: float, edits: list[tuple[int, int, tuple[int, ...]]]) -> dict:
    return {"score": score, "edits": [{"at": at, "dropped": dropped, "pieces": list(ids)} for at, dropped, ids in edits]}
