"""Token ids of whole texts from public tokenizer files, reusing the work done for repeated words."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterator, Sequence

# A space before a non-space character always starts a new word for the byte-level
# split pattern, so a text may be cut there without changing a single id.
_WORD_START = re.compile(r"(?= \S)")
_SPACE_RUN = re.compile(r" (?:\s|\Z)")


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Encodes texts with the ``tokenizers`` library, each distinct word once.

    A byte-level tokenizer with the usual split pattern never joins characters
    across the start of a word.  Texts are therefore cut at word starts, unseen
    words go to the library in one batch, and a text's result is the list of its
    words' results.  ``value`` turns one word's ids into what is kept for it.
    Texts holding a special token's string, and tokenizers that normalise or
    split in another way, are encoded whole.  ``most_words`` bounds the words
    remembered; beyond it the memory starts afresh.
    """

    def __init__(self, path: str, value: Callable[[Sequence[int]], object], most_words: int = 300_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.value = value
        self.most_words = most_words
        self.known: dict[str, object] = {}
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec.get("pre_tokenizer") or {}
        self.special = [token["content"] for token in spec.get("added_tokens", [])]
        self.by_word = (
            spec.get("normalizer") is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space", True)
        )

    def _library(self, texts: list[str]) -> list[object]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [self.value(item.ids) for item in encoded]

    def _words(self, text: str) -> tuple[str, list[str]]:
        """What stands before the first word start, and the words without their leading space."""
        if not _SPACE_RUN.search(text):
            first, *words = text.split(" ")
            return first, words
        first, *words = _WORD_START.split(text)
        return first, [word[1:] for word in words]

    def encode(self, texts: Sequence[str]) -> Iterator[list[object]]:
        """For each text the kept values of its words, in order; together they cover all its ids.

        Texts are taken a few hundred at a time, so that one call of the library
        encodes the new words of many.
        """
        for low in range(0, len(texts), 256):
            part = texts[low : low + 256]
            whole = [not self.by_word or any(token in text for token in self.special) for text in part]
            cut = [(text, []) if entire else self._words(text) for text, entire in zip(part, whole, strict=True)]
            known = self.known
            unseen = {word for _, words in cut for word in words if word not in known}
            if len(known) + len(unseen) > self.most_words:
                known.clear()
                unseen = {word for _, words in cut for word in words}
            new = list(unseen)
            values = self._library([" " + word for word in new] + [first for first, _ in cut])
            known.update(zip(new, values, strict=False))
            for head, (_, words) in zip(values[len(new) :], cut, strict=True):
                yield [head, *map(known.__getitem__, words)]


def count_batches(path: str, texts: Iterator[Sequence[str]]) -> Iterator[list[int]]:
    """Token counts of batches of texts: ``tokenizers`` for .json files, ``sentencepiece`` for .model files."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        for batch in texts:
            yield [len(model.encode(text)) for text in batch]
        return
    encoder = WordEncoder(path, len)
    for batch in texts:
        yield [sum(counts) for counts in encoder.encode(batch)]
