"""Token-id files: documents in id order, grammar-compressed, readable from any position.

A file holds the ids of consecutive documents as one stream, cut into blocks of
a fixed number of ids.  Layout, all numbers little-endian::

    block*    rules (2 x uint32 each), rule lengths (uint32 each), symbols (see below)
    documents ids (int64), null flags (uint8), id counts (int64)
    footer    JSON: first nonterminal, blocks, place of the documents
    length    of the footer (uint64), then the magic bytes

Symbols are uint16; if some need 17 bits, the highest bits of all follow, eight
to a byte; if some need more, symbols are uint32.

Each block has its own grammar, so any range of ids is decoded from the blocks
that hold it, and of these only the symbols that cover it.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courier.llm.grammar import Grammar, compress
from courier.llm.vocab import WordEncoder, pack_ids
from courier.sources.sinks import write_table

MAGIC = b"IDGRAM01"
BLOCK_IDS = 1_000_000


def open_store(path: str):
    """The pyarrow filesystem of a folder or file, and its path there."""
    from pyarrow import fs

    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[len("file:") :]
    if path.startswith("/"):
        path = "file://" + path
    scheme, mark, rest = path.partition("://")
    return fs.FileSystem.from_uri(scheme + mark + quote(rest, safe="/:@"))


class TokenFileWriter:
    """Writes one file; it appears under its name only when it is complete, so a repeated task replaces it whole."""

    def __init__(self, path: str, first: int):
        self.store, self.path = open_store(path)
        self.store.create_dir(self.path.rpartition("/")[0], recursive=True)
        self.unfinished = f"{self.path}.{np.random.default_rng().integers(1 << 62):x}.part"
        self.out = self.store.open_output_stream(self.unfinished)
        self.first = first
        self.blocks: list[dict] = []
        self.documents: list[tuple[int, bool, int]] = []
        self.waiting: list[bytes] = []
        self.waiting_ids = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append a document's ids, packed as little-endian unsigned 32-bit integers."""
        self.documents.append((doc_id or 0, doc_id is None, len(ids) // 4))
        self.waiting.append(ids)
        self.waiting_ids += len(ids) // 4
        if self.waiting_ids >= BLOCK_IDS:
            stream = np.frombuffer(b"".join(self.waiting), dtype="<u4")
            full = len(stream) // BLOCK_IDS * BLOCK_IDS
            for low in range(0, full, BLOCK_IDS):
                self._block(stream[low : low + BLOCK_IDS])
            self.waiting = [stream[full:].tobytes()]
            self.waiting_ids = len(stream) - full

    def _block(self, ids: np.ndarray) -> None:
        grammar = compress(ids, self.first)
        bits = (self.first + len(grammar.rules) - 1).bit_length()
        kind = "<u2" if bits <= 17 else "<u4"
        at = self.out.tell()
        for part in (grammar.rules, grammar.lengths.astype("<u4"), grammar.symbols.astype(kind)):
            self.out.write(part.tobytes())
        if bits == 17:
            self.out.write(np.packbits(grammar.symbols >= 1 << 16).tobytes())
        self.blocks.append(
            {"at": at, "rules": len(grammar.rules), "symbols": len(grammar.symbols), "kind": kind, "bits": bits, "ids": len(ids)}
        )

    def close(self) -> None:
        if self.waiting_ids:
            self._block(np.frombuffer(b"".join(self.waiting), dtype="<u4"))
        footer = {"first": self.first, "blocks": self.blocks, "documents": len(self.documents), "at": self.out.tell()}
        for column, kind in zip(zip(*self.documents), ("<i8", "u1", "<i8")):
            self.out.write(np.array(column, dtype=kind).tobytes())
        text = json.dumps(footer).encode()
        self.out.write(text + len(text).to_bytes(8, "little") + MAGIC)
        self.out.close()
        self.store.move(self.unfinished, self.path)


class TokenFile:
    """Reads documents or any range of ids back from one file."""

    def __init__(self, path: str):
        store, inner = open_store(path)
        self.file = store.open_input_file(inner)
        size = self.file.size()
        tail = self._read(size - 16, 16)
        if tail[8:] != MAGIC:
            raise ValueError(f"{path} is no token-id file")
        length = int.from_bytes(tail[:8], "little")
        self.footer = json.loads(self._read(size - 16 - length, length))
        n, at = self.footer["documents"], self.footer["at"]
        self.doc_ids = np.frombuffer(self._read(at, 8 * n), dtype="<i8")
        self.null_ids = np.frombuffer(self._read(at + 8 * n, n), dtype="u1").astype(bool)
        self.counts = np.frombuffer(self._read(at + 9 * n, 8 * n), dtype="<i8")

    def _read(self, at: int, length: int) -> bytes:
        self.file.seek(at)
        return self.file.read(length)

    def block(self, number: int) -> Grammar:
        b = self.footer["blocks"][number]
        rules = np.frombuffer(self._read(b["at"], 8 * b["rules"]), dtype="<u4").reshape(-1, 2)
        lengths = np.frombuffer(self._read(b["at"] + 8 * b["rules"], 4 * b["rules"]), dtype="<u4").astype(np.int64)
        width = np.dtype(b["kind"]).itemsize
        symbols = np.frombuffer(self._read(b["at"] + 12 * b["rules"], width * b["symbols"]), dtype=b["kind"])
        if b["bits"] == 17:
            high = np.frombuffer(self.file.read((b["symbols"] + 7) // 8), dtype="u1")
            symbols = symbols | np.unpackbits(high, count=b["symbols"]).astype("<u4") << 16
        return Grammar(self.footer["first"], rules, lengths, symbols)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file's stream."""
        parts, low = [np.zeros(0, dtype="<u4")], 0
        for number, b in enumerate(self.footer["blocks"]):
            if low < stop and low + b["ids"] > start:
                parts.append(self.block(number).expand(max(0, start - low), stop - low))
            low += b["ids"]
        return np.concatenate(parts)

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Each document's id and token ids, in file order, one block in memory at a time."""
        blocks = (self.block(number).expand() for number in range(len(self.footer["blocks"])))
        held = np.zeros(0, dtype="<u4")
        for doc_id, is_null, count in zip(self.doc_ids.tolist(), self.null_ids.tolist(), self.counts.tolist()):
            parts = [held[:count]]
            held, missing = held[count:], count - len(parts[0])
            while missing:
                block = next(blocks)
                parts.append(block[:missing])
                held, missing = block[missing:], missing - len(parts[-1])
            yield None if is_null else doc_id, np.concatenate(parts) if len(parts) > 1 else parts[0]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` and write them in ascending ``doc_id`` order, one file for each partition of the order.

    Needs ``doc_id`` and ``text``; others are ignored.  A null text counts as
    empty, and each document ends with ``end_id``.  Null ids come first, and rows
    that share an id are ordered by a hash of their text.  Returns one row per
    file: ``number``, ``path``, ``n_docs`` and ``n_ids``; an empty table gives no
    files.  The listing is itself stored in ``folder``.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = (
        rows.withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        # As text, since pandas would make floats of ids beside a null one.
        .select(F.spark_partition_id().alias("number"), F.col("doc_id").cast("string").alias("doc_id"), "text")
    )
    end = pack_ids([end_id])

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(tokenizer, pack_ids)
        writer, number = None, 0
        for batch in batches:
            if len(batch) and writer is None:
                number = int(batch["number"].iloc[0])
                path = f"{folder}/ids-{number:06d}.tok"
                writer = TokenFileWriter(path, max(encoder.tokenizer.get_vocab_size(), end_id + 1))
            doc_ids = [None if pd.isna(value) else int(value) for value in batch["doc_id"]]
            for doc_id, words in zip(doc_ids, encoder.encode(batch["text"].tolist())):
                writer.add(doc_id, b"".join(words) + end)
        if writer is not None:
            writer.close()
            counts = [count for _, _, count in writer.documents]
            yield pd.DataFrame({"number": [number], "path": [path], "n_docs": [len(counts)], "n_ids": [sum(counts)]})

    listing = ordered.mapInPandas(write, "number int, path string, n_docs bigint, n_ids bigint")
    return write_table(listing, f"{folder}/listing")


def read_token_files(listing: DataFrame) -> DataFrame:
    """Per document, read back from the files of a listing: where its ids start, how many there are, their checksum.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (unsigned CRC-32 of the ids as little-endian unsigned
    32-bit integers).
    """
    # One row per file: the running total is over file sizes, never over documents.
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = listing.select("path", before.alias("before"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["before"]):
                rows = []
                for doc_id, ids in TokenFile(path).documents():
                    rows.append((None if doc_id is None else str(doc_id), start, len(ids), zlib.crc32(ids.tobytes())))
                    start += len(ids)
                frame = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
                yield frame

    found = files.repartition(max(1, listing.count())).mapInPandas(
        read, "doc_id string, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))
