"""Token files: whole texts as token ids, packed in patched frame-of-reference blocks.

A block holds 128 ids.  The block's least id is subtracted, the rest is packed
at a width that fits most of the block, and ids too large for it are kept in an
exception list.  A segment packs about a million ids of whole documents:

    magic "PFB1" | ids, exceptions (uint32 each) | least id per block (uint32)
    | width in bits per block (uint8) | first word per block, one more for the end (uint32)
    | packed words (uint64) | exception places (uint32) | exception ids (uint32)

The word index lets a reader start at any block.  Segments are rows of a Parquet
table that Spark commits, so a lost executor or a repeated task leaves no
half-written file, and the table can lie in any store that Spark reaches.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlab.llm.ordering import running_total

MAGIC = b"PFB1"
BLOCK = 128
FITTING = 0.9
SEGMENT_IDS = 1 << 20
CACHED_WORDS = 250_000
# How such tokenizers part a word, and words that need no other step of theirs: printable
# ASCII without apostrophes and angle brackets, and the accented letters up to U+017F.
LETTERS_DIGITS_SIGNS = r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SIMPLE_WORD = re.compile("[!-&(-;=?-~À-ÖØ-öø-įı-ſ]+")
WORD_PARTS = re.compile("[a-zß-öø-ſ]+|[0-9]|[^a-z0-9ß-öø-ſ]+")
CLOSING = b".,;:!?)"
# Byte-level vocabularies write bytes without a printable character as U+0100 onwards.
BYTE_SYMBOLS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
_ENCODERS: dict[int, "WordEncoder"] = {}


def pack(ids: np.ndarray) -> bytes:
    """One segment for an array of uint32 ids; empty arrays too."""
    blocks = -(-len(ids) // BLOCK)
    grid = np.empty(blocks * BLOCK, np.uint64)
    grid[:len(ids)] = ids
    grid[len(ids):] = ids[-1] if len(ids) else 0
    grid = grid.reshape(blocks, BLOCK)
    least = grid.min(axis=1) if blocks else np.zeros(0, np.uint64)
    rest = grid - least[:, None]
    fitting = np.partition(rest, int(BLOCK * FITTING), axis=1)[:, int(BLOCK * FITTING)] if blocks else least
    widths = np.maximum(1, np.ceil(np.log2(fitting + 1.0))).astype(np.int64)
    over = np.flatnonzero((rest >> widths[:, None].astype(np.uint64)).ravel())
    starts = np.r_[0, np.cumsum(widths * BLOCK // 64)]
    words = np.zeros(starts[-1], np.uint64)
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        values = np.ascontiguousarray((rest[own] & np.uint64((1 << int(width)) - 1)).T)
        packed = np.zeros((int(width) * BLOCK // 64, len(own)), np.uint64)
        for i in range(BLOCK):
            word, bit = divmod(i * int(width), 64)
            packed[word] |= values[i] << np.uint64(bit)
            if bit + width > 64:
                packed[word + 1] |= values[i] >> np.uint64(64 - bit)
        words[starts[own][:, None] + np.arange(len(packed))] = packed.T
    return b"".join([MAGIC, np.array([len(ids), len(over)], "<u4").tobytes(), least.astype("<u4").tobytes(),
                     widths.astype("u1").tobytes(), starts.astype("<u4").tobytes(), words.astype("<u8").tobytes(),
                     over.astype("<u4").tobytes(), grid.ravel()[over].astype("<u4").tobytes()])


def unpack(segment: bytes) -> np.ndarray:
    """The uint32 ids of one segment."""
    if segment[:4] != MAGIC:
        raise ValueError("not a token segment")
    total, exceptions = np.frombuffer(segment, "<u4", 2, 4)
    blocks, at = -(-int(total) // BLOCK), 12

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(segment, kind, count, at)
        at += part.nbytes
        return part

    least, widths, starts = take("<u4", blocks), take("u1", blocks), take("<u4", blocks + 1)
    words, over, ids = take("<u8", int(starts[-1])), take("<u4", int(exceptions)), take("<u4", int(exceptions))
    grid = np.empty((blocks, BLOCK), np.uint32)
    for width in map(int, np.unique(widths)):
        own = np.flatnonzero(widths == width)
        packed = np.ascontiguousarray(words[starts[own].astype(np.int64)[:, None] + np.arange(width * BLOCK // 64)].T)
        values, mask = np.empty((BLOCK, len(own)), np.uint32), np.uint64((1 << width) - 1)
        for i in range(BLOCK):
            word, bit = divmod(i * width, 64)
            value = packed[word] >> np.uint64(bit)
            if bit + width > 64:
                value = value | packed[word + 1] << np.uint64(64 - bit)
            values[i] = value & mask
        grid[own] = values.T + least[own][:, None]
    out = grid.ravel()
    out[over] = ids
    return out[:total]


class WordIds(dict):
    """Little-endian uint32 ids of every word met so far; a new word is encoded when it is first looked up."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        steps = json.loads(tokenizer_json)
        split, *rest = (steps["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
        self.parts_known = (LETTERS_DIGITS_SIGNS in str((split.get("pattern") or {}).get("Regex"))
                            and [r["type"] for r in rest] == ["ByteLevel"] and '"Lowercase"' in json.dumps(steps["normalizer"]))
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            text = word.decode()
            if self.parts_known and word.isalpha():
                ids = self._merge(text.lower())
            elif self.parts_known and word[:-1].isalpha() and word[-1] in CLOSING:
                ids = self[word[:-1]] + self[word[-1:]]
            elif self.parts_known and SIMPLE_WORD.fullmatch(text):
                parts = WORD_PARTS.findall(text.lower())
                ids = self._merge(parts[0]) if len(parts) == 1 else b"".join([self[p.encode()] for p in parts])
            else:
                ids = _as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def _merge(self, part: str) -> bytes:
        symbols = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_SYMBOLS)
        return _as_bytes([t.id for t in self.tokenizer.model.tokenize(symbols)])

    def forget_rare(self) -> None:
        """Once the store is full, drop the words that were not looked up since it was last full."""
        if len(self) > CACHED_WORDS:
            self.older = dict(self)
            self.clear()


def _as_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words it has seen.

    The tokenizer must drop white space and treat words on their own, as
    word-level BPE vocabularies do; then the ids of a text are those of its words.
    If it also lower-cases and parts letters, single digits and punctuation,
    words of Latin letters go straight to its merging step, part by part.
    """

    def __init__(self, tokenizer_json: str):
        self.ids = WordIds(tokenizer_json)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian uint32 ids of each text."""
        self.ids.forget_rare()
        out = []
        for text in texts:
            raw = (text or "").encode()
            # Lower-casing early only saves work. It must not make a special token, nor come between a letter and its accent.
            plain = not any(mark in raw for mark in (b"<|", b"\xcc", b"\xcd"))
            out.append(b"".join(map(self.ids.__getitem__, (raw.lower() if plain else raw).split())))
        return out


def write_tokens(documents: DataFrame, tokenizer_json: str, end_id: int, path: str) -> None:
    """Encode every whole text, add ``end_id`` and write the segments to ``path`` in ascending doc_id order.

    ``tokenizer_json`` is the tokenizer's definition, not a path.  A null text
    counts as empty and yields the end id alone.  Null ids come first, repeated
    ids stay side by side, and an empty table gives an empty file table.  Extra
    columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _ENCODERS.setdefault(hash(tokenizer_json), None) or WordEncoder(tokenizer_json)
        _ENCODERS[hash(tokenizer_json)] = encoder
        part, number, ids, tokens, held = TaskContext.get().partitionId(), 0, [], [], 0

        def segment() -> pd.DataFrame:
            return pd.DataFrame({
                "part": [part], "number": [number], "doc_ids": [ids], "lengths": [[len(t) // 4 for t in tokens]],
                "n_ids": [held // 4], "ids": [pack(np.frombuffer(b"".join(tokens), "<u4"))]})

        for batch in batches:
            known = batch["doc_id"].notna().tolist()
            for at in range(0, len(batch), 256):
                some = batch["doc_id"].iloc[at:at + 256].tolist()
                for i, (doc, code) in enumerate(zip(some, encoder.encode(batch["text"].iloc[at:at + 256].tolist()))):
                    ids.append(int(doc) if known[at + i] else None)
                    tokens.append(code + end)
                    held += len(code) + 4
                    if held >= 4 * SEGMENT_IDS:
                        yield segment()
                        number, ids, tokens, held = number + 1, [], [], 0
        if ids:
            yield segment()

    (documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(run, "part int, number int, doc_ids array<bigint>, lengths array<int>, n_ids bigint, ids binary")
     .write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file, from its packed ids: doc_id, start, n_tokens, ids_crc32, ids (little-endian uint32)."""
    files = spark.read.parquet(path)
    order = running_total(files.select("part", "number", "n_ids", F.lit(0).alias("all")), "all", ["part", "number"], "n_ids", "end")
    starts = order.select("part", "number", (F.col("end") - F.col("n_ids")).alias("start"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, docs, lengths, ids in zip(batch["start"], batch["doc_ids"], batch["lengths"], batch["ids"]):
                raw, ends = unpack(ids).astype("<u4").tobytes(), np.cumsum(lengths, dtype=np.int64)
                parts = [raw[4 * (e - n):4 * e] for e, n in zip(ends, lengths)]
                yield pd.DataFrame({"doc_id": pd.array([None if pd.isna(d) else int(d) for d in docs], "Int64"),
                                    "start": start + ends - lengths, "n_tokens": np.asarray(lengths, np.int64),
                                    "ids_crc32": [zlib.crc32(p) for p in parts], "ids": parts})

    return (files.join(starts, ["part", "number"]).select("start", "doc_ids", "lengths", "ids")
            .mapInPandas(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids binary"))
