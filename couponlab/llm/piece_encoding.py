"""SentencePiece encoding that knows which bytes of the original text every piece stands for.

A text is first normalised with the model's character map: at every place the
longest mapped string is replaced, and the place in the source is kept for each
character that comes out.  The normalised text is then split where no piece of
the vocabulary can reach across, before each run of spaces.  The parts are
encoded once each and remembered.  Adding up the lengths of the pieces gives
their places in the normalised text, and these give their bytes in the source.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponlab.llm.batches import text_runs

SPACE = "▁"
PARTS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
CACHED_PARTS = 500_000
_ENCODERS: dict[bytes, "PieceEncoder"] = {}


class CharacterMap:
    """Longest-prefix replacement that records where each character comes from."""

    def __init__(self, rules: dict[str, str]):
        self.rules = rules
        self.longest = defaultdict(int)
        for source in rules:
            self.longest[source[:2]] = max(self.longest[source[:2]], len(source))
        single = {s for s in rules if len(s) == 1}
        following = defaultdict(set)
        for s in rules:
            if len(s) > 1:
                following[s[1]].add(s[0])
        starts = defaultdict(set)
        for second, firsts in following.items():
            starts[frozenset(firsts)].add(second)
        group = lambda characters: "[" + "".join(map(re.escape, sorted(characters))) + "]"
        either = [f"{group(firsts)}(?={group(seconds)})" for firsts, seconds in starts.items()] + [group(single)] * bool(single)
        self.candidates = re.compile("|".join(either)) if either else None

    def apply(self, text: str) -> tuple[str, np.ndarray]:
        """The mapped text, and the byte of ``text`` at which each of its characters begins, with one entry more for the end."""
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        places = np.r_[0, np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), dtype=np.int64)]
        if not self.candidates:
            return text, places
        out, origin, at, match = [], [], 0, self.candidates.search(text)
        while match:
            start = match.start()
            most = max(self.longest.get(text[start:start + 2], 0), self.longest.get(text[start], 0))
            source = next((text[start:start + n] for n in range(most, 0, -1) if text[start:start + n] in self.rules), None)
            end = start + len(source or text[start])
            new = text[start:end] if source is None else self.rules[source]
            out += [text[at:start], new]
            origin += [places[at:start], np.full(len(new), places[start])]
            at, match = end, self.candidates.search(text, end)
        return "".join([*out, text[at:]]), np.concatenate([*origin, places[at:]])


class PieceEncoder:
    """Ids, places and text of SentencePiece models that fall back to bytes for unknown characters."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

        parts = sentencepiece_model_pb2.ModelProto()
        parts.ParseFromString(model)
        self.spec = sentencepiece_model_pb2.NormalizerSpec()
        self.spec.CopyFrom(parts.normalizer_spec)
        if not parts.trainer_spec.byte_fallback or parts.trainer_spec.treat_whitespace_as_suffix or not self.spec.escape_whitespaces:
            raise ValueError("the model must fall back to bytes and mark spaces before words")
        rules = SentencePieceNormalizer(model_proto=model).decompile() if self.spec.precompiled_charsmap else []
        self.map = CharacterMap(dict(rules))
        self.library = SentencePieceProcessor(model_proto=model)
        parts.normalizer_spec.Clear()
        parts.normalizer_spec.add_dummy_prefix = parts.normalizer_spec.remove_extra_whitespaces = False
        self.plain = SentencePieceProcessor(model_proto=parts.SerializeToString())
        pieces = [p.piece for p in parts.pieces]
        self.splits = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.byte = np.array([int(p[3:5], 16) if self.plain.is_byte(i) else -1 for i, p in enumerate(pieces)])
        self.length = np.array([len(p) for p in pieces])
        self.known: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text as the vocabulary sees it, with the source byte of each character."""
        given, (text, places) = text, self.map.apply(text)
        if self.spec.remove_extra_whitespaces:
            space = np.frombuffer(text.encode("utf-32-le"), "<u4") == 32
            filled = np.flatnonzero(~space)
            keep = ~(space & np.r_[True, space[:-1]])
            end = filled[-1] + 1 if len(filled) else 0
            keep[end:] = False
            text, places = "".join(c for c, k in zip(text, keep) if k), np.r_[places[:-1][keep], places[end]]
        if self.spec.add_dummy_prefix and (text if self.spec.remove_extra_whitespaces else given):
            text, places = " " + text, np.r_[places[:1], places]
        return text.replace(" ", SPACE), places

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids of each text, with the first and the end byte of every piece in it."""
        normal = [self.normalise(t) for t in texts]
        parts = [PARTS.findall(t) if self.splits else [t] * bool(t) for t, _ in normal]
        unseen = set().union(*parts).difference(self.known)
        if len(self.known) + len(unseen) > CACHED_PARTS:
            self.known.clear()
            unseen = set().union(*parts)
        new = list(unseen)
        self.known.update(zip(new, (np.array(i, "<i4").tobytes() for i in self.plain.encode(new, num_threads=1))))
        return [self._place(b"".join(map(self.known.__getitem__, own)), places) for own, (_, places) in zip(parts, normal)]

    def _place(self, code: bytes, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the bytes that stand for one character, the last carries its place; the others are empty."""
        ids = np.frombuffer(code, "<i4")
        byte = self.byte[ids]
        after = np.r_[byte[1:], -1][:len(byte)]
        inside = (after >= 0x80) & (after < 0xC0)
        ends = np.cumsum(np.where(byte < 0, self.length[ids], ~inside))
        return ids, places[np.r_[0, ends[:-1]][:len(ends)]], places[ends]


def encode_pieces(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids, begins, ends, decoded`` of every row, for the content of a SentencePiece model file.

    Piece ``i`` stands for the bytes from ``begins[i]`` to ``ends[i]`` of the
    whole UTF-8 text; ``decoded`` is the text that the ids give back.  Ids equal
    those of the library without begin or end marks.  A null text counts as
    empty and has no ids.  Null and repeated ids stay as they are, an empty table
    gives an empty result, and extra columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), *((n, pa.list_(pa.int32())) for n in ("ids", "begins", "ends")), ("decoded", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.get(model) or _ENCODERS.setdefault(model, PieceEncoder(model))
        for batch in batches:
            for first, texts in text_runs(batch["text"].to_pylist()):
                coded = encoder.encode(texts)
                edges = np.cumsum([0, *(len(ids) for ids, _, _ in coded)], dtype=np.int32)
                lists = [pa.ListArray.from_arrays(edges, np.concatenate(part).astype(np.int32)) for part in zip(*coded)]
                decoded = encoder.library.decode([ids.tolist() for ids, _, _ in coded], num_threads=1)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(texts)), *lists, pa.array(decoded, pa.string())], schema=schema)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id bigint, ids array<int>, begins array<int>, ends array<int>, decoded string")
