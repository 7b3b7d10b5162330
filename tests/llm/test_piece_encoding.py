"""Piece encoding against the library: ids, byte places and decoded text of made-up strings."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from couponlab.llm import piece_encoding

# Made-up fragments: accents in one and two characters, wide letters, spaces of many kinds, marks that look like special pieces.
FRAGMENTS = ["a", "b", "The ", "  ", " ", "\n", "\t", "é", "Å", "ｆ", "㍿", "\U0001d518", "²", ".", ",", "▁", "ﬁ",
             "가", "<s>", "<0x41>", "…", "word", " ", "́", "ß", "　"]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def mapped(model, remove_extra_whitespaces):
    """The model with a map of 225,000 compatibility characters in front of its vocabulary."""
    parts = sentencepiece_model_pb2.ModelProto.FromString(model)
    normaliser = SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=True,
                                         remove_extra_whitespaces=remove_extra_whitespaces)
    parts.normalizer_spec.ParseFromString(normaliser.serialized_normalizer_spec())
    parts.normalizer_spec.remove_extra_whitespaces = remove_extra_whitespaces
    parts.normalizer_spec.add_dummy_prefix = parts.normalizer_spec.escape_whitespaces = True
    return parts.SerializeToString()


@pytest.mark.parametrize("kind", ["plain", "mapped", "mapped and trimmed"])
def test_ids_and_places_equal_the_library(model, kind):
    model = model if kind == "plain" else mapped(model, kind.endswith("trimmed"))
    draw = random.Random(3)
    texts = ["", " ", "\n"] + ["".join(draw.choices(FRAGMENTS, k=draw.randint(1, 25))) for _ in range(3000)]
    library, encoder = SentencePieceProcessor(model_proto=model), piece_encoding.PieceEncoder(model)
    for text, (ids, begins, ends) in zip(texts, encoder.encode(texts)):
        want = library.encode(text, return_type="proto").pieces
        assert [(p.id, p.begin, p.end) for p in want] == list(zip(ids.tolist(), begins.tolist(), ends.tolist())), repr(text)


def test_longest_source_is_replaced():
    found = piece_encoding.CharacterMap({"ab": "X", "abc": "YZ", "é": "", "d": "dd"})
    text, places = found.apply("abxabcéd")
    assert (text, places.tolist()) == ("XxYZdd", [0, 2, 3, 3, 8, 8, 9])


def test_table_with_odd_rows(spark, model):
    long = "Ein sehr langer Text, " * 60_000
    frame = spark.createDataFrame([(1, None, 5), (1, "", 6), (None, " x", 7), (4, long, 8), (5, "𝔘ber", 9)], "doc_id bigint, text string, ids int")
    library = SentencePieceProcessor(model_proto=model)
    rows = piece_encoding.encode_pieces(frame, model).collect()
    assert [r["doc_id"] for r in rows] == [1, 1, None, 4, 5]
    for row, text in zip(rows, ["", "", " x", long, "𝔘ber"]):
        assert row["ids"] == library.encode(text)
        assert row["decoded"] == library.decode(row["ids"]) == text
        spans = [text.encode()[b:e] for b, e in zip(row["begins"], row["ends"])]
        assert b"".join(spans) == text.encode()
    assert piece_encoding.encode_pieces(frame.limit(0), model).count() == 0
