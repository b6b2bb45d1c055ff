"""Encoding and decoding against the SentencePiece library, and piece bounds against the text."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from playlytics.llm.charmap import CharacterMap
from playlytics.llm.pieces import PieceCodec, decode_pieces, encode_pieces, read_model

SAMPLES = [" ", "  ", "\n", "▁", "a", "é", "漢", "\0", "\t", "</s>", "<0x0A>", "\r", "😀", "The", "ing", "²", ".", "\xa0"]


@pytest.fixture(scope="module")
def model():
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_ids_and_texts_equal_the_library(model):
    codec, library, pick = PieceCodec(model), SentencePieceProcessor(model_proto=model), random.Random(3)
    texts = ["".join(pick.choices(SAMPLES, k=pick.randint(0, 9))) for _ in range(3000)] + ["word, " * 30_000]
    for text, (ids, bounds) in zip(texts, codec.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_eos=True)
        assert codec.decode(ids.tolist()) == library.decode(ids.tolist())
        assert bounds[0] == 0 and bounds[-1] == len(text.encode()) and (np.diff(bounds) >= 0).all()


def test_each_piece_covers_its_own_bytes(model):
    text = "Où est   la\nclé ?"
    codec = PieceCodec(model)
    ids, bounds = next(codec.encode([text]))
    parts = [text.encode()[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    assert b"".join(parts) == text.encode()
    assert parts[1:] == [codec.bytes[i] for i in ids[1:-1]] + [b""]


def test_character_map_equals_the_library_and_keeps_sources():
    library = SentencePieceNormalizer(rule_name="nfkc")
    rules = ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    own = CharacterMap(rules.precompiled_charsmap)
    for text in ["ＡＢ ｶﾞ x", "ﬁn été", "plain", "", "①②"]:
        data, source = own.normalise(text.encode())
        assert data.decode() == library.normalize(text).replace("▁", " ").removeprefix(" ")
        assert source is None or (len(source) == len(data) + 1 and source[-1] == len(text.encode()))


def test_null_and_empty_texts(spark, model):
    rows = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "a b", None)], "doc_id long, text string, ids string")
    found = rows.select("doc_id", encode_pieces(F.col("text"), model, decoded=True).alias("p")).orderBy("doc_id").collect()
    assert [r.p.ids for r in found[:2]] == [[2], [2]] and [r.p.decoded for r in found] == ["", "", "a b"]
    assert rows.limit(0).select(encode_pieces(F.col("text"), model)).collect() == []
    ids = spark.createDataFrame([(found[2].p.ids,), (None,)], "ids array<int>")
    assert [r[0] for r in ids.select(decode_pieces(F.col("ids"), model)).collect()] == ["a b", None]
