"""SentencePiece encoding with byte spans in the original text, and decoding.

The text is normalised by the model's character map, which records the source
of every byte, and cut where no piece of the vocabulary can reach across: at
each space where spaces stand singly, else also around line breaks and
punctuation. Each part is encoded once by the model and remembered, since words
repeat far more often than texts do. The
lengths of the pieces then give each piece's place in the normalised text, and
the recorded sources its span in the original.
"""

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from playlytics.llm.charmap import CharacterMap
from playlytics.llm.text_arrays import slices

SPACE = "▁"
LETTER, OTHER = r"[^\W_²]", rf"(?:[^\w \n{SPACE}]|[_²])"  # some vocabularies join ² to a full stop
PARTS = re.compile(rf" *{LETTER}+| *{OTHER}+| +|\n+")
REACHES_ACROSS = re.compile(rf"[^{SPACE}]{SPACE}|\n.|.\n|{LETTER}{OTHER}|{OTHER}{LETTER}")
UNEVEN_SPACES = re.compile(r"^ |  | \n|\n | $")
INVALID = b"\xff"
REMEMBERED_PARTS = 100_000


def _piece_bytes(piece, shown: str) -> bytes:
    """What a piece adds to a decoded text; ``shown`` is what the library makes of it alone."""
    if piece.type == piece.BYTE:
        return bytes([int(piece.piece[3:5], 16)])
    if piece.type == piece.CONTROL:  # breaks a character off, so the library must judge it
        return INVALID
    return piece.piece.replace(SPACE, " ").encode() if piece.type == piece.NORMAL else shown.encode()


class PieceCodec:
    """Encodes and decodes exactly as the given SentencePiece model does.

    Needs a model with byte fallback that keeps repeated spaces, so that no
    character of a text is lost.
    """

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if not proto.trainer_spec.byte_fallback or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("the model must have byte fallback and keep all spaces")
        if any(REACHES_ACROSS.search(p.piece) for p in proto.pieces if p.type == proto.SentencePiece.NORMAL):
            raise ValueError("the model has pieces that reach across words, lines or punctuation")
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.prefix = " " if rules.add_dummy_prefix else ""
        self.library = SentencePieceProcessor(model_proto=model)
        self.end = self.library.eos_id()
        self.bytes = [_piece_bytes(piece, self.library.decode([i])) for i, piece in enumerate(proto.pieces)]
        self.opens_with_space = [p.piece.startswith(SPACE) for p in proto.pieces]
        self.lengths = np.array([0 if b == INVALID else len(b) for b in self.bytes], np.int32)
        rules.precompiled_charsmap, rules.add_dummy_prefix = b"", False
        self.plain = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yields each text's piece ids, the end id last, and their original byte bounds.

        Piece i covers the bytes [bounds[i], bounds[i + 1]).
        """
        plain = [self._normalise(text) if self.map.first or SPACE in text else (text, None) for text in texts]
        simple = [bool(self.prefix and text) and not UNEVEN_SPACES.search(text) for text, _ in plain]
        cut = [
            text.replace("\n", " \n").split(" ") if words else PARTS.findall(self.prefix + text) if text else []
            for (text, _), words in zip(plain, simple, strict=True)
        ]
        self._learn(self.words, [x for x, words in zip(cut, simple, strict=True) if words], " ")
        self._learn(self.parts, [x for x, words in zip(cut, simple, strict=True) if not words], "")
        for parts, words, (_, source) in zip(cut, simple, plain, strict=True):
            known = self.words if words else self.parts
            ids = np.append(np.frombuffer(b"".join(map(known.__getitem__, parts)), np.int32), np.int32(self.end))
            bounds = np.zeros(len(ids) + 1, np.int32)
            np.cumsum(self.lengths[ids], out=bounds[1:])
            bounds = np.maximum(bounds - len(self.prefix), 0)
            yield ids, bounds if source is None else source[bounds].astype(np.int32)

    def _learn(self, known: dict[str, bytes], cut: list[list[str]], before: str) -> None:
        """Encodes the parts not met so far; ``before`` goes before each that doesn't start a line."""
        if len(known) > REMEMBERED_PARTS:
            known.clear()
        new = [part for part in set().union(*cut) if part not in known]
        texts = [part if part[:1] == "\n" else before + part for part in new]
        ids = self.plain.encode(texts, num_threads=1)
        known.update(zip(new, (array("i", x).tobytes() for x in ids), strict=True))

    def _normalise(self, text: str) -> tuple[str, np.ndarray]:
        data, source = self.map.normalise(text.encode())
        if source is None:
            source = np.arange(len(data) + 1)
        mark = SPACE.encode()
        marks = [m.start() for m in re.finditer(mark, data)]
        if marks:  # the mark and the space are one symbol to the model
            inner = np.add.outer(marks, np.arange(1, len(mark))).ravel()
            data, source = data.replace(mark, b" "), np.delete(source, inner)
        return data.decode(), source

    def decode(self, ids: list[int]) -> str:
        """The text of the pieces, without the space that encoding puts first."""
        if ids and ids[-1] == self.end:
            ids = ids[:-1]
        data = b"".join(map(self.bytes.__getitem__, ids))
        if ids and self.prefix and self.opens_with_space[ids[0]]:
            data = data[1:]
        try:
            return data.decode()
        except UnicodeDecodeError:  # control pieces, or byte pieces that form no character
            return self.library.decode(ids)


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """The codec of a model, made once in each Python process."""
    return PieceCodec(model)


def read_model(path: str) -> bytes:
    """A model file's content; it travels to the executors with the functions below (about 0.5 MB)."""
    with open(path, "rb") as file:
        return file.read()


def _lists(values: tuple[np.ndarray, ...]) -> pa.Array:
    bounds = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(bounds, np.concatenate(values))


def encode_pieces(text: Column, model: bytes, decoded: bool = False) -> Column:
    """Piece ids and original byte bounds of each whole text: a struct of ``ids`` and ``bounds``.

    ``ids`` ends with the model's end id; a null or empty text has that id
    alone. Piece i stands for the bytes [bounds[i], bounds[i + 1]) of the
    UTF-8 text, an inserted leading space for none. With ``decoded`` the struct
    also has the text that the ids decode to, which spares sending them twice.
    """
    kind = f"struct<ids:array<int>,bounds:array<int>{',decoded:string' * decoded}>"

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(model)
        for batch in batches:
            for first, _, rows in slices(batch):
                texts = batch.slice(first, len(rows) - 1).to_pylist()
                ids, bounds = zip(*own.encode([text or "" for text in texts]), strict=True)
                fields = {"ids": _lists(ids), "bounds": _lists(bounds)}
                if decoded:
                    fields["decoded"] = pa.array([own.decode(x.tolist()) for x in ids])
                yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return F.arrow_udf(encode, kind)(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text that a list of piece ids stands for; null where the list is null."""

    def decode(lists: pa.Array) -> pa.Array:
        own = codec(model)
        values = pc.fill_null(lists.values, own.end).to_numpy(zero_copy_only=False)
        bounds = lists.offsets.to_numpy()
        texts = [own.decode(values[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))

    return F.arrow_udf(decode, "string")(ids)
