"""Encode texts to SentencePiece token ids and decode them back.

The `sentencepiece` library provides the vocabulary and text normalization. Segmentation uses the
streaming search in `lattice`, so its memory use stays bounded on long texts without spaces.
"""

from __future__ import annotations

import re
from io import BytesIO
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
)
from formloom.llm.corpus import sanitize_text
from formloom.llm.lattice import Lattice
from formloom.llm.tasks import apply_array_udf
from formloom.llm.vocabularies import (
    WordTokenCache,
    byte_fallback_ids,
    cache_until_idle,
    load_piece_processor,
    vocabulary_path,
)

SPACE_MARKER = "\u2581"
# Field numbers and enum values from the SentencePiece model protobuf.
_PIECE, _TRAINER, _KIND = 1, 2, 3
_UNIGRAM = 1
_BPE = 2
_USER_DEFINED = 4
_UNUSED = 5


def encode_pieces(
    df: DataFrame, model: str, source: str = "text", target: str = "ids"
) -> DataFrame:
    """Add the token ids of each full text as `target`, replacing any column of that name.

    A null or empty text yields no ids. Out-of-vocabulary characters are encoded as bytes if the
    model has byte fallback, and as the unknown id otherwise. Each row is encoded independently of
    other rows and columns. Empty input returns no rows.
    """
    path = vocabulary_path(model)
    ids = apply_array_udf(
        df.sparkSession,
        sanitize_text(source),
        lambda x: _load_codec(path).encode(x),
        "array<int>",
    )
    return df.withColumn(target, ids)


def decode_pieces(
    df: DataFrame, model: str, source: str = "ids", target: str = "text"
) -> DataFrame:
    """Add the decoded text of each id list as `target`, replacing any column of that name.

    With byte fallback this restores the normalized text exactly, except that the format maps U+2581
    to a space. A null list decodes to '', control ids are dropped, null and unknown ids become
    U+2047 surrounded by spaces, and invalid UTF-8 bytes become U+FFFD.
    """
    path = vocabulary_path(model)
    decoded = apply_array_udf(
        df.sparkSession, F.col(source), lambda x: _load_codec(path).decode(x), "binary"
    )
    return df.withColumn(target, F.make_valid_utf8(decoded.cast("string")))


def encode_and_verify(df: DataFrame, model: str) -> DataFrame:
    """Encode like `encode_pieces` and add `restored`, true if `ids` decodes back to `text`.

    Both steps run in one Python worker; chaining the two operators would need two per task.
    """
    path = vocabulary_path(model)

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = _load_codec(path).encode(texts)
        restored = pc.equal(_load_codec(path).decode(ids), texts.cast(pa.binary()))
        return pa.StructArray.from_arrays([ids, restored], ["ids", "restored"])

    result = apply_array_udf(
        df.sparkSession, sanitize_text(), round_trip, "ids array<int>, restored boolean"
    )
    return df.withColumn("ids", result).withColumns(
        {"ids": F.col("ids.ids"), "restored": F.col("ids.restored")}
    )


class PieceCodec:
    """Batch encoder and decoder for a unigram or BPE SentencePiece model."""

    def __init__(self, path: str):
        self._processor = model = load_piece_processor(path)
        vocab_ids = range(model.vocab_size())
        self._ids = {
            model.id_to_piece(i): i
            for i in vocab_ids
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        }
        self._byte_ids = byte_fallback_ids(path)
        scores = {piece: model.get_score(i) for piece, i in self._ids.items()}
        self._lattice = Lattice(scores, _is_bpe(model.serialized_model_proto()))
        known_chars = "".join(
            re.escape(piece) for piece in self._ids if len(piece) == 1
        )
        self._split_unknown = re.compile(f"([^{known_chars}]+)").split
        self._spans_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self._ids
        )
        # Lookup table of byte pairs that can be adjacent within a piece or a UTF-8 character.
        self._inseparable = np.arange(1 << 16) & 0xC0 == 0x80
        encoded = [piece.encode() for piece in self._ids]
        self._inseparable[
            [a << 8 | b for piece in encoded for a, b in pairwise(piece)]
        ] = True
        self._memo = WordTokenCache(
            lambda words: [self._encode_word(word) for word in words]
        )

        id_to_bytes = {
            i: piece.replace(SPACE_MARKER, " ").encode()
            for piece, i in self._ids.items()
        }
        id_to_bytes |= {i: bytes([byte]) for byte, i in enumerate(self._byte_ids)}
        id_to_bytes[model.unk_id()] = " \u2047 ".encode()
        self._surfaces = pa.array([id_to_bytes.get(i, b"") for i in vocab_ids])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split texts at boundaries no piece can span and encode each distinct segment once."""
        normalized = [self._processor.normalize(text) for text in texts.to_pylist()]
        data, lengths = flatten_bytes(pa.array(normalized, pa.string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inseparable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        if not self._spans_words:
            first, second, third = SPACE_MARKER.encode()
            spaces = np.flatnonzero(data == first)
            spaces = spaces[(data[spaces + 1] == second) & (data[spaces + 2] == third)]
            is_boundary[spaces[np.diff(spaces, prepend=-4) > 3]] = True
        is_boundary[lengths_to_offsets(lengths)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, np.diff(boundaries)).dictionary_encode()
        ids, tokens_per_word = flatten_lists(
            self._memo.ids(words.dictionary).take(words.indices)
        )
        return list_array(
            ids,
            np.diff(
                lengths_to_offsets(tokens_per_word)[
                    boundaries.searchsorted(lengths_to_offsets(lengths))
                ]
            ),
        )

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for i, run in enumerate(self._split_unknown(word)):
            if i % 2 == 0:
                ids += map(self._ids.__getitem__, self._lattice.segment(run))
            elif self._byte_ids:
                ids += (self._byte_ids[byte] for byte in run.encode())
            else:
                ids.append(self._processor.unk_id())
        return ids

    def decode(self, id_lists: pa.Array) -> pa.BinaryArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._processor.unk_id()
        )
        pieces = list_array(
            self._surfaces.take(ids), id_lists.value_lengths().fill_null(0).to_numpy()
        )
        decoded = pc.binary_join(pieces, b"")
        if not self._processor.normalize("a").startswith(SPACE_MARKER):
            return decoded
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )


@cache_until_idle
def _load_codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def _is_bpe(model_proto: bytes) -> bool:
    """Return whether the model is BPE. The library doesn't expose this, so parse the protobuf."""
    model_type = _UNIGRAM
    for field_number, message in _fields(model_proto):
        if field_number == _TRAINER:
            model_type = dict(_fields(message)).get(_KIND, model_type)
        elif field_number == _PIECE and dict(_fields(message)).get(_KIND) in (
            _USER_DEFINED,
            _UNUSED,
        ):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
    if model_type not in (_UNIGRAM, _BPE):
        raise ValueError("only unigram and BPE models are supported")
    return model_type == _BPE


def _fields(message: bytes) -> list[tuple[int, int | bytes]]:
    """Parse a protobuf message into (field number, value) pairs."""
    stream, fields = BytesIO(message), []

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        value = (
            stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
            if wire_type
            else read_varint()
        )
        fields.append((field_number, value))
    return fields
