"""Read a SentencePiece ``.model`` file."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass
from io import BytesIO

from pyspark.sql import SparkSession
from sentencepiece import SentencePieceNormalizer

from castmart.runtime.folders import Folder

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "\u2581"
# Cap the file size, because the model is compiled once and sent to every task.
MAX_MODEL_BYTES = 32 * 2**20

# The file is a Protocol Buffers message. These are the field numbers of ModelProto, SentencePiece,
# TrainerSpec and NormalizerSpec, followed by the model type and piece type enum values.
_PIECES = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_RULES = 2
_ADDS_SPACE = 3
_SQUEEZES_SPACES = 4
_ESCAPES_SPACES = 5
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = range(1, 7)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary and its normalisation rules, with spaces unescaped."""

    pieces: dict[str, int]
    scores: list[float]
    surfaces: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    is_bpe: bool
    rewrites: dict[str, str]
    adds_space: bool
    squeezes_spaces: bool


def read_piece_model(spark: SparkSession, path: str) -> PieceModel:
    """Load a model from any file system that Spark can read."""
    file = Folder(spark, path)
    if not file.exists():
        raise FileNotFoundError(f"Tokenizer model is missing: {path}")
    if file.size_in_bytes() > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is larger than {MAX_MODEL_BYTES} bytes")
    return parse_piece_model(file.read_bytes())


def parse_piece_model(content: bytes) -> PieceModel:
    """Parse a unigram or BPE model, rejecting features that would be encoded incorrectly."""
    model = _ProtobufMessage(content)
    trainer = model.part(_TRAINER)
    normaliser = model.part(_NORMALISER)
    entries = [_ProtobufMessage(entry) for entry in model.fields[_PIECES]]
    pieces = [
        (entry.get(_TEXT).decode(), entry.get(_KIND, _NORMAL)) for entry in entries
    ]

    def get_piece_ids(*kinds: int) -> dict[str, int]:
        return {text: id_ for id_, (text, kind) in enumerate(pieces) if kind in kinds}

    def decode_piece(text: str, kind: int) -> bytes:
        if kind == _BYTE:
            return bytes([int(text[1:-1], 16)])
        special = {
            _CONTROL: b"",
            _UNKNOWN: trainer.get(_UNKNOWN_SURFACE, " \u2047 ".encode()),
        }
        return special.get(kind, text.replace(SPACE_MARK, " ").encode())

    unsupported = {
        "no unknown piece": not get_piece_ids(_UNKNOWN),
        "a word or character vocabulary": trainer.get(_MODEL_TYPE, _UNIGRAM) > _BPE,
        "rewrite rules for decoding": model.part(_DENORMALISER).get(_RULES),
        "user-defined or unused pieces": get_piece_ids(_USER_DEFINED, _UNUSED),
        "unescaped spaces": not normaliser.get(_ESCAPES_SPACES, True),
        "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
    }
    for feature, is_used in unsupported.items():
        if is_used:
            raise ValueError(f"Models with {feature} are not supported")

    has_rules = normaliser.get(_RULES)
    rules = (
        SentencePieceNormalizer(model_proto=content).decompile() if has_rules else []
    )
    return PieceModel(
        pieces={
            text.replace(SPACE_MARK, " "): id_
            for text, id_ in get_piece_ids(_NORMAL).items()
        },
        scores=[
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ],
        surfaces=[decode_piece(*piece) for piece in pieces],
        byte_ids=[id_ for _, id_ in sorted(get_piece_ids(_BYTE).items())],
        unknown_id=min(get_piece_ids(_UNKNOWN).values()),
        is_bpe=trainer.get(_MODEL_TYPE) == _BPE,
        rewrites=dict(rules),
        adds_space=bool(normaliser.get(_ADDS_SPACE, True)),
        squeezes_spaces=bool(normaliser.get(_SQUEEZES_SPACES, True)),
    )


class _ProtobufMessage:
    """A parsed Protocol Buffers message, with integer or bytes values keyed by field number."""

    def __init__(self, content: bytes):
        self.fields: dict[int, list] = defaultdict(list)
        stream = BytesIO(content)
        while stream.tell() < len(content):
            field_number, wire_type = divmod(_read_varint(stream), 8)
            value = {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            self.fields[field_number].append(stream.read(value) if wire_type else value)

    def get(
        self, field_number: int, default: int | bytes | None = None
    ) -> int | bytes | None:
        return self.fields.get(field_number, [default])[-1]

    def part(self, field_number: int) -> _ProtobufMessage:
        return _ProtobufMessage(b"".join(self.fields[field_number]))


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while (byte := ord(stream.read(1) or b"\0")) > 127:
        value = value | (byte - 128) << shift
        shift = shift + 7
    return value | byte << shift
