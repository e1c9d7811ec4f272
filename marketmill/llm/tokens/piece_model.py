"""Parse a SentencePiece model file without the protobuf library and rebuild it with the tokenizers library."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

from marketmill.errors import UnreadableInputError

SPACE_MARK = "▁"

# Enum values and field numbers from the public schema sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
_MODEL_FIELDS = {"pieces": 1, "trainer_spec": 2, "normalizer_spec": 3}
_PIECE_FIELDS = {"piece": 1, "score": 2, "type": 3}
_TRAINER_FIELDS = {
    "model_type": 3,
    "treat_whitespace_as_suffix": 24,
    "byte_fallback": 35,
    "unk_surface": 44,
}
_NORMALIZER_FIELDS = {
    "precompiled_charsmap": 2,
    "add_dummy_prefix": 3,
    "remove_extra_whitespaces": 4,
    "escape_whitespaces": 5,
}

# Protobuf wire types, and the byte sizes of the fixed-width ones.
_VARINT, _LENGTH_DELIMITED = 0, 2
_FIXED_WIRE_TYPE_SIZES = {1: 8, 5: 4}

# Prevents literal text such as "<0x41>" from being matched as the byte piece of that name.
_PROHIBITIVE_SCORE = -1e6


def _read_varint(data: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while data[position] & 0x80:
        value |= (data[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | data[position] << shift, position + 1


def _iter_fields(
    message: bytes, field_numbers: dict[str, int]
) -> Iterator[tuple[str, int | bytes]]:
    """Yield the name and value of each requested field of a protobuf message, in wire order."""
    field_names = {number: name for name, number in field_numbers.items()}
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, position = _read_varint(message, position)
        else:
            is_delimited = wire_type == _LENGTH_DELIMITED
            size, position = (
                _read_varint(message, position)
                if is_delimited
                else (_FIXED_WIRE_TYPE_SIZES[wire_type], position)
            )
            (value,) = struct.unpack_from(f"{size}s", message, position)
            position += size
        if number in field_names:
            yield field_names[number], value


def disable_normalisation(model_file: bytes) -> bytes:
    """Return a copy of the model with normalisation disabled, for text that is already normalised.

    This relies on an appended protobuf field overriding its earlier value.
    """
    flags = dict.fromkeys(["add_dummy_prefix", "remove_extra_whitespaces"], _VARINT)
    cleared_fields = {"precompiled_charsmap": _LENGTH_DELIMITED, **flags}
    spec = b"".join(
        bytes([_NORMALIZER_FIELDS[name] * 8 + wire_type, 0])
        for name, wire_type in cleared_fields.items()
    )
    return (
        model_file
        + bytes([_MODEL_FIELDS["normalizer_spec"] * 8 + _LENGTH_DELIMITED, len(spec)])
        + spec
    )


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_iter_fields(message, _PIECE_FIELDS))
    (score,) = struct.unpack("<f", fields.get("score", bytes(4)))
    return Piece(fields["piece"].decode(), score, fields.get("type", NORMAL))


@dataclass(frozen=True)
class PieceModel:
    """The parts of a unigram or BPE model needed for encoding and decoding. A piece's id is its index in ``pieces``."""

    pieces: tuple[Piece, ...]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    collapses_spaces: bool

    @classmethod
    def parse(cls, data: bytes) -> "PieceModel":
        """Parse a serialized model. Raises ``UnreadableInputError`` if it is corrupt or unsupported."""
        try:
            fields = list(_iter_fields(data, _MODEL_FIELDS))
            pieces = tuple(
                _parse_piece(value) for name, value in fields if name == "pieces"
            )
            trainer = dict(
                _iter_fields(dict(fields).get("trainer_spec", b""), _TRAINER_FIELDS)
            )
            normalizer = dict(
                _iter_fields(
                    dict(fields).get("normalizer_spec", b""), _NORMALIZER_FIELDS
                )
            )
        except (LookupError, TypeError, ValueError, struct.error) as error:
            raise UnreadableInputError(
                f"not a SentencePiece model: {error!r}"
            ) from error
        algorithm = trainer.get("model_type", UNIGRAM)
        marks_word_starts = normalizer.get("escape_whitespaces", 1) and not trainer.get(
            "treat_whitespace_as_suffix"
        )
        if (
            algorithm not in (UNIGRAM, BPE)
            or not marks_word_starts
            or all(piece.kind != UNKNOWN for piece in pieces)
        ):
            raise UnreadableInputError(
                "not a unigram or BPE SentencePiece model that marks the starts of words"
            )
        return cls(
            pieces=pieces,
            algorithm=algorithm,
            byte_fallback=bool(trainer.get("byte_fallback")),
            unknown_surface=trainer.get("unk_surface", " ⁇ ".encode()).decode(),
            character_map=normalizer.get("precompiled_charsmap", b""),
            adds_prefix=bool(normalizer.get("add_dummy_prefix", 1)),
            collapses_spaces=bool(normalizer.get("remove_extra_whitespaces", 1)),
        )

    def splits_at_spaces(self) -> bool:
        """Return whether no piece, including the unknown piece, can span a word and the space after it."""
        texts = {
            piece.text for piece in self.pieces if piece.kind in (NORMAL, USER_DEFINED)
        }
        return SPACE_MARK in texts and not any(
            SPACE_MARK in text.lstrip(SPACE_MARK) for text in texts
        )

    def normalizer(self) -> normalizers.Normalizer | None:
        """Build a normalizer from the character map and whitespace rule, or return ``None`` if there is neither."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.collapses_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {SPACE_MARK}]+\z"), "")
            )
        return normalizers.Sequence(steps) if steps else None

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for normalised text that already has its leading space."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._byte_pairs()
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARK, prepend_scheme="never", split=False
        )
        user_tokens = [
            piece.text.replace(SPACE_MARK, " ")
            for piece in self.pieces
            if piece.kind == USER_DEFINED
        ]
        tokenizer.add_tokens(
            [AddedToken(text, normalized=False) for text in user_tokens]
        )
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes of each piece, indexed by id."""

        def decode_piece(piece: Piece) -> bytes:
            if piece.kind == BYTE:
                return bytes([int(piece.text[1:-1], 16)])
            special_surfaces = {CONTROL: "", UNKNOWN: self.unknown_surface}
            return special_surfaces.get(
                piece.kind, piece.text.replace(SPACE_MARK, " ")
            ).encode()

        return list(map(decode_piece, self.pieces))

    def _names(self) -> list[str]:
        """Return each piece's token string in the tokenizers vocabulary.

        Pieces that must never match input text get a leading space, a character the library's model never sees.
        """

        def to_token(piece: Piece) -> str:
            if piece.kind == USER_DEFINED:
                return piece.text.replace(SPACE_MARK, " ")
            return piece.text if piece.kind in (NORMAL, BYTE) else f" {piece.text}"

        return list(map(to_token, self.pieces))

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(UNKNOWN)

    def _unigram(self) -> models.Model:
        scores = [
            _PROHIBITIVE_SCORE if piece.kind == BYTE else piece.score
            for piece in self.pieces
        ]
        return models.Unigram(
            list(zip(self._names(), scores)), self._unknown_id(), self.byte_fallback
        )

    def _byte_pairs(self) -> models.Model:
        """Build the BPE model, deriving the merges because the model file does not store them.

        Any two pieces that concatenate to a third form a merge, ranked by descending score of the result.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        splits = (
            (text[:index], text[index:])
            for text in scores
            for index in range(1, len(text))
        )
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        # Score ties go to the leftmost pair, which is the one whose left part is longer from earlier merges.
        merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
        tokens = self._names()
        vocab = {token: token_id for token_id, token in enumerate(tokens)}
        unk_token = tokens[self._unknown_id()]
        return models.BPE(
            vocab,
            merges,
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )
