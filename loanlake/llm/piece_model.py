"""Parse a SentencePiece model file and convert it to a ``tokenizers`` pipeline."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Enum values of the model file's protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

# Protobuf field numbers for the model, piece, trainer and normaliser messages, in that order.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("the model file is cut short or is no protobuf message")


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), offset)
            )
            if size is None or offset + size > len(message):
                raise ValueError(
                    "the model file is cut short or is no protobuf message"
                )
            value = message[offset : offset + size]
            offset = offset + size
        yield number, value


@dataclass(frozen=True)
class PieceModel:
    """Model data for encoding and decoding. Piece ids index ``pieces``, ``scores`` and ``kinds``."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a serialized SentencePiece model.

        Raises ``ValueError`` unless it is a unigram or BPE model that marks word starts.
        """
        fields = list(_iter_protobuf_fields(serialized))
        entries = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        ]
        trainer = dict(_iter_protobuf_fields(dict(fields).get(_TRAINER, b"")))
        normaliser = dict(_iter_protobuf_fields(dict(fields).get(_NORMALISER, b"")))
        algorithm = trainer.get(_ALGORITHM, UNIGRAM)
        marks_word_starts = normaliser.get(_ESCAPE_SPACES, True) and not trainer.get(
            _MARKER_AS_SUFFIX
        )
        if not entries or algorithm not in (UNIGRAM, BPE) or not marks_word_starts:
            raise ValueError(
                "only unigram and BPE models that mark word starts are supported"
            )
        return cls(
            pieces=[entry[_TEXT].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=[entry.get(_KIND, NORMAL) for entry in entries],
            algorithm=algorithm,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
            character_map=normaliser.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normaliser.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normaliser.get(_SQUEEZE_SPACES, True)),
        )

    def _ids_of(self, *kinds: int) -> dict[str, int]:
        return {
            piece: i for i, piece in enumerate(self.pieces) if self.kinds[i] in kinds
        }

    def encodes_words_apart(self) -> bool:
        """Return whether encoding each word separately gives the same ids as the whole text."""
        spans_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        return self.dummy_prefix and not spans_words and not self.character_map

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each piece id."""
        special_surfaces = {UNKNOWN: self.unknown_surface, CONTROL: b""}
        return [
            (
                bytes.fromhex(piece[3:5])
                if kind == BYTE
                else special_surfaces.get(
                    kind, piece.replace(SPACE_MARKER, " ").encode()
                )
            )
            for piece, kind in zip(self.pieces, self.kinds)
        ]

    def tokenizer(self) -> Tokenizer:
        """Build the ``tokenizers`` pipeline. Control pieces in the input are treated as plain text."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        tokenizer.normalizer = normalizers.Sequence(list(self._normalisers()))
        if USER_DEFINED in self.kinds:
            tokenizer.pre_tokenizer = self._symbol_splitter()
        decode_steps = [
            decoders.Replace(SPACE_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        tokenizer.decoder = decoders.Sequence(
            [*decode_steps, decoders.Strip(" ", self.dummy_prefix, 0)]
        )
        return tokenizer

    def _symbol_splitter(self) -> pre_tokenizers.PreTokenizer:
        """Build a pre-tokenizer that isolates user-defined symbols.

        It also splits text equal to an unknown or byte piece, so it isn't encoded as that piece.
        """

        def build_regex(*kinds: int) -> str:
            pieces = sorted(self._ids_of(*kinds), key=len, reverse=True)
            return "|".join(
                "".join(f"\\x{{{ord(c):x}}}" for c in piece) for piece in pieces
            )

        patterns = (
            build_regex(USER_DEFINED),
            rf"\A(?=(?:{build_regex(UNKNOWN, BYTE)})\z).",
        )
        splits = [
            pre_tokenizers.Split(Regex(pattern), "isolated") for pattern in patterns
        ]
        return pre_tokenizers.Sequence(splits)

    def _normalisers(self) -> Iterator[normalizers.Normalizer]:
        if self.character_map:
            yield normalizers.Precompiled(self.character_map)
        if self.squeeze_spaces:
            yield normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {SPACE_MARKER}]+\z"), "")
        # The library's Metaspace step would not prepend a marker to text that starts with a space.
        if self.dummy_prefix:
            yield normalizers.Prepend(SPACE_MARKER)
        yield normalizers.Replace(" ", SPACE_MARKER)

    def _unigram(self) -> models.Unigram:
        """Build the unigram model, scoring special pieces below their per-character encoding."""
        text_pieces = self._ids_of(NORMAL, USER_DEFINED)
        penalty = min(self.scores) - 10
        vocab = [
            (piece, score if piece in text_pieces else penalty * len(piece))
            for piece, score in zip(self.pieces, self.scores)
        ]
        return models.Unigram(vocab, self.kinds.index(UNKNOWN), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build the BPE model, deriving merges from the vocabulary since the file stores none.

        Any two pieces that concatenate to a third form a merge, ranked by the merged piece's score.
        Ties go to the leftmost merge, so an existing piece is extended before a new one is started.
        """
        normal_pieces = self._ids_of(NORMAL)
        ranked_merges = sorted(
            (-self.scores[piece_id], -split, piece[:split], piece[split:])
            for piece, piece_id in normal_pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in normal_pieces and piece[split:] in normal_pieces
        )
        return models.BPE(
            self._ids_of(NORMAL, UNKNOWN, USER_DEFINED, BYTE),
            [(left, right) for *_, left, right in ranked_merges],
            unk_token=self.pieces[self.kinds.index(UNKNOWN)],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            ignore_merges=USER_DEFINED in self.kinds,
            cache_capacity=0,
        )
