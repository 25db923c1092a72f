"""SentencePiece encoding and decoding of a corpus, using the ``tokenizers`` library."""

from __future__ import annotations

import operator
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loanlake.llm.batches import (
    sizes_to_offsets,
    make_arrow_udf,
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    to_list_array,
    records,
    make_text_udf,
)
from loanlake.llm.columns import sanitized_text, with_struct_fields
from loanlake.llm.piece_model import SPACE_MARKER, PieceModel

DEFAULT_MODEL = "piece_bpe_32k.model"

_IDS = pa.list_(pa.int32())
_RESULT = pa.struct({"ids": _IDS, "differs": pa.bool_()})
_UNITS_PER_CALL = 1 << 12
_MEMORY_BYTES = 32 << 20


@dataclass(frozen=True)
class PieceTokenizer:
    """Encodes and decodes text with a serialized model, using ``threads`` threads per task.

    Rows are processed independently and in full, without a shuffle, so duplicate rows, null ids and
    empty input need no special handling. Only the model is sent to the executors. Output columns
    replace existing columns with the same names.
    """

    serialized_model: bytes
    threads: int = 2

    def __post_init__(self) -> None:
        PieceModel.parse(self.serialized_model)

    @classmethod
    def from_file(cls, path: str | None = None, threads: int = 2) -> PieceTokenizer:
        """Load a ``.model`` file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        model_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        return cls(model_path.read_bytes(), threads)

    def encode(self, docs: DataFrame, *, verify: bool = False) -> DataFrame:
        """Add ``token_ids`` and ``n_tokens`` for ``text``. A null or empty text has no tokens.

        ``verify`` checks every text and adds two flags. ``parity``: the ``sentencepiece`` library
        produces the same ids for the entire text. ``round_trip``: the ids decode to the original
        text. This fails if normalisation changes the text or it contains the marker ``▁``,
        which decodes to a space.
        """

        def encode_chunks(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(
                _Encoder(self.serialized_model, self.threads, verify).encode, chunks
            )

        schema = "token_ids array<int>, n_tokens long"
        flag_schema = ", parity boolean, round_trip boolean" if verify else ""
        return with_struct_fields(
            docs, make_text_udf(encode_chunks, schema + flag_schema)(sanitized_text())
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``text`` decoded from ``token_ids``. A null array decodes to an empty string.

        Null and control ids are skipped, out-of-vocabulary ids decode as the unknown piece, and
        invalid UTF-8 bytes are replaced with U+FFFD.
        """
        decode_udf = make_arrow_udf(
            lambda batches: map(
                _Decoder(PieceModel.parse(self.serialized_model)).decode, batches
            ),
            "string",
        )
        ids = F.coalesce(F.array_compact("token_ids"), F.array()).cast("array<long>")
        return encoded_df.withColumn("text", decode_udf(ids))


def _sizes(ids: pa.Array) -> np.ndarray:
    return np.diff(ids.offsets.to_numpy()).astype(np.int64)


class _Decoder:
    """Decodes batches of token ids with a vectorized byte lookup."""

    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(
            [*model.surfaces(), model.unknown_surface], pa.large_binary()
        )
        has_marker = [piece.startswith(SPACE_MARKER) for piece in model.pieces]
        self._has_prefix = np.array([*has_marker, False]) & (
            model.dummy_prefix or model.squeeze_spaces
        )
        # These surfaces produce no output at the start of a text, so the next piece counts as first.
        skippable = (b"", b" ") if model.squeeze_spaces else (b"",)
        self._opens = np.array(
            [surface not in skippable for surface in self._surfaces.to_pylist()]
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        ids = token_ids.flatten().to_numpy()
        oov_id = len(self._surfaces) - 1
        ids = np.append(np.where((ids < 0) | (ids > oov_id), oov_id, ids), oov_id)
        data, offsets = to_bytes_and_offsets(self._surfaces.take(ids))
        bounds = sizes_to_offsets(_sizes(token_ids))
        start_candidates = np.flatnonzero(self._opens[ids])
        starts = start_candidates[start_candidates.searchsorted(bounds[:-1])]
        spans = zip(
            offsets[starts] + self._has_prefix[ids[starts]], offsets[bounds[1:]]
        )
        return pa.array(
            [data[start:end].decode(errors="replace") for start, end in spans],
            pa.string(),
        )


class _Encoder:
    """Per-task encoder that caches the ids and parity check of each distinct *unit* of text.

    Units are words if no piece in the model can span a word boundary, and whole texts otherwise.
    """

    def __init__(self, serialized_model: bytes, threads: int, verify: bool):
        os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
        model = PieceModel.parse(serialized_model)
        self._tokenizer = model.tokenizer()
        self._decoder = _Decoder(model)
        self._original = (
            SentencePieceProcessor(model_proto=serialized_model) if verify else None
        )
        self._split = (
            _split_before_spaces
            if model.encodes_words_apart()
            else _split_as_whole_texts
        )
        self._forget_units()

    def _forget_units(self) -> None:
        self._units, self._results = pa.array([], pa.large_binary()), pa.array(
            [], _RESULT
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        units, bounds = self._split(texts)
        dict_array = units.dictionary_encode()
        unit_ids, is_mismatch = (
            self._look_up(dict_array.dictionary).take(dict_array.indices).flatten()
        )
        ids = to_list_array(
            np.diff(unit_ids.offsets.to_numpy()[bounds]), unit_ids.flatten()
        )
        fields = {"token_ids": ids, "n_tokens": _sizes(ids)}
        if self._original is not None:
            mismatch_indices = pc.indices_nonzero(is_mismatch).to_numpy()
            fields["parity"] = np.diff(mismatch_indices.searchsorted(bounds)) == 0
            fields["round_trip"] = pc.equal(self._decoder.decode(ids), texts)
        return records(**fields)

    def _look_up(self, units: pa.Array) -> pa.Array:
        if self._units.nbytes + self._results.nbytes > _MEMORY_BYTES:
            self._forget_units()
        cache_indices = np.full(len(units), -1)
        unit_indices = pc.index_in(self._units, units).fill_null(-1).to_numpy()
        cache_indices[unit_indices[unit_indices >= 0]] = np.flatnonzero(
            unit_indices >= 0
        )
        misses = units.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._units) + np.arange(len(misses))
        batches = (
            misses[start:][:_UNITS_PER_CALL]
            for start in range(0, len(misses), _UNITS_PER_CALL)
        )
        self._units = pa.concat_arrays([self._units, misses])
        self._results = pa.concat_arrays(
            [self._results, *map(self._encode_batch, batches)]
        )
        return self._results.take(cache_indices)

    def _encode_batch(self, units: pa.Array) -> pa.Array:
        texts = units.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        expected = (
            ids
            if self._original is None
            else self._original.encode(texts, num_threads=1)
        )
        return records(
            ids=pa.array(ids, _IDS), differs=list(map(operator.ne, ids, expected))
        )


def _split_as_whole_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return from_bytes_and_offsets(*to_bytes_and_offsets(texts)), np.arange(
        len(texts) + 1
    )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into independently encodable words; return the words and each text's bounds.

    The first space of each run is dropped, because the marker prepended to the next word replaces
    it. Texts aren't split at either end or after a literal marker, as that would change the ids.
    """
    data, offsets = to_bytes_and_offsets(texts)
    codes = np.frombuffer(data, np.uint8)
    is_delimiter = np.zeros(len(data) + 1, bool)
    is_delimiter[1:-1] = (
        (codes[1:] == 0x20)
        & (codes[:-1] != 0x20)
        & (codes[:-1] != SPACE_MARKER.encode()[-1])
    )
    is_delimiter[offsets] = is_delimiter[offsets - 1] = False
    is_boundary = is_delimiter | np.roll(is_delimiter, 1)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = np.flatnonzero(~is_delimiter[boundaries[:-1]])
    return from_bytes_and_offsets(data, boundaries).take(words), boundaries[
        words
    ].searchsorted(offsets)
