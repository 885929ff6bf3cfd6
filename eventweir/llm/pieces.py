"""SentencePiece encoding and decoding, with byte offsets that map each piece back to the original text.

Texts are normalised here to track their alignment with the source. The `sentencepiece` library
tokenizes the normalised text, and the piece boundaries are then mapped back through that alignment.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from eventweir.llm.arrays import (
    to_byte_buffers,
    list_array,
    lengths_to_offsets,
    packed_ids,
)
from eventweir.llm.character_map import SPACE_MARK, Normaliser
from eventweir.llm.fragments import (
    Encoded,
    FragmentEncoder,
    broadcast_model,
    flatten_token_ids,
    cached_model_loader,
)
from eventweir.llm.frames import column, text_of, with_kernel_columns

_OUTPUT_TYPES = {
    "ids": "ARRAY<INT>",
    "offsets": "ARRAY<INT>",
    "packed_ids": "BINARY",
    "decoded": "STRING",
}


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    add_begin: bool = True,
    add_end: bool = True,
    outputs: Sequence[str] = ("ids", "offsets"),
    text_col: str = "text",
) -> DataFrame:
    """Encode each full text, matching `sentencepiece` without sampling. Adds `n_tokens` and the requested `outputs`:

    - `ids`: the token ids, including the model's BOS and EOS ids if requested;
    - `offsets`: one more entry than `ids`; piece i covers the UTF-8 bytes from `offsets[i]` up to
      `offsets[i + 1]`. BOS, EOS and all but the last piece of a multi-piece character have empty spans;
    - `packed_ids`: the ids as little-endian unsigned 32-bit integers;
    - `decoded`: the same result as `decode_pieces`, without another round trip through Spark.

    A null or empty text yields only the requested BOS and EOS ids. No shuffle is required.
    """
    if unknown := set(outputs) - _OUTPUT_TYPES.keys():
        raise ValueError(f"unknown outputs: {sorted(unknown)}")
    model = broadcast_model(docs.sparkSession, model_path)

    def encode(texts: pa.Array) -> list:
        codec = cached_model_loader(model, PieceCodec)
        ids, offsets, bounds = codec.encode(texts, add_begin, add_end)
        output_builders = {
            "ids": lambda: list_array(ids, bounds),
            "offsets": lambda: list_array(offsets, bounds + np.arange(len(bounds))),
            "packed_ids": lambda: packed_ids(ids, bounds),
            "decoded": lambda: codec.decode(ids, bounds),
        }
        return [np.diff(bounds), *(output_builders[name]() for name in outputs)]

    output_schema = ", ".join(
        ["n_tokens BIGINT", *(f"{name} {_OUTPUT_TYPES[name]}" for name in outputs)]
    )
    return with_kernel_columns(docs, text_of(text_col), lambda: encode, output_schema)


def decode_pieces(df: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Decode token id arrays into a `decoded` column. Null ids are skipped, and a null array is treated as empty."""
    model = broadcast_model(df.sparkSession, model_path)

    def decode(id_lists: pa.Array) -> list[pa.Array]:
        bounds = lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
        return [
            cached_model_loader(model, PieceCodec).decode(
                id_lists.flatten().to_numpy(), bounds
            )
        ]

    ids = coalesce(array_compact(column(ids_col)), array()).cast("array<int>")
    return with_kernel_columns(df, ids, lambda: decode, "decoded STRING")


class PieceCodec:
    """Encodes and decodes Arrow arrays with a SentencePiece model."""

    def __init__(self, serialized: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        pieces = [(entry.piece.encode(), entry.type) for entry in model.pieces]
        piece_types = model.SentencePiece
        spec = model.normalizer_spec
        user_defined = [
            piece
            for piece, piece_type in pieces
            if piece_type == piece_types.USER_DEFINED
        ]
        self._normalise = Normaliser(
            spec, user_defined, model.trainer_spec.treat_whitespace_as_suffix
        )
        self._decoder = SentencePieceProcessor(model_proto=serialized)
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
        self._splitter = SentencePieceProcessor(model_proto=model.SerializeToString())
        self._widths = np.array(
            [
                1 if piece_type == piece_types.BYTE else len(piece)
                for piece, piece_type in pieces
            ]
        )
        # BPE merges can't cross word boundaries if whitespace markers only appear at the start of a piece.
        self._splits_by_word = (
            model.trainer_spec.model_type == model.trainer_spec.BPE
            and (SPACE_MARK, piece_types.NORMAL) in pieces
            and not any(
                SPACE_MARK.decode() in piece.decode().lstrip(SPACE_MARK.decode())
                for piece, _ in pieces
            )
        )
        self._fragments = FragmentEncoder(self._split)

    def encode(
        self, texts: pa.Array, add_begin: bool, add_end: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token ids, their source offsets (one extra per text), and each text's id bounds."""
        bos = np.array([self._decoder.bos_id()] * add_begin, np.int32)
        eos = np.array([self._decoder.eos_id()] * add_end, np.int32)
        if -1 in (*bos, *eos):
            raise ValueError("the model lacks the begin or end id that was asked for")
        normalised, alignments = zip(
            *map(self._normalise, texts.cast(pa.large_binary()).to_pylist())
        )
        data, text_bounds = to_byte_buffers(pa.array(normalised, pa.large_binary()))
        piece_ids, bounds = self._fragments(
            data, text_bounds, _word_starts(data) & self._splits_by_word
        )
        widths = self._widths[piece_ids]
        unk_positions = np.flatnonzero(piece_ids == self._splitter.unk_id())
        for row in np.unique(np.searchsorted(bounds, unk_positions, side="right") - 1):
            surfaces = self._splitter.encode(normalised[row].decode(), out_type=str)
            widths[bounds[row] : bounds[row + 1]] = [
                len(surface.encode()) for surface in surfaces
            ]
        ids, offsets = [], []
        for (start, stop), alignment in zip(pairwise(bounds.tolist()), alignments):
            source_offsets = alignment[lengths_to_offsets(widths[start:stop])]
            ids += [bos, piece_ids[start:stop], eos]
            offsets += [
                source_offsets[: len(bos)],
                source_offsets,
                source_offsets[len(source_offsets) - len(eos) :],
            ]
        return (
            np.concatenate(ids),
            np.concatenate(offsets),
            lengths_to_offsets(np.diff(bounds) + len(bos) + len(eos)),
        )

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        id_lists = (ids[start:stop] for start, stop in pairwise(bounds.tolist()))
        return pa.array(
            [
                self._decoder.decode(token_ids.tolist()) if len(token_ids) else ""
                for token_ids in id_lists
            ],
            pa.string(),
        )

    def _split(self, fragments: pa.Array) -> Encoded:
        words = fragments.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        return flatten_token_ids(self._splitter.encode(words, num_threads=1))


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the byte positions where a run of whitespace markers starts."""
    width = len(SPACE_MARK)
    padded = np.pad(data, width)
    is_marker = np.logical_and.reduce(
        [padded[i:][: len(data) + width] == byte for i, byte in enumerate(SPACE_MARK)]
    )
    return is_marker[width:] & ~is_marker[: len(data)]
