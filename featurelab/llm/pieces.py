"""SentencePiece encoding and decoding of DataFrame columns. Both are projections, with no shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.batches import (
    BoundedCache,
    binary_array,
    unpack_binary_array,
    iter_chunk_slices,
    column,
    decoded,
    list_array,
    get_offsets,
    apply_text_kernel,
)
from featurelab.llm.piece_model import (
    CONTROL,
    NORMAL,
    SPACE,
    UNKNOWN,
    PieceModel,
    PrefixEncoder,
)


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    ids_col: str = "ids",
    decoded_col: str | None = None,
) -> DataFrame:
    """Add a column of token ids for each full text, matching the SentencePiece library exactly.

    No BOS/EOS ids are added and no sampling is applied. Null or empty text yields no ids, and
    out-of-vocabulary characters fall back to byte pieces. If `decoded_col` is set, the ids are also
    decoded in the same pass for round-trip validation. Existing columns named `ids_col` or
    `decoded_col` are overwritten.
    """
    # Both lookup tables are bounded by the vocabulary and do not grow with the data.
    histories = model.histories()
    joinable = _build_joinable_byte_table(model)

    def make_kernel():
        encode = _Encoder(model, histories, joinable)
        decode = _Decoder(model)
        if decoded_col is None:
            return encode
        return lambda texts: pa.StructArray.from_arrays(
            [ids := encode(texts), decode(ids)], ["ids", "text"]
        )

    if decoded_col is None:
        return docs.withColumn(
            ids_col, apply_text_kernel(column(text_col), make_kernel, "array<int>")
        )
    round_trip = apply_text_kernel(
        column(text_col), make_kernel, "struct<ids: array<int>, text: string>"
    )
    return docs.withColumns(
        {ids_col: round_trip["ids"], decoded_col: round_trip["text"]}
    )


def decode_pieces(
    df: DataFrame, model: PieceModel, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Decode each array of token ids into a text column, matching the SentencePiece library.

    A null array is treated as empty. Control ids produce no output, null or out-of-vocabulary ids
    decode as the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = _Decoder(model)
        for ids in batches:
            for chunk_slice in iter_chunk_slices(get_offsets(ids)):
                yield decode(ids[chunk_slice])

    ids = F.coalesce(column(ids_col).cast("array<bigint>"), F.array())
    return df.withColumn(text_col, F.arrow_udf(decode_batches, "string")(ids))


def _build_joinable_byte_table(model: PieceModel) -> np.ndarray:
    """Build a lookup table marking the byte pairs that can be adjacent within a character or piece."""
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for piece in model.ids_of(NORMAL):
        data = np.frombuffer(piece.replace(SPACE, " ").encode(), np.uint8)
        joinable[data[:-1], data[1:]] = True
    return joinable.ravel()


class _Encoder:
    """Splits texts at boundaries that no piece can span and encodes each distinct segment once."""

    def __init__(
        self, model: PieceModel, histories: dict, joinable: np.ndarray
    ) -> None:
        self._encoder = PrefixEncoder(model, histories)
        self._joinable = joinable
        self._prefix = " " if model.dummy_prefix else ""
        self._known = BoundedCache(self._encode)

    def __call__(self, texts: pa.Array) -> pa.Array:
        normalized = [
            self._prefix + text.replace(SPACE, " ") if text else ""
            for text in decoded(texts)
        ]
        data, offsets = unpack_binary_array(pa.array(normalized, pa.string()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = binary_array(data, boundaries).dictionary_encode()
        encoded_segments = list(
            map(self._known.__getitem__, segments.dictionary.to_pylist())
        )
        id_bytes, byte_offsets = unpack_binary_array(
            pa.array(encoded_segments, pa.binary()).take(segments.indices)
        )
        return list_array(
            id_bytes.view("<i4"),
            byte_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _encode(self, segment: bytes) -> bytes:
        return self._encoder.encode(segment.decode().replace(" ", SPACE))


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        surfaces = model.surfaces()
        kinds = np.array(model.kinds)
        # The second half of the table is used for a text's first piece, with the dummy prefix space stripped.
        prefix = b" " if model.dummy_prefix else b""
        stripped = [
            text.removeprefix(prefix) if kind == NORMAL else text
            for text, kind in zip(surfaces, model.kinds)
        ]
        self._surfaces = pa.array(surfaces + stripped, pa.binary())
        self._control = kinds == CONTROL
        self._unknown = model.kinds.index(UNKNOWN)

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        row_offsets = get_offsets(id_lists) - get_offsets(id_lists)[0]
        ids = np.where((ids >= 0) & (ids < len(self._control)), ids, self._unknown)
        is_control = self._control[ids]
        non_control_indices = np.flatnonzero(~is_control)
        row_starts = np.searchsorted(non_control_indices, row_offsets)
        ids[non_control_indices[row_starts[:-1][np.diff(row_starts) > 0]]] += len(
            self._control
        )
        data, byte_offsets = unpack_binary_array(self._surfaces.take(ids))
        if not is_control.any():
            with suppress(pa.ArrowInvalid):
                return binary_array(data, byte_offsets[row_offsets]).cast(pa.string())
        # Byte pieces cannot combine across a control piece, so decode the segments between them separately.
        boundaries = np.unique(
            np.concatenate([byte_offsets[row_offsets], byte_offsets[:-1][is_control]])
        )
        segments = [
            _decode_utf8_lossy(segment)
            for segment in binary_array(data, boundaries).to_pylist()
        ]
        segment_offsets = np.searchsorted(boundaries, byte_offsets[row_offsets])
        return pa.array(
            [
                "".join(segments[a:b])
                for a, b in zip(segment_offsets, segment_offsets[1:])
            ],
            pa.string(),
        )


def _decode_utf8_lossy(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with its own U+FFFD."""
    return data.decode(errors="surrogateescape").translate(
        dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)
    )
