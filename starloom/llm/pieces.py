"""SentencePiece encoding and decoding, with source byte offsets for every encoded piece.

Each text is normalised by longest match against the model's precompiled character map, tracking the source offset of
every byte. The SentencePiece library segments the normalised text, and the piece boundaries are then mapped back to
source offsets. The ids match those of the library's own ``encode``. No shuffle is required.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starloom.llm.arrays import RaggedArray, lengths_to_offsets
from starloom.llm.corpus import map_texts, text_as_utf8, with_struct_fields
from starloom.llm.normalization import Normalizer, without_normalization

DEFAULT_MODEL = "piece_bpe_32k.model"
_ENCODED_SCHEMA = "ids array<int>, offsets array<int>"
_DECODE_BATCH_SIZE = 256


class PieceCodec:
    """Executor-side SentencePiece codec. Only the model bytes are serialised, and each task loads them once."""

    def __init__(self, model: bytes):
        self._model = model
        self._normalizer = Normalizer.of_model(model)
        self._decoder = SentencePieceProcessor(model_proto=model)
        self._segmenter = segmenter = SentencePieceProcessor(
            model_proto=without_normalization(model)
        )
        vocab_ids = list(range(segmenter.vocab_size()))
        piece_lengths = [
            len(piece.encode()) for piece in segmenter.id_to_piece(vocab_ids)
        ]
        self._piece_bytes = np.where(segmenter.is_byte(vocab_ids), 1, piece_lengths)

    def __reduce__(self):
        return PieceCodec, (self._model,)

    def encode(
        self, text: bytes, continued: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and their source boundary offsets. Text ``continued`` from another gets no dummy space."""
        normalizer = (
            replace(self._normalizer, add_space=False)
            if continued
            else self._normalizer
        )
        normalized, source_offsets = normalizer.normalize(text)
        ids = self._segmenter.encode_as_numpy(normalized).astype(np.int32)
        if (ids == self._segmenter.unk_id()).any():
            lengths = np.array(
                [
                    len(piece.encode())
                    for piece in self._segmenter.encode_as_pieces(normalized.decode())
                ]
            )
        else:
            lengths = self._piece_bytes[ids]
        return ids, source_offsets[lengths_to_offsets(lengths)]

    def encode_texts(self, texts: pa.Array, decode: bool) -> pa.StructArray:
        ids, offsets = zip(
            *map(self.encode, texts.cast(pa.binary()).to_pylist()), strict=True
        )
        fields = {"ids": _to_list_array(ids), "offsets": _to_list_array(offsets)}
        if decode:
            fields["decoded"] = pa.array(
                [self._decoder.decode(row) for row in ids], pa.string()
            )
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def decode_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                id_lists = batch[start : start + _DECODE_BATCH_SIZE]
                ids = id_lists.flatten().fill_null(-1).to_numpy()
                valid_ids = np.where(
                    (ids >= 0) & (ids < len(self._piece_bytes)),
                    ids,
                    self._decoder.unk_id(),
                )
                rows = np.split(
                    valid_ids.astype(np.int32), np.cumsum(id_lists.value_lengths())[:-1]
                )
                yield pa.array([self._decoder.decode(row) for row in rows], pa.string())


def _to_list_array(rows: tuple[np.ndarray, ...]) -> pa.ListArray:
    return RaggedArray(
        np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])
    ).to_arrow()


class PieceTokenizer:
    """SentencePiece tokenizer that loads its model from ``path``, by default ``$TOKENIZER_DIR/piece_bpe_32k.model``."""

    def __init__(self, path: str | Path | None = None):
        self.codec = PieceCodec(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    def encode(self, docs: DataFrame, decode: bool = False) -> DataFrame:
        """Add the token ``ids`` of each row's full ``text``, without BOS or EOS ids, and their ``offsets``.

        Piece ``i`` covers the UTF-8 bytes from ``offsets[i]`` up to ``offsets[i + 1]``. If one character produces several
        pieces, the last covers its bytes and the others have empty spans. A null or empty text has no ids. With
        ``decode``, the same pass also adds the ``decoded`` text. Existing columns with these names are replaced.
        """
        schema = f"{_ENCODED_SCHEMA}, decoded string" if decode else _ENCODED_SCHEMA
        return with_struct_fields(
            docs,
            map_texts(
                partial(self.codec.encode_texts, decode=decode), schema, text_as_utf8()
            ),
        )

    def decode(self, ids: Column) -> Column:
        """Decode an id array to text. A null array is treated as empty; null or out-of-vocabulary ids as unknown."""
        ids_or_empty = F.coalesce(
            ids.cast("array<bigint>"), F.array().cast("array<bigint>")
        )
        return F.arrow_udf(self.codec.decode_batches, "string")(ids_or_empty)
