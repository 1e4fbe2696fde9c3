"""SentencePiece encoding with source offsets, and decoding. Neither requires a shuffle."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from funnelfit.llm.batches import to_int_list_array, split_batches, to_utf8_bytes
from funnelfit.llm.frames import select_texts
from funnelfit.llm.piece_model import PieceModel

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 * 2**20


def load_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load a model file of up to ``MAX_MODEL_BYTES`` from a local path or Spark-readable URI.

    ``path`` defaults to ``DEFAULT_MODEL`` in the directory given by ``$TOKENIZER_DIR``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    if "://" in path:
        files_df = spark.read.format("binaryFile").load(path)
        content = files_df.selectExpr(
            f"substring(content, 1, {MAX_MODEL_BYTES + 1})"
        ).first()[0]
    else:
        with open(path, "rb") as file:
            content = file.read(MAX_MODEL_BYTES + 1)
    if len(content) > MAX_MODEL_BYTES:
        raise ValueError(
            f"{path} is too large for a model that travels with every task"
        )
    return PieceModel(bytes(content))


def encode(
    docs: DataFrame,
    model: PieceModel,
    *,
    add_start: bool = False,
    add_end: bool = True,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, piece ``ids`` and boundary ``offsets``.

    Piece i maps to UTF-8 bytes ``offsets[i]`` to ``offsets[i + 1]`` of the original text. If one
    character produces several pieces, the last spans its bytes and the others have empty spans,
    as do the BOS and EOS ids. Set ``decoded`` to also decode the ids to text in the same pass.

    Null or empty text produces only the requested BOS and EOS ids. Long text is not truncated.
    Duplicate rows and rows with a null ``doc_id`` are encoded normally, extra columns are ignored,
    and empty input returns no rows.
    """
    bos_ids = np.array([model.decoder.bos_id()] * add_start, np.int32)
    eos_ids = np.array([model.decoder.eos_id()] * add_end, np.int32)
    if -1 in bos_ids or -1 in eos_ids:
        raise ValueError("the model has no such start or end id")

    def encode_with_special_tokens(text: bytes) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = model.encode(text)
        offset_parts = (
            offsets[:1].repeat(len(bos_ids)),
            offsets,
            offsets[-1:].repeat(len(eos_ids)),
        )
        return np.concatenate([bos_ids, ids, eos_ids]), np.concatenate(offset_parts)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            ids, offsets = zip(
                *map(encode_with_special_tokens, to_utf8_bytes(batch["text"]))
            )
            columns = {
                "doc_id": batch["doc_id"],
                "ids": to_int_list_array(ids),
                "offsets": to_int_list_array(offsets),
            }
            if decoded:
                columns["decoded"] = _decode_ids(model, columns["ids"])
            yield pa.record_batch(columns)

    schema = (
        "doc_id bigint, ids array<int>, offsets array<int>"
        + ", decoded string" * decoded
    )
    return select_texts(docs).mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's piece ``ids``, returning ``doc_id`` and ``text``.

    Null arrays decode to an empty string and null elements are skipped. An out-of-vocabulary id
    raises an error. Long arrays are not truncated. Duplicate rows and rows with a null ``doc_id``
    are decoded normally, extra columns are ignored, and empty input returns no rows.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["doc_id"]).append_column(
                "text", _decode_ids(model, batch["ids"])
            )

    ids_df = encoded.selectExpr(
        "bigint(doc_id) AS doc_id",
        "CAST(coalesce(array_compact(ids), array()) AS array<int>) AS ids",
    )
    return ids_df.mapInArrow(decode_batches, "doc_id bigint, text string")


def _decode_ids(model: PieceModel, ids: pa.ListArray) -> pa.Array:
    id_arrays = (row.values.to_numpy() for row in ids)
    return pa.array(
        [model.decoder.decode(row) if len(row) else "" for row in id_arrays],
        pa.string(),
    )
