"""Shuffle-free BPE encoding and decoding of DataFrames.

Results match the ``tokenizers`` package for the same tokenizer file, without added special tokens, truncation
or padding. The file is read on the driver and the tokenizer is serialized with the tasks.

Every function returns one row per input row and preserves ``doc_id``, including nulls and duplicates. Empty input
gives empty output. A null text or id list is treated as empty. Texts and words of any length are encoded in full.
"""

import json
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.llm.arrays import (
    arrays_to_list_array,
    split_batches_by_size,
    iter_values,
)
from skyledger.llm.bpe.machines import Decoder, Encoder
from skyledger.llm.documents import text_or_empty
from skyledger.llm.workers import map_batches

_DECODE_CHUNK_SIZE = 65_536


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and ``token_ids``."""
    return map_batches(
        _select_texts(docs),
        _encoding(tokenizer_path),
        "doc_id long, token_ids array<int>",
    )


def decode_tokens(
    encoded: DataFrame, tokenizer_path: str, readable: bool = False
) -> DataFrame:
    """Decode token ids, returning ``doc_id``, ``token_ids`` and ``decoded``. See ``Decoder`` for ``readable``."""
    token_ids_df = encoded.select(
        col("doc_id").cast("long"), col("token_ids").cast("array<int>")
    )
    return map_batches(
        token_ids_df,
        _make_decode_fn(tokenizer_path, readable),
        "doc_id long, token_ids array<int>, decoded string",
    )


def round_trip(
    docs: DataFrame, tokenizer_path: str, readable: bool = False
) -> DataFrame:
    """Apply the equivalent of ``encode_texts`` then ``decode_tokens``, using a single Python worker per task."""
    encode = _encoding(tokenizer_path)
    decode = _make_decode_fn(tokenizer_path, readable)
    schema = "doc_id long, token_ids array<int>, decoded string"
    return map_batches(
        _select_texts(docs), lambda batches: decode(encode(batches)), schema
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def _encoding(path: str) -> Callable:
    return partial(
        _encode_batches, encoder=Encoder(json.loads(Path(path).read_bytes()))
    )


def _make_decode_fn(path: str, readable: bool) -> Callable:
    return partial(
        _decode_batches, decoder=Decoder(json.loads(Path(path).read_bytes()), readable)
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        ids = arrays_to_list_array(
            [encoder.encode(text) for text in iter_values(batch["text"])]
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": ids})


def _decode_batches(
    batches: Iterator[pa.RecordBatch], decoder: Decoder
) -> Iterator[pa.RecordBatch]:
    def decode_row(row: pa.ListScalar) -> str:
        ids = row.values.drop_null().to_numpy() if row.is_valid else ()
        chunks = [
            decoder.feed(ids[start : start + _DECODE_CHUNK_SIZE].tolist())
            for start in range(0, len(ids), _DECODE_CHUNK_SIZE)
        ]
        return "".join(chunks) + decoder.finish()

    for batch in batches:
        yield batch.append_column(
            "decoded",
            pa.array([decode_row(row) for row in batch["token_ids"]], pa.string()),
        )
