"""Parallel reader and writer for a corpus stored as entropy-coded token ids.

A store is a directory of three Parquet tables, so it works on any file system that Spark supports
and task retries never leave partial files:

- ``frequencies``: the ``frequency`` of each ``token``, counted over the whole corpus;
- ``shards``: one row per document in ascending ``doc_id`` order, with its ``blocks`` in the ``rans`` format;
- ``index``: the global token offset of each ``shard``. It is written last and marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, monotonically_increasing_id, xxhash64

from riskflow.llm.arrays import (
    bounded_slices,
    chunk_batches,
    to_list_array,
    pack_binary,
    subdivide,
    flatten_list_array,
    unpack_binary,
)
from riskflow.llm.corpus import map_batches
from riskflow.llm.rans import BLOCK_TOKENS, RansCodec, scaled_frequencies
from riskflow.llm.tokens import END_ID, get_vocab_size, tokenize
from riskflow.operators.reshape import estimated_bytes, create_report_df
from riskflow.workspace import materialized

CHUNK_TOKENS = 2**21
TASK_BYTES = 2**27
MAX_TASKS = 2**31 - 1

_FREQUENCIES_SCHEMA = "token int, frequency int"
_SHARDS_SCHEMA = (
    "doc_id long, shard int, shard_start long, n_tokens long, blocks array<binary>"
)
_INDEX_SCHEMA = "shard int, ids_before long"


def _collect_by_token(df: DataFrame) -> np.ndarray:
    """Collect (token, value) rows into a dense array indexed by token. The row count is bounded by the vocabulary size."""
    tokens, values = (column.to_numpy() for column in df.toArrow().columns)
    dense = np.zeros(tokens.max(initial=0) + 1, np.int64)
    dense[tokens] = values
    return dense


def _coalesce_small_partitions(docs_df: DataFrame) -> DataFrame:
    """Coalesce small partitions to a multiple of the core count, since each task loads a tokenizer and warms its own cache."""
    n_cores = docs_df.sparkSession.sparkContext.defaultParallelism
    return docs_df.coalesce(
        min(
            n_cores * (estimated_bytes(docs_df) // (n_cores * TASK_BYTES) + 1),
            MAX_TASKS,
        )
    )


def _token_counts(tokenized_df: DataFrame, dtype: str, vocab_size: int) -> np.ndarray:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in chunk_batches(batches, "ids"):
            counts += np.bincount(
                unpack_binary(chunk["ids"], dtype)[0], minlength=vocab_size
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    return _collect_by_token(
        map_batches(tokenized_df.select("ids"), count_tokens, "token int, count long")
        .groupBy("token")
        .sum("count")
    )


def _encoded(sorted_df: DataFrame, dtype: str, frequencies: np.ndarray) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        codec, tokens_written = RansCodec(frequencies), 0
        for chunk in chunk_batches(
            batches, "ids", CHUNK_TOKENS * np.dtype(dtype).itemsize
        ):
            ids, offsets = unpack_binary(chunk["ids"], dtype)
            block_offsets, doc_block_offsets = subdivide(offsets, BLOCK_TOKENS)
            shard_ids = np.full(len(chunk), TaskContext.get().partitionId())
            encoded = to_list_array(codec.encode(ids, block_offsets), doc_block_offsets)
            yield chunk["doc_id"], shard_ids, tokens_written + offsets[:-1], np.diff(
                offsets
            ), encoded
            tokens_written += len(ids)

    return map_batches(
        sorted_df.select("doc_id", "ids"), encode_partition, _SHARDS_SCHEMA
    )


def write_token_store(
    docs_df: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID
) -> None:
    """Tokenise each text in full, append ``end_id``, and write a new store sorted by ascending ``doc_id``.

    Every row is stored, including duplicates. A null or empty text is stored as just ``end_id``, and a
    long text spans several blocks. Ties on ``doc_id`` are broken by a hash of the tokens, and null ids
    sort last. Empty input produces an empty store. Other columns are ignored. Fails if the store exists.
    """
    spark = docs_df.sparkSession
    vocab_size = max(get_vocab_size(tokenizer_file), end_id + 1)
    dtype = "<u2" if vocab_size <= 2**16 else "<u4"
    # A materialised unique row id lets range partitioning spread identical rows across shards, avoiding skew.
    keyed_df = tokenize(
        _coalesce_small_partitions(docs_df), tokenizer_file, end_id, dtype
    ).withColumns({"tie": xxhash64("ids"), "number": monotonically_increasing_id()})
    with materialized(keyed_df, compression="zstd") as tokenized_df:
        frequencies = scaled_frequencies(_token_counts(tokenized_df, dtype, vocab_size))
        frequency_rows = [
            {"token": token, "frequency": frequencies[token]}
            for token in np.flatnonzero(frequencies)
        ]
        create_report_df(spark, frequency_rows, _FREQUENCIES_SCHEMA).coalesce(
            1
        ).write.parquet(f"{path}/frequencies")
        sort_keys = [col("doc_id").asc_nulls_last(), "tie", "number"]
        sorted_df = tokenized_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        _encoded(sorted_df, dtype, frequencies).write.parquet(
            f"{path}/shards", compression="none"
        )

    sizes_df = (
        spark.read.schema(_SHARDS_SCHEMA)
        .parquet(f"{path}/shards")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_offset = F.sum("size").over(Window.orderBy("shard")) - col("size")
    sizes_df.select("shard", shard_offset.alias("ids_before")).write.parquet(
        f"{path}/index"
    )


def read_token_store(
    spark: SparkSession,
    path: str,
    min_doc_id: int | None = None,
    max_doc_id: int | None = None,
) -> DataFrame:
    """Read and decode a store, verifying every block's checksum.

    ``min_doc_id`` and ``max_doc_id`` optionally restrict the read to an inclusive range of documents.
    Each output row has ``doc_id``, ``start`` (its global token offset), ``n_tokens``, and its ``ids``
    as little-endian unsigned 32-bit integers.
    """
    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    frequencies = _collect_by_token(
        spark.read.schema(_FREQUENCIES_SCHEMA).parquet(f"{path}/frequencies")
    )
    shards_df = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    if min_doc_id is not None:
        shards_df = shards_df.filter(col("doc_id") >= min_doc_id)
    if max_doc_id is not None:
        shards_df = shards_df.filter(col("doc_id") <= max_doc_id)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        codec = RansCodec(frequencies)
        for batch in batches:
            for row_slice in bounded_slices(batch["n_tokens"].to_numpy(), CHUNK_TOKENS):
                blocks, doc_block_offsets = flatten_list_array(
                    batch["blocks"][row_slice]
                )
                ids, block_offsets = codec.decode(blocks)
                offsets = block_offsets[doc_block_offsets]
                yield batch["doc_id"][row_slice], batch["start"][row_slice], np.diff(
                    offsets
                ), pack_binary(ids, offsets)

    # The index is safe to broadcast: it has one row per shuffle partition of the writer, regardless of document count.
    start = col("ids_before") + col("shard_start")
    joined_df = shards_df.join(broadcast(index_df), "shard").select(
        "doc_id", start.alias("start"), "n_tokens", "blocks"
    )
    return map_batches(
        joined_df,
        decode_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )
