"""Shared operator utilities for identifying, scanning and sampling documents and joining results back to them.

Documents are identified and ordered by ``DOC_KEY_COLUMNS``: the id and a hash of the text. Rows with
the same id but different text are therefore distinct documents, null ids sort last, and rows that
match on both are duplicates of one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskflow.llm.arrays import CHUNK_BYTES, chunk_batches, release_memory
from riskflow.operators.joins import lookup_join
from riskflow.operators.reshape import with_columns_evaluated_once, spread_out
from riskflow.sources.files import load, table_path
from riskflow.workspace import materialize

DOC_KEY_COLUMNS = ["doc_key", "text_key"]

MAX_DOC_ID = 2**63 - 1
# Each Arrow batch has several copies outside the JVM heap. This limit applies unless the session sets its own.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
MAX_FILTER_WORDS = 2**22
KEYS_PER_FILTER_WORD = 4
BITS_PER_KEY = 4
# Above this key count, even the largest filter would pass most rows as false positives.
MAX_FILTER_KEYS = 24 * MAX_FILTER_WORDS

BatchTransform = Callable[[pa.Array], Sequence]


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return load(spark, table_path(data_dir, name))


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def document_key() -> list[Column]:
    return [
        coalesce(doc_id(), lit(MAX_DOC_ID)).alias("doc_key"),
        xxhash64("text", isnull("text"), isnull("doc_id")).alias("text_key"),
    ]


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table read from a single small file to parallelize expensive per-row work."""
    return spread_out(df) if len(df.inputFiles()) == 1 else df


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    columns: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields lists of arrays in the order of ``columns``."""
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for arrays in func(batches):
            yield pa.record_batch(list(arrays), schema=arrow_schema)
        release_memory()

    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return df.mapInArrow(map_partition, schema)


def transform_column(
    df: DataFrame,
    source: str,
    make_transform: Callable[[], BatchTransform],
    columns: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace the non-null string or binary column ``source`` with ``columns``, one output row per input row.

    Each task calls ``make_transform`` once and applies the returned function to size-bounded chunks.
    """
    passthrough_schema = df.drop(source).schema

    def transform_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        transform = None
        for chunk in chunk_batches(batches, source, chunk_bytes):
            transform = transform or make_transform()
            yield [*chunk.drop_columns(source).columns, *transform(chunk[source])]

    return map_batches(
        repartition_if_small(df),
        transform_batches,
        StructType([*passthrough_schema, *StructType.fromDDL(columns)]),
    )


def screen(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against a materialized table, without shuffling them.

    Uses a blocked Bloom filter on ``keys``, broadcast as a table of at most ``MAX_FILTER_WORDS`` rows.
    """
    num_keys = lookup_df.count()
    if num_keys > MAX_FILTER_KEYS:
        return df, df.where(lit(False))
    key_hash = xxhash64(*keys)
    word_index = pmod(
        shiftright(key_hash, 6 * BITS_PER_KEY),
        min(num_keys // KEYS_PER_FILTER_WORD + 1, MAX_FILTER_WORDS),
    )
    bit_positions = [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    ]
    bitmask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", expr("1L"), pos) for pos in bit_positions),
    )
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    probed = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.where(might_match).drop("_word", "_bits"), probed.where(
        ~might_match
    ).drop("_word", "_bits")


def join_lookup(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join a materialized table with unique keys. Salts hot keys and drops most non-matches before the shuffle."""
    joined = lookup_join(
        screen(df, lookup_df, keys)[0],
        lookup_df.withColumn("_found", lit(True)),
        keys,
        source=df,
    )
    return joined.where("_found").drop("_found")


def let_bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it for each array element."""
    return F.transform(array(value), lambda bound_value: func(bound_value))[0]


def to_keyed_structs(docs: DataFrame) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS`` and a ``row`` struct that nests the input columns to avoid name collisions."""
    return docs.select(*document_key(), struct("*").alias("row"))


def anti_join_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join a materialized table on ``DOC_KEY_COLUMNS``, preserving all columns. Most rows are not shuffled."""
    candidates, unmatched = screen(
        to_keyed_structs(docs), excluded_keys, DOC_KEY_COLUMNS
    )
    return (
        candidates.join(excluded_keys, DOC_KEY_COLUMNS, "left_anti")
        .unionByName(unmatched)
        .select("row.*")
    )


def update_documents(
    docs: DataFrame,
    annotations_df: DataFrame,
    build_updates: Callable[[Column], Mapping[str, Column]],
    text_filter: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add or replace the columns of ``docs`` that ``build_updates`` derives from the text.

    ``text_filter`` optionally filters rows on their updated text. Both callbacks may reference the
    columns of ``annotations_df``, a materialized table that is unique on ``DOC_KEY_COLUMNS``. For
    unmatched documents these columns are null, and most of their text is not shuffled.
    """
    candidates, unmatched = screen(
        to_keyed_structs(docs), annotations_df, DOC_KEY_COLUMNS
    )
    joined = candidates.join(annotations_df, DOC_KEY_COLUMNS, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    row = col("row")
    for name, value in build_updates(col("row.text")).items():
        row = row.withField(name, value)
    updated = with_columns_evaluated_once(joined, {"revised": row})
    return (
        updated
        if text_filter is None
        else updated.where(text_filter(col("revised.text")))
    ).select("revised.*")


def sample_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Return a deterministic stratified sample of untruncated ``text`` and ``label`` for model training.

    ``labels`` has ``doc_id`` and ``label``. Each label is limited to ``max_rows`` distinct texts and
    ``max_bytes`` in total. Null ids, null labels and empty texts are never sampled.
    """
    id_hash = xxhash64("doc_id")
    valid_labels = labels.select(doc_id(), "label").dropna().distinct()
    matched_labels = materialize(
        valid_labels.join(docs.select(doc_id()).distinct(), "doc_id", "left_semi")
    )
    # Downsample large classes first so the ranking window does not pull an entire class into one task.
    with_counts = lookup_join(
        matched_labels, materialize(matched_labels.groupBy("label").count()), ["label"]
    )
    downsampled = with_counts.where(
        pmod(id_hash, 2**40) / 2**40 * col("count") < 2 * max_rows + 100
    )
    rank = row_number().over(Window.partitionBy("label").orderBy(id_hash))
    sampled_ids = downsampled.withColumn("place", rank).where(col("place") <= max_rows)

    texts = docs.select(doc_id(), sanitized_text()).join(
        broadcast(sampled_ids), "doc_id"
    )
    text_bytes = octet_length("text")
    distinct_texts = texts.groupBy("label", "text").agg(
        F.min("place").alias("place"), F.max(text_bytes).alias("size")
    )
    cumulative_window = Window.partitionBy("label").orderBy("place", "text")
    within_limits = (F.sum("size").over(cumulative_window) <= max_bytes) & (
        row_number().over(cumulative_window) <= max_rows
    )
    sample = (
        distinct_texts.where(col("size").between(1, max_bytes))
        .withColumn("fits", within_limits)
        .where("fits")
    )
    sort_keys = [(name, "ascending") for name in ("place", "label", "text")]
    return (
        sample.select("place", "label", "text")
        .toArrow()
        .sort_by(sort_keys)
        .drop_columns("place")
    )
