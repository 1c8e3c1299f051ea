"""Jobs that run the operators on full tables with production settings.

Each job takes a Spark session and the directory containing ``documents``, ``labels`` and
``embeddings`` as ``<name>.parquet``. Jobs that need a vocabulary load it from ``tokenizer_dir``,
falling back to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from riskflow.llm import byte_bpe
from riskflow.llm.corpus import read_corpus_table
from riskflow.llm.embeddings import near_duplicate_vectors
from riskflow.llm.language import fit_dictionaries, identify_language
from riskflow.llm.lines import delete_repeated_runs
from riskflow.llm.minhash import near_duplicate_clusters
from riskflow.llm.packing import assign_sequences, split_into_pieces
from riskflow.llm.personal_data import (
    BASE_ENTITY_TYPES,
    DISCOVERED_ENTITY_TYPE,
    find_personal_data,
)
from riskflow.llm.quality import evaluate_quality
from riskflow.llm.token_store import read_token_store, write_token_store
from riskflow.llm.tokens import tokenizer_path
from riskflow.llm.toxicity import fit_toxicity, score_toxicity
from riskflow.workspace import job_folder

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
STORE_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the document id's CRC-32 modulo ``num_folds`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _move_columns_first(df: DataFrame, *names: str) -> DataFrame:
    return df.select(*names, *(name for name in df.columns if name not in names))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for every document and evaluate them against rules calibrated per language."""
    evaluated = evaluate_quality(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return _move_columns_first(
        evaluated, "doc_id", *metric_columns, "base_failed", "kept"
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and return digests of the token ids and decoded bytes."""
    rank_file = tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    return byte_bpe.encode(
        read_corpus_table(spark, data_dir), rank_file, also_decode=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        size("slice_starts").cast("long").alias("n_slices"),
    )


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to an entropy-coded token store, read it back, and return token counts and checksums."""
    path = f"{job_folder(spark, output_dir)}/tokens"
    write_token_store(
        read_corpus_table(spark, data_dir),
        tokenizer_path(STORE_TOKENIZER, tokenizer_dir),
        path,
    )
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and return the position of each piece."""
    pieces = split_into_pieces(
        read_corpus_table(spark, data_dir),
        tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    return assign_sequences(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language dictionaries on two thirds of the documents and predict the language of every document.

    When the margin is too small, ``language`` is ``und`` but ``lang_pred`` still holds the top prediction.
    """
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_in_fold(1, 3)
    identified = identify_language(docs, fit_dictionaries(docs.filter(~held_out)))
    predictions = identified.withColumnRenamed("closest", "lang_pred").withColumn(
        "held_out", held_out
    )
    return _move_columns_first(predictions, "doc_id", "held_out", "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels of four fifths of the documents and score every document."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_in_fold(0, 5)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    scored = score_toxicity(docs, model).withColumns(
        {"held_out": held_out, "predicted": predicted}
    )
    return _move_columns_first(scored, "doc_id", "held_out", "score", "predicted")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with a five-word shingle similarity of at least 75%, and keep the first of each cluster."""
    return near_duplicate_clusters(read_corpus_table(spark, data_dir))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label vectors with a cosine similarity of at least 0.98, and keep the first of each cluster."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of at least three lines or fifty words that occurred earlier in the corpus from every document."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    cleaned = delete_repeated_runs(docs, report_as="deleted_lines")
    return cleaned.withColumn("n_deleted_lines", size("deleted_lines").cast("long"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's PII spans by entity type, and list all spans as ``kind:start:end``."""

    def filter_spans(predicate: Callable[[Column], Column]) -> Column:
        return F.filter("spans", lambda span: predicate(span["kind"]))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(lit(kind.name).eqNullSafe))
            .cast("long")
            .alias(f"n_{kind.name}")
            for kind in BASE_ENTITY_TYPES
        ),
        sha2(
            format_spans(filter_spans(lambda kind: kind != DISCOVERED_ENTITY_TYPE)), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
