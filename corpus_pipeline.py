"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage reads the full output of the previous stage and is written to Parquet before the next one starts.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from riskflow.llm.corpus import read_corpus_table
from riskflow.llm.jobs import PACKING_TOKENIZER
from riskflow.llm.lines import delete_repeated_runs
from riskflow.llm.minhash import drop_near_duplicates
from riskflow.llm.packing import assign_sequences, split_into_pieces
from riskflow.llm.personal_data import redact_personal_data
from riskflow.llm.tokens import tokenizer_path
from riskflow.llm.toxicity import drop_toxic, fit_toxicity
from riskflow.workspace import Location, job_folder


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text`` if the column is present."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on the labelled data in ``sf_dir``. Null and empty texts are kept."""
    model = fit_toxicity(
        read_corpus_table(spark, sf_dir), read_corpus_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines and drop documents emptied as a result. Null and already empty texts are kept."""
    return _refresh_char_count(delete_repeated_runs(docs, drop_emptied=True))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Null and empty texts are kept."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped."""
    return _refresh_char_count(redact_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a packed sequence.

    A null or empty text produces only the end-of-text token.
    """
    pieces = split_into_pieces(docs, tokenizer_path(PACKING_TOKENIZER))
    return assign_sequences(pieces).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Empty input gives an empty result. Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    output_root = Location(spark, job_folder(spark, output_dir))
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        table = output_root / name
        if not table.exists():
            staging = table.draft()
            stage(spark, docs, sf_dir).write.parquet(staging.path)
            staging.move_to(table)
        docs = spark.read.parquet(table.path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="folder that gets one table per stage")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("riskflow corpus").getOrCreate(),
        args.data_dir,
        args.output_dir,
    )


if __name__ == "__main__":
    main()
