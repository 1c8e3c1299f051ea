"""Corpus-wide deduplication of repeated runs of lines using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum hash of each window as a
fingerprint. Here a window is the shortest run starting at a given line that is long enough to be
deleted, so two copies of such a run are guaranteed to share a fingerprint.

Positions are joined on fingerprint, and each match is extended backwards and forwards line by line.
Matching extensions are found by grouping rather than pairwise comparison, so the cost stays linear
even for a line shared by a third of the corpus. Extensions are capped at ``min_lines``; subsequent
fingerprints cover the rest, and the overlapping extensions together span the whole repeated run.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from riskflow.llm.arrays import (
    to_list_array,
    parent_indices,
    concat_ranges,
    split_words,
    flatten_list_array,
)
from riskflow.llm.corpus import (
    DOC_KEY_COLUMNS,
    let_bind,
    transform_column,
    document_key,
    join_lookup,
    update_documents,
    sanitized_text,
)
from riskflow.workspace import materialize

MIN_LINES = 3
MIN_WORDS = 50

_WINNOWED_SCHEMA = "lines array<struct<hash long, words int, number int>>, chosen array<struct<fingerprint long, at int>>"


def winnow(
    hashes: np.ndarray,
    word_counts: np.ndarray,
    offsets: np.ndarray,
    min_lines: int,
    min_words: int,
) -> np.ndarray:
    """Return the indices of the lines whose hash is the rightmost minimum of at least one window."""
    starts = np.arange(len(hashes))
    ends = offsets[1:][parent_indices(offsets)]
    min_indices = starts
    window_words = np.zeros(len(hashes), np.int64)
    selected = np.zeros(len(hashes), bool)
    for distance in range(min_lines):
        active = starts + distance < ends
        active &= window_words < min_words
        starts = starts[active]
        ends = ends[active]
        min_indices = min_indices[active]
        window_words = window_words[active] + word_counts[starts + distance]
        min_indices = np.where(
            hashes[starts + distance] <= hashes[min_indices],
            starts + distance,
            min_indices,
        )
        selected[
            min_indices[(window_words >= min_words) | (distance + 1 == min_lines)]
        ] = True
    return np.flatnonzero(selected)


def _fingerprint_documents(
    docs: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Return each document's non-blank ``lines`` and ``chosen`` fingerprints, which use separate halves of a 128-bit hash."""

    def fingerprint_batch(texts: pa.Array) -> Sequence:
        lines, line_offsets = flatten_list_array(pc.split_pattern(texts, "\n"))
        word_counts = np.diff(split_words(lines)[1])
        non_blank = np.flatnonzero(word_counts)
        trimmed = (
            pc.ascii_trim_whitespace(lines.take(non_blank))
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        fingerprints, hashes = (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, trimmed)), np.int64)
            .reshape(-1, 2)
            .T
        )
        offsets = np.searchsorted(non_blank, line_offsets)
        selected = winnow(
            fingerprints, word_counts[non_blank], offsets, min_lines, min_words
        )
        line_fields = {
            "hash": hashes,
            "words": word_counts[non_blank],
            "number": concat_ranges(0, np.diff(line_offsets))[non_blank],
        }
        fingerprint_fields = {
            "fingerprint": fingerprints[selected],
            "at": concat_ranges(0, np.diff(offsets))[selected],
        }
        return [
            to_list_array(pa.record_batch(line_fields).to_struct_array(), offsets),
            to_list_array(
                pa.record_batch(fingerprint_fields).to_struct_array(),
                np.searchsorted(selected, offsets),
            ),
        ]

    return transform_column(
        docs.select(*document_key(), sanitized_text()),
        "text",
        lambda: fingerprint_batch,
        _WINNOWED_SCHEMA,
    )


def _explode_fingerprints(winnowed: DataFrame, context_lines: int) -> DataFrame:
    """Return one row per ``fingerprint`` with its context lines (``around``) and how many precede it (``before``)."""

    def add_context(entry: Column) -> Column:
        num_before = least(entry["at"], lit(context_lines))
        context = F.slice(
            "lines", entry["at"] - num_before + 1, num_before + context_lines + 1
        )
        return struct(
            entry["fingerprint"].alias("fingerprint"),
            num_before.alias("before"),
            context.alias("around"),
        )

    return winnowed.select(*DOC_KEY_COLUMNS, inline(transform("chosen", add_context)))


def _extend_matches(matches: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Enumerate all extensions of each match, in either or both directions, that reach ``min_lines`` or ``min_words``."""
    num_before = col("before")
    extended = (
        matches.withColumn("back", explode(sequence(lit(0), num_before)))
        .withColumn(
            "room", least(size("around") - num_before - 1, min_lines - 1 - col("back"))
        )
        .withColumn("forward", explode(sequence(lit(0), col("room"))))
        .withColumn(
            "run",
            F.slice(
                "around", num_before - col("back") + 1, col("back") + col("forward") + 1
            ),
        )
    )
    word_count = aggregate("run.words", lit(0), lambda acc, x: acc + x)
    return extended.filter(
        (size("run") == min_lines) | (word_count >= min_words)
    ).select(
        *DOC_KEY_COLUMNS,
        "fingerprint",
        xxhash64("run.hash").alias("content"),
        array_min("run.number").alias("first_line"),
        array_max("run.number").alias("last_line"),
    )


def find_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS`` and the sorted, zero-based ``repeated`` line numbers for documents with repeated lines."""
    winnowed = materialize(_fingerprint_documents(docs, min_lines, min_words))
    counts = (
        winnowed.select(explode("chosen.fingerprint").alias("fingerprint"))
        .groupBy("fingerprint")
        .count()
    )
    shared_fingerprints = materialize(counts.filter("count > 1").drop("count"))
    matches = join_lookup(
        _explode_fingerprints(winnowed, min_lines - 1),
        shared_fingerprints,
        ["fingerprint"],
    )
    runs = materialize(_extend_matches(matches, min_lines, min_words))

    position = struct(*DOC_KEY_COLUMNS, "first_line")
    run_keys = ["fingerprint", "content"]
    first_occurrences = runs.groupBy(*run_keys).agg(
        F.min(position).alias("earliest"), count("*").alias("count")
    )
    repeated_runs = materialize(first_occurrences.filter("count > 1").drop("count"))
    duplicates = join_lookup(runs, repeated_runs, run_keys).filter(
        position > col("earliest")
    )
    line_numbers = duplicates.select(
        *DOC_KEY_COLUMNS, explode(sequence("first_line", "last_line")).alias("number")
    )
    return materialize(
        line_numbers.groupBy(*DOC_KEY_COLUMNS).agg(
            sort_array(collect_set("number")).alias("repeated")
        )
    )


def _remove_repeated_lines(text: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), col("repeated"))
        return array_join(transform(line_numbers, lambda number: lines[number]), "\n")

    return when(col("repeated").isNull(), text).otherwise(
        let_bind(split(text, "\n"), join_remaining_lines)
    )


def delete_repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    drop_emptied: bool = False,
    report_as: str | None = None,
) -> DataFrame:
    """Delete from ``text`` every run of at least ``min_lines`` lines or ``min_words`` words that occurred earlier.

    Earlier means in a document with a smaller id, or further up in the same text, so the first
    occurrence of every line is retained. Lines are split on line feeds and compared after trimming
    whitespace. Blank lines neither count towards nor break a run, and are deleted only inside one.
    Documents left blank are retained unless ``drop_emptied`` is set. ``report_as`` names a column to
    add or replace with the deleted line numbers.

    Null and empty texts and all other columns are unchanged. Null ids sort last, and rows with the
    same id are ordered by text hash. Duplicate rows are treated as one document and get the same
    result. Empty input produces empty output.
    """

    def build_updates(text: Column) -> dict[str, Column]:
        report = {report_as: coalesce("repeated", array())} if report_as else {}
        return {"text": _remove_repeated_lines(text), **report}

    def has_content(text: Column) -> Column:
        return col("repeated").isNull() | text.rlike(r"\S")

    return update_documents(
        docs,
        find_repeated_lines(docs, min_lines, min_words),
        build_updates,
        has_content if drop_emptied else None,
    )
