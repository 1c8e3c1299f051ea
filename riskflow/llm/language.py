"""Compression-based language identification.

A text compresses best with a dictionary of text in its own language (Benedetto et al., "Language
Trees and Zipping", 2002). Every text is compressed with one raw-content Zstandard dictionary per
language. The language with the smallest output is predicted, unless the runner-up is nearly as small.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    get,
    greatest,
    lit,
    sort_array,
    when,
)

from riskflow.llm.arrays import matrix_to_list_array
from riskflow.llm.corpus import (
    BatchTransform,
    transform_column,
    doc_id,
    sample_texts,
    sanitized_text,
)

UNDETERMINED = "und"
EXCERPT_BYTES = 128


def _lowercase_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase texts so that uppercase input is not biased towards dictionaries that happen to contain uppercase."""
    return pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()


def _build_dictionary(texts: Iterable[bytes], max_bytes: int) -> bytes:
    """Build a dictionary from distinct excerpts sampled across all texts, so that no single document dominates."""
    excerpts = {
        text[start : start + EXCERPT_BYTES]
        for text in texts
        for start in range(0, len(text), EXCERPT_BYTES)
    }
    return b" ".join(sorted(excerpts, key=xxhash.xxh3_64_intdigest))[:max_bytes]


def fit_dictionaries(
    examples: DataFrame,
    dictionary_bytes: int = 2**16,
    max_rows: int = 500,
    max_bytes: int = 2**20,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a compression dictionary of at most ``dictionary_bytes`` for each ``lang`` in the examples.

    Uses a random sample of at most ``max_rows`` texts and ``max_bytes`` per language. Rows missing an
    id, language or text are ignored, and duplicate texts count once. Raises ``ValueError`` if there
    are more than ``max_languages`` languages.
    """
    labels = examples.select("doc_id", col("lang").alias("label")).dropna()
    if labels.select("label").distinct().count() > max_languages:
        raise ValueError(f"the examples have more than {max_languages} languages")
    sample = sample_texts(examples, labels, max_rows, max_bytes)
    texts_by_lang = defaultdict(list)
    for language, text in zip(
        sample["label"].to_pylist(), _lowercase_texts(sample["text"])
    ):
        texts_by_lang[language].append(text)
    return {
        language: _build_dictionary(texts_by_lang[language], dictionary_bytes)
        for language in sorted(texts_by_lang)
    }


def _build_compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=level)
    return zstandard.ZstdCompressor(
        level, dictionary, write_content_size=False, write_dict_id=False
    )


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.01,
    min_margin_bytes: int = 2,
    frame_bytes: int = 2**13,
    level: int = 5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``closest`` language and ``language`` (the closest, or ``und`` if ``rejected``).

    ``margin`` is the bytes saved by the best language as a fraction of the runner-up's compressed size.
    A prediction is rejected below ``min_margin`` or ``min_margin_bytes``. ``score`` increases with the
    bytes saved from 0 towards 1 and is 0.5 at the rejection threshold. Long texts are compressed in
    full, in frames of ``frame_bytes``, so that a text's own history never outweighs the dictionary.

    A text that is null or has no letters is ``und`` in both columns with score 0, as is every text
    when there are no dictionaries. Ties resolve to the first language in sort order and are rejected.
    With a single language there is no runner-up, so every prediction is rejected. Rows are classified
    independently, so null ids and duplicate rows are preserved, and empty input produces empty output.
    Other columns are ignored.
    """
    languages = sorted(dictionaries)
    contents = [dictionaries[language] for language in languages]

    def make_transform() -> BatchTransform:
        compressors = [_build_compressor(content, level) for content in contents]

        def compute_compressed_sizes(texts: pa.Array) -> Sequence:
            frames_by_text = [
                [
                    text[start : start + frame_bytes]
                    for start in range(0, len(text), frame_bytes)
                ]
                for text in _lowercase_texts(texts)
            ]
            sizes = np.empty((len(texts), len(compressors)), np.int64)
            for column, compressor in enumerate(compressors):
                sizes[:, column] = [
                    sum(len(compressor.compress(frame)) for frame in frames)
                    for frames in frames_by_text
                ]
            return [matrix_to_list_array(sizes)]

        return compute_compressed_sizes

    texts = docs.select(doc_id(), sanitized_text()).withColumn(
        "has_letter", col("text").rlike(r"\p{L}")
    )
    with_sizes = transform_column(texts, "text", make_transform, "size array<long>")
    ranking = sort_array(
        arrays_zip("size", lit(languages).cast("array<string>").alias("language"))
    )
    ranked = with_sizes.select(
        "doc_id", when(col("has_letter"), ranking).alias("ranking")
    )

    best = get("ranking", 0)
    runner_up = get("ranking", 1)
    bytes_saved = coalesce(runner_up["size"] - best["size"], lit(0))
    min_bytes_saved = greatest(
        runner_up["size"] * min_margin, lit(max(min_margin_bytes, 1))
    )
    closest = coalesce(best["language"], lit(UNDETERMINED))
    return ranked.select(
        "doc_id",
        when(bytes_saved < min_bytes_saved, UNDETERMINED)
        .otherwise(closest)
        .alias("language"),
        closest.alias("closest"),
        (bytes_saved / (bytes_saved + min_bytes_saved)).alias("score"),
        coalesce(bytes_saved / runner_up["size"], lit(0.0)).alias("margin"),
        (bytes_saved < min_bytes_saved).alias("rejected"),
    )
