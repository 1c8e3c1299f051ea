"""Synthetic texts and edge-case rows for tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from riskflow.operators.reshape import create_report_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row doc doc_key text_key revised score kept label count node bucket spans repeated lines ids length start "
    "stratum level piece number place size value rank words n_words _word _bits _found"
).split()


def prose(
    seed: object,
    words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ne", "su", "ta", "ri", "vo"),
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (None, "a text without an id"),
    (None, "another text without an id"),
    (None, None),
    (4, prose("repeated row", 60)),
    (4, prose("repeated row", 60)),
    (5, prose("shared id", 55)),
    (5, prose("other text of the shared id", 55)),
    (-6, "x"),
    (
        7,
        "It's naïve, isn't it? 日本語 😀 ΣΑΣ é \x00 \x1c 12345\n\n\nWe'll   go.  <|endoftext|>",
    ),
    (8, "\n".join(prose(line, 40) for line in range(1500))),
    (2**63 - 1, "ab" * 20_000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text[, lang])`` tuples."""
    records = [dict(zip(("doc_id", "text", "lang"), row)) for row in rows]
    df = create_report_df(
        spark, records, "doc_id long, text string, lang string"
    ).repartition(3)
    return (
        df.withColumns(
            {name: lit("theirs") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
        )
        if clashing
        else df
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns as a multiset of rows, converting lists to tuples."""
    rows = zip(
        *(column.to_pylist() for column in df.select(*columns).toArrow().columns)
    )
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node."""
    component_by_node = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            for node in merged:
                component_by_node[node] = merged
    return component_by_node


def assert_other_columns_untouched(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes == docs.dtypes
    assert set(row_multiset(result, *CONFLICTING_COLUMNS, "`odd.name`")) == {
        ("theirs",) * (len(CONFLICTING_COLUMNS) + 1)
    }


def reference_token_ids(
    tokenizer_file: str, rows: Iterable[tuple]
) -> list[tuple[int | None, bytes]]:
    """Return each document's ID with its token IDs and a trailing EOS ID, packed as little-endian uint32."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    encoded = (
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    )
    return [
        (doc_id, np.array([*token_ids, 1], "<u4").tobytes())
        for doc_id, token_ids in encoded
    ]
