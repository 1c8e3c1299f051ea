"""Detect and redact personal data (PII) using fixed regexes and context patterns learned from the corpus.

Validated email addresses, IP addresses, card numbers and phone numbers are the seeds. The words
before and after them form lexical *patterns*, and every identifier-like token is a candidate
*instance*. Patterns and instances are scored by iterative bootstrapping, as in Pantel and
Pennacchiotti's Espresso (2006): a pattern is reliable if it mostly matches known instances and
rarely occurs without one. Its other matches are then added to the known instances.

Only built-in DataFrame functions are used; no Python runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    forall,
    format_string,
    get,
    inline,
    isnotnull,
    lead,
    left,
    length,
    lit,
    log,
    lower,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from riskflow.llm.corpus import (
    DOC_KEY_COLUMNS,
    let_bind,
    doc_id,
    document_key,
    repartition_if_small,
    update_documents,
    screen,
    sanitized_text,
)
from riskflow.operators.joins import lookup_join
from riskflow.workspace import materialize

CONTEXT_CHARS = 64
DISCOVERED_ENTITY_TYPE = "identifier"

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""
    reversed_digits = split(reverse(_extract_digits(value)), "").cast("array<int>")
    products = transform(reversed_digits, lambda digit, index: digit * (index % 2 + 1))
    digit_sums = transform(
        products, lambda product: when(product > 9, product - 9).otherwise(product)
    )
    checksum = aggregate(digit_sums, lit(0), lambda acc, x: acc + x)
    return when(length(_extract_digits(value)).between(13, 19), checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_identifier(value: Column) -> Column:
    return (length(value) >= 6) & (
        (length(_extract_digits(value)) >= 2) | value.contains("@")
    )


@dataclass(frozen=True)
class EntityType:
    """A PII entity type, defined by a regex and a validator.

    Matches are leftmost and non-overlapping. A match that fails ``is_valid`` is dropped without trying a shorter one.
    """

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]


# Possessive quantifiers and lookbehinds do not change the matches. They keep matching linear
# and prevent stack overflows on very long runs.
BASE_ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    EntityType("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    EntityType("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    EntityType("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
)
ENTITY_TYPES = (
    *BASE_ENTITY_TYPES,
    EntityType(
        DISCOVERED_ENTITY_TYPE,
        r"(?<![\p{L}\p{N}_.@/+-])[\p{L}_./+-]*+[\p{N}@](?:[\p{L}\p{N}_.@/+-]*[\p{L}\p{N}])?",
        _is_identifier,
    ),
)


@dataclass(frozen=True)
class BootstrapSettings:
    """Iteration limit and thresholds for accepting a context pattern as reliable.

    ``min_support`` is the minimum confidence-weighted count of distinct known instances it must match,
    and ``min_confidence`` is their minimum share of all its instances. ``min_association`` is its
    minimum pointwise mutual information (PMI) with them, as a fraction of the maximum possible,
    which filters out words that are common in any context.
    """

    turns: int = 4
    min_support: float = 3.0
    min_confidence: float = 0.6
    min_association: float = 0.6


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Return one row per unvalidated regex match of each entity type, with its offsets and surrounding text."""
    regex_results = (
        struct(
            lit(rank).alias("rank"),
            split("text", entity_type.pattern).alias("gap"),
            regexp_extract_all("text", lit(entity_type.pattern), 0).alias("value"),
        )
        for rank, entity_type in enumerate(ENTITY_TYPES)
    )
    segment_text = concat_ws("", "gap", "value")
    segments = (
        repartition_if_small(docs.select(*document_key(), sanitized_text()))
        .filter(col("text").rlike(r"[\p{N}@]"))
        .select(*DOC_KEY_COLUMNS, inline(array(*regex_results)))
        .filter(size("value") > 0)
        .select(
            *DOC_KEY_COLUMNS,
            "rank",
            posexplode(arrays_zip("gap", "value")).alias("index", "part"),
        )
        .select(*DOC_KEY_COLUMNS, "rank", "index", "part.*")
        .withColumns(
            {"chars": length(segment_text), "bytes": octet_length(segment_text)}
        )
        .withColumns(
            {
                "head": left("gap", lit(CONTEXT_CHARS)),
                "before": right("gap", lit(CONTEXT_CHARS)),
            }
        )
        .drop("gap")
    )
    match_window = Window.partitionBy(*DOC_KEY_COLUMNS, "rank").orderBy("index")
    end = F.sum("chars").over(match_window)
    byte_end = F.sum("bytes").over(match_window)
    return (
        segments.distinct()
        .repartition(*DOC_KEY_COLUMNS)
        .select(
            *DOC_KEY_COLUMNS,
            "rank",
            "value",
            (end - length("value")).alias("start"),
            end.alias("end"),
            (byte_end - octet_length("value")).alias("byte_start"),
            byte_end.alias("byte_end"),
            "before",
            lead("head").over(match_window).alias("after"),
        )
    )


def _split_words(text: Column | str) -> Column:
    return split(lower(text), _WORD_SEPARATOR_PATTERN)


def _context_patterns() -> Column:
    """Return the unigram and bigram before and after a match, each as a ``side`` and a hashed ``phrase``."""
    before = reverse(array_remove(_split_words("before"), ""))
    after = array_remove(_split_words("after"), "")

    def build_pattern(side: str, words: Column, *indices: int) -> Column:
        phrase = xxhash64(*(get(words, index) for index in indices))
        return when(
            size(words) >= len(indices),
            struct(lit(side).alias("side"), phrase.alias("phrase")),
        )

    pattern_specs = [
        ("before", before, 0),
        ("before", before, 1, 0),
        ("after", after, 0),
        ("after", after, 0, 1),
    ]
    return array_compact(array(*(build_pattern(*spec) for spec in pattern_specs)))


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return valid base-type matches and the identifier-like tokens that do not overlap them."""
    validity_checks = (
        when(col("rank") == rank, entity_type.is_valid(col("value")))
        for rank, entity_type in enumerate(ENTITY_TYPES)
    )
    is_base = col("rank") < len(BASE_ENTITY_TYPES)
    # With this ordering, a token's window frame includes exactly those base matches that start before its end.
    overlap_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(
        when(is_base, col("start")).otherwise(col("end")), is_base
    )
    return (
        _extract_matches(docs)
        .filter(coalesce(*validity_checks))
        .withColumn(
            "covered",
            F.max(when(is_base, col("end")).otherwise(0)).over(overlap_window),
        )
        .filter(is_base | (col("covered") <= col("start")))
        .withColumns(
            {
                "is_base": is_base,
                "instance": xxhash64("value"),
                "patterns": _context_patterns(),
            }
        )
        .drop("value", "before", "after", "covered")
    )


def _phrase_counts(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count corpus-wide occurrences of each phrase in the materialized ``patterns``."""

    def zip_bigrams(words: Column) -> Column:
        return arrays_zip(
            words.alias("word"), F.slice(words, 2, size(words)).alias("next")
        )

    phrases = array(xxhash64("word"), xxhash64("word", coalesce("next", lit(""))))
    occurrences = (
        repartition_if_small(docs.select(sanitized_text()))
        .select(explode(array(_split_words("text"))).alias("words"))
        .select(inline(zip_bigrams(col("words"))))
        .select(explode(phrases).alias("phrase"))
    )
    return (
        screen(occurrences, patterns, ["phrase"])[0]
        .groupBy("phrase")
        .agg(count("*").alias("occurrences"))
    )


def _bootstrap_instances(
    docs: DataFrame,
    mentions: DataFrame,
    known_instances: DataFrame,
    settings: BootstrapSettings,
) -> DataFrame:
    """Iteratively expand the materialized table of known ``instance`` hashes and their ``confidence``.

    An instance keeps its best pattern's confidence from the iteration that found it, preventing self-reinforcement.
    """
    pattern_keys = ["side", "phrase"]
    edges = materialize(mentions.select("instance", inline("patterns")).distinct())
    instance_counts = edges.groupBy(*pattern_keys).agg(count("*").alias("instances"))
    candidate_patterns = materialize(
        instance_counts.filter(col("instances") >= settings.min_support)
    )
    seed_count = known_instances.count()
    if not (settings.turns and seed_count and candidate_patterns.count()):
        return known_instances
    pattern_stats = materialize(
        candidate_patterns.join(_phrase_counts(docs, candidate_patterns), "phrase")
    )
    space_count = octet_length("text") - octet_length(replace("text", lit(" ")))
    words_per_seed = max(
        docs.select(sanitized_text()).agg(F.sum(space_count + 1)).first()[0]
        / seed_count,
        math.e,
    )

    support = col("support")
    association = log(support / col("occurrences") * words_per_seed) / math.log(
        words_per_seed
    )
    for _ in range(settings.turns):
        reliable_patterns = materialize(
            lookup_join(edges, known_instances, ["instance"])
            .groupBy(*pattern_keys)
            .agg(F.sum("confidence").alias("support"))
            .join(pattern_stats, pattern_keys)
            .filter(
                (support >= settings.min_support)
                & (association >= settings.min_association)
            )
            .select(
                *pattern_keys, (support / (col("instances") + 1)).alias("confidence")
            )
            .filter(col("confidence") >= settings.min_confidence)
        )
        reliable_edges = lookup_join(edges, reliable_patterns, pattern_keys).dropna()
        instance_scores = reliable_edges.groupBy("instance").agg(
            F.max("confidence").alias("confidence")
        )
        new_instances = materialize(
            instance_scores.join(known_instances, "instance", "left_anti")
        )
        if not new_instances.count():
            break
        known_instances = known_instances.unionByName(new_instances)
    return known_instances


def _detect_spans(
    docs: DataFrame, seeds: DataFrame | None, settings: BootstrapSettings
) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS`` and ``spans``, sorted by start offset, for each document with at least one span."""
    mentions = materialize(_extract_mentions(docs))
    seed_instances = mentions.filter("is_base").select("instance")
    if seeds is not None:
        seed_instances = seed_instances.union(seeds.select(xxhash64("value")))
    known_instances = _bootstrap_instances(
        docs,
        mentions,
        materialize(seed_instances.distinct().withColumn("confidence", lit(1.0))),
        settings,
    )

    preceding_window = (
        Window.partitionBy(*DOC_KEY_COLUMNS)
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct(
        "start", "rank", "end", "confidence", "byte_start", "byte_end", "bytes_covered"
    )
    return materialize(
        lookup_join(mentions.drop("patterns"), known_instances, ["instance"])
        .dropna(subset="confidence")
        .withColumn(
            "bytes_covered", coalesce(F.max("byte_end").over(preceding_window), lit(0))
        )
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(sort_array(collect_list(span)).alias("spans"))
    )


def _entity_type_name(rank: Column) -> Column:
    return lit([entity_type.name for entity_type in ENTITY_TYPES])[rank]


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` in its full text, in ``ENTITY_TYPES`` order, then by start.

    A span has an entity type (``kind``), a ``start`` and exclusive ``end`` in code points, and a
    ``confidence``. Base-type spans may overlap each other. Discovered spans have the type
    ``identifier``, never overlap other spans, and cover every mention of the identifier. ``seeds``
    may supply additional known identifiers in a ``value`` column.

    Null or empty texts have no spans, and null ids are preserved. Duplicate rows get the same result
    and do not add to a pattern's support. Empty input produces empty output. Other columns are ignored.
    """
    output_fields = ["start", "end", "confidence"]

    def project_span(leading_field: Column, span: Column) -> Column:
        return struct(
            leading_field, *(span[name].alias(name) for name in output_fields)
        )

    sorted_spans = sort_array(
        transform("spans", lambda span: project_span(span["rank"].alias("rank"), span))
    )
    spans = transform(
        sorted_spans,
        lambda span: project_span(_entity_type_name(span["rank"]).alias("kind"), span),
    )
    doc_keys = materialize(docs.select(doc_id(), *document_key()))
    docs_with_spans = lookup_join(
        doc_keys, _detect_spans(docs, seeds, settings), DOC_KEY_COLUMNS
    )
    return docs_with_spans.select("doc_id", coalesce(spans, array()).alias("spans"))


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with an entity type placeholder, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. All rows, null texts and
    other columns are preserved.
    """

    # Slice bytes because it costs O(slice length), whereas slicing a string costs O(text length).
    def redact_spans(utf8: Column) -> Column:
        def redact_segment(span: Column) -> Column:
            gap_start = span["bytes_covered"].cast("int") + 1
            gap_length = (span["byte_start"] - span["bytes_covered"]).cast("int")
            placeholder = format_string("[%S]", _entity_type_name(span["rank"]))
            return when(
                gap_length >= 0,
                concat(
                    substring(utf8, gap_start, gap_length).cast("string"), placeholder
                ),
            )

        suffix = substr(utf8, array_max("spans.byte_end").cast("int") + 1).cast(
            "string"
        )
        return concat(array_join(transform("spans", redact_segment), ""), suffix)

    def build_updates(text: Column) -> dict[str, Column]:
        utf8 = make_valid_utf8(text).cast("binary")
        return {
            "text": when(col("spans").isNull(), text).otherwise(
                let_bind(utf8, redact_spans)
            )
        }

    return update_documents(docs, _detect_spans(docs, seeds, settings), build_updates)
