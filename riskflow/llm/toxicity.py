"""Toxicity scoring with a bidirectional GRU with attention, over word and character inputs.

Each word is represented by its embedding concatenated with the pooled embeddings of its character
n-grams, so unseen spellings of an insult are still detected. A text is split into overlapping
windows, each of which yields a non-negative evidence value. Evidence is summed over a few consecutive
windows (a *passage*), so a single ambiguous word does not flag a text. A text's score is its maximum
passage score, so it is not diluted by length. Labels are document-level, and training likewise uses
each document's highest-scoring passage (multiple-instance learning).

The model is fitted with NumPy on a bounded sample; Spark then scores every window of every text.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskflow.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    pack_binary,
    concat_ranges,
    release_memory,
    split_words,
    unpack_binary,
)
from riskflow.llm.corpus import (
    DOC_KEY_COLUMNS,
    transform_column,
    doc_id,
    document_key,
    sample_texts,
    sanitized_text,
    anti_join_documents,
)
from riskflow.llm.recurrent import Adam, BiGruPass, Weights, initial_weights, sigmoid
from riskflow.workspace import materialize

LOG = logging.getLogger(__name__)

GRAM_SIZES = (3, 4, 5, 6)
WINDOW_BATCH_SIZE = 256
SCORING_CHUNK_BYTES = 2**20
WORD_BATCH_SIZE = 2**12
PAD = -1
# A passage with this total evidence scores 0.5.
TOXIC_EVIDENCE = 6.0
# Sampling weight of a correctly scored clean text, versus about 1 for a confident false positive.
MIN_SAMPLING_WEIGHT = 0.05

_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Model hyperparameters. ``max_rows`` and ``max_bytes`` cap only the training sample, per class."""

    max_rows: int = 1500
    max_bytes: int = 3 * 2**20
    window: int = 32
    stride: int = 24
    passage_windows: int = 6
    embedding: int = 8
    hidden: int = 12
    telling_features: int = 2048
    common_features: int = 256
    min_evidence: float = 24.0
    passes: int = 4
    steps_per_pass: int = 30
    batch: int = 32
    dropout: float = 0.3
    learning_rate: float = 0.02
    seed: int = 42


class TokenizedTexts:
    """Lowercased, tokenized texts: token ``ids`` into the ``distinct`` words, and each text's ``offsets``."""

    def __init__(self, texts: pa.Array):
        utf8, byte_offsets = unpack_binary(pc.utf8_lower(texts))
        words, self.offsets = split_words(
            pack_binary(_PUNCTUATION_TO_SPACE[utf8], byte_offsets).view(
                pa.large_string()
            )
        )
        encoded = words.dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.distinct = encoded.dictionary

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (character n-gram hashes, word ids) for the distinct words, space-padded on both sides."""
        for start in range(0, len(self.distinct), WORD_BATCH_SIZE):
            batch = self.distinct[start : start + WORD_BATCH_SIZE]
            padded = "".join(
                f" {word} " for word in batch.to_numpy(zero_copy_only=False)
            )
            code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
            word_ids = start + parent_indices(
                lengths_to_offsets(pc.utf8_length(batch).to_numpy() + 2)
            )
            hashes, ngrams = code_points.astype(np.uint64), []
            for size in range(2, max(GRAM_SIZES) + 1):
                hashes = mix64(hashes[:-1]) + code_points[size - 1 :]
                if size in GRAM_SIZES:
                    is_within_word = word_ids[size - 1 :] == word_ids[: len(hashes)]
                    ngrams.append(
                        (hashes[is_within_word], word_ids[size - 1 :][is_within_word])
                    )
            yield tuple(map(np.concatenate, zip(*ngrams)))

    def windows(self, size: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows covering every word, as (timestep, window) word ids, and per-text window offsets."""
        lengths = np.diff(self.offsets)
        counts = np.where(
            lengths > 0, -(-np.maximum(lengths - size, 0) // stride) + 1, 0
        )
        positions = (
            np.repeat(self.offsets[:-1], counts)
            + stride * concat_ranges(0, counts)
            + np.arange(size)[:, None]
        )
        is_word = positions < np.repeat(self.offsets[1:], counts)
        return np.where(
            is_word, self.ids.take(positions, mode="clip"), PAD
        ), lengths_to_offsets(counts)


class EmbeddingIndices:
    """Lookup from each distinct word to its rows in the word and n-gram embedding tables.

    Out-of-vocabulary words and ``PAD`` share the last word row. Out-of-vocabulary n-grams are dropped.
    """

    def __init__(
        self, words: TokenizedTexts, word_vocab: pa.Array, gram_vocab: pa.Array
    ):
        self._word_rows = np.append(
            pc.index_in(words.distinct, word_vocab).fill_null(-1), -1
        )
        matches = [np.empty((2, 0), np.int32)]
        for hashes, word_ids in words.grams():
            rows = pc.index_in(hashes, gram_vocab).fill_null(-1).to_numpy()
            matches.append(np.array([rows[rows >= 0], word_ids[rows >= 0]], np.int32))
        rows, word_ids = np.hstack(matches)
        self._gram_rows = rows[np.argsort(word_ids, kind="stable")]
        self._gram_counts = np.bincount(word_ids, minlength=len(self._word_rows))
        self._gram_starts = lengths_to_offsets(self._gram_counts)[:-1]

    def of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each id's word row, the flattened n-gram rows, and each n-gram's parent index in ``ids``."""
        counts = self._gram_counts[ids]
        return (
            self._word_rows[ids],
            self._gram_rows[concat_ranges(self._gram_starts[ids], counts)],
            parent_indices(lengths_to_offsets(counts)),
        )


def _scatter_add_rows(
    values: np.ndarray, indices: np.ndarray, num_rows: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(indices, column, num_rows) for column in values.T]
    ).astype(values.dtype)


def _embed(
    weights: Weights,
    word_rows: np.ndarray,
    gram_rows: np.ndarray,
    gram_parents: np.ndarray,
) -> np.ndarray:
    pooled_grams = np.tanh(
        _scatter_add_rows(weights["grams"][gram_rows], gram_parents, len(word_rows))
    )
    return np.hstack([weights["words"][word_rows], pooled_grams])


def _softplus(logits: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, logits)


class Passages:
    """Windowed model inputs. A passage starts at every window and is truncated at the end of its text."""

    def __init__(self, words: TokenizedTexts, model: ToxicityModel):
        self.windows, self.offsets = words.windows(
            model.settings.window, model.settings.stride
        )
        self._features = EmbeddingIndices(words, model.known_words, model.known_grams)
        self._all_ids = np.arange(len(words.distinct) + 1)
        self._text = parent_indices(self.offsets)
        self._members = np.arange(len(self._text))[:, None] + np.arange(
            model.settings.passage_windows
        )
        self._is_member = self._members < self.offsets[1:][self._text, None]

    def worst(self, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
        """Score all windows and return the index and score of each non-empty text's most toxic passage."""
        inputs = _embed(weights, *self._features.of(self._all_ids))
        evidence = np.zeros(len(self._text) + 1)
        for start in range(0, len(self._text), WINDOW_BATCH_SIZE):
            ids = self.windows[:, start : start + WINDOW_BATCH_SIZE]
            forward_pass = BiGruPass(
                weights, inputs.take(ids, axis=0).swapaxes(1, 2), ids != PAD
            )
            evidence[start : start + ids.shape[1]] = _softplus(forward_pass.logits)
        totals = evidence[np.where(self._is_member, self._members, -1)].sum(axis=1)
        top_passages = np.lexsort((-totals, self._text))[
            self.offsets[:-1][np.diff(self.offsets) > 0]
        ]
        return top_passages, sigmoid(totals[top_passages] - TOXIC_EVIDENCE)

    def gradients(
        self,
        weights: Weights,
        passages: np.ndarray,
        labels: np.ndarray,
        dropout: float,
        rng: np.random.Generator,
    ) -> Weights:
        """Compute the gradients of the mean cross-entropy over the given passages, with feature dropout.

        Dropping some of a known word's features simulates an unseen spelling. The rate varies by passage,
        so some passages contain only such spellings, and words are dropped twice as often as n-grams.
        Some clean passages are fully masked, so the model learns not to flag unknown languages as toxic.
        """
        passage_idx, window_offsets = np.nonzero(self._is_member[passages])
        ids = self.windows[:, passages[passage_idx] + window_offsets]
        word_rows, gram_rows, gram_parents = self._features.of(ids.ravel())
        is_fully_masked = (labels == 0) & (rng.random(len(labels)) < dropout / 2)
        dropout_rates = np.tile(
            np.where(is_fully_masked, 1, rng.uniform(0, 2 * dropout, len(labels)))[
                passage_idx
            ],
            len(ids),
        )
        word_rows[rng.random(len(dropout_rates)) < 2 * dropout_rates] = -1
        keep_mask = rng.random(len(gram_rows)) >= dropout_rates[gram_parents]
        gram_rows = gram_rows[keep_mask]
        gram_parents = gram_parents[keep_mask]
        inputs = _embed(weights, word_rows, gram_rows, gram_parents)
        forward_pass = BiGruPass(
            weights, inputs.reshape(*ids.shape, -1).swapaxes(1, 2), ids != PAD
        )
        errors = (
            sigmoid(
                np.bincount(passage_idx, _softplus(forward_pass.logits))
                - TOXIC_EVIDENCE
            )
            - labels
        )

        grad_logits = errors[passage_idx] * sigmoid(forward_pass.logits) / len(labels)
        grad_weights, grad_inputs = forward_pass.gradients(
            grad_logits.astype(inputs.dtype)
        )
        grad_words, grad_pooled_grams = np.hsplit(
            grad_inputs.swapaxes(1, 2).reshape(inputs.shape), 2
        )
        grad_gram_sums = grad_pooled_grams * (1 - np.hsplit(inputs, 2)[1] ** 2)
        return grad_weights | {
            "words": _scatter_add_rows(
                grad_words, word_rows % len(weights["words"]), len(weights["words"])
            ),
            "grams": _scatter_add_rows(
                grad_gram_sums[gram_parents], gram_rows, len(weights["grams"])
            ),
        }


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted network. If ``weights`` is None, the model is untrained and scores every text 0."""

    settings: ToxicitySettings
    known_words: pa.Array
    known_grams: pa.Array
    weights: Weights | None

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the score and window count of each text."""
        passages = Passages(TokenizedTexts(texts), self)
        scores = np.zeros(len(texts))
        window_counts = np.diff(passages.offsets)
        if self.weights is not None:
            scores[window_counts > 0] = passages.worst(self.weights)[1]
        return [scores, window_counts]


def _context_counts(words: TokenizedTexts, labels: np.ndarray) -> np.ndarray:
    """Count distinct (previous, next) word contexts per class and word, so duplicated text counts once."""
    ids = words.ids.astype(np.uint64)
    token_labels = labels[parent_indices(words.offsets)]
    context_hashes = mix64(
        mix64(mix64(np.roll(ids, 1)) + ids) + np.roll(ids, -1)
    ) + token_labels.astype(np.uint64)
    first_idx = np.unique(context_hashes, return_index=True)[1]
    return (
        np.bincount(
            words.ids[first_idx] * 2 + token_labels[first_idx],
            minlength=2 * len(words.distinct),
        )
        .reshape(-1, 2)
        .T
    )


def _gram_counts(
    words: TokenizedTexts, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram hashes and their per-class counts, summed over the words containing them."""

    def sum_by_hash(
        hashes: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        return unique_hashes, np.array(
            [np.bincount(inverse, row) for row in counts], np.int32
        )

    partial_counts = (
        sum_by_hash(hashes, word_counts[:, word_ids])
        for hashes, word_ids in words.grams()
    )
    return sum_by_hash(*map(np.hstack, zip(*partial_counts)))


def _select_features(
    counts: np.ndarray, class_totals: np.ndarray, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the features to embed and the strength of their association with the toxic class.

    Selects the most frequent features and the most discriminative ones by G-test. Rare features stay
    out of the vocabulary, since the network would use them to memorise its training documents.
    """
    expected = counts.sum(axis=0) * (class_totals / class_totals.sum())[:, None]
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    clean_rate, toxic_rate = counts / class_totals[:, None] + 1 / class_totals.min()
    association = np.where(
        g_statistic >= settings.min_evidence, np.log(toxic_rate / clean_rate) - 1, 0
    ).clip(min=0)
    discriminative = np.argsort(-g_statistic * association, kind="stable")[
        : np.count_nonzero(association)
    ][: settings.telling_features]
    selected = np.union1d(
        discriminative,
        np.argsort(-counts.sum(axis=0), kind="stable")[: settings.common_features],
    )
    return selected, association[selected]


def _initialize_network(
    words: TokenizedTexts, labels: np.ndarray, settings: ToxicitySettings
) -> ToxicityModel:
    """Build vocabularies and initial weights. Embeddings start from class association, so few labels are needed."""
    rng = np.random.default_rng(settings.seed)
    word_counts = _context_counts(words, labels)
    grams, gram_counts = _gram_counts(words, word_counts)
    selected_words, word_association = _select_features(
        word_counts, word_counts.sum(axis=1), settings
    )
    selected_grams, gram_association = _select_features(
        gram_counts, word_counts.sum(axis=1), settings
    )
    weights = initial_weights(2 * settings.embedding, settings.hidden, rng)
    for name, association in {
        "words": np.append(word_association, 0),
        "grams": gram_association / len(GRAM_SIZES),
    }.items():
        noise = rng.standard_normal((len(association), settings.embedding))
        weights[name] = (0.3 * association[:, None] + 0.01 * noise).astype(np.float32)
    return ToxicityModel(
        settings,
        words.distinct.take(selected_words),
        pa.array(grams[selected_grams]),
        weights,
    )


def fit_network(
    texts: pa.Array, labels: np.ndarray, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit the network on texts labelled 0 or 1.

    Each pass scores all texts to find their most toxic passages. Clean texts are then sampled mostly by error
    (hard negative mining). Toxic texts are sampled uniformly, since false negatives are often label noise.
    """
    words = TokenizedTexts(texts)
    targets = labels[np.diff(words.offsets) > 0]
    if len(np.unique(targets)) < 2:
        LOG.warning(
            "no toxicity model was fitted: the sample lacks toxic or clean texts"
        )
        return ToxicityModel(
            settings, words.distinct[:0], pa.array([], pa.uint64()), None
        )

    model = _initialize_network(words, labels, settings)
    passages = Passages(words, model)
    optimizer = Adam(model.weights)
    rng = np.random.default_rng(settings.seed)
    lr_schedule = np.linspace(
        settings.learning_rate,
        0,
        settings.passes * settings.steps_per_pass,
        endpoint=False,
    )
    for pass_schedule in np.split(lr_schedule, settings.passes):
        top_passages, scores = passages.worst(model.weights)
        sampling_weights = np.where(targets == 0, scores + MIN_SAMPLING_WEIGHT, 1)
        sampling_weights /= np.bincount(targets, sampling_weights)[targets]
        for learning_rate in pass_schedule.tolist():
            batch_idx = rng.choice(
                len(targets),
                settings.batch,
                p=sampling_weights / sampling_weights.sum(),
            )
            gradients = passages.gradients(
                model.weights,
                top_passages[batch_idx],
                targets[batch_idx],
                settings.dropout,
                rng,
            )
            optimizer.step(gradients, learning_rate)
    return model


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit on a bounded sample of the documents for which ``labels`` has ``toxic`` 0 or 1.

    Other labels and null ids are ignored, and a document with conflicting labels is treated as toxic.
    If either class has no examples, a warning is logged and the model scores everything 0.
    """
    doc_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    sample = sample_texts(docs, doc_labels, settings.max_rows, settings.max_bytes)
    model = fit_network(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), settings
    )
    release_memory()
    return model


def _score_texts(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    return transform_column(
        texts,
        "text",
        lambda: model.score,
        "score double, n_windows long",
        SCORING_CHUNK_BYTES,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, its ``score`` from 0 to 1, and the ``n_windows`` that cover its full text.

    A text that is null or contains no words has no windows and scores 0. Rows are scored independently, so
    null ids and duplicate rows are preserved, and empty input gives empty output. Other columns are ignored.
    """
    return _score_texts(docs.select(doc_id(), sanitized_text()), model)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``score_toxicity`` score is below the threshold, preserving all columns."""
    scored_df = _score_texts(docs.select(*document_key(), sanitized_text()), model)
    return anti_join_documents(
        docs,
        materialize(
            scored_df.filter(col("score") >= threshold)
            .select(*DOC_KEY_COLUMNS)
            .distinct()
        ),
    )
