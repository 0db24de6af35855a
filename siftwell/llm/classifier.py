"""A fastText-style text classifier using subword embeddings (Joulin et al., 2016; Bojanowski et al., 2017).

Words, word bigrams and character n-grams are hashed into buckets, each with a learned embedding. A text is
represented by the mean of its embeddings, which a softmax layer maps to class probabilities.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.llm import arrays
from siftwell.llm.frames import (
    BATCH_BYTES,
    column,
    with_arrow_columns,
    checkpoint_and_cleanup,
)

_MODEL_SCHEMA = "examples long, parameters array<float>"


@dataclass(frozen=True)
class ClassifierConfig:
    """Model size and training hyperparameters."""

    buckets: int = 2**18
    dimensions: int = 8
    char_ngrams: tuple[int, ...] = (2, 3, 4)
    # Small training sets run for extra epochs to reach at least min_steps updates.
    epochs: int = 3
    min_steps: int = 3_000
    # Each bucket receives only about 1/1000 of a text's gradient, so embeddings need a much higher learning rate.
    embedding_rate: float = 100
    output_rate: float = 0.05
    # Maximum number of labelled texts to train on, sampled uniformly by key hash.
    max_examples: int = 12_000
    # Approximate number of texts per task. Tasks run SGD from the same initial parameters and their models are averaged.
    examples_per_task: int = 2_000


class _Features(NamedTuple):
    """Hashed features for a batch of texts. Word and character n-gram buckets are stored once per distinct word."""

    subwords: np.ndarray
    subword_offsets: np.ndarray
    words: np.ndarray
    word_pairs: np.ndarray
    word_offsets: np.ndarray


def _extract_features(texts: pa.Array, settings: ClassifierConfig) -> _Features:
    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * settings.buckets >> 32).view(np.int64)

    data, text_offsets = arrays.byte_view(texts)
    _, word_sizes, word_offsets = arrays.find_words(data, text_offsets)
    encoded = arrays.from_byte_view(
        data[~arrays.is_space(data)], arrays.sizes_to_offsets(word_sizes)
    ).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    vocab_bytes, vocab_offsets = arrays.byte_view(encoded.dictionary)
    word_hashes = arrays.hash_slices(
        vocab_bytes, vocab_offsets[:-1], np.diff(vocab_offsets)
    )

    # Pad each word with spaces so that its n-grams capture the word boundaries.
    padded_vocab = (
        np.insert(vocab_bytes, vocab_offsets, 0x20).tobytes().decode(errors="replace")
    )
    code_points = np.frombuffer(padded_vocab.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    boundaries = np.flatnonzero(code_points == 0x20)
    ngram_counts = {
        n: np.maximum(np.diff(boundaries) + 2 - n, 0) for n in settings.char_ngrams
    }
    subword_offsets = arrays.sizes_to_offsets(
        sum(ngram_counts.values(), np.ones(len(word_hashes), np.int64))
    )
    subwords = np.empty(subword_offsets[-1], np.int64)
    subwords[subword_offsets[:-1]] = to_buckets(word_hashes)
    write_offsets = subword_offsets[:-1] + 1
    ngram_hashes = np.zeros(len(code_points) + 1, np.uint64)
    for n in range(1, max(ngram_counts, default=0) + 1):
        ngram_hashes = arrays.mix64(ngram_hashes[:-1] + code_points[n - 1 :])
        if n in ngram_counts:
            subwords[arrays.concat_ranges(write_offsets, ngram_counts[n])] = to_buckets(
                ngram_hashes[arrays.concat_ranges(boundaries[:-1], ngram_counts[n])]
            )
            write_offsets += ngram_counts[n]

    current_hashes = word_hashes[word_ids]
    next_hashes = np.roll(current_hashes, -1)
    next_hashes[word_offsets[1:][np.diff(word_offsets) > 0] - 1] = 0
    # All repeated-word bigrams share one bucket, since repetition is the same signal regardless of the word.
    bigram_hashes = arrays.mix64(
        (arrays.mix64(current_hashes) + next_hashes) * (current_hashes != next_hashes)
    )
    return _Features(
        subwords, subword_offsets, word_ids, to_buckets(bigram_hashes), word_offsets
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class SubwordClassifier:
    """A trained classifier. Its size depends only on the settings and the number of classes, not on the corpus."""

    classes: list
    settings: ClassifierConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def predict(self, documents_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Score each full text and replace it with ``n_words`` and ``posterior`` (probabilities in ``classes`` order).

        Null text is treated as empty, and empty text is scored from the bias alone. Rows are scored independently, so
        duplicates are kept and empty input gives empty output. The new columns overwrite any with the same names.
        Other columns pass through unchanged, including nulls.
        """
        # Mean pooling and the output layer are both linear, so precompute each bucket's contribution to each logit.
        bucket_logits_bc = documents_df.sparkSession.sparkContext.broadcast(
            self.output.T @ self.embeddings.T
        )
        settings, bias = self.settings, self.bias

        def predict_batch(texts: pa.Array) -> list:
            features = _extract_features(texts, settings)
            feature_counts = arrays.sums(
                np.diff(features.subword_offsets)[features.words] + 1,
                features.word_offsets,
            )
            logit_sums = np.zeros((len(texts), len(bias)))
            for class_idx, bucket_logits in enumerate(bucket_logits_bc.value):
                word_logits = arrays.sums(
                    bucket_logits[features.subwords], features.subword_offsets
                )
                logit_sums[:, class_idx] = arrays.sums(
                    word_logits[features.words] + bucket_logits[features.word_pairs],
                    features.word_offsets,
                )
            posteriors = _softmax(
                logit_sums / np.maximum(feature_counts, 1)[:, None] + bias
            )
            return [
                np.diff(features.word_offsets),
                arrays.matrix_to_list_array(posteriors),
            ]

        input_col = column(text_col).cast("string")
        return with_arrow_columns(
            documents_df,
            input_col,
            predict_batch,
            "n_words long, posterior array<double>",
            [text_col],
            2 * BATCH_BYTES,
        )


def _iter_feature_bags(
    texts: pa.Array, settings: ClassifierConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    for chunk in arrays.iter_chunk_slices(arrays.byte_view(texts)[1], BATCH_BYTES):
        features = _extract_features(texts[chunk], settings)
        subword_counts = np.diff(features.subword_offsets)
        for start, end in pairwise(features.word_offsets):
            word_ids = features.words[start:end]
            subwords = features.subwords[
                arrays.concat_ranges(
                    features.subword_offsets[word_ids], subword_counts[word_ids]
                )
            ]
            feature_ids = np.concatenate(
                [subwords, features.word_pairs[start:end]]
            ).astype(np.int32)
            buckets, counts = np.unique(feature_ids, return_counts=True)
            yield buckets, (counts / max(len(feature_ids), 1)).astype(np.float32)


def _unpack_parameters(
    parameters: np.ndarray, settings: ClassifierConfig, n_classes: int
) -> list[np.ndarray]:
    """Split a flat parameter vector into views of the embeddings, output weights and bias."""
    split_points = np.cumsum([settings.buckets, n_classes]) * settings.dimensions
    embeddings, output_weights, bias = np.split(parameters, split_points)
    return [
        embeddings.reshape(settings.buckets, -1),
        output_weights.reshape(settings.dimensions, n_classes),
        bias,
    ]


def _init_parameters(settings: ClassifierConfig, n_classes: int) -> np.ndarray:
    parameters = np.zeros(
        (settings.buckets + n_classes) * settings.dimensions + n_classes, np.float32
    )
    _, output_weights, _ = _unpack_parameters(parameters, settings, n_classes)
    output_weights[:] = np.random.default_rng(0).normal(
        0, settings.dimensions**-0.5, output_weights.shape
    )
    return parameters


def _train_sgd(
    settings: ClassifierConfig, n_classes: int, examples: pa.Table
) -> pa.Table:
    """Minimize cross-entropy loss with per-example SGD, decaying the learning rate linearly to zero."""
    examples = examples.sort_by(
        [(name, "ascending") for name in ("draw", "label", "text")]
    )
    feature_bags = list(_iter_feature_bags(examples["text"].combine_chunks(), settings))
    labels = examples["label"].to_numpy()
    parameters = _init_parameters(settings, n_classes)
    embeddings, output_weights, bias = _unpack_parameters(
        parameters, settings, n_classes
    )
    rng = np.random.default_rng(0)
    epochs = max(settings.epochs, math.ceil(settings.min_steps / len(feature_bags)))
    example_order = np.concatenate(
        [rng.permutation(len(feature_bags)) for _ in range(epochs)]
    )
    for decay, example_idx in zip(
        np.linspace(1, 0, len(example_order), endpoint=False).tolist(), example_order
    ):
        buckets, frequencies = feature_bags[example_idx]
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ vectors
        logit_grad = _softmax(mean_embedding @ output_weights + bias)
        logit_grad[labels[example_idx]] -= 1
        embeddings[buckets] = vectors - np.outer(
            frequencies, decay * settings.embedding_rate * (output_weights @ logit_grad)
        )
        # A very short text's mean embedding can have a large norm, so scale the update to keep the output layer stable.
        output_weights -= np.outer(
            mean_embedding / (1 + mean_embedding @ mean_embedding),
            decay * settings.output_rate * logit_grad,
        )
        bias -= decay * settings.output_rate * logit_grad
    return pa.table(
        {
            "examples": [len(feature_bags)],
            "parameters": arrays.matrix_to_list_array(parameters[None]),
        }
    )


def _average_models(models: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average the per-task model parameters, weighted by example count."""
    weighted_sum, total_examples = 0, 0
    for batch in models:
        for n_examples, parameters in zip(
            batch["examples"].to_pylist(), batch["parameters"]
        ):
            weighted_sum = weighted_sum + n_examples * parameters.values.to_numpy()
            total_examples = total_examples + n_examples
    yield pa.record_batch(
        {
            "examples": [total_examples],
            "parameters": arrays.matrix_to_list_array(
                weighted_sum[None] / total_examples
            ),
        }
    )


def train_classifier(
    documents_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    classes: list | None = None,
    settings: ClassifierConfig = ClassifierConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> SubwordClassifier:
    """Train a classifier to predict ``label_col`` from full document text, joining labels to documents on ``key_col``.

    Text is the only model input. ``classes`` lists the labels to predict and defaults to all labels in the sample.
    Rows with any other label, a null label or key, or no matching document are ignored. Label rows are deduplicated,
    and null text is treated as empty. With no training examples, the model predicts a uniform distribution.
    """
    texts_df = documents_df.select(
        column(key_col).alias("key"), column(text_col).cast("string").alias("text")
    )
    labelled_df = labels_df.select(
        column(key_col).alias("key"), column(label_col).alias("label")
    ).dropna()
    if classes is not None:
        labelled_df = labelled_df.filter(F.col("label").isin(classes))
    labelled_df = (
        labelled_df.join(texts_df.select("key"), "key", "semi")
        .distinct()
        .withColumn("draw", F.xxhash64("key"))
    )
    sample_df = checkpoint_and_cleanup(
        labelled_df.orderBy("draw", "key", "label").limit(settings.max_examples)
    )
    label_counts = dict(sample_df.groupBy("label").count().collect())
    classes = sorted(label_counts) if classes is None else list(classes)
    if not label_counts:
        initial_parameters = _init_parameters(settings, len(classes))
        return SubwordClassifier(
            classes,
            settings,
            *_unpack_parameters(initial_parameters, settings, len(classes)),
        )

    def train_local_model(examples: pa.Table) -> pa.Table:
        return _train_sgd(settings, len(classes), examples)

    n_tasks = math.ceil(sum(label_counts.values()) / settings.examples_per_task)
    examples_df = texts_df.join(F.broadcast(sample_df), "key").select(
        F.pmod("draw", F.lit(n_tasks)).cast("int").alias("task"),
        (F.array_position(F.lit(classes), F.col("label")) - 1).alias("label"),
        "draw",
        "text",
    )
    models_df = checkpoint_and_cleanup(
        examples_df.repartitionById(n_tasks, "task")
        .groupBy("task")
        .applyInArrow(train_local_model, _MODEL_SCHEMA)
    )
    mean_parameters = (
        models_df.coalesce(1)
        .mapInArrow(_average_models, _MODEL_SCHEMA)
        .toArrow()["parameters"][0]
        .values.to_numpy()
    )
    return SubwordClassifier(
        classes, settings, *_unpack_parameters(mean_parameters, settings, len(classes))
    )
