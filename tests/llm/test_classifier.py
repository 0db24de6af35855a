import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from siftwell.llm.classifier import (
    ClassifierConfig,
    _iter_feature_bags,
    _softmax,
    train_classifier,
)
from siftwell.llm.queries import quality_scores, read_table
from tests.llm.support import DIALECTS, collect_by_key, make_text
from tests.support import data_folder

SMALL_SETTINGS = ClassifierConfig(buckets=2**14, examples_per_task=30, min_steps=1500)


def test_unseen_words_are_classified_by_their_subwords(documents, frame):
    dialects = sorted(DIALECTS) * 30
    texts = [make_text(i, 30, DIALECTS[dialect]) for i, dialect in enumerate(dialects)]
    texts[-1] = make_text(1, 300_000, DIALECTS[dialects[-1]])
    edge_case_labels = [(0, dialects[0]), (1, None), (None, "x"), (999, "x")]
    labels = frame(
        [*enumerate(dialects[:60]), *edge_case_labels], "doc_id long, y string"
    )
    model = train_classifier(documents(texts), labels, "y", settings=SMALL_SETTINGS)
    assert model.classes == sorted(DIALECTS)
    predictions = collect_by_key(model.predict(documents(texts)))
    assert [
        model.classes[np.argmax(predictions[i].posterior)] for i in range(60, 90)
    ] == dialects[60:]

    for i, (buckets, weights) in enumerate(
        _iter_feature_bags(pa.array(texts[:5]), SMALL_SETTINGS)
    ):
        expected_posterior = _softmax(
            weights @ model.embeddings[buckets] @ model.output + model.bias
        )
        assert predictions[i].posterior == pytest.approx(expected_posterior, abs=1e-4)


def test_predicts_uniform_posterior_without_training_examples(frame):
    schema = "doc_id long, text string, posterior string, label int"
    df = frame(
        [
            (None, None, "old", 1),
            (1, "", None, None),
            (2, "a b", "old", 7),
            (2, "a b", "old", 7),
        ],
        schema,
    )
    model = train_classifier(df, df, "label", classes=[0, 1], settings=SMALL_SETTINGS)
    result = [
        (row.doc_id, row.label, row.n_words, row.posterior)
        for row in model.predict(df.coalesce(1)).collect()
    ]
    assert result == [
        (None, 1, 0, [0.5, 0.5]),
        (1, None, 0, [0.5, 0.5]),
        *[(2, 7, 2, [0.5, 0.5])] * 2,
    ]
    assert model.predict(df.limit(1)).count() == 1
    assert model.predict(frame([], schema)).collect() == []


def test_held_out_accuracy_on_the_labelled_corpus(spark):
    folder = data_folder("sf0.01")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality"))
    rows = quality_scores(spark, folder).join(labels, "doc_id", "left").collect()
    assert len(rows) == read_table(spark, folder, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == row.quality
                for row in rows
                if row.held_out and row.quality is not None
            ]
        )
        > 0.95
    )
