import math
import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from presstally.llm import queries
from presstally.llm.quality import fit_quality_model, filter_by_quality
from presstally.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.helpers import CONFLICTING_COLUMNS, random_text, collect_sorted, table

LABELS_SCHEMA = "doc_id long, quality int"
STATISTICS_SCHEMA = "doc_id long, statistics array<double>"


def test_holdout_set_meets_per_class_recall_targets(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    scored = (
        queries.document_quality(spark, sample_dir)
        .join(labels, "doc_id", "left")
        .collect()
    )
    for row in scored:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for quality, min_recall in ((1, 0.97), (0, 0.85)):
        predictions = [
            row.predicted for row in scored if row.held_out and row.quality == quality
        ]
        assert predictions.count(quality) / len(predictions) >= min_recall


def test_holdout_labels_do_not_leak_into_training(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    labels = queries.read_table(spark, sample_dir, "labels").select("doc_id", "quality")
    flipped_labels = [
        (doc_id, quality ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, quality in labels.collect()
    ]
    _, model = queries.learn_quality(docs, labels)
    _, flipped_model = queries.learn_quality(
        docs, table(spark, flipped_labels, LABELS_SCHEMA)
    )
    assert np.allclose(model.bad.factor, flipped_model.bad.factor)
    assert np.allclose(model.good.mean, flipped_model.good.mean)


def test_scores_match_reference_qda_posterior(spark):
    rng = np.random.default_rng(1)
    num_features = len(STATISTICS)
    features = rng.normal(size=(300, num_features)) @ rng.normal(
        size=(num_features, num_features)
    )
    features[:100] = 1.3 * features[:100] + 0.3
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(300)]
    ignored_labels = [labels[0], (None, 1), (5, None), (6, 7), (999, 0)]
    features_df = table(spark, enumerate(features.tolist()), STATISTICS_SCHEMA)
    model = fit_quality_model(
        features_df, table(spark, labels + ignored_labels, LABELS_SCHEMA), shrinkage=0.2
    )
    densities = []
    for samples in (features[:100], features[100:]):
        weight = 0.8 * len(samples) / (len(samples) + 2)
        covariance = weight * np.cov(samples.T, bias=True) + (1 - weight) * np.diag(
            features.var(0) + 1e-4
        )
        centred = features - samples.mean(axis=0)
        mahalanobis_sq = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        densities.append(
            (len(samples) + 1)
            * np.exp(-mahalanobis_sq / 2)
            / np.linalg.det(covariance) ** 0.5
        )
    assert np.allclose(model.probability(features), densities[1] / sum(densities))


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    feature_rows = [(doc_id, [float(doc_id)] * len(STATISTICS)) for doc_id in (1, 2)]
    model = fit_quality_model(
        table(spark, feature_rows, STATISTICS_SCHEMA),
        table(spark, labels, LABELS_SCHEMA),
    )
    assert model.probability(
        np.array([row for _, row in feature_rows])
    ) == pytest.approx(score)


def test_filter_drops_low_quality_documents_and_preserves_columns(
    spark, with_clashing_columns
):
    rng = random.Random(2)
    good_texts = [random_text(rng, rng.randint(3, 40)) for _ in range(90)]
    # Synthetic low-quality text: all caps, excess symbols and a single repeated word.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " ### "),
        lambda text: "buy " * len(text),
    ]
    bad_texts = [corruptions[i % 3](random_text(rng)) for i in range(45)]
    labels = table(
        spark, [(doc_id, int(doc_id < 90)) for doc_id in range(135)], LABELS_SCHEMA
    )
    _, model = queries.learn_quality(
        table(spark, enumerate(good_texts + bad_texts)), labels
    )

    unseen_good = [
        (1, random_text(rng)),
        (2, random_text(rng, 20_000)),
        (None, random_text(rng)),
    ]
    unseen_good.insert(0, unseen_good[0])
    unseen_bad = [(9, corrupt(random_text(rng))) for corrupt in corruptions]
    filtered = filter_by_quality(
        with_clashing_columns(table(spark, unseen_good + unseen_bad)), model
    )
    assert collect_sorted(filtered) == [
        (*row, *CONFLICTING_COLUMNS) for row in unseen_good
    ]
    assert filter_by_quality(table(spark, [(1, None), (2, "")]), model).count() in (
        0,
        2,
    )
    assert filter_by_quality(table(spark, []), model).count() == 0


@given(st.binary(max_size=60) | st.text(" \naB.#", max_size=60).map(str.encode))
def test_statistics_are_always_finite(text):
    values = text_statistics(text)
    assert len(values) == len(STATISTICS) and all(map(math.isfinite, values))
