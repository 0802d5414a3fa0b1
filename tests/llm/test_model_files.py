from dataclasses import asdict

import numpy as np
import pytest

from tests.helpers import SPARK_EXCEPTIONS
from tests.llm.texts import generate_text
from tillcast.llm.chat_transcripts import TranscriptModel
from tillcast.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_language,
)
from tillcast.llm.model_files import read_model, write_model
from tillcast.llm.quality_classifier import AdditiveModel
from tillcast.llm.quality_rules import Forest
from tillcast.session import create_local_dataframe


def round_trip_model(spark, model, folder):
    path = f"{folder}/{type(model).__name__}.json"
    write_model(spark, model, path)
    loaded_model = read_model(spark, type(model), path)
    np.testing.assert_equal(asdict(loaded_model), asdict(model))
    return loaded_model


def test_quality_model_predictions_are_unchanged_after_round_trip(spark, tmp_path):
    features = np.random.default_rng(0).normal(size=(200, 3))
    labels = (features[:, 0] * features[:, 1] > 0).astype(float)
    for model in (
        AdditiveModel.fit(features, labels, cycles=3),
        Forest.fit(features, labels, np.zeros(3), n_trees=5),
    ):
        assert np.array_equal(
            round_trip_model(spark, model, tmp_path).predict(features),
            model.predict(features),
        )


def test_saved_language_model_labels_unseen_documents(spark, tmp_path):
    rows = [
        (generate_text(seed, 40, alphabet), alphabet)
        for seed in range(12)
        for alphabet in ("abc", "xyz")
    ]
    train_df, test_df = (
        create_local_dataframe(spark, split, "text string, lang string")
        for split in (rows[:20], rows[20:])
    )
    model = round_trip_model(spark, fit_language_model(train_df), tmp_path)
    assert [row.lang_pred for row in identify_language(test_df, model).collect()] == [
        "abc",
        "xyz",
    ] * 2


def test_rejects_overwrite_and_model_type_mismatch(spark, tmp_path):
    model = round_trip_model(spark, TranscriptModel.from_counts(), tmp_path)
    path = f"{tmp_path}/TranscriptModel.json"
    with pytest.raises(SPARK_EXCEPTIONS):
        write_model(spark, model, path)
    with pytest.raises(ValueError, match="not LanguageModel"):
        read_model(spark, LanguageModel, path)
