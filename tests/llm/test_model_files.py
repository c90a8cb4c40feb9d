import numpy as np
import pytest
from pyspark.errors import AnalysisException

from coterie.llm.importance import (
    HashedNgramFeatures,
    fit_importance,
    add_importance_weights,
)
from coterie.llm.languages import fit_language_model, identify_languages
from coterie.llm.model_files import (
    load_importance_model,
    load_language_model,
    save_importance_model,
    save_language_model,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import document_frame, generate_text

# Synthetic test sentences, keyed by language code.
SENTENCES = {"de": "der Hund schläft", "en": "the dog sleeps", "ru": "собака спит"}


def test_language_models_round_trip_and_merge_on_load(spark, tmp_path):
    docs = spark.createDataFrame(
        SENTENCES.items(), "lang string, text string"
    ).coalesce(1)
    for name, predicate in {
        "a": "lang = 'en'",
        "b": "lang <> 'en'",
        "none": "false",
    }.items():
        save_language_model(
            spark, fit_language_model(docs.filter(predicate)), f"{tmp_path}/{name}"
        )
    assert load_language_model(spark, f"{tmp_path}/none").languages == []

    fitted = fit_language_model(docs)
    loaded = load_language_model(spark, f"{tmp_path}/*")
    assert all(map(np.array_equal, fitted[:3], loaded[:3]))
    predictions = collect_sorted_rows(
        identify_languages(docs, loaded), "lang_pred", "text"
    )
    assert dict(predictions) == SENTENCES

    save_language_model(spark, fitted, f"{tmp_path}/again")
    with pytest.raises(ValueError, match="twice"):
        load_language_model(spark, f"{tmp_path}/*")


def test_importance_model_round_trips_and_rejects_overwrite(spark, tmp_path):
    docs = document_frame(spark, [(n, generate_text(50, n)) for n in range(9)])
    path = f"{tmp_path}/model"
    fitted = fit_importance(
        docs, docs.filter("doc_id < 2"), HashedNgramFeatures(3, 101)
    )
    save_importance_model(spark, fitted, path)
    with pytest.raises(AnalysisException, match="already exists"):
        save_importance_model(spark, fitted, path)

    loaded = load_importance_model(spark, path)
    assert loaded.features == fitted.features and np.array_equal(
        loaded.gains, fitted.gains
    )
    assert collect_sorted_rows(
        add_importance_weights(docs, loaded)
    ) == collect_sorted_rows(add_importance_weights(docs, fitted))
