import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from skyledger.llm.arrays import log_softmax
from skyledger.llm.ftrl import FtrlOptimiser, fit_temperature
from skyledger.llm.language_id import (
    filter_by_language_score,
    predict_language,
    train_language_model,
)
from tests.llm.corpus import collect_multiset, documents

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "ka": "ka ki ro mu ta ne",
    "sh": "sch ung ei ta ne ach",
    "zh": "жи ло ва ст ро",
    "ou": "ou é ro ne aux",
}


def sentence(lang, seed, num_words=12):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, sentence(lang, i), lang)
        for lang in SYLLABLES
        for i in range(900 if lang == "ka" else 60)
    ]
    rows += [
        (None, None, "xx"),
        (1, "123", "yy"),
        (2, "no label", None),
        *[rows[0]] * 500,
    ]
    return train_language_model(documents(spark, rows, SCHEMA), sample_per_language=100)


def test_classifies_held_out_texts_despite_class_imbalance(model):
    assert model.languages == sorted(SYLLABLES)
    held_out = [
        (lang, sentence(lang, seed, 6).upper())
        for lang in SYLLABLES
        for seed in range(5000, 5100)
    ]
    predictions = [(lang, *model.predict(text)) for lang, text in held_out]
    assert np.mean([lang == predicted for lang, predicted, _ in predictions]) >= 0.98
    assert np.mean([score for *_, score in predictions]) >= 0.9


def test_handles_edge_case_and_long_texts(spark, model):
    long_text = f"{sentence('ka', 1, 3)} {sentence('zh', 2, 200_000)}"
    rows = [
        (1, None, "ka"),
        (2, "", None),
        (3, "12 + 😀", "ka"),
        (4, long_text, "ka"),
        (4, long_text, "ka"),
    ]
    docs_df = documents(spark, rows, SCHEMA)
    predictions_df = docs_df.select(
        "doc_id", predict_language(col("text"), model)["lang_pred"].alias("lang_pred")
    )
    assert collect_multiset(predictions_df, "doc_id", "lang_pred") == {
        (1, "und"): 1,
        (2, "und"): 1,
        (3, "und"): 1,
        (4, "zh"): 2,
    }
    assert collect_multiset(
        filter_by_language_score(docs_df, model), "doc_id", "score"
    ) == {(4, "extra"): 2}


def test_training_on_empty_and_single_row_input(spark):
    assert train_language_model(documents(spark, [], SCHEMA)).predict("text") == (
        "und",
        0.0,
    )
    assert train_language_model(documents(spark, [(1, "a", "aa")], SCHEMA)).predict(
        "text"
    ) == ("aa", 1.0)


def test_l1_penalty_zeroes_uninformative_features():
    examples = [
        (np.array([i % 2, 2 + i // 2]), np.array([1, 0.1], np.float32), i % 2)
        for i in range(200)
    ]
    optimiser = FtrlOptimiser(l1=0.2)
    weights = optimiser.weights(*optimiser.fit(examples, features=102, classes=2))
    assert weights[0, 0] > 0 > weights[1, 0] and not weights[2:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3)) * 2
    labels = np.array(
        [
            rng.choice(3, p=probabilities)
            for probabilities in np.exp(log_softmax(logits))
        ]
    )
    assert fit_temperature(logits * 4, labels) == pytest.approx(4, rel=0.1)
