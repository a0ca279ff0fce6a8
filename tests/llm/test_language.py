import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from parcelwatt.llm.byte_network import ByteNetwork, split_into_windows, softmax
from parcelwatt.llm.language import fit_identifier
from tests.llm.corpus import edge_case_rows, documents
from tests.support import make_df

# Synthetic languages that share an alphabet and differ only in letter order.
SYLLABLES = {
    "aa": ["kal", "tom", "ris"],
    "bb": ["lak", "mot", "sir"],
    "cc": ["alk", "omt", "isr"],
}
LABELLED_SCHEMA = "text string, lang string"


def generate_sentence(lang: str, seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def predict_languages(spark, identifier, texts) -> dict:
    docs = documents(spark, list(enumerate(texts)))
    return {
        text: tuple(prediction)
        for text, prediction in docs.select(
            "text", identifier.predict(col("text"))
        ).collect()
    }


@pytest.fixture(scope="module")
def training_rows():
    sample_counts = {"aa": 600, "bb": 60, "cc": 6}
    rows = [
        (generate_sentence(lang, seed, 30), lang)
        for lang, n in sample_counts.items()
        for seed in range(n)
    ]
    return (
        rows
        + rows[:5]
        + [(None, "dd"), ("123", "ee"), (generate_sentence("aa", 0, 9), None)]
    )


@pytest.fixture(scope="module")
def identifier(spark, training_rows):
    return fit_identifier(
        make_df(spark, LABELLED_SCHEMA, training_rows), max_texts=90, steps=150
    )


def test_gradients_match_finite_differences():
    initial_network = ByteNetwork.random(3, np.random.default_rng(1), (2, 3), 4)
    *kernels, weights, biases = (
        param.astype(np.float64) for param in initial_network.parameters
    )
    network = ByteNetwork(kernels, weights, biases)
    labels = np.array([0, 2, 1])
    windows = split_into_windows([b"one text", b"and another", b"a third"])[0]

    def compute_loss() -> float:
        return -np.log(softmax(network.logits(windows))[np.arange(3), labels]).mean()

    for param, gradient in zip(
        network.parameters, network.gradients(windows, labels), strict=True
    ):
        delta = np.random.default_rng(2).normal(0, 1e-8, param.shape)
        loss_before = compute_loss()
        param += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_classifies_unseen_texts_in_frequent_and_rare_languages(spark, identifier):
    expected = {
        generate_sentence(lang, 1000 + n, n).upper(): lang
        for lang in SYLLABLES
        for n in range(2, 40)
    }
    predictions = predict_languages(spark, identifier, expected)
    assert identifier.languages == ("aa", "bb", "cc")
    assert {text: lang for text, (lang, _) in predictions.items()} == expected


def test_prediction_uses_full_text(spark, identifier):
    text = f"{generate_sentence('aa', 1, 20_000)} {generate_sentence('bb', 2, 90_000)}"
    assert predict_languages(spark, identifier, [text])[text][0] == "bb"


def test_texts_without_letters_are_undetermined(spark, identifier):
    for text, (lang, score) in predict_languages(
        spark, identifier, ["12 €!", "日本", *(t for _, t in edge_case_rows())]
    ).items():
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 1 / 3 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_row_order_does_not_change_the_model(spark, training_rows, identifier):
    retrained = fit_identifier(
        make_df(spark, LABELLED_SCHEMA, training_rows[::-1]).repartition(5),
        max_texts=90,
        steps=150,
    )
    assert all(
        map(np.array_equal, retrained.network.parameters, identifier.network.parameters)
    )


def test_empty_training_and_prediction_inputs(spark, identifier):
    assert predict_languages(
        spark, fit_identifier(make_df(spark, LABELLED_SCHEMA, [])), ["kal"]
    ) == {"kal": ("und", 0)}
    assert predict_languages(spark, identifier, []) == {}
