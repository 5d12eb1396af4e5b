"""Tests for the toxicity classifier. All sentences are synthetic, and the insults are invented placeholder words."""

import random

import pyarrow as pa
import pytest

from starloom.llm.toxicity import IdentityTermAugmenter, ToxicityTrainer
from tests.llm.texts import documents, labels, generate_text, with_conflicting_columns

INSULTS = ("grolx", "snarp", "wretchle")


def score_texts(model, *texts):
    return model.probabilities(pa.array(texts)).to_pylist()


@pytest.fixture(scope="module")
def skewed(spark):
    """Return biased documents and labels in which one identity group is rarely mentioned without an insult."""
    rng = random.Random(0)
    texts = []
    toxicity_labels = []
    for seed in range(900):
        is_toxic = seed % 4 == 0
        group = (
            "deaf"
            if rng.random() < (0.9 if is_toxic else 0.002)
            else rng.choice(["young", "elderly"])
        )
        word = (
            rng.choice(INSULTS) + rng.choice(["", "ish", "ing"])
            if is_toxic
            else "friendly"
        )
        if seed % 12 == 0:
            word = f"{seed}q"  # An insult too rare to learn, which pushes the model to rely on the identity term.
        texts.append(
            f"{generate_text(20, seed)}. My {group} neighbour is {word}. {generate_text(10, -seed)}"
        )
        toxicity_labels.append(int(is_toxic))
    return documents(spark, texts), labels(spark, toxicity_labels)


@pytest.fixture(scope="module")
def model(skewed):
    return ToxicityTrainer().fit(*skewed)


def test_counterfactuals_remove_false_positives_on_neutral_mentions(skewed, model):
    neutral = "The deaf teacher sang."
    control = "The young teacher sang."
    insult = "The young teacher is snarp."
    assert score_texts(ToxicityTrainer(fairness=0).fit(*skewed), neutral)[0] > 0.3
    scores = score_texts(model, neutral, control, insult)
    assert (
        scores[0] == pytest.approx(scores[1], abs=0.01) and scores[0] < 0.3 < scores[2]
    )


def test_model_scores_full_text_and_generalises_to_unseen_word_forms(model):
    long_text = generate_text(200_000, "long")
    clean_score, toxic_score, unseen_score = score_texts(
        model, long_text, f"{long_text} GROLX!", "such wretchledom"
    )
    assert clean_score < 0.3 < min(toxic_score, unseen_score)


def test_only_sentences_with_identity_terms_are_augmented():
    augmenter = IdentityTermAugmenter([("cat", "dog"), ("he", "she")], copies=1)
    assert list(augmenter.counterfactuals(["The catalogue. He fed a Cat!"])) == [
        (" he fed a cat", " she fed a dog")
    ]


def test_scoring_and_filtering_handle_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [None, "", "snarp", "snarp"], doc_id=[None, 1, 2, 2]), "score"
    )
    scores = [row.score for row in model.score(docs).orderBy("doc_id").collect()]
    assert scores[0] == scores[1] < 0.3 < scores[2] == scores[3]
    filtered_df = model.remove_toxic(docs, 0.3)
    assert filtered_df.columns == docs.columns and [
        row.score for row in filtered_df.collect()
    ] == ["extra", "extra"]
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize("values", [[], [0, 0, None]])
def test_model_trained_without_toxic_examples_scores_below_threshold(spark, values):
    docs = with_conflicting_columns(
        documents(spark, ["a", None, "b", "b"], doc_id=[0, 1, 1, None])
    )
    assert (
        0
        < score_texts(ToxicityTrainer().fit(docs, labels(spark, values)), "anything")[0]
        < 0.3
    )
