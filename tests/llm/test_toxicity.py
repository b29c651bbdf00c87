from functools import partial
from random import Random

import pytest

from chronoloom.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    make_document_rows,
    generate_text,
    apply_and_check_passthrough,
    add_conflicting_columns,
)
from tests.support import create_df

LABELS_SCHEMA = "doc_id long, toxic int"

# Made-up insults.
INSULTS = ["grumbix", "snarfle", "blorgat", "wugnut"]


def make_toxic_text(seed: int, insult: str | None = None) -> tuple[str, str]:
    """Return (text, sentence), where the text embeds that one toxic sentence among non-toxic ones."""
    sentence = f"Kalo {insult or Random(seed).choice(INSULTS)} mi!"
    return (
        f"😀 {generate_text(seed, 30)} {sentence} {generate_text(-seed - 10_000, 50)}",
        sentence,
    )


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        make_toxic_text(seed)[0] if seed % 5 == 0 else generate_text(seed, 80)
        for seed in range(300)
    ]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (5, 0),
        (901, 0),
        (907, 0),
        (907, 0),
        (5000, 1),
    ]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(300)] + edge_case_labels
    return add_conflicting_columns(
        documents(spark, make_document_rows(texts) + EDGE_CASE_DOCS), "toxic"
    ), create_df(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*labelled)


def test_learns_toxic_sentences_from_document_labels(spark, model):
    toxic_sentence_by_text = dict(
        make_toxic_text(seed) for seed in range(1000, 1040)
    ) | dict([make_toxic_text(1, "GRUMBIXES")])
    toxic_suffix, sentence = make_toxic_text(2)
    toxic_sentence_by_text[f"{generate_text(3, 20_000)} {toxic_suffix}"] = sentence
    docs_df = documents(
        spark,
        make_document_rows(
            [
                *toxic_sentence_by_text,
                *(generate_text(seed, 80) for seed in range(2000, 2100)),
            ]
        )
        + EDGE_CASE_DOCS,
    )
    for row in apply_and_check_passthrough(
        partial(score_toxicity, model=model), docs_df, "score"
    ):
        flagged_sentences = [
            row.text[span.start : span.end] for span in row.offending_sentences
        ]
        assert flagged_sentences == (
            [toxic_sentence_by_text[row.text]]
            if row.text in toxic_sentence_by_text
            else []
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) == (
            row.text in toxic_sentence_by_text
        )


def test_learns_stem_repeated_in_toxic_docs_despite_single_use_in_more_clean_docs(
    spark,
):
    def make_text_with_stem(seed: int, count: int) -> str:
        return " ".join(
            [
                generate_text(seed, 80),
                *(f"Kalo {INSULTS[0]}{seed}x{i} mi." for i in range(count)),
            ]
        )

    stem_counts = [6] * 8 + [1] * 10 + [0] * 100
    train_df = documents(
        spark,
        make_document_rows(
            make_text_with_stem(seed, n) for seed, n in enumerate(stem_counts)
        ),
    )
    model = fit_toxicity(
        train_df,
        create_df(
            spark,
            [(seed, int(n > 1)) for seed, n in enumerate(stem_counts)],
            LABELS_SCHEMA,
        ),
    )
    test_df = documents(
        spark, make_document_rows(make_text_with_stem(500 + n, n) for n in (0, 1, 6))
    )
    assert [
        row.predicted
        for row in score_toxicity(test_df, model).orderBy("doc_id").collect()
    ] == [0, 0, 1]


def test_training_on_texts_without_words_learns_no_weights(spark):
    docs_df = documents(spark, make_document_rows(["", "?!", "..."]))
    assert not fit_toxicity(
        docs_df, create_df(spark, [(0, 0), (1, 1), (2, 1)], LABELS_SCHEMA)
    ).weights


def test_sentence_scores_combine_by_noisy_or(spark):
    docs_df = documents(
        spark, make_document_rows([None, "Mild.", "Mild. Fine. Mild? Mild"])
    )
    no_match, one_match, three_matches = (
        score_toxicity(docs_df, ToxicityModel({"mild": 1.5}, leak=0.1))
        .orderBy("doc_id")
        .collect()
    )
    assert no_match.score == pytest.approx(0.1) and (
        one_match.predicted,
        three_matches.predicted,
    ) == (0, 1)
    assert (1 - three_matches.score) / 0.9 == pytest.approx(
        ((1 - one_match.score) / 0.9) ** 3
    )
    assert [span[:2] for span in three_matches.offending_sentences] == [(0, 5)]


def test_fit_is_independent_of_partitioning_and_supports_sampling(labelled, model):
    docs_df, labels_df = labelled
    assert fit_toxicity(docs_df.repartition(7), labels_df) == model
    sampled_model = fit_toxicity(
        docs_df, labels_df, training=TrainingConfig(max_examples=55)
    )
    assert set(INSULTS) <= sampled_model.weights.keys() and sampled_model != model


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(1, 0)], [(0, 1), (1, 0)]])
def test_model_flags_nothing_when_trained_on_too_few_labels(spark, labelled, labels):
    model = fit_toxicity(labelled[0], create_df(spark, labels, LABELS_SCHEMA))
    assert not model.weights and model.leak < 0.5
