"""Test language identification accuracy on held-out data."""

import zlib

import pytest

from shoptally.llm import language, queries
from tests.compare import assert_same_rows, create_df, collect_rows
from tests.llm.corpora import documents, text, with_clashing_columns

LABELLED_DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
LANGUAGES = ("de", "en", "es", "fr", "nl")


def generate_labelled_rows(count):
    return [
        (i, text(i, 5 + i % 80, LANGUAGES[i % 5]), LANGUAGES[i % 5])
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, None, "en"),
        (1, "12 + 3", "xx"),
        (2, text(0, 9), None),
        *[(3, text(1, 30), "en")] * 200,
    ]
    return language.fit(
        with_clashing_columns(
            create_df(
                spark,
                generate_labelled_rows(600) + edge_case_rows,
                LABELLED_DOCUMENTS_SCHEMA,
            )
        ),
        sample_per_language=40,
    )


def test_fits_classifiers_between_and_within_language_families(model):
    assert model.families == (("de", "en", "nl"), ("es", "fr"))
    within_family_pairs = {
        (("de",), ("en",)),
        (("de",), ("nl",)),
        (("en",), ("nl",)),
        (("es",), ("fr",)),
    }
    assert set(model.machines) == {model.families, *within_family_pairs}


def test_predicts_language_of_unseen_texts(model):
    for lang in LANGUAGES:
        predictions = [
            model.predict(text(f"unseen{seed}", 12, lang).title()) for seed in range(50)
        ]
        assert all(
            predicted == lang and 0.2 < score <= 1 for predicted, score in predictions
        )


def test_prediction_uses_full_text(model):
    assert model.predict(f"{text(0, 2_000, 'fr')} {text(0, 200_000, 'de')}")[0] == "de"


def test_predicts_and_filters_edge_case_texts(spark, model):
    rows = [
        (0, None),
        (1, ""),
        (2, "12 € 😀 _"),
        (3, "καλημέρα κόσμε"),
        *[(None, text(1, 20, "es"))] * 2,
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    predictions = dict(
        collect_rows(
            docs_df.select("doc_id", language.predict_language(model, docs_df["text"]))
        )
    )
    assert [predictions[doc_id] for doc_id in range(3)] == [
        {"lang": "und", "score": 0.0}
    ] * 3
    assert predictions[3]["lang"] in LANGUAGES

    filtered_df = language.filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_rows(filtered_df.select("doc_id")) == [(None,), (None,)]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "aa", "xx")], ("xx", 1.0))]
)
def test_fit_handles_fewer_than_two_languages(spark, rows, expected):
    assert (
        language.fit(create_df(spark, rows, LABELLED_DOCUMENTS_SCHEMA)).predict(
            "some text"
        )
        == expected
    )


def test_predictions_are_independent_of_held_out_labels_and_row_order(spark, tmp_path):
    def fit_and_predict(dir_name, rows):
        create_df(spark, rows, LABELLED_DOCUMENTS_SCHEMA).repartition(3).write.parquet(
            str(tmp_path / dir_name / "documents.parquet")
        )
        return collect_rows(queries.document_languages(spark, str(tmp_path / dir_name)))

    rows = generate_labelled_rows(150)
    held_out_ids = {
        doc_id for doc_id, _, _ in rows if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    mislabelled_rows = [
        (doc_id, content, "zz" if doc_id in held_out_ids else lang)
        for doc_id, content, lang in rows
    ]
    predictions = fit_and_predict("true", rows)
    assert {row[0] for row in predictions if row[1]} == held_out_ids
    assert_same_rows(fit_and_predict("falsified", mislabelled_rows[::-1]), predictions)


def test_held_out_accuracy_on_sample(spark, archives):
    predictions_df = queries.document_languages(spark, archives["medium"]).filter(
        "held_out"
    )
    docs_df = queries.table(spark, archives["medium"], "documents")
    pairs = collect_rows(
        predictions_df.join(docs_df, "doc_id").select("lang", "lang_pred")
    )
    assert (
        sum(label == predicted for label, predicted in pairs) >= 0.98 * len(pairs) > 200
    )
