import pytest

from tallygrid.llm.defaults import read_table
from tallygrid.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tallygrid.llm.queries import hierarchical_language_id
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted,
    documents,
    generate_text,
    with_conflicting_columns,
)


def labelled(spark, first_seed, docs_per_language, num_words):
    languages = list(SYLLABLES) * docs_per_language
    return documents(
        spark,
        [
            generate_text(first_seed + n, num_words, lang)
            for n, lang in enumerate(languages)
        ],
        lang=languages,
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_docs = documents(
        spark, [None, "123", "text"], ids=[None, 1, 1], lang=["it", "pt", None]
    )
    return train_language_model(
        with_conflicting_columns(labelled(spark, 0, 60, 80).union(invalid_docs)),
        sample_size=40,
    )


def test_distinguishes_languages_within_families(spark, model):
    families = {
        family: list(classifier.classes)
        for family, classifier in model.languages.items()
    }
    assert families == {"germanic": ["de", "en", "nl"], "romance": ["es", "fr"]}
    assert model.languages["germanic"].weights.shape[1] == 3
    test_docs = labelled(spark, 1000, 40, 8)
    predictions = collect_sorted(identify_languages(test_docs, model))
    assert [row["lang_pred"] for row in predictions] == [
        row["lang"] for row in collect_sorted(test_docs)
    ]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = hierarchical_language_id(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    is_correct = [
        row.lang_pred == row.lang for row in predictions.filter("held_out").collect()
    ]
    assert len(is_correct) > 150 and sum(is_correct) >= 0.98 * len(is_correct)


def test_handles_edge_case_texts_and_long_text_starting_in_another_language(
    spark, model
):
    long_text = f"{generate_text(1, 5000, 'fr')} {generate_text(2, 200_000, 'de')}"
    *edge_case_rows, long_row = collect_sorted(
        identify_languages(documents(spark, [*EDGE_CASE_TEXTS, long_text]), model)
    )
    assert long_row["lang_pred"] == "de"
    for text, row in zip(EDGE_CASE_TEXTS, edge_case_rows):
        has_letter = any(map(str.isalpha, text or ""))
        assert (row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1) == has_letter
        assert (row["lang_pred"] == "und" and row["score"] == 0) != has_letter


def test_filter_drops_unknown_scripts_and_preserves_columns(spark, model):
    texts = [generate_text(1, 30)] * 3 + ["Совсем другой язык и алфавит", "42", None]
    docs = with_conflicting_columns(documents(spark, texts, ids=[1, 1, None, 2, 3, 4]))
    filtered = filter_by_language_score(docs, model)
    assert filtered.columns == docs.columns
    assert [row["doc_id"] for row in collect_sorted(filtered)] == [1, 1, None]


def test_handles_single_language_empty_model_and_empty_input(spark, model):
    docs = documents(spark, ["some words", "7"], lang=["xx", "xx"])
    assert [
        row["lang_pred"]
        for row in collect_sorted(identify_languages(docs, train_language_model(docs)))
    ] == ["xx", "und"]
    empty_model = train_language_model(documents(spark, [], lang=[]))
    assert [
        row["lang_pred"]
        for row in collect_sorted(identify_languages(docs, empty_model))
    ] == ["und", "und"]
    assert [
        row["doc_id"]
        for row in collect_sorted(filter_by_language_score(docs, empty_model))
    ] == [0]
    assert identify_languages(documents(spark, []), model).count() == 0


def test_training_does_not_parallelize_local_lists(spark, monkeypatch):
    docs = labelled(spark, 0, 3, 20)
    monkeypatch.setattr(
        type(spark.sparkContext),
        "parallelize",
        lambda *_: pytest.fail("a list was pickled"),
    )
    assert set(train_language_model(docs).languages) == {"germanic", "romance"}
