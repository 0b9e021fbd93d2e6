import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from tallygrid.llm import lm_scoring
from tallygrid.llm.lm_scoring import score_texts, train_maxent
from tallygrid.llm.maxent import MaxEntSettings
from tallygrid.llm.queries import maxent_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    tokenize_lowercase,
    generate_text,
    with_conflicting_columns,
)

END_TOKEN = " end "
SMALL_MODEL_SETTINGS = MaxEntSettings(branching=4, hash_bits=14, head_words=100)


def generate_patterned_text(seed):
    """Generate trigrams whose third word depends only on the first."""
    rng = random.Random(seed)
    return " ".join(
        f"open{n} filler{rng.randrange(8)} close{n}"
        for n in rng.choices(range(8), k=20)
    )


TRAINING_TEXTS = [
    *map(generate_patterned_text, range(400)),
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    generate_text(1, 2000),
]
TOKEN_COUNTS = Counter(
    token for text in TRAINING_TEXTS for token in [*tokenize_lowercase(text), END_TOKEN]
)


def add_one_probability(token):
    return (TOKEN_COUNTS[token] + 1) / (TOKEN_COUNTS.total() + len(TOKEN_COUNTS) + 1)


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lm_scoring, "FAN_IN", 2)
        return train_maxent(
            with_conflicting_columns(documents(spark, TRAINING_TEXTS)).repartition(9),
            SMALL_MODEL_SETTINGS,
        )


def test_base_scores_match_brute_force_for_frequent_rare_and_unseen_words(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_patterned_text(1000).upper(),
        generate_text(2, 100_000),
        "never seen",
    ]
    assert (model.tokens, model.words) == (TOKEN_COUNTS.total(), len(TOKEN_COUNTS))
    for text, row in zip(
        texts,
        collect_sorted(
            score_texts(with_conflicting_columns(documents(spark, texts)), model)
        ),
        strict=True,
    ):
        tokens = [*tokenize_lowercase(text), END_TOKEN]
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in TOKEN_COUNTS for token in tokens),
        )
        assert row["base_score"] == pytest.approx(
            sum(
                math.log10(add_one_probability(t)) * n
                for t, n in Counter(tokens).items()
            )
        )
        assert -math.inf < row["score"] < 0


@pytest.mark.parametrize("history", ["", "open3", "open3 filler1", "never seen"])
def test_next_token_probabilities_sum_to_one(model, history):
    candidates = [*TOKEN_COUNTS, "unseen"]
    tokens = model.maxent.vocabulary.tokens(
        pa.array([f"{history} {word.replace(END_TOKEN, '')}" for word in candidates])
    )
    gains = model.maxent.log10_gains(tokens)[
        tokens.text_offsets[:-1] + len(history.split())
    ]
    assert sum(
        add_one_probability(word) * 10**gain for word, gain in zip(candidates, gains)
    ) == pytest.approx(1, abs=1e-5)


def test_score_depends_on_word_order_and_skip_grams(spark, model):
    text = generate_patterned_text(1000)
    texts = [
        text,
        " ".join(reversed(text.split())),
        "open3 unseen close3",
        "open4 unseen close3",
    ]
    ordered_row, reversed_row, matching_row, mismatched_row = collect_sorted(
        score_texts(documents(spark, texts), model)
    )
    assert (
        ordered_row["score"] > 0.6 * ordered_row["base_score"]
        and reversed_row["score"] < reversed_row["base_score"]
    )
    assert matching_row["score"] > mismatched_row["score"] + 0.3


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    base_score, score = (
        maxent_scores(spark, sample_dir)
        .filter("held_out")
        .groupBy()
        .sum("base_score", "score")
        .first()
    )
    assert score > 0.99 * base_score


def test_handles_duplicate_and_null_ids_and_empty_input(spark, model):
    first, second, null_id_row = collect_sorted(
        score_texts(
            documents(spark, [generate_text(1, 50)] * 3, ids=[1, 1, None]), model
        )
    )
    assert first == pytest.approx(second) and first == pytest.approx(
        null_id_row | {"doc_id": 1}
    )
    empty_model = train_maxent(documents(spark, []), SMALL_MODEL_SETTINGS)
    assert [
        tuple(row.values())
        for row in collect_sorted(score_texts(documents(spark, ["a b"]), empty_model))
    ] == [(0, 3, 0, 0, 0)]
    assert score_texts(documents(spark, []), empty_model).count() == 0
