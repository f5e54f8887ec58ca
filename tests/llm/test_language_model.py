import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbtide.llm.automaton import BackoffAutomaton, Ngrams, Smoothing
from ebbtide.llm.language_model import score_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_docs,
    lower_words,
    generate_text,
)
from tests.support import collect_by_key, collect_records


def reference_scores(texts, is_held_out, order, smoothing=Smoothing()):
    """Yield expected scores by applying the smoothing formula directly to each token, without the automaton."""
    sequences = [("<start >", *lower_words(text), "<end >") for text in texts]
    counts = Counter(
        tokens[start : start + size]
        for doc_id, tokens in enumerate(sequences)
        if not is_held_out(doc_id)
        for size in range(1, order + 1)
        for start in range(len(tokens) - size + 1)
    )
    unigram_counts = [
        count
        for ngram, count in counts.items()
        if len(ngram) == 1 and ngram != ("<start >",)
    ]
    n_tokens = sum(unigram_counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.1) / (n_tokens + 0.1 * (len(unigram_counts) + 1))
        prior = smoothing.strength * max(counts[ngram[:-1]], 1) ** smoothing.growth
        return (counts[ngram] + prior * probability(ngram[1:])) / (
            counts[ngram[:-1]] + prior
        )

    for tokens in sequences:
        ngrams = [
            tokens[max(end - order, 0) : end] for end in range(2, len(tokens) + 1)
        ]
        yield {
            "n_tokens": len(ngrams),
            "n_known": sum(counts[ngram[-1:]] > 0 for ngram in ngrams),
            "train_tokens": n_tokens,
            "base_score": sum(math.log10(probability(ngram[-1:])) for ngram in ngrams),
            "score": sum(math.log10(probability(ngram)) for ngram in ngrams),
        }


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 1 << 20), (3, 1 << 20), (4, 5000)]
)
def test_automaton_scores_match_reference(spark, either_route, order, block_bytes):
    rng = random.Random(1)
    texts = [
        generate_text(rng, rng.randrange(600), rng.choice([3, 30, 30_000]))
        for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "W1 w1 É é",
        generate_text(rng, 255, 3),
        generate_text(rng, 256, 3),
        generate_text(rng, 40_000, 10),
        texts[1],
    ]
    scores = score_documents(
        make_docs(spark, enumerate(texts)),
        F.col("doc_id") % 4 == 0,
        order,
        block_bytes=block_bytes,
    )
    actual = collect_by_key(scores, "doc_id")
    for doc_id, expected in enumerate(
        reference_scores(texts, lambda doc_id: doc_id % 4 == 0, order)
    ):
        assert {name: actual[doc_id][name] for name in expected} == pytest.approx(
            expected, rel=1e-10
        )


def test_transition_probabilities_sum_to_one_for_each_state():
    # N-gram counts for the cyclic text "a a b a b", plus one out-of-vocabulary word.
    unigrams = Ngrams(
        np.array([3, 2, 0]), np.arange(3), np.zeros(3, int), np.zeros(3, int)
    )
    bigrams = Ngrams(
        np.array([1, 2, 2]),
        np.array([0, 1, 0]),
        np.array([0, 0, 1]),
        np.array([0, 1, 0]),
    )
    automaton = BackoffAutomaton(
        [unigrams, bigrams], Smoothing(strength=1), n_tokens=5, n_distinct=2
    )
    for state in range(3):
        assert (
            10 ** automaton.step(np.full(3, state), np.arange(3))[1]
        ).sum() == pytest.approx(1)


def test_fluent_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(2)
    walks = [np.cumsum(rng.choices([1, 2, 3], k=200)) % 50 for _ in range(300)]
    texts = [
        " ".join(map(str, walk))
        for walk in [walks[0], rng.sample(list(walks[0]), 200), *walks[1:]]
    ]
    scores = collect_by_key(
        score_documents(make_docs(spark, enumerate(texts)), F.col("doc_id") < 2),
        "doc_id",
    )
    fluent, shuffled = scores[0], scores[1]
    assert fluent["base_score"] == pytest.approx(shuffled["base_score"])
    assert shuffled["score"] < fluent["base_score"] < fluent["score"]
    assert fluent["perplexity"] < shuffled["perplexity"] / 3


def test_handles_edge_case_inputs(spark):
    docs = with_conflicting_columns(
        make_docs(spark, [(1, "a b"), (1, "a b"), (None, None)]), "held_out", "score"
    )
    scores = collect_records(score_documents(docs, F.col("doc_id") > 5))
    assert sorted(
        (row["n_tokens"], row["train_tokens"], row["held_out"]) for row in scores
    ) == [
        (1, 7, False),
        (3, 7, False),
        (3, 7, False),
    ]
    assert {
        (row["score"], row["n_known"])
        for row in collect_records(score_documents(docs, F.lit(True)))
    } == {(0, 0)}
    assert score_documents(make_docs(spark, [])).count() == 0
