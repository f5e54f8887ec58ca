import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from ebbtide.llm import jaccard_join
from ebbtide.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    similarity_groups,
)
from ebbtide.llm.prefixes import prefix_signatures
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    with_conflicting_columns,
    make_docs,
    apply_random_edits,
    lower_words,
    generate_text,
)
from tests.support import collect_by_key, collect_records


def brute_force_jaccard_join(texts, join):
    shingle_sets = []
    for words in map(lower_words, texts):
        starts = range(max(len(words) - join.width + 1, 1 if words else 0))
        shingle_sets.append(
            {tuple(words[start : start + join.width]) for start in starts}
        )
    components, link_counts = list(range(len(texts))), Counter()
    for a, b in combinations(range(len(texts)), 2):
        if shingle_sets[a] and len(
            shingle_sets[a] & shingle_sets[b]
        ) >= join.share * len(shingle_sets[a] | shingle_sets[b]):
            link_counts.update([a, b])
            low, high = sorted([components[a], components[b]])
            components = [
                low if component == high else component for component in components
            ]
    return [
        {
            "n_shingles": len(shingle_sets[n]),
            "component_id": components[n],
            "n_links": link_counts[n],
        }
        for n in range(len(texts))
    ]


def make_mixed_corpus():
    rng = random.Random(1)
    base_text = generate_text(rng, 150)
    edit_chain = [generate_text(rng, 120)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "One\ntwo",
        "É",
        "é",
        *edit_chain,
        *[base_text] * 30,
    ]
    texts += [
        apply_random_edits(rng, base_text, rng.randrange(1, 5)) for _ in range(120)
    ]
    texts += [
        f"{generate_text(rng, rng.randrange(1, 40))} {base_text}" for _ in range(30)
    ]
    texts += [
        generate_text(rng, rng.randrange(1, 60), vocabulary=2) for _ in range(100)
    ]
    texts += [generate_text(rng, 50) for _ in range(30)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("count_links", [True, False])
@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(3, 0.9),
        JaccardJoin(class_limits=(2, 8), slice_shingles=8000, block_bytes=20_000),
    ],
)
def test_groups_and_link_counts_match_brute_force(spark, join, count_links):
    texts = make_mixed_corpus()
    actual = collect_by_key(
        similarity_groups(make_docs(spark, enumerate(texts)), join, count_links),
        "doc_id",
    )
    columns = ["n_shingles", "component_id", "n_links"][: 2 + count_links]
    for doc_id, expected in enumerate(brute_force_jaccard_join(texts, join)):
        assert [actual[doc_id][name] for name in columns] == [
            expected[name] for name in columns
        ]


def test_keeps_one_document_per_group_without_broadcast(spark, large_tables):
    texts = make_mixed_corpus()
    join = JaccardJoin(slice_shingles=8000)
    deduplicated = collect_by_key(
        drop_near_duplicates(make_docs(spark, enumerate(texts)), join), "doc_id"
    )
    assert deduplicated.keys() == {
        row["component_id"] for row in brute_force_jaccard_join(texts, join)
    }


def test_links_within_and_between_cliques_are_counted_once(spark, either_join):
    rng = random.Random(5)
    join = JaccardJoin(3, 0.9, slice_shingles=8000)
    first = generate_text(rng, 400)
    second = apply_random_edits(rng, first, 4)
    texts = [
        first,
        second,
        *(
            apply_random_edits(rng, rng.choice([first, second]), rng.randrange(1, 7))
            for _ in range(250)
        ),
    ]
    texts += texts[:20]
    actual = collect_by_key(
        similarity_groups(make_docs(spark, enumerate(texts)), join), "doc_id"
    )
    for doc_id, expected in enumerate(brute_force_jaccard_join(texts, join)):
        assert {name: actual[doc_id][name] for name in expected} == expected


def test_near_duplicates_are_counted_without_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(6)
    original_verify = jaccard_join._verify_cells
    unresolved_counts = []

    def verify_spy(members, *args):
        unresolved_counts.append(members.filter("NOT settled").count())
        return original_verify(members, *args)

    monkeypatch.setattr(jaccard_join, "_verify_cells", verify_spy)
    base_text = generate_text(rng, 300)
    texts = [base_text, *(apply_random_edits(rng, base_text, 1) for _ in range(1500))]
    groups = similarity_groups(make_docs(spark, enumerate(texts)), JaccardJoin(3, 0.9))
    assert Counter(
        (row["component_id"], row["n_links"]) for row in collect_records(groups)
    ) == {(0, 1500): 1501}
    assert unresolved_counts == [0]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9, 1.0])
def test_sets_close_to_same_pivot_are_always_linked(threshold):
    join = JaccardJoin(threshold=threshold)
    for pivot_size in range(1, 60):
        edits = [
            (removed, added)
            for removed in range(pivot_size)
            for added in range(pivot_size)
        ]
        close_edits = [
            (n_removed, n_added)
            for n_removed, n_added in edits
            if join.is_close(
                pivot_size - n_removed, pivot_size - n_removed + n_added, pivot_size
            )
        ]
        assert (0, 0) in close_edits
        removed, added = np.array(close_edits).T
        sizes = pivot_size - removed + added
        assert join.links(
            pivot_size - removed[:, None] - removed, sizes[:, None], sizes
        ).all()


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(2)
    words = generate_text(rng, 22).split()
    long_text = generate_text(rng, 100_000)
    texts = [
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[3:]),
        long_text,
        apply_random_edits(rng, long_text, 500),
    ]
    texts.append(f"{long_text} {generate_text(rng, 12_000)}")
    actual = collect_by_key(
        similarity_groups(make_docs(spark, enumerate(texts)), JaccardJoin(3, 0.9)),
        "doc_id",
    )
    assert [actual[n]["component_id"] for n in range(6)] == [0, 0, 2, 3, 3, 5]


@pytest.mark.parametrize(
    "threshold",
    [Fraction(1, 5), Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)],
)
def test_sets_at_threshold_always_share_a_signature(threshold):
    rng = np.random.default_rng(3)
    for _ in range(1500):
        size = int(rng.integers(1, 140))
        tokens, frequencies = np.sort(
            rng.integers(-(2**63), 2**63 - 1, size)
        ), rng.choice([2, 50, 900], size)
        frequencies = np.maximum(frequencies, rng.choice([2, 50, 900]))
        removal_order = (
            np.argsort(frequencies, kind="stable")
            if rng.random() < 0.5
            else rng.permutation(size)
        )
        removed_indices = removal_order[: int(size * (1 - threshold))]
        split_mask = rng.random(len(removed_indices)) < rng.choice([0, 0.5])
        a, b = (
            np.delete(np.arange(size), removed_indices[mask])
            for mask in (split_mask, ~split_mask)
        )
        signatures_a, signatures_b = (
            prefix_signatures(tokens[indices], frequencies[indices], threshold)
            for indices in (a, b)
        )
        assert set(signatures_a) & set(signatures_b)


def test_single_shared_frequent_token_produces_no_candidate_pair():
    rng = np.random.default_rng(4)
    shared_token = -(2**63) + 1
    first, second = (
        np.sort([shared_token, *rng.integers(-(2**62), 2**62, 99)]) for _ in range(2)
    )
    for frequency, is_candidate in [(5, True), (100, False), (1000, False)]:
        a, b = (
            set(prefix_signatures(tokens, np.full(100, frequency), Fraction(9, 10)))
            for tokens in (first, second)
        )
        assert bool(a & b) == is_candidate


def test_handles_edge_case_inputs(spark):
    text_a, text_b, text_c = (
        generate_text(random.Random(seed), 40) for seed in range(3)
    )
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (9, text_a),
        (9, text_b),
        (None, text_c),
        (None, text_c),
        (1, None),
        (1, ""),
    ]
    docs = with_conflicting_columns(make_docs(spark, rows))
    deduplicated = collect_records(drop_near_duplicates(docs))
    assert Counter((row["doc_id"], row["text"]) for row in deduplicated) == Counter(
        [rows[0], rows[4], rows[5], *rows[-2:]]
    )
    assert_extra_columns_preserved(deduplicated)
    groups = Counter(
        (row["component_id"], row["n_links"])
        for row in collect_records(similarity_groups(docs))
    )
    assert groups == {(5, 3): 4, (9, 0): 1, (None, 1): 2, (1, 0): 2}
    assert drop_near_duplicates(make_docs(spark, [])).count() == 0
