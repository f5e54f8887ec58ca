import random

from ebbtide.llm.decontamination import drop_contaminated, find_contamination
from ebbtide.operators.frames import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    with_conflicting_columns,
    make_docs,
    apply_random_edits,
    generate_text,
)
from tests.support import collect_records


def make_benchmark(spark, rows):
    return create_local_dataframe(spark, rows, "item_id long, text string")


def shingles(text, width):
    words = text.split()
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def test_find_contamination_matches_brute_force(spark, either_join):
    rng = random.Random(1)
    items = [
        generate_text(rng, size)
        for size in (3, 5, 9, 14, 19, 20, 29, 35, 36, 54, 67, 68, 130, 300)
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(200))} {apply_random_edits(rng, item, rng.randrange(len(item) // 100 + 2))} {generate_text(rng, 30)}"
        for item in items * 8
    ]
    texts += [
        f"{generate_text(rng, 80_000)} {items[3]}",
        " ".join(items),
        generate_text(rng, 500),
    ]
    expected = set()
    for doc_id, text in enumerate(texts):
        doc_shingles = {width: shingles(text, width) for width in (3, 5)}
        for item_id, item in enumerate(items):
            width = min(5, len(item.split()))
            item_shingles = shingles(item, width)
            if 5 * (n_shared := len(item_shingles & doc_shingles[width])) >= 4 * len(
                item_shingles
            ):
                expected.add((doc_id, item_id, n_shared))

    actual = find_contamination(
        make_docs(spark, enumerate(texts)), make_benchmark(spark, enumerate(items))
    )
    assert sorted(
        (row["doc_id"], row["item_id"], row["n_shared"])
        for row in collect_records(actual)
    ) == sorted(expected)
    assert 40 < len(expected) < len(texts)


def test_threshold_is_inclusive_and_matching_ignores_case_and_punctuation(spark):
    words = generate_text(random.Random(2), 14).split()
    texts = [" ".join(words[:12]), " ".join(words[:11]), ",\n".join(words).upper()]
    actual = find_contamination(
        make_docs(spark, enumerate(texts)),
        make_benchmark(spark, [(7, " ".join(words))]),
    )
    assert {row["doc_id"]: row["containment"] for row in collect_records(actual)} == {
        0: 0.8,
        2: 1.0,
    }


def test_handles_edge_case_inputs(spark):
    item = generate_text(random.Random(3), 20)
    benchmark = with_conflicting_columns(
        make_benchmark(spark, [(None, item), (None, item), (2, None), (3, "?!")])
    )
    docs = with_conflicting_columns(
        make_docs(
            spark,
            [
                *enumerate(EDGE_CASE_TEXTS),
                (0, item),
                (0, item),
                (None, item),
                (None, "clean"),
            ],
        )
    )
    clean_rows = collect_records(drop_contaminated(docs, benchmark))
    assert sorted(map(str, (row["text"] for row in clean_rows))) == sorted(
        map(str, [*EDGE_CASE_TEXTS, "clean"])
    )
    assert_extra_columns_preserved(clean_rows)
    assert find_contamination(docs, benchmark).count() == 2
    assert drop_contaminated(docs, make_benchmark(spark, [])).count() == docs.count()
    assert drop_contaminated(make_docs(spark, []), benchmark).count() == 0
