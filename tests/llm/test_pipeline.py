import random
from collections import Counter

import pytest

import corpus_pipeline
from ebbtide.operators.frames import create_local_dataframe
from ebbtide.runtime import stage
from tests.llm.corpora import (
    with_conflicting_columns,
    apply_random_edits,
    generate_text,
)
from tests.support import collect_by_key, collect_records

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(random.Random(0), 25)


@pytest.fixture
def folder(spark, tmp_path):
    create_local_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_changes_only_targeted_documents(spark, folder):
    rng = random.Random(1)
    texts = [generate_text(rng, 100) for _ in range(200)]
    texts += [
        "too short",
        texts[0],
        apply_random_edits(rng, texts[1], 1),
        f"{generate_text(rng, 300)} {BENCHMARK_ITEM}",
    ]
    # Fake password used to test secret redaction.
    texts.append(f"{generate_text(rng, 30)} passwd=k3Zq81Lw")
    rows = [
        (n, text, "en", "small" if n % 5 == 0 else "large", len(text))
        for n, text in enumerate(texts)
    ]
    docs = create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")

    results = [collect_by_key(docs, "doc_id")]
    for _, run_stage in corpus_pipeline.STAGES:
        docs = stage(run_stage(spark, docs, folder))
        results.append(collect_by_key(docs, "doc_id"))
    changed_ids = [
        {n for n, row in before.items() if after.get(n) != row}
        for before, after in zip(results, results[1:])
    ]
    assert changed_ids[:4] == [{200}, {201, 202}, {203}, {204}]
    redacted = results[4][204]
    assert redacted["text"].endswith(" passwd=[SECRET]") and redacted["n_chars"] == len(
        redacted["text"]
    )
    sampled_counts = Counter(row["source"] for row in results[5].values())
    assert (
        sampled_counts["small"] / 40 > 0.65
        and 0.3 < sampled_counts["large"] / 160 < 0.55
    )
    assert collect_by_key(corpus_pipeline.run(spark, folder), "doc_id") == results[5]


@pytest.mark.parametrize(
    ("number", "survivors"), [(0, {3}), (1, {4}), (2, {5}), (3, {5}), (4, {0, 1, 2, 3})]
)
def test_each_stage_handles_edge_case_inputs(spark, folder, number, survivors):
    rng = random.Random(2)
    rows = [
        (None,) * 5,
        (1, "", "en", "a", 0),
        *[(2, generate_text(rng, 30), None, None, None)] * 2,
    ]
    rows.append((None, generate_text(rng, 50_000), "en", "b", 7))
    docs, (_, run_stage) = (
        create_local_dataframe(spark, rows, DOCUMENT_SCHEMA),
        corpus_pipeline.STAGES[number],
    )
    result = run_stage(
        spark, with_conflicting_columns(docs, "kept", "topic", "sampled"), folder
    )
    output_counts = Counter(tuple(row.values()) for row in collect_records(result))
    assert (
        result.dtypes == docs.dtypes
        and output_counts <= Counter(rows)
        and output_counts.total() in survivors
    )
    assert (
        run_stage(
            spark, create_local_dataframe(spark, [], DOCUMENT_SCHEMA), folder
        ).count()
        == 0
    )
