import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ebbtide.llm.quality import fit_beta_prior, with_host_verdicts, with_quality_signals
from ebbtide.operators.frames import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    with_conflicting_columns,
    make_docs,
    generate_text,
    make_docs_with_source,
    split_words,
)
from tests.support import collect_by_key, collect_records


def plain_signals(text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_quality_signals_match_reference(spark):
    rng = random.Random(1)
    fragments, weights = ["a ", "b ", "\n", "\r", "#", "é\t"], [9, 9, 2, 1, 1, 1]
    random_texts = [
        "".join(rng.choices(fragments, weights, k=size)) for size in range(0, 400, 5)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a " * 8,
        "a " * 9,
        "x\n \n \nx\nx \nx",
        generate_text(rng, 60_000, 4),
        "la " * 50_000,
    ]
    signals = collect_by_key(
        with_quality_signals(make_docs(spark, enumerate(texts))), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        expected = plain_signals(text)
        assert {name: signals[doc_id][name] for name in expected} == expected


def test_document_exactly_at_threshold_passes(spark):
    rng = random.Random(2)
    repeated_phrase = generate_text(rng, 15)
    texts = [
        generate_text(rng, 19),
        generate_text(rng, 20),
        *(
            f"{repeated_phrase} {generate_text(rng, n)} {repeated_phrase}"
            for n in (69, 70)
        ),
    ]
    texts += [generate_text(rng, 40) + "#" * n for n in (11, 10)]
    texts += [generate_text(rng, 30) + "\nsame" * n for n in (4, 3)]
    signals = collect_by_key(
        with_quality_signals(make_docs(spark, enumerate(texts))), "doc_id"
    )
    assert [signals[doc_id]["failed"] for doc_id in range(8)] == [True, False] * 4


def test_only_hosts_with_enough_evidence_are_blocked(spark, either_join):
    rng = random.Random(3)
    hosts = {f"fine{n}": (60, 3 + n % 7) for n in range(40)} | {
        "spam": (80, 70),
        "tiny": (3, 2),
        None: (30, 28),
    }
    rows = [
        ("" if n < n_failed else generate_text(rng, 25), host)
        for host, (n_docs, n_failed) in hosts.items()
        for n in range(n_docs)
    ]
    docs = make_docs_with_source(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    verdicts = collect_records(with_host_verdicts(with_quality_signals(docs)))

    assert {row["source"] for row in verdicts if row["host_blocked"]} == {"spam"}
    assert all(
        row["kept"] == (bool(row["text"]) and row["source"] != "spam")
        for row in verdicts
    )
    rates = {row["source"]: row["host_failure_rate"] for row in verdicts}
    assert rates[None] is None and 0.13 < rates["tiny"] < 0.5 < rates["spam"] < 70 / 80


def test_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(4)
    doc_counts = [rng.randrange(1, 200) for _ in range(4000)]
    rates = [rng.betavariate(3, 12) for _ in doc_counts]
    hosts = [
        (n_docs, sum(rng.random() < rate for _ in range(n_docs)))
        for n_docs, rate in zip(doc_counts, rates)
    ]
    assert fit_beta_prior(
        create_local_dataframe(spark, hosts, "n_docs long, n_failed long")
    ) == pytest.approx((3, 12), rel=0.1)


@pytest.mark.parametrize("hosts", [[(10, 5)], [(1, 0), (1, 1)]])
def test_beta_prior_is_uniform_when_variance_cannot_be_estimated(spark, hosts):
    assert fit_beta_prior(
        create_local_dataframe(spark, hosts, "n_docs long, n_failed long")
    ) == (1.0, 1.0)


def test_handles_edge_case_inputs(spark):
    valid_text = generate_text(random.Random(5), 30)
    docs = with_conflicting_columns(
        make_docs_with_source(
            spark, [(1, valid_text, "a"), (1, valid_text, "a"), (None, None, None)]
        ),
        "n_words",
        "kept",
    )
    verdicts = collect_records(with_host_verdicts(with_quality_signals(docs)))
    assert sorted((row["n_words"], row["kept"]) for row in verdicts) == [
        (0, False),
        (30, True),
        (30, True),
    ]
    assert_extra_columns_preserved(verdicts)
    assert (
        with_host_verdicts(with_quality_signals(docs.filter(F.lit(False)))).count() == 0
    )
