import random
import re

import numpy as np
import pytest

from ebbtide.llm.substring_dedup import SubstringDedupConfig, deduplicate_substrings
from ebbtide.llm.suffix_sort import sort_suffixes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_docs,
    apply_random_edits,
    generate_text,
)
from tests.support import collect_by_key, collect_records


def brute_force_dedup(rows, min_length):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        results[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "removed": [
                {"start": match.start(), "end": match.end()}
                for match in re.finditer(b"\1+", duplicate_mask)
            ],
            "kept": bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        }
    return results


@pytest.mark.parametrize(
    "repeats",
    [
        SubstringDedupConfig(),
        SubstringDedupConfig(100, max_anchor_group=5, block_bytes=9000),
        SubstringDedupConfig(13, 40, 30_000),
        SubstringDedupConfig(2, 1000, 50_000),
    ],
)
def test_substring_dedup_matches_brute_force(spark, either_route, repeats):
    rng = random.Random(1)
    passage = generate_text(rng, 80)
    line = generate_text(rng, 11)
    thue_morse = "".join("ab"[bin(n).count("1") % 2] for n in range(3000))
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 99,
        "a" * 100,
        "a" * 5000,
        "é\N{GRINNING FACE}" * 200,
        "\0" * 150,
        thue_morse,
    ]
    texts += [passage] * 10
    texts += [
        f"{generate_text(rng, 20)}|{passage[rng.randrange(90) :][:size]}|{generate_text(rng, 5)}"
        for size in range(95, 160)
    ]
    texts += [
        f"{generate_text(rng, 30, 3)} {line} {generate_text(rng, 30, 3)}"
        for _ in range(60)
    ]
    texts += [apply_random_edits(rng, passage, 3) for _ in range(30)] + [
        passage[:100] + passage[200:300]
    ]
    texts += [f"{generate_text(rng, 15_000)} {passage}", passage[:60], passage[60:120]]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert collect_by_key(
        deduplicate_substrings(make_docs(spark, rows), repeats), "doc_id"
    ) == brute_force_dedup(rows, repeats.length)


def test_suffixes_are_sorted_within_their_groups():
    rng = np.random.default_rng(2)
    suffixes = rng.integers(0, 2, (3000, 21), np.uint8)
    groups = np.sort(rng.geometric(0.1, 3000))
    order, lcp_lengths = sort_suffixes(suffixes, groups)
    assert list(order) == sorted(
        range(3000), key=lambda n: (groups[n], suffixes[n].tobytes())
    )
    for rank in range(1, 3000):
        a, b = order[rank - 1 : rank + 1]
        assert lcp_lengths[rank] == (
            np.cumprod(suffixes[a] == suffixes[b]).sum()
            if groups[a] == groups[b]
            else -1
        )


def test_suffix_sort_detects_hash_collision_and_retries():
    suffixes = np.random.default_rng(3).integers(0, 2, (500, 16), np.uint8)
    groups = np.zeros(500)
    # With hash base 1, all strings with the same byte sum collide.
    with pytest.raises(ValueError, match="collision"):
        sort_suffixes(suffixes, groups, bases=[1])
    order, _ = sort_suffixes(suffixes, groups, bases=[1, 1_000_003])
    assert list(order) == sorted(range(500), key=lambda n: suffixes[n].tobytes())


def test_handles_edge_case_inputs(spark):
    text = generate_text(random.Random(4), 50)
    deduplicated = collect_records(
        deduplicate_substrings(
            with_conflicting_columns(
                make_docs(spark, [(None, text), (7, text), (7, text), (None, None)])
            )
        )
    )
    retained_texts = sorted(
        (str(row["doc_id"]), row["kept"].decode()) for row in deduplicated
    )
    assert retained_texts == [("7", ""), ("7", text), ("None", ""), ("None", "")]
    assert deduplicate_substrings(make_docs(spark, [])).count() == 0
