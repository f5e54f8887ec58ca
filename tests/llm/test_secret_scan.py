"""All credentials in this file are synthetic test data."""

import hashlib
import random
import re

from ebbtide.llm.queries import secret_spans
from ebbtide.llm.secret_scan import redact_secrets, with_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    with_conflicting_columns,
    make_docs_with_source,
)
from tests.support import collect_by_key, collect_records

HEX_SECRET = "9f3c07be41d2a6588c1e7b0d4a92f6e3"
ACCESS_KEY = "AKIA" + "Q7MZ3TV8K2PD9XWB"
OPAQUE_TOKEN = "zz_Qm7Xr2Lk9Vt4Bn8Ws5Hd"


def reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = [
        (assignment_pattern, re.I | re.A, 2, 6),
        (r"AKIA[A-Z0-9]+", 0, 0, 20),
        (r"[0-9a-f]+", 0, 0, 24),
    ]
    spans = sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, flags, group, min_length) in enumerate(detectors)
        for match in re.finditer(pattern, text or "", flags)
        if len(match[group]) >= min_length
    )
    return [
        f"{('assign', 'access', 'hex')[kind]}:{start}:{end}"
        for start, kind, end in spans
    ]


def test_spans_match_reference_regex_search(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "Token",
        "api_key",
        "APIKEY",
        "passwd",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "ab",
        "\N{GRINNING FACE}",
        "é",
        "AKIA",
    ]
    fragments += [
        HEX_SECRET,
        HEX_SECRET[:23],
        ACCESS_KEY,
        ACCESS_KEY[:19],
        "secret=ab",
        "to\N{KELVIN SIGN}en=",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(200)),
        f"é token={HEX_SECRET} " * 20_000,
    ]
    make_docs_with_source(
        spark, [(n, text, "a") for n, text in enumerate(texts)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_key(secret_spans(spark, str(tmp_path)), "doc_id")
    for doc_id, text in enumerate(texts):
        expected, row = reference_spans(text), actual[doc_id]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert set(expected) <= set(row["spans"].split(","))
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)


def test_owner_count_distinguishes_examples_from_live_secrets(spark, either_join):
    rows = [(f"see {ACCESS_KEY}", f"owner{n % 4}") for n in range(8)]
    rows += [(f"use {HEX_SECRET}", "one")] * 30 + [("password=changeme", "one")]
    rows += [(f"x {OPAQUE_TOKEN} y", "one"), ("db://me:Xk29vLq0@place", "one")]
    rows += [(OPAQUE_TOKEN[::-1], f"owner{n}") for n in range(5)]
    actual = collect_by_key(
        with_secrets(
            make_docs_with_source(spark, [(n, *row) for n, row in enumerate(rows)])
        ),
        "doc_id",
    )

    def summarize_secrets(doc_id):
        return [
            (s["kind"], s["verdict"], s["n_owners"], s["n_repositories"])
            for s in actual[doc_id]["secrets"]
        ]

    assert summarize_secrets(0) == [("access", "example", 4, 8)]
    assert summarize_secrets(8) == [("hex", "live", 1, 30)]
    assert summarize_secrets(38) == [("assign", "weak", 1, 1)]
    assert summarize_secrets(39) == [("opaque", "live", 1, 1)]
    assert summarize_secrets(40) == [("login", "live", 1, 1)]
    assert summarize_secrets(41) == []


def test_redacts_only_private_secrets(spark, either_join):
    key_body = "Qm7Xr2Lk9Vt4Bn8W\ns5HdZp1Cy6Fg3Ju0\nAe+Ki/OoTq4Nw7Rb\n"
    cases = {
        f'é token = "{HEX_SECRET}" end': 'é token = "[SECRET]" end',
        f"é {HEX_SECRET}" * 20_000: "é [SECRET]" * 20_000,
        f"{HEX_SECRET}\n{HEX_SECRET}": "[SECRET]\n[SECRET]",
        f"secret=x{HEX_SECRET}z.{HEX_SECRET} \N{GRINNING FACE}": "secret=[SECRET] \N{GRINNING FACE}",
        f"TEST PRIVATE KEY-----\n{key_body}-----END": "TEST PRIVATE KEY-----\n[SECRET]-----END",
    } | {
        text: text
        for text in [*EDGE_CASE_TEXTS, *(f"{n}: {ACCESS_KEY}" for n in range(6))]
    }
    docs = make_docs_with_source(
        spark, [(n, text, f"owner{n}") for n, text in enumerate(cases)]
    )
    redacted = collect_by_key(redact_secrets(docs), "doc_id")
    assert [redacted[n]["text"] for n in range(len(cases))] == list(cases.values())


def test_handles_edge_case_inputs(spark):
    rows = [
        (1, f"a {HEX_SECRET}", None),
        (1, f"a {HEX_SECRET}", None),
        (1, "clean", "s"),
        (None, f"bb {HEX_SECRET}", "s"),
    ]
    redacted = collect_records(
        redact_secrets(with_conflicting_columns(make_docs_with_source(spark, rows)))
    )
    assert sorted(row["text"] for row in redacted) == [
        "a [SECRET]",
        "a [SECRET]",
        "bb [SECRET]",
        "clean",
    ]
    assert_extra_columns_preserved(redacted)
    assert redact_secrets(make_docs_with_source(spark, [])).count() == 0
