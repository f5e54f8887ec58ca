import random
import re

import numpy as np
import pytest

from ebbtide.llm.bloom_cascade import BloomCascade
from ebbtide.llm.url_filter import with_url_verdicts
from ebbtide.operators.frames import create_local_dataframe
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    with_conflicting_columns,
    make_pages,
)
from tests.support import collect_by_key, collect_records


def make_rules(spark, rows):
    return create_local_dataframe(
        spark, rows, "verdict string, host string, path string"
    )


def reference_verdict(url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return {"host": host, "path": path, "rule": rule, "verdict": verdict}


def test_multilevel_bloom_cascade_is_exact_for_known_keys(spark):
    all_keys_df = spark.range(6000).selectExpr("string(id) AS key", "id")
    cascade = BloomCascade.build(
        all_keys_df.filter("id % 7 = 0"), all_keys_df, error_rate=0.125
    )
    keys = np.array([b"%d" % n for n in range(6000)], object)
    assert list(cascade.contains(keys)) == [n % 7 == 0 for n in range(6000)]
    assert len(cascade.levels) > 3
    with pytest.raises(ValueError, match="max_bytes"):
        BloomCascade.build(all_keys_df, all_keys_df, max_bytes=100)


def test_verdicts_match_brute_force_without_join_or_shuffle(spark):
    rng = random.Random(1)

    def generate_host():
        return ".".join(rng.choices(["a", "ba", "org", "com"], k=rng.randrange(1, 5)))

    def generate_path():
        return "".join(rng.choices(["/", "/en", "/e", "/1"], k=rng.randrange(4)))

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(120)
    ]
    rules += [
        ("allow", "tie.net", "/"),
        ("block", "tie.net", "/"),
        ("allow", "x.io", "/"),
        ("block", "io", "/ab"),
    ]
    case_transforms, suffixes = [str, str.upper], ["", "?/x", "#/en"]
    urls = [
        f"https://{rng.choice(case_transforms)(generate_host())}{generate_path()}{rng.choice(suffixes)}"
        for _ in range(900)
    ]
    urls += [
        None,
        "",
        "org/en",
        "://",
        "x://org?a://com/",
        "a://É.ORG/É",
        "x://org:80/",
        "x://.org/\n/",
    ]
    urls += [
        "x://tie.net/",
        "x://x.io/ab",
        "x://" + "a." * 50_000 + "org" + "/en" * 50_000,
    ]
    verdicts_df = with_url_verdicts(
        make_pages(spark, [(n, url, None) for n, url in enumerate(urls)]),
        make_rules(spark, rules),
    )
    actual = collect_by_key(verdicts_df, "page_id")
    for page_id, url in enumerate(urls):
        expected = reference_verdict(url, rules)
        assert {name: actual[page_id][name] for name in expected} == expected
    assert not re.search(
        "Join|Exchange", verdicts_df._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_edge_case_inputs(spark):
    pages = with_conflicting_columns(
        make_pages(spark, [(1, "x://a.org/b", None)] * 2 + [(None, None, None)]),
        "verdict",
        "rule",
    )
    rules = make_rules(spark, [("block", "ORG", None)] * 2)
    verdicts = collect_records(with_url_verdicts(pages, rules))
    assert sorted(row["verdict"] for row in verdicts) == ["allow", "block", "block"]
    assert_extra_columns_preserved(verdicts, "host")
    assert {
        row["verdict"]
        for row in collect_records(
            with_url_verdicts(pages, make_rules(spark, []), "block")
        )
    } == {"block"}
    assert with_url_verdicts(make_pages(spark, []), rules).count() == 0
    with pytest.raises(ValueError, match="Not a URL rule"):
        with_url_verdicts(pages, make_rules(spark, [("deny", "org", "/")]))
