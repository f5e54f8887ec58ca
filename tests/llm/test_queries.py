import hashlib
import html
import re
import zlib

import pyarrow.parquet as pq
import pytest

from ebbtide.llm import queries, queries_sql
from ebbtide.llm.jaccard_join import JaccardJoin
from tests.llm import (
    test_jaccard_join,
    test_language_model,
    test_quality,
    test_substring_dedup,
)
from tests.support import assert_same_rows, collect_by_key, data_dir, run_sql

REFERENCE_SQL_BY_QUERY = {
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.benchmark_leaks: queries_sql.BENCHMARK_LEAKS,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
}


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    docs = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    assert docs["doc_id"].to_pylist() == list(range(len(docs)))
    return docs["text"].to_pylist()


def assert_rows_match(result_df, expected_rows):
    actual = collect_by_key(result_df, "doc_id")
    expected_rows = list(expected_rows)
    assert len(actual) == len(expected_rows)
    for doc_id, expected in enumerate(expected_rows):
        assert {name: actual[doc_id][name] for name in expected} == pytest.approx(
            expected
        )


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, query):
    folder = data_dir("sf0.01")
    assert_same_rows(
        query(spark, folder), run_sql(folder, REFERENCE_SQL_BY_QUERY[query])
    )


def test_near_copy_groups(spark, folder, texts):
    assert_rows_match(
        queries.near_copy_groups(spark, folder),
        test_jaccard_join.brute_force_jaccard_join(texts, JaccardJoin(3, 0.9)),
    )


def test_quality_verdicts(spark, folder, texts):
    assert_rows_match(
        queries.quality_verdicts(spark, folder), map(test_quality.plain_signals, texts)
    )


def test_language_model_scores(spark, folder, texts):
    expected = test_language_model.reference_scores(
        texts, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0, 3
    )
    assert_rows_match(queries.language_model_scores(spark, folder), expected)


def test_repeated_passages(spark, folder, texts):
    expected = (
        {
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in test_substring_dedup.brute_force_dedup(
            enumerate(texts), 100
        ).values()
    )
    assert_rows_match(queries.repeated_passages(spark, folder), expected)


def test_calibrated_mixture_samples_half_the_tokens_in_expectation(
    spark, folder, texts
):
    rows = collect_by_key(queries.calibrated_mixture(spark, folder), "doc_id").values()
    expected_tokens = sum(row["n_tokens"] * row["probability"] for row in rows)
    assert len(rows) == len(texts)
    assert expected_tokens == pytest.approx(
        sum(row["n_tokens"] for row in rows) / 2, rel=0.01
    )


def test_page_texts_match_article_content(spark):
    folder = data_dir("sf0.1")
    actual = collect_by_key(queries.page_texts(spark, folder), "page_id")
    for page in pq.read_table(f"{folder}/pages.parquet").to_pylist():
        text_nodes = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        article = "\n".join(
            filter(None, (" ".join(html.unescape(node).split()) for node in text_nodes))
        )
        assert (
            actual[page["page_id"]]["text"],
            actual[page["page_id"]]["n_chars"],
        ) == (article, len(article))
