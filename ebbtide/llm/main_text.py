"""Extract the main text of web pages, learning each host's template from a suffix array over its pages.

Pages are converted to streams of tag and word tokens, which are concatenated per host. All occurrences of a
substring are adjacent in the suffix array, so one scan finds the long substrings shared by many distinct pages.
These form the host's template. Longer substrings are stored as overlapping phrases of ``phrase_tokens`` tokens.

Large hosts are split into shards, each with its own suffix array. A phrase that occurs in a given fraction of a
host's pages must reach that fraction in at least one shard (Savasere, Omiecinski and Navathe, 1995). Shards therefore
only generate candidates, and unresolved candidates are recounted over all of the host's pages. The result does not
depend on the sharding.

Repetition cannot identify boilerplate that varies between pages, such as ads and comments. That content is removed
based on its markup and position in the page.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ebbtide.llm.blocks import run_start_mask
from ebbtide.llm.columns import string_or_empty, url_host
from ebbtide.llm.html_page import (
    Block,
    find_article_blocks,
    extract_text_blocks,
    token_stream,
)
from ebbtide.llm.joins import left_join_lookup
from ebbtide.llm.tokens import extend_hashes, hash_words
from ebbtide.runtime import Workspace, ship_package, stage


@dataclass(frozen=True)
class TemplateRules:
    """Template detection settings.

    A template phrase must occur in at least ``min_percent`` of a host's distinct pages, and in at least ``min_pages``.
    Articles can quote each other, so template phrases are removed from a marked-up article only if the host has at
    least ``trusted_pages`` pages.
    """

    phrase_tokens: int = 8
    min_percent: int = 50
    min_pages: int = 3
    trusted_pages: int = 20
    shard_bytes: int = 4 << 20


def extract_main_text(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` (the article's blocks in page order, newline-separated) for each row.

    Null or empty HTML and template-only pages produce empty text. Unclosed and unmatched tags are tolerated.
    Pages with no host, or whose host has too few pages, are cleaned using markup alone. Duplicate rows, and pages
    with the same host and identical tokens, count as one page and produce the same text.
    """
    ship_package(pages.sparkSession)

    def extract_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page_counts = batch["n_pages"].to_pylist()
            texts = [
                _main_text(*page, n_pages, rules)
                for page, n_pages in zip(_parse_pages_with_phrases(batch), page_counts)
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    with_templates = left_join_lookup(
        _select_pages_with_host(pages),
        host_templates(pages, rules),
        ["host"],
        spread_by="page_id",
    )
    return with_templates.mapInArrow(
        extract_texts, "page_id long, url string, text string"
    )


def host_templates(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return each ``host`` with a template, its distinct page count (``n_pages``) and sorted hashes (``phrases``)."""
    ship_package(pages.sparkSession)
    pages = _select_pages_with_host(pages).filter(F.col("host") != "").drop("url")
    n_found = F.col("n_found")
    is_frequent = (100 * n_found >= rules.min_percent * F.col("n_pages")) & (
        n_found >= rules.min_pages
    )

    def group_by_host(phrases: DataFrame) -> DataFrame:
        return phrases.groupBy("host", "n_pages").agg(
            F.sort_array(F.collect_list("phrase")).alias("phrases")
        )

    with Workspace(pages.sparkSession, "templates") as work:
        shards = work.stage(_find_candidate_phrases(pages, rules, work))
        host_stats = work.stage(
            shards.groupBy("host").agg(
                F.sum("n_pages").alias("n_pages"), F.count("*").alias("shards")
            )
        )
        phrase_counts = shards.select(
            "host", F.inline(F.arrays_zip("phrase", "n_found"))
        ).groupBy("host", "phrase")
        phrase_counts = phrase_counts.agg(
            F.sum(n_found).alias("n_found"), F.count("*").alias("votes")
        )
        candidates = work.stage(
            left_join_lookup(phrase_counts, host_stats, ["host"], spread_by="phrase")
        )

        accepted = candidates.filter(is_frequent)
        unresolved = candidates.filter(
            ~is_frequent & (F.col("votes") < F.col("shards"))
        )
        if not unresolved.isEmpty():
            recounted = _count_phrase_pages(
                pages, work.stage(group_by_host(unresolved)), rules
            )
            accepted = accepted.unionByName(
                recounted.filter(is_frequent), allowMissingColumns=True
            )
        return stage(group_by_host(accepted))


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix positions sorted by their first ``depth`` tokens, along with their ranks.

    Uses prefix doubling (Manber and Myers). Tied suffixes share a rank and stay in text order.
    """
    ranks = np.unique(tokens, return_inverse=True)[1]
    sorted_depth = 1
    while sorted_depth < depth:
        step = min(sorted_depth, depth - sorted_depth)
        rank_pairs = ranks * (len(ranks) + 1)
        rank_pairs[:-step] += ranks[step:] + 1
        ranks = np.unique(rank_pairs, return_inverse=True)[1]
        sorted_depth = sorted_depth + step
    sorted_keys = np.sort(ranks << 32 | np.arange(len(ranks)))
    return sorted_keys & 0xFFFFFFFF, sorted_keys >> 32


def _select_pages_with_host(pages: DataFrame) -> DataFrame:
    id_cols = F.col("page_id").cast("long"), F.col("url").cast("string")
    return pages.select(
        *id_cols,
        url_host(string_or_empty("url")).alias("host"),
        string_or_empty("html").alias("html"),
    )


def _find_candidate_phrases(
    pages: DataFrame, rules: TemplateRules, work: Workspace
) -> DataFrame:
    """Return each shard's ``n_pages`` and locally frequent phrases, as parallel ``phrase`` and ``n_found`` arrays."""
    shard_counts = pages.groupBy("host").agg(
        F.ceil(F.sum(F.octet_length("html")) / rules.shard_bytes).alias("shards")
    )
    with_shard_counts = left_join_lookup(
        pages,
        work.stage(shard_counts.filter("shards > 1")),
        ["host"],
        spread_by="page_id",
    ).fillna({"shards": 1})
    streams = with_shard_counts.mapInArrow(
        _shard_token_streams, "host string, shards long, shard long, stream binary"
    )
    partitioned = streams.repartition("host", "shard").sortWithinPartitions(
        "host", "shard"
    )
    schema = "host string, n_pages long, phrase array<long>, n_found array<long>"
    return partitioned.mapInArrow(partial(_find_shard_candidates, rules), schema)


def _shard_token_streams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate token streams within each batch and shard them by hash, so identical streams share a shard."""
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        rows = {}
        for host, n_shards, html in zip(
            batch["host"].to_pylist(), batch["shards"].to_pylist(), batch["html"]
        ):
            if stream := token_stream(extract_text_blocks(html.as_py())).encode():
                digest = xxh3_64_intdigest(stream)
                rows[host, digest] = (
                    host,
                    n_shards,
                    digest % n_shards,
                    compressor.compress(stream),
                )
        if rows:
            yield pa.record_batch(
                list(map(list, zip(*rows.values()))),
                names=["host", "shards", "shard", "stream"],
            )


def _find_shard_candidates(
    rules: TemplateRules, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor()

    def iter_shard_results() -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for (host, n_shards, _), shard_rows in groupby(rows, key=lambda row: row[:3]):
            streams = [
                decompressor.decompress(stream)
                for stream in {row[3] for row in shard_rows}
            ]
            min_support = max(
                -(-len(streams) * rules.min_percent // 100),
                rules.min_pages if n_shards == 1 else 1,
            )
            yield host, len(streams), *_count_frequent_phrases(
                streams if len(streams) >= min_support else [], min_support, rules
            )

    for _, chunk in groupby(
        enumerate(iter_shard_results()), key=lambda item: item[0] // 100
    ):
        columns = zip(*(result for _, result in chunk))
        yield pa.record_batch(
            list(map(list, columns)), names=["host", "n_pages", "phrase", "n_found"]
        )


def _count_frequent_phrases(
    streams: list[bytes], min_support: int, rules: TemplateRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of phrases found in at least ``min_support`` streams, and the stream count for each."""
    tokens, lengths = hash_words(pa.array(streams, pa.string()))
    page_indices = np.repeat(np.arange(len(streams)), lengths)
    suffixes, ranks = suffix_array(tokens, rules.phrase_tokens)
    within_page = (
        suffixes + rules.phrase_tokens <= np.cumsum(lengths)[page_indices[suffixes]]
    )
    suffixes = suffixes[within_page]
    ranks = ranks[within_page]

    is_new_phrase = run_start_mask(ranks)
    is_new_page = is_new_phrase | run_start_mask(page_indices[suffixes])
    n_pages = np.bincount((np.cumsum(is_new_phrase) - 1)[is_new_page])
    is_frequent = n_pages >= min_support
    return (
        _phrase_hashes(tokens, suffixes[is_new_phrase][is_frequent], rules),
        n_pages[is_frequent],
    )


def _phrase_hashes(
    tokens: np.ndarray, starts: np.ndarray, rules: TemplateRules
) -> np.ndarray:
    hashes = tokens[starts]
    for offset in range(1, rules.phrase_tokens):
        hashes = extend_hashes(hashes, tokens[starts + offset])
    return hashes.view(np.int64)


def _page_phrases(blocks: list[Block], rules: TemplateRules) -> np.ndarray:
    tokens, _ = hash_words(pa.array([token_stream(blocks)]))
    return _phrase_hashes(
        tokens, np.arange(len(tokens) - rules.phrase_tokens + 1), rules
    )


def _parse_pages_with_phrases(
    batch: pa.RecordBatch,
) -> Iterator[tuple[list[Block], np.ndarray | None]]:
    for html, phrases in zip(batch["html"], batch["phrases"]):
        yield extract_text_blocks(html.as_py()), (
            phrases.values.to_numpy() if phrases.is_valid else None
        )


def _count_phrase_pages(
    pages: DataFrame, candidates: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Count the distinct pages containing each candidate phrase across its entire host."""

    def match_phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, matches = [], []
            for blocks, phrases in _parse_pages_with_phrases(batch):
                digests.append(xxh3_64_intdigest(token_stream(blocks).encode()) >> 1)
                matches.append(np.intersect1d(_page_phrases(blocks, rules), phrases))
            with_digests = batch.select(["host", "n_pages"]).append_column(
                "digest", pa.array(digests, pa.int64())
            )
            yield with_digests.append_column(
                "found", pa.array(matches, pa.list_(pa.int64()))
            )

    with_candidates = left_join_lookup(
        pages, candidates, ["host"], spread_by="page_id"
    ).filter(F.col("phrases").isNotNull())
    page_matches = with_candidates.mapInArrow(
        match_phrases, "host string, n_pages long, digest long, found array<long>"
    ).distinct()
    phrases = page_matches.select("host", "n_pages", F.explode("found").alias("phrase"))
    return phrases.groupBy("host", "n_pages", "phrase").agg(
        F.count("*").alias("n_found")
    )


def _main_text(
    blocks: list[Block],
    template: np.ndarray | None,
    n_host_pages: int | None,
    rules: TemplateRules,
) -> str:
    stripped_texts = _remove_template(blocks, template, rules)
    article_indices = find_article_blocks(blocks, stripped_texts)
    full_text = "\n".join(blocks[i].text for i in article_indices)
    cleaned_text = "\n".join(
        stripped_texts[i] for i in article_indices if stripped_texts[i]
    )
    if cleaned_text == full_text or not all(blocks[i].article for i in article_indices):
        return cleaned_text
    # A marked-up article that mostly matches the template is real content served at many URLs, not boilerplate.
    return (
        full_text
        if n_host_pages < rules.trusted_pages or 2 * len(cleaned_text) < len(full_text)
        else cleaned_text
    )


def _remove_template(
    blocks: list[Block], template: np.ndarray | None, rules: TemplateRules
) -> list[str]:
    if template is not None:
        phrases = _page_phrases(blocks, rules)
        is_match_start = (
            template.take(np.searchsorted(template, phrases), mode="clip") == phrases
        )
        if is_match_start.any():
            template_mask = np.convolve(
                is_match_start, np.ones(rules.phrase_tokens, bool)
            )
            ends = np.cumsum(
                [(block.tags + block.text).count(" ") + 1 for block in blocks]
            )
            return [
                _strip_template_runs(block.text, template_mask[:end], rules)
                for block, end in zip(blocks, ends)
            ]
    return [block.text for block in blocks]


def _strip_template_runs(
    text: str, template_mask: np.ndarray, rules: TemplateRules
) -> str:
    """Remove template words from a block's text.

    Short runs, such as the date in a boilerplate line, are kept or dropped along with the surrounding text.
    """
    words = text.split(" ")
    in_template = template_mask[-len(words) :]
    if not in_template.any():
        return text
    run_lengths = np.diff(
        np.flatnonzero(run_start_mask(in_template)), append=len(words)
    )
    in_long_run = np.repeat(run_lengths >= rules.phrase_tokens, run_lengths)
    if 2 * in_template.sum() > len(words) and not (in_long_run & ~in_template).any():
        return ""
    return " ".join(
        word
        for word, is_template in zip(words, in_template & in_long_run)
        if not is_template
    )
