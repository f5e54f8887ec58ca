"""Tests for the shared corpus operators under key skew."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ebbtide.llm import blocks
from ebbtide.llm.blocks import TextBlocks
from ebbtide.llm.joins import left_join_lookup
from ebbtide.llm.tokens import hash_words
from ebbtide.runtime import stage
from tests.llm.corpora import make_docs, generate_text
from tests.support import collect_by_key
from tests.test_scaling_behaviour import max_shuffle_partition_bytes


def test_blocks_receive_global_word_counts_with_bounded_fan_out(spark, either_route):
    rng = random.Random(1)
    texts = [f"{generate_text(rng, 20, 300)}{' the' * 10}" for _ in range(200)]

    def count_words(batch):
        return np.unique(hash_words(batch["text"])[0], return_counts=True)

    def get_counts_by_position(_, batch, totals):
        counts = totals[np.unique(hash_words(batch["text"])[0], return_inverse=True)[1]]
        return pa.table(
            {"doc_id": batch["doc_id"], "counts": list(counts.reshape(len(batch), -1))}
        )

    text_blocks = TextBlocks.store(
        make_docs(spark, enumerate(texts)), stage, block_bytes=2000
    )
    totals = text_blocks.totals(count_words, stage)
    expected = Counter(" ".join(texts).split())
    actual = collect_by_key(
        text_blocks.apply_with_totals(
            get_counts_by_position, "doc_id long, counts array<long>", totals
        ),
        "doc_id",
    )
    assert [actual[n]["counts"] for n in range(200)] == [
        [expected[word] for word in text.split()] for text in texts
    ]
    assert totals.agg(F.sum("n_keys"), F.sum("n_counted")).first() == (
        len(expected),
        expected.total(),
    )
    assert text_blocks.count > 15
    assert (
        totals.groupBy("block").count().agg(F.max("count")).first()[0]
        <= blocks.MAX_FAN_OUT
    )


def test_large_lookup_join_spreads_hot_key_across_partitions(spark, large_tables):
    docs = spark.range(100_000).selectExpr(
        "md5(string(id)) AS doc_id", "if(id < 10, id, NULL) AS host"
    )
    lookup = spark.range(-1, 5).selectExpr("nullif(id, -1) AS host", "id AS verdict")
    joined = left_join_lookup(docs, lookup, ["host"], spread_by="doc_id")
    assert (
        max_shuffle_partition_bytes(joined)
        < max_shuffle_partition_bytes(docs.repartition("host")) / 4
    )
    assert joined.selectExpr(
        "count(*)", "count(verdict)", "count_if(verdict = -1)"
    ).first() == (100_000, 99_995, 99_990)
