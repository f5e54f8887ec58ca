"""Score documents with an n-gram language model trained on the corpus itself.

The model is unpruned and grows with the corpus, so it is never loaded in full. Its counts are aggregated in hash
buckets. Each block of documents then looks up the counts of its own n-grams, builds that part of the backoff
automaton, and uses it to score its texts. The scores match those of the full automaton.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ebbtide.llm.automaton import EMPTY_HISTORY, BackoffAutomaton, Ngrams, Smoothing
from ebbtide.llm.blocks import (
    BLOCK_BYTES,
    TextBlocks,
    positions_within_groups,
    run_start_mask,
)
from ebbtide.llm.tokens import extend_hashes, encode_words
from ebbtide.runtime import Workspace, stage

# These sentinel strings contain whitespace, so they can never occur as words in a text.
_START, _END = (
    np.uint64(xxh3_64_intdigest(name)) for name in (b"start of text", b"end of text")
)

_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``held_out`` is not true, then score every row.

    Tokens are the ASCII-lowercased words plus one end token. Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, the text's log10 probability under the unigram model
    (``base_score``) and the full model (``score``), and its ``perplexity`` under the full model.

    A null or empty text has only the end token. Duplicate rows are each counted and scored. With no training rows,
    every token maps to the unknown word and scores are 0. N-grams are identified by 63-bit hashes.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    held_out = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    with Workspace(docs.sparkSession, "ngrams") as work:
        blocks = TextBlocks.store(
            docs, work.stage, block_bytes, _tokenize_batch, held_out=held_out
        )
        # The highest-order n-grams need the most shuffle space, so count them before staging the other orders.
        counts = [
            blocks.totals(partial(_count_ngrams, size), work.stage)
            for size in range(order, 0, -1)
        ][::-1]
        n_keys, n_counted = (
            counts[0]
            .agg(F.zeroifnull(F.sum("n_keys")), F.zeroifnull(F.sum("n_counted")))
            .first()
        )
        # Exclude the start token, which is counted once per training text but never predicted.
        n_train_docs = docs.filter(~held_out).count()
        score_fn = partial(
            _score_block,
            smoothing,
            n_counted - n_train_docs,
            n_keys - (n_train_docs > 0),
        )
        scores = stage(blocks.apply_with_totals(score_fn, _SCORES_SCHEMA, *counts))
    return scores.withColumn(
        "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    )


def _tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Convert each text to ``tokens``, a list of dictionary-encoded hashes including start and end tokens."""
    vocabulary, word_ids, n_words = encode_words(pc.ascii_lower(batch["text"]))
    start_id = len(vocabulary)
    end_id = len(vocabulary) + 1
    offsets = np.append(0, np.cumsum(n_words + 2))
    token_ids = np.full(offsets[-1], end_id, np.int32)
    token_ids[offsets[:-1]] = start_id
    token_ids[
        np.repeat(offsets[:-1] + 1, n_words) + positions_within_groups(n_words)
    ] = word_ids
    dictionary = _hashes_to_keys(np.append(vocabulary, [_START, _END]))
    encoded = pa.ListArray.from_arrays(
        offsets, pa.DictionaryArray.from_arrays(token_ids, dictionary)
    )
    return batch.select(["doc_id", "held_out"]).append_column("tokens", encoded)


def _hashes_to_keys(hashes: np.ndarray) -> np.ndarray:
    """Clear the lowest bit of each hash so that a flag can be packed into the key before sorting."""
    return hashes & ~np.uint64(1)


class _TokenSequences:
    """A block's concatenated token sequences, stored in ``words`` as indices into the sorted ``vocabulary``."""

    def __init__(self, batch: pa.RecordBatch):
        tokens = batch["tokens"].values
        offsets = batch["tokens"].offsets.to_numpy().astype(np.int64)
        self.vocabulary, vocab_ids = np.unique(
            tokens.dictionary.to_numpy(), return_inverse=True
        )
        self.words = vocab_ids.astype(np.int32)[tokens.indices.to_numpy()]
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets)

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions and keys of all n-grams of length ``size`` that lie within a single text."""
        hashes = tokens = self.vocabulary[self.words]
        is_valid_end = np.ones(len(tokens), bool)
        for offset in range(1, size):
            hashes = extend_hashes(hashes[:-1], tokens[offset:])
            is_valid_end[self.starts[self.lengths >= offset] + offset - 1] = False
        return np.flatnonzero(is_valid_end), _hashes_to_keys(
            hashes[is_valid_end[size - 1 :]]
        )


def _count_ngrams(size: int, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Count a block's n-grams. Held-out texts contribute zero counts so that their totals are still looked up."""
    sequences = _TokenSequences(batch)
    is_train = np.repeat(
        ~batch["held_out"].to_numpy(zero_copy_only=False), sequences.lengths
    )
    if size == 1:
        return sequences.vocabulary, np.bincount(
            sequences.words[is_train], minlength=len(sequences.vocabulary)
        )
    positions, keys = sequences.ngrams(size)
    flagged_keys = np.sort(keys | is_train[positions])
    run_starts = np.flatnonzero(run_start_mask(_hashes_to_keys(flagged_keys)))
    return _hashes_to_keys(flagged_keys[run_starts]), np.add.reduceat(
        flagged_keys & np.uint64(1), run_starts
    )


def _score_block(
    smoothing: Smoothing,
    n_tokens: int,
    n_distinct: int,
    _: int,
    batch: pa.RecordBatch,
    *counts: np.ndarray,
) -> pa.Table:
    sequences = _TokenSequences(batch)
    automaton = BackoffAutomaton(
        _build_linked_ngrams(sequences, counts), smoothing, n_tokens, n_distinct
    )

    def sum_per_document(word_values: np.ndarray) -> np.ndarray:
        token_values = word_values[sequences.words]
        token_values[sequences.starts] = 0
        return np.add.reduceat(token_values, sequences.starts)

    return pa.table(
        {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "n_tokens": sequences.lengths - 1,
            "n_known": sum_per_document(np.minimum(counts[0], 1)),
            "train_tokens": np.full(len(batch), n_tokens),
            "base_score": sum_per_document(
                np.log10(smoothing.unigram(counts[0], n_tokens, n_distinct))
            ),
            "score": automaton.traverse(sequences.words, sequences.lengths, given=1),
        }
    )


def _build_linked_ngrams(
    sequences: _TokenSequences, counts: tuple[np.ndarray, ...]
) -> list[Ngrams]:
    """Build the distinct n-grams of each order, with history and suffix links to the next lower order."""
    empty_histories = np.full(len(counts[0]), EMPTY_HISTORY)
    orders = [
        Ngrams(
            counts[0], np.arange(len(empty_histories)), empty_histories, empty_histories
        )
    ]
    lower_order_ids = sequences.words
    for size, totals in enumerate(counts[1:], start=2):
        positions, keys = sequences.ngrams(size)
        sort_indices = np.argsort(keys)
        positions = positions[sort_indices]
        is_first = run_start_mask(keys[sort_indices])
        ngram_ends = positions[is_first]
        histories = lower_order_ids[ngram_ends - 1]
        # Only a hash collision could make an n-gram more frequent than its history.
        totals = np.minimum(totals, orders[-1].count[histories])
        orders.append(
            Ngrams(
                totals,
                sequences.words[ngram_ends],
                histories,
                suffix=lower_order_ids[ngram_ends],
            )
        )
        lower_order_ids = np.zeros_like(lower_order_ids)
        lower_order_ids[positions] = np.cumsum(is_first, dtype=np.int32) - 1
    return orders
