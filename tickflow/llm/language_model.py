"""Text scoring with a word-level probabilistic suffix tree.

A text is tokenized into its words, with ASCII letters lowercased, plus an end token. Each token with at least
`min_count` occurrences gets its own symbol in the tree. Rare tokens are bucketed by suffix: each bucket shares one
symbol, whose probability is split among its tokens by count.

All counts cover the full training corpus. The vocabulary and the tree scale with it, so both remain DataFrames.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm import arrays
from tickflow.llm.census import BLOCK_BYTES, Census, LookupRequest
from tickflow.llm.frames import materialize_with_index, materialize
from tickflow.llm.suffix_tree import (
    START_SYMBOL,
    UNLISTED,
    SuffixTree,
    smallest_index_dtype,
)
from tickflow.llm.words import WordBatch, to_utf8_bytes, batch_by_size
from tickflow.session import small_frame

# The low bits of a token's key are a hash of its last two bytes. Symbol order: START, these suffix buckets, tokens.
_ENDING_BITS = 6
_ENDINGS = 1 << _ENDING_BITS
_END_KEY = 0
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)
# Different texts may have identical grams. Including the text hash avoids skewing them into a single block.
_SEQUENCES_SCHEMA = "text_hash long, grams binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the language model.

    Contexts have up to `max_depth` tokens. Regardless of corpus size, `min_count` is the minimum frequency for a token
    to get its own symbol and for a (context, next symbol) pair to be stored. `smoothing` and `penalty` are passed to
    `SuffixTree.grown`.
    """

    max_depth: int = 3
    min_count: int = 5
    smoothing: float = 50.0
    penalty: float = 1.0


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the vocabulary, the total and distinct token counts, and the suffix tree.

    `vocabulary` has columns `key`, `count` and `place` (the token's symbol id). `census` is the training corpus layout.
    """

    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int
    tree: SuffixTree
    census: Census

    def training_scores(self) -> DataFrame:
        """Return the `score` output for the training documents without repeating the lookups."""
        if self.tree.scores is None:
            raise ValueError("the model was fitted without score_training")
        return self.tree.scores.drop("text_hash")

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` and two scores per input row, including duplicates and null ids.

        `n_known` counts the tokens seen in training. `score` is the text's log10 probability under the tree, and
        `unigram_score` is the same under a unigram model with add-one smoothing and one unknown token. A null or
        empty text consists of only the end token. Other columns are ignored.
        """
        texts = _select_id_and_text(documents)
        census = Census.sized_for(texts).asking(self.census)
        totals = (self.tokens, self.distinct_tokens)
        with census.in_blocks(_with_text_hash(texts)) as partitioned:
            sequences = _encode_symbols(
                census, partitioned, self.vocabulary, self.tree.alphabet, totals
            )
            return self.tree.rescored(census, sequences).drop("text_hash")


def fit_language_model(
    documents: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    score_training: bool = False,
) -> LanguageModel:
    """Count all tokens, then build the tree one level per pass over the encoded texts.

    Duplicate rows are counted each time, and null text is treated as empty. Empty input gives an empty vocabulary.
    With `score_training`, the same passes also compute the model's `training_scores`.
    """
    texts = (
        _select_id_and_text(documents) if score_training else documents.select("text")
    )
    census = Census.sized_for(texts)

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            _tokens(chunk)[0] for chunk in batch_by_size(batch["text"], BLOCK_BYTES)
        )

    vocabulary = materialize(census.totals(texts, tokenize_batch), "vocabulary")
    is_symbol = (F.col("count") >= config.min_count) | (F.col("key") == _END_KEY)
    suffix_bucket = F.when(is_symbol, _ENDINGS).otherwise(
        F.col("key").bitwiseAND(_ENDINGS - 1)
    )
    end_token_sum = F.sum(F.when(F.col("key") == _END_KEY, F.col("count")).otherwise(0))
    bucket_stats = np.array(
        vocabulary.groupBy(suffix_bucket)
        .agg(F.sum("count"), F.count("*"), end_token_sum)
        .collect(),
        np.int64,
    )
    bucket_ids, token_counts, distinct_counts, end_token_counts = bucket_stats.reshape(
        -1, 4
    ).T

    # Add-one smoothing: one extra occurrence per token, plus one unknown word per suffix bucket.
    rare_counts = np.ones(_ENDINGS + 1, np.int64)
    rare_counts[bucket_ids] += token_counts + distinct_counts
    reserved_symbols = list(
        enumerate([int(end_token_counts.sum()), *rare_counts[:_ENDINGS].tolist()])
    )
    frequent_tokens, n_frequent = materialize_with_index(
        vocabulary.where(is_symbol), "place", "symbols", first=len(reserved_symbols)
    )
    symbols = small_frame(
        texts.sparkSession, reserved_symbols, "place long, count long"
    )
    vocabulary = frequent_tokens.unionByName(
        vocabulary.where(~is_symbol).withColumn("place", F.lit(UNLISTED))
    )
    alphabet_size = len(reserved_symbols) + n_frequent
    totals = (int(token_counts.sum()), int(distinct_counts.sum()))
    with census.in_blocks(_with_text_hash(texts)) as partitioned:
        if score_training:
            sequences = _encode_symbols(
                census, partitioned, vocabulary, alphabet_size, totals
            )
        else:
            sequences = _encode_symbols(
                census, partitioned, frequent_tokens, alphabet_size
            )
        tree = SuffixTree.grown(
            census,
            sequences,
            symbols.union(frequent_tokens.select("place", F.col("count") + 1)),
            max_depth=config.max_depth,
            min_count=config.min_count,
            smoothing=config.smoothing,
            penalty=config.penalty,
            rescore=score_training,
        )
    return LanguageModel(vocabulary, *totals, tree, census)


def _tokens(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return the token keys and the boundary offsets between texts."""
    words = WordBatch(texts, lower=True)
    data = np.frombuffer(words.data, np.uint8)
    suffixes = (
        data[np.maximum(words.ends - 2, words.starts)].astype(np.uint64) << 8
        | data[words.ends - 1]
    )
    keys = words.hashes << _ENDING_BITS | suffixes * arrays.GOLDEN_RATIO_64 >> (
        64 - _ENDING_BITS
    )
    return np.insert(
        keys.view(np.int64), words.bounds[1:], _END_KEY
    ), words.bounds + np.arange(len(words.bounds))


def _select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), "text")


def _with_text_hash(texts: DataFrame) -> DataFrame:
    return texts.select(F.xxhash64("text").alias("text_hash"), "*")


def _symbols(keys: np.ndarray, symbol_ids: np.ndarray) -> np.ndarray:
    return np.where(
        symbol_ids == UNLISTED, 1 + (keys & (_ENDINGS - 1)), symbol_ids
    ).astype(symbol_ids.dtype)


def _pack_with_start_symbol(symbols: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return arrays.pack_sequences(
        np.insert(symbols, bounds[:-1], START_SYMBOL), bounds + np.arange(len(bounds))
    )


def _compute_unigram_scores(
    counts: np.ndarray,
    key_indices: np.ndarray,
    bounds: np.ndarray,
    totals: tuple[int, int],
) -> dict:
    """Compute each text's token counts and unigram scores from the `counts` of the distinct tokens."""
    lengths = np.diff(bounds)
    log_counts = arrays.segment_sums(np.log10(counts + 1)[key_indices], bounds, float)
    return {
        "n_tokens": lengths,
        "n_known": arrays.segment_sums((counts > 0)[key_indices], bounds),
        "unigram_score": log_counts - lengths * log10(sum(totals) + 1),
        "score": log_counts - lengths * log10(sum(totals) + _ENDINGS),
    }


def _encode_symbols(
    census: Census,
    texts: DataFrame,
    vocabulary: DataFrame,
    alphabet_size: int,
    totals: tuple[int, int] | None = None,
) -> DataFrame:
    """Encode each text as a symbol sequence, packed into the smallest dtype that fits.

    If `totals` (total and distinct training token counts) is given, add `doc_id` and `_compute_unigram_scores` output.
    """

    def build_request(block: pa.Table) -> LookupRequest:
        tokens, bounds = _tokens(to_utf8_bytes(block["text"]))
        key_indices, keys = pd.factorize(tokens)

        def encode_block(results: np.ndarray) -> pa.Table:
            scores = {}
            if totals:
                scores = {
                    "doc_id": block["doc_id"],
                    **_compute_unigram_scores(
                        results["count"], key_indices, bounds, totals
                    ),
                }
            symbols = _symbols(keys, results["place"])[key_indices]
            return pa.table(
                {
                    **scores,
                    "text_hash": block["text_hash"],
                    "grams": _pack_with_start_symbol(symbols, bounds),
                }
            )

        return LookupRequest(
            keys.view(np.uint64), np.zeros(len(keys), bool), encode_block
        )

    defaults = {"place": smallest_index_dtype(alphabet_size).type(UNLISTED)}
    schema = _SEQUENCES_SCHEMA
    if totals:
        defaults = {"count": np.int64(0), **defaults}
        schema = f"{_SCORES_SCHEMA}, {schema}"
    return census.look_up(
        texts, build_request, vocabulary.select("key", *defaults), defaults, schema
    )
