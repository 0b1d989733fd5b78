"""A probabilistic suffix tree over a finite alphabet, stored as n-gram and context tables for each depth.

Based on Ron, Singer and Tishby, "The Power of Amnesia" (1996). Each text is a sequence of symbols that begins with
`START_SYMBOL`.

The tables grow with the corpus and are never collected to the driver. Sequences are processed one depth at a time.
Their `grams` column packs the index (`place`) of the n-gram ending at each position, or `UNLISTED` if that n-gram is
out of vocabulary. A symbol is its own index. No longer n-gram can end within a run of `UNLISTED`, so each run is
collapsed to its first position.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm import arrays
from tickflow.llm.census import BLOCK_BYTES, Census, LookupRequest
from tickflow.llm.frames import (
    materialize_with_index,
    salted_join,
    stepping_stones,
    materialize,
)
from tickflow.llm.words import batch_by_size

START_SYMBOL = 0
UNLISTED = -1
_KEY_BYTES = 8
_EPSILON = 1e-15


class Level(NamedTuple):
    """One tree level: the contexts of one length (the previous level's n-grams) and the n-grams that extend them.

    Each of the `size` n-grams has an index, `place`, and references its `context` and `suffix` by their indices in
    the previous level. Given a context, a symbol that forms a known n-gram has that n-gram's `probability`. Any other
    symbol backs off to its probability under the next shorter context, times the context's `backoff` weight.
    A context that is not `retained` has no effect.
    """

    grams: DataFrame
    contexts: DataFrame
    size: int


@dataclass(frozen=True)
class SuffixTree:
    """A model over `alphabet` symbols that predicts each symbol from the longest retained context preceding it.

    `scores` holds the `rescored` training sequences, if they were requested.
    """

    alphabet: int
    levels: tuple[Level, ...]
    scores: DataFrame | None = None

    @classmethod
    def grown(
        cls,
        census: Census,
        sequences: DataFrame,
        symbol_counts: DataFrame,
        *,
        max_depth: int,
        min_count: int,
        smoothing: float,
        penalty: float,
        rescore: bool = False,
    ) -> "SuffixTree":
        """Fit a tree on all n-grams that occur at least `min_count` times, given each symbol's `place` and `count`.

        A context is retained if its count times the Kullback-Leibler divergence of its next-symbol distribution
        from the tree's prediction exceeds `penalty` times its cost under the Bayesian information criterion. Its
        counts are then smoothed with `smoothing` pseudocounts distributed according to the lower-order prediction.
        `START_SYMBOL` is never predicted.

        Each level must be applied to the sequences before the next can be counted. If `rescore` is set, their
        scores are updated in the same pass.
        """
        predicted_count = F.when(
            F.col("place") != START_SYMBOL, F.col("count")
        ).otherwise(0)
        alphabet_size, total = symbol_counts.agg(
            F.count("*"), F.sum(predicted_count)
        ).first()
        lower_order_ngrams = symbol_counts.withColumn(
            "probability", predicted_count / total
        )
        vocab_size = alphabet_size
        levels = []
        with stepping_stones(sequences.sparkSession, "sequences") as checkpoint:
            batches = [census.dealt(sequences)]
            for depth in range(1, max_depth + 1):
                sequences = checkpoint(*map(_with_byte_size, batches))
                ngram_counts, num_ngrams = materialize_with_index(
                    _count_ngrams(census, sequences, vocab_size, min_count),
                    "place",
                    "gram-counts",
                )
                if not num_ngrams:
                    batches = [sequences.drop("bytes")]
                    break
                with stepping_stones(
                    sequences.sparkSession, "predictions"
                ) as checkpoint_predictions:
                    ngrams = checkpoint_predictions(
                        _with_predictions(ngram_counts, lower_order_ngrams)
                    )
                    levels.append(
                        Level(
                            *_prune_level(
                                ngrams, lower_order_ngrams, smoothing, penalty
                            ),
                            num_ngrams,
                        )
                    )
                lookup_fields = ["gain"] * rescore + ["place"] * (depth < max_depth)
                batches = _apply_level(
                    census, sequences, vocab_size, levels[-1], lookup_fields
                )
                lower_order_ngrams, vocab_size = levels[-1].grams, num_ngrams
            return cls(
                alphabet_size,
                tuple(levels),
                _materialize_scores(checkpoint(*batches)) if rescore else None,
            )

    def rescored(self, census: Census, sequences: DataFrame) -> DataFrame:
        """Update each sequence's `score` from its unigram log10 probability to the tree's, and drop `grams`."""
        batches = [census.dealt(sequences)]
        vocab_size = self.alphabet
        with stepping_stones(sequences.sparkSession, "sequences") as checkpoint:
            for level in self.levels:
                lookup_fields = (
                    ["gain"] if level is self.levels[-1] else ["gain", "place"]
                )
                batches, vocab_size = (
                    _apply_level(
                        census,
                        checkpoint(*map(_with_byte_size, batches)),
                        vocab_size,
                        level,
                        lookup_fields,
                    ),
                    level.size,
                )
            return _materialize_scores(checkpoint(*batches))


def smallest_index_dtype(vocab_size: int) -> np.dtype:
    """Return the smallest dtype that can hold `UNLISTED` and `vocab_size` indices."""
    return np.min_scalar_type(-vocab_size)


def _hash_ngrams(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Hash n-grams. An `UNLISTED` suffix denotes a context-only key, and only those keys have odd hashes."""
    hashes = arrays.mix(
        contexts.astype(np.uint64) * arrays.GOLDEN_RATIO_64 + suffixes.astype(np.uint64)
    )
    return hashes << 1 | (suffixes == UNLISTED)


def _positions_after_contexts(
    ngrams: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions that follow a known n-gram in the same sequence, and the subset where another one ends."""
    in_vocab = ngrams != UNLISTED
    has_context = np.roll(in_vocab, 1)
    has_context[bounds[:-1]] = False
    return np.flatnonzero(has_context), np.flatnonzero(has_context & in_vocab)


def _with_byte_size(sequences: DataFrame) -> DataFrame:
    """Add a `bytes` column, so sizes can be computed without reading the sequences themselves."""
    return sequences.withColumn("bytes", F.length("grams"))


def _materialize_scores(sequences: DataFrame) -> DataFrame:
    return materialize(sequences.drop("block", "grams"), "scores")


def _collapse_unlisted_runs(ngrams: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the sequences, collapsing each run of `UNLISTED` to a single position."""
    keep_mask = ngrams != UNLISTED
    keep_mask |= np.roll(keep_mask, 1)
    keep_mask[bounds[:-1]] = True
    positions = np.flatnonzero(keep_mask)
    return arrays.pack_sequences(ngrams[positions], np.searchsorted(positions, bounds))


def _count_ngrams(
    census: Census, sequences: DataFrame, vocab_size: int, min_count: int
) -> DataFrame:
    """Count the n-grams of the next order. Only those with a known prefix and suffix can reach `min_count`."""
    index_dtype = smallest_index_dtype(vocab_size)

    def generate_candidates(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in batch_by_size(batch["grams"], BLOCK_BYTES):
            ngrams = np.frombuffer(b"".join(chunk), index_dtype)
            _, ngram_ends = _positions_after_contexts(
                ngrams,
                arrays.lengths_to_bounds(
                    [len(sequence) // index_dtype.itemsize for sequence in chunk]
                ),
            )
            yield ngrams[ngram_ends - 1], ngrams[ngram_ends]

    fields = {"context": index_dtype, "suffix": index_dtype}
    return census.tuple_totals(
        sequences.select("grams"), generate_candidates, fields, _hash_ngrams, min_count
    )


def _with_predictions(
    ngram_counts: DataFrame, lower_order_ngrams: DataFrame
) -> DataFrame:
    """Add `expected`, the probability that the previous level assigns to each n-gram's last symbol."""
    predictions = lower_order_ngrams.select(
        F.col("place").alias("suffix"), F.col("probability").alias("expected")
    )
    return salted_join(ngram_counts, predictions, "suffix", "context")


def _prune_level(
    ngrams: DataFrame, lower_order_ngrams: DataFrame, smoothing: float, penalty: float
) -> tuple[DataFrame, DataFrame]:
    """Build a level's n-gram and context tables from `_with_predictions` output and the previous level's n-grams."""
    count, expected, total, retained = map(
        F.col, ("count", "expected", "total", "retained")
    )
    context_stats = ngrams.groupBy("context").agg(
        F.count("*").alias("symbols"),
        F.sum(count).alias("count"),
        F.sum(expected).alias("expected"),
        F.sum(count * F.ln(count / expected)).alias("surprise"),
    )
    context_stats = context_stats.join(
        lower_order_ngrams.select(
            F.col("place").alias("context"), count.alias("total")
        ),
        "context",
    )
    remaining_count = total - count
    remaining_mass = F.greatest(1 - expected, F.lit(_EPSILON))
    divergence = F.col("surprise") - count * F.ln(total)
    divergence += remaining_count * F.ln(
        F.greatest(remaining_count, F.lit(1)) / total / remaining_mass
    )
    context_stats = context_stats.withColumn(
        "retained", divergence > penalty * F.col("symbols") * F.ln(total) / 2
    )
    backoff = F.when(
        retained, (remaining_count / remaining_mass + smoothing) / (total + smoothing)
    ).otherwise(1.0)
    contexts = materialize(
        context_stats.select("context", "total", "retained", backoff.alias("backoff")),
        "contexts",
    )

    probability = F.when(
        retained, (count + smoothing * expected) / (total + smoothing)
    ).otherwise(expected)
    ngrams = salted_join(ngrams, contexts, "context", "suffix").withColumn(
        "probability", probability
    )
    gain = F.log10(F.col("probability") / expected).alias("gain")
    return (
        materialize(
            ngrams.select("place", "context", "suffix", "count", "probability", gain),
            "grams",
        ),
        contexts,
    )


def _build_lookup_entries(level: Level, lookup_fields: list[str]) -> DataFrame:
    """Build a level's lookup table with the requested `lookup_fields`.

    `place` is an n-gram's index, and `gain` is the log10 gain of an n-gram or backoff over the shorter context.
    """
    entries = level.grams.select("context", "suffix", "place", "gain")
    if "gain" in lookup_fields:
        gain = F.coalesce(F.log10("backoff"), F.lit(-np.inf))
        unlisted = F.lit(UNLISTED)
        entries = entries.union(
            level.contexts.where("retained").select("context", unlisted, unlisted, gain)
        )
    return entries.select("context", "suffix", *lookup_fields)


def _entry_keys(entries: pa.Table) -> np.ndarray:
    return _hash_ngrams(entries["context"].to_numpy(), entries["suffix"].to_numpy())


def _apply_level(
    census: Census,
    sequences: DataFrame,
    vocab_size: int,
    level: Level,
    lookup_fields: list[str],
) -> Iterator[DataFrame]:
    """Apply `level` to sequences encoded with the previous level's `vocab_size` n-grams.

    In `lookup_fields`, `gain` adds to `score` and `place` re-encodes `grams`. The sequences must be materialized with
    their `block` column, which is preserved. The result is yielded in batches, to be written sequentially.
    """
    index_dtype = smallest_index_dtype(vocab_size)
    field_defaults = {
        "gain": np.float64(np.nan),
        "place": smallest_index_dtype(level.size).type(UNLISTED),
    }
    defaults = {name: field_defaults[name] for name in lookup_fields}

    def build_request(block: pa.Table) -> LookupRequest:
        ngrams, bounds = arrays.unpack_sequences(block["grams"], index_dtype)
        after_context, ngram_ends = _positions_after_contexts(ngrams, bounds)
        ngram_codes, ngram_keys = pd.factorize(
            _hash_ngrams(ngrams[ngram_ends - 1], ngrams[ngram_ends])
        )
        context_codes, contexts = pd.factorize(
            ngrams[after_context - 1] if "gain" in lookup_fields else ngrams[:0]
        )
        lookup_keys = np.concatenate(
            [ngram_keys, _hash_ngrams(contexts, np.full(len(contexts), UNLISTED))]
        )

        def build_result(responses: np.ndarray) -> pa.Table:
            columns = {
                name: block[name] for name in block.column_names if name != "grams"
            }
            if "gain" in lookup_fields:
                gains = np.zeros(len(ngrams))
                ngram_gains = responses["gain"].take(ngram_codes)
                backoffs = responses["gain"][len(ngram_keys) :]
                gains[after_context] = np.where(np.isnan(backoffs), 0, backoffs)[
                    context_codes
                ]
                gains[ngram_ends] = np.where(
                    np.isnan(ngram_gains), gains[ngram_ends], ngram_gains
                )
                columns["score"] = block["score"].to_numpy() + arrays.segment_sums(
                    gains, bounds, float
                )
            if "place" in lookup_fields:
                next_ngrams = np.full(len(ngrams), UNLISTED, responses["place"].dtype)
                next_ngrams[ngram_ends] = responses["place"].take(ngram_codes)
                columns["grams"] = _collapse_unlisted_runs(next_ngrams, bounds)
            return pa.table(columns)

        return LookupRequest(
            lookup_keys, np.zeros(len(lookup_keys), bool), build_result
        )

    base_schema = sequences.drop("grams", "bytes").schema.toNullable().toDDL()
    schema = f"{base_schema}, grams binary" if "place" in lookup_fields else base_schema
    num_positions = (
        sequences.agg(F.sum("bytes")).first()[0] or 0
    ) // index_dtype.itemsize
    # The shuffle size per position covers its own value, plus a possible lookup key and response.
    bytes_per_position = (
        index_dtype.itemsize
        + _KEY_BYTES
        + sum(value.itemsize for value in defaults.values())
    )
    for batch in census.portions(
        sequences.drop("bytes"), num_positions * bytes_per_position
    ):
        yield census.look_up(
            batch,
            build_request,
            _build_lookup_entries(level, lookup_fields),
            defaults,
            schema,
            _entry_keys,
        )
