"""A run-length Burrows-Wheeler transform (BWT) index for computing matching statistics over one task's passages.

The index follows Gagie, Navarro and Prezza, "Optimal-Time Text Indexing in BWT-runs Bounded Space" (2018).
Patterns are streamed as in Boucher et al., "PHONI: Streamed Matching Statistics with Multi-Genome References" (2021).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickflow.llm.arrays import lengths_to_bounds, run_bounds, stable_argsort


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on tied suffixes. `text` must end in a unique smallest symbol."""
    order = stable_argsort(text)
    rank = np.empty(len(text), np.int64)
    rows = np.arange(len(text))
    keys = text[order]
    prefix_length = 1
    while True:
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[order[rows]] = np.maximum.accumulate(rows * is_boundary[:-1])
        rows = rows[~(is_boundary[:-1] & is_boundary[1:])]
        if not len(rows):
            return order
        tied = order[rows]
        keys = rank[tied] * len(text) + rank[tied + prefix_length]
        key_order = stable_argsort(keys)
        order[rows], keys, prefix_length = (
            tied[key_order],
            keys[key_order],
            2 * prefix_length,
        )


class RunLengthIndex:
    """An r-index that stores a few integers per BWT run, including suffix array samples at both ends of the run.

    The text (positive 32-bit symbols) is also stored, for comparing suffixes up to `max_length`.
    """

    def __init__(self, symbols: np.ndarray, max_length: int):
        padded = np.concatenate(
            [symbols, np.zeros(max_length + 1, np.int32)], dtype=np.int32
        )
        self._size = len(symbols) + 1
        self._max_length = max_length
        self._suffixes = sliding_window_view(padded, max_length + 1)
        order = suffix_array(padded[: self._size])
        bwt = padded[order - 1]
        self._bounds = run_bounds(bwt)
        self._symbols = bwt[self._bounds[:-1]].astype(np.int64)
        self._first_samples, self._last_samples = (
            order[self._bounds[:-1]],
            order[self._bounds[1:] - 1],
        )
        self._by_symbol = stable_argsort(self._symbols)
        self._sorted_runs = self._symbols[self._by_symbol] * self.runs + self._by_symbol
        # LF mapping (one step back in the text) shifts all rows of a run by the same offset.
        self._shifts = -self._bounds[:-1]
        self._shifts[self._by_symbol] += lengths_to_bounds(
            np.diff(self._bounds)[self._by_symbol]
        )[:-1]

    @property
    def runs(self) -> int:
        """The number of BWT runs, which barely grows when text is repeated."""
        return len(self._symbols)

    def matching_statistics(
        self, patterns: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of each pattern, capped at `max_length`.

        All patterns are scanned right to left in lockstep, one symbol per step.
        """
        lengths = np.diff(bounds)
        longest_first = np.argsort(-lengths)
        ends = bounds[1:][longest_first]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        statistics = np.empty(len(patterns), np.int32)
        row, position, match_length = (
            np.full(len(lengths), initial) for initial in (0, self._size - 1, 0)
        )
        for step, count in enumerate(active_counts, 1):
            offsets = ends[:count] - step
            row = row[:count]
            position = position[:count]
            match_length = match_length[:count]
            symbol = patterns[offsets].astype(np.int64)
            run = np.searchsorted(self._bounds, row, "right") - 1
            if len(mismatches := np.flatnonzero(self._symbols[run] != symbol)):
                run[mismatches], row[mismatches], position[mismatches], lcp = (
                    self._nearest(
                        symbol[mismatches], run[mismatches], position[mismatches]
                    )
                )
                match_length[mismatches] = np.minimum(match_length[mismatches], lcp)
            row = row + self._shifts[run]
            position = (position - 1) % self._size
            statistics[offsets] = match_length = np.minimum(
                match_length + 1, self._max_length
            )
        return statistics

    def _nearest(
        self, symbol: np.ndarray, run: np.ndarray, position: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the nearest row above or below with `symbol`, whichever shares a longer prefix with the current suffix.

        Returns its run, row, position and longest common prefix (LCP) length, which is -1 if the text lacks the symbol.
        """
        insert_index = np.searchsorted(self._sorted_runs, symbol * self.runs + run)
        run_above = self._by_symbol[insert_index - 1]
        run_below = self._by_symbol[insert_index % self.runs]
        sample_above = self._last_samples[run_above]
        sample_below = self._first_samples[run_below]
        current_suffix = self._suffixes[position]

        def compute_lcp(candidate_run: np.ndarray, sample: np.ndarray) -> np.ndarray:
            is_mismatch = self._suffixes[sample] != current_suffix
            is_mismatch[:, -1] = True
            return np.where(
                self._symbols[candidate_run] == symbol, is_mismatch.argmax(axis=1), -1
            )

        lcp_above = compute_lcp(run_above, sample_above)
        lcp_below = compute_lcp(run_below, sample_below)
        use_above = lcp_above >= lcp_below
        row = np.where(
            use_above, self._bounds[run_above + 1] - 1, self._bounds[run_below]
        )
        return (
            np.where(use_above, run_above, run_below),
            row,
            np.where(use_above, sample_above, sample_below),
            np.maximum(lcp_above, lcp_below),
        )
