"""Change point detection by optimal segmentation of a series."""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Equal-length series are segmented in batches of about this many values to bound task memory.
MAX_VALUES_PER_BATCH = 500_000


def optimal_segment_boundaries(series: Column, max_segments: int) -> Column:
    """Split an array into ``max_segments`` segments, minimizing squared error around their means.

    Returns the segment start offsets, followed by the array's length. An array that is too short
    gets one segment per element. Uses dynamic programming to find the exact optimum.
    """

    # Both functions are nested so they are pickled by value and executors need not import them.
    def compute_boundaries(values: np.ndarray) -> np.ndarray:
        """Compute segment boundaries for each row of a matrix of equal-length series."""
        num_series, length = values.shape
        num_segments = min(max_segments, length)
        centred = values - values.mean(axis=1, keepdims=True)
        prefix_sums = np.pad(centred.cumsum(axis=1), ((0, 0), (1, 0)))

        # Minimizing the error is equivalent to maximizing the total of each segment's sum**2 / size.
        # gain[k, :, end] is that maximum for k segments over the first `end` values.
        gain = np.full((num_segments + 1, num_series, length + 1), -np.inf)
        gain[0, :, 0] = 0
        last_start = np.zeros(gain.shape, dtype=np.int32)
        for end in range(1, length + 1):
            last_gain = (prefix_sums[:, [end]] - prefix_sums[:, :end]) ** 2 / np.arange(
                end, 0, -1
            )
            candidates = gain[:-1, :, :end] + last_gain
            gain[1:, :, end] = candidates.max(axis=2)
            last_start[1:, :, end] = candidates.argmax(axis=2)

        boundaries = np.full((num_series, num_segments + 1), length, dtype=np.int32)
        for k in range(num_segments, 0, -1):
            boundaries[:, k - 1] = last_start[
                k, np.arange(num_series), boundaries[:, k]
            ]
        return boundaries

    @F.pandas_udf("array<int>")
    def segment_batch(batch: pd.Series) -> pd.Series:
        lengths = batch.map(len)
        chunk_ids = lengths.groupby(lengths).cumsum() // MAX_VALUES_PER_BATCH
        results = [
            pd.Series(
                list(compute_boundaries(np.stack(group.to_list()))), index=group.index
            )
            for _, group in batch.groupby([lengths, chunk_ids])
        ]
        return pd.concat(results).sort_index()

    return segment_batch(series)
