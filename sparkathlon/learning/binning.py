"""Quantile binning of each feature in a vector column, using Spark's approximate quantiles over all rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, constant
from sparkathlon.functions.numeric import is_finite
from sparkathlon.operators.batches import to_matrix

MAX_BINS = 2**16
# Each tail is subdivided by one edge for every this many bins.
BINS_PER_TAIL_BORDER = 16
_MIN_FLOAT = np.finfo(float).min


@dataclass(frozen=True)
class Bins:
    """Ascending upper bin edges (``borders``) for each feature. The first bin holds missing values."""

    borders: tuple[np.ndarray, ...]

    @staticmethod
    def fit(
        df: DataFrame, vector: ColumnOrName, num_features: int, max_bins: int
    ) -> Bins:
        """Fit at most ``max_bins`` bins for each feature of the vector.

        Bins have roughly equal frequency, except in the tails. A second quantile sketch repeatedly halves the two
        outermost bins, so that a few outliers among millions of rows can still be separated from the rest.
        """
        if not 4 <= max_bins <= MAX_BINS:
            raise ValueError(f"an input needs from 4 to {MAX_BINS} bins")
        tail_splits = max_bins // BINS_PER_TAIL_BORDER
        values_df = df.select(F.posexplode(vector).alias("place", "value")).filter(
            is_finite("value")
        )
        probabilities = np.linspace(
            0, 1, max_bins - 2 * tail_splits - 2, endpoint=False
        )
        edges = dict(
            values_df.groupBy("place").agg(_approx_quantiles(probabilities)).collect()
        )
        if tail_splits and edges:
            tail_bounds = [
                [edges[feature][1], edges[feature][-1]] if feature in edges else None
                for feature in range(num_features)
            ]
            low, high = (
                constant(tail_bounds, "array<array<double>>")[F.col("place")][side]
                for side in (0, 1)
            )
            tails = values_df.filter(~F.col("value").between(low, high)).groupBy(
                "place", F.col("value") > high
            )
            probabilities = 0.5 ** np.arange(1, tail_splits + 1)
            for feature, is_upper, quantiles in tails.agg(
                _approx_quantiles(np.append(probabilities, 1 - probabilities))
            ).collect():
                edges[feature] += (
                    quantiles[tail_splits:] if is_upper else quantiles[:tail_splits]
                )
        return Bins(
            tuple(
                np.unique([_MIN_FLOAT, *edges.get(feature, []), np.inf])
                for feature in range(num_features)
            )
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of bins for each feature."""
        return np.array([len(edges) for edges in self.borders])

    def packed(self, vector: ColumnOrName) -> Column:
        """Encode each row's bin indices as a binary value, using two bytes per feature."""

        def pack(vectors: pa.Array) -> pa.Array:
            columns = np.fmax(to_matrix(vectors), _MIN_FLOAT).T
            bin_indices = np.column_stack(
                [*map(np.searchsorted, self.borders, columns)]
            ).astype("<u2", order="C")
            rows = pa.Array.from_buffers(
                pa.binary(2 * len(columns)),
                len(bin_indices),
                [None, pa.py_buffer(bin_indices)],
            )
            return rows.cast(pa.binary())

        return F.arrow_udf(pack, "binary")(vector)


def unpack_bins(packed: pa.Array) -> np.ndarray:
    """Decode the output of :meth:`Bins.packed` into a column-major matrix of bin indices."""
    data = b"".join(packed.to_numpy(zero_copy_only=False))
    return np.asfortranarray(np.frombuffer(data, "<u2").reshape(len(packed), -1))


def _approx_quantiles(probabilities: np.ndarray) -> Column:
    return F.percentile_approx(
        "value",
        F.expr(f"array({', '.join(f'{p!r}D' for p in probabilities.tolist())})"),
    )
