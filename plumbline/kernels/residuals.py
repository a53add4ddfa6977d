"""Matrix products for principal component analysis."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from plumbline.kernels.arrays import (
    first_row_indices,
    coalesce_batches,
    group_codes,
    keyed_table,
)

PRODUCT_SCHEMA = "cell int, product double"
RESIDUAL_SCHEMA = "n bigint, error double, squares array<double>"

_VALUES_PER_PASS = 2_000_000


class Projection(NamedTuple):
    """Standardization parameters and the retained principal components, one per matrix column.

    A NaN center marks an input column with no values.
    """

    columns: Sequence[str]
    centers: np.ndarray
    spreads: np.ndarray
    components: np.ndarray


def cross_products(
    batches: Iterable[pa.RecordBatch], projection: Projection
) -> Iterator[pa.RecordBatch]:
    """Compute the Gram matrix of a partition's standardized columns, emitting one row per matrix cell."""
    n_columns = len(projection.columns)
    gram_matrix = np.zeros((n_columns, n_columns))
    for table in coalesce_batches(batches, _VALUES_PER_PASS // n_columns):
        z = _standardize(table, projection)
        gram_matrix += z.T @ z
    yield pa.record_batch(
        {
            "cell": np.arange(gram_matrix.size, dtype=np.int32),
            "product": gram_matrix.ravel(),
        }
    )


def residual_sums(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], projection: Projection
) -> Iterator[pa.RecordBatch]:
    """Compute partial sums per group: row count, residual L2 norms, and each column's squared residuals."""
    n_columns = len(projection.columns)
    for table in coalesce_batches(batches, _VALUES_PER_PASS // n_columns):
        z = _standardize(table, projection)
        squared_residuals = (
            z - (z @ projection.components) @ projection.components.T
        ) ** 2
        codes = group_codes(table, keys)
        sum_squares = np.column_stack(
            [np.bincount(codes, column) for column in squared_residuals.T]
        ).ravel()
        yield from keyed_table(
            table,
            keys,
            first_row_indices(codes),
            n=np.bincount(codes),
            error=np.bincount(codes, np.sqrt(squared_residuals.sum(axis=1))),
            squares=pa.ListArray.from_arrays(
                np.arange(0, len(sum_squares) + 1, n_columns, dtype=np.int32),
                sum_squares,
            ),
        ).to_batches()


def _standardize(table: pa.Table, projection: Projection) -> np.ndarray:
    """Standardize the columns. Missing values are imputed with the center, which standardizes to 0."""
    values = np.column_stack([table[name].to_numpy() for name in projection.columns])
    z = (values - projection.centers) / projection.spreads
    return np.where(np.isfinite(z), z, 0.0)
