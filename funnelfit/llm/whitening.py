"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

Vectors are deduplicated in one shuffle and materialized. One pass sums them and a second sums their
centred outer products, so only the covariance matrix is collected to the driver. Its components are
broadcast, and the rows are whitened without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelfit.functions.sql import literal, aliased_columns
from funnelfit.llm.spectral import leading_components, eigenvalue_tolerance
from funnelfit.plans.passes import sum_vectors_by_key
from funnelfit.plans.sizing import max_useful_tasks
from funnelfit.plans.staging import materialize

# Limits the collected covariance matrix and the broadcast components to 128 MB.
MAX_DIMENSIONS = 4096

_LEAST_BYTES_PER_TASK = 2**20
_MAX_CELLS_PER_BATCH = 2**21
_MAX_QUANTIZED_VALUE = 2.0**52


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantize values to the integers floor(scale * value) + offset, so that sums are exact.

    Vectors that differ only by noise become duplicates. Scaled values are clipped to +/- 2^52.
    """

    scale: int
    offset: int = 0

    def snapped(self, values: np.ndarray) -> np.ndarray:
        """Return the quantized integer for each value."""
        limit = _MAX_QUANTIZED_VALUE / self.scale
        return (
            np.floor(self.scale * values.clip(-limit, limit)).astype(np.int64)
            + self.offset
        )


@dataclass(frozen=True)
class WhiteningModel:
    """A model fitted on the ``n`` distinct vectors in ``fitted``, with per-dimension ``sums``.

    The rows of ``components`` are unit eigenvectors of the covariance, by descending ``variances``.
    """

    fitted: DataFrame
    n: int
    sums: Sequence[float]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Whiten the output of ``select_valid_vectors``, returning ``vec_id`` and ``whitened``.

        ``whitened`` has one element per component. Quantized vectors also get an exact
        ``deviation``, the sum of (n * value - sum) squared over all dimensions, for ranking
        outliers without rounding error. It is null on 64-bit overflow.
        """
        n = self.n
        sums = self.sums
        is_quantized = _has_integer_vectors(vectors)
        broadcast_params = vectors.sparkSession.sparkContext.broadcast(
            (self._mean, self._projection)
        )

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            mean, projection = broadcast_params.value
            for batch, centred in _centre_batches(batches, mean):
                columns = {
                    "vec_id": batch["vec_id"],
                    "whitened": _to_list_array(centred @ projection),
                }
                if is_quantized:
                    values = batch["vector"].flatten().to_numpy().reshape(centred.shape)
                    columns["deviation"] = _compute_deviations(values, centred, n, sums)
                yield pa.record_batch(columns)

        schema = f"vec_id bigint, whitened array<double>{', deviation bigint' if is_quantized else ''}"
        return vectors.mapInArrow(project, schema)

    def identity_error(self) -> float:
        """Return the maximum of abs(covariance - identity) for the whitened training vectors."""
        covariance = _covariance(self.fitted, self.n, self._mean, self._projection)
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    @property
    def _mean(self) -> np.ndarray:
        return _split_mean(self.sums, self.n)

    @property
    def _projection(self) -> np.ndarray:
        return self.components.T / np.sqrt(self.variances)


def whiten(
    embeddings: DataFrame,
    components: int = MAX_DIMENSIONS,
    grid: QuantizationGrid | None = None,
) -> DataFrame:
    """Return each ``vec_id`` and its ``whitened`` embedding, with up to ``components`` dimensions.

    Rows whose ``embedding`` is null or contains a null or non-finite value are dropped. Vectors are
    zero-padded to the longest length, and a length above ``MAX_DIMENSIONS`` raises an error.
    Duplicates count once when fitting but are all returned, as are rows with null IDs.
    Zero-variance components are dropped, so a single vector has no components. Components with
    equal variance form an arbitrary basis of their eigenspace. Extra columns are ignored, and empty
    input yields no rows.
    """
    vectors = select_valid_vectors(embeddings, grid)
    return (
        fit_whitening(vectors, components).apply(vectors).select("vec_id", "whitened")
    )


def select_valid_vectors(
    embeddings: DataFrame, grid: QuantizationGrid | None = None
) -> DataFrame:
    """Return ``vec_id`` and a zero-padded, optionally quantized ``vector`` per finite embedding."""
    df = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding").dropna(
        subset="embedding"
    )
    dim = _max_valid_length(df)
    if dim > MAX_DIMENSIONS:
        raise ValueError(
            f"a vector has {dim} entries, and {MAX_DIMENSIONS} is the most"
        )

    def prepare_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, dim):
            lists = batch["embedding"]
            row_indices = np.arange(len(batch)).repeat(lists.value_lengths().to_numpy())
            invalid_counts = np.bincount(
                row_indices[~np.isfinite(_flatten_to_numpy(lists))],
                minlength=len(batch),
            )
            ids, lists = batch.filter(invalid_counts == 0).columns
            matrix = np.zeros((len(ids), dim))
            matrix[np.arange(dim) < lists.value_lengths().to_numpy()[:, None]] = (
                _flatten_to_numpy(lists)
            )
            vectors = _to_list_array(grid.snapped(matrix) if grid else matrix + 0.0)
            yield pa.record_batch([ids, vectors], ["vec_id", "vector"])

    element_type = "bigint" if grid else "double"
    return df.mapInArrow(
        prepare_vectors, f"vec_id bigint, vector array<{element_type}>"
    )


def fit_whitening(
    vectors: DataFrame, components: int = MAX_DIMENSIONS
) -> WhiteningModel:
    """Fit on the distinct vectors from ``select_valid_vectors``, using population covariance."""
    training_df = materialize(vectors.select("vector").distinct(), "distinct-vectors")
    training_df = training_df.coalesce(
        max_useful_tasks(training_df, _LEAST_BYTES_PER_TASK)
    )
    value_expr, sum_type = (
        ("CAST(col AS DECIMAL(28, 0))", int)
        if _has_integer_vectors(training_df)
        else ("col", float)
    )
    dim_stats = (
        training_df.selectExpr("posexplode_outer(vector)")
        .groupBy("pos")
        .agg(*aliased_columns(n="count(*)", total=f"sum({value_expr})"))
        .collect()
    )
    n = dim_stats[0].n if dim_stats else 0
    sums = [sum_type(row.total) for row in sorted(dim_stats) if row.pos is not None]
    covariance = _covariance(training_df, n, _split_mean(sums, n))
    variances, eigenvectors = leading_components(covariance, components)
    has_variance = variances > eigenvalue_tolerance(covariance)
    return WhiteningModel(
        training_df,
        n,
        sums,
        eigenvectors[has_variance],
        variances[has_variance],
        float(np.trace(covariance)),
    )


def _max_valid_length(df: DataFrame) -> int:
    """Return the length of the longest finite vector. Checking one longest row usually suffices."""
    is_finite = (
        f"forall(embedding, c -> coalesce(abs(double(c)) < {literal(np.inf)}, false))"
    )
    size_expr = "size(embedding)"
    max_length = df.selectExpr(f"max({size_expr})").first()[0] or 0
    if df.where(f"{size_expr} = {max_length}").limit(1).where(is_finite).isEmpty():
        return df.where(is_finite).selectExpr(f"max({size_expr})").first()[0] or 0
    return max_length


def _has_integer_vectors(vectors: DataFrame) -> bool:
    return dict(vectors.dtypes)["vector"] == "array<bigint>"


def _compute_deviations(
    values: np.ndarray, centred: np.ndarray, n: int, sums: Sequence[int]
) -> pa.Array:
    """Compute exact deviations modulo 2^64, using a float estimate to help null out overflows."""
    diffs = n * values.view(np.uint64) - np.array(
        [total % 2**64 for total in sums], np.uint64
    )
    deviations = (diffs * diffs).sum(axis=1, dtype=np.uint64).view(np.int64)
    return pa.array(
        deviations,
        mask=(deviations < 0) | (((n * centred) ** 2).sum(axis=1) > 1.5 * 2.0**63),
    )


def _split_mean(sums: Sequence[float], n: int) -> np.ndarray:
    """Split the mean into coarse and remainder rows to avoid precision loss with large offsets."""
    coarse = [total // n if isinstance(total, int) else total / n for total in sums]
    return np.array(
        [coarse, [(total - n * part) / n for total, part in zip(sums, coarse)]], float
    )


def _covariance(
    training_df: DataFrame,
    n: int,
    mean: np.ndarray,
    projection: np.ndarray | None = None,
) -> np.ndarray:
    """Compute the covariance of the vectors or their projections, centring before multiplying."""
    dim = mean.shape[1] if projection is None else projection.shape[1]
    if not dim:
        return np.zeros((0, 0))
    broadcast_params = training_df.sparkSession.sparkContext.broadcast(
        (mean, projection)
    )

    def compute_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        local_mean, local_projection = broadcast_params.value
        for _, centred in _centre_batches(batches, local_mean):
            values = centred if local_projection is None else centred @ local_projection
            yield from enumerate([*(values.T @ values), values.sum(axis=0)])

    moment_sums = (
        sum_vectors_by_key(training_df, compute_moments)
        .toArrow()
        .sort_by("key")["vector"]
        .combine_chunks()
    )
    moments = _flatten_to_numpy(moment_sums).reshape(dim + 1, dim) / n
    return moments[:-1] - np.outer(moments[-1], moments[-1])


def _slice_batches(
    batches: Iterator[pa.RecordBatch], dim: int
) -> Iterator[pa.RecordBatch]:
    max_rows = _MAX_CELLS_PER_BATCH // max(dim, 1)
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _centre_batches(
    batches: Iterator[pa.RecordBatch], mean: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    dim = mean.shape[1]
    for batch in _slice_batches(batches, dim):
        yield batch, _flatten_to_numpy(batch["vector"]).reshape(len(batch), dim) - mean[
            0
        ] - mean[1]


def _flatten_to_numpy(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(float)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
