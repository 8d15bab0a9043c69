"""Embed term vectors using latent semantic analysis (Deerwester et al., 1990).

Terms that co-occur in postings get similar embeddings, so a CV that mentions "Kotlin" is close to
a posting that mentions "Java". Every posting term is included, however rare, either hashed into a
fixed number of slots or assigned its own. The latent space is computed by subspace iteration
(Halko, Martinsson and Tropp, 2011), which never materializes the term-by-term Gram matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, sequence

from vitaweave.learning.common import SEED, TOKEN_SLOTS
from vitaweave.operators import kernels

DIMENSIONS = 48
_OVERSAMPLING_DIMENSIONS = 16
_POWER_ITERATIONS = 4
_ROWS_PER_BATCH = 512


def _iter_batch_products(
    terms: pa.Array, weights: pa.Array, basis: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each batch's sparse entries (row indices, slots, weights) and its product with the basis."""
    for start in range(0, len(terms), _ROWS_PER_BATCH):
        batch_terms = terms.slice(start, _ROWS_PER_BATCH)
        row_indices = kernels.parent_indices(batch_terms)
        slots = batch_terms.flatten().to_numpy() - 1
        values = weights.slice(start, _ROWS_PER_BATCH).flatten().to_numpy()[:, None]
        projections = np.zeros((len(batch_terms), basis.shape[1]))
        np.add.at(projections, row_indices, values * basis[slots])
        yield row_indices, slots, values, projections


def fit_latent_space(
    vectors: DataFrame, width: int = TOKEN_SLOTS, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return ``term_rank, direction`` for each of the ``width`` slots that occurs in the packed posting vectors.

    Each iteration multiplies a basis by the posting matrix and its transpose. Only that basis, with
    ``width`` rows and slightly more than ``dimensions`` columns, is broadcast and collected.
    """
    slots = np.arange(width)
    sketch = np.random.default_rng(SEED).standard_normal(
        (width, dimensions + _OVERSAMPLING_DIMENSIONS), np.float32
    )
    for iteration in range(_POWER_ITERATIONS):
        slots, sketch = _multiply_gram_matrix(
            vectors, width, slots, np.linalg.qr(sketch).Q if iteration else sketch
        )
    singular_vectors, singular_values, _ = np.linalg.svd(sketch, full_matrices=False)
    components = (singular_vectors * (singular_values > 1e-9))[:, :dimensions]
    latent_space = pa.table(
        {
            "term_rank": (slots + 1).astype(np.int32),
            "direction": kernels.as_lists(components),
        }
    )
    return vectors.sparkSession.createDataFrame(latent_space)


def _scatter_rows(width: int, slots: np.ndarray, rows: np.ndarray) -> np.ndarray:
    matrix = np.zeros((width, max(rows.shape[1], 1)))
    matrix[slots, : rows.shape[1]] = rows
    return matrix


def _as_matrix(table: pa.Table, column: str) -> np.ndarray:
    return kernels.flatten_column(table, column).reshape(
        len(table), -1 if len(table) else 0
    )


def _multiply_gram_matrix(
    vectors: DataFrame, width: int, slots: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Multiply the Gram matrix by the basis, returning the slots in use and their rows of the product."""
    broadcast_basis = vectors.sparkSession.sparkContext.broadcast((width, slots, basis))

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        dense_basis = _scatter_rows(*broadcast_basis.value)
        product = np.zeros(dense_basis.shape)
        for batch in batches:
            for row_indices, batch_slots, values, projections in _iter_batch_products(
                batch["terms"], batch["weights"], dense_basis
            ):
                np.add.at(product, batch_slots, values * projections[row_indices])
        nonzero_slots = np.flatnonzero(product.any(axis=1))
        yield pa.record_batch(
            {"slot": nonzero_slots, "image": kernels.as_lists(product[nonzero_slots])}
        )

    partial_sums = vectors.select("terms", "weights").mapInArrow(
        multiply_partition, "slot long, image array<double>"
    )
    vector_sum = vector_to_array(Summarizer.sum(array_to_vector("image"))).alias(
        "image"
    )
    sums = partial_sums.groupBy("slot").agg(vector_sum).toArrow().sort_by("slot")
    return sums["slot"].to_numpy(), _as_matrix(sums, "image")


def project(
    vectors: DataFrame, latent_space: DataFrame, width: int = TOKEN_SLOTS
) -> DataFrame:
    """Project packed term vectors to packed unit vectors in the latent space. Zero vectors stay zero."""
    space_table = latent_space.toArrow()
    slots = space_table["term_rank"].to_numpy() - 1
    components = _as_matrix(space_table, "direction")
    broadcast_basis = vectors.sparkSession.sparkContext.broadcast(
        (width, slots, components)
    )

    @arrow_udf("array<double>")
    def project_batch(terms: pa.Array, weights: pa.Array) -> pa.Array:
        projections = np.vstack(
            [
                batch[-1]
                for batch in _iter_batch_products(
                    terms, weights, _scatter_rows(*broadcast_basis.value)
                )
            ]
        )
        return kernels.as_lists(
            projections
            / np.maximum(np.linalg.norm(projections, axis=1, keepdims=True), 1e-6)
        )

    dimension_ids = sequence(lit(1), lit(max(components.shape[1], 1)))
    return vectors.withColumns(
        {"weights": project_batch("terms", "weights"), "terms": dimension_ids}
    )
