"""Mix a corpus to target word counts by entropy balancing (Hainmueller, Political Analysis 2012).

The sampling rates that meet the targets with minimum per-word relative entropy to the prior rates
are ``min(max_copies, prior * exp(sum of the multipliers of the document's targets))``.
The multipliers minimize a convex dual, whose gradient and Hessian are aggregated in Spark at each
Newton step. The rates are then rounded to integer copy counts that keep the totals on target.
"""

import json
from collections.abc import Hashable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_repeat,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    floor,
    from_json,
    greatest,
    inline,
    least,
    lit,
    rint,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type

from viewtrail.functions.draws import uniform
from viewtrail.llm.columns import pack_row, text_or_empty, unpack_row, word_count
from viewtrail.llm.joins import lookup_by_row_count
from viewtrail.sources.scratch import drop_materialized, materialize

MAX_TARGETS = 1_000_000
MAX_NEWTON_STEPS = 100
TOLERANCE = 1e-10
DRAW_BUCKETS = 4_096

# A multiplier low enough that its rate underflows to exactly 0.
_LOG_ZERO = -1e4


@dataclass(frozen=True)
class MixSpec:
    """Target word counts per value of one or more columns, e.g. ``{"source": {"web": 1e9}}``.

    Null is treated as a regular value, and values without a target are unconstrained. Each document
    is sampled at most ``max_copies`` times. ``prior`` optionally names a column of initial relative
    rates, such as a quality score; null and negative priors are treated as 0.
    """

    targets: Mapping[str, Mapping[Hashable, float]]
    max_copies: int = 2
    prior: str | None = None
    seed: int = 0

    @property
    def columns(self) -> list[str]:
        """The input columns required by this spec, excluding ``doc_id``."""
        return sorted({*self.targets, self.prior} - {None, "doc_id"})


@dataclass(frozen=True)
class MixSolution:
    """A fitted ``MixSpec``, with one multiplier per target and one rounding cutoff per cell."""

    recipe: MixSpec
    multipliers: np.ndarray
    cutoffs: DataFrame

    def with_copies(self, docs: DataFrame) -> DataFrame:
        """Add or replace the sampling ``rate`` and integer ``copies`` columns."""
        drawn = _with_random_draws(
            _assign_cells(docs, self.recipe), self.recipe, self.multipliers
        )
        with_cutoffs = lookup_by_row_count(drawn, self.cutoffs, "cell")
        rounds_up = coalesce(col("draw") < col("cutoff"), lit(False))
        copies = (floor("rate") + rounds_up.cast("int")).cast("int")
        return unpack_row(with_cutoffs, rate=col("rate"), copies=copies)

    def resample(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each row of ``docs`` repeated unchanged once per copy."""
        packed = docs.select(
            "doc_id", *self.recipe.columns, struct("*").alias("_whole")
        )
        repeated_rows = array_repeat("_whole", col("copies"))
        return self.with_copies(packed).select(inline(repeated_rows))


def measure_sizes(docs: DataFrame, *columns: str) -> DataFrame:
    """Materialize each row's ``doc_id``, ``columns`` and ``size`` in words (0 for null text)."""
    size = word_count(text_or_empty()).alias("size")
    return materialize(docs.select("doc_id", *columns, size), "sizes")


def group_sizes(doc_sizes: DataFrame, column: str) -> dict[Hashable, int]:
    """Return the word count per value of ``column``, in ascending key order with null last."""
    totals = doc_sizes.groupBy(column).agg(F.sum("size")).take(MAX_TARGETS + 1)
    if len(totals) > MAX_TARGETS:
        raise ValueError(
            f"{column} has more than {MAX_TARGETS} values; group them first"
        )
    return dict(sorted(totals, key=lambda row: (row[0] is None, row[0])))


def allocate_capped_budget(
    sizes: Mapping[Hashable, int],
    weights: Mapping[Hashable, float],
    budget: float,
    cap: float,
) -> dict[Hashable, float]:
    """Allocate ``budget`` by positive weights, limiting each group to ``cap`` times its size.

    The excess from capped groups is redistributed to the remaining groups by weight.
    """
    allocations = {}
    remaining_weight = sum(weights[group] for group in sizes)
    for group in sorted(sizes, key=lambda group: sizes[group] / weights[group]):
        allocations[group] = float(
            min(cap * sizes[group], budget * weights[group] / remaining_weight)
        )
        budget = budget - allocations[group]
        remaining_weight = remaining_weight - weights[group]
    return {group: allocations[group] for group in sizes}


def fit_mix(doc_sizes: DataFrame, spec: MixSpec) -> MixSolution:
    """Fit ``spec`` to rows with ``doc_id``, ``size`` and the columns the spec references.

    Documents with the same targets form a *cell*, whose rounded total differs from its exact total
    by at most half a document. Rows with duplicate ids are rounded the same way. Targets with no
    matching words are ignored, and jointly infeasible targets raise ``ValueError``.
    """
    doc_cells = _assign_cells(doc_sizes, spec).withColumn(
        "size", coalesce("row.size", lit(0))
    )
    totals = doc_cells.groupBy("cell", "prior").agg(F.sum("size").alias("size"))
    cells = materialize(totals.where(col("size") * col("prior") > 0), "cells")
    multipliers = _solve_dual(cells, spec)
    drop_materialized(cells)
    return MixSolution(
        spec,
        multipliers,
        _compute_cutoffs(_with_random_draws(doc_cells, spec, multipliers)),
    )


def with_group_values(df: DataFrame, column: str, **mappings: Mapping) -> DataFrame:
    """Add one column per keyword argument by null-safe lookup of ``column`` in its mapping."""
    groups = list(next(iter(mappings.values())))
    key_type = to_arrow_type(df.select(column).schema[0].dataType)
    fields = {
        name: np.array([mapping[group] for group in groups])
        for name, mapping in mappings.items()
    }
    lookup = df.sparkSession.createDataFrame(
        pa.table({"_group": pa.array(groups, key_type)} | fields)
    )
    join_condition = col(column).eqNullSafe(col("_group"))
    return df.join(broadcast(lookup), join_condition, "left").drop("_group")


def _assign_cells(df: DataFrame, spec: MixSpec) -> DataFrame:
    """Pack each row and add its ``prior`` and ``cell``, the array of its target indices."""
    if sum(map(len, spec.targets.values())) > MAX_TARGETS:
        raise ValueError(f"a recipe may have at most {MAX_TARGETS} targets")
    prior = greatest(col("row")[spec.prior], lit(0.0)) if spec.prior else lit(1.0)
    doc_cells = pack_row(df).withColumns(
        {"prior": prior, "cell": array().cast("array<int>")}
    )
    offset = 0
    for column, column_targets in spec.targets.items():
        target_indices = {value: i for i, value in enumerate(column_targets, offset)}
        cell = array_compact(array_append("cell", col("number").cast("int")))
        indexed = with_group_values(doc_cells, f"row.{column}", number=target_indices)
        doc_cells, offset = indexed.withColumn("cell", cell).drop(
            "number"
        ), offset + len(column_targets)
    return doc_cells


def _sampling_rate(spec: MixSpec, multipliers: np.ndarray) -> Column:
    multiplier_array = from_json(lit(json.dumps(multipliers.tolist())), "array<double>")
    log_scale = aggregate("cell", lit(0.0), lambda acc, i: acc + multiplier_array[i])
    return least(col("prior") * exp(log_scale), lit(float(spec.max_copies)))


def _solve_dual(cells: DataFrame, spec: MixSpec) -> np.ndarray:
    """Solve for the multipliers using a damped Newton method.

    Adding the absolute residuals to the Hessian diagonal limits the step size far from the optimum.
    """
    targets = np.array(
        [
            t
            for column_targets in spec.targets.values()
            for t in column_targets.values()
        ],
        float,
    )
    multipliers = np.where(targets > 0, 0.0, _LOG_ZERO)
    for _ in range(MAX_NEWTON_STEPS):
        with_rates = cells.withColumn("rate", _sampling_rate(spec, multipliers))
        words = col("size") * col("rate")
        uncapped_words = when(col("rate") < spec.max_copies, words).otherwise(0.0)
        pairs = with_rates.withColumn("one", explode("cell")).withColumn(
            "other", explode("cell")
        )
        sums = (
            pairs.groupBy("one", "other")
            .agg(F.sum(words), F.sum(uncapped_words))
            .toArrow()
        )
        rows, columns, expected_words, hessian = (
            column.to_numpy() for column in sums.columns
        )
        diag_indices = rows[rows == columns]
        residuals = np.bincount(
            diag_indices,
            targets[diag_indices] - expected_words[rows == columns],
            len(targets),
        )
        if np.all(np.abs(residuals) <= TOLERANCE * np.abs(targets)):
            return multipliers
        damping = np.abs(residuals) + TOLERANCE * np.maximum(targets, 1)
        multipliers = multipliers + _conjugate_gradients(
            rows, columns, hessian, damping, residuals
        )
    raise ValueError(
        "the targets contradict each other or need more copies than are allowed"
    )


def _conjugate_gradients(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    damping: np.ndarray,
    rhs: np.ndarray,
) -> np.ndarray:
    """Solve ``(A + diag(damping)) x = rhs`` for a sparse COO matrix A, with Jacobi preconditioning."""
    diagonal = damping + np.bincount(rows, values * (rows == columns), len(rhs))
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / diagonal
    error = initial_error = residual @ direction
    for _ in rhs:
        matvec = damping * direction + np.bincount(
            rows, values * direction[columns], len(rhs)
        )
        step_size = error / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        prev_error = error
        error = residual @ (residual / diagonal)
        if error <= 1e-12 * initial_error:
            break
        direction = residual / diagonal + error / prev_error * direction
    return solution


def _with_random_draws(
    doc_cells: DataFrame, spec: MixSpec, multipliers: np.ndarray
) -> DataFrame:
    """Add the sampling ``rate`` and a random ``draw`` from 0 to 1 (null for integer rates).

    Rows with the lowest draws are rounded up. As in Pareto sampling, a larger fractional part
    gives a lower draw.
    """
    with_rates = doc_cells.withColumn(
        "rate", rint(_sampling_rate(spec, multipliers) * 1e9) / 1e9
    )
    fraction = col("rate") % 1
    uniform_draw = uniform(spec.seed, "mixing", "row.doc_id")
    down_weight = uniform_draw * (1 - fraction)
    up_weight = fraction * (1 - uniform_draw)
    return with_rates.withColumn(
        "draw", when(fraction > 0, down_weight / (down_weight + up_weight))
    )


def _compute_cutoffs(drawn: DataFrame) -> DataFrame:
    """Compute the draw ``cutoff`` below which rows are rounded up in each ``cell``.

    The total size of those rows approximates the cell's size-weighted sum of fractional rates.
    A histogram locates the bucket containing the cutoff, so only that bucket needs sorting.
    """
    bucketed = drawn.where(col("draw").isNotNull()).select(
        "cell",
        "draw",
        "size",
        "rate",
        floor(col("draw") * DRAW_BUCKETS).alias("bucket"),
    )
    histogram = bucketed.groupBy("cell", "bucket").agg(
        F.sum("size").alias("size"),
        F.sum(col("size") * (col("rate") % 1)).alias("wanted"),
    )
    cell_window = Window.partitionBy("cell")
    preceding_size = F.sum("size").over(cell_window.orderBy("bucket")) - col("size")
    with_remaining = histogram.withColumn(
        "left", F.round(F.sum("wanted").over(cell_window), 3) - preceding_size
    )
    cutoff_buckets = with_remaining.where(
        (col("left") >= 0) & (col("left") < col("size"))
    )
    boundaries = materialize(cutoff_buckets.select("cell", "bucket", "left"), "edges")
    boundary_rows = lookup_by_row_count(
        bucketed, boundaries, ["cell", "bucket"], "inner"
    )
    draws = boundary_rows.groupBy("cell", "bucket", "left", "draw").agg(
        F.sum("size").alias("size")
    )
    midpoint = F.sum("size").over(cell_window.orderBy("draw")) - col("size") / 2
    cutoff = when(midpoint > col("left"), col("draw"))
    candidates = draws.withColumn(
        "stop", cutoff.otherwise((col("bucket") + 1) / DRAW_BUCKETS)
    )
    return materialize(
        candidates.groupBy("cell").agg(F.min("stop").alias("cutoff")), "cutoffs"
    )
