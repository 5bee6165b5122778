"""Per-group row count, mean and centred scatter matrix in one pass over the rows.

Each task centres its Arrow batches on their own mean and multiplies the centred block with
itself (one BLAS call per group and batch), so no row is shuffled.  Partial moments are
merged with the pairwise formula of Chan, Golub and LeVeque,
``G = G1 + G2 + (n1·n2/n)·δδᵀ`` with ``δ = μ2 − μ1``, which never forms ``YᵀY − Nμμᵀ`` and
so keeps its digits on data far from the origin.  The merge runs inside Spark as a tree of
grouped steps with a bounded fan-in, so neither the driver nor one task holds one partial per
input partition.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Partials merged by one grouped task at each level of the merge tree.
MERGE_FAN_IN = 16
# Tasks that read one input file, as a rule at most; more of them only make the last merge wider.
TASKS_PER_FILE = 8


def _merge_into(acc, n_b, mean_b, scat_b):
    """Chan et al. pairwise merge of (n, mean, scatter) into ``acc`` (a 3-list)."""
    n_a, mean_a, scat_a = acc
    n = n_a + n_b
    delta = mean_b - mean_a
    acc[0] = n
    acc[1] = mean_a + delta * (n_b / n)
    if scat_a is not None:
        acc[2] = scat_a + scat_b + np.outer(delta, delta) * (n_a * n_b / n)
    return acc


def _block_moments(block: np.ndarray, full: bool):
    mean = block.mean(axis=0)
    centred = block - mean
    if full:
        scat = centred.T @ centred
    else:
        scat = np.einsum("ij,ij->j", centred, centred)
    return block.shape[0], mean, scat


def _merge_diag(acc, n_b, mean_b, m2_b):
    n_a, mean_a, m2_a = acc
    n = n_a + n_b
    delta = mean_b - mean_a
    acc[0] = n
    acc[1] = mean_a + delta * (n_b / n)
    acc[2] = m2_a + m2_b + delta * delta * (n_a * n_b / n)
    return acc


def _partials_fn(key: str, vec: str, full: bool):
    merge = _merge_into if full else _merge_diag

    def fn(batches):
        from pyspark import TaskContext

        acc: dict = {}
        for rb in batches:
            if rb.num_rows == 0:
                continue
            keys = rb.column(rb.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
            vecs = rb.column(rb.schema.get_field_index(vec))
            uniq, inv = np.unique(keys, return_inverse=True)
            for g, name in enumerate(uniq):
                idx = np.nonzero(inv == g)[0]
                sub = vecs.take(pa.array(idx))
                lengths = np.asarray(sub.value_lengths())
                width = int(lengths[0])
                if (lengths != width).any():
                    raise ValueError(f"group {name!r}: rows of different widths in one matrix")
                block = np.asarray(sub.flatten(), dtype=np.float64).reshape(len(idx), width)
                n_b, mean_b, scat_b = _block_moments(block, full)
                if name in acc:
                    merge(acc[name], n_b, mean_b, scat_b)
                else:
                    acc[name] = [n_b, mean_b, scat_b]
        part = TaskContext.get().partitionId()
        for name, (n, mean, scat) in acc.items():
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([name], pa.string()),
                    pa.array([part], pa.int64()),
                    pa.array([int(n)], pa.int64()),
                    _one_list(mean),
                    _one_list(np.asarray(scat).ravel()),
                ],
                schema=_schema(key),
            )

    return fn


def _one_list(values: np.ndarray) -> pa.ListArray:
    """A one-element ``list<double>`` array over a NumPy buffer, without Python floats."""
    flat = pa.array(np.ascontiguousarray(values, dtype=np.float64))
    return pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat)


def _schema(key: str) -> pa.Schema:
    return pa.schema(
        [
            (key, pa.string()),
            ("part", pa.int64()),
            ("n", pa.int64()),
            ("mean", pa.list_(pa.float64())),
            ("scatter", pa.list_(pa.float64())),
        ]
    )


def _ddl(key: str) -> str:
    return f"{key} string, part bigint, n bigint, mean array<double>, scatter array<double>"


def _list_rows(col: pa.ChunkedArray) -> list[np.ndarray]:
    """The rows of a ``list<double>`` column as NumPy views over its buffers."""
    arr = col.combine_chunks()
    flat = np.asarray(arr.flatten(), dtype=np.float64)
    lengths = np.asarray(arr.value_lengths(), dtype=np.int64)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return [flat[bounds[i]: bounds[i + 1]] for i in range(len(lengths))]


def _merge_group_fn(key: str, full: bool):
    merge = _merge_into if full else _merge_diag

    def fn(table: pa.Table) -> pa.Table:
        ns = table.column("n").to_pylist()
        means = _list_rows(table.column("mean"))
        scats = _list_rows(table.column("scatter"))
        acc = None
        for n, mean, scat in zip(ns, means, scats):
            if full:
                scat = scat.reshape(mean.size, mean.size)
            if acc is None:
                acc = [int(n), mean.copy(), scat.copy()]
            else:
                merge(acc, int(n), mean, scat)
        return pa.Table.from_arrays(
            [
                pa.array([table.column(key)[0].as_py()], pa.string()),
                pa.array([table.column("part")[0].as_py()], pa.int64()),
                pa.array([acc[0]], pa.int64()),
                _one_list(acc[1]),
                _one_list(np.asarray(acc[2]).ravel()),
            ],
            schema=_schema(key),
        )

    return fn


def moments(df: DataFrame, key: str = "dataset", vec: str = "features", full: bool = True,
            fan_in: int = MERGE_FAN_IN) -> DataFrame:
    """Per ``key``: ``n``, ``mean`` and the centred scatter matrix of the ``vec`` rows.

    With ``full=True`` the ``scatter`` column holds the D×D matrix ``Σ (y−μ)ᵀ(y−μ)`` row-major;
    otherwise only its diagonal (per-column sums of squared deviations), for wide data.
    Every row of a key must have the same width.
    """
    rows = df.select(F.col(key).cast("string").alias(key), F.col(vec).cast("array<double>").alias(vec))
    # An upper bound on the tasks, from settings and file names alone: asking for the number runs the input.
    n_parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), TASKS_PER_FILE * len(df.inputFiles()))
    partials = rows.mapInArrow(_partials_fn(key, vec, full), _ddl(key))
    return merge_partials(partials, key, n_parts, full, fan_in)


def merge_partials(partials: DataFrame, key: str, n_parts: int, full: bool = True,
                   fan_in: int = MERGE_FAN_IN) -> DataFrame:
    """Merge ``(key, part, n, mean, scatter)`` partials with ``part`` in ``0..n_parts−1`` into
    one row per key, through ``ceil(log_fan_in(n_parts))`` levels of grouped merges."""
    levels = max(0, math.ceil(math.log(n_parts, fan_in)) - 1) if n_parts > 1 else 0
    merge = _merge_group_fn(key, full)
    for _ in range(levels):
        partials = (
            partials.withColumn("part", F.floor(F.col("part") / fan_in))
            .groupBy(key, "part")
            .applyInArrow(merge, _ddl(key))
        )
    return partials.groupBy(key).applyInArrow(merge, _ddl(key)).drop("part")


def scatter_long(mom: DataFrame, key: str = "dataset") -> DataFrame:
    """Explode the scatter matrix into ``(key, i, j, value)`` rows."""
    return mom.select(
        key,
        F.size("mean").alias("_d"),
        F.posexplode("scatter").alias("_pos", "value"),
    ).select(
        key,
        (F.col("_pos") / F.col("_d")).cast("int").alias("i"),
        (F.col("_pos") % F.col("_d")).cast("int").alias("j"),
        "value",
    )
