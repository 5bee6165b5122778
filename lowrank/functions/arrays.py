"""Column expressions over ``array<double>`` rows, kept JVM-side as higher-order functions."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_cells(arr) -> Column:
    """True when no element is null, NaN or infinite."""
    return F.forall(
        _col(arr),
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf)),
    )


def dot(a, b) -> Column:
    """Inner product of two equally long arrays."""
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v
    )


def subtract(a, b) -> Column:
    """Element-wise ``a - b``."""
    return F.zip_with(_col(a), _col(b), lambda x, y: x - y)


def times_columns(vec, columns) -> Column:
    """Row vector times a matrix given as an array of its columns: ``[vec·c for c in columns]``."""
    v = _col(vec)
    return F.transform(_col(columns), lambda c: dot(v, c))


def combine_columns(weights, columns) -> Column:
    """Matrix given as an array of columns times a vector: ``Σ_k weights[k]·columns[k]``."""
    cols, w = _col(columns), _col(weights)
    return F.transform(
        F.element_at(cols, 1),
        lambda _, j: F.aggregate(
            F.sequence(F.lit(0), F.size(cols) - 1),
            F.lit(0.0),
            lambda acc, k: acc + w[k] * cols[k][j],
        ),
    )


def sq_norm(a) -> Column:
    """Sum of squares of an array."""
    return F.aggregate(_col(a), F.lit(0.0), lambda acc, x: acc + x * x)


def row_major_to_columns(flat, n_cols) -> Column:
    """Split a row-major D×d array into d column arrays."""
    f, d = _col(flat), _col(n_cols)
    return F.transform(
        F.sequence(F.lit(0), d - 1),
        lambda k: F.transform(
            F.sequence(F.lit(0), (F.size(f) / d).cast("int") - 1), lambda i: f[i * d + k]
        ),
    )


def _shortest(x) -> str:
    return repr(float(x))


@F.pandas_udf(T.StringType())
def join_shortest(values: pd.Series) -> pd.Series:
    """Join doubles by ',' with the shortest decimal that parses back to the same double."""
    return values.map(lambda arr: None if arr is None else ",".join(_shortest(v) for v in arr))
