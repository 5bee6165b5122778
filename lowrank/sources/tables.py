"""Catalogue and input tables stored as parquet, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYOUT_ROWS = "rows"
LAYOUT_TEXT = "text"
LAYOUT_ARFF = "arff"
LAYOUT_CELLS = "cells"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def catalogue(spark: SparkSession, folder: str, layout: str | None = None) -> DataFrame:
    """The dataset catalogue, optionally restricted to one layout."""
    df = read_table(spark, folder, "datasets").select(
        "dataset", "layout", "n_features", "class_list", "target_dim", "max_iters",
        "tolerance",
    )
    if layout is not None:
        df = df.filter(F.col("layout") == layout)
    return df


def dim_ok(target_dim="target_dim", width="n_features"):
    """The requested number of components is usable: 1 <= d <= D."""
    d, w = F.col(target_dim), F.col(width)
    return d.isNotNull() & (d >= 1) & (d <= w)
