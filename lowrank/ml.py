"""``pyspark.ml`` Estimator and Model over the EM fit, for use inside a ``Pipeline``.

``ProbabilisticPCA.fit`` makes one moments pass over ``inputCol`` (``array<double>`` or an ML
vector) and runs the recurrence in a grouped task; ``transform`` adds ``outputCol = y·C`` with
an Arrow-batched matrix product.  Both are saved and loaded like Spark's own stages, alone or in a
``Pipeline``: parameters as metadata, the model as a table with one row per feature.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasInputCol, HasMaxIter, HasOutputCol, HasTol, Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lowrank.operators.em import fit_on_moments
from lowrank.operators.moments import moments


class _PPCAParams(HasInputCol, HasOutputCol, HasMaxIter, HasTol):
    k = Param(Params._dummy(), "k", "number of components", typeConverter=TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(k=3, maxIter=100, tol=1e-4, inputCol="features", outputCol="reduced")


def _as_array(df: DataFrame, col: str):
    dtype = df.schema[col].dataType
    return F.col(col) if isinstance(dtype, T.ArrayType) else vector_to_array(F.col(col))


class ProbabilisticPCA(Estimator, _PPCAParams, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, k: int = 3, maxIter: int = 100, tol: float = 1e-4,
                 inputCol: str = "features", outputCol: str = "reduced"):
        super().__init__()
        self._set(k=k, maxIter=maxIter, tol=tol, inputCol=inputCol, outputCol=outputCol)

    def _fit(self, dataset: DataFrame) -> "ProbabilisticPCAModel":
        rows = dataset.select(F.lit("m").alias("dataset"),
                              _as_array(dataset, self.getInputCol()).cast("array<double>").alias("features"))
        first = rows.select(F.size("features").alias("w")).take(1)
        if not first:
            raise ValueError("no rows to fit")
        if not 1 <= self.getOrDefault("k") <= first[0]["w"]:
            raise ValueError(f"k must be within 1..{first[0]['w']}, got {self.getOrDefault('k')}")
        from lowrank.plans.dense import SCATTER_MAX_WIDTH

        if first[0]["w"] > SCATTER_MAX_WIDTH:
            return self._fit_wide(rows)
        runs = moments(rows).select(
            "dataset", F.lit(self.getOrDefault("k")).alias("dim"), "n", "mean", "scatter",
            F.lit(self.getMaxIter()).alias("max_steps"), F.lit(float(self.getTol())).alias("tolerance"),
        )
        fit = fit_on_moments(runs).collect()
        if not fit:
            raise ValueError("no rows to fit")
        f = fit[0]
        model = ProbabilisticPCAModel(np.array(f.loadings).reshape(f.n_features, f.dim), f.noise_var,
                                      np.array(f.means), f.iterations, f.status)
        return self._copyValues(model)

    def _fit_wide(self, rows: DataFrame) -> "ProbabilisticPCAModel":
        """Wide input: the iterative EM, one pass per step, no D×D matrix."""
        from lowrank.plans.dense import fit_wide_dense

        spark = rows.sparkSession
        params = spark.createDataFrame(
            [("m", int(self.getOrDefault("k")), int(self.getMaxIter()), float(self.getTol()))],
            "dataset string, target_dim int, max_iters int, tolerance double",
        )
        keyed = rows.withColumn("profile_id", F.monotonically_increasing_id())
        f = fit_wide_dense(spark, keyed, params).collect()[0]
        model = ProbabilisticPCAModel(np.array(f.loadings).reshape(f.n_features, f.dim), f.noise_var,
                                      np.array(f.means), f.iterations, f.status)
        return self._copyValues(model)


class _ModelWriter(MLWriter):
    def __init__(self, model: "ProbabilisticPCAModel"):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        m, spark = self.model, self.sparkSession
        about = {"noise_var": float(m.noise_var), "iterations": int(m.iterations), "status": m.status}
        DefaultParamsWriter.saveMetadata(m, path, spark, extraMetadata=about)
        features = list(zip(range(len(m.mean)), m.mean.tolist(), m.components.tolist(), strict=True))
        spark.createDataFrame(features, "feature long, mean double, loadings array<double>").write.parquet(os.path.join(path, "features"))


class _ModelReader(MLReader):
    def load(self, path: str) -> "ProbabilisticPCAModel":
        about = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        features = self.sparkSession.read.parquet(os.path.join(path, "features")).orderBy("feature").toPandas()
        model = ProbabilisticPCAModel(np.stack(features["loadings"]), about["noise_var"], features["mean"].to_numpy(),
                                      about["iterations"], about["status"])
        model._resetUid(about["uid"])
        DefaultParamsReader.getAndSetParams(model, about)
        return model


class ProbabilisticPCAModel(Model, _PPCAParams, MLReadable, MLWritable):
    def __init__(self, components: np.ndarray, noise_var: float, mean: np.ndarray,
                 iterations: int, status: str):
        super().__init__()
        self.components, self.noise_var, self.mean = components, noise_var, mean
        self.iterations, self.status = iterations, status

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        c = self.components

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def reduce(rows: pd.Series) -> pd.Series:
            if len(rows) == 0:
                return pd.Series([], dtype=object)
            z = np.stack(rows.to_numpy()) @ c
            return pd.Series(list(z))

        return dataset.withColumn(self.getOutputCol(), reduce(_as_array(dataset, self.getInputCol())))
