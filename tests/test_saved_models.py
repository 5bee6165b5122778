"""Models that are saved, loaded in a new session and used again."""

import numpy as np
import pytest
from lowrank.ml import ProbabilisticPCA, ProbabilisticPCAModel
from pyspark.ml import Pipeline, PipelineModel


def test_stage_and_pipeline_in_a_new_session(spark, tmp_path):
    y = np.random.default_rng(3).normal(size=(60, 5)) * [5, 4, 1, 1, 1]
    rows = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(y)], "id int, v array<double>")
    stage = ProbabilisticPCA(k=2, maxIter=15, inputCol="v", outputCol="z")
    stage.save(str(tmp_path / "stage"))
    fitted = Pipeline(stages=[ProbabilisticPCA.load(str(tmp_path / "stage"))]).fit(rows)
    fitted.save(str(tmp_path / "pipeline"))
    fitted.stages[0].save(str(tmp_path / "model"))
    want = fitted.transform(rows).orderBy("id").collect()

    other = spark.newSession()
    again = other.createDataFrame([(i, r.tolist()) for i, r in enumerate(y)], "id int, v array<double>")
    model = ProbabilisticPCAModel.load(str(tmp_path / "model"))
    assert (model.noise_var, model.iterations, model.uid) == (fitted.stages[0].noise_var, 15, fitted.stages[0].uid)
    for loaded in (model, PipelineModel.load(str(tmp_path / "pipeline"))):
        assert loaded.transform(again).orderBy("id").collect() == want
    with pytest.raises(Exception, match="exists"):
        model.save(str(tmp_path / "model"))
