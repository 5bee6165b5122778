"""Restart-safe ingestion of profile deliveries as a Structured Streaming query.

Every micro-batch runs in ``foreachBatch`` and writes only into folders named by its epoch,
overwriting them, so a batch replayed after a failure rewrites exactly what it wrote before.
Reads of earlier state exclude the current epoch for the same reason.  The stream keeps:

* ``current/`` — a merge-on-read table: each epoch appends the versions that win against
  everything stored before it; the current table is the latest version per ``profile_id``
  (``current_table``), so an older delivery never replaces a newer one and replays change
  nothing;
* ``moments/`` — per epoch and dataset, the moments (count, mean, centred scatter) of the
  valid rows that became current (``sign = +1``) and of the valid versions they replaced
  (``sign = −1``).  Merging all added partials and removing all removed ones gives the
  moments of the valid current rows without rereading them (``stream_moments``);
* ``deliveries/`` — per epoch, the distinct ``(profile_id, received_at)`` first seen in it,
  with counts per dataset and measurement day (``arrival_counts``);
* ``reduced/`` and ``quarantine/`` — with a model table, each winning version reduced with
  its dataset's model, or the reason it cannot be.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lowrank.functions.arrays import times_columns, row_major_to_columns
from lowrank.operators.moments import moments
from lowrank.sources.profiles import PROFILE_COLUMNS, latest_versions, row_class

LATE_AFTER_DAYS = 7

PROFILE_SCHEMA = T.StructType([
    T.StructField("profile_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("sample_code", T.StringType()),
    T.StructField("class_name", T.StringType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("measured_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("comment", T.StringType()),
])


def _epoch_path(root: str, epoch: int) -> str:
    return os.path.join(root, f"epoch={epoch}")


def _read_before(spark: SparkSession, root: str, epoch: int, schema: str) -> DataFrame:
    """Rows written by epochs before ``epoch`` (none yet: an empty frame)."""
    from pyspark.errors import AnalysisException

    try:
        df = spark.read.parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return df.filter(F.col("epoch") < epoch).drop("epoch")


def utc_day(ts):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


class ProfileIngest:
    """foreachBatch handler that maintains the stream's tables under ``root``."""

    def __init__(self, root: str, catalogue: DataFrame, models: DataFrame | None = None,
                 keep: tuple[str, ...] = ("moments", "deliveries")):
        self.root = root
        self.catalogue = catalogue.select("dataset", "n_features").cache()
        self.models = models
        self.keep = set(keep)

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        batch = batch.select(*PROFILE_COLUMNS)
        newest = latest_versions(batch)
        stored = _read_before(spark, self.path("current"), epoch, PROFILE_SCHEMA.simpleString())
        prev = latest_versions(stored.join(newest.select("profile_id"), "profile_id", "left_semi"))
        old = prev.select("profile_id", F.col("received_at").alias("_old_at"))
        winners = newest.join(old, "profile_id", "left").filter(
            F.col("_old_at").isNull() | (F.col("received_at") > F.col("_old_at"))
        ).drop("_old_at")
        winners.write.mode("overwrite").parquet(_epoch_path(self.path("current"), epoch))
        winners = spark.read.parquet(_epoch_path(self.path("current"), epoch))
        if "moments" in self.keep:
            replaced = prev.join(winners.select("profile_id"), "profile_id", "left_semi")
            self._moments(winners, replaced, epoch)
        if "deliveries" in self.keep:
            self._deliveries(batch, epoch)
        if self.models is not None:
            self._reduced(winners, epoch)

    def _valid(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self.catalogue), "dataset").filter(row_class() == "valid")

    def _moments(self, winners: DataFrame, replaced: DataFrame, epoch: int) -> None:
        add = moments(self._valid(winners).select("dataset", "features")).withColumn("sign", F.lit(1))
        rem = moments(self._valid(replaced).select("dataset", "features")).withColumn("sign", F.lit(-1))
        add.unionByName(rem).write.mode("overwrite").parquet(_epoch_path(self.path("moments"), epoch))

    def _deliveries(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        keys = batch.select("profile_id", "received_at", "dataset", "measured_at").dropDuplicates(
            ["profile_id", "received_at"]
        )
        seen = _read_before(
            spark, self.path("deliveries"), epoch,
            "profile_id bigint, received_at timestamp, dataset string, measured_at timestamp",
        )
        fresh = keys.join(seen.select("profile_id", "received_at"), ["profile_id", "received_at"], "left_anti")
        fresh.write.mode("overwrite").parquet(_epoch_path(self.path("deliveries"), epoch))

    def _reduced(self, winners: DataFrame, epoch: int) -> None:
        classified = winners.join(F.broadcast(self.catalogue), "dataset", "left").withColumn(
            "reason",
            F.when(F.col("n_features").isNull(), F.lit("unknown_dataset")).otherwise(
                F.when(row_class() != "valid", row_class())
            ),
        )
        m = F.broadcast(self.models.select(
            "dataset", row_major_to_columns(F.col("loadings"), F.col("dim")).alias("_cols")
        ))
        out = classified.join(m, "dataset", "left").withColumn(
            "reason", F.when(F.col("reason").isNull() & F.col("_cols").isNull(), F.lit("no_model"))
            .otherwise(F.col("reason"))
        ).withColumn(
            "reduced", F.when(F.col("reason").isNull(), times_columns("features", "_cols"))
        ).select("profile_id", "dataset", "received_at", "reason", "reduced")
        out.write.mode("overwrite").parquet(_epoch_path(self.path("reduced"), epoch))
        out.filter(F.col("reason").isNotNull()).select("profile_id", "dataset", "received_at", "reason").write.mode(
            "overwrite"
        ).parquet(_epoch_path(self.path("quarantine"), epoch))


def merge_deliveries(batch: DataFrame, root: str, batch_id: int, catalogue: DataFrame) -> None:
    """Merge one batch of deliveries into the current table under ``root`` outside a stream.

    Batches are applied in ``batch_id`` order; re-running a batch id rewrites the same output,
    so it changes nothing, and an older delivery never replaces a newer stored version.
    """
    ProfileIngest(root, catalogue)(batch, batch_id)


def run_ingest(spark: SparkSession, source: str, root: str, catalogue: DataFrame,
               models: DataFrame | None = None, glob: str | None = None,
               max_files_per_trigger: int | None = None,
               keep: tuple[str, ...] = ("moments", "deliveries")) -> None:
    """Process every delivery file available under ``source`` and stop (``availableNow``).

    The current table is always kept; ``keep`` names the other state tables to maintain.
    The query's progress is checkpointed in ``<root>/_checkpoint``; running again with the
    same ``root`` resumes after the last committed batch.
    """
    reader = spark.readStream.schema(PROFILE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    q = (
        stream.writeStream.foreachBatch(ProfileIngest(root, catalogue, models, keep))
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The current profiles: latest stored version per ``profile_id``."""
    return latest_versions(spark.read.parquet(os.path.join(root, "current")).drop("epoch")).select(
        *PROFILE_COLUMNS
    )


def _downdate(pdf: pd.DataFrame) -> pd.DataFrame:
    """From the merged added rows (sign +1) take out the merged removed rows (sign −1)."""
    empty = pd.DataFrame(columns=["dataset", "n", "mean", "scatter"])
    rows = {int(r.sign): r for r in pdf.itertuples()}
    if 1 not in rows:
        return empty
    a = rows[1]
    n, mean = float(a.n), np.asarray(a.mean, dtype=np.float64)
    scat = np.asarray(a.scatter, dtype=np.float64).reshape(mean.size, mean.size)
    if -1 in rows:
        r = rows[-1]
        nr, mr = float(r.n), np.asarray(r.mean, dtype=np.float64)
        sr = np.asarray(r.scatter, dtype=np.float64).reshape(mean.size, mean.size)
        nu = n - nr
        if nu <= 0:
            return empty
        mu = (n * mean - nr * mr) / nu
        d = mr - mu
        scat = scat - sr - np.outer(d, d) * (nu * nr / n)
        n, mean = nu, mu
    return pd.DataFrame({"dataset": [a.dataset.split("|", 1)[1]], "n": [int(round(n))],
                         "mean": [mean], "scatter": [scat.ravel()]})


def stream_moments(spark: SparkSession, root: str) -> DataFrame:
    """``(dataset, n, mean, scatter)`` of the valid current rows, from the signed partials.

    Added and removed partials are merged separately through the bounded fan-in tree of
    ``merge_partials`` (keyed by sign and dataset), then the removed rows are taken out.
    """
    from lowrank.operators.moments import merge_partials

    parts = spark.read.parquet(os.path.join(root, "moments"))
    n_epochs = parts.select(F.max("epoch")).collect()[0][0]
    if n_epochs is None:
        return spark.createDataFrame([], "dataset string, n bigint, mean array<double>, scatter array<double>")
    keyed = parts.select(
        F.concat_ws("|", F.col("sign").cast("string"), "dataset").alias("dataset"),
        F.col("epoch").cast("long").alias("part"), "n", "mean", "scatter",
    )
    merged = merge_partials(keyed, "dataset", int(n_epochs) + 1)
    signed = merged.withColumn("sign", F.split("dataset", r"\|")[0].cast("int")).withColumn(
        "_ds", F.split("dataset", r"\|", 2)[1]
    )
    return signed.groupBy("_ds").applyInPandas(
        _downdate, "dataset string, n bigint, mean array<double>, scatter array<double>"
    )


def arrival_counts(spark: SparkSession, root: str) -> DataFrame:
    """On-time and late deliveries per dataset and UTC measurement day."""
    d = spark.read.parquet(os.path.join(root, "deliveries"))
    late = F.col("received_at") > F.col("measured_at") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")
    return d.groupBy("dataset", utc_day(F.col("measured_at")).alias("day")).agg(
        F.count(F.when(~late, 1)).alias("on_time"), F.count(F.when(late, 1)).alias("late")
    )


def reduced_table(spark: SparkSession, root: str) -> DataFrame:
    """Results of the newest version of each profile; profiles whose newest version could not
    be reduced have none."""
    r = spark.read.parquet(os.path.join(root, "reduced")).drop("epoch")
    return latest_versions(r).filter(F.col("reason").isNull()).select("dataset", "profile_id", "reduced")


# Reference SQL (DuckDB): distinct deliveries per dataset and UTC measurement day, split by
# whether they arrived more than 7 days after measurement.
DAILY_ARRIVALS_SQL = """
SELECT dataset, CAST(timezone('UTC', measured_at) AS DATE) AS day,
       count(*) FILTER (WHERE NOT late)::BIGINT AS on_time,
       count(*) FILTER (WHERE late)::BIGINT AS late
FROM (SELECT DISTINCT profile_id, received_at, dataset, measured_at,
             received_at > measured_at + INTERVAL 7 DAY AS late
      FROM profiles)
GROUP BY ALL
"""
