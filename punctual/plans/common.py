"""Shared steps of the jobs: the materialized training table and its vectors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.context import materialize, path_exists, run_folder
from punctual.operators.training_table import FeatureState, build_training_table, with_feature_vector
from punctual.sources.tables import load_domains, shipments, table_path


@dataclass
class PreparedTraining:
    table: DataFrame  # the written training table (TRAINING_COLUMNS)
    vectors: DataFrame  # (id, features, label, split)
    quarantine: DataFrame
    state: FeatureState
    folder: str

    def part(self, split: str) -> DataFrame:
        return self.vectors.where(F.col("split") == split)

    def part_table(self, split: str) -> DataFrame:
        return self.table.where(F.col("split") == split)


# Training tables already written in this application, keyed by source and its file signature.
_PREPARED: dict[tuple, PreparedTraining] = {}


def source_signature(spark: SparkSession, base: str, tables: tuple[str, ...] = ("shipments", "field_domains")) -> tuple:
    """(path, size, modification time) of every file of the given tables: changes when the data does."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for t in tables:
        path = jvm.org.apache.hadoop.fs.Path(table_path(base, t))
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            out.append((str(st.getPath()), int(st.getLen()), int(st.getModificationTime())))
    return tuple(sorted(out))


def prepared_training(spark: SparkSession, base: str, seed: int = 42) -> PreparedTraining:
    """Build the training table from ``base`` and write it to a fresh run folder.

    Writing once cuts the lineage: every model fitted afterwards reads the
    written files, and a lost executor never replays deduplication and splits.
    Within one application the written table is reused while the source files
    are unchanged (same paths, sizes and modification times).
    """
    key = (spark.sparkContext.applicationId, base, seed, source_signature(spark, base))
    cached = _PREPARED.get(key)
    if cached is not None and path_exists(spark, f"{cached.folder}/table/_SUCCESS"):
        return cached
    prepared = _build(spark, base, seed)
    _PREPARED[key] = prepared
    return prepared


def _build(spark: SparkSession, base: str, seed: int) -> PreparedTraining:
    domains = load_domains(spark, base)
    build = build_training_table(shipments(spark, base), domains, seed=seed)
    folder = run_folder(spark, "training")
    # partitioned by split: a job reading train or test rows opens only that folder
    table = materialize(build.table, f"{folder}/table", partition_by=["split"])
    return PreparedTraining(
        table=table,
        vectors=with_feature_vector(table),
        quarantine=build.quarantine,
        state=build.state,
        folder=folder,
    )
