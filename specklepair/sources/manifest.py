"""Pair manifests and submission files.

Manifest rows keep their position as ``row_id``; every job keys on it, never on
the id pair, so repeated pairs stay separate rows. CSV files are read by header
name with every column as text (ids like '0012345' keep their zeros) and cast
afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPLITS = ("train", "validation", "test")
MANIFEST_COLUMNS = ["row_id", "split", "id_noise_1", "id_noise_2", "label"]
PREDICTION_COLUMNS = ["run_id", "line_no", "id_pair", "label"]


def split_rank():
    """Sort key putting train before validation before test."""
    return (F.when(F.col("split") == "train", 0)
             .when(F.col("split") == "validation", 1)
             .when(F.col("split") == "test", 2).otherwise(3))


def read_pairs(pair_manifest: DataFrame) -> DataFrame:
    """The manifest as one table: ids as raw text, label as int, ordered by split and row."""
    return (pair_manifest
            .select(F.col("row_id").cast("long"), "split", "id_noise_1", "id_noise_2",
                    F.col("label").cast("int"))
            .orderBy(split_rank(), "row_id"))


def with_row_index(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Consecutive positions in file order for a DataFrame read from files.

    Rows of one file split sit in one task with increasing
    ``monotonically_increasing_id``; split sizes (one small row per split,
    ordered by file path and block start) give the offsets, so no single task
    ever sees all rows. The input is checkpointed first so the ids cannot
    change on recomputation.
    """
    tagged = (df.select("*", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.file_block_start").alias("_block"),
                        F.monotonically_increasing_id().alias("_mid"))
                .checkpoint())
    splits = (tagged.groupBy("_file", "_block")
              .agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .withColumn("_offset", F.coalesce(F.sum("_n").over(
                  Window.orderBy("_file", "_block")
                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .drop("_n"))
    return (tagged.join(splits, ["_file", "_block"])
                  .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first")
                                     + F.lit(start)).cast("long"))
                  .drop("_file", "_block", "_mid", "_first", "_offset"))


def read_manifest_csv(spark: SparkSession, path: str, split: str) -> DataFrame:
    """A headed manifest CSV, bound by column name; extra columns are kept.

    ``row_id`` is the 1-based line position in the file. A file without a
    ``label`` column gets a null label.
    """
    raw = spark.read.csv(path, header=True, escape='"', inferSchema=False)
    if "label" not in raw.columns:
        raw = raw.withColumn("label", F.lit(None).cast("string"))
    extra = [c for c in raw.columns if c not in ("id_noise_1", "id_noise_2", "label")]
    out = with_row_index(raw, "row_id")
    return out.select("row_id", F.lit(split).alias("split"), "id_noise_1", "id_noise_2",
                      F.col("label").cast("int").alias("label"), *extra)


def read_predictions(prediction_sets: DataFrame, run_id: str | None = None) -> DataFrame:
    """Submission rows with their line order; a run with no rows is a missing file."""
    rows = prediction_sets.select("run_id", F.col("line_no").cast("long"), "id_pair",
                                  F.col("label").cast("int"))
    if run_id is not None:
        rows = rows.where(F.col("run_id") == run_id)
        if rows.limit(1).count() == 0:
            raise FileNotFoundError(f"submission '{run_id}' has no rows")
    return rows


def read_predictions_csv(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    """A headed ``id_pair,label`` CSV; an empty label cell becomes null."""
    raw = spark.read.csv(path, header=True, escape='"', inferSchema=False)
    out = with_row_index(raw, "line_no")
    return out.select(F.lit(run_id).alias("run_id"), "line_no", "id_pair",
                      F.col("label").cast("int").alias("label"))


READ_PAIRS_SQL = """
SELECT row_id, split, id_noise_1, id_noise_2, label::INT AS label FROM pair_manifest
ORDER BY CASE split WHEN 'train' THEN 0 WHEN 'validation' THEN 1 WHEN 'test' THEN 2 ELSE 3 END,
         row_id
"""

READ_PREDICTIONS_SQL = """
SELECT run_id, line_no, id_pair, label::INT AS label FROM prediction_sets
"""
