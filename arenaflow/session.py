"""Session settings and output locations shared by all jobs."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

# Optional session setting naming the folder under which jobs write their
# tables; the session's SQL warehouse folder is used when it is unset.
OUTPUT_DIR_CONF = "spark.arenaflow.outputDir"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the JSON handling relies on.

    A JSON object holding the same key twice keeps the last value, as common
    JSON parsers do, instead of failing the whole document.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh folder for one run of a job, under ``root`` or else the output root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root or f'{output_root(spark)}/arenaflow'}/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """The cluster's checkpoint folder; ``fallback`` is set only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        sc.setCheckpointDir(fallback)
        current = sc.getCheckpointDir()
    return current


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where one expensive intermediate (for example the deduplicated
    response bodies) feeds several branches of a plan: without it every
    branch would rescan and reshuffle the input. The checkpoint lands in the
    session's checkpoint folder, which survives the loss of executors.
    """
    spark = df.sparkSession
    checkpoint_dir(spark, f"{output_root(spark)}/arenaflow/checkpoints")
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading back cuts the lineage, so later steps start from stored data.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = df.sparkSession.read.schema(df.schema) if partition_by else df.sparkSession.read
    if partition_by:
        return reader.option("basePath", path).parquet(path).select(*df.columns)
    return reader.parquet(path)


def ship_with_tasks(module_name: str) -> None:
    """Send the functions of ``module_name`` to Python workers by value.

    Executors then run them without having this library installed; their
    module-level constants travel with them.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
