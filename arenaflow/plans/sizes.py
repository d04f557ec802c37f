"""How many records fit into a package of limited size."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.functions import json as J
from arenaflow.plans.common import job_context
from arenaflow.session import ship_with_tasks

LIMIT_BYTES = 1_000_000


def _as_long(number: str) -> int:
    """A whole number that takes as many characters as ``number`` does as it is written."""
    return 10 ** (len(number) - 1)


def record_bytes(package: str) -> list[int]:
    """UTF-8 bytes of each record of a JSON array, written without blanks, strings as short as can be, numbers as they stand."""
    records = json.loads(package, parse_float=_as_long, parse_int=_as_long)
    texts = (json.dumps(record, ensure_ascii=False, separators=(",", ":")) for record in records)
    # Half of a surrogate pair has no UTF-8 form and stays escaped.
    return [len(text.encode("utf-8", "backslashreplace")) for text in texts]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, sizes = [], []
        for name, package in zip(batch.column("table_name").to_pylist(), batch.column("package")):
            found = record_bytes(package.as_py())
            if found:
                names.append(name)
                sizes.append((len(found), sum(found), max(found)))
        columns = list(zip(*sizes)) or [(), (), ()]
        yield pa.record_batch([pa.array(names, pa.string()), *[pa.array(c, pa.int64()) for c in columns]],
                              names=["table_name", "n_records", "total_bytes", "max_bytes"])


def package_size_advice_from(store: DataFrame, limit: int = LIMIT_BYTES) -> DataFrame:
    """Per source, the size of its records and the most that surely fit into a package of ``limit`` bytes.

    NULL where not even the largest record fits. Packages that are not JSON
    arrays don't count.
    """
    ship_with_tasks(__name__)
    arrays = store.filter(J.array_length("package").isNotNull()).select("table_name", "package")
    per_package = arrays.mapInArrow(_measure, "table_name string, n_records bigint, total_bytes bigint, max_bytes bigint")
    sizes = per_package.groupBy("table_name").agg(*[f(c).alias(c) for f, c in (
        (F.sum, "n_records"), (F.sum, "total_bytes"), (F.max, "max_bytes"))])
    return sizes.withColumn("package_size", F.expr(f"nullif({limit - 1}L div (max_bytes + 1), 0L)"))


def package_size_advice(spark: SparkSession, data_dir: str, limit: int = LIMIT_BYTES) -> DataFrame:
    """The package size to choose for each source, so that stored packages stay below ``limit`` bytes."""
    return package_size_advice_from(job_context(spark, data_dir, "package_size_advice").tables.stored_packages, limit)
