"""From raw documents to token files for training a language model, in five stages.

Each stage is a function of the session, the documents that the stage before
kept and the folder of the input tables. Its result is written as Parquet and
read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenaflow.llm.decontamination import drop_leaks
from arenaflow.llm.language_id import drop_unknown_languages, fit_language_model
from arenaflow.llm.mixing import mix_documents
from arenaflow.llm.near_duplicates import drop_near_duplicates
from arenaflow.llm.shared_files import new_shared_dir
from arenaflow.llm.token_files import default_tokenizer, tokenize_documents


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language that can be told, by a model learned from the labelled ones."""
    return drop_unknown_languages(docs, fit_language_model(docs))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold items of the benchmark."""
    return drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents as token files and return where each one lies in them."""
    return tokenize_documents(docs, default_tokenizer())


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", keep_distinct),
    ("benchmark leaks", keep_uncontaminated),
    ("source mix", mix),
    ("token files", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_shared_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
