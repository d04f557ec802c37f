"""Learned win probabilities, trained with Spark ML on the warehouse tables.

Examples are matches present in both match tables with a known result.
Matches whose id is a multiple of 5 are held out for testing; their labels
are never seen in training. Each job saves the fitted pipeline next to its
output so new matches can be scored with it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.plans.analytics import decided_matches, draft_entries
from arenaflow.plans.common import job_context
from arenaflow.plans.refresh import warehouse

HOLDOUT_MODULUS = 5


def is_test(match_id: Column) -> Column:
    return match_id % HOLDOUT_MODULUS == 0


def series_at(arr: Column, minute: int) -> Column:
    """Element at 0-based ``minute``; the last element when shorter; 0 when NULL or empty."""
    n = F.size(arr)
    value = F.when(n > minute, F.element_at(arr, minute + 1)).when(n > 0, F.element_at(arr, -1))
    return F.coalesce(value, F.lit(0)).cast("double")


ADVANTAGE_FEATURES = ["gold_10", "gold_20", "xp_10", "xp_20"]


def advantage_examples(matches: DataFrame, fact: DataFrame) -> DataFrame:
    both = decided_matches(matches.select("match_id", "radiant_gold_adv", "radiant_xp_adv"), fact)
    return both.select(
        "match_id",
        F.col("radiant_win").alias("label_bool"),
        F.col("radiant_win").cast("double").alias("label"),
        series_at(F.col("radiant_gold_adv"), 10).alias("gold_10"),
        series_at(F.col("radiant_gold_adv"), 20).alias("gold_20"),
        series_at(F.col("radiant_xp_adv"), 10).alias("xp_10"),
        series_at(F.col("radiant_xp_adv"), 20).alias("xp_20"),
    )


def advantage_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=ADVANTAGE_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ])


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    scored = model.transform(examples)
    return scored.select(
        "match_id",
        vector_to_array(F.col("probability"))[1].alias("p_radiant_win"),
        F.col("label_bool").alias("label"),
    )


def fit_and_score(examples: DataFrame, pipeline: Pipeline, model_path: str) -> DataFrame:
    train = examples.filter(~is_test(F.col("match_id")))
    test = examples.filter(is_test(F.col("match_id")))
    model = pipeline.fit(train)
    model.write().overwrite().save(model_path)
    return score(model, test)


def win_probability_from_advantage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Radiant win probability from gold and experience advantage at minutes 10 and 20."""
    ctx = job_context(spark, data_dir, "win_probability_from_advantage", out_dir)
    wh = warehouse(spark, data_dir)
    examples = advantage_examples(wh["matches_dim"], wh["pro_matches_fact"])
    return fit_and_score(examples, advantage_pipeline(), ctx.path("model"))


def draft_examples(matches: DataFrame, fact: DataFrame) -> DataFrame:
    """Draft tokens per match: side (r/d), pick or ban, hero id, for example 'r_pick_12'."""
    both = decided_matches(matches.select("match_id", "picks_bans"), fact)
    entries = draft_entries(both, ["match_id"]).filter(
        F.col("hero_id").isNotNull() & F.col("is_pick").isNotNull() & F.col("team").isin(0, 1)
    )
    token = F.concat_ws(
        "_", F.when(F.col("team") == 0, "r").otherwise("d"), F.when(F.col("is_pick"), "pick").otherwise("ban"),
        F.col("hero_id").cast("string"),
    )
    tokens = entries.groupBy("match_id").agg(F.collect_list(token).alias("tokens"))
    return both.select("match_id", F.col("radiant_win").alias("label_bool"), F.col("radiant_win").cast("double").alias("label")).join(
        tokens, "match_id", "left"
    ).withColumn("tokens", F.coalesce("tokens", F.array().cast("array<string>")))


def draft_pipeline() -> Pipeline:
    return Pipeline(stages=[
        CountVectorizer(inputCol="tokens", outputCol="features", binary=True, minDF=1.0),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01, elasticNetParam=0.0),
    ])


def draft_win_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Radiant win probability from the draft alone: heroes picked and banned by each side."""
    ctx = job_context(spark, data_dir, "draft_win_model", out_dir)
    wh = warehouse(spark, data_dir)
    examples = draft_examples(wh["matches_dim"], wh["pro_matches_fact"])
    return fit_and_score(examples, draft_pipeline(), ctx.path("model"))
