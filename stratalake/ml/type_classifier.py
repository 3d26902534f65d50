"""Predict a listing's brewery type from its name and location.

A Spark ML pipeline: name words and location tokens are hashed into one
sparse vector (no vocabulary has to be collected on the driver) and a
multinomial naive Bayes model is trained on rows whose type is known --
one aggregation pass over the training rows, so training cost grows linearly
with the data and needs no iterative driver loop.
Listings whose type is missing are then scored.  Training, evaluation and
scoring all run as distributed Spark jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from stratalake.functions.text import normalize_text
from stratalake.plans.brewery_history import current_listings, listings
from stratalake.session import read_input

FEATURE_BITS = 1 << 12


def _with_tokens(df: DataFrame) -> DataFrame:
    place = F.array(F.concat(F.lit("country="), F.coalesce("country", F.lit(""))),
                    F.concat(F.lit("state="), F.coalesce("state", F.lit(""))),
                    F.concat(F.lit("city="), F.coalesce("city", F.lit(""))))
    return df.withColumn("name_text", F.lower(F.coalesce("name", F.lit("")))) \
             .withColumn("place_tokens", place)


def build_pipeline(smoothing: float = 1.0) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="brewery_type", outputCol="label", handleInvalid="skip"),
        RegexTokenizer(inputCol="name_text", outputCol="name_words", pattern=r"[^\p{L}\p{N}]+"),
        HashingTF(inputCol="name_words", outputCol="name_vec", numFeatures=FEATURE_BITS),
        HashingTF(inputCol="place_tokens", outputCol="place_vec", numFeatures=FEATURE_BITS),
        VectorAssembler(inputCols=["name_vec", "place_vec"], outputCol="features"),
        NaiveBayes(modelType="multinomial", smoothing=smoothing),
    ])


def labeled(listing_rows: DataFrame) -> DataFrame:
    has_type = F.col("brewery_type").isNotNull() & (F.trim("brewery_type") != "")
    return _with_tokens(listing_rows.where(has_type))


def unlabeled(listing_rows: DataFrame) -> DataFrame:
    missing = F.col("brewery_type").isNull() | (F.trim("brewery_type") == "")
    return _with_tokens(listing_rows.where(missing))


def train(train_rows: DataFrame) -> PipelineModel:
    """Fit the pipeline (Laplace smoothing keeps unseen words neutral)."""
    return build_pipeline().fit(train_rows)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_type`` and ``confidence`` (probability of the predicted type).

    The label indexer is skipped, so rows without a type can be scored.
    """
    labels = model.stages[0].labels
    features_and_model = PipelineModel(model.stages[1:])
    scored = features_and_model.transform(rows)
    to_type = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels)
    out = to_type.transform(scored)
    return out.withColumn("confidence", F.array_max(vector_to_array("probability")))


def held_out_accuracy(model: PipelineModel, test_rows: DataFrame) -> float:
    scored = model.transform(test_rows)
    return MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored)


def untyped_listings(records: DataFrame) -> DataFrame:
    """Distinct listings, from any load, delivered without a brewery type."""
    rows = listings(records).select("id", "name", "brewery_type", "country", "state", "city")
    return unlabeled(rows.distinct())


def registry_types(registry: DataFrame) -> DataFrame:
    """The entries of a trade registry, their location spelled as in cleaned listings."""
    place = [normalize_text(c).alias(c) for c in ("country", "state", "city")]
    return registry.select(F.col("listing_id").cast("string").alias("id"), "name", "brewery_type", *place).distinct()


def score_missing_types(records: DataFrame, examples: DataFrame | None = None, seed: int = 7) -> tuple[DataFrame, float]:
    """Train on 80% of the typed ``examples``, report accuracy on the other 20%,
    and score every listing delivered without a type.

    The examples are the current listings themselves unless others are given, whose own
    rows without a type are scored as well.
    """
    typed = labeled(current_listings(records) if examples is None else examples).persist()
    train_rows, test_rows = typed.randomSplit([0.8, 0.2], seed=seed)
    model = train(train_rows)
    accuracy = held_out_accuracy(model, test_rows)
    typed.unpersist()
    untyped = untyped_listings(records)
    if examples is not None:
        untyped = untyped.unionByName(unlabeled(examples), allowMissingColumns=True)
    scored = predict(model, untyped).select(
        "id", "name", "country", "state", "city", "predicted_type", "confidence")
    return scored, accuracy


def run_brewery_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted type of every listing and registry entry without one, learned from the registry's typed entries."""
    registry = registry_types(read_input(spark, tables_dir, "registry_listings"))
    scored, _accuracy = score_missing_types(read_input(spark, tables_dir, "brewery_records"), registry)
    return scored
