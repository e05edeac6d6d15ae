"""Train a model on assessors' decisions to prioritise their review queue by approval probability."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitesieve.functions.values import normalize_technology
from sitesieve.operators.lookup import LookupTable
from sitesieve.operators.ordering import get_latest_rows
from sitesieve.operators.probing import Probe
from sitesieve.plans.grid_access import find_nearest_substations
from sitesieve.plans.land import build_terrain_index
from sitesieve.runtime import checkpoint, run_in_parallel
from sitesieve.sources.layers import Layers
from sitesieve.sources.store import Store

# Grid proximity is encoded as one exponential decay feature per distance scale. Unlocated sites get 0.
_DECAY_KM = (5, 20, 80)
_TECH_BUCKETS = 32
_SCORE_DECIMALS = 6
_SCORE_BANDS = 1000


def _build_features(layers: Layers) -> DataFrame:
    """Return one row per site with its technology and numeric features, all non-null."""
    nearest, terrain_index = run_in_parallel(
        layers.sites.sparkSession,
        lambda: find_nearest_substations(layers).select("site_id", "distance_m"),
        lambda: build_terrain_index(layers),
    )
    distance = F.col("distance_m")
    slope = F.col("slope_pct")
    enriched_sites = (
        Probe(layers.sites, "site_id")
        .join(terrain_index, "left")
        .rows.join(nearest, "site_id", "left")
    )
    return enriched_sites.select(
        "site_id",
        normalize_technology("tech").alias("tech"),
        *(F.exp(-distance / (1000 * km)).alias(f"nearness_{km}km") for km in _DECAY_KM),
        distance.isNull().cast("double").alias("no_distance"),
        F.when(slope > 50, 50.0).otherwise(slope).alias("slope"),
        slope.isNull().cast("double").alias("no_slope"),
        (F.col("elevation_m") / 1000).alias("elevation_km"),
    ).fillna(0.0)


def _with_labels(sites: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each site's latest decision as ``label``, and its ``split``. Ids divisible by 5 are held out for testing."""
    decisions = get_latest_rows(
        reviews.dropna(subset="approved"), ["site_id"], ["reviewed_at", "review_id"]
    )
    labelled = sites.join(
        decisions.select("site_id", F.col("approved").alias("label")), "site_id", "left"
    )
    split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(F.col("site_id") % 5 == 0, "test")
        .otherwise("train")
    )
    return labelled.withColumn("split", split)


def _fit_model(train_df: DataFrame, numeric_cols: list[str]) -> PipelineModel:
    """Fit a logistic regression, falling back to the smoothed base rate if either class has no examples."""
    example_count, approval_count = train_df.agg(
        F.count("*"), F.count_if("label")
    ).first()
    if approval_count in (0, example_count):
        base_rate = (approval_count + 1) / (example_count + 2)
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {base_rate!r}D AS score FROM __THIS__"
                )
            ]
        )
    stages = [
        FeatureHasher(
            inputCols=["tech"], outputCol="tech_vector", numFeatures=_TECH_BUCKETS
        ),
        VectorAssembler(inputCols=[*numeric_cols, "tech_vector"], outputCol="features"),
        LogisticRegression(
            labelCol="target", regParam=1 / example_count, maxIter=40, tol=1e-5
        ),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("target", F.col("label").cast("double"))
    )


def _score_sites(model: PipelineModel, sites: DataFrame) -> DataFrame:
    predictions = model.transform(sites)
    score = (
        F.col("score")
        if "score" in predictions.columns
        else vector_to_array("probability")[1]
    )
    return predictions.select(
        "site_id", "split", "label", F.round(score, _SCORE_DECIMALS).alias("score")
    )


def evaluate_model(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled ``sites``, the ROC ``auc`` and the ``brier`` score."""
    by_score = predictions.groupBy("score").agg(
        F.count_if("label").alias("yes"), F.count_if(~F.col("label")).alias("no")
    )
    score = F.col("score")
    positives = F.col("yes").cast("double")
    negatives = F.col("no").cast("double")
    # Scores have six decimals, so compute cumulative sums within 1,000 bands of 1,000 scores and add per-band offsets.
    banded = checkpoint(by_score).withColumn("band", F.floor(score * _SCORE_BANDS))
    band_totals = banded.groupBy("band").agg(F.sum(negatives).alias("no"))
    offsets = band_totals.select(
        "band",
        (F.sum(negatives).over(Window.orderBy("band")) - negatives).alias("below"),
    )
    negatives_below = (
        F.col("below")
        + F.sum(negatives).over(Window.partitionBy("band").orderBy(score))
        - negatives / 2
    )
    ranked = (
        LookupTable(offsets, ["band"], max_rows=_SCORE_BANDS + 1)
        .join(banded, [])
        .withColumn("beaten", negatives_below)
    )
    return ranked.agg(
        F.coalesce(F.sum(positives + negatives).cast("long"), F.lit(0)).alias("sites"),
        F.try_divide(
            F.sum(positives * F.col("beaten")), F.sum(positives) * F.sum(negatives)
        ).alias("auc"),
        F.try_divide(
            F.sum(positives * (1 - score) ** 2 + negatives * score**2),
            F.sum(positives + negatives),
        ).alias("brier"),
    )


def approval_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the approval model, write its test metrics, and score all sites with the saved model."""
    layers = Layers(spark, data_dir)
    store = Store(spark, out_dir)
    features = _build_features(layers)
    sites = checkpoint(_with_labels(features, layers.table("site_reviews")))
    model_path = store.new_model_path("approval")
    _fit_model(
        sites.where(F.col("split") == "train"), features.drop("site_id", "tech").columns
    ).save(model_path)
    model = PipelineModel.load(model_path)
    metrics = evaluate_model(_score_sites(model, sites.where(F.col("split") == "test")))
    store.report("approval_model_quality").replace(
        metrics.withColumn("model_path", F.lit(model_path))
    )
    return _score_sites(model, sites)
