"""Delay classifier: probability that a shipment arrives more than two hours late.

Trained with Spark ML on finished shipments from attributes known when the
shipment is created (warehouse, region, distance, weight, estimate, creation
hour, the warehouse's capacity and home region).  Training and scoring are
distributed; the fitted pipeline is saved so new shipments can be scored
later without retraining.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.config import DELAY_GRACE_HOURS, STATUS_DELIVERED

CATEGORICAL = ["f_warehouse", "f_region", "f_est_band", "f_home_match"]
NUMERIC = ["f_est", "f_est_missing", "f_km", "f_km_missing", "f_kg", "f_capacity", "f_capacity_missing",
           "f_created_hour"]


def held_out(shipment_id: Column) -> Column:
    """Shipments whose id digits, read as a number, are divisible by 5.

    Divisibility by 5 depends only on the last digit, so no number is built.
    """
    digits = F.regexp_replace(shipment_id, "[^0-9]", "")
    return (F.length(digits) > 0) & F.substring(digits, -1, 1).isin("0", "5")


def delay_label(grace: int = DELAY_GRACE_HOURS) -> Column:
    """Late by more than the grace, for delivered shipments with both hours; else null."""
    known = ((F.col("status") == STATUS_DELIVERED) & F.col("actual_delivery_hours").isNotNull()
             & F.col("estimated_delivery_hours").isNotNull())
    gap = F.col("actual_delivery_hours").cast("long") - F.col("estimated_delivery_hours").cast("long")
    return F.when(known, (gap > grace).cast("double"))


def creation_features(state: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Features known at creation, from shipment state and the warehouse dimension."""
    dim = warehouses.select(F.upper(F.trim("warehouse_id")).alias("_wh_key"),
                            F.col("capacity").alias("_capacity"),
                            F.lower(F.trim("region")).alias("_home_region"))
    s = state.withColumn("_wh_key", F.upper(F.trim("warehouse_id"))).join(dim, "_wh_key", "left")
    region = F.lower(F.trim(F.regexp_replace("region", "[\\u200b]", "")))
    est = F.col("estimated_delivery_hours").cast("double")
    km = F.col("distance_km").cast("double")
    return s.withColumns({
        "f_warehouse": F.coalesce(F.col("_wh_key"), F.lit("?")),
        "f_region": F.coalesce(region, F.lit("?")),
        "f_est_band": F.coalesce(F.least(F.floor(est / 10), F.lit(7)).cast("string"), F.lit("?")),
        "f_home_match": F.coalesce((region == F.col("_home_region")).cast("string"), F.lit("?")),
        "f_est": F.coalesce(est, F.lit(0.0)),
        "f_est_missing": est.isNull().cast("double"),
        "f_km": F.coalesce(km, F.lit(0.0)),
        "f_km_missing": km.isNull().cast("double"),
        "f_kg": F.coalesce(F.col("weight_kg").cast("double"), F.lit(0.0)),
        "f_capacity": F.coalesce(F.col("_capacity").cast("double"), F.lit(0.0)),
        "f_capacity_missing": F.col("_capacity").isNull().cast("double"),
        "f_created_hour": F.coalesce(F.hour("created_at").cast("double"), F.lit(0.0)),
    })


def delay_pipeline(max_iter: int = 50, reg_param: float = 0.01) -> Pipeline:
    """Index and one-hot the categories (one pass), assemble, logistic regression."""
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param,
                            standardization=True)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def labelled_features(state: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Creation-time features of every shipment, with its label where known."""
    feature_cols = ["shipment_id", *CATEGORICAL, *NUMERIC]
    return creation_features(state, warehouses).select(*feature_cols, delay_label().alias("label"))


def train_delay_model(features: DataFrame) -> PipelineModel:
    """Fit on labelled shipments that are not held out (``features`` from :func:`labelled_features`)."""
    train = features.filter(F.col("label").isNotNull() & ~held_out(F.col("shipment_id")))
    return delay_pipeline().fit(train)


def score_delay(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Delay probability for every shipment of ``features``."""
    scored = model.transform(features)
    return scored.select("shipment_id", vector_to_array("probability")[1].alias("delay_probability"))


def load_delay_model(path: str) -> PipelineModel:
    """A fitted delay classifier saved by the training job, for scoring new shipments."""
    return PipelineModel.load(path)


def score_new_shipments(model: PipelineModel, state: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Delay probability of shipments from their state, with a previously fitted model."""
    return score_delay(model, labelled_features(state, warehouses))
