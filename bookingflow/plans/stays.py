"""The chance that a confirmed transient stay ends cancelled or as a no-show.

A logistic regression (Spark ML) learns from stays whose check-in is already past
and whose status is final (Completed, Cancelled, No-Show), with features built by
Spark expressions: lead time, length of stay, rate, booking source, card
authorization, room type, currency, client type, traveler type and check-in
month and weekday. Training, evaluation and scoring are distributed jobs; only
the fitted coefficients come back to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingflow.functions import enum_member, utc_date

STATUSES = ("Confirmed", "Cancelled", "No-Show", "Completed")
CATEGORICAL = ("booking_source", "room_type", "currency", "client_type", "traveler_type")
NUMERIC = ("lead_days", "nights", "log_rate", "cca", "month", "weekday")


def stay_features(hotel: DataFrame, travelers: DataFrame, clients: DataFrame) -> DataFrame:
    """One row per stay with its status in declared spelling and model features."""
    stays = hotel.select("hotel_id", "client_id", "traveler_id", "check_in_date", "check_out_date", "created_at",
                         "gross_rate_per_night", "booking_source", "room_type", "currency", "cca_needed",
                         enum_member("status", STATUSES).alias("status"))
    kinds = travelers.select("traveler_id", F.col("type_vip_management_crew").alias("traveler_type"))
    ctypes = clients.select(F.col("cid").alias("client_id"), F.col("type").alias("client_type"))
    f = stays.join(kinds, "traveler_id", "left").join(ctypes, "client_id", "left")
    lead = F.datediff("check_in_date", utc_date("created_at"))
    return f.select(
        "hotel_id", "client_id", "traveler_id", "check_in_date", "status",
        F.coalesce(lead, F.lit(0)).cast("double").alias("lead_days"),
        F.coalesce(F.datediff("check_out_date", "check_in_date"), F.lit(0)).cast("double").alias("nights"),
        F.log1p(F.greatest(F.coalesce(F.col("gross_rate_per_night").cast("double"), F.lit(0.0)), F.lit(0.0)))
        .alias("log_rate"),
        F.coalesce(F.col("cca_needed").cast("double"), F.lit(0.0)).alias("cca"),
        F.coalesce(F.month("check_in_date"), F.lit(0)).cast("double").alias("month"),
        F.coalesce(F.dayofweek("check_in_date"), F.lit(0)).cast("double").alias("weekday"),
        *[F.coalesce(F.lower(F.rtrim(c)), F.lit("unknown")).alias(c) for c in CATEGORICAL],
    )


def training_rows(features: DataFrame, as_of) -> DataFrame:
    """Past stays with a final status, labelled 1 when cancelled or a no-show."""
    start = F.lit(as_of).cast("date")
    return (features.where((F.col("check_in_date") < start) & F.col("status").isin("Completed", "Cancelled", "No-Show"))
            .withColumn("label", F.col("status").isin("Cancelled", "No-Show").cast("double")))


def pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_v" for c in CATEGORICAL]], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.05,
                            standardization=True)
    return Pipeline(stages=[*idx, enc, vec, lr])


@dataclass
class NoShowModel:
    model: PipelineModel
    auc: float
    base_rate: float
    test_rows: int

    def score(self, features: DataFrame) -> DataFrame:
        scored = self.model.transform(features)
        return scored.withColumn("p_cancel_or_no_show", vector_to_array("probability")[1])


def fit_no_show_model(features: DataFrame, as_of, seed: int = 7, test_fraction: float = 0.2) -> NoShowModel:
    """Fit on a random split of the past stays and report the held-out area under ROC."""
    rows = training_rows(features, as_of)
    split = F.xxhash64("hotel_id", F.lit(seed)).bitwiseAND(F.lit(1023)) < F.lit(int(1024 * test_fraction))
    test, train = rows.where(split), rows.where(~split)
    model = pipeline().fit(train)
    predictions = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(predictions)
    stats = test.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate")).first()
    return NoShowModel(model, float(auc), float(stats["rate"] or 0.0), int(stats["n"]))


def score_confirmed_stays(hotel: DataFrame, travelers: DataFrame, clients: DataFrame, as_of) -> DataFrame:
    """Fit on past stays, then score every stay still Confirmed whose check-in is on or
    after ``as_of``: the predicted chance that it ends cancelled or as a no-show."""
    features = stay_features(hotel, travelers, clients)
    fitted = fit_no_show_model(features, as_of)
    pending = features.where((F.col("status") == "Confirmed") & (F.col("check_in_date") >= F.lit(as_of).cast("date")))
    return (fitted.score(pending)
            .select("hotel_id", "client_id", "traveler_id", "check_in_date", "p_cancel_or_no_show",
                    F.lit(fitted.auc).alias("model_auc")))
