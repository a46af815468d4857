"""Models that predict late delivery risk and transit time when a shipment is planned.

Both are L2-regularised linear models on the same features. Each route and warehouse in the
training data has its own coefficient; unseen locations do not contribute to the prediction.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.entities import CARRIERS, INGEST_DATE, SERVICE_LEVELS, SHIPMENTS
from waybill.functions.times import hours_between, to_utc_date
from waybill.models.holdout import get_holdout_start_date, log_model_metrics
from waybill.operators.frames import last_ingest_date
from waybill.plans.lake import open_layers
from waybill.sources.scratch import materialize, new_scratch_path

# Cardinality is bounded by the size of the shipping network, not by the number of shipments.
_LOCATION_COLUMNS = ["route_id", "origin_warehouse_id"]

# Regularisation strength, as the number of zero-effect pseudo-observations per coefficient.
_PRIOR_ROWS = 20


def planning_features() -> dict[str, Column]:
    """Return numeric feature expressions by name, using fact columns known before departure."""
    planned_hours = hours_between("planned_departure_ts", "planned_delivery_ts")
    weekday = F.weekday(to_utc_date("planned_departure_ts"))
    indicators = {
        **{f"by_{name}": F.col("carrier") == name for name in CARRIERS},
        **{f"is_{name}": F.col("service_level") == name for name in SERVICE_LEVELS},
        **{f"leaves_on_{day}": weekday == day for day in range(7)},
    }
    return {
        **{name: indicator.cast("double") for name, indicator in indicators.items()},
        "log_weight": F.log1p("total_weight_kg"),
        "log_expected_hours": F.log("expected_transit_hours"),
        "log_slack": F.log(planned_hours / F.col("expected_transit_hours")),
    }


def train(
    train_df: DataFrame, family: str, default_prediction: float, model_dir: str
) -> float:
    """Fit and save a model that predicts ``label`` from the :func:`planning_features`.

    ``family`` is ``binomial`` or ``gaussian``. If the label is constant, the model always predicts
    that value. If the training set is empty, it predicts ``default_prediction``.

    Returns:
        The mean label, for use as the baseline prediction.
    """
    row_count, label_mean, label_stddev, label_varies = train_df.selectExpr(
        "count(*)", "avg(label)", "stddev_pop(label)", "min(label) < max(label)"
    ).first()
    label_mean = default_prediction if label_mean is None else label_mean
    stages = [
        SQLTransformer(
            statement=f"SELECT *, {label_mean!r}D AS prediction FROM __THIS__"
        )
    ]
    if label_varies:
        index_columns, ohe_columns = (
            [f"{name}_{suffix}" for name in _LOCATION_COLUMNS]
            for suffix in ("no", "flags")
        )
        stages = [
            StringIndexer(
                inputCols=_LOCATION_COLUMNS,
                outputCols=index_columns,
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCols=index_columns, outputCols=ohe_columns),
            VectorAssembler(
                inputCols=[*planning_features(), *ohe_columns], outputCol="features"
            ),
            _build_ridge_estimator(family, _PRIOR_ROWS / row_count, label_stddev),
        ]
    Pipeline(stages=stages).fit(train_df).save(f"{model_dir}/model")
    return label_mean


def predict(features_df: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's ``prediction`` to rows that have the :func:`planning_features`."""
    scored_df = PipelineModel.load(f"{model_dir}/model").transform(features_df)
    if "probability" in scored_df.columns:
        return scored_df.withColumn("prediction", vector_to_array("probability")[1])
    return scored_df


def late_delivery_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on earlier deliveries and predict late delivery probability for the holdout week."""
    model_dir = output_dir or new_scratch_path(spark, "late-risk")
    train_df, test_df = _build_train_test_split(
        spark, data_dir, (~F.col("on_time")).cast("double")
    )
    late_rate = train(train_df, "binomial", 0.5, model_dir)
    scored_df = materialize(
        predict(test_df, model_dir).select("shipment_id", "label", "prediction")
    )

    model_mse, baseline_mse, has_both_classes = scored_df.selectExpr(
        "avg(pow(prediction - label, 2))",
        f"avg(pow({late_rate!r}D - label, 2))",
        "min(label) < max(label)",
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="prediction")
    metrics = {
        "mean_squared_error": (model_mse, baseline_mse),
        "roc_auc": (evaluator.evaluate(scored_df) if has_both_classes else None, 0.5),
    }
    log_model_metrics(spark, model_dir, metrics)
    return scored_df.selectExpr(
        "shipment_id", "label = 1 AS is_late", "prediction AS late_probability"
    )


def transit_time_estimate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_factor: float = 20.0,
) -> DataFrame:
    """Train on earlier deliveries and predict transit times for the holdout week.

    The label is the log ratio of actual to expected hours, so effects are multiplicative and rare,
    very long transits do not inflate typical predictions. Predictions are clipped to within a
    factor of ``max_factor`` of the expected hours to guard against implausible planned times.
    """
    model_dir = output_dir or new_scratch_path(spark, "transit-time")
    transit_columns = ["expected_transit_hours", "actual_transit_hours"]
    log_ratio = F.log(F.col("actual_transit_hours") / F.col("expected_transit_hours"))
    train_df, test_df = _build_train_test_split(
        spark, data_dir, log_ratio, *transit_columns
    )
    train(train_df, "gaussian", 0.0, model_dir)
    factor = F.greatest(
        F.least(F.exp("prediction"), F.lit(max_factor)), F.lit(1 / max_factor)
    )
    predicted_hours = (F.col("expected_transit_hours") * factor).alias(
        "predicted_hours"
    )
    scored_df = predict(test_df, model_dir).select(
        "shipment_id", *transit_columns, predicted_hours
    )

    mae_row = scored_df.selectExpr(
        "avg(abs(predicted_hours - actual_transit_hours))",
        "avg(abs(expected_transit_hours - actual_transit_hours))",
    ).first()
    log_model_metrics(spark, model_dir, {"mean_absolute_error_hours": tuple(mae_row)})
    return scored_df


def _build_ridge_estimator(
    family: str, penalty: float, label_stddev: float
) -> Estimator:
    """Build a ridge estimator without standardisation, so rare locations are shrunk the most."""
    if family == "binomial":
        return LogisticRegression(regParam=penalty, standardization=False, tol=1e-4)
    # Spark divides this penalty by the label's standard deviation.
    return LinearRegression(regParam=penalty * label_stddev, standardization=False)


def _build_train_test_split(
    spark: SparkSession, data_dir: str, label: Column, *passthrough_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Build features for labelled current facts and split into train and test by ingest date."""
    layers = open_layers(spark, data_dir)
    is_held_out = F.col(INGEST_DATE) >= get_holdout_start_date(
        last_ingest_date(layers.raw(SHIPMENTS))
    )
    labelled_df = materialize(
        layers.current_facts()
        .filter(label.isNotNull())
        .select(
            "shipment_id",
            *passthrough_columns,
            *_LOCATION_COLUMNS,
            *(feature.alias(name) for name, feature in planning_features().items()),
            label.alias("label"),
            is_held_out.alias("is_held_out"),
        )
    )
    return labelled_df.filter("NOT is_held_out"), labelled_df.filter("is_held_out")
