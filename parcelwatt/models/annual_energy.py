"""Ridge regression model that predicts a building's annual electricity use from its characteristics.

Vintage, fuel and thermostat setpoint have multiplicative effects, so the target is modelled on a
log-like scale. The transform is asinh, which unlike log supports homes that export power.
The model is fitted with iteratively reweighted least squares, downweighting large residuals so
that a few failed simulations cannot skew it.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, percentile_approx

from parcelwatt.functions.text import quoted
from parcelwatt.storage.checkpoints import materialize_with_metrics

LABEL_COLUMN = "out_annual_kwh"
CATEGORICAL_COLUMNS = (
    "in_state",
    "in_geometry_building_type_height",
    "in_vintage",
    "in_geometry_floor_area",
    "in_heating_fuel",
    "in_cooling_setpoint",
    "in_has_pv",
)
REG_PARAM = 0.005
# Residual (on the asinh scale) at which a row's weight is halved, one per iteration. The first
# iteration measures residuals from the median, later ones from the previous fit.
HALF_WEIGHT_RESIDUALS = (0.7, 0.25, 0.15)

# Values for a typical dwelling, used to scale features and as defaults when data is missing.
TYPICAL_SQFT = 1700
TYPICAL_KWH = 10_000
_KWH_UNIT = 1000
_VALID_SIZE_FILTER = "in_sqft BETWEEN 50 AND 50000"
# sinh overflows for extreme inputs; this bound still allows about 10**11 kWh.
_MAX_SCORE = 20


def _features(archetypes: DataFrame) -> DataFrame:
    """Add feature columns, imputing invalid floor areas from the size bin and clamping to its range."""
    lower_bound, upper_bound = (
        f"try_cast(regexp_substr(in_geometry_floor_area, '{pattern}') AS double)"
        for pattern in ("^[0-9]+", "(?<=-)[1-9][0-9]*")
    )
    sqft = f"coalesce(IF({_VALID_SIZE_FILTER}, in_sqft, NULL), ({lower_bound} + {upper_bound}) / 2, {TYPICAL_SQFT})"
    log_size = (
        f"ln(least(greatest({sqft}, {lower_bound}), {upper_bound}) / {TYPICAL_SQFT})"
    )
    # Prefix each category because the encoder rejects empty strings.
    category_exprs = [
        f"concat('=', coalesce({column}, '')) AS _{column}"
        for column in CATEGORICAL_COLUMNS
    ]
    return archetypes.selectExpr(
        "*",
        f"{log_size} AS _size",
        f"pow({log_size}, 2) AS _size_squared",
        *category_exprs,
    )


def fit(archetypes: DataFrame) -> PipelineModel:
    """Train on archetypes that have a simulated result. Each iteration is a single pass over the data."""
    prior = archetypes.sparkSession.range(1, numPartitions=1).selectExpr(
        f"{TYPICAL_KWH}D AS {LABEL_COLUMN}", "1e-6D AS _trust"
    )
    labelled_df = _features(
        archetypes.selectExpr("*", "1D AS _trust").unionByName(prior, True)
    )
    feature_model = _build_feature_pipeline().fit(labelled_df)
    train_df, metrics = materialize_with_metrics(
        feature_model.transform(labelled_df).selectExpr(
            "_features", "_trust", f"asinh({LABEL_COLUMN} / {_KWH_UNIT}) AS _score"
        ),
        median=percentile_approx("_score", 0.5),
    )
    regression = LinearRegression(
        featuresCol="_features",
        labelCol="_score",
        predictionCol="_predicted_score",
        weightCol="_weight",
        regParam=REG_PARAM,
        # With standardization, a category that occurs once would be barely penalized and overfit its row.
        standardization=False,
    )
    predictions = train_df.withColumn("_predicted_score", lit(metrics["median"]))
    for residual_scale in HALF_WEIGHT_RESIDUALS:
        weight_expr = f"_trust / (1 + pow((_score - _predicted_score) / {residual_scale}, 2)) AS _weight"
        regression_model = regression.fit(
            predictions.selectExpr("_features", "_score", weight_expr)
        )
        predictions = regression_model.transform(train_df)
    return PipelineModel([*feature_model.stages, regression_model])


def _build_feature_pipeline() -> Pipeline:
    category_columns = [f"_{column}" for column in CATEGORICAL_COLUMNS]
    index_columns = [f"{column}_index" for column in category_columns]
    one_hot_columns = [f"{column}_dummies" for column in category_columns]
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=category_columns,
                outputCols=index_columns,
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCols=index_columns, outputCols=one_hot_columns),
            VectorAssembler(
                inputCols=["_size", "_size_squared", *one_hot_columns],
                outputCol="_features",
            ),
        ]
    )


def predict(model: PipelineModel, archetypes: DataFrame) -> DataFrame:
    """Add ``predicted_kwh``. Null and unseen feature values are allowed."""
    clamped_score = f"greatest(least(_predicted_score, {_MAX_SCORE}), -{_MAX_SCORE})"
    return model.transform(_features(archetypes)).selectExpr(
        *map(quoted, archetypes.columns),
        f"{_KWH_UNIT} * sinh({clamped_score}) AS predicted_kwh",
    )
