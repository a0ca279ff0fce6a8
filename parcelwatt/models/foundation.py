"""Logistic regression model that predicts slab foundations from a home's age, size and roof."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from parcelwatt.functions.text import literal
from parcelwatt.functions.vocabulary import ROOF_MATERIALS
from parcelwatt.storage.checkpoints import materialize

SLAB, AMBIENT = "Slab", "Ambient"
REG_PARAM = 0.02

INPUT_COLUMNS = ("yr_built", "main_area", "num_floors", "hvac_area", "roof_covering")
# Building practice changes in steps, so the features are binary indicators. The L1 penalty selects
# the few that are predictive.
FEATURE_PREDICATES = (
    *[f"yr_built >= {year}" for year in range(1920, 2025, 5)],
    *[f"main_area >= {area}" for area in (1000, 1500, 2000, 3000)],
    "num_floors > 1",
    "hvac_area > 0",
    *[f"roof_covering = {literal(code)}" for code in ROOF_MATERIALS],
)
_INDICATOR_EXPRS = [f"IF({predicate}, 1D, 0D)" for predicate in FEATURE_PREDICATES]


def fit(homes: DataFrame) -> LogisticRegressionModel:
    """Train on homes with a ``foundation_type``.

    Homes with the same features and label are first aggregated into one weighted row. Each solver
    pass then reads at most a few thousand rows, regardless of input size, in a deterministic order.
    """
    samples = homes.selectExpr(
        f"array({', '.join(_INDICATOR_EXPRS)}) AS answers",
        f"double(foundation_type = '{SLAB}') AS label",
    )
    # Add one pseudo-observation per class so the fit is defined even when a class is missing.
    prior = homes.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {len(FEATURE_PREDICATES)}) AS answers", "double(id) AS label"
    )
    train_df = samples.unionByName(prior).groupBy("answers", "label").count()
    train_df = materialize(
        train_df.repartition(1).sortWithinPartitions("answers", "label")
    )
    regression = LogisticRegression(
        weightCol="count", regParam=REG_PARAM, elasticNetParam=1.0, maxIter=50, tol=1e-5
    )
    return regression.fit(train_df.withColumn("features", array_to_vector("answers")))


def predict(model: LogisticRegressionModel, homes: DataFrame) -> DataFrame:
    """Add ``slab_probability`` and the corresponding ``predicted_type``."""
    weights = model.coefficients.toArray().tolist()
    terms = [
        f"{w!r}D * {indicator}"
        for w, indicator in zip(weights, _INDICATOR_EXPRS, strict=True)
        if w
    ]
    log_odds = " + ".join([f"{model.intercept!r}D", *terms])
    return homes.withColumn(
        "slab_probability", expr(f"1 / (1 + exp(-({log_odds})))")
    ).withColumn(
        "predicted_type", expr(f"IF(slab_probability >= 0.5, '{SLAB}', '{AMBIENT}')")
    )
