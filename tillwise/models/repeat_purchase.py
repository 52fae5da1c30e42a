"""Predicting from RFM features which customers will buy again soon."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.amounts import revenue, sum_or_zero
from tillwise.functions.dates import calendar_days_since, day_of, in_period
from tillwise.operators.cleaning import drop_null_keys
from tillwise.storage import materialize

HORIZON_DAYS = 90
REGULARIZATION = 0.01
TOLERANCE = 1e-4

# Logarithms keep giant accounts from dominating the fit. Revenue may be negative.
_FEATURE_EXPRESSIONS = (
    "ln(recency)",
    "sqrt(recency)",
    "ln(frequency)",
    "sign(monetary) * log1p(abs(monetary))",
)


def build_labelled_features(
    tx: DataFrame, cut_off: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Each customer's features before ``cut_off``, and whether they bought in the days from it."""
    is_past = in_period("transaction_date", None, cut_off)
    past_day = F.when(is_past, day_of())
    return (
        drop_null_keys(tx, ["customer_id"])
        .filter(in_period("transaction_date", None, cut_off + timedelta(horizon_days)))
        .groupBy("customer_id")
        .agg(
            calendar_days_since(F.max(past_day), cut_off).alias("recency"),
            F.size(F.collect_set(past_day)).alias("frequency"),
            sum_or_zero(F.when(is_past, revenue())).alias("monetary"),
            F.max(~is_past).alias("bought_again"),
        )
        .filter("frequency > 0")
    )


def predict_repeat_purchases(
    tx: DataFrame, train_on: date, predict_on: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Fit a logistic regression at one cut-off, and score the customers of a later one.

    The true outcome is returned beside each ``probability``, for evaluation. If the training
    period shows only one outcome, everyone gets its smoothed rate.
    """
    if train_on + timedelta(horizon_days) > predict_on:
        raise ValueError("The training outcomes must be known by the day of prediction")
    probability = _fit_probability_expr(
        build_labelled_features(tx, train_on, horizon_days)
    )
    customers = build_labelled_features(tx, predict_on, horizon_days)
    return customers.select(
        "customer_id", "bought_again", probability.alias("probability")
    )


def _fit_probability_expr(outcomes: DataFrame) -> Column:
    """Fit the model, and state it as an expression that scores within the generated code."""
    outcomes = materialize(outcomes)
    total, buyers = outcomes.agg(F.count("*"), F.count_if("bought_again")).first()
    if buyers in (0, total):
        return F.lit((buyers + 1) / (total + 2))
    predictors = [F.expr(predictor) for predictor in _FEATURE_EXPRESSIONS]
    features = array_to_vector(F.array(*predictors)).alias("features")
    examples = outcomes.select(features, F.expr("double(bought_again) AS label"))
    model = LogisticRegression(regParam=REGULARIZATION, tol=TOLERANCE).fit(examples)
    terms = (
        float(weight) * value for weight, value in zip(model.coefficients, predictors)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
