"""Repeat purchase propensity model."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.customers import filter_customer_lines
from tillhouse.scratch import materialize

HORIZON_DAYS = 180

_FEATURES = (
    "ln(1 + recency_days)",
    "sqrt(recency_days)",
    "ln(1 + tenure_days)",
    "ln(visits)",
    "ln(1 + visits_in_quarter)",
    "ln(1 + visits_in_year)",
    # Expected number of visits since the last one, at the customer's historical visit rate.
    "ln(1 + recency_days * visits / (tenure_days - recency_days + 30))",
)


def score_repeat_purchases(
    facts: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the `probability` of buying within the horizon, and the outcome, for each customer known at `cutoff`.

    A logistic regression is trained on customer snapshots from one horizon earlier, whose labels were known
    by the cutoff. Unless the training data has both classes, every customer gets the smoothed base rate.
    """
    snapshots = materialize(
        _build_customer_snapshots(facts, cutoff, horizon_days), "standings"
    )
    snapshots = snapshots.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(_FEATURES)})"))
    )
    train_df = snapshots.filter("days_earlier > 0").selectExpr(
        "features", "double(bought_again) AS label"
    )
    customers = snapshots.filter("days_earlier = 0")

    num_examples, num_positives = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < num_positives < num_examples:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=0.01, tol=1e-3, predictionCol="probability"
        )
        scored = regression.fit(train_df).transform(customers)
    else:
        scored = customers.withColumn(
            "probability", F.lit((num_positives + 1) / (num_examples + 2))
        )
    return scored.select("user_key", "recency_days", "probability", "bought_again")


def _build_customer_snapshots(
    facts: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build customer features as of the cutoff and one horizon earlier, each labelled with the next horizon's outcome."""
    return (
        filter_customer_lines(facts)
        .select("user_key", "order_date")
        .distinct()
        .selectExpr("*", f"explode(array(0, {horizon_days})) AS days_earlier")
        .selectExpr("*", f"datediff(DATE'{cutoff}', order_date) - days_earlier AS age")
        .groupBy("user_key", "days_earlier")
        .agg(
            F.expr("min(IF(age >= 0, age, NULL)) AS recency_days"),
            F.expr("max(age) AS tenure_days"),
            F.expr("count_if(age >= 0) AS visits"),
            F.expr("count_if(age BETWEEN 0 AND 90) AS visits_in_quarter"),
            F.expr("count_if(age BETWEEN 0 AND 365) AS visits_in_year"),
            F.expr(f"any(age BETWEEN -{horizon_days} AND -1) AS bought_again"),
        )
        .filter("visits > 0")
    )
