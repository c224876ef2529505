"""Predict which diners will return soon and which are likely to churn."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart.functions.times import DateLike, as_date
from dinemart.plans.common import split_visits_at_cutoff
from dinemart.session import materialize

# Windows for the active-day count features. Recency and tenure are capped at the longest window.
LOOKBACK_WINDOW_DAYS = (14, 28, 56)


def predict_return_probabilities(
    users: DataFrame, visits: DataFrame, cutoff: DateLike, horizon_days: int
) -> DataFrame:
    """Predict the probability of a visit in the next `horizon_days` for each known user seen before `cutoff`.

    No data on or after `cutoff` is read. The logistic regression is trained on features as of one
    horizon earlier, for which the labels are already known. If the labels contain only one class,
    no model is fitted and every user gets the smoothed base rate.
    """
    history, _ = split_visits_at_cutoff(visits, cutoff)
    days_ago = F.datediff(F.lit(as_date(cutoff)), F.to_date("visit_time")).alias(
        "days_ago"
    )
    daily_visits = materialize(
        history.groupBy("userid", days_ago).count().join(users, "userid", "left_semi")
    )
    train_df = materialize(_build_features(daily_visits, horizon_days))
    scoring_df = _build_features(daily_visits, 0)

    num_users, num_returned = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < num_returned < num_users:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-4
        )
        scored = regression.fit(train_df).transform(scoring_df)
    else:
        scored = scoring_df.withColumn(
            "prediction", F.lit((num_returned + 1) / (num_users + 2))
        )
    return scored.select(
        "userid", "past_visits", F.col("prediction").alias("return_probability")
    )


def _build_features(daily_visits: DataFrame, days_back: int) -> DataFrame:
    """Build each user's `features` as of `days_back` days ago; `label` is 1 if they have visited since."""
    age = F.when(F.col("days_ago") > days_back, F.col("days_ago") - days_back)
    max_window = F.lit(LOOKBACK_WINDOW_DAYS[-1])
    user_stats = daily_visits.groupBy("userid").agg(
        F.sum(F.when(age.isNotNull(), F.col("count"))).alias("past_visits"),
        F.max(age.isNull().cast("double")).alias("label"),
        F.least(F.min(age), max_window).alias("silence"),
        F.least(F.max(age), max_window).alias("tenure"),
        *(
            F.count_if(age <= window).alias(f"days_in_{window}")
            for window in LOOKBACK_WINDOW_DAYS
        ),
    )

    active_days = F.col(f"days_in_{LOOKBACK_WINDOW_DAYS[-1]}") + 0.5
    # Expected number of active days since the last visit, had the user kept their earlier visit rate.
    missed_days = (
        F.col("silence")
        * active_days
        / (F.col("tenure") - F.col("silence") + LOOKBACK_WINDOW_DAYS[0])
    )
    count_cols = [
        "silence",
        "tenure",
        *(f"days_in_{window}" for window in LOOKBACK_WINDOW_DAYS),
    ]
    features = {
        **{f"log_{name}": F.log1p(name) for name in count_cols},
        "log_pace": F.ln(active_days / (F.col("tenure") + 7)),
        "log_missed": F.log1p(missed_days),
        "missed": missed_days,
    }
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    user_features = user_stats.dropna(subset="past_visits").withColumns(features)
    return assembler.transform(user_features).select(
        "userid", "past_visits", "label", "features"
    )
