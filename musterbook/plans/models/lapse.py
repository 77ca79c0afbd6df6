"""Churn prediction for active voice users."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.times import day_of, today
from musterbook.operators.periods import filter_before_date
from musterbook.operators.presence import count_polls
from musterbook.scratch import materialize, materialize_with_scalar_metric
from musterbook.settings import configurable
from musterbook.sources.tables import Tables

WEEK = timedelta(days=7)
REGULARISATION = 0.01

# Further digits are nondeterministic: they depend on the order in which tasks sum the gradient.
SCORE_DIGITS = 6


def _build_examples(user_days: DataFrame, cutoff: date) -> DataFrame:
    """Build one example per user and active week, labelled from the following week.

    Features use data up to the end of the week. `weeks_back` is 0 for the week that ends at
    `cutoff`. Each day contributes to three examples.
    """
    age_days = F.datediff(F.lit(cutoff), "day")
    week_index = F.floor((age_days - 1) / 7)
    days_before = age_days - 7 * F.col("weeks_back")
    in_last_week = days_before.between(1, 7)
    in_last_two_weeks = days_before.between(1, 14)
    frequency = F.count_if(in_last_two_weeks) / 14
    inactive_days = F.min(F.when(in_last_week, days_before)) - 1
    intensity = F.log1p(F.sum(F.when(in_last_two_weeks, F.col("poll_count"))))
    # Interaction term: a few inactive days are a strong signal for a daily user, not a weekly one.
    features = F.array(frequency, intensity, inactive_days, inactive_days * frequency)
    return (
        user_days.withColumn(
            "weeks_back", F.explode(F.sequence(week_index - 1, week_index + 1))
        )
        .groupBy("user_id", "weeks_back")
        .agg(
            F.count_if(in_last_week).alias("active_days"),
            (F.count_if(days_before.between(-6, 0)) == 0).alias("lapsed"),
            features.alias("features"),
        )
        .filter(F.col("active_days") > 0)
    )


def _fit_score_expression(examples: DataFrame) -> Column:
    """Fit the model and return the lapse probability as a column expression over `features`."""
    training = materialize(
        examples.select(
            array_to_vector(F.col("features")).alias("features"),
            F.col("lapsed").cast("double").alias("label"),
        )
    )
    example_count, lapse_count = training.agg(
        F.count("*"), F.count_if(F.col("label") > 0)
    ).first()
    if lapse_count in (0, example_count):
        # With fewer than two classes, fall back to the Laplace-smoothed base rate.
        return F.lit((lapse_count + 1) / (example_count + 2))
    model = LogisticRegression(regParam=REGULARISATION).fit(training)
    weights = enumerate(model.coefficients.toArray().tolist())
    log_odds = model.intercept + sum(
        F.col("features")[index] * weight for index, weight in weights
    )
    return 1 / (1 + F.exp(-log_odds))


def predict_voice_lapse(voice: DataFrame, cutoff: date) -> DataFrame:
    """Predict each user's probability of having no voice activity in the week after `cutoff`.

    Only users active in the week before `cutoff` are scored. A logistic regression on recency,
    frequency and intensity is trained on the week before that, and on every earlier week with a
    full 14 days of feature history. `lapsed` is the observed outcome.
    """
    user_days, history_days = materialize_with_scalar_metric(
        count_polls(
            filter_before_date(voice, cutoff + WEEK), "user_id", day_of().alias("day")
        ),
        F.max(F.datediff(F.lit(cutoff), "day")),
    )
    examples = _build_examples(user_days, cutoff)
    weeks_back = F.col("weeks_back")
    score = _fit_score_expression(
        examples.filter(weeks_back.between(1, max(1, history_days // 7 - 2)))
    )
    return examples.filter(weeks_back == 0).select(
        "user_id",
        "active_days",
        "lapsed",
        F.round(score, SCORE_DIGITS).alias("lapse_score"),
    )


@configurable
def run_predict_voice_lapse(
    spark: SparkSession, table_dir: str, cutoff: date | None = None
) -> DataFrame:
    """Predict each active user's risk of having no voice activity next week."""
    return predict_voice_lapse(Tables(spark, table_dir).voice, cutoff or today())
