"""Binary classifiers for imputing missing yes/no answers and flagging suspect ones.

Each record is scored by a model trained without any label from its ``study_id``, so a confident
prediction that contradicts the recorded answer warrants a data query to the site.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyflow.functions.text import yes_no_to_boolean
from studyflow.models.cross_fitting import Scorer, cross_fit
from studyflow.models.scaling import round_fitted_value, standardize
from studyflow.plans import clinical
from studyflow.plans.forms import select_form_columns
from studyflow.session import materialize

_RECORD_KEY_COLUMNS = ("export_id", "record_no", "study_id")

# Clip z-scores to this magnitude to limit the influence of data entry errors.
_MAX_Z_SCORE = 3.0
_RIDGE_PENALTY = 1e-3
_WORD_BUCKETS = 1 << 16


def predict_bowel_disease(visit_form: DataFrame) -> DataFrame:
    """Predict the probability that a visit's ``ibd_flag`` is Yes from measurements and medications.

    Uses logistic regression. Measurements are asinh-transformed and standardized, and missing or
    unparseable values are imputed with the mean.
    """
    medication_columns = clinical.MEDICATION_CHECKBOXES
    source_columns = [
        "study_id",
        "ibd_flag",
        *clinical.MEASURE_SOURCE_COLUMNS,
        *medication_columns,
    ]
    records = materialize(
        select_form_columns(visit_form, source_columns)
        .filter(F.col("study_id").isNotNull())
        .select(
            *_RECORD_KEY_COLUMNS,
            yes_no_to_boolean(F.col("ibd_flag")).alias("label"),
            *clinical.cast_measures(),
            *(
                F.col(name).isNotNull().cast("double").alias(name)
                for name in medication_columns
            ),
        )
    )
    z_scores = standardize(records, [F.asinh(measure) for measure in clinical.MEASURES])
    limit = F.lit(_MAX_Z_SCORE)
    clipped = [
        F.least(F.greatest(F.coalesce(z, F.lit(0.0)), -limit), limit) for z in z_scores
    ]
    inputs = F.array(*clipped, *medication_columns).alias("inputs")
    scored = cross_fit(
        records.select(*_RECORD_KEY_COLUMNS, "label", inputs), "study_id", _fit_logistic
    )
    return scored.drop("inputs")


def predict_healthy_meals(meal_form: DataFrame) -> DataFrame:
    """Predict the probability that a meal is rated healthy from its case-folded description."""
    casefolded = F.lower(F.upper("meal_description"))
    words = F.regexp_extract_all(casefolded, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    records = materialize(
        select_form_columns(meal_form, ["study_id", "healthy", "meal_description"])
        .filter(F.col("meal_description").isNotNull())
        .select(
            *_RECORD_KEY_COLUMNS,
            yes_no_to_boolean(F.col("healthy")).alias("label"),
            words.alias("words"),
        )
    )
    return cross_fit(records, "study_id", _fit_naive_bayes).drop("words")


def _fit_logistic(training: DataFrame) -> Scorer:
    features = training.withColumn("features", array_to_vector(F.col("inputs")))
    model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(features)
    log_odds = F.lit(round_fitted_value(model.intercept, 5))
    for i, weight in enumerate(model.coefficients.toArray()):
        log_odds += F.col("inputs")[i] * round_fitted_value(weight, 5)
    return lambda df: df.withColumn("probability", 1 / (1 + F.exp(-log_odds)))


def _fit_naive_bayes(training: DataFrame) -> Scorer:
    hashing_tf = HashingTF(
        numFeatures=_WORD_BUCKETS, binary=True, inputCol="words", outputCol="features"
    )
    model = NaiveBayes(probabilityCol="shares").fit(hashing_tf.transform(training))
    positive_prob = vector_to_array(F.col("shares"))[1]
    return lambda df: model.transform(hashing_tf.transform(df)).withColumn(
        "probability", positive_prob
    )
