"""Person-level predictions from MLlib logistic regression models fitted across all surveys.

Every fifth household is held out of training, so that predictions can be evaluated without
leakage from a person's own responses or those of their household members.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.models.odds import SCHOOL_AGE_CONDITION
from rollbook.workspace import checkpointed, written

RISK_INPUTS = ("age", "sex", "urban", "wealth", "ethnicity", "disability", "attending")
LITERACY_INPUTS = (
    "age",
    "sex",
    "urban",
    "wealth",
    "highest_grade",
    "highest_level",
    "literate",
)

_HOLDOUT_SQL = "coalesce(hhid % 5 = 0, false) AS held_out"
_NUM_HASHED_FEATURES = 1 << 15


def _with_predicted_probability(
    persons: DataFrame,
    label_col: str,
    features: Mapping[str, str],
    output_col: str,
    ridge: float,
) -> DataFrame:
    """Return one row per record, with the predicted probability that ``label_col`` is 1.

    All features are categorical, with missing values as a category. They are hashed so that
    free-text responses cannot enlarge the model. ``ridge`` shrinks the coefficients of rare
    categories toward zero. Training uses counts of distinct combinations instead of person rows.
    """
    passthrough_cols = ["record_id", "survey_id", "held_out", label_col]
    feature_cols = [f"by_{feature}" for feature in features]
    feature_exprs = [
        f"coalesce(string({sql}), '') AS by_{feature}"
        for feature, sql in features.items()
    ]
    records = written(
        persons.selectExpr("*", _HOLDOUT_SQL)
        .selectExpr(*passthrough_cols, *feature_exprs)
        .distinct(),
        "features",
    )
    training_counts = checkpointed(
        records.where(f"NOT held_out AND {label_col} IS NOT NULL")
        .groupBy(label_col, *feature_cols)
        .count()
    )
    n, positives = (
        training_counts.selectExpr("sum(count)", f"sum(count * {label_col})")
        .fillna(0)
        .first()
    )
    if positives in (0, n):
        return records.select(
            *passthrough_cols, F.lit((positives + 0.5) / (n + 1)).alias(output_col)
        )

    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    model = LogisticRegression(
        labelCol=label_col,
        weightCol="count",
        regParam=ridge / n,
        standardization=False,
        tol=1e-4,
    ).fit(hasher.transform(training_counts))
    scored = model.transform(hasher.transform(records))
    return scored.select(
        *passthrough_cols, vector_to_array("probability")[1].alias(output_col)
    )


def predict_out_of_school_risk(persons: DataFrame) -> DataFrame:
    """Predict each school-age child's out-of-school ``risk`` from background features only."""
    children = persons.where(SCHOOL_AGE_CONDITION).withColumn(
        "out_of_school", F.expr("1 - attending")
    )
    features = {
        "survey": "survey_id",
        "age": "age",
        "school_year": "bigint(age) - age_primary_min",
        "sex": "sex",
        "location": "urban",
        "wealth": "wealth",
        "ethnicity": "ethnicity",
        "disability": "disability",
    }
    return _with_predicted_probability(
        children, "out_of_school", features, "risk", ridge=5.0
    )


def predict_literacy_probability(persons: DataFrame) -> DataFrame:
    """Predict each adult's literacy probability ``p_literate``, mainly from their schooling."""
    features = {
        "survey": "survey_id",
        "grade": "highest_grade",
        "level_without_grade": "if(highest_grade BETWEEN 0 AND 30, -1, highest_level)",
        "age": "age div 10",
        "sex": "sex",
        "location": "urban",
        "wealth": "wealth",
    }
    adults = persons.where("age >= 15 AND age <= 99")
    return _with_predicted_probability(
        adults, "literate", features, "p_literate", ridge=2.0
    )
