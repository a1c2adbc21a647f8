"""Scoring source addresses as malicious from their SSH and web behaviour.

Per-address features come from ``profile.ip_threat_summary`` plus a few
ratios; labels are the current analyst verdicts.  A logistic regression
(Spark ML, trained distributed over the labelled addresses) gives every
address a probability of being malicious.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclog.operators.profile import ip_threat_summary
from seclog.session import shared_dir

FEATURES = [
    "log_failed",
    "log_success",
    "log_web",
    "log_traversal",
    "log_errors",
    "error_share",
    "failure_share",
    "log_span_hours",
]


def address_features(auth: DataFrame, web: DataFrame, verdicts: DataFrame) -> DataFrame:
    """One feature row per address, with ``label`` 1/0 where a verdict exists."""
    prof = ip_threat_summary(auth, web, verdicts)
    logins = F.col("failed_logins") + F.col("successful_logins")
    span_h = F.timestamp_diff("SECOND", F.col("first_seen"), F.col("last_seen")) / 3600.0
    return prof.select(
        "ip",
        "verdict",
        F.when(F.col("verdict") == "malicious", 1.0).when(F.col("verdict") == "benign", 0.0).alias("label"),
        F.log1p("failed_logins").alias("log_failed"),
        F.log1p("successful_logins").alias("log_success"),
        F.log1p("web_hits").alias("log_web"),
        F.log1p("traversal_requests").alias("log_traversal"),
        F.log1p("error_responses").alias("log_errors"),
        F.when(F.col("web_hits") > 0, F.col("error_responses") / F.col("web_hits")).otherwise(0.0).alias("error_share"),
        F.when(logins > 0, F.col("failed_logins") / logins).otherwise(0.0).alias("failure_share"),
        F.log1p(F.coalesce(span_h, F.lit(0.0))).alias("log_span_hours"),
    )


def fit(features: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit scaler and logistic regression on rows that carry a label."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100),
        ]
    )
    return pipeline.fit(features.where(F.col("label").isNotNull()))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Probability of malicious and the predicted verdict for every address."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(features)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "ip",
        "verdict",
        p.alias("malicious_probability"),
        F.when(p >= 0.5, F.lit("malicious")).otherwise(F.lit("benign")).alias("predicted_verdict"),
    )


def ip_verdict_classifier(auth: DataFrame, web: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Train on all labelled addresses and score every address."""
    shared_dir(auth.sparkSession)
    # Fitting and scoring both read the profile; it is built once.
    feats = address_features(auth, web, verdicts).checkpoint()
    return score(fit(feats), feats)
