"""Churn risk scoring job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contractlens.operators import risk
from contractlens.plans import lifecycle
from contractlens.session import shared_dir


def churn_risk_scores(spark: SparkSession, location: str) -> DataFrame:
    """Live partner contracts scored for their chance of churning, by a model
    learned from ended contracts labelled by the churn rules."""
    shared_dir(spark)
    p = lifecycle.plan(spark, location)
    features = risk.contract_features(p.labelled, p.t.contract).checkpoint()
    return risk.churn_risk_scores(features)
