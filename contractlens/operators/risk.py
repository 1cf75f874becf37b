"""Churn risk: a logistic model learned from ended contracts labelled by the
churn rules, applied to live contracts.

Features are what is known about a contract while it is live: billing type,
partner subtype, tier and geo, payment terms, method and currency, its place
in the account's sequence, the previous contract's sub-status, how many
earlier contracts of the account churned, and its planned term. The term runs to
the end date that was agreed; a cancellation date would give the outcome away.
Training and scoring are Spark ML stages, so the model is fitted with distributed
aggregation and scores are computed in the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contractlens.functions.columns import lenient_date
from contractlens.operators.sequence import within_group
from contractlens.rules import DEFAULT_RULES, Rules

CATEGORICAL = [
    "billing_type", "partner_subtype", "partner_tier", "geo", "previous_sub_status",
    "payment_terms", "payment_method", "currency",
]
NUMERIC = [
    "contract_rank", "planned_term_days", "open_ended", "earlier_churns",
]


def category(c: Column) -> Column:
    """A categorical value with NULL and '' as categories of their own."""
    return F.when(c.isNull(), "(null)").when(c == "", "(blank)").otherwise(c)


def contract_features(labelled: DataFrame, contracts: DataFrame) -> DataFrame:
    """One row per contract of the labelled lifecycle rows, with features. Of rows
    that repeat a contract the least one counts. `contracts` is the current
    contract table, for payment terms and the agreed end date."""
    terms = contracts.select(
        F.col("id").alias("contract_id"),
        F.col("paymentterms").alias("payment_terms"),
        F.col("paymentmethod").alias("payment_method"),
        F.col("currencyisocode").alias("currency"),
        lenient_date("enddate").alias("planned_end"),
    )
    known = labelled.where(F.col("contract_id").isNotNull())
    rows = known.groupBy(F.col("contract_id").alias("_contract")).agg(F.min(F.struct(*known.columns)).alias("row"))
    rows = rows.select("row.*").join(terms, "contract_id", "left")
    churned = F.coalesce(F.col("is_churn").cast("long"), F.lit(0))
    ordered = within_group(
        rows, "account_id", ["contract_no", "contract_id", "order_id"],
        running_sums={"_churns_through": churned},
    )
    term = F.datediff("planned_end", "contract_start")
    return ordered.select(
        "account_id", "contract_id", "status", "sub_status", "is_churn",
        *[category(F.col(c)).alias(c) for c in CATEGORICAL],
        F.col("contract_rank").cast("double").alias("contract_rank"),
        F.coalesce(term, F.lit(0)).cast("double").alias("planned_term_days"),
        F.col("planned_end").isNull().cast("double").alias("open_ended"),
        (F.col("_churns_through") - churned).cast("double").alias("earlier_churns"),
    )


def churn_pipeline(reg_param: float = 0.05) -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    model = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=0.0,
        standardization=True, maxIter=50,
    )
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def training_rows(features: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Ended contracts, labelled 1 when the churn rules call them churn."""
    ended = F.col("status").isin(rules.cancelled_status, rules.expired_status)
    return features.where(ended).withColumn("label", F.col("is_churn").cast("double"))


# Regularisation strengths tried by cross-validation; the largest shrinks the
# model to the base churn rate when the features carry no signal.
REG_GRID = (0.01, 0.1, 1.0, 10.0)


def fit_churn_model(train: DataFrame, reg_grid: tuple[float, ...] = REG_GRID, folds: int = 3) -> PipelineModel:
    """Fits the pipeline, choosing the regularisation by cross-validated
    log-loss, so noise in the features is not mistaken for signal."""
    pipeline = churn_pipeline()
    lr = pipeline.getStages()[-1]
    grid = ParamGridBuilder().addGrid(lr.regParam, list(reg_grid)).build()
    evaluator = MulticlassClassificationEvaluator(labelCol="label", metricName="logLoss")
    cv = CrossValidator(
        estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, numFolds=folds, seed=7,
    )
    return cv.fit(train).bestModel


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds churn_probability, the model's probability of churn."""
    scored = model.transform(rows)
    return scored.withColumn("churn_probability", vector_to_array("probability")[1])


def churn_risk_scores(features: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Live partner contracts with their churn probability and its rank
    within the account (1 = riskiest)."""
    model = fit_churn_model(training_rows(features, rules))
    live = features.where(F.col("status") == rules.active_status)
    scored = score(model, live)
    plain = scored.select(
        "account_id", "contract_id", "billing_type", "partner_subtype", "partner_tier", "geo",
        "churn_probability",
    )
    return within_group(
        plain, "account_id", ["-churn_probability", "contract_id"], position="risk_rank_in_account"
    )
