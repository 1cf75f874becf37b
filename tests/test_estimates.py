"""Approximate and learned queries, checked against exact brute force or
held-out data."""

from __future__ import annotations

import bisect
import datetime as dt
import os

from pyspark.sql import functions as F

from contractlens.operators import risk
from contractlens.plans import lifecycle, marts
from contractlens.plans import risk as risk_job
from contractlens.sources.tables import Tables


def test_approx_active_accounts_within_five_percent(spark, sf001):
    approx = {r.snapshot_date: r for r in marts.approx_active_accounts_daily(spark, sf001).collect()}
    exact = {r.snapshot_date: r for r in marts.active_accounts_daily(spark, sf001).collect()}
    contract_days = {k for k, v in exact.items() if v.n_accounts > 0}
    assert set(approx) == contract_days
    for day, r in approx.items():
        assert abs(r.approx_accounts - exact[day].n_accounts) <= 0.05 * exact[day].n_accounts


def test_term_quantiles_rank_within_one_percent(spark, odd):
    got = marts.approx_contract_term_quantiles(spark, odd).collect()
    terms = Tables(spark, odd).contract.toPandas()
    start = terms["startdate"].str.slice(0, 10)
    end = terms["enddate"].str.slice(0, 10)
    import pandas as pd

    s = pd.to_datetime(start, format="%Y-%m-%d", errors="coerce")
    e = pd.to_datetime(end, format="%Y-%m-%d", errors="coerce")
    terms = terms.assign(term=(e - s).dt.days).dropna(subset=["term"])
    for r in got:
        values = sorted(terms[terms["status"].fillna("\0") == (r.status or "\0")]["term"].tolist())
        n = len(values)
        assert r.n_contracts == n
        for q, v in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.9, r.q90)]:
            assert v in values
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_churn_model_is_calibrated_on_held_out_contracts(spark):
    """On each held-out half of the labelled contracts, the model's log-loss
    is no worse than predicting the training churn rate, and its mean
    probability matches the observed rate."""
    location = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    p = lifecycle.plan(spark, location)
    features = risk.contract_features(p.labelled, p.t.contract).checkpoint()
    labelled = risk.training_rows(features).withColumn("fold", F.abs(F.xxhash64("contract_id")) % 2).checkpoint()
    scored = []
    for k in range(2):
        train = labelled.where(F.col("fold") != k)
        base = train.agg(F.avg("label")).first()[0]
        model = risk.fit_churn_model(train)
        scored.append(risk.score(model, labelled.where(F.col("fold") == k)).withColumn("base", F.lit(base)))
    pooled = scored[0]
    for s in scored[1:]:
        pooled = pooled.unionByName(s)

    def log_loss(c):
        p = F.least(F.greatest(F.col(c), F.lit(1e-9)), F.lit(1 - 1e-9))
        return F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p)))

    m = pooled.agg(
        log_loss("churn_probability").alias("model"), log_loss("base").alias("base"),
        F.avg("churn_probability").alias("mean_p"), F.avg("label").alias("rate"),
    ).first()
    assert m.model <= m.base + 0.01
    assert abs(m.mean_p - m.rate) <= 0.05


def test_churn_scores_cover_live_contracts(spark, sf001):
    scores = risk_job.churn_risk_scores(spark, sf001)
    rows = scores.collect()
    assert rows and all(0.0 <= r.churn_probability <= 1.0 for r in rows)
    live = lifecycle.contract_lifecycle_report(spark, sf001).where(
        (F.col("status") == "Activated") & F.col("contract_id").isNotNull()
    ).select("contract_id").distinct().count()
    assert scores.select("contract_id").distinct().count() == live
    assert len(rows) == live


def test_contract_features_are_known_while_the_contract_is_live(spark):
    """Made-up rows: one contract without an account, one listed twice. The end
    that a cancellation sets changes no feature."""
    cols = [
        "account_id", "contract_id", "order_id", "contract_no", "status", "sub_status", "is_churn",
        "billing_type", "partner_subtype", "partner_tier", "geo", "previous_sub_status",
        "next_partner_tier", "next_geo", "contract_rank", "is_net_new", "contract_start", "contract_end",
    ]
    base = dict.fromkeys(cols)
    rows = [
        {**base, "account_id": "A", "contract_id": "c1", "contract_no": "001", "is_churn": True},
        {**base, "account_id": "A", "contract_id": "c2", "contract_no": "002", "is_churn": False},
        {**base, "account_id": "A", "contract_id": "c3", "contract_no": "003", "is_churn": True},
        {**base, "account_id": None, "contract_id": "c4", "contract_no": "001", "is_churn": True},
    ]
    types = {"is_churn": "boolean", "is_net_new": "boolean", "contract_rank": "bigint",
             "contract_start": "date", "contract_end": "date"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in cols)
    contracts = spark.createDataFrame(
        [("c1", None, None, None, "2022-01-31"), ("c2", None, None, None, "")],
        "id string, paymentterms string, paymentmethod string, currencyisocode string, enddate string",
    )

    def features(end):
        ended = [{**r, "contract_start": dt.date(2022, 1, 1), "contract_end": end} for r in [*rows, {**rows[0], "order_id": "o"}]]
        labelled = spark.createDataFrame([tuple(r[c] for c in cols) for r in ended], schema)
        return sorted(risk.contract_features(labelled, contracts).collect(), key=lambda r: r.contract_id)

    found = features(None)
    assert found == features(dt.date(2022, 1, 9))
    got = [(r.contract_id, r.earlier_churns, r.planned_term_days, r.open_ended) for r in found]
    assert got == [("c1", 0.0, 30.0, 0.0), ("c2", 1.0, 0.0, 1.0), ("c3", 1.0, 0.0, 1.0), ("c4", 0.0, 0.0, 1.0)]
