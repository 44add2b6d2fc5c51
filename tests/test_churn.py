"""The churn model beats chance on held-out customers and scores each customer once."""

from __future__ import annotations

from orderlake import jobs
from orderlake.operators.churn import labelled_history, train_churn_model


def test_holdout_accuracy_and_scores(spark, sf001):
    silver = jobs.silver_orders(spark, sf001)
    _, auc = train_churn_model(labelled_history(silver))
    assert auc > 0.7
    scores = jobs.churn_propensity_model(spark, sf001)
    rows = scores.select("customer_id", "churn_probability").collect()
    assert len(rows) == len({r.customer_id for r in rows})
    assert len(rows) == silver.where("order_date is not null").select("customer_id").distinct().count()
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)


def test_training_and_scoring_read_stored_orders(spark, sf0001):
    """The raw order feed is read once, not again by every pass of the training."""
    assert not [f for f in jobs.churn_propensity_model(spark, sf0001).inputFiles() if "shop_orders" in f]
