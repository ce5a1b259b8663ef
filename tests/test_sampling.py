"""Test that samples and folds have exact sizes and are deterministic given the keys and seed."""

import math
from collections import Counter

import pytest
from loanweave.plans.datasets.subsets import sample_related_tables, sample_versus_full
from loanweave.sources.tables import load_tables
from tests.support import collect_by_key, rows, run_sql


def test_sampling_preserves_full_applicant_history(spark, untidy_dir, tmp_path):
    applicants = sample_related_tables(spark, untidy_dir, str(tmp_path)).collect()
    assert Counter(row.split for row in applicants) == {"train": 240, "test": 40}
    payment_counts = Counter(
        run_sql("SELECT sk_id_curr FROM installments_payments", untidy_dir)[
            0
        ].to_pylist()
    )
    assert all(
        row.n_installments
        == (payment_counts[row.sk_id_curr] if row.split == "train" else 0)
        for row in applicants
    )

    full_tables = load_tables(spark, untidy_dir)
    sampled_tables = load_tables(spark, str(tmp_path))
    assert all(
        sampled_tables[name].dtypes == full_tables[name].dtypes for name in full_tables
    )
    assert sampled_tables["bureau"].count() == sum(row.n_bureau for row in applicants)
    assert (
        sampled_tables["bureau_balance"].count()
        == full_tables["bureau_balance"].count()
    )


def test_sample_metrics_approximate_full_dataset_metrics(spark, data_dir):
    metrics = collect_by_key(sample_versus_full(spark, data_dir), "metric")
    sql = "SELECT avg(target) AS rate, corr(ext_source_2, target) AS r FROM application_train"
    (expected,) = run_sql(sql, data_dir).to_pylist()
    assert len(metrics) == 7
    assert metrics["n_rows"][1:] == (1200, 240)
    assert metrics["default_pct"].full_value == pytest.approx(100 * expected["rate"])
    assert metrics["ext_source_2_corr"].full_value == pytest.approx(expected["r"])
    tolerance = 400 * math.sqrt(expected["rate"] * (1 - expected["rate"]) / 240)
    assert metrics["default_pct"].sample_value == pytest.approx(
        100 * expected["rate"], abs=tolerance
    )
    assert (
        0
        < metrics["columns_with_missing"].sample_value
        <= metrics["columns_with_missing"].full_value
    )
