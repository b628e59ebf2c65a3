import pytest

from scorewise.operators.cleaning import clean_transactions
from scorewise.plans import features
from scorewise.plans import preparation as jobs


@pytest.mark.parametrize("name,sql,keys", [
    ("clean_transactions", jobs.CLEAN_TRANSACTIONS_SQL, None),
    ("impute_median", jobs.IMPUTE_MEDIAN_SQL, None),
    ("impute_mode", jobs.IMPUTE_MODE_SQL, None),
    ("one_hot_categories", jobs.ONE_HOT_CATEGORIES_SQL, None),
    ("fraud_value_roc_curve", jobs.FRAUD_VALUE_ROC_CURVE_SQL, ["threshold"]),
    ("fraud_value_roc_auc", jobs.FRAUD_VALUE_ROC_AUC_SQL, None),
])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_preparation_jobs_match_sql(spark, request, compare_with_sql, name, sql, keys, which):
    data_dir = request.getfixturevalue(which)
    compare_with_sql(getattr(jobs, name)(spark, data_dir), data_dir, sql, keys=keys, rel=1e-9, abs_tol=1e-12)


def test_cleaned_rows_count_copies_and_flag_conflicts(spark):
    # Made up for the test: a row sent again, one with another sign, and spellings of category and currency.
    rows = [("a", " Airtime ", "ugx", 5.0), ("a", "airtime", "UGX ", 5.0), ("b", "TV", "UGX", None), ("b", "tv", "UGX", None),
            ("b", "tv", "UGX", -1.0), ("c", " Pets", "UGX", 1.0), (None, None, None, None), (None, "tv", "UGX", 1.0)]
    tx = spark.createDataFrame(rows, "TransactionId string, ProductCategory string, CurrencyCode string, Amount double")
    once, twice = clean_transactions(tx).collect(), clean_transactions(tx.union(tx)).collect()
    assert {tuple(r) for r in once} == {("a", "airtime", "UGX", 5.0, 2, False), ("b", "tv", "UGX", None, 2, True), ("b", "tv", "UGX", -1.0, 1, True),
                                        ("c", " Pets", "UGX", 1.0, 1, False), (None, None, None, None, 1, False), (None, "tv", "UGX", 1.0, 1, False)}
    assert {(*r[:4], 2 * r.n_copies, r.conflicting) for r in once} == {tuple(r) for r in twice}


def test_cleaning_shuffles_rows_once(spark):
    tx = spark.createDataFrame([("a", "tv", "UGX")], "TransactionId string, ProductCategory string, CurrencyCode string")
    plan = clean_transactions(tx)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Join" not in plan


def test_approx_auc_within_bound(spark, medium_dir):
    exact = jobs.fraud_value_roc_auc(spark, medium_dir).first()
    approx = jobs.approx_fraud_value_roc_auc(spark, medium_dir).first()
    assert (approx.n_pos, approx.n_neg) == (exact.n_pos, exact.n_neg)
    assert abs(approx.auc_estimate - exact.auc) <= 0.01


def test_load_transactions_reconciles(spark, odd_dir, tmp_path):
    from scorewise.sources import transactions as txs
    report = txs.load_transactions(spark, f"{odd_dir}/transactions.parquet", str(tmp_path / "load"))
    assert report.n_input == report.n_typed + report.n_quarantined
    typed = spark.read.parquet(report.typed_path)
    assert dict(typed.dtypes)["TransactionStartTime"] == "timestamp"
    assert dict(typed.dtypes)["PricingStrategy"] == "int"
    assert typed.where("isnan(Amount)").count() == 0
    q = spark.read.parquet(report.quarantine_path)
    assert q.where("reason IS NULL OR raw_time_text IS NULL").count() == 0
    assert report.n_quarantined > 0


def test_load_csv_export_reads_null_tokens(spark, tmp_path):
    path = tmp_path / "export.csv"
    # A made-up two-row export in the raw CSV layout.
    path.write_text(
        "TransactionId,BatchId,AccountId,SubscriptionId,CustomerId,CurrencyCode,CountryCode,ProviderId,ProductId,"
        "ProductCategory,ChannelId,Amount,Value,TransactionStartTime,PricingStrategy,FraudResult\n"
        "T1,B1,A1,S1,C1,UGX,256,P1,PR1,airtime,ChannelId_1,NA,100,2025-01-01T00:00:00Z,2,0\n"
        "T2,B2,A1,S1,C1,UGX,256,P1,PR1,airtime,ChannelId_1,50,N/A,31/05/2025 10:15,null,0\n")
    from scorewise.sources import transactions as txs
    report = txs.load_transactions(spark, str(path), str(tmp_path / "out"))
    assert (report.n_input, report.n_typed, report.n_quarantined) == (2, 1, 1)
    row = spark.read.parquet(report.typed_path).first()
    assert row.Amount is None and row.Value == 100


def test_eda_report_sections(spark, small_dir):
    sections = {r.section for r in jobs.eda_report(spark, small_dir).select("section").distinct().collect()}
    assert {"shape", "missing_values", "describe_numeric", "correlation", "amount_histogram", "amount_kde",
            "boxplot_outliers", "time_range"} <= sections


def test_jobs_run_on_a_csv_export(spark, small_dir, tmp_path):
    tx = spark.read.parquet(f"{small_dir}/transactions.parquet").fillna({"TransactionStartTime": "NA"})
    tx.toPandas().to_csv(tmp_path / "transactions.csv", index=False)
    assert jobs.load_transactions(spark, str(tmp_path)).count() == jobs.load_transactions(spark, small_dir).count()
    recency = lambda folder: sorted(features.rfm(spark, folder).select("CustomerId", "Recency", "Frequency").collect())
    assert recency(str(tmp_path)) == recency(small_dir)
