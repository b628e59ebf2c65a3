"""Run one job from the command line.

    python -m scorewise <job> <data_dir> [--out <folder>] [--show <n>]

The job's result is written as Parquet to ``--out`` (replacing it) or shown.
The session is built with :func:`scorewise.session.build_session`; pass Spark
settings the usual way (``spark-submit --conf`` or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import sys

from scorewise.plans import (features, fraud_model, maintenance, portfolio, preparation, profiling, raw_scoring, requests, scoring,
                             streams, training, wide_models)
from scorewise.session import build_session

# Every job takes (spark, data_dir) and returns a DataFrame.
JOBS = {
    attr: getattr(module, attr)
    for module, names in [
        (features, ["parse_event_time", "rfm", "customer_aggregates", "customer_wide_features",
                    "customer_rfm_categories", "calendar_features", "customer_profile"]),
        (profiling, ["table_profile", "missing_values", "distinct_values", "value_counts", "value_shares",
                     "top_values", "fraud_rate_by_category", "time_range", "describe_numeric",
                     "describe_category_amount", "correlation_matrix", "amount_histogram", "value_log_histogram",
                     "amount_kde", "value_log_kde", "boxplot_outliers", "filter_category",
                     "financial_services_sign_split", "preview_rows", "hourly_activity_profile",
                     "approx_amount_quantiles", "approx_distinct_customers"]),
        (requests, ["read_scoring_requests", "validate_rfm_requests", "rejected_request_report",
                    "validate_customer_features", "align_features", "select_model_features"]),
        (training, ["train_risk_models", "build_proxy_labels", "standard_scale", "kmeans_segments",
                    "cluster_recency", "label_profile", "class_balance", "preprocess_train_test",
                    "feature_importance", "risk_model_roc_curve", "classification_report",
                    "training_run_summary"]),
        (scoring, ["score_rfm_requests", "portfolio_risk_count", "shap_values", "credit_decisions",
                   "score_all_customers"]),
        (wide_models, ["loan_amount_model"]),
        (fraud_model, ["train_fraud_model"]),
        (raw_scoring, ["score_raw_features"]),
        (maintenance, ["export_customer_features", "upsert_customer_rfm"]),
        (preparation, ["load_transactions", "clean_transactions", "impute_median", "impute_mode", "one_hot_categories",
                       "fraud_value_roc_curve", "fraud_value_roc_auc", "approx_fraud_value_roc_auc",
                       "eda_report"]),
        (portfolio, ["customer_rfm_snapshot", "retrain_risk_models", "risk_backtest", "risk_migration", "score_drift_report"]),
        (streams, ["validate_request_stream", "score_request_stream", "credit_decision_stream", "service_metrics_stream"]),
    ]
    for attr in names
}
JOBS.update({"stratified_split": training.stratified_split_job,
             "logistic_regression": training.logistic_regression_job,
             "random_forest": training.random_forest_job})


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="scorewise", description="Run one scorewise job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    spark = build_session(f"scorewise-{args.job}")
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
