"""Run one job over a data folder and store its result.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/barflow \\
        --py-files barflow.zip barflow/__main__.py \\
        clean_bars_from_messages /data/market /data/out/clean_bars

The result is written as Parquet to the output path, which must not exist
yet.  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from barflow.plans import (audit, downloads, forecasts, history, messages, promotion, repairs, reports, requests,
                           streams, ticks, training)

JOBS = {
    "resample_ticks_to_bars": ticks.resample_ticks_to_bars,
    "minute_bars_from_ticks": ticks.minute_bars_from_ticks,
    "tick_vwap_bars": ticks.tick_vwap_bars,
    "bar_coverage_gaps": ticks.bar_coverage_gaps,
    "dedupe_ticks": ticks.dedupe_ticks,
    "late_tick_counts": ticks.late_tick_counts,
    "holdout_metrics_from_ticks": ticks.holdout_metrics_from_ticks,
    "tick_bar_stream": streams.tick_bar_stream,
    "correct_bars_for_late_ticks": audit.correct_bars_for_late_ticks,
    "quarantine_bad_ticks": audit.quarantine_bad_ticks,
    "vendor_tick_bar_agreement": audit.vendor_tick_bar_agreement,
    "publish_missing_bars": audit.publish_missing_bars,
    "recover_dropped_bars": repairs.recover_dropped_bars,
    "consolidate_bar_history": repairs.consolidate_bar_history,
    "scan_bars": downloads.scan_bars,
    "normalize_bars": downloads.normalize_vendor_bars,
    "encode_bars": downloads.encode_vendor_bars,
    "publish_vendor_bars": downloads.publish_vendor_bars,
    "merge_vendor_downloads": downloads.merge_vendor_downloads,
    "daily_bars_from_hourly": downloads.daily_bars_from_hourly,
    "download_bar_revisions": downloads.download_bar_revisions,
    "decode_bar_messages": messages.decode_bar_messages,
    "drop_incomplete_bars": messages.drop_incomplete_bars,
    "quarantine_bad_messages": messages.quarantine_bad_messages,
    "duplicate_message_report": messages.duplicate_message_report,
    "clean_bars_from_messages": messages.clean_bars_from_messages,
    "bar_sanity_violations": messages.bar_sanity_violations,
    "approx_distinct_bars_per_topic": messages.approx_distinct_bars_per_topic,
    "assemble_features": messages.assemble_bar_features,
    "split_train_test_keyed": messages.split_train_test_keyed,
    "split_train_test_random": messages.split_train_test_random,
    "micro_batch_split_counts": messages.micro_batch_split_counts,
    "batch_readiness": messages.batch_readiness_report,
    "land_message_stream": streams.land_message_stream,
    "stream_clean_bars": streams.stream_clean_bars,
    "build_bar_features": forecasts.build_bar_features,
    "forecast_next_close": forecasts.forecast_next_close,
    "promote_better_model": promotion.promote_better_model,
    "select_regressor": training.select_regressor,
    "train_gbt_regressor": training.train_gbt_regressor,
    "score_holdout": training.score_holdout,
    "holdout_error_metrics": training.holdout_error_metrics,
    "gbt_feature_importances": training.gbt_feature_importances,
    "score_table": training.score_table,
    "save_model_version": training.save_model_version,
    "per_topic_holdout_metrics": training.per_topic_holdout_metrics,
    "walk_forward_retrain": training.walk_forward_retrain,
    "request_drift_by_month": requests.request_drift_by_month,
    "validate_score_requests": requests.validate_score_requests,
    "model_for_request_time": requests.model_for_request_time,
    "ingest_metric_reports": reports.ingest_metric_reports,
    "latest_metric_report": reports.latest_metric_report,
    "report_ingest_stream": streams.report_ingest_stream,
    "scan_history": history.scan_history,
    "append_history_idempotent": history.append_history_idempotent,
    "history_count": history.history_count,
    "history_by_run": history.history_by_run,
    "history_batch_intervals": history.history_batch_intervals,
    "history_error_summary": history.history_error_summary,
    "approx_error_quantiles": history.approx_error_quantiles,
    "mean_feature_importance": history.mean_feature_importance,
    "feature_importance_drift": history.feature_importance_drift,
    "segment_legacy_runs": history.segment_legacy_runs,
    "latest_model_per_run": history.latest_model_per_run,
    "model_retention_plan": history.model_retention_plan,
    "metrics_timeline": history.metrics_timeline,
    "metrics_tail": history.metrics_tail,
    "latest_metrics_record": history.latest_metrics_record,
    "rank_feature_importances": history.rank_feature_importances,
}


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="barflow", description="Run one bar job over a data folder.")
    p.add_argument("--list", action="store_true", help="print the job names and exit")
    p.add_argument("job", nargs="?", choices=sorted(JOBS))
    p.add_argument("data", nargs="?", help="folder holding the job's input tables")
    p.add_argument("out", nargs="?", help="Parquet output path; must not exist")
    args = p.parse_args(argv)
    if not args.list and not (args.job and args.data and args.out):
        p.error("job, data and out are required")
    return args


def run(spark: SparkSession, job: str, data: str, out: str) -> None:
    JOBS[job](spark, data).write.parquet(out)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    spark = SparkSession.builder.appName(f"barflow-{args.job}").getOrCreate()
    run(spark, args.job, args.data, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
