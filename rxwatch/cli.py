"""Command-line entry for the batch and incremental jobs.

    python -m rxwatch.cli labeled-providers --input DATA_DIR --output PATH
    python -m rxwatch.cli exclusion-risk-models --input DATA_DIR --output DIR
    python -m rxwatch.cli select-risk-model --input DATA_DIR --output MODEL_DIR
    python -m rxwatch.cli calibrated-risk --input DATA_DIR --output DIR
    python -m rxwatch.cli score-new-providers --input DATA_DIR --model MODEL_DIR --output PATH
    python -m rxwatch.cli provider-segments --input DATA_DIR --output DIR
    python -m rxwatch.cli exclusion-labels --input DATA_DIR --output TABLE_DIR
    python -m rxwatch.cli payment-totals-stream --input SOURCE_DIR --output DIR

DATA_DIR holds prescriptions.parquet, payments.parquet, exclusions.parquet and
provider_summary.parquet, or the same tables as CSV files or folders (prescriptions.csv and so on).
score-new-providers needs prescriptions and payments only. Outputs are overwritten, never appended, on a rerun;
the stream and label jobs resume from their own state instead, and a saved model needs a new MODEL_DIR.
"""

from __future__ import annotations

import argparse

from rxwatch.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="rxwatch")
    parser.add_argument("job", choices=["labeled-providers", "exclusion-risk-models", "select-risk-model", "calibrated-risk",
                                        "score-new-providers", "provider-segments",
                                        "exclusion-labels", "payment-totals-stream"])
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--normalize-keys", action="store_true",
                        help="upper-case payment name keys on both sides before matching")
    parser.add_argument("--format", choices=["parquet", "csv"],
                        help="format of labeled-providers' source tables where the folder has both")
    parser.add_argument("--model", help="folder of the saved model that score-new-providers uses")
    args = parser.parse_args(argv)
    if (args.job == "score-new-providers") != bool(args.model):
        parser.error("--model goes with score-new-providers")
    spark = build_session()
    if args.job == "labeled-providers":
        from rxwatch.plans.providers import build_labeled_providers
        build_labeled_providers(spark, args.input, args.output, normalize_keys=args.normalize_keys, fmt=args.format)
    elif args.job == "exclusion-risk-models":
        from rxwatch.plans.models import run_exclusion_risk_models
        run_exclusion_risk_models(spark, args.input, args.output).show(truncate=False)
    elif args.job == "select-risk-model":
        from rxwatch.plans.risk import run_select_risk_model
        run_select_risk_model(spark, args.input, args.output).show(truncate=False)
    elif args.job == "calibrated-risk":
        from rxwatch.plans.risk import run_calibrated_risk
        run_calibrated_risk(spark, args.input, args.output).show()
    elif args.job == "score-new-providers":
        from rxwatch.plans.risk import run_score_new_providers
        run_score_new_providers(spark, args.input, args.model, args.output).show()
    elif args.job == "provider-segments":
        from rxwatch.plans.segments import run_provider_segments
        run_provider_segments(spark, args.input, args.output).show(truncate=False)
    elif args.job == "exclusion-labels":
        from rxwatch.plans.streams import run_exclusion_label_upsert
        run_exclusion_label_upsert(spark, args.input, args.output)
    elif args.job == "payment-totals-stream":
        from rxwatch.streaming.jobs import payment_totals_stream
        payment_totals_stream(spark, args.input, f"{args.output}/totals", f"{args.output}/checkpoint")


if __name__ == "__main__":
    main()
