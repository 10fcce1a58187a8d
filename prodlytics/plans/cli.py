"""Command-line runner for the scheduled jobs.

Examples::

    python -m prodlytics.plans.cli device-state --base-dir /warehouse/raw \\
        --run-date 2024-03-31 --state-path /warehouse/base/device_state
    python -m prodlytics.plans.cli device-report --base-dir /warehouse/raw \\
        --run-date 2024-03-31 --period week --out /warehouse/report/device_week
    python -m prodlytics.plans.cli funnel --base-dir /warehouse/raw --run-date 2024-03-31 \\
        --period trailing_week --state-path /warehouse/mart/funnel

``--period`` is the period type of the report (``day``, ``week``, ``month`` for
device reports; ``day``, ``trailing_week``, ``month_to_date`` for funnels).
Results are written with ``--out`` (Parquet, replacing the folder), or shown.
"""

from __future__ import annotations

import argparse
from datetime import date

from pyspark.sql import functions as F

from prodlytics.plans import cleaning, devices, funnel, labels, marts, quality, renewal
from prodlytics.session import build_session
from prodlytics.sources.tables import load_table


def _date(s: str | None) -> date | None:
    return date.fromisoformat(s) if s else None


def run(args: argparse.Namespace):
    spark = build_session(app_name=f"prodlytics-{args.job}")
    d = _date(args.run_date)
    if args.job == "device-state":
        if args.state_path is None:
            raise SystemExit("--state-path is required")
        return devices.advance_state_partition(spark, args.base_dir, d, args.state_path)
    if args.job == "device-daily":
        if args.state_path is None or args.out is None:
            raise SystemExit("--state-path and --out (serving folder) are required")
        grains = ("day",) + ((args.period,) if args.period in ("week", "month") else ())
        return devices.run_daily_devices(spark, args.base_dir, d, args.state_path, args.out,
                                         grains)
    if args.job == "device-report":
        out = devices.device_period_reports(spark, args.base_dir, d, args.state_path)
        return out.where(F.col("grain") == (args.period or "day"))
    if args.job == "member-activity":
        if args.state_path is None:
            raise SystemExit("--state-path is required")
        return labels.advance_activity_partition(spark, args.base_dir, d, args.state_path)
    if args.job == "labels":
        return labels.behaviour_labels_daily(spark, args.base_dir, d, args.state_path)
    if args.job == "label-table":
        return labels.user_label_table(spark, args.base_dir, d, args.state_path)
    if args.job in ("funnel", "url-funnel"):
        grains = (args.period,) if args.period else funnel.FUNNEL_GRAINS
        job = funnel.site_code_funnel if args.job == "funnel" else funnel.url_rule_funnel
        return job(spark, args.base_dir, d, grains, args.product, args.state_path,
                   args.serving_path)
    if args.job == "funnel-report":
        return funnel.funnel_serving_report(spark, args.base_dir, d, args.period or "trailing_week",
                                            args.state_path, args.serving_path)
    if args.job == "clean-log":
        if d is None or args.state_path is None:
            raise SystemExit("--run-date and --state-path (folder of both tables) are required")
        clean = f"{args.state_path}/clean"
        cleaning.add_arrival_day(spark, args.base_dir, d, clean, f"{args.state_path}/unusable")
        return cleaning.read_clean_log(spark, clean).where(F.col("arrival_day") == F.lit(d))
    if args.job == "quality-report":
        return quality.client_log_quality_report(spark, args.base_dir, d, d)
    if args.job == "marts-reload":
        if args.state_path is None:
            raise SystemExit("--state-path is required (folder of the marts)")
        as_of = d or marts.DEFAULT_AS_OF
        return marts.reload_marts(spark, args.base_dir, args.state_path, as_of)["customer_mart"]
    if args.job == "renewal-chain":
        if None in (d, args.members, args.state_path):
            raise SystemExit("--run-date, --members and --state-path (folder of the chain's tables) "
                             "are required")
        return renewal.renewal_daily_chain(
            spark, spark.read.parquet(args.members), load_table(spark, args.base_dir, "sub_orders"),
            load_table(spark, args.base_dir, "code_lookup"), d, args.state_path)
    if args.job == "renewal-cohorts":
        return renewal.renewal_cohort_backfill(spark, args.base_dir, _date(args.start),
                                               _date(args.end), args.state_path)
    raise SystemExit(f"unknown job {args.job}")


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="prodlytics")
    p.add_argument("job", choices=["device-state", "device-daily", "device-report",
                                   "member-activity", "labels",
                                   "label-table", "funnel", "url-funnel", "renewal-cohorts",
                                   "renewal-chain", "funnel-report", "marts-reload",
                                   "quality-report", "clean-log"])
    p.add_argument("--base-dir", required=True, help="folder of the raw input tables")
    p.add_argument("--run-date", help="run date D, yyyy-MM-dd (default: latest day)")
    p.add_argument("--period", help="period type of the report")
    p.add_argument("--start", help="first expiry day for cohort jobs")
    p.add_argument("--end", help="last expiry day for cohort jobs")
    p.add_argument("--state-path", help="state or target table folder")
    p.add_argument("--product", default=funnel.DEFAULT_PRODUCT,
                   help="product label of a funnel's rows; funnels that share a table need their own")
    p.add_argument("--members", help="live member table that the renewal chain imports")
    p.add_argument("--serving-path", help="folder of the funnel's serving table")
    p.add_argument("--out", help="write the result here as Parquet")
    args = p.parse_args(argv)
    df = run(args)
    if args.job == "device-daily":
        df.show(20, truncate=False)
    elif args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
