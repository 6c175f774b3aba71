"""Run the layer jobs from the command line (also under ``spark-submit``).

    python -m panelkit bronze --landing PATH --bronze PATH
    python -m panelkit silver --bronze PATH --silver PATH
    python -m panelkit gold   --silver PATH --gold PATH
    python -m panelkit all    --landing PATH --workspace PATH
    python -m panelkit stream --landing PATH --bronze PATH --checkpoint PATH --rejects PATH [--once]

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings given to ``spark-submit`` apply.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from panelkit.plans import layers
from panelkit.streaming import landing_stream


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="panelkit", description="Rebuild the panel's bronze, silver and gold tables.")
    p.add_argument("--format", default="parquet", help="table format (default parquet)")
    sub = p.add_subparsers(dest="job", required=True)
    b = sub.add_parser("bronze", help="land the CSV files of a folder in bronze, replacing it")
    b.add_argument("--landing", required=True)
    b.add_argument("--bronze", required=True)
    s = sub.add_parser("silver", help="rebuild silver from bronze")
    s.add_argument("--bronze", required=True)
    s.add_argument("--silver", required=True)
    g = sub.add_parser("gold", help="publish cases_per_region and cases_per_state from silver")
    g.add_argument("--silver", required=True)
    g.add_argument("--gold", required=True)
    a = sub.add_parser("all", help="landing -> bronze -> silver -> gold under one workspace folder")
    a.add_argument("--landing", required=True)
    a.add_argument("--workspace", required=True)
    st = sub.add_parser("stream", help="ingest arriving landing files into bronze")
    st.add_argument("--landing", required=True)
    st.add_argument("--bronze", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--rejects", required=True)
    st.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"panelkit-{args.job}").getOrCreate()
    fmt = args.format
    if args.job == "bronze":
        layers.bronze_job(spark, args.landing, args.bronze, fmt)
    elif args.job == "silver":
        layers.silver_job(spark, args.bronze, args.silver, fmt)
    elif args.job == "gold":
        layers.gold_job(spark, args.silver, args.gold, fmt)
    elif args.job == "all":
        layers.landing_to_gold(spark, args.landing, args.workspace, fmt)
    elif args.once:
        landing_stream.ingest_available(spark, args.landing, args.bronze, args.checkpoint, args.rejects, fmt=fmt)
    else:
        landing_stream.start_landing_stream(
            spark, args.landing, args.bronze, args.checkpoint, args.rejects, fmt=fmt
        ).awaitTermination()


if __name__ == "__main__":
    main(sys.argv[1:])
