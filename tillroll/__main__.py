"""Command line: run a job over a data folder and show or store its result.

    python -m tillroll refresh  DATA_DIR --store STORE_DIR
    python -m tillroll overview DATA_DIR
    python -m tillroll segments DATA_DIR --store STORE_DIR
    python -m tillroll rules    DATA_DIR --store STORE_DIR [--support 0.02]
    python -m tillroll recommend DATA_DIR --product "NAME"

Under spark-submit the session takes the cluster's configuration.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tillroll.plans import ingest, mining, reports, rules, segments


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["refresh", "overview", "segments", "rules", "recommend"])
    parser.add_argument("data_dir", help="folder holding the sheet, rule and workbook tables")
    parser.add_argument("--store", default=None, help="folder for stored outputs")
    parser.add_argument("--support", type=float, default=mining.DEFAULT_SUPPORT)
    parser.add_argument("--product", default=None, help="product for recommendations")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tillroll-{args.job}").getOrCreate()
    if args.job == "refresh":
        result = ingest.full_refresh(spark, args.data_dir, store_dir=args.store)
    elif args.job == "overview":
        result = reports.country_overview(spark, args.data_dir)
    elif args.job == "segments":
        result = segments.rfm_segments(spark, args.data_dir, store_dir=args.store)
    elif args.job == "rules":
        result = mining.basket_rules(spark, args.data_dir, min_support=args.support, store_dir=args.store)
    else:
        result = rules.recommend(spark, args.data_dir, product=args.product)
    result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
