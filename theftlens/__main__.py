"""Command line: run the batch job over a data folder or over CSV files, or a stream job.

    python -m theftlens job --data /data/theft --out /shared/out/run-1
    python -m theftlens csv-job --reports r.csv --corrections c.csv --brands b.csv --out o
    python -m theftlens stream country-totals --data /data/theft --out /shared/out/s

On a cluster, ship the package (``--py-files theftlens.zip``) and submit this file:
``spark-submit --py-files theftlens.zip theftlens/__main__.py job ...``.
"""

from __future__ import annotations

import argparse

from theftlens.operators.lookups import http_fetch
from theftlens.plans import csv_job, jobs
from theftlens.session import build_session
from theftlens.streaming import corrections, ingest, lookups, totals

STREAMS = {
    "country-totals": totals.stream_country_totals,
    "top-models": totals.stream_top_models,
    "latest-brand-origin": lookups.stream_latest_brand_origin,
    "corrections": corrections.corrections_stream_upsert,
    "csv-ingest": ingest.report_csv_stream_ingest,
}


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen job."""
    parser = argparse.ArgumentParser(prog="theftlens")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="correct, enrich, rank and export a data folder")
    job.add_argument("--data", required=True)
    job.add_argument("--out", required=True)
    job.add_argument("--mode", choices=["upsert", "update"], default="upsert")
    job.add_argument("--replace-origin", action="store_true")
    job.add_argument("--catalog-url", help="ask this catalog service instead of the catalog table")
    job.add_argument("--allow-lookup-errors", action="store_true")
    csv = sub.add_parser("csv-job", help="the same run over headed CSV files")
    csv.add_argument("--reports", required=True)
    csv.add_argument("--corrections", required=True)
    csv.add_argument("--brands", required=True)
    csv.add_argument("--out", required=True)
    csv.add_argument("--mode", choices=["upsert", "update"], default="upsert")
    csv.add_argument("--replace-origin", action="store_true")
    stream = sub.add_parser("stream", help="consume what has arrived, then stop")
    stream.add_argument("name", choices=sorted(STREAMS))
    stream.add_argument("--data", required=True)
    stream.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "job":
        fetch = http_fetch(args.catalog_url) if args.catalog_url else None
        jobs.run(spark, args.data, args.out, args.mode, args.replace_origin, fetch,
                 args.allow_lookup_errors)
    elif args.command == "csv-job":
        csv_job.run_csv(spark, args.reports, args.corrections, args.brands, args.out,
                        args.mode, args.replace_origin)
    else:
        STREAMS[args.name](spark, args.data, args.out).show(20, truncate=False)


if __name__ == "__main__":
    main()
