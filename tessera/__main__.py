"""Command-line entry points for the batch jobs, for ``spark-submit`` or ``python -m tessera``.

Examples::

    python -m tessera cube --input /data/lineorder --dims lo_suppkey,lo_shipmode \\
        --measure lo_quantity --function SUM --output /out/cube
    python -m tessera cube --input /data/sales --format delimited --schema "shop int, day date, amount double" \\
        --dims shop,day --measure amount --output /out/sales_cube
    python -m tessera simjoin --input /data/names.csv --threshold 1 --output /out/pairs
    python -m tessera load --root /data/tables --output /out/clean
    python -m tessera samples --root /data/tables --output /out/samples
    python -m tessera workload --root /data/tables

Intermediate tables go under ``spark.checkpoint.dir``, which a cluster
submission should set to a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from tessera.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tessera")
    sub = p.add_subparsers(dest="command", required=True)

    c = sub.add_parser("cube", help="cube one aggregate of one measure over a stored table")
    c.add_argument("--input", required=True)
    c.add_argument("--dims", required=True, help="comma-separated dimension columns, in order")
    c.add_argument("--measure", required=True)
    c.add_argument("--function", default="SUM")
    c.add_argument("--strategy", default="two_phase", choices=["two_phase", "direct"])
    c.add_argument("--schema", help="columns as 'name type, ...'; those of lineorder by default")
    c.add_argument("--format", default="parquet", choices=["parquet", "delimited"])
    c.add_argument("--sep", default="|", help="between the fields of delimited text")
    c.add_argument("--output", required=True)

    s = sub.add_parser("simjoin", help="pairs of distinct names within an edit distance")
    s.add_argument("--input", required=True, help="one-column name file without a header")
    s.add_argument("--threshold", type=int, default=1)
    s.add_argument("--output", required=True)

    ld = sub.add_parser("load", help="clean the order tables and quarantine broken rows")
    ld.add_argument("--root", required=True)
    ld.add_argument("--output", required=True)

    sm = sub.add_parser("samples", help="build the stratified samples of the workload and their catalog")
    sm.add_argument("--root", required=True)
    sm.add_argument("--output", required=True)

    wk = sub.add_parser("workload", help="run the workload on samples where usable and write each result")
    wk.add_argument("--root", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session()
    from tessera.plans import approximate, jobs, similarity
    from tessera.sources.tables import load_tpch

    if args.command == "cube":
        dims = [d.strip() for d in args.dims.split(",") if d.strip()]
        out = jobs.cube_job(
            spark, args.input, dims, args.measure, args.function, args.output, args.strategy, args.schema, args.format, args.sep
        )
    elif args.command == "simjoin":
        out = similarity.similarity_join_job(spark, args.input, args.threshold, args.output)
    elif args.command == "load":
        out = jobs.load_order_tables(spark, args.root, args.output)
    elif args.command == "samples":
        out = approximate.build_samples(load_tpch(spark, args.root, ["lineitem"])["lineitem"], args.output)
    else:
        out = jobs.workload_run_job(spark, args.root)
    out.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
