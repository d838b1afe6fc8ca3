"""Command-line entry for the end-to-end jobs (``python -m cellwise`` or spark-submit).

coverage   which radio types reach each spot: --input towers, --spots, --mnc, --output
cluster    label non-LTE towers by seeded k-means: --input, --mnc, --k, --iterations, --output
wordcount  stream text lines and append running word counts: --input, --output, --checkpoint, --reset

Without --output, coverage and cluster print comma-separated lines.
"""

from __future__ import annotations

import argparse
import posixpath

from pyspark.sql import SparkSession

from cellwise.operators import coverage as cov
from cellwise.operators import kmeans as km
from cellwise.operators.towers import filter_carriers
from cellwise.runtime import reliable_checkpoint
from cellwise.sources.files import print_rows, write_csv
from cellwise.sources.spots import read_spots
from cellwise.sources.towers import read_towers
from cellwise.streaming.words import word_count_job


def _fmt(path: str) -> str:
    return "parquet" if path.rstrip("/").endswith(".parquet") else "csv"


def _mncs(text: str | None) -> list[int]:
    return [int(m) for m in text.split(",") if m.strip()] if text else []


def _emit(df, output: str | None) -> None:
    if output:
        write_csv(df, output)
    else:
        print_rows(df)


def _generation(spark: SparkSession, root: str, reset: bool) -> str:
    """The generation folder to use below ``root``: the latest, or a new one on reset.

    Resetting never deletes anything: a new, empty generation starts beside
    the old ones, with its own checkpoint.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    gens = []
    if fs.exists(path):
        for st in fs.listStatus(path):
            name = st.getPath().getName()
            if name.startswith("generation=") and name.split("=", 1)[1].isdigit():
                gens.append(int(name.split("=", 1)[1]))
    current = max(gens) if gens else 0
    if reset and gens:
        current += 1
    return posixpath.join(root, f"generation={current}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cellwise")
    sub = parser.add_subparsers(dest="job", required=True)
    c = sub.add_parser("coverage")
    c.add_argument("--input", required=True)
    c.add_argument("--spots", required=True)
    c.add_argument("--mnc", default="")
    c.add_argument("--output")
    k = sub.add_parser("cluster")
    k.add_argument("--input", required=True)
    k.add_argument("--mnc", default="")
    k.add_argument("--k", type=int)
    k.add_argument("--iterations", type=int, default=10)
    k.add_argument("--output")
    w = sub.add_parser("wordcount")
    w.add_argument("--input", required=True)
    w.add_argument("--output", required=True)
    w.add_argument("--checkpoint", required=True)
    w.add_argument("--format", default="text", choices=["text", "parquet"])
    w.add_argument("--reset", action="store_true")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cellwise-{args.job}").getOrCreate()
    if args.job == "coverage":
        towers = read_towers(spark, args.input, _fmt(args.input))
        spots = read_spots(spark, args.spots, _fmt(args.spots))
        _emit(cov.spot_coverage(towers, spots, _mncs(args.mnc)), args.output)
    elif args.job == "cluster":
        towers = filter_carriers(read_towers(spark, args.input, _fmt(args.input)), _mncs(args.mnc))
        labels, _ = km.cluster_towers(spark, towers, args.k, args.iterations, checkpoint=reliable_checkpoint(spark))
        _emit(labels, args.output)
    else:
        gen = posixpath.basename(_generation(spark, args.output, args.reset))
        word_count_job(
            spark,
            args.input,
            posixpath.join(args.output, gen),
            posixpath.join(args.checkpoint, gen),
            fmt=args.format,
        )


if __name__ == "__main__":
    main()
