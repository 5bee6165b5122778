"""Command-line reduction job: ``python -m lowrank.cli --input IN --output OUT [--dim 3]
[--maxIters 100] [--tolerance 1e-4]``.

Reads a headerless comma-separated matrix (a file or a folder, local or on a cluster file
system), fits ``dim`` probabilistic principal components by EM and writes ``OUT_C`` and
``OUT_reduced`` as comma-separated text, logging the noise variance of every step.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from lowrank.plans.matrices import reduce_text_job


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(description="Reduce a numeric text matrix with probabilistic PCA (EM).")
    p.add_argument("--input", required=True, help="file or folder of comma-separated rows")
    p.add_argument("--output", required=True, help="prefix of the <output>_C and <output>_reduced folders")
    p.add_argument("--dim", type=int, default=3, help="number of components (default 3)")
    p.add_argument("--maxIters", type=int, default=100, help="iteration cap (default 100)")
    p.add_argument("--tolerance", type=float, default=1e-4, help="stop tolerance (default 1e-4)")
    p.add_argument("--single-file", action="store_true", help="write the reduced rows as one file")
    return p.parse_args(argv)


def main(argv=None) -> None:
    args = parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(message)s")
    spark = SparkSession.builder.appName("lowrank-reduce").getOrCreate()
    try:
        res = reduce_text_job(spark, args.input, args.output, dim=args.dim, max_iters=args.maxIters,
                              tol=args.tolerance, single_file=args.single_file)
        logging.info("fitted %s", res)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
