"""Run one job from the command line.

    python -m replaykit plans.games:flag_trades /data/tables --output /data/out/trades
    python -m replaykit plans.loads:ingest_days /data/tables --checkpoint-dir hdfs:///shared/replaykit

The job is ``module:function`` under ``replaykit``, a function of
``(spark, tables_dir)``. Its result is written as Parquet to ``--output`` or,
without it, a sample is printed.
"""

from __future__ import annotations

import argparse
import importlib

from .session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m replaykit")
    parser.add_argument("job", help="module:function under replaykit, e.g. plans.games:flag_trades")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--checkpoint-dir", help="shared folder for written tables and checkpoints")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"replaykit.{module_name}"), func_name)
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, conf=conf)
    result = job(spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
