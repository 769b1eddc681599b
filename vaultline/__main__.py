"""Run one job from the command line.

    python -m vaultline <job> <folder of landed tables> [--out PATH] [--show N]
    python -m vaultline ingest <landing folder> --config FILE --tables FOLDER

``--out`` writes the result as Parquet; otherwise the first rows are shown.
A job whose quality gate fails ends with an error that names the failed checks.
``ingest`` loads the sources that a config file lists into bronze; a database's
address and credentials come from VAULTLINE_JDBC_URL, _USER and _PASSWORD.
Jobs that keep tables write them under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import os

from pyspark.sql import DataFrame, SparkSession

from vaultline import jobs
from vaultline.ingest import ingest


def available() -> dict[str, object]:
    """Public job functions taking (spark, folder)."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params in (["spark", "folder"], ["spark", "folder", "strict"]):
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    names = sorted(available())
    parser = argparse.ArgumentParser(prog="vaultline", description="Run one vaultline job.")
    parser.add_argument("job", choices=[*names, "ingest"])
    parser.add_argument("folder", help="folder holding the landed tables (raw_<feed>.parquet)")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--config", help="ingest: JSON file with a list of sources")
    parser.add_argument("--tables", help="ingest: folder of the tables it loads")
    args = parser.parse_args(argv)
    if args.job == "ingest" and not (args.config and args.tables):
        parser.error("ingest needs --config and --tables")
    spark = SparkSession.builder.appName(f"vaultline-{args.job}").getOrCreate()
    if args.job == "ingest":
        names = {"url": "VAULTLINE_JDBC_URL", "user": "VAULTLINE_JDBC_USER", "password": "VAULTLINE_JDBC_PASSWORD"}
        database = {k: os.environ[v] for k, v in names.items() if v in os.environ}
        result: DataFrame = ingest(spark, args.config, args.folder, args.tables, database)
    else:
        job = available()[args.job]
        strict = {"strict": True} if "strict" in inspect.signature(job).parameters else {}
        result = job(spark, args.folder, **strict)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
