"""Run one job from the command line.

    python -m rateweave ranking.top_rated /data/reviews --out /data/out/top_rated
    python -m rateweave regions.most_reviewed_outside_region /data/reviews --show 5

The job is ``rateweave.plans.<module>.<name>_job`` (or, for ``feed_stream``,
``rateweave.streaming.feed_stream.<name>_job``).  Extra ``--param key=value``
options are passed to the job as keyword arguments of the types it declares.
The result is written as Parquet to ``--out`` or printed.
"""

from __future__ import annotations

import argparse
import importlib
import typing
from collections.abc import Callable


def typed(job: Callable, params: dict[str, str]) -> dict[str, object]:
    """Parameters converted to the types that the job declares; commas separate the values of a list."""
    declared = typing.get_type_hints(job)

    def value(text: str, kind):
        parts = typing.get_args(kind)
        if typing.get_origin(kind) in (list, tuple, typing.get_origin(typing.Sequence[str])):
            return [value(part, parts[0]) for part in text.split(",")]
        kinds = parts or (kind,)
        return next((k(text) for k in (int, float) if k in kinds), text)
    unknown = params.keys() - declared.keys()
    if unknown:
        raise SystemExit(f"unknown parameter: {', '.join(sorted(unknown))}")
    return {name: value(text, declared[name]) for name, text in params.items()}


def resolve(job: str):
    module, _, name = job.partition(".")
    package = "rateweave.streaming" if module == "feed_stream" else "rateweave.plans"
    return getattr(importlib.import_module(f"{package}.{module}"), f"{name}_job")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m rateweave", description="Run one rateweave job.")
    parser.add_argument("job", help="module.name, for example ranking.top_rated")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master (default: what spark-submit or the configuration says)")
    parser.add_argument("--param", action="append", default=[], help="key=value passed to the job")
    args = parser.parse_args(argv)

    from rateweave.session import build_session
    spark = build_session(args.master)
    params = dict(p.split("=", 1) for p in args.param)
    job = resolve(args.job)
    result = job(spark, args.data_dir, **typed(job, params))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
