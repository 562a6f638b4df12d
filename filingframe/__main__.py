"""Run one job from the command line.

    python -m filingframe JOB DATA_DIR [--out PATH] [--show N] [--master URL]

JOB is the name of a job function in ``filingframe.plans`` (for example
``board_size_histogram`` or ``mission_model_audit``). The result is written as Parquet to
``--out`` (which must not exist yet) or the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from filingframe.plans import (datasets, evaluate, explore, growth, ingest, models, panel, phrases, recover, refresh, review,
                               stored, text)
from filingframe.session import build_session

MODULES = (ingest, panel, explore, text, datasets, evaluate, models, stored, growth, refresh, recover, review, phrases)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and fn.__module__ == module.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="filingframe", description="Run one filing job.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    df = find_job(args.job)(spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
