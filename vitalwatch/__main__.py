"""Run a batch job from the command line.

    python -m vitalwatch JOB INPUT_DIR [--out PATH] [--files-to PATH] [--show N]

JOB is any job in ``vitalwatch.plans`` (for example ``sustained_alerts``,
``batch_sustained_alerts``, ``prepare_feed``, ``workbook_ingest``).  INPUT_DIR holds the
tables, or the files themselves for ``csv_folder_alerts`` and ``workbook_folder_feed``.
With ``--out`` the result is written as Parquet; otherwise the first rows are shown.
``--files-to`` names the folder for what the job itself writes, such as a CSV feed.
"""

from __future__ import annotations

import argparse
import inspect

from vitalwatch.plans import feed, history, ingest, research

MODULES = (history, ingest, feed, research)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    from vitalwatch.session import build_session

    p = argparse.ArgumentParser(prog="python -m vitalwatch", description="Run a vital-sign batch job")
    p.add_argument("job")
    p.add_argument("input_dir")
    p.add_argument("--out", help="write the result here as Parquet")
    p.add_argument("--files-to", help="folder for the files that the job itself writes")
    p.add_argument("--show", type=int, default=20)
    args = p.parse_args(argv)
    job = find_job(args.job)
    if args.files_to and "out_dir" not in inspect.signature(job).parameters:
        raise SystemExit(f"{args.job} writes no files of its own")
    result = job(build_session(), args.input_dir, **({"out_dir": args.files_to} if args.files_to else {}))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
        print(f"wrote {args.out}")
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
