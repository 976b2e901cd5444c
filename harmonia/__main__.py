"""Run one harmonization job from the command line.

    python -m harmonia list
    python -m harmonia publish_all --data /data/vehicles --out /data/published
    python -m harmonia assumptions_table --data /data/vehicles
    python -m harmonia build_series --data /data/vehicles --out /data/out/series --format parquet

Publishing jobs (``assumptions_table``, ``control_table``, ``write_annotated_rules``)
publish a new annotated CSV version themselves; ``--out`` then names the root
folder of the versions.  Other jobs are written to the new folder ``--out`` in
the chosen format (an existing folder is an error), or shown when no output is
given.

``--preset`` names a JSON file of :class:`harmonia.functions.vocab.VehiclePreset`
fields, such as {"grid": [2010, 2020, 2030], "anchor_year": 2020}.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from functools import partial

from harmonia import jobs
from harmonia.functions.vocab import VehiclePreset

PUBLISHING = {"assumptions_table", "control_table", "write_annotated_rules"}


def available() -> dict:
    """Job functions of ``harmonia.jobs`` that take (spark, data_dir)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            found[name] = fn
    return found


def _session(args):
    from pyspark.sql import SparkSession

    from harmonia.session import RECOMMENDED_CONF, local_session

    if args.master:
        return local_session(cores=args.master.removeprefix("local[").rstrip("]"))
    builder = SparkSession.builder.appName(f"harmonia-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def read_preset(path: str) -> VehiclePreset:
    """A preset from a JSON file of the fields that differ from the default."""
    with open(path) as file:
        fields = json.load(file)
    return VehiclePreset(**{k: tuple(v) if isinstance(v, list) else v for k, v in fields.items()})


def _with_preset(fn, path: str | None):
    """``fn`` with the preset of a file, if there is one; jobs that need none ignore it."""
    return partial(fn, preset=read_preset(path)) if path and "preset" in inspect.signature(fn).parameters else fn


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="harmonia", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("--data", help="folder holding the input parquet tables")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    parser.add_argument("--preset", default=None, help="JSON file of preset fields that differ from the default")
    args = parser.parse_args(argv)

    registry = available()
    if args.job == "publish_all" and args.data:
        spark = _session(args)
        for name, version in _with_preset(jobs.publish_all, args.preset)(spark, args.data, args.out).items():
            print(f"{name}: {version}")
        return 0
    if args.job == "list":
        for name in sorted(registry):
            print(f"{name:28s} {(registry[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.data:
        parser.error(f"unknown job {args.job!r} or missing --data; try 'list'")

    spark = _session(args)
    fn = _with_preset(registry[args.job], args.preset)
    if args.job in PUBLISHING:
        df = fn(spark, args.data, args.out) if args.out else fn(spark, args.data)
        print(f"published {df.count()} rows")
    elif args.out:
        fn(spark, args.data).write.format(args.format).option("header", "true").save(args.out)
        print(f"wrote {args.out}")
    else:
        df = fn(spark, args.data)
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
