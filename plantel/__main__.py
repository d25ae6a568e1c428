"""Command-line runner: ``python -m plantel list`` or
``python -m plantel run JOB DATA_DIR [--output PATH] [--show N] [--master URL]``.

``run`` executes one job over the tables of ``DATA_DIR``; with ``--output``
the result is written there as Parquet, otherwise ``--show`` rows print.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from plantel.plans import (crawl_jobs, crawl_planning, load_jobs, metric_jobs, record_history, scouting, season_load,
                           squad_health, squad_planning, squad_reports, stream_jobs, valuation_jobs, value_forecasts)

_MODULES = (crawl_jobs, crawl_planning, load_jobs, metric_jobs, record_history, scouting, season_load, squad_health,
            squad_planning, squad_reports, stream_jobs, valuation_jobs, value_forecasts)
_RENAMED = {"club_output_totals_job": "club_output_totals"}
_HELPERS = {"current_roster_rows", "scored_valued_rows", "split_and_model", "first_loadable_batch",
            "upsert_batch_into_facts", "enriched_fact_table", "load_records", "records_from_current",
            "current_extracted_pages", "add_missing_columns", "write_records_csv", "read_records_csv",
            "score_with_saved_forest", "player_seasons"}


def jobs() -> dict:
    """Every job of ``(spark, data_dir)`` in :mod:`plantel.plans`, by name."""
    out = {}
    for mod in _MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_") or name in _HELPERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                out[_RENAMED.get(name, name)] = fn
    return dict(sorted(out.items()))


def main(argv=None) -> int:
    """Parse the command line and run it; returns the exit status."""
    parser = argparse.ArgumentParser(prog="plantel")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--output")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    catalogue = jobs()
    if args.cmd == "list":
        for name, fn in catalogue.items():
            print(f"{name:38s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in catalogue:
        print(f"unknown job {args.job!r}; see `python -m plantel list`", file=sys.stderr)
        return 2
    from plantel.session import build_session
    spark = build_session(args.master)
    result = catalogue[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
