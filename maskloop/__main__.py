"""Command line: run one query over a tables folder and write its result.

    python -m maskloop list
    python -m maskloop run QUERY TABLES_FOLDER OUTPUT_PATH [--checkpoint-dir DIR] [--format parquet]

QUERY is the name of a query function in ``maskloop.plans`` (for example ``feedback_qc_job``
or ``rollback_monitor_job``).  The session is created with the library's settings; pass
``--checkpoint-dir`` unless the cluster configuration already names ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import maskloop.plans


def available() -> dict:
    """Query functions of the plans modules: public functions taking (spark, data_dir, ...)."""
    found = {}
    for mod in pkgutil.iter_modules(maskloop.plans.__path__):
        module = importlib.import_module(f"maskloop.plans.{mod.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith(("_", "run_", "write_", "load_"))
                    and params[:2] == ["spark", "data_dir"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="maskloop")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("query")
    run.add_argument("tables")
    run.add_argument("output")
    run.add_argument("--checkpoint-dir")
    run.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)
    queries = available()
    if args.command == "list":
        for name in sorted(queries):
            print(name)
        return
    from maskloop.session import build_session
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(app_name=f"maskloop-{args.query}", conf=conf)
    queries[args.query](spark, args.tables).write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
