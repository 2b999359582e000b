"""Run a named query over a folder of landed tables and write its result.

    python -m stockledger low_stock /data/landed /data/out/low_stock
    python -m stockledger --list

The result is written as Parquet (``--format csv`` or ``json`` for others), or
shown on the console with ``--show N``.
"""

from __future__ import annotations

import argparse
import inspect

from stockledger.plans import history, inventory, jobs, messages, quality

MODULES = (inventory, quality, history, messages, jobs)


def available() -> dict:
    """Every public function of (spark, data_dir) in the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="stockledger", description=__doc__.split("\n\n")[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the queries")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows instead of writing")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None, help="Spark master, for example local[*]")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return
    from stockledger.session import build_session
    spark = build_session(f"stockledger-{args.query}", master=args.master)
    df = queries[args.query](spark, args.data_dir)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)
    else:
        df.write.format(args.format).option("header", "true").save(args.out)


if __name__ == "__main__":
    main()
