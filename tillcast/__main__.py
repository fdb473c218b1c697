"""Command line: ``python -m tillcast <command> ...``.

Commands
  facts    IN_DIR OUT_DIR            build order_facts and its side tables
  weekly   OUT_DIR [--by COLUMN]     seasonal ARIMA backtest on OUT_DIR/order_facts
  daily    OUT_DIR                   tuned LSTM backtest per category on OUT_DIR/order_facts
"""

from __future__ import annotations

import argparse
import json

from .runner import build_fact_tables, daily_backtest, weekly_backtest
from .session import build_session


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="tillcast")
    sub = ap.add_subparsers(dest="cmd", required=True)
    f = sub.add_parser("facts")
    f.add_argument("in_dir")
    f.add_argument("out_dir")
    w = sub.add_parser("weekly")
    w.add_argument("out_dir")
    w.add_argument("--by", default=None)
    d = sub.add_parser("daily")
    d.add_argument("out_dir")
    ap.add_argument("--master", default=None)
    args = ap.parse_args(argv)
    spark = build_session(args.master)
    if args.cmd == "facts":
        print(json.dumps(build_fact_tables(spark, args.in_dir, args.out_dir)))
    elif args.cmd == "weekly":
        weekly_backtest(spark, f"{args.out_dir}/order_facts", f"{args.out_dir}/weekly_backtest",
                        [args.by] if args.by else [])
    else:
        daily_backtest(spark, f"{args.out_dir}/order_facts", f"{args.out_dir}/daily_backtest")


if __name__ == "__main__":
    main()
