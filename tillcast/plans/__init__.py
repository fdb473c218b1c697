"""End-to-end jobs: fact build, series, diagnostics, evaluation and model backtests."""
