"""tillcast: sales analytics and forecasting jobs written as Spark DataFrame plans.

The package turns landed shop data (orders, items, payments, products, category
translations and raw weather / holiday API responses) into a clean order fact
table, rolls it up into keyed time series, runs stationarity diagnostics and
fits forecasting models for many series in parallel.  Every job is a function
from DataFrames (or a folder of Parquet tables) to a DataFrame, so results can
be written, joined and scheduled like any other table.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
