"""DuckDB statements of the jobs, kept as ``.sql`` files beside the plans.

Each statement may use the named views of ``shop_views.sql`` (the fact build
and its steps); :func:`statement` prepends them, giving one self-contained
query over the landed tables registered under their own names.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).resolve().parent


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "shop_views")


def statement(name: str) -> str:
    return with_views((HERE / f"{name}.sql").read_text())


def with_views(body: str) -> str:
    """The statement with the named views it may use in front."""
    views = (HERE / "shop_views.sql").read_text()
    return f"WITH {views.split(chr(10), 1)[1]}SELECT * FROM (\n{body}\n) AS result"
