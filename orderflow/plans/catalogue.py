"""Look up plans and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from orderflow.plans import (
    archive,
    customers,
    dashboard,
    documents,
    exchange,
    ingest,
    lifecycle,
    logistics,
    predictions,
    quality,
    repairs,
    retention,
    sales,
    streams,
)

PLAN_MODULES = (
    dashboard,
    documents,
    ingest,
    archive,
    lifecycle,
    repairs,
    retention,
    exchange,
    streams,
    quality,
    logistics,
    sales,
    customers,
    predictions,
)
_SQL = files("orderflow.plans") / "sql"


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }


def list_plans_with_sql() -> list[str]:
    """Return the names of plans that have an independent reference query in SQL."""
    return sorted(
        entry.name.removesuffix(".sql") for entry in _SQL.iterdir() if entry.is_file()
    )


def build_plan_sql(name: str) -> str:
    """Build a DuckDB query over the input tables that reproduces the plan's default result.

    Referenced views from ``sql/views`` are prepended as CTEs in dependency order.
    """
    views = {
        e.name.removesuffix(".sql"): e.read_text("utf-8")
        for e in (_SQL / "views").iterdir()
    }
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for relation in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if relation in views and relation not in ctes:
                collect_ctes(views[relation])
                ctes[relation] = f"{relation} AS (\n{views[relation]})"

    body = (_SQL / f"{name}.sql").read_text("utf-8")
    collect_ctes(body)
    definitions = ",\n".join(ctes.values())
    return f"WITH {definitions}\nSELECT * FROM (\n{body})" if ctes else body
