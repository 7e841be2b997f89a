"""Reference SQL (DuckDB dialect) stating what queries return.

Each ``*_sql`` module beside a plan module holds one constant per query,
named ``<QUERY>_SQL``; this module collects them by query name.  The SQL
reads views named like the raw tables.
"""

from __future__ import annotations

import importlib

_MODULES = [
    "rillet.plans.text_sql",
    "rillet.plans.payments_sql",
    "rillet.plans.events_sql",
    "rillet.plans.lineage_sql",
    "rillet.plans.ledger_sql",
    "rillet.plans.history_sql",
    "rillet.plans.affinity_sql",
    "rillet.plans.activity_sql",
    "rillet.plans.job_graph_sql",
    "rillet.plans.search_sql",
    "rillet.plans.erasure_sql",
    "rillet.plans.lakehouse_sql",
    "rillet.plans.tpch_sql",
]


def _collect() -> dict[str, str]:
    found: dict[str, str] = {}
    for name in _MODULES:
        try:
            module = importlib.import_module(name)
        except ModuleNotFoundError:
            continue
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and isinstance(value, str):
                found[attr[: -len("_SQL")].lower()] = value
    return found


ORACLE_SQL: dict[str, str] = _collect()
