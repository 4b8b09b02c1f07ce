"""The reports, one subpackage per business area.

Each report has a core function over DataFrames (``<name>_from``) and a job
function ``<name>(spark, source, ...)`` that reads the tables under the
source folder and runs the core.  Reports whose result can be stated in SQL
ship that SQL beside their code as ``<name>.sql``; tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def result_sql(area: str, name: str) -> str:
    """Text of the SQL that states what report ``name`` of ``area`` returns."""
    return resources.files(f"tablero.plans.{area}").joinpath(f"{name}.sql").read_text()


def available_sql(area: str) -> list[str]:
    """Names of the reports of ``area`` that ship SQL."""
    folder = resources.files(f"tablero.plans.{area}")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
