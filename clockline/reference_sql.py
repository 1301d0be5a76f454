"""Reference SQL texts that state what a query returns, for checking it in another engine.

Each text is a .sql file beside the code of the query it describes. A text may
include another as a subquery with {{name}}, and may use :name placeholders
for parameters, so the chain of the analysis is stated once.
"""

from __future__ import annotations

import re
from importlib import resources

_PACKAGES = ("clockline.operators", "clockline.sources", "clockline.plans", "clockline.streaming")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")
# Default thresholds of the late-clock comparison.
DEFAULTS = {
    "max_period": "4",
    "window_low": "28",
    "window_high": "38",
    "min_late": "3",
    "heave_ft": "35.0",
    "first_year": "2010",
    "last_year": "2025",
    "store": "unified_event_store",
    "feed": "raw_actions_table",
}
# Period bound that admits every overtime period.
ALL_PERIODS = "9223372036854775807"


def _text(name: str, packages=_PACKAGES) -> str:
    for pkg in packages:
        path = resources.files(pkg) / f"{name}.sql"
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise KeyError(f"no reference SQL named {name!r}")


def reference_sql(name: str, packages=(), **params: str) -> str:
    """The SQL text named `name`, with parameters filled in and includes expanded.

    Parameters are filled in before includes are expanded, so a parameter can
    name the text to include ({{:store}} reads the store the chain runs over).
    Extra `packages` are searched before the library's own.
    """
    values = {**DEFAULTS, **{k: str(v) for k, v in params.items()}}
    search = tuple(packages) + _PACKAGES

    def fill(text: str) -> str:
        for key in sorted(values, key=len, reverse=True):
            text = text.replace(f":{key}", values[key])
        return text

    def expand(text: str, depth: int = 0) -> str:
        if depth > 20:
            raise RecursionError("reference SQL includes nest too deep")
        text = fill(text)
        return _INCLUDE.sub(lambda m: "(\n" + expand(_text(m.group(1), search), depth + 1) + "\n)", text)

    return expand(_text(name, search)).strip().rstrip(";")


def available() -> list[str]:
    """Names of all reference SQL texts shipped with the library."""
    names = []
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                names.append(entry.name[:-4])
    return sorted(names)
