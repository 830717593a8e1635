"""Oracle SQL kept beside the jobs as an executable statement of their results.

Each ``<job>.sql`` file in :mod:`panelkit.plans` states, in DuckDB's SQL
over the feeds registered as views under their own names, what the job of
the same name returns. A file may start with ``-- needs: a, b``; the SQL of
those jobs is then supplied as common table expressions of the same names.
The test suite runs both sides and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have oracle SQL."""
    folder = resources.files("panelkit.plans")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def _text(name: str) -> str:
    return resources.files("panelkit.plans").joinpath(f"{name}.sql").read_text()


def _needs(text: str) -> list[str]:
    out = []
    for line in text.splitlines():
        line = line.strip()
        if line.startswith("-- needs:"):
            out += [n.strip() for n in line[len("-- needs:"):].split(",") if n.strip()]
    return out


def _ordered_needs(name: str, seen: list[str]) -> None:
    for dep in _needs(_text(name)):
        if dep not in seen:
            _ordered_needs(dep, seen)
            seen.append(dep)


def load(name: str) -> str:
    """Oracle SQL of job ``name``, with the SQL of the jobs it needs inlined."""
    deps: list[str] = []
    _ordered_needs(name, deps)
    body = _text(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_text(dep)}\n)" for dep in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
