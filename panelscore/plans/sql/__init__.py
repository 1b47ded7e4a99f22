"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file holds the body of one common table expression; a
first line ``-- needs: a, b`` names the expressions it reads. ``statement``
chains the needed expressions and selects from the named one, so the text can
run on DuckDB over the input tables registered as views under their names.
These statements are test oracles, not part of any job.
"""

from __future__ import annotations

from functools import lru_cache
from importlib import resources


@lru_cache(maxsize=None)
def body(name: str) -> tuple[tuple[str, ...], str]:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    needs: tuple[str, ...] = ()
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- needs:"):
        needs = tuple(n.strip() for n in first[len("-- needs:") :].split(",") if n.strip())
    return needs, text


def _order(name: str, seen: list[str]) -> None:
    for dep in body(name)[0]:
        _order(dep, seen)
    if name not in seen:
        seen.append(name)


def statement(name: str, select: str | None = None) -> str:
    """A full statement: ``WITH RECURSIVE`` every needed expression, then select from ``name``."""
    chain: list[str] = []
    _order(name, chain)
    ctes = ",\n".join(f"{n} AS (\n{body(n)[1]}\n)" for n in chain)
    return f"WITH RECURSIVE\n{ctes}\n{select or f'SELECT * FROM {name}'}"
