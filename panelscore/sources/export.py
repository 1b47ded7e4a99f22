"""Tables whose columns are named in other ways, or partly absent."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame


def find_columns(df: DataFrame, wanted: Iterable[str], aliases: Mapping[str, str], required: Iterable[str] = ()) -> dict[str, str]:
    """The columns of ``df`` that hold each of ``wanted``; those that it lacks are left out.

    A column is found by its name, else by an alias (``aliases`` maps these to names), ignoring case. If
    several columns differ only in case, the one spelled as wanted counts; otherwise the choice would
    depend on their order, and the call fails. It also fails when ``required`` columns are missing, and
    names all of them.
    """
    held: dict[str, list[str]] = {}
    for column in df.columns:
        held.setdefault(column.lower(), []).append(column)
    found = {}
    for name in wanted:
        for spelling in (name, *sorted(alias for alias, of in aliases.items() if of == name)):
            matches = held.get(spelling.lower(), [])
            if len(matches) > 1 and matches.count(spelling) != 1:
                raise ValueError(f"columns {sorted(matches)} could all be {name!r}")
            if matches:
                found[name] = spelling if spelling in matches else matches[0]
                break
    missing = sorted(set(required) - set(found))
    if missing:
        raise ValueError(f"the table lacks required columns: {', '.join(missing)}")
    return found
