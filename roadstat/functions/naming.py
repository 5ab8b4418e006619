"""Output column names for cross-tab columns taken from data values."""

from __future__ import annotations

from collections.abc import Iterable


def pivot_names(values: Iterable[str]) -> list[tuple[str, str]]:
    """Pair each value with a column name that is unique ignoring case.

    Values are sorted by code point; a value whose name equals an earlier one
    ignoring case gets the first free suffix of ``_2``, ``_3`` and so on, so that the
    columns can be selected and written by case-insensitive engines:
    ``C, E, J, N, S, W, e, n`` names ``C, E, J, N, S, W, e_2, n_2``.
    """
    taken: set[str] = set()
    named = []
    for value in sorted(set(values)):
        name, count = value, 1
        while name.lower() in taken:
            count += 1
            name = f"{value}_{count}"
        taken.add(name.lower())
        named.append((value, name))
    return named
