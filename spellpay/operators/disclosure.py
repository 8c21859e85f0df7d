"""Hiding small cells of a table with totals so that the shown cells don't give them away.

Each cell joins its row and its column, the totals being one more row and column.  In every row and column the
cells add up to their total, so a hidden cell follows from the shown ones exactly if no
other way along hidden cells leads from its row to its column.  Further cells are hidden until each small one
lies on such a round trip, then shown again where the round trips don't need them.
"""

from __future__ import annotations

from collections import defaultdict, deque

Cell = tuple[str, str]


def _ends(cell: Cell) -> tuple[tuple[int, str], tuple[int, str]]:
    return (0, cell[0]), (1, cell[1])


def _links(cells) -> dict:
    links = defaultdict(list)
    for cell in cells:
        row, column = _ends(cell)
        links[row].append((column, cell))
        links[column].append((row, cell))
    return links


def exposed_cells(hidden: set[Cell]) -> set[Cell]:
    """The hidden cells whose values follow from the shown ones: the bridges between rows and columns."""
    links, order, lowest, found = _links(sorted(hidden)), {}, {}, set()
    for start in list(links):
        if start in order:
            continue
        order[start] = lowest[start] = len(order)
        path = [(start, None, iter(links[start]))]
        while path:
            node, way, rest = path[-1]
            for other, cell in rest:
                if cell == way:
                    continue
                if other not in order:
                    order[other] = lowest[other] = len(order)
                    path.append((other, cell, iter(links[other])))
                    break
                lowest[node] = min(lowest[node], order[other])
            else:
                path.pop()
                if path:
                    before = path[-1][0]
                    lowest[before] = min(lowest[before], lowest[node])
                    if lowest[node] > order[before]:
                        found.add(way)
    return found


def _round_trip(cell: Cell, links: dict, hidden: set[Cell]) -> list[Cell]:
    """The way from a cell's row to its column past other cells that needs the fewest shown ones."""
    start, goal = _ends(cell)
    cost, came, waiting = {start: 0}, {}, deque([(0, start)])
    while waiting:
        so_far, node = waiting.popleft()
        if node == goal:
            break
        if so_far > cost[node]:
            continue
        for other, way in links[node]:
            more = so_far + (way not in hidden)
            if way != cell and more < cost.get(other, more + 1):
                cost[other], came[other] = more, (node, way)
                (waiting.append if way not in hidden else waiting.appendleft)((more, other))
    trip, node = [], goal
    while node != start and node in came:
        node, way = came[node]
        trip.append(way)
    return trip


def cells_to_hide(cells: dict[Cell, int], least: int) -> set[Cell]:
    """The cells to hide of a table {(row, column): people}, totals among them: those of fewer than least people, and
    as few more as protect them, in that none of these could be shown.

    A missing cell is known to be empty.  Rows and columns are taken in order, so equal tables give equal results.
    """
    small = {cell for cell, people in cells.items() if people < least}
    links, hidden = _links(sorted(cells, key=lambda c: (cells[c], c))), set(small)
    for cell in sorted(exposed_cells(hidden) & small):
        hidden.update(_round_trip(cell, links, hidden))
    for cell in sorted(hidden - small, key=lambda c: (-cells[c], c)):
        if not exposed_cells(hidden - {cell}) & small:
            hidden.remove(cell)
    return hidden
