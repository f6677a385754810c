"""Plan minimum-cost stock transfers from warehouses with a surplus to those with a shortage.

Each product is a small independent problem, with one party per warehouse, solved within a task. The
module is pickled by value so executors do not need the library installed.
"""

import math
import sys
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Party = Mapping[str, object]
Route = tuple[str, str]
Arc = tuple[str | None, str | None, float, Route | None, int]

# Cost differences below this tolerance are treated as floating-point error.
_EPSILON = 1e-6
_LOAD_TYPE = pa.struct(
    {
        "product_id": pa.string(),
        "from_warehouse_id": pa.string(),
        "to_warehouse_id": pa.string(),
        "units": pa.int64(),
        "expected_saving": pa.float64(),
    }
)


def optimize_loads(networks: DataFrame) -> DataFrame:
    """Compute the ``units`` to ship on each route and the ``expected_saving`` before freight.

    Each row of ``networks`` has a ``product_id``, its ``parties`` and its ``routes``. A party has a
    ``warehouse_id``, ``position``, cost ``curve``, and the units it can ``spare`` or may ``need``.
    A route has an origin, a destination, a ``base_fee`` per load and a ``unit_rate``.

    Without base fees the plan is optimal. With them, routes are greedily removed one at a time
    while total cost does not increase, which may miss the optimal set of routes.
    """

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            loads = [
                load for row in batch.to_pylist() for load in _plan_product_loads(**row)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(loads, _LOAD_TYPE))

    return networks.select("product_id", "parties", "routes").mapInArrow(
        solve_batches,
        "product_id string, from_warehouse_id string, to_warehouse_id string,"
        " units long, expected_saving double",
    )


def _plan_product_loads(
    product_id: str, parties: Sequence[Party], routes: Sequence[Mapping]
) -> Iterator[tuple]:
    parties_by_id = {party["warehouse_id"]: party for party in parties}
    rates = {
        (route["from_warehouse_id"], route["to_warehouse_id"]): route
        for route in routes
    }

    def evaluate_routes(
        open_routes: Sequence[Route],
    ) -> tuple[float, Sequence[Route], Counter]:
        loads = _solve_min_cost_flow(
            parties_by_id, {route: rates[route]["unit_rate"] for route in open_routes}
        )
        freight = (
            rates[route]["base_fee"] + rates[route]["unit_rate"] * n
            for route, n in loads.items()
        )
        return (
            sum(freight) - sum(_expected_savings(parties_by_id, loads).values()),
            open_routes,
            loads,
        )

    cost, open_routes, loads = evaluate_routes(list(rates))
    while routes_with_fee := [route for route in loads if rates[route]["base_fee"]]:
        # After removing a route, reroute over either all open routes or only those already in use.
        candidates = (
            sorted({*allowed} - {removed})
            for removed in routes_with_fee
            for allowed in (open_routes, loads)
        )
        best_plan = min(map(evaluate_routes, candidates), key=lambda plan: plan[0])
        if best_plan[0] > cost:
            break
        cost, open_routes, loads = best_plan

    # Allocate each party's saving across its loads in proportion to their units.
    savings = _expected_savings(parties_by_id, loads)
    changes = _net_stock_changes(loads)
    for route, units in loads.items():
        yield product_id, *route, units, sum(
            savings[w] * units / abs(changes[w]) for w in route
        )


def _expected_cost(party: Party, change: int) -> float:
    """Return the expected shortage and overstock cost under logistic demand, up to a constant."""
    curve = party["curve"]
    gap = (curve["mean"] - party["position"] - change) / curve["scale"]
    shortage = curve["scale"] * (max(gap, 0) + math.log1p(math.exp(-abs(gap))))
    return (
        curve["leftover_cost"] * (change + shortage) + curve["shortage_cost"] * shortage
    )


def _net_stock_changes(loads: Counter) -> Counter:
    changes = Counter()
    for (origin, destination), units in loads.items():
        changes.update({origin: -units, destination: units})
    return changes


def _expected_savings(parties: Mapping[str, Party], loads: Counter) -> dict[str, float]:
    return {
        warehouse_id: _expected_cost(parties[warehouse_id], 0)
        - _expected_cost(parties[warehouse_id], change)
        for warehouse_id, change in _net_stock_changes(loads).items()
    }


def _solve_min_cost_flow(
    parties: Mapping[str, Party], rates: Mapping[Route, float]
) -> Counter:
    """Solve a convex min-cost flow by cancelling negative cycles with capacity scaling."""
    loads = Counter()

    def iter_residual_arcs(step: int) -> Iterator[Arc]:
        """Yield the residual arcs. ``None`` is the source and sink node, representing inventory."""
        changes = _net_stock_changes(loads)
        for node, party in parties.items():
            current_cost = _expected_cost(party, changes[node])
            if changes[node] - step >= -party["spare"]:
                yield None, node, _expected_cost(
                    party, changes[node] - step
                ) - current_cost, None, 0
            if changes[node] + step <= party["need"]:
                yield node, None, _expected_cost(
                    party, changes[node] + step
                ) - current_cost, None, 0
        for route, rate in rates.items():
            yield *route, rate * step, route, step
            if loads[route] >= step:
                yield *reversed(route), -rate * step, route, -step

    for bit in reversed(
        range(max(party["need"] for party in parties.values()).bit_length())
    ):
        while cycle := _find_negative_cycle(
            list(iter_residual_arcs(2**bit)), len(parties) + 1
        ):
            loads.update({route: units for *_, route, units in cycle if route})
    return +loads


def _find_negative_cycle(arcs: Sequence[Arc], num_nodes: int) -> list[Arc]:
    """Return a negative-cost cycle using Bellman-Ford, or an empty list if there is none.

    A node that is still relaxed on pass ``num_nodes`` is reachable from such a cycle.
    """
    tolerance = _EPSILON + 1e-12 * max((abs(arc[2]) for arc in arcs), default=0)
    distances, predecessor_arcs = Counter(), {}
    for _ in range(num_nodes):
        relaxed_nodes = []
        for arc in arcs:
            start, end, cost = arc[:3]
            if distances[start] + cost + tolerance < distances[end]:
                distances[end], predecessor_arcs[end] = (
                    distances[start] + cost + tolerance,
                    arc,
                )
                relaxed_nodes.append(end)
        if not relaxed_nodes:
            return []
    node = relaxed_nodes[-1]
    for _ in range(num_nodes):
        node = predecessor_arcs[node][0]
    cycle = [predecessor_arcs[node]]
    while cycle[-1][0] != node:
        cycle.append(predecessor_arcs[cycle[-1][0]])
    return cycle
