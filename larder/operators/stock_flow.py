"""Three sequential stock calculations in which each day depends on the previous day's result.

They cannot be expressed as window functions. Spark aggregates the data by day and shuffles it into
one row per product-location pair, so each array has at most one entry per calendar day. Each task
then processes thousands of pairs at once, one day per NumPy step. Days count from 1970-01-01.
"""

import sys
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from larder.schema import BIGINT, INT, to_ddl

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEDGER_COLUMNS = (
    "opening_stock",
    "demand_units",
    "received_units",
    "sold_units",
    "closing_stock",
    "damaged_units",
    "expired_units",
)
REPLAY_COLUMNS = (
    "sold_units",
    "damaged_units",
    "orders",
    "ordered_units",
    "stockout_days",
    "closing_stock",
)

# Sentinel expiry day for non-perishable stock.
NEVER = 2**31 - 1

# Number of ledger rows a task holds in memory at a time.
_ROWS_PER_CHUNK = 500_000

Batches = Iterator[pa.RecordBatch]


def _build_output_schema(
    pairs: DataFrame, passthrough_cols: Sequence[str], added_cols: dict[str, str]
) -> str:
    return to_ddl({**dict(pairs.select(*passthrough_cols).dtypes), **added_cols})


def _flatten_list_column(batch: pa.RecordBatch, column: str) -> dict[str, np.ndarray]:
    """Flatten a list-of-structs column into one array per field, plus the parent ``row`` index."""
    lists = batch.column(column)
    entries = lists.flatten()
    fields = {
        field.name: entries.field(field.name).to_numpy() for field in entries.type
    }
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return {"row": np.repeat(np.arange(len(lists)), lengths), **fields}


def _could_overflow(*units: np.ndarray) -> bool:
    """Return whether summing these counts could overflow a bigint, which NumPy does silently."""
    return (
        sum(np.abs(counts.astype(float)).sum(axis=0) for counts in units).max()
        >= 2.0**63
    )


def _apply_rate(units: np.ndarray, rate: Fraction) -> np.ndarray:
    """Return ``units * rate`` rounded half to even, using integer arithmetic."""
    quotient, remainder = np.divmod(units * rate.numerator, rate.denominator)
    return quotient + (2 * remainder + (quotient & 1) > rate.denominator)


def roll_forward(
    pairs: DataFrame,
    passthrough_cols: Sequence[str],
    day_range: range,
    daily_damage_rate: Fraction,
) -> DataFrame:
    """Build the stock ledger, with one row per pair and ``day`` in ``day_range``.

    Each pair has an ``opening_stock`` and the arrays ``flows`` (day, demand_units, received_units)
    and ``expiries`` (day, units). Each day, damaged and expired units are deducted, receipts are
    added, and then demand is fulfilled.
    """
    num_days = len(day_range)

    def scatter_by_day(
        entries: dict[str, np.ndarray], field: str, matrix: np.ndarray
    ) -> None:
        mask = (entries["day"] >= day_range.start) & (entries["day"] < day_range.stop)
        matrix[entries["day"][mask] - day_range.start, entries["row"][mask]] = entries[
            field
        ][mask]

    def process_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        ledger = np.zeros((len(LEDGER_COLUMNS), num_days, len(chunk)), np.int64)
        opening, demand, received, sold, closing, damaged, expired = ledger
        flows = _flatten_list_column(chunk, "flows")
        scatter_by_day(flows, "demand_units", demand)
        scatter_by_day(flows, "received_units", received)
        scatter_by_day(_flatten_list_column(chunk, "expiries"), "units", expired)

        stock = chunk.column("opening_stock").to_numpy()
        if _could_overflow(stock[None], demand, received):
            raise OverflowError("a pair's stock is too large for a bigint")
        for day in range(num_days):
            opening[day] = stock
            damaged[day] = _apply_rate(stock, daily_damage_rate)
            undamaged = stock - damaged[day]
            expired[day] = np.minimum(expired[day], undamaged)
            available = np.maximum(undamaged - expired[day] + received[day], 0)
            sold[day] = np.minimum(demand[day], available)
            closing[day] = stock = available - sold[day]

        pair_indices = np.repeat(np.arange(len(chunk)), num_days)
        epoch_days = np.tile(np.array(day_range, np.int32), len(chunk))
        return pa.record_batch(
            [
                *chunk.select(passthrough_cols).take(pair_indices).columns,
                epoch_days,
                *(column.T.ravel() for column in ledger),
            ],
            names=[*passthrough_cols, "day", *LEDGER_COLUMNS],
        )

    def process_batches(batches: Batches) -> Batches:
        chunk_size = max(_ROWS_PER_CHUNK // max(num_days, 1), 1)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                yield process_chunk(batch.slice(start, chunk_size))

    added_cols = {"day": INT, **dict.fromkeys(LEDGER_COLUMNS, BIGINT)}
    return pairs.mapInArrow(
        process_batches, _build_output_schema(pairs, passthrough_cols, added_cols)
    )


def replay_reorders(
    pairs: DataFrame,
    passthrough_cols: Sequence[str],
    review_days: int,
    min_order_units: int,
    daily_damage_rate: Fraction,
) -> DataFrame:
    """Simulate a reorder policy against each pair's ``demand`` (day, units) and return its totals.

    The simulation starts with ``opening_stock`` on ``first_day`` and runs for ``days`` days. On
    review days, a pair below its ``trigger_level`` orders up to its ``target_level``, capped at
    ``max_order``, for delivery ``lead_time_days`` later.
    """

    def simulate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        # Sort by duration descending so the active pairs are always a prefix of the batch.
        batch = batch.sort_by([("days", "descending")])
        days, lead_time, reorder_point, target_level, max_order = (
            batch.column(name).to_numpy()
            for name in (
                "days",
                "lead_time_days",
                "trigger_level",
                "target_level",
                "max_order",
            )
        )
        totals = np.zeros((len(REPLAY_COLUMNS), len(batch)), np.int64)
        sold, damaged, orders, ordered, stockout_days, stock = totals
        stock[:] = batch.column("opening_stock").to_numpy()
        on_order = np.zeros((lead_time.max() + 1, len(batch)), np.int64)

        demand = _flatten_list_column(batch, "demand")
        relative_day = (
            demand["day"] - batch.column("first_day").to_numpy()[demand["row"]]
        )
        day_order = np.argsort(relative_day, kind="stable")
        demand_rows = demand["row"][day_order]
        demand_units = demand["units"][day_order]
        day_starts = np.searchsorted(relative_day[day_order], np.arange(days[0] + 1))

        for day, num_active in enumerate(np.searchsorted(-days, -np.arange(days[0]))):
            damaged_today = _apply_rate(stock[:num_active], daily_damage_rate)
            damaged[:num_active] += damaged_today
            arriving = on_order[day % len(on_order), :num_active]
            stock[:num_active] += arriving - damaged_today
            arriving[:] = 0

            day_slice = slice(day_starts[day], day_starts[day + 1])
            rows = demand_rows[day_slice]
            fulfilled = np.minimum(demand_units[day_slice], stock[rows])
            stock[rows] -= fulfilled
            sold[rows] += fulfilled
            stockout_days[rows] += fulfilled < demand_units[day_slice]

            if day % review_days == 0:
                reorder_rows = np.flatnonzero(
                    stock[:num_active] < reorder_point[:num_active]
                )
                units = np.maximum(
                    np.minimum(
                        target_level[reorder_rows] - stock[reorder_rows],
                        max_order[reorder_rows],
                    ),
                    min_order_units,
                )
                on_order[
                    (day + lead_time[reorder_rows]) % len(on_order), reorder_rows
                ] += units
                orders[reorder_rows] += 1
                ordered[reorder_rows] += units

        if (totals < 0).any():
            raise OverflowError("a pair's totals are too large for a bigint")
        columns = [*batch.select(passthrough_cols).columns, *totals]
        return pa.record_batch(columns, names=[*passthrough_cols, *REPLAY_COLUMNS])

    return pairs.mapInArrow(
        lambda batches: (simulate_batch(batch) for batch in batches if len(batch)),
        _build_output_schema(
            pairs, passthrough_cols, dict.fromkeys(REPLAY_COLUMNS, BIGINT)
        ),
    )


def allocate_fifo(pairs: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Allocate sales to receipts in FIFO order.

    Returns one row per pair and ``receipt_day``, with its allocations in ``draws`` (day, cumulative
    units). Each pair has the arrays ``receipts`` (day, expiry, units) and ``sales`` (day, units),
    both sorted by day. Receipts must expire after they arrive, and in arrival order.

    Received units form a queue. On each sales day, the head first skips expired units and then
    advances by the units sold, capped at the cumulative units received.
    """

    def allocate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        receipts = _flatten_list_column(batch, "receipts")
        sales = _flatten_list_column(batch, "sales")
        if _could_overflow(receipts["units"], sales["units"]):
            if len(batch) == 1:
                raise OverflowError(
                    "a pair's receipts and sales are too large for a bigint"
                )
            mid = len(batch) // 2
            return pa.concat_batches(
                [allocate_batch(batch[:mid]), allocate_batch(batch[mid:])]
            )

        # Concatenate the queues of all pairs so a single vectorized search covers the batch.
        boundaries = np.concatenate([[0], np.cumsum(receipts["units"])])
        sale_keys = (sales["row"] << 33) + sales["day"]
        received, expired = (
            boundaries[
                np.searchsorted(
                    (receipts["row"] << 33) + receipts[field], sale_keys, "right"
                )
            ]
            for field in ("day", "expiry")
        )

        starts = np.empty_like(received)
        ends = np.empty_like(received)
        head = np.zeros(len(batch), np.int64)
        sale_counts = np.bincount(sales["row"], minlength=len(batch))
        first_sale_idx = np.cumsum(sale_counts) - sale_counts
        for step in range(sale_counts.max()):
            rows = np.flatnonzero(sale_counts > step)
            sale_idx = first_sale_idx[rows] + step
            starts[sale_idx] = np.maximum(head[rows], expired[sale_idx])
            ends[sale_idx] = head[rows] = np.minimum(
                starts[sale_idx] + sales["units"][sale_idx], received[sale_idx]
            )

        is_allocated = ends > starts
        starts = starts[is_allocated]
        ends = ends[is_allocated]
        days = sales["day"][is_allocated]
        first_allocation = np.searchsorted(ends, boundaries[:-1], "right")
        allocation_counts = np.searchsorted(starts, boundaries[1:]) - first_allocation
        offsets = np.concatenate([[0], np.cumsum(allocation_counts)])
        receipt_idx = np.repeat(np.arange(len(allocation_counts)), allocation_counts)
        sale_idx = (
            first_allocation[receipt_idx]
            + np.arange(len(receipt_idx))
            - offsets[receipt_idx]
        )
        cumulative_units = (
            np.minimum(ends[sale_idx], boundaries[receipt_idx + 1])
            - boundaries[receipt_idx]
        )

        allocations = pa.StructArray.from_arrays(
            [days[sale_idx], cumulative_units], names=["day", "units"]
        )
        return pa.record_batch(
            [
                *batch.select(passthrough_cols).take(receipts["row"]).columns,
                receipts["day"],
                pa.ListArray.from_arrays(offsets, allocations),
            ],
            names=[*passthrough_cols, "receipt_day", "draws"],
        )

    added_cols = {"receipt_day": INT, "draws": "array<struct<day: int, units: bigint>>"}
    return pairs.mapInArrow(
        lambda batches: (allocate_batch(batch) for batch in batches if len(batch)),
        _build_output_schema(pairs, passthrough_cols, added_cols),
    )
