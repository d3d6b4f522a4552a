"""Running totals and running digests within groups of any size, without gathering a group in one task.

Rows are range-partitioned in their order, each task adds up its own stretch,
and one summary row for each task carries the state of a group into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgate.session import stored

_ONE = np.uint64(1)


def _inverse(odd: np.ndarray) -> np.ndarray:
    """Inverses of odd numbers modulo 2 ** 64, by Newton's method."""
    found = odd.copy()
    for _ in range(5):
        found *= np.uint64(2) - odd * found
    return found


def _unsigned(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy().view(np.uint64)


def _stretches(group: str, lanes: dict[str, tuple[str | None, str]]):
    """Add up each group's rows within one partition.

    A row adds its value times the product of all factors before it.  Adding the
    result of a whole stretch to an earlier state is then one multiplication and
    one addition, which lets stretches be worked out apart.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, position, open_group, state = TaskContext.get().partitionId(), 0, None, {}
        for batch in batches:
            if not batch.num_rows:
                continue
            owners = batch.column(group).to_numpy()
            first = np.concatenate([[0], np.flatnonzero(owners[1:] != owners[:-1]) + 1])
            first = np.repeat(first, np.diff(np.append(first, len(owners))))
            goes_on = (first == 0) & (owners == open_group)
            columns, names = list(batch.columns), list(batch.schema.names)
            for lane, (factor, value) in lanes.items():
                values = _unsigned(batch, value)
                factors = np.ones_like(values) if factor is None else _unsigned(batch, factor) | _ONE
                before = np.concatenate([[_ONE], np.cumprod(factors)[:-1]])
                before *= _inverse(before[first])
                terms = before * values
                total = np.cumsum(terms) - terms
                total -= total[first]
                if goes_on[0]:
                    product, held = state[lane]
                    total[goes_on] = held + product * total[goes_on]
                    before[goes_on] *= product
                after, upto = before * factors, total + before * values
                state[lane] = after[-1], upto[-1]
                columns += [pa.array(x.view(np.int64)) for x in (total, upto, after)]
                names += [f"{lane}_before", lane, f"{lane}_factor"]
            open_group = owners[-1]
            places = np.arange(position, position + len(owners))
            position += len(owners)
            columns += [pa.array(np.full(len(owners), shard, np.int32)), pa.array(places)]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "shard", "place"])

    return add


def _carried(summaries: list, lanes: dict) -> dict[int, tuple]:
    """For each shard that begins within a group: that group and, by lane, the product and total that it has so far."""
    carried, group, state = {}, None, {}
    for row in summaries:
        if row["first_group"] == group:
            carried[row["shard"]] = group, state
        here = {lane: (row["last"][f"{lane}_factor"], row["last"][lane]) for lane in lanes}
        if row["first_group"] == group == row["last_group"]:
            here = {lane: (state[lane][0] * a % 2**64, (state[lane][1] + state[lane][0] * b) % 2**64) for lane, (a, b) in here.items()}
        group, state = row["last_group"], {lane: (a % 2**64, b % 2**64) for lane, (a, b) in here.items()}
    return carried


def running(rows: DataFrame, group: str, order: list[str], lanes: dict[str, tuple[str | None, str]]) -> DataFrame:
    """Add running results within each group, in the order of some columns.

    ``lanes`` names each result and its factor and value, all of them columns
    of type long.  Without a factor the result is the running sum of the values.
    With one it is a digest that depends on the order of the rows: each value is
    multiplied by all factors before it, made odd, modulo 2 ** 64.  Every lane
    gives two columns: ``lane``, the result with the row itself, and
    ``lane_before``, the one without.  ``group`` is a column of type long that is never null.
    """
    added = ", ".join(f"{lane}_before long, {lane} long, {lane}_factor long" for lane in lanes)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    parts = stored(ranged.mapInArrow(_stretches(group, lanes), f"{fields}, {added}, shard int, place long"), "running")
    last = F.max_by(F.struct(*(c for lane in lanes for c in (lane, f"{lane}_factor"))), "place").alias("last")
    summaries = parts.groupBy("shard").agg(F.min(group).alias("first_group"), F.max(group).alias("last_group"), last).orderBy("shard").collect()
    shared = rows.sparkSession.sparkContext.broadcast(_carried(summaries, lanes))
    kept = [*rows.columns, *(c for lane in lanes for c in (f"{lane}_before", lane))]

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, owners = batch.column("shard").to_numpy(), batch.column(group).to_numpy()
            results = {name: _unsigned(batch, name).copy() for name in kept[len(rows_names) :]}
            for shard in np.unique(shards):
                if int(shard) in shared.value:
                    open_group, state = shared.value[int(shard)]
                    goes_on = (shards == shard) & (owners == open_group)
                    for lane, (product, total) in state.items():
                        for name in (lane, f"{lane}_before"):
                            results[name][goes_on] = np.uint64(total) + np.uint64(product) * results[name][goes_on]
            columns = [batch.column(name) if name in rows_names else pa.array(results[name].view(np.int64)) for name in kept]
            yield pa.RecordBatch.from_arrays(columns, names=kept)

    rows_names = rows.columns
    return parts.mapInArrow(carry, f"{fields}, " + ", ".join(f"{name} long" for name in kept[len(rows_names) :]))
