"""Upkeep of the stored tables: merging small files, and erasing drivers' personal data.

Both write a table's rows to a new folder and then move its readers there, so a
reader sees the old table or the new one and never a mixture.  Streams go on from
their checkpoints.  Run them between refreshes: a query that is running keeps
writing to the folder that it started with.  Folders that no reader uses any more
are left for the owner of the storage to delete.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgate.session import files_of
from streamgate.streaming.landed import mark_erased, remember_erased, without_erased
from streamgate.streaming.refresh import SCHEMAS, Refresh

SMALL_FILE = 32 << 20


def small_files(refresh: Refresh, name: str, small: int = SMALL_FILE) -> tuple[int, int]:
    """The largest number of data files below ``small`` bytes in one folder of a table, and the bytes of all its files.

    The folders of single micro-batches count as one.
    """
    files, path = files_of(refresh.spark, refresh.lake.path(name))
    counts, total = defaultdict(int), 0
    found = files.listFiles(path, True) if files.exists(path) else None
    while found and found.hasNext():
        status = found.next()
        if not status.getPath().getName().startswith(("_", ".")):
            folder = status.getPath().getParent()
            counts[(folder.getParent() if folder.getName().startswith("batch-") else folder).toString()] += status.getLen() < small
            total += status.getLen()
    return max(counts.values(), default=0), total


def _contents(rows: DataFrame) -> tuple:
    """Number of rows and a sum of their hashes, which tells two multisets of rows apart."""
    return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first())


def compact(refresh: Refresh, name: str, small: int = SMALL_FILE) -> bool:
    """Merge a table's files if it has two small ones or more; returns whether it did.

    The merged files have four times the size of a small one, or there is a
    single one.  The table moves only after its rows were compared with those
    before.  All of the table is written again, so large ones are best compacted seldom.
    """
    most, total = small_files(refresh, name, small)
    if most < 2:
        return False
    before = refresh.table(name)
    refresh.lake.replace(name, before.repartition(max(1, total // (4 * small))), SCHEMAS[name], check=lambda after: _contents(after) == _contents(before))
    return True


def erase_drivers(refresh: Refresh, current_vehicles: DataFrame) -> DataFrame:
    """Erase all drivers whom no row of ``current_vehicles`` names, and report the rows of each table.

    Drivers lose their row; vehicles and alerts keep theirs without the driver's
    id and name.  What was erased is remembered as digests of the ids, which
    every later refresh and rebuild applies to the files that it reads, so old files
    bring nothing back.  Returns ``table_name, erased_rows, row_count``; running
    it again erases nothing.
    """
    ids = [refresh.table(name).select("driver_id") for name in ("vehicles", "drivers")]
    driving = current_vehicles.select("driver_id").where(F.col("driver_id").isNotNull())
    erased = ids[0].unionByName(ids[1]).where(F.col("driver_id").isNotNull()).distinct().join(driving, "driver_id", "left_anti")
    remember_erased(refresh.lake, erased)
    report = []
    for name in ("drivers", "vehicles", "overheat_alerts"):
        before = refresh.table(name)
        changed = mark_erased(refresh.lake, before).where(F.col("erased").isNotNull()).count()
        if changed:
            refresh.lake.replace(name, without_erased(refresh.lake, before, drop=name == "drivers"), SCHEMAS[name])
        report.append((name, changed, refresh.table(name).count()))
    return refresh.spark.createDataFrame(report, "table_name string, erased_rows bigint, row_count bigint")
