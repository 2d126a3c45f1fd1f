"""Change detection between observation snapshots, and watermark-based incremental loading."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel import model
from marketpanel.functions.sql import exprs
from marketpanel.operators.scoring import with_aggregate
from marketpanel.plans.revisions import HAS_CELL_KEY
from marketpanel.runtime.scratch import materialize, scratch_scope
from marketpanel.schema import Table
from marketpanel.sources import exports
from marketpanel.sources.exports import Exports, collect_delivery_dates
from marketpanel.sources.warehouse import WarehouseSnapshot, Warehouse

LOADED_CELLS = Table(
    "staging.loaded_cells",
    {**model.CELL_COLUMNS, "value": model.QUANTITY_TYPE, "loaded_from": "date"},
    key=model.CELL_KEY,
    partition="market_year",
)


def aggregate_snapshot_cells(records: DataFrame) -> DataFrame:
    """Sum ``value`` by snapshot date and cell key, treating nulls as 0."""
    return (
        records.filter(HAS_CELL_KEY)
        .groupBy("snapshot_date", *model.CELL_KEY)
        .agg(F.expr(f"CAST(sum(coalesce(value, 0)) AS {model.QUANTITY_TYPE}) AS value"))
    )


def diff_snapshots(records: DataFrame) -> DataFrame:
    """Return the cells 'added', 'removed' or 'revised' between consecutive snapshots."""
    cells = materialize(aggregate_snapshot_cells(records))
    # Emit each cell twice: as the new value in its own snapshot and the old value in the next.
    current_snapshot = "if(snapshot_date > dates[0], snapshot_date, NULL)"
    next_snapshot = "get(dates, int(array_position(dates, snapshot_date)))"
    comparison_rows = f"""inline(array(
        struct({current_snapshot} AS compared, NULL AS old, value AS new),
        struct({next_snapshot} AS compared, value AS old, NULL AS new)))"""
    change_type = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'revised' END"
    return (
        with_aggregate(cells, "dates", "sort_array(collect_set(snapshot_date))")
        .selectExpr(*model.CELL_KEY, comparison_rows)
        .filter("compared IS NOT NULL")
        .groupBy("compared", *model.CELL_KEY)
        .agg(*exprs("max(old) AS old", "max(new) AS new"))
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "compared AS snapshot_date",
            *model.CELL_KEY,
            f"{change_type} AS change",
            "old AS old_value",
            "new AS new_value",
        )
    )


def load_snapshot(warehouse: Warehouse, cells: DataFrame, snapshot_date: date) -> None:
    """Upsert a snapshot's cells from the watermark year onward, leaving earlier partitions untouched.

    The watermark is the latest stored year. It is committed atomically with the table and the
    snapshot date, so a failed load changes none of them. Loading a snapshot that is not newer than
    the last loaded one is a no-op.
    """
    with warehouse.release() as release:
        if snapshot_date <= _get_last_snapshot_date(release):
            return
        watermark = release.notes.get("watermark", model.FIRST_YEAR)
        year_filter = f"market_year BETWEEN {watermark} AND {model.LAST_YEAR}"
        updates = cells.filter(
            f"snapshot_date = DATE '{snapshot_date}' AND {year_filter}"
        )
        release.upsert(
            LOADED_CELLS, updates.withColumnRenamed("snapshot_date", "loaded_from")
        )
        release.notes["watermark"] = max(
            release.partitions(LOADED_CELLS), default=watermark
        )
        release.notes["last_snapshot"] = snapshot_date.isoformat()


def load_snapshots(warehouse: Warehouse, lines: DataFrame) -> None:
    """Load the observation files of an archive, oldest first. Only new snapshots are parsed."""
    with warehouse.release() as release:
        release.create(LOADED_CELLS)
    new_lines = lines.filter(
        f"snapshot_date > DATE '{_get_last_snapshot_date(release)}'"
    )
    if not (snapshot_dates := collect_delivery_dates(new_lines)):
        return
    with scratch_scope(warehouse.spark):
        cells = aggregate_snapshot_cells(
            exports.records(Exports(new_lines).parse(exports.OBSERVATIONS))
        )
        # Sort so each load can skip row groups for other snapshots and years before the watermark.
        cells = materialize(cells.sortWithinPartitions("snapshot_date", "market_year"))
        for snapshot_date in snapshot_dates:
            load_snapshot(warehouse, cells, snapshot_date)


def _get_last_snapshot_date(warehouse_snapshot: WarehouseSnapshot) -> date:
    return date.fromisoformat(
        warehouse_snapshot.notes.get("last_snapshot", str(date.min))
    )
