"""Store maintenance: summarize quarantined rows and list unreferenced data folders."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fundgauge.functions.sql import exprs
from fundgauge.schemas import STRING, struct
from fundgauge.sources.inputs import create_local_df
from fundgauge.store import tables
from fundgauge.store.store import Store
from fundgauge.store.table import TableSpec


def summarize_quarantine(store: Store) -> DataFrame:
    """Count rejected rows by source and reason, with an example origin for each group."""
    rejected_dfs = [
        store.read(tables.quarantine_of(source)).select(lit(source), "reason", "origin")
        for source in store.folder.names_in(tables.QUARANTINE)
    ]
    empty_df = create_local_df(
        store.spark, [], struct(source=STRING, reason=STRING, origin=STRING)
    )
    return (
        reduce(DataFrame.union, rejected_dfs, empty_df)
        .groupBy("source", "reason")
        .agg(*exprs("count(*) AS rejected_rows", "min(origin) AS example_origin"))
    )


def superseded_folders(store: Store) -> list[str]:
    """List the data folders not referenced by any table's current version.

    The library never deletes them, since readers may still be using an older version. Folders of
    in-progress writes are listed too, so call this only when no job is running.
    """
    specs = [spec for spec in vars(tables).values() if isinstance(spec, TableSpec)]
    specs += map(tables.quarantine_of, store.folder.names_in(tables.QUARANTINE))
    return [
        folder for spec in specs for folder in store.table(spec).superseded_folders()
    ]
