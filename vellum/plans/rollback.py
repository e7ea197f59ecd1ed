"""Undoing nightly runs after the fact.

A failed quality check comes only after every table of its run is written.
Each row says which run made or closed it, so the tables can be put back as
they were before a given batch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum import storage
from vellum.operators import bronze, marts, scd2
from vellum.plans.nightly import WarehouseState


def _since(column: str, moment: Column) -> Column:
    return F.coalesce(F.col(column) >= moment, F.lit(False))


def restored_dimension(dimension: DataFrame, moment: Column) -> DataFrame:
    """The dimension without versions started at or after ``moment``.

    Versions closed since then are open and current again.
    """
    reopened = _since("end_date", moment)
    return dimension.where(~_since("start_date", moment)).select(
        "customer_id", "name", "email", "city", "country",
        (reopened | F.col("is_current")).alias("is_current"), "start_date",
        F.when(~reopened, F.col("end_date")).alias("end_date"))


def roll_back(state: WarehouseState, moment: Column, run_dir: str) -> WarehouseState:
    """Write all tables as they were before the runs at or after ``moment``.

    The shortened load log lets the next run read the undone files again. Both
    summaries are rebuilt from the facts and dimension that are left.
    """
    def kept(table: DataFrame, columns: list[str]) -> DataFrame:
        return table.where(~_since("loaded_at", moment)).select(*columns)

    dimension = storage.write(restored_dimension(state.dimension, moment), f"{run_dir}/dimension")
    facts = storage.write(kept(state.facts, marts.FACT_COLUMNS), f"{run_dir}/facts")
    return WarehouseState(
        load_history=storage.write(kept(state.load_history, bronze.LOAD_LOG_COLUMNS), f"{run_dir}/load_log"),
        dimension=dimension,
        facts=facts,
        daily_sales=storage.write(marts.daily_sales(facts), f"{run_dir}/daily_sales"),
        customer_summary=storage.write(marts.customer_summary(facts, dimension), f"{run_dir}/customer_summary"))
