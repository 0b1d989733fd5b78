"""Repair of a fact table that contains duplicate rows or incorrect dates."""

from pyspark.sql import DataFrame

from tickflow.functions.days import collect_distinct_days
from tickflow.operators.audits import deduplicate_and_fix_dates
from tickflow.session import materialize
from tickflow.sources.warehouse import Warehouse


def repair_fact(fact: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Deduplicate `fact`, correct its dates, and overwrite the warehouse partitions for the resulting days.

    `fact` may be another system's table or the warehouse's own. Returns the written rows, with their original
    count in `copies` and whether any copy had its date corrected in `date_repaired`.
    """
    repaired = materialize(deduplicate_and_fix_dates(fact), "repaired-fact")
    warehouse.rewrite_days(collect_distinct_days(repaired), lambda _: repaired)
    return repaired
