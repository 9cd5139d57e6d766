"""Loading CSV exports of the logs, so that every job can start from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoprank.operators.events import stack_logs
from shoprank.plans.inputs import conformed_logs
from shoprank.session import output_path
from shoprank.sources.logs import read_log, table_path
from shoprank.sources.schemas import LOG_SCHEMAS
from shoprank.sources.sinks import replace_table


def import_csv_logs(spark: SparkSession, csv_dir: str, out: str | None = None) -> DataFrame:
    """Write the CSV folders ``csv_dir/<log>`` as typed tables, replacing an earlier import, and return all rows.

    The tables lie in ``out``, which is then the ``tables_dir`` of any other job. Fields may hold line
    breaks, so a file is read by one task: large exports should come in many files.
    """
    target = out or output_path(spark, "imported_logs")
    for kind in LOG_SCHEMAS:
        replace_table(spark, read_log(spark, f"{csv_dir.rstrip('/')}/{kind}", kind, fmt="csv", multiline=True), table_path(target, kind))
    logs = conformed_logs(spark, target)
    return stack_logs({
        "product_viewed": logs.views, "adds_to_cart": logs.cart, "adds_to_wishlist": logs.wishlist,
        "wishlist_to_cart": logs.wishlist_to_cart, "order_completed": logs.orders,
    })
