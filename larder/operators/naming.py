"""Product name lookup for small reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MAX_LOOKUP_ROWS = 10_000


def with_product_names(
    report: DataFrame, products: DataFrame, max_rows: int
) -> DataFrame:
    """Add each `id`'s `name`, null for unknown products, to a report of at most `max_rows` rows.

    A left join cannot broadcast its left side, so it would shuffle every name in the catalogue.
    A small report is instead collected once, and its ids are pushed down to the product scan.
    """
    names = products.select("id", "name")
    if max_rows > MAX_LOOKUP_ROWS:
        return report.join(names, "id", "left")
    report_table = report.toArrow()
    id_literals = (
        ", ".join(
            f"{product_id}L"
            for product_id in report_table["id"].drop_null().to_pylist()
        )
        or "NULL"
    )
    lookup = broadcast(names.filter(f"id IN ({id_literals})"))
    return report.sparkSession.createDataFrame(report_table, report.schema).join(
        lookup, "id", "left"
    )
