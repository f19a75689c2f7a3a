"""DuckDB SQL equivalents of the `training` plans.

Plans that fit a model are omitted because clustering has no single correct result.
"""

from larder.schema import MEASURE_NAMES

_STANDARDISED = ", ".join(
    f"""coalesce(CASE WHEN min(f.{name}) OVER () < max(f.{name}) OVER ()
        THEN (f.{name} - avg(f.{name}) OVER ()) / stddev_samp(f.{name}) OVER () END, 0) AS {name}"""
    for name in MEASURE_NAMES
)

STANDARDISED_VECTORS = f"SELECT id, {_STANDARDISED} FROM product_features f"
