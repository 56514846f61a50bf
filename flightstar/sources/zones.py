"""Map zones: named bounding boxes, nested three levels deep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.functions.parsing import STRICT_JSON, with_json_object
from flightstar.operators.sets import union_all
from flightstar.schemas import ZONE_SCHEMA, to_ddl
from flightstar.sources.tables import read_table

ZONE_LEVELS = 3


def parse_zone_files(files: DataFrame) -> DataFrame:
    """Parse each `line_text` into one row per top-level zone.

    The text must be a JSON object that maps zone names to their corners and `subzones`. Any other text produces one
    row with the status 'malformed'.
    """
    corner_schema = {
        name: dtype for name, dtype in ZONE_SCHEMA.items() if name != "zone_name"
    }

    def build_map_type(levels: int) -> str:
        return f"map<string, struct<{to_ddl(corner_schema | ({'subzones': build_map_type(levels - 1)} if levels > 1 else {}))}>>"

    def to_zone_array(zones: Column, levels: int) -> Column:
        def to_zone_struct(entry: Column) -> Column:
            subzone_fields = (
                [to_zone_array(entry.value.subzones, levels - 1).alias("subzones")]
                if levels > 1
                else []
            )
            return F.struct(
                entry.key.alias("zone_name"),
                *(entry.value[name].alias(name) for name in corner_schema),
                *subzone_fields,
            )

        return F.transform(F.map_entries(zones), to_zone_struct)

    tree = F.when(
        F.isnotnull("object"),
        F.from_json("line_text", build_map_type(ZONE_LEVELS), STRICT_JSON),
    )
    parsed = with_json_object(files, "line_text", {}).withColumn(
        "zones", to_zone_array(tree, ZONE_LEVELS)
    )
    zones = parsed.filter("zones IS NULL OR size(zones) > 0")
    return zones.selectExpr(
        *files.columns,
        "if(zones IS NULL, 'malformed', 'ok') AS status",
        "inline_outer(zones)",
    )


def flatten_zone_tree(zone_tree: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per zone at any depth, with its full path and its top-level row's `passthrough_columns`."""
    nodes = zone_tree.selectExpr(
        *passthrough_columns, "CAST(NULL AS STRING) AS parent_path", "struct(*) AS zone"
    )
    levels = []
    for depth in range(1, ZONE_LEVELS + 1):
        children_sql = (
            "array_compact(zone.subzones)" if depth < ZONE_LEVELS else "array()"
        )
        level = nodes.selectExpr(
            *passthrough_columns,
            "concat_ws('/', parent_path, coalesce(zone.zone_name, '')) AS zone_path",
            "coalesce(zone.zone_name, '') AS zone_name",
            "parent_path",
            f"{depth} AS depth",
            "zone.tl_y AS north",
            "zone.tl_x AS west",
            "zone.br_y AS south",
            "zone.br_x AS east",
            f"coalesce(array_size({children_sql}), 0) = 0 AS is_leaf",
            f"{children_sql} AS children",
        )
        levels.append(level.drop("children"))
        nodes = level.selectExpr(
            *passthrough_columns,
            "zone_path AS parent_path",
            "explode(children) AS zone",
        )
    return union_all(levels)


def flatten_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested tree of map zones into a zone dimension."""
    return flatten_zone_tree(read_table(spark, data_dir, "zone_tree"))
