-- One row per zone of the tree.
WITH top AS (
    SELECT NULL AS parent_path, zone_name AS zone_path, * FROM zone_tree
), middle AS (
    SELECT parent_path, parent_path || '/' || coalesce(z.zone_name, '') AS zone_path, z.*
    FROM (SELECT zone_path AS parent_path, unnest(subzones) AS z FROM top) WHERE z IS NOT NULL
), bottom AS (
    SELECT parent_path, parent_path || '/' || coalesce(z.zone_name, '') AS zone_path, z.*
    FROM (SELECT zone_path AS parent_path, unnest(subzones) AS z FROM middle) WHERE z IS NOT NULL
), levels AS (
    SELECT * EXCLUDE (subzones), 1 AS depth, list_count(subzones) AS children FROM top
    UNION ALL SELECT * EXCLUDE (subzones), 2, list_count(subzones) FROM middle
    UNION ALL SELECT *, 3, 0 FROM bottom
)
SELECT zone_path, coalesce(zone_name, '') AS zone_name, parent_path, depth,
       tl_y AS north, tl_x AS west, br_y AS south, br_x AS east, coalesce(children, 0) = 0 AS is_leaf
FROM levels
