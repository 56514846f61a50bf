"""Per-task step of the nearest-neighbour search: prune a tile's aircraft to each query point's nearest candidates.

In Z-order, every octree cell is a contiguous range of rows. The rows adjacent to a query point in that order give an
upper bound on its nearest-neighbour distance, so only the cells covering that distance (at most eight) are scanned.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa

from flightstar.functions.geo import EARTH_RADIUS_KM

CANDIDATE_COLUMNS = ("ingest_seq", "latitude", "longitude", "altitude")

Z_ORDER_LEVELS = 14
Z_ORDER_WINDOW_ROWS = 4
PAIRS_PER_BATCH = 1 << 18

# Lookup table for Z-order bit interleaving: each cell index with two zeros inserted between its bits.
_BIT_SPREAD_TABLE = sum(
    (np.arange(1 << Z_ORDER_LEVELS) >> bit & 1) << 3 * bit
    for bit in range(Z_ORDER_LEVELS)
)


def with_candidates(
    table: pa.Table, tile_key: list[str], radius_km: float, tolerance: float, crowd: int
) -> pa.Table:
    """Return the query rows (`seeking` is true), each with the `candidates` within `tolerance` of its nearest distance.

    If queries average more than `crowd` comparisons, those exceeding that threshold get null `candidates`.
    """
    aircraft_ids = (
        table["aircraft_registration"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
    )
    lat_lon = np.stack([table["latitude"].to_numpy(), table["longitude"].to_numpy()])
    latitude, longitude = np.radians(lat_lon.astype(float))
    points = np.stack(
        [
            np.cos(latitude) * np.cos(longitude),
            np.cos(latitude) * np.sin(longitude),
            np.sin(latitude),
        ]
    )
    tile_ids = _factorize(table, tile_key)
    for axis in points:
        axis *= EARTH_RADIUS_KM
        tile_origins = np.full(tile_ids.max() + 1, np.inf)
        np.minimum.at(tile_origins, tile_ids, axis)
        axis -= tile_origins[tile_ids]
    cell_size = max(points.max(), radius_km) / ((1 << Z_ORDER_LEVELS) - 1)
    z_codes = _encode_z_order(tile_ids, _to_grid_cells(points, cell_size))
    order = np.lexsort((table["ingest_seq"].to_numpy(), *lat_lon, z_codes))
    aircraft_ids, tile_ids, z_codes, points, lat_lon = (
        arr.take(order, -1)
        for arr in (aircraft_ids, tile_ids, z_codes, points, lat_lon)
    )
    position_ids = np.cumsum(np.diff(lat_lon, prepend=np.nan).any(axis=0))
    query_rows = np.flatnonzero(table["seeking"].to_numpy()[order])

    def chord_distances(left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        distances = np.sqrt(
            sum((axis[left_idx] - axis[right_idx]) ** 2 for axis in points)
        )
        return np.where(
            aircraft_ids[left_idx] != aircraft_ids[right_idx], distances, np.inf
        )

    upper_bounds = np.full(len(query_rows), radius_km)
    for shift in (*range(-Z_ORDER_WINDOW_ROWS, 0), *range(1, Z_ORDER_WINDOW_ROWS + 1)):
        adjacent_rows = np.clip(query_rows + shift, 0, len(order) - 1)
        np.minimum(
            upper_bounds,
            chord_distances(query_rows, adjacent_rows),
            out=upper_bounds,
            where=tile_ids[adjacent_rows] == tile_ids[query_rows],
        )
    starts, sizes = _find_z_order_ranges(
        z_codes,
        tile_ids[query_rows],
        points.take(query_rows, 1),
        upper_bounds + 2 * tolerance,
        cell_size,
    )
    is_skewed = (sizes.sum(axis=1) > crowd) & (sizes.sum() > crowd * len(query_rows))
    sizes[is_skewed] = 0

    pair_counts, matches = sizes.sum(axis=1), []
    for batch in np.split(
        np.arange(len(query_rows)),
        np.flatnonzero(np.diff(np.cumsum(pair_counts) // PAIRS_PER_BATCH)) + 1,
    ):
        lengths = sizes[batch].ravel()
        query_idx = np.repeat(batch, pair_counts[batch])
        target_idx = np.arange(len(query_idx)) + np.repeat(
            starts[batch].ravel() - np.cumsum(lengths) + lengths, lengths
        )
        distances = chord_distances(query_rows[query_idx], target_idx)
        np.minimum.at(upper_bounds, query_idx, distances)
        within_bound = distances <= upper_bounds[query_idx] + tolerance
        query_idx, target_idx = query_idx[within_bound], target_idx[within_bound]
        is_first_at_position = (np.diff(query_idx, prepend=-1) != 0) | (
            np.diff(position_ids[target_idx], prepend=-1) != 0
        )
        matches.append(
            (query_idx[is_first_at_position], target_idx[is_first_at_position])
        )
    query_idx, target_idx = map(np.concatenate, zip(*matches))
    candidate_arrays = [
        table[name].combine_chunks().take(order[target_idx])
        for name in CANDIDATE_COLUMNS
    ]
    offsets = pa.array(
        np.searchsorted(query_idx, np.arange(len(query_rows) + 1)), pa.int32()
    )
    candidates = pa.ListArray.from_arrays(
        offsets,
        pa.StructArray.from_arrays(candidate_arrays, CANDIDATE_COLUMNS),
        mask=pa.array(is_skewed),
    )
    return table.take(order[query_rows]).append_column("candidates", candidates)


def _factorize(table: pa.Table, columns: list[str]) -> np.ndarray:
    """Assign a dense integer id to each distinct combination of values in `columns`."""
    group_ids = np.zeros(len(table), np.int64)
    for name in columns:
        combined = (
            group_ids * len(table)
            + table[name].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        group_ids = (
            pa.array(combined).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    return group_ids


def _to_grid_cells(points: np.ndarray, cell_size: float) -> np.ndarray:
    return np.clip(points / cell_size, 0, (1 << Z_ORDER_LEVELS) - 1).astype(np.int64)


def _encode_z_order(tile_ids: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (
        tile_ids << 3 * Z_ORDER_LEVELS
        | _BIT_SPREAD_TABLE[cells[0]] << 2
        | _BIT_SPREAD_TABLE[cells[1]] << 1
        | _BIT_SPREAD_TABLE[cells[2]]
    )


def _find_z_order_ranges(
    z_codes: np.ndarray,
    tile_ids: np.ndarray,
    points: np.ndarray,
    distances: np.ndarray,
    cell_size: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each point, the starts and sizes of eight `z_codes` ranges covering all rows within its distance."""
    low = _to_grid_cells(points - distances, cell_size)
    high = _to_grid_cells(points + distances, cell_size)
    levels = np.ceil(np.log2(np.maximum((high - low).max(axis=0), 1))).astype(np.int64)
    low = low >> levels << levels
    high = high >> levels << levels
    crosses_boundary = low != high
    starts, sizes = np.zeros((2, len(tile_ids), 8), np.int64)
    for octant, is_upper in enumerate(map(np.array, product((False, True), repeat=3))):
        point_idx = np.flatnonzero(crosses_boundary[is_upper].all(axis=0))
        first_code = _encode_z_order(
            tile_ids[point_idx],
            np.where(
                is_upper[:, None], high.take(point_idx, 1), low.take(point_idx, 1)
            ),
        )
        starts[point_idx, octant] = start = np.searchsorted(z_codes, first_code)
        sizes[point_idx, octant] = (
            np.searchsorted(z_codes, first_code + (1 << 3 * levels[point_idx])) - start
        )
    return starts, sizes
