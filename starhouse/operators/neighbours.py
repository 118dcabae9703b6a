"""Exact k-nearest-neighbour search in low dimensions, without a cross join.

A point's neighbours along a Z-order curve give an upper bound on its search radius. A grid join
with a cell width close to that radius then finds all points within it. Dense and sparse regions
use different grid resolutions, which keeps the number of comparisons per point low.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    sort_array,
    sqrt,
    transform,
    xxhash64,
)

from starhouse.functions.numbers import int_divide
from starhouse.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    spread,
    union_by_name,
)
from starhouse.operators.ordering import with_row_number, top_k_per_group
from starhouse.session import materialize

_CURVE_BITS = 24
_CURVE_WINDOW_PER_NEIGHBOUR = 4
_CURVE_BLOCK_SIZE = 4096
_MIN_GRID_LEVEL = -30
_POINTS_PER_PART = 64


def nearest_neighbours(
    points: DataFrame, name: str, coordinate_columns: Sequence[str], k: int
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours by Euclidean distance over ``coordinate_columns``.

    The ``name`` column must be unique. Returns that column, ``place``, ``neighbour`` and
    ``distance``. Ties are broken by ascending neighbour name.
    """
    dimensions = len(coordinate_columns)
    vectors = materialize(
        points.select(col(name).alias("name"), array(*coordinate_columns).alias("at"))
    )
    searches = materialize(_with_search_radius(vectors, dimensions, k))
    # Safe to collect: there is one level per power of two among the radii, a few dozen at most.
    levels = [row.level for row in searches.select("level").distinct().collect()] or [0]

    # Among points with identical coordinates, only the first k + 1 by name can be neighbours.
    candidates = (
        top_k_per_group(vectors, ["at"], ["name"], k + 1)
        .withColumn("level", explode(lit(levels)))
        .select(
            col("name").alias("neighbour"),
            col("at").alias("there"),
            "level",
            *(
                _cell_index(col("at")[axis]).alias(f"cell_{axis}")
                for axis in range(dimensions)
            ),
        )
    )
    cell = ["level", *(f"cell_{axis}" for axis in range(dimensions))]
    search_cells = _cells_within_radius(searches, dimensions)
    search_cells, candidates = split_crowded_cells(search_cells, candidates, cell)
    pairs_in_radius = (
        search_cells.join(candidates.hint("merge"), [*cell, "part"])
        .withColumn("distance", euclidean_distance(col("at"), col("there"), dimensions))
        .filter((col("distance") <= col("radius")) & (col("name") != col("neighbour")))
        .select(col("name").alias(name), "neighbour", "distance")
    )
    ranked = top_k_per_group(pairs_in_radius, [name], ["distance", "neighbour"], k)
    return ranked.select(name, "place", "neighbour", "distance")


def split_crowded_cells(
    searches: DataFrame, candidates: DataFrame, cell: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column, ``part``, to both sides so that each join key has few candidates.

    An outlier searches a grid so coarse that most points fall in one cell. Candidates in such a
    skewed cell are salted, and its searches are replicated for every salt value. Skewed cells with
    no searches are dropped before the shuffle.
    """
    combined = union_by_name(
        [candidates.select(*cell, "neighbour"), searches.select(*cell, "name")]
    )
    required_salts = ceil(count("neighbour") / _POINTS_PER_PART)
    skewed_cells = broadcast_if_small(
        combined.groupBy(*cell)
        .agg(required_salts.alias("parts"), (count("name") == 0).alias("is_idle"))
        .filter(col("parts") > 1)
    )
    num_salts = coalesce("parts", lit(1))
    exploded_salt = explode(sequence(lit(0), num_salts - 1))
    return (
        null_safe_join(searches, skewed_cells, cell, "left").select(
            *searches.columns, exploded_salt.alias("part")
        ),
        null_safe_join(candidates, skewed_cells, cell, "left")
        .filter(~col("is_idle").eqNullSafe(True))
        .select(
            *candidates.columns, pmod(xxhash64("neighbour"), num_salts).alias("part")
        ),
    )


def euclidean_distance(left: Column, right: Column, dimensions: int) -> Column:
    """Return the Euclidean distance between two coordinate arrays."""
    deltas = [left[axis] - right[axis] for axis in range(dimensions)]
    return sqrt(sum(delta * delta for delta in deltas))


def _with_search_radius(vectors: DataFrame, dimensions: int, k: int) -> DataFrame:
    """Add a ``radius`` containing at least ``k`` other points, and the matching grid ``level``."""
    num_points, min_coord, max_coord = vectors.agg(
        count("*"), F.min(array_min("at")), F.max(array_max("at"))
    ).first()
    z_order_keys = _z_order(dimensions, min_coord or 0.0, max_coord or 0.0)
    numbered = with_row_number(vectors, "position", [*z_order_keys, "at"], start=0)

    # Merge the remainder into the last block so that every block has enough points.
    half_window = _CURVE_WINDOW_PER_NEIGHBOUR * k
    block_size = max(_CURVE_BLOCK_SIZE, half_window)
    last_block = max(num_points // block_size - 1, 0)
    block = least(int_divide(col("position"), block_size), lit(last_block))
    curve_window = (
        Window.partitionBy(block)
        .orderBy("position")
        .rowsBetween(-half_window, half_window)
    )
    distances = transform(
        "nearby", lambda other: euclidean_distance(col("at"), other, dimensions)
    )
    # Add a tolerance so that floating-point error cannot exclude a neighbour on the boundary.
    radius = (
        array_max(F.slice(sort_array(distances), 1, k + 1)) * (1 + 1e-9)
        + 2**_MIN_GRID_LEVEL
    )
    searches = (
        numbered.withColumn("nearby", collect_list("at").over(curve_window))
        .select("name", "at", radius.alias("radius"))
        .withColumn("level", ceil(log2("radius")).cast("int"))
    )
    return spread(searches, "name")


def _z_order(dimensions: int, min_coord: float, max_coord: float) -> list[Column]:
    """Build Z-order sort keys by interleaving the coordinate bits, most significant first."""
    scale = (2**_CURVE_BITS - 1) / ((max_coord - min_coord) or 1.0)
    bits = [
        f"bigint(getbit(bigint((at[{axis}] - ({min_coord!r}D)) * {scale!r}D), {bit}))"
        for bit in reversed(range(_CURVE_BITS))
        for axis in range(dimensions)
    ]
    words = (bits[start : start + 32] for start in range(0, len(bits), 32))
    return [
        expr(
            " | ".join(
                f"shiftleft({bit}, {shift})" for shift, bit in enumerate(reversed(word))
            )
        )
        for word in words
    ]


def _cell_width() -> Column:
    return F.pow(2.0, "level")


def _cell_index(coordinate: Column) -> Column:
    return floor(coordinate / _cell_width())


def _cells_within_radius(searches: DataFrame, dimensions: int) -> DataFrame:
    """Explode each search into one row per cell within its radius, at its own grid level."""
    radius = col("radius")
    cells = searches.withColumn("squared_gap", lit(0.0))
    for axis in range(dimensions):
        centre = col("at")[axis]
        cell_start = col(f"cell_{axis}") * _cell_width()
        cell_range = sequence(
            _cell_index(centre - radius), _cell_index(centre + radius)
        )
        axis_distance = greatest(
            cell_start - centre, centre - cell_start - _cell_width(), lit(0.0)
        )
        cells = (
            cells.withColumn(f"cell_{axis}", explode(cell_range))
            .withColumn(
                "squared_gap", col("squared_gap") + axis_distance * axis_distance
            )
            .filter(col("squared_gap") <= radius * radius)
        )
    return cells
