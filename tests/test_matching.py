"""Tests for connected components, fuzzy matching and nearest neighbours against brute force.

All names and misspellings are synthetic test data.
"""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest

from starhouse.analytics.names import (
    group_school_spellings,
    find_lga_corrections,
    apply_lga_corrections,
    suggest_lgas,
)
from starhouse.operators import neighbours
from starhouse.operators.components import with_component
from starhouse.operators.neighbours import nearest_neighbours
from starhouse.operators.spelling import (
    LONG_TEXT_THRESHOLD,
    close_matches,
    one_edit_links,
)
from starhouse.operators.staging import stage_education
from tests.helpers import (
    collect_multiset,
    find_connected_components,
    edit_distance,
    make_df,
    make_landing_df,
    make_school_return,
    collect_tuples,
)

ALPHABET = "abé\N{SCHOOL}"


def add_typos(rng, text, num_edits):
    for _ in range(num_edits):
        index = rng.choice([0, len(text), rng.randrange(len(text) + 1)])
        text = (
            text[:index]
            + rng.choice(["", *ALPHABET])
            + text[index + rng.randrange(2) :]
        )
    return text


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path_nodes = rng.sample(range(200), 200)
    edges = list(itertools.pairwise(path_nodes)) + [
        (299, leaf) for leaf in range(200, 299)
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    edges += [(400, 400), edges[0], edges[0][::-1]]

    components_df = with_component(
        spark.range(402).toDF("node"), make_df(spark, edges, "a long, b long")
    )

    expected_components = find_connected_components(range(402), edges)
    assert collect_multiset(components_df) == Counter(
        (node, min(component)) for node, component in expected_components.items()
    )


@pytest.mark.parametrize("max_distance", [1, 2])
def test_close_matches_finds_all_matches_across_string_lengths(spark, max_distance):
    rng = random.Random(2)
    lengths = [
        0,
        1,
        2,
        3,
        3,
        4,
        9,
        *range(LONG_TEXT_THRESHOLD - 2, LONG_TEXT_THRESHOLD + 4),
        150,
    ]
    references = {"".join(rng.choices(ALPHABET, k=length)) for length in lengths}
    texts = {
        add_typos(rng, text, num_edits)
        for text in sorted(references)
        for num_edits in [0, 1, 2, 3] * 3
    }
    input_dfs = (
        make_df(spark, [(t,) for t in values], "text string")
        for values in (texts, references)
    )

    matches_df = close_matches(*input_dfs, max_distance)

    pairs = (
        (a, b, edit_distance(a, b))
        for a in texts
        for b in references
        if abs(len(a) - len(b)) < 4
    )
    assert collect_multiset(matches_df) == Counter(
        pair for pair in pairs if pair[2] <= max_distance
    )


def test_one_edit_links_avoids_quadratic_edges_for_same_position_variants(spark):
    nodes = [(n, "area", f"school {chr(0x4E00 + n)}") for n in range(500)]
    edges_df = one_edit_links(
        make_df(spark, nodes, "node long, scope string, text string")
    )
    assert edges_df.count() == 499


def test_group_school_spellings_matches_brute_force(spark):
    rng = random.Random(3)
    base_names = ["ab", "Abba", "Baobab School", "Annex " + "see letter " * 15 + "B"]
    schools = {
        (
            lga,
            add_typos(
                rng, rng.choice([base_name, base_name.upper()]), rng.randrange(4)
            ).strip(),
        )
        for lga in ("Harbour", "Vale")
        for base_name in base_names * 9
    }
    schools = {(lga, name) for lga, name in schools if name}
    missing_key_returns = [
        make_school_return(None, "ab"),
        make_school_return(" ", "ab"),
        make_school_return("Vale", None),
        make_school_return("Vale", "\t"),
    ]
    returns = [
        make_school_return(f" {lga.lower()}", name) for lga, name in schools
    ] * 2 + missing_key_returns

    groups_df = group_school_spellings(make_landing_df(spark, returns))

    edges = (
        (a, b)
        for a, b in itertools.combinations(schools, 2)
        if a[0] == b[0]
        and abs(len(a[1]) - len(b[1])) <= 1
        and edit_distance(a[1].lower(), b[1].lower()) <= 1
    )
    expected_groups = find_connected_components(schools, edges).items()
    assert collect_multiset(groups_df) == Counter(
        (*school, min(group)[1], len(group)) for school, group in expected_groups
    )


def test_suggest_lgas_returns_closest_reference_name_for_unknown_lgas(spark):
    known_lgas = [(7, "Harbour"), (3, "Vale"), (2**40, "Dale"), (5, "UPPER VALE")]
    raw_names = [
        "harbour ",
        "Harbor",
        "Hrabour",
        "Hxxxour",
        "Bale",
        "Vales",
        "Upper Vale",
        " ",
        None,
    ]
    dim_lga_df = make_df(spark, known_lgas, "lga_key long, lga_name string")

    suggestions_df = suggest_lgas(
        [make_landing_df(spark, [make_school_return(name) for name in raw_names * 2])],
        dim_lga_df,
    )

    assert collect_multiset(suggestions_df) == Counter(
        [
            ("Harbor", "Harbour", 7, 1),
            ("Hrabour", "Harbour", 7, 2),
            ("Hxxxour", None, None, None),
            ("Bale", "Dale", 2**40, 1),
            ("Vales", "Vale", 3, 1),
            ("Upper Vale", "UPPER VALE", 5, 0),
        ]
    )


def test_lga_corrections_fix_rare_misspellings_but_keep_frequent_similar_names(spark):
    dim_lga_df = make_df(
        spark, [(1, "Harbour"), (2, "Dissolved")], "lga_key long, lga_name string"
    )
    raw_name_counts = {
        " harbour": 6,
        "Harbour": 4,
        "HARBOR": 2,
        "Arbour": 3,
        "Disolved": 1,
        None: 1,
        "": 1,
    }
    landing_df = make_landing_df(
        spark,
        [
            make_school_return(lga, str(n))
            for lga, count in raw_name_counts.items()
            for n in range(count)
        ],
    )

    corrections_df = find_lga_corrections([landing_df], dim_lga_df)
    corrected_df = apply_lga_corrections(
        {"education": stage_education(landing_df)}, corrections_df
    )["education"]

    assert collect_tuples(corrections_df) == [("Harbor", "Harbour")]
    lga_counts = Counter(row.lga for row in corrected_df.collect())
    assert lga_counts == {"Harbour": 12, "Arbour": 3, "Disolved": 1, None: 1, "": 1}


def generate_points():
    rng = random.Random(4)
    random_points = [
        [rng.gauss(0, scale) for _ in "xyz"] for scale in [1e-7, 0.01, 1, 40] * 60
    ]
    grid_points = [
        list(map(float, point)) for point in itertools.product(range(5, 8), repeat=3)
    ]
    return random_points + grid_points + [[2.0, 2.0, 2.0]] * 120


@pytest.mark.parametrize(
    "spots", [generate_points(), generate_points()[:3], [[1.0, 1.0, 1.0]]]
)
def test_nearest_neighbours_are_exact(spark, spots):
    points = {f"p{i}": coords for i, coords in enumerate(spots)}
    rows = [(point_id, *coords) for point_id, coords in points.items()]
    df = make_df(spark, rows, "id string, x double, y double, z double")

    def find_expected_neighbours(point_id):
        def distance_to(other_id):
            dx, dy, dz = (a - b for a, b in zip(points[point_id], points[other_id]))
            return math.sqrt(dx * dx + dy * dy + dz * dz)

        ranked = sorted(
            (distance_to(other_id), other_id)
            for other_id in points
            if other_id != point_id
        )
        return [
            (point_id, rank, other_id, distance)
            for rank, (distance, other_id) in enumerate(ranked[:5], 1)
        ]

    neighbours_df = nearest_neighbours(df, "id", ["x", "y", "z"], 5)

    assert sorted(collect_tuples(neighbours_df)) == sorted(
        row for point_id in points for row in find_expected_neighbours(point_id)
    )


def test_outlier_does_not_cause_join_key_skew(spark, monkeypatch):
    rng = random.Random(5)
    original_split = neighbours.split_crowded_cells
    rows_per_key = []
    rows = [(str(n), 5 + rng.random(), 5 + rng.random()) for n in range(2000)]

    def spy_split(queries_df, candidates_df, cell_columns):
        join_inputs = original_split(queries_df, candidates_df, cell_columns)
        rows_per_key.extend(
            collect_multiset(join_inputs[1].select(*cell_columns, "part")).values()
        )
        return join_inputs

    monkeypatch.setattr(neighbours, "split_crowded_cells", spy_split)
    points_df = make_df(
        spark, [*rows, ("far", 900.0, 900.0)], "id string, x double, y double"
    )

    assert nearest_neighbours(points_df, "id", ["x", "y"], 5).count() == 5 * 2001
    assert max(rows_per_key) < 2000 / 16
