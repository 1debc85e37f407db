"""Vector search and hard negatives against brute force over small tables that the tests build."""

import math
import random

import pytest

from lendwise.llm import hard_negatives, threshold_search, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, rank int, score string"


def made(seed, n, width=12, labels=4):
    """Vectors around a few centres, with copies, ties, short ones and rows that take no part."""
    r = random.Random(seed)
    centres = [[r.gauss(0, 0.4) for _ in range(width)] for _ in range(labels)]
    rows = []
    for i in range(n):
        label = r.randrange(labels)
        vector = [c + r.gauss(0, 0.3) for c in centres[label]]
        if i % 4 == 1:
            vector = [0.5] * width
        if i % 29 == 3:
            vector = vector[:5]
        if i % 31 == 7:
            vector = r.choice([None, [None] * width, [float("nan")] * width, [float("inf")] + vector[1:], []])
        rows.append((i, vector, None if i % 37 == 5 else label, "x", 1, "y"))
    return [*rows, *rows[:9], (None, [0.1] * width, 1, None, None, None)]


def whole(rows, scale):
    """Distinct usable rows with integer components."""
    return {(i, tuple(math.floor(scale * x) for x in v), label) for i, v, label, *_ in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


def single(rows):
    """float32 values, as the table stores them."""
    import numpy as np
    return [(i, v if v is None else [None if x is None else float(np.float32(x)) for x in v], *more) for i, v, *more in rows]


@pytest.mark.parametrize("at_once", [32_768, 7])
def test_highest_products_match_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(vectors, "QUERIES_AT_ONCE", at_once)
    rows = single(made(1, 400))
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = threshold_search.highest_products(table, table.where("vec_id % 20 = 0"), k=6).collect()
    usable = whole(rows, 64)
    expected = []
    for q, vector, _ in usable:
        if q % 20 == 0:
            best = sorted((-product(vector, v), i) for i, v, _ in usable if i != q)[:6]
            expected += [(q, place, i, -s) for place, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_fewer_rows_than_asked_and_empty_tables(spark):
    table = spark.createDataFrame([(0, [1.0, -1.0], 1, "", 1, ""), (5, [0.5, 0.5], 1, "", 1, ""), (7, [3e30, 1.0], 1, "", 1, "")], SCHEMA)
    found = threshold_search.highest_products(table, table.where("vec_id = 0"), k=20)
    assert [(r.query_id, r["rank"], r.id) for r in found.orderBy("rank").collect()] == [(0, 1, 7), (0, 2, 5)]
    assert threshold_search.highest_products(table.limit(0), table.where("vec_id = 0")).count() == 0
    assert threshold_search.highest_products(table, table.limit(0)).count() == 0
    assert hard_negatives.hard_negatives(table.limit(0), table).count() == 0
    assert hard_negatives.hard_negatives(table, table.limit(0)).count() == 0


def test_table_look_up_gives_inner_products():
    import numpy as np
    r = np.random.default_rng(3)
    for width in (1, 8, 13):
        anchors, rows = r.integers(-300, 300, (5, width)), r.integers(-300, 300, (17, width))
        assert (hard_negatives.scores(hard_negatives.subset_sums(anchors), hard_negatives.bit_planes(rows)) == rows @ anchors.T).all()


@pytest.mark.parametrize("at_once", [32_768, 7])
def test_hard_negatives_match_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(vectors, "QUERIES_AT_ONCE", at_once)
    rows = single(made(2, 500))
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = hard_negatives.hard_negatives(table, table.where("vec_id % 25 = 0")).collect()
    usable = {r for r in whole(rows, 256) if r[2] is not None}
    expected = []
    for a, vector, label in usable:
        if a % 25:
            continue
        ranked = sorted((-product(vector, v), i, other) for i, v, other in usable if i != a)
        for positive, p, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [(n, -s) for s, n, other in ranked if other != label and 50 * -positive <= 100 * -s <= 95 * -positive][:3]
            expected += [(a, p, place, n, -positive, s) for place, (n, s) in enumerate(fits, 1)]
    assert len(expected) > 50
    assert sorted(map(tuple, found)) == sorted(expected)
