"""Near-duplicate vectors, held against all pairs."""

import numpy as np

from raqim.llm import vectors

SCHEMA = "vec_id long, embedding array<double>, cell string"


def links_by_hand(rows, similarity):
    """Number of links and smallest reachable id of each row, from all pairs."""
    units = []
    for _, vector in rows:
        good = vector and all(x is not None and np.isfinite(x) for x in vector) and any(vector)
        units.append(np.array(vector, float) / np.linalg.norm(np.array(vector, float)) if good else None)
    near = [
        [j for j, b in enumerate(units) if i != j and a is not None and b is not None and len(a) == len(b) and a @ b >= similarity]
        for i, a in enumerate(units)
    ]
    out = []
    for i, (vec_id, _) in enumerate(rows):
        reached, waiting = {i}, [i]
        while waiting:
            new = set(near[waiting.pop()]) - reached
            reached |= new
            waiting += new
        ids = [rows[j][0] for j in reached if rows[j][0] is not None]
        first = min(ids) if ids else None
        out.append((vec_id, len(near[i]), first, vec_id == first))
    return out


def around(draw, centre, cosine):
    """A vector at the given cosine to the unit vector ``centre``."""
    other = draw.normal(size=len(centre))
    other -= other @ centre * centre
    return cosine * centre + np.sqrt(1 - cosine**2) * other / np.linalg.norm(other)


def test_links_equal_all_pairs(spark):
    draw = np.random.default_rng(5)
    unit = lambda: (lambda v: v / np.linalg.norm(v))(draw.normal(size=64))
    found = [unit() for _ in range(150)]
    found += [around(draw, found[i], c) for i, c in enumerate(np.linspace(0.86, 0.99, 60))]
    for turn in (1.0, 0.93, 0.9, 0.87):  # groups of near copies whose edges are closer to each other than the limit, or not
        centre = around(draw, found[0], turn)
        found += [around(draw, centre, 0.99) * (i + 1) for i in range(40)]
    found += [found[3]] * 5
    rows = [(1000 - i, [float(x) for x in vector]) for i, vector in enumerate(found)]
    frame = spark.createDataFrame([(*row, "mine") for row in rows], SCHEMA)
    got = [tuple(row) for row in vectors.link_vectors(frame, tables=12).collect()]
    assert sorted(got) == sorted(links_by_hand(rows, 0.9))


def test_odd_vectors(spark):
    rows = [
        (1, None), (2, []), (3, [0.0, 0.0, 0.0]), (4, [1.0, None, 1.0]), (5, [1.0, float("nan"), 0.0]), (6, [float("inf"), 0.0, 0.0]),
        (8, [1e100, 1e100, 0.0]), (7, [1.0, 1.0, 0.0]), (7, [1.0, 1.0, 0.0]), (None, [2.0, 2.0, 0.0]), (9, [1.0, 1.0]), (10, [3.0]), (11, [5.0]),
        (None, [0.0, 0.0, 1.0]), (None, None),
    ]
    frame = spark.createDataFrame([(*row, "mine") for row in rows], SCHEMA)
    got = [tuple(row) for row in vectors.link_vectors(frame).collect()]
    assert sorted(got, key=repr) == sorted(links_by_hand(rows, 0.9), key=repr)
    assert vectors.link_vectors(frame.limit(0)).count() == 0
