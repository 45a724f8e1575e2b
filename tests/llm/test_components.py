"""Components of made-up graphs: paths, rings, stars and no links at all."""

import numpy as np

from touchline.llm.common import is_marked, membership_marks, noting_folders
from touchline.llm.components import components


def test_components(spark):
    path = [(i, i + 1) for i in range(1, 40)]
    ring = [(100 + i, 100 + (i + 1) % 7) for i in range(7)]
    star = [(200, 200 + i) for i in range(1, 30)]
    edges = spark.createDataFrame([*path, *ring, *star, (300, 300)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(edges).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {100 + i: 100 for i in range(7)} | {200 + i: 200 for i in range(30)}
    assert components(edges.limit(0)).count() == 0


def test_links_read_by_one_task_need_no_rounds(spark):
    path = spark.createDataFrame([(i, i + 1) for i in range(500)], "a long, b long").coalesce(1)
    folders = []
    with noting_folders(folders):
        found = components(path).collect()
    assert {(r["node"], r["component"]) for r in found} == {(i, 0) for i in range(501)}
    assert len(folders) == 2


def test_components_with_links_in_many_tasks(spark):
    """Copies of links and paths whose links are all read by different tasks."""
    links = [(7 * i + k, 7 * i + k + 1) for i in range(20) for k in range(6)]
    edges = spark.createDataFrame([*links, *links], "a long, b long").repartition(16)
    assert {r["node"]: r["component"] for r in components(edges).collect()} == {n: n // 7 * 7 for n in range(140)}


def test_marks_are_bits(spark):
    ids = np.random.default_rng(5).integers(-(1 << 63), 1 << 63, 3000)
    marks = membership_marks(spark.createDataFrame([(int(i),) for i in ids], "id long")).value
    others = np.random.default_rng(6).integers(-(1 << 63), 1 << 63, 3000)
    assert is_marked(marks, ids).all() and is_marked(marks, others).mean() < 0.1
    assert marks.nbytes <= 3000 * 32 // 8
