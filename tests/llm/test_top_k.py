"""Top-k search against sorting all inner products."""

from __future__ import annotations

import numpy as np

from salesmart.llm.top_k import top_k


def test_ties_nulls_and_repeated_rows(spark):
    random = np.random.default_rng(3)
    rows = [(i, random.integers(-9, 9, 4).tolist()) for i in range(60)]
    rows += [(60, rows[0][1]), (61, rows[0][1]), (62, None), (63, [1, None, 2, 3]), (None, [9, 9, 9, 9])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = {}
    for row in top_k(table, table.where("vec_id % 10 = 0"), k=5).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    usable = {i: np.array(v) for i, v in rows if i is not None and v and None not in v}
    for query in range(0, 61, 10):
        scores = [(-int(usable[query] @ v), i) for i, v in usable.items() if i != query]
        assert found[query] == [(i, -score) for score, i in sorted(scores)[:5]]
    assert top_k(table.limit(0), table, k=5).count() == 0
    assert top_k(table.where("vec_id < 3"), table.where("vec_id = 0"), k=5).count() == 2
