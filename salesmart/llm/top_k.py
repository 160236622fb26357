"""Exact top-k search by inner product with a bit-sliced index.

Vectors are cut into blocks. In a block, bit b of component d over all rows is
one bitmap (a slice). A query's scores are built as slices too, by adding the
component slices with bitmap arithmetic, and the best rows are read from the
most significant score slice downward.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 50_000
BLOCK_QUERIES = 4_000


def _pack(bits: np.ndarray) -> np.ndarray:
    padded = np.zeros(-(-len(bits) // 64) * 64, dtype=bool)
    padded[: len(bits)] = bits
    return np.packbits(padded, bitorder="little").view("<u8")


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


class BitSlicedIndex:
    """Slices of the components of some integer vectors, whose ids must ascend."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.all = ids, _pack(np.ones(len(ids), dtype=bool))
        self.low, high = vectors.min(axis=0), vectors.max(axis=0)
        widths = [int(x).bit_length() for x in high - self.low]
        self.slices = [[_pack((vectors[:, d] - self.low[d]) >> b & 1 == 1) for b in range(w)] for d, w in enumerate(widths)]
        self.inverted = [[~x & self.all for x in component] for component in self.slices]

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Slices of the inner products less a constant, and that constant.

        A negative weight is applied to the inverted component, so that every
        addition is of positive numbers.
        """
        base, columns = int(query @ self.low), [[]]
        for weight, up, down in zip(query.tolist(), self.slices, self.inverted, strict=True):
            if weight < 0:
                base += weight * ((1 << len(up)) - 1)
            for shift in range(abs(weight).bit_length()):
                if abs(weight) >> shift & 1:
                    columns += [[] for _ in range(shift + len(up) + 1 - len(columns))]
                    for b, part in enumerate(up if weight > 0 else down):
                        columns[shift + b].append(part)
        total = []
        for column in columns:  # grows by the carries
            carries = []
            while len(column) > 1:
                a, b = column.pop(), column.pop()
                either, carry = a ^ b, a & b
                if column:
                    c = column.pop()
                    carry |= either & c
                    either ^= c
                column.append(either)
                carries.append(carry)
            total.append(column[0] if column else np.zeros_like(self.all))
            if carries:
                if len(total) == len(columns):
                    columns.append([])
                columns[len(total)] += carries
        return total, base

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows other than the query's; ties go to smaller ids."""
        slices, base = self.scores(query)
        sure, open_rows = np.zeros_like(self.all), self.all.copy()
        for row in range(*np.searchsorted(self.ids, [query_id, query_id + 1])):
            open_rows[row // 64] &= ~(np.uint64(1) << np.uint64(row % 64))
        for part in reversed(slices):
            high = open_rows & part
            count = int(np.bitwise_count(sure | high).sum())
            if count > k:
                open_rows = high
            else:
                sure, open_rows = sure | high, open_rows & ~part
            if count == k:
                open_rows = np.zeros_like(open_rows)
                break
        rows = _rows(sure)
        rows = np.r_[rows, _rows(open_rows)[: k - len(rows)]]  # open rows tie; they are in order of id
        score = np.full(len(rows), base, dtype=np.int64)
        for b, part in enumerate(slices):
            score += ((part[rows // 64] >> (rows % 64).astype(np.uint64)) & np.uint64(1)).astype(np.int64) << b
        return self.ids[rows], score


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of the k rows with the highest inner product with each query.

    Both tables hold ``vec_id`` and an array column ``vector`` of whole numbers
    below 2^20 or so in size. Rows with a null id, vector or component take no part,
    missing components count as 0, and rows with the query's own id are no
    candidates. Ties go to the smaller id; repeated rows are ranked one by one
    as candidates and asked once as queries.
    Blocks of queries meet blocks of rows, so no task holds more than one of each.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    vectors, queries = (t.select("vec_id", F.col("vector").cast("array<long>").alias("vector")).where(usable) for t in (vectors, queries))
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def spread(parts: int):
        return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts)).cast("int")

    def every(parts: int):
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            size = max(map(len, [*rows["vector"], *asked["vector"]]))
            table = np.zeros((len(rows) + len(asked), size), dtype=np.int64)
            for i, values in enumerate([*rows["vector"], *asked["vector"]]):
                table[i, : len(values)] = values
            ids = rows["vec_id"].to_numpy(np.int64)
            order = np.argsort(ids, kind="stable")
            index = BitSlicedIndex(ids[order], table[: len(rows)][order])
            for query_id, query in zip(asked["vec_id"].tolist(), table[len(rows) :], strict=True):
                best, score = index.top(query_id, query, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": best, "score": score}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")

    queries = queries.dropDuplicates()
    rows = vectors.select("*", spread(blocks).alias("block"), every(query_blocks).alias("query_block"))
    asked = queries.select("*", spread(query_blocks).alias("query_block"), every(blocks).alias("block"))
    found = rows.groupBy("block", "query_block").cogroup(asked.groupBy("block", "query_block")).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
