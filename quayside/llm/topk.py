"""Exact search for the best inner products, term by term over blocks of rows."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block of candidates and of a pack of queries; their score table takes 32 MB.
BLOCK_ROWS = 4096
PACK_ROWS = 1024


def integer_terms(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """Rows (id, terms, weights): the non-zero components of floor(scale * x) of each vector.

    Vectors that are null, or hold a null or non-finite component, are left out; so are null ids.
    """
    x = F.col(vector_col).cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    weights = F.transform(x, lambda v: F.floor(v * scale).cast("bigint"))
    rows = vectors.where(usable & F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), weights.alias("w"))
    terms = F.filter(F.sequence(F.lit(0), F.size("w") - 1), lambda i: F.get("w", i) != 0)
    terms = F.when(F.size("w") > 0, terms).otherwise(F.array().cast("array<int>"))
    return rows.select("id", terms.alias("terms"), F.filter("w", lambda v: v != 0).alias("weights"))


def _packed(rows: DataFrame, size: int, prefix: str) -> tuple[DataFrame, int]:
    """The rows in packs of about `size`, each one row of flat arrays, and the number of packs."""
    n = max(1, math.ceil(rows.count() / size))
    packs = (rows.withColumn("pack", F.pmod(F.monotonically_increasing_id(), F.lit(n))).groupBy("pack")
             .agg(F.collect_list(F.struct("id", "terms", "weights")).alias("r")))
    return packs.select(F.col("pack").alias(f"{prefix}_pack"), F.col("r.id").alias(f"{prefix}_ids"),
                        F.transform("r", lambda r: F.size(r["terms"])).alias(f"{prefix}_sizes"),
                        F.flatten("r.terms").alias(f"{prefix}_terms"), F.flatten("r.weights").alias(f"{prefix}_weights")), n


def _postings(sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each term, the rows that hold it and their weights."""
    rows = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(terms, kind="stable")
    held, starts = np.unique(terms[order], return_index=True)
    return dict(zip(held.tolist(), zip(np.split(rows[order], starts[1:]), np.split(weights[order], starts[1:])), strict=True)) if len(held) else {}


def best_of_block(queries: tuple, block: tuple, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query ids, ids, scores) of each query's k best rows of a block, its own id left out.

    Both arguments are (ids, sizes, terms, weights). Equal scores go to the smaller id.
    """
    query_ids, ids = queries[0], block[0]
    scores = np.zeros((len(query_ids), len(ids)), np.int64)
    of_query = _postings(*queries[1:])
    for term, (rows, weights) in _postings(*block[1:]).items():
        if term not in of_query:
            continue
        columns, factors = of_query[term]
        if 4 * len(rows) > len(ids) and 4 * len(columns) > len(query_ids):  # a well-filled term: whole rows add faster
            row, column = np.zeros(len(ids), np.int64), np.zeros(len(query_ids), np.int64)
            row[rows], column[columns] = weights, factors
            scores += column[:, None] * row
        else:
            scores[columns[:, None], rows] += factors[:, None] * weights
    place = np.empty(len(ids), np.int64)
    place[np.argsort(ids, kind="stable")] = np.arange(len(ids))
    keys = scores * len(ids) + (len(ids) - 1 - place)
    own = query_ids[:, None] == ids
    keys[own] = np.iinfo(np.int64).min
    most = min(k, len(ids))
    best = np.argpartition(keys, len(ids) - most, axis=1)[:, len(ids) - most:]
    q = np.repeat(np.arange(len(query_ids)), most)
    keep = ~own[q, best.ravel()]
    return query_ids[q[keep]], ids[best.ravel()[keep]], scores[q[keep], best.ravel()[keep]]


def top_matches(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Rows (query_id, rank, id, score): the k highest inner products of each query, from rank 1.

    Both tables hold (id, terms, weights) with integer weights. Every query meets every row but
    those of its own id, in blocks: a block of rows is sent once to each pack of queries. Equal
    scores rank by the smaller id. With fewer than k rows, all are returned.
    """
    packs, n_packs = _packed(queries, PACK_ROWS, "q")
    blocks, _ = _packed(rows, BLOCK_ROWS, "r")
    pairs = blocks.withColumn("q_pack", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_packs - 1).cast("bigint")))).join(packs, "q_pack")
    sides = [[f"{side}_{c}" for c in ("ids", "sizes", "terms", "weights")] for side in "qr"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = best_of_block(*(tuple(batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in side) for side in sides), k)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["query_id", "id", "score"])

    found = pairs.select(*sides[0], *sides[1]).mapInArrow(run, "query_id bigint, id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
