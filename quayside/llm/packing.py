"""Packing documents into training sequences beside the documents most like them.

Documents go to the nearest of many centroids, fitted on all of them so that each has about a shard
of documents that share rarer tokens. Each partition is packed shard by shard, centroid after centroid.
A shard has an inverted index of its documents with BM25 weights: the longest document
left is the seed of a sequence, its best unused neighbours fill the window, and the last one is cut
to fit. What is cut off goes back into the shard.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.llm.texts import text_rows
from quayside.llm.tokens import WordEncoder, once, tokenizer_path
from quayside.session import new_run_dir

#: A shard is packed once it holds so many tokens, which bounds the memory of a task.
SHARD_TOKENS = 2_000_000


#: Tokens are weighed in so many slots, one per 16-bit number, and placed in so many dimensions.
SLOTS, DIMENSIONS = 1 << 16, 128
#: With more centroids than this, finding the nearest would take longer than packing.
MOST_CENTROIDS = 4096


@cache
def _directions() -> np.ndarray:
    return np.random.default_rng(5).choice(np.array([-1, 1], np.int8), (SLOTS, DIMENSIONS))


def slot_counts(parts: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The slots of each document's tokens, and how many tokens each slot has; without sorting them."""
    tally, last = np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.int64)
    for ids in parts:
        slots, order = ids.astype(np.uint16), np.arange(len(ids))
        np.add.at(tally, slots, 1)
        last[slots] = order
        slots = slots[last[slots] == order]
        yield slots, tally[slots]
        tally[slots] = 0


def count_holders(parts: Iterable[np.ndarray]) -> np.ndarray:
    """How many documents hold a token of each slot."""
    held = np.zeros(SLOTS, np.int64)
    for slots, _ in slot_counts(parts):
        held[slots] += 1
    return held


def token_rarity(held: np.ndarray, documents: int) -> np.ndarray:
    """The BM25 weight of each slot by how many of the documents hold it."""
    return np.log1p((documents - held + 0.5) / (held + 0.5)).astype(np.float32)


def place(parts: list[np.ndarray], rarity: np.ndarray) -> np.ndarray:
    """Each document as a unit vector, close to those of documents that share its rarer tokens."""
    made = np.zeros((len(parts), DIMENSIONS), np.float32)
    for i, (slots, n) in enumerate(slot_counts(parts)):
        made[i] = (rarity[slots] * (n / (n + 1.2)).astype(np.float32)) @ _directions().take(slots, axis=0).astype(np.float32)
    return made / np.maximum(np.linalg.norm(made, axis=1, keepdims=True), 1e-9)


def nearest(places: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroid closest to each place."""
    return np.concatenate([np.zeros(0, np.int64), *((places[i:i + 2048] @ centroids.T).argmax(axis=1) for i in range(0, len(places), 2048))])


def _vectors(column: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1).astype(np.float32)


def fit_centroids(places: DataFrame, number: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means over all rows (id, place), a place being a vector of 16-bit floats.

    It starts from places in the order of a hash. Each round adds up the places near each centroid
    where they lie; only the new centroids come back.
    """
    first = places.orderBy(F.xxhash64(*places.columns)).limit(number).select("place").toArrow()
    centroids = _vectors(first.column(0).combine_chunks(), "<f2")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, used = np.zeros_like(centroids), np.zeros(len(centroids), bool)
        for batch in batches:
            if not batch.num_rows:
                continue
            found = _vectors(batch.column(0), "<f2")
            near = nearest(found, centroids)
            order = np.argsort(near, kind="stable")
            at, starts = np.unique(near[order], return_index=True)
            total[at] += np.add.reduceat(found[order], starts)
            used[at] = True
        at = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array([v.tobytes() for v in total[at]], pa.binary())], ["centroid", "total"])

    def add(table: pa.Table) -> pa.Table:
        total = _vectors(table.column("total").combine_chunks(), "<f4").sum(axis=0)
        return pa.table({"centroid": table.column("centroid")[:1], "total": pa.array([total.tobytes()], pa.binary())})

    for _ in range(rounds):
        schema = "centroid int, total binary"
        made = places.select("place").mapInArrow(sums, schema).groupBy("centroid").applyInArrow(add, schema).toArrow()
        if made.num_rows:
            total = _vectors(made.column("total").combine_chunks(), "<f4")
            centroids[made.column("centroid").to_numpy()] = total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)
    return centroids


class Shard:
    """An inverted index over the ends of documents that do not fill a window of their own."""

    def __init__(self, parts: list[np.ndarray], query_terms: int, k1: float = 1.2, b: float = 0.75):
        self.lengths = np.array([len(p) for p in parts], np.int64)
        terms = np.concatenate(parts).astype(np.int64)
        keys, counts = np.unique(terms * len(parts) + np.repeat(np.arange(len(parts)), self.lengths), return_counts=True)
        terms, self.holders = np.divmod(keys, len(parts))
        _, starts, at, held = np.unique(terms, return_index=True, return_inverse=True, return_counts=True)
        size = self.lengths[self.holders] / self.lengths.mean()
        rarity = np.log1p((len(parts) - held + 0.5) / (held + 0.5))
        self.weights = rarity[at] * counts * (k1 + 1) / (counts + k1 * (1 - b + b * size))
        self.bounds = np.append(starts, len(terms))
        # The terms of each document that tell most about it, for the searches it starts.
        order = np.lexsort((-self.weights, self.holders))
        self.queries = [at[part[:query_terms]] for part in np.split(order, np.cumsum(np.bincount(self.holders, minlength=len(parts)))[:-1])]

    def scores(self, seed: int) -> np.ndarray:
        """How well each document answers the terms of the seed."""
        spans = [slice(self.bounds[t], self.bounds[t + 1]) for t in self.queries[seed]]
        return np.bincount(np.concatenate([self.holders[s] for s in spans]), np.concatenate([self.weights[s] for s in spans]),
                           minlength=len(self.lengths))


def pack_shard(parts: list[np.ndarray], window: int, query_terms: int = 24) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of (part, start, length); all but the last fill the window exactly.

    Every part must be shorter than the window. Each of its ids lies in exactly one sequence.
    """
    if not parts:
        return
    shard = Shard(parts, query_terms)
    start, left = np.zeros(len(parts), np.int64), shard.lengths.copy()
    for seed in np.argsort(-shard.lengths, kind="stable").tolist():
        if not left[seed]:
            continue
        taken, room = [(seed, int(start[seed]), int(left[seed]))], window - int(left[seed])
        left[seed] = 0
        unused = np.flatnonzero(left)
        ranked = unused[np.argsort(-shard.scores(seed)[unused], kind="stable")] if room else unused
        for near in ranked.tolist():
            if not room:
                break
            size = min(room, int(left[near]))
            taken.append((near, int(start[near]), size))
            start[near] += size
            left[near] -= size
            room -= size
        yield taken


def pack_documents(docs: DataFrame, window: int = 2048, end_id: int = 1, tokenizer_file: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text", shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Rows (id, start, length, ids, doc_tokens, sequence_id, offset): the pieces of each sequence.

    A document is its tokens and `end_id`, so an empty or null text has one token. `ids` holds the
    piece's tokens as little-endian unsigned 32-bit numbers. Stretches that fill a window are
    sequences of their own; the rest is packed by likeness. Only the last sequence of a partition
    is shorter than the window. Repeated rows are packed like any others.
    """
    path = tokenizer_file or tokenizer_path("word_bpe_49k.json")
    end = np.array([end_id], "<u4").tobytes()

    def tokens(texts: list[str]) -> list:
        encoder = once(WordEncoder, path)
        ids = [encoder.encode(t) + end for t in texts]
        return [ids, [len(i) // 4 for i in ids]]

    def parts_of(column: pa.Array) -> list[np.ndarray]:
        return [np.frombuffer(i, "<u4") for i in column.to_pylist()]

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = count_holders(ids for batch in batches for ids in parts_of(batch.column(0)))
        slots = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int32()), pa.array(held[slots])], ["slot", "held"])

    # Stored, as the tokens are read again once it is known how rare each one is.
    spark, run = docs.sparkSession, new_run_dir(docs.sparkSession, "tokens")
    stored, places = posixpath.join(run, "documents"), posixpath.join(run, "places")
    text_rows(docs, tokens, "ids binary, size bigint", id_col, text_col).write.option("compression", "zstd").parquet(stored)
    encoded = spark.read.parquet(stored)
    n, size = encoded.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    counted = encoded.select("ids").mapInArrow(holders, "slot int, held bigint").groupBy("slot").agg(F.sum("held").alias("held")).toArrow()
    held = np.zeros(SLOTS, np.int64)
    held[counted.column("slot").to_numpy()] = counted.column("held").to_numpy()
    rarity = token_rarity(held, n)
    number = max(1, min(round(size / shard_tokens), n // 8, MOST_CENTROIDS))

    def with_ids(name: str, kind: str, compute: Callable[[list[np.ndarray]], list], keep: list[str]) -> DataFrame:
        """The id, the columns `keep` and one computed from the tokens."""
        made = T.StructType([*(encoded.schema[c] for c in [id_col, *keep]), *T.StructType.fromDDL(f"{name} {kind}").fields])
        arrow = to_arrow_schema(made)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                value = pa.array(compute(parts_of(batch.column(1))), arrow.field(name).type)
                yield pa.RecordBatch.from_arrays([*(batch.column(i).cast(arrow.field(i).type) for i in range(1 + len(keep))), value], schema=arrow)

        return encoded.select(id_col, "ids").mapInArrow(run, made)

    centroids = np.zeros((1, DIMENSIONS), np.float32)
    if number > 1:
        with_ids("place", "binary", lambda parts: [v.tobytes() for v in place(parts, rarity).astype("<f2")], []).write.parquet(places)
        centroids = fit_centroids(spark.read.parquet(places), number)

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *T.StructType.fromDDL(
        "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint").fields])
    arrow = to_arrow_schema(schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []  # id, all its tokens in the document, start of the rest, the rest

        def rows_of(taken: list[tuple]) -> list[tuple]:
            nonlocal sequence
            offsets = np.cumsum([0, *(len(ids) for *_, ids in taken)]).tolist()
            made = [(doc, start, len(ids), ids.tobytes(), size, sequence, at) for (doc, size, start, ids), at in zip(taken, offsets)]
            sequence += 1
            return made

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow, strict=True)], schema=arrow)

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal waiting
            rows, shard, waiting = [], waiting, []
            for taken in pack_shard([ids for *_, ids in shard], window):
                pieces = [(*shard[k][:2], shard[k][2] + start, shard[k][3][start:start + size]) for k, start, size in taken]
                if not last and sum(size for *_, size in taken) < window:
                    waiting = pieces  # not full: it waits for the next shard
                else:
                    rows += rows_of(pieces)
            if rows:
                yield batch_of(rows)

        held, last_route = 0, None
        for batch in batches:
            full = []
            for doc, raw, route in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if route != last_route and held >= shard_tokens // 2:
                    yield from flush(False)
                    held = 0
                last_route = route
                ids = np.frombuffer(raw, "<u4")
                whole = len(ids) // window * window
                for start in range(0, whole, window):
                    full += rows_of([(doc, len(ids), start, ids[start:start + window])])
                if whole < len(ids):
                    waiting.append((doc, len(ids), whole, ids[whole:]))
                    held += len(ids) - whole
                if held >= shard_tokens:
                    yield from flush(False)
                    held = 0
            if full:
                yield batch_of(full)
        yield from flush(True)

    rows = with_ids("route", "bigint", lambda parts: nearest(place(parts, rarity), centroids), ["ids"])
    # Spark splits a route that many documents share; the order makes a repeated task agree.
    dealt = rows.hint("rebalance", "route").sortWithinPartitions("route", id_col, F.crc32("ids"))
    return dealt.select(id_col, "ids", "route").mapInArrow(pack, schema)
