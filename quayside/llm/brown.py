"""Language-model scores from word classes found by exchange clustering.

Every word has one class. A text's probability is the product, over its words and an end, of the
step from the last word's class to the word's class and of the word within its class. Words that
make up at least a hundred-thousandth of the corpus (never more than 100,000 of them) are clustered
one by one, rarer and unknown words in groups by their last two letters. All counts cover all
training texts; those of rare words stay distributed and are joined to the texts that hold them.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.texts import Memo, text_rows

SHARE = 1e-5
ENDINGS = 255
CLASSES = 64
#: Added to the count of every word, once more for all unknown ones.
LEAST = 0.1
MEMORY = 400_000


def words_of(text: str) -> list[bytes]:
    return text.encode().lower().split()


def _batches(rows: DataFrame, make: Callable[..., list], schema: str) -> DataFrame:
    """`make` gets the columns of each Arrow batch and returns those of `schema`."""
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in make(*batch.columns)], names)

    return rows.mapInArrow(run, schema)


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows (word, n) over all texts."""
    def count(texts: pa.Array) -> list:
        counts: Counter = Counter()
        for text in texts.to_pylist():
            counts.update(words_of(text or ""))
        return [pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())]

    return _batches(docs.select(text_col), count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def ending(word: bytes) -> int:
    """The group of a rare word."""
    return zlib.crc32(word.decode()[-2:].encode()) % ENDINGS


@dataclass
class Types:
    """What is clustered: 0 is a text's end, then the groups of rare words, then frequent words."""

    frequent: dict[bytes, int]

    def __len__(self) -> int:
        return 1 + ENDINGS + len(self.frequent)

    def reader(self) -> Callable[[list[bytes]], np.ndarray]:
        known = Memo(lambda w: self.frequent.get(w) or 1 + ending(w), MEMORY)
        return lambda words: np.fromiter(map(known.__getitem__, words), np.int64, len(words))


def neighbours(docs: DataFrame, types: Types, text_col: str = "text") -> DataFrame:
    """One row per type with the types that follow and precede it, and how often."""
    def pairs(texts: pa.Array) -> list:
        read, found = types.reader(), []
        for text in texts.to_pylist():
            codes = np.concatenate([[0], read(words_of(text or "")), [0]])
            found.append(codes[:-1] * len(types) + codes[1:])
        codes, n = np.unique(np.concatenate(found), return_counts=True)
        return [codes // len(types), codes % len(types), n]

    steps = _batches(docs.select(text_col), pairs, "a bigint, b bigint, n bigint").groupBy("a", "b").agg(F.sum("n").alias("n"))
    seen_from = lambda a, b, follows: F.struct(F.col(a).alias("type"), F.col(b).alias("other"), F.col("n"), F.lit(follows).alias("follows"))
    both = steps.select(F.inline(F.array(seen_from("a", "b", True), seen_from("b", "a", False))))
    after, ahead = (F.collect_list(F.when(F.col("follows") == side, F.struct("other", "n"))) for side in (True, False))
    return (both.groupBy("type").agg(after.alias("after"), ahead.alias("ahead"))
            .select("type", F.col("after.other").alias("next"), F.col("after.n").alias("next_n"),
                    F.col("ahead.other").alias("last"), F.col("ahead.n").alias("last_n")).checkpoint())


def _by_class(others: pa.Array, counts: pa.Array, classes: np.ndarray) -> np.ndarray:
    """For each row of two list columns, the counts summed by the class of the other type."""
    rows = np.repeat(np.arange(len(others)), np.asarray(others.value_lengths()))
    codes = rows * CLASSES + classes[np.asarray(others.flatten())]
    return np.bincount(codes, np.asarray(counts.flatten()), minlength=len(others) * CLASSES).reshape(-1, CLASSES)


def class_steps(near: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each other one."""
    def count(types: pa.Array, following: pa.Array, n: pa.Array) -> list:
        table = np.zeros((CLASSES, CLASSES))
        np.add.at(table, classes[np.asarray(types)], _by_class(following, n, classes))
        return [pa.array([table.ravel()], pa.list_(pa.float64()))]

    parts = _batches(near.select("type", "next", "next_n"), count, "steps array<double>").collect()
    return sum((np.array(r["steps"]) for r in parts), np.zeros(CLASSES ** 2)).reshape(CLASSES, CLASSES)


def exchange(near: DataFrame, size: int, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The class of each type, and the steps between classes.

    In each round, half of the types move to the class that makes their neighbours likeliest. All
    rows are judged on the executors; the driver holds one number per type, at most 100,256.
    """
    classes = np.arange(size) % CLASSES
    steps = class_steps(near, classes)
    for turn in range(rounds):
        total = steps.sum()
        surprise = np.log((steps + 0.5) * (total + 1) / np.outer(steps.sum(1) + 1, steps.sum(0) + 1))

        def choose(types: pa.Array, following: pa.Array, n: pa.Array, before: pa.Array, m: pa.Array) -> list:
            fit = _by_class(following, n, classes) @ surprise.T + _by_class(before, m, classes) @ surprise
            return [types, fit.argmax(axis=1)]

        moved = np.array(_batches(near, choose, "type bigint, class bigint").where(F.col("type") % 2 == turn % 2).collect(), np.int64).reshape(-1, 2)
        after = classes.copy()
        after[moved[:, 0]] = moved[:, 1]
        if (after == classes).all():
            break
        classes = after
        steps = class_steps(near, classes)
    return classes, steps


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, n_tokens, n_known, train_tokens, base_score, score), scores as log10 probabilities.

    A text's tokens are its words, A-Z lower-cased, and one end. base_score takes each token by its
    count alone; score is that of the class model, both with the same smoothing. An empty or null
    text is an end. Ids are integers; rows that share one, or have none, are scored by their own texts.
    """
    counts = count_words(training, text_col).checkpoint()
    ends = training.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + bool(ends)
    least = max(1, total * SHARE)
    common = sorted((r["word"].encode(), r["n"]) for r in counts.where(F.col("n") >= least).collect())
    types = Types({w: 1 + ENDINGS + i for i, (w, _) in enumerate(common)})
    near = neighbours(training, types, text_col)
    classes, steps = exchange(near, len(types))

    rare = counts.where(F.col("n") < least)
    group = (F.crc32(F.right("word", F.lit(2)).cast("binary")) % ENDINGS + 1).alias("type")
    size, held = np.zeros(len(types)), np.zeros(len(types))
    size[0], held[0] = ends, 1
    for i, (_, n) in enumerate(common, 1 + ENDINGS):
        size[i], held[i] = n, 1
    for r in rare.groupBy(group).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        size[r["type"]], held[r["type"]] = r["n"], r["words"]
    of_class = np.bincount(classes, size, CLASSES) + LEAST * (np.bincount(classes, held, CLASSES) + 1)
    step = np.log10((steps + LEAST) / (steps.sum(1, keepdims=True) + LEAST * CLASSES))
    # The count of a rare word is not known here; `rare_words` adds it.
    alone = np.where(np.arange(len(types)) % len(types) > ENDINGS, np.log10(size + LEAST), 0.0)
    alone[0] = np.log10(ends + LEAST)
    whole = np.log10(total + LEAST * (distinct + 1))
    in_class = np.log10(of_class)[classes]

    def local(texts: list[str]) -> list:
        read, made = types.reader(), []
        for text in texts:
            codes = np.concatenate([[0], read(words_of(text)), [0]])
            known, token = classes[codes], codes[1:]
            own = float(alone[token].sum())
            made.append((len(token), int((token > ENDINGS).sum()) + bool(ends), own - len(token) * whole,
                         own + float((step[known[:-1], known[1:]] - in_class[token]).sum())))
        return list(zip(*made, strict=True)) or [[]] * 4

    def rare_words(ids: pa.Array, texts: pa.Array) -> list:
        numbers: dict[bytes, int] = {}
        found = []
        for i, text in enumerate(texts.to_pylist()):
            words = [w for w in words_of(text or "") if w not in types.frequent]
            found.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)) * len(texts) + i)
        pairs, n = np.unique(np.concatenate(found), return_counts=True)
        word, doc = np.divmod(pairs, len(texts))
        starts = pa.array(np.searchsorted(word, np.arange(len(numbers) + 1)).astype(np.int32))
        return [pa.array(list(numbers), pa.binary()).cast(pa.string()), pa.ListArray.from_arrays(starts, ids.take(pa.array(doc))),
                pa.ListArray.from_arrays(starts, pa.array(n))]

    # Only equal rows share a key; the hash of a null would be a number like any other.
    key = F.struct(F.col(id_col).cast("bigint").alias("id"), F.when(F.col(text_col).isNotNull(), F.xxhash64(text_col)).alias("text"))
    keyed = docs.select(F.struct(key.alias("key"), F.col(id_col).alias("id")).alias("k"), F.col(text_col).alias("text"))
    sums = text_rows(keyed, local, "n_tokens bigint, n_known bigint, base_score double, score double", "k", "text").select(
        "k.key", "k.id", F.lit(1).alias("rows"), "n_tokens", "n_known", "base_score", "score")
    holders = _batches(keyed.select("k.key", "text"), rare_words, "word string, keys array<struct<id:bigint,text:bigint>>, ns array<bigint>")
    count = F.coalesce("n", F.lit(0))
    more = (holders.join(rare.hint("shuffle_hash"), "word", "left")
            .select(F.log10(count + LEAST).alias("part"), (count > 0).cast("bigint").alias("known"), F.explode(F.arrays_zip("keys", "ns")).alias("h"))
            .groupBy(F.col("h.keys").alias("key")).agg(F.sum(F.col("part") * F.col("h.ns")).alias("part"), F.sum(F.col("known") * F.col("h.ns")).alias("known")))
    none = F.lit(None).cast(docs.schema[id_col].dataType)
    parts = sums.union(more.select("key", none, F.lit(0), F.lit(0), "known", "part", "part"))
    mean = lambda c: F.sum(c) / F.sum("rows")
    scored = parts.groupBy("key").agg(F.max("id").alias(id_col), F.sum("rows").alias("rows"), *(mean(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
    again = F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int")))
    return scored.select(id_col, F.col("n_tokens").cast("bigint").alias("n_tokens"), F.col("n_known").cast("bigint").alias("n_known"),
                         F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score", again.alias("copy")).drop("copy")
