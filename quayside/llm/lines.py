"""Removing runs of lines that an earlier document, or an earlier part of the same one, holds.

Each text is a sequence of line hashes. A gram is the shortest run of lines of at least
`gram_words` words from a line on; every run of `run_words` words is a window, and the gram with
the smallest hash in each window is a fingerprint. Two copies of a run that long therefore share a
fingerprint. Each fingerprint is joined to its first position in the corpus, never to all others,
and the match is extended line by line in both directions. The lines a match can reach before the
next fingerprint takes over are bounded, so they travel with the fingerprint.

The first position may share less than later ones do among themselves. The windows that its match
leaves out are therefore looked up once more, each by its own hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.texts import text_rows

WINDOWS = "array<struct<start:int,end:int,hash:bigint>>"
MARKS = f"marks array<struct<gram:bigint,at:int,low:int,lines:array<bigint>,windows:{WINDOWS}>>"


def line_hashes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A hash and the number of words of each line; white space between words doesn't matter."""
    words = [line.split() for line in text.encode().split(b"\n")]
    hashes = [xxhash.xxh3_64_intdigest(b" ".join(w)) if w else 0 for w in words]
    return np.array(hashes, np.uint64).view(np.int64), np.array([len(w) for w in words], np.int64)


def fingerprints(hashes: np.ndarray, words: np.ndarray, gram_words: int,
                 run_words: int) -> list[tuple[int, int, int, int, list[tuple[int, int, int]]]]:
    """(hash, first line, first and end line of the neighbourhood, windows) of each window minimum.

    The windows are (first line, end line, hash) of the runs that chose it. One that begins at a
    line also comes in the longer forms that hold too few words without that line, so that
    the windows inside any run of `run_words` words or more cover it to its end.
    """
    before = np.concatenate([[0], np.cumsum(words)])
    n = len(words)
    if before[-1] < run_words:
        return []
    gram_end = np.searchsorted(before, before[:-1] + gram_words)
    window_end = np.searchsorted(before, before[:-1] + run_words)
    starts = np.flatnonzero((window_end <= n) & (words > 0))
    last = np.searchsorted(gram_end, window_end[starts], side="right") - 1
    shortest = window_end[starts]
    longest = np.maximum(shortest, np.append(shortest[1:] - 1, n))
    grams: dict[int, int] = {}

    def gram(i: int) -> int:
        if i not in grams:
            grams[i] = xxhash.xxh3_64_intdigest(hashes[i:gram_end[i]].tobytes())
        return grams[i]

    chosen: dict[int, list[tuple[int, int, int]]] = {}
    for first, end, short, long in zip(*(c.tolist() for c in (starts, last, shortest, longest)), strict=True):
        inside = [i for i in range(first, end + 1) if words[i]] if end > first else [first]
        windows = chosen.setdefault(min(inside, key=lambda i: (gram(i), -i)), [])
        windows += [(first, e, xxhash.xxh3_64_intdigest(hashes[first:e].tobytes())) for e in range(short, long + 1)]
    made = []
    for i, windows in sorted(chosen.items()):
        low = max(0, int(np.searchsorted(before, before[i] - run_words, side="right")) - 1)
        high = min(n, int(np.searchsorted(before, before[gram_end[i]] + run_words)))
        made.append((gram(i), i, low, high, windows))
    return made


def _lists(sizes: list[int], values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]).astype(np.int32)), values)


def _structs(rows: list[tuple], **types: pa.DataType) -> pa.Array:
    """A struct column from rows of integers; 64-bit ones are unsigned hashes, kept bit by bit."""
    columns = zip(*rows, strict=True) if rows else ([],) * len(types)
    made = [pa.array(np.array(c, np.uint64).view(np.int64), t) for c, t in zip(columns, types.values(), strict=True)]
    return pa.StructArray.from_arrays(made, list(types))


def _marks(texts: list[str], gram_words: int, run_words: int) -> pa.Array:
    counts, found, parts = [], [], []
    for text in texts:
        hashes, words = line_hashes(text)
        marks = fingerprints(hashes, words, gram_words, run_words)
        counts.append(len(marks))
        found += marks
        parts += [hashes[low:high] for _, _, low, high, _ in marks]
    lines = _lists([len(p) for p in parts], pa.array(np.concatenate(parts) if parts else [], pa.int64()))
    windows = _lists([len(m[4]) for m in found],
                     _structs([w for m in found for w in m[4]], start=pa.int32(), end=pa.int32(), hash=pa.int64()))
    places = _structs([m[:3] for m in found], gram=pa.int64(), at=pa.int32(), low=pa.int32())
    return _lists(counts, pa.StructArray.from_arrays([*places.flatten(), lines, windows], ["gram", "at", "low", "lines", "windows"]))


def _same_from_start(a: Column, b: Column) -> Column:
    """The number of leading elements in which two arrays agree."""
    equal = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    differing = F.array_position(equal, False).cast("int")
    return F.when(differing > 0, differing - 1).otherwise(F.size(equal))


def repeated_runs(keyed: DataFrame, gram_words: int, run_words: int) -> DataFrame:
    """Rows (key, runs) of the texts with lines that also stand earlier: their [first, end) spans."""
    marks = (text_rows(keyed, lambda texts: [_marks(texts, gram_words, run_words)], MARKS, "key", "text")
             .select("key", F.explode("marks").alias("m")).select("key", "m.*").checkpoint())
    first = (marks.groupBy("gram").agg(F.min(F.struct("key", "at", "low", "lines")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("gram", "first"))
    later = marks.join(first, "gram").where(F.struct("key", "at") > F.struct("first.key", "first.at"))
    here, there = F.col("at") - F.col("low"), F.col("first.at") - F.col("first.low")
    ahead = lambda lines, i: F.slice(lines, i + 1, F.size(lines))
    back = lambda lines, i: F.reverse(F.slice(lines, F.lit(1), i))
    forth = _same_from_start(ahead(F.col("lines"), here), ahead(F.col("first.lines"), there))
    behind = _same_from_start(back(F.col("lines"), here), back(F.col("first.lines"), there))
    spans = later.select("key", "windows", (F.col("at") - behind).alias("start"), (F.col("at") + forth).alias("end"))
    outside = F.filter("windows", lambda w: (w["start"] < F.col("start")) | (w["end"] > F.col("end")))
    matched = spans.select("key", F.struct("start", "end").alias("run"), outside.alias("windows")).checkpoint()
    rest = matched.select("key", F.inline("windows"))
    first = rest.groupBy("hash").agg(F.min(F.struct("key", "start")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = rest.join(first, "hash").where(F.struct("key", "start") > F.col("first")).select("key", F.struct("start", "end").alias("run"))
    return matched.select("key", "run").union(again).groupBy("key").agg(F.collect_set("run").alias("runs"))


def without_runs(text: str, runs: list[tuple[int, int]], run_words: int) -> tuple[str, int]:
    """The text without those of the runs that hold `run_words` words, and the lines taken out."""
    lines = text.split("\n")
    before = np.cumsum([0, *(len(line.encode().split()) for line in lines)])
    repeated = np.zeros(len(lines) + 1, np.int64)
    for start, end in runs:
        if before[end] - before[start] >= run_words:
            repeated[start] += 1
            repeated[end] -= 1
    repeated = np.cumsum(repeated)[:-1] > 0
    kept = [line for line, gone in zip(lines, repeated.tolist(), strict=True) if not gone]
    return "\n".join(kept), len(lines) - len(kept)


def drop_repeated_lines(docs: DataFrame, gram_words: int = 25, run_words: int = 50, id_col: str = "doc_id",
                        text_col: str = "text", removed_col: str | None = None) -> DataFrame:
    """`docs` with every later copy of a run of lines of `run_words` words or more taken out.

    The copy in the smallest id, and there the first one, stays. A text that is wholly repeated
    becomes empty; null texts and all other columns stay as they are. Rows that agree in id and
    text count as one document and keep it alike. `removed_col` names a column to add with the
    number of lines taken out.
    """
    text = F.col(text_col)
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash"))
    runs = repeated_runs(docs.select(key.alias("key"), text.alias("text")), gram_words, run_words)

    @F.pandas_udf("text string, removed int")
    def cleaned(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        made = [(None, 0) if t is None else without_runs(t, [(r["start"], r["end"]) for r in s], run_words)
                for t, s in zip(texts, spans, strict=True)]
        return pd.DataFrame(made, columns=["text", "removed"])

    rows = docs.select(F.struct("*").alias("row"), key.alias("key")).join(runs.hint("shuffle_hash"), "key", "left")
    repeated = F.col("runs").isNotNull()
    made = rows.select("row", cleaned(F.when(repeated, F.col("row")[text_col]), "runs").alias("new"))
    columns = [F.coalesce("new.text", F.col("row")[c]).alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    return made.select(*columns, *([F.col("new.removed").alias(removed_col)] if removed_col else []))
