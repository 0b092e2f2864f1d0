"""Quality rules: counts of each text, fixed limits, and an isolation forest over the counts.

Documents that ordinary text surrounds on all sides need many random splits to be told apart;
odd ones need few. The forest is grown on half of the documents labelled good, and the path length
below which a document is rejected is set on all labelled rows of the other half.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.texts import text_rows
from quayside.operators.joins import sized_broadcast

WHITE = b" \t\n\v\f\r"
CONTINUATION = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
PUNCTUATION = b".,;:!?"
WINDOW = 5
#: The forest has so many trees, each of so many documents that no other tree has, if there are enough.
TREES, TREE_ROWS = 100, 256
#: So many forests are grown, as random splits turn out better or worse; the one that tells most bad rows apart is kept.
FORESTS = 5
#: Path lengths are told apart in steps of one part in so many when the threshold is set.
STEPS = 1024
#: Labels are broadcast up to so many rows.
MAX_LABELS = 1_000_000
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words in windows of five that the text holds twice or more, the first copy included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    codes, width = ids[:n], len(numbers)
    for k in range(1, WINDOW):
        if int(codes.max() + 1) * width >= 1 << 62:
            codes = np.unique(codes, return_inverse=True)[1].astype(np.int64)
        codes = codes * width + ids[k:n + k]
    order = np.argsort(codes, kind="stable")
    same = np.diff(codes[order]) == 0
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, np.flatnonzero(twice), 1)
    np.add.at(edges, np.flatnonzero(twice) + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: str) -> tuple[list[int], list[float]]:
    """The five counts, and the shares that the forest looks at, none of which grows with length."""
    raw = text.encode()
    words = raw.split()
    seen: set[bytes] = set()
    lines = dup_lines = 0
    for line in raw.split(b"\n"):
        if line.strip():
            lines += 1
            dup_lines += line in seen
            seen.add(line)
    chars = len(raw.translate(None, WHITE + CONTINUATION))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    repeats = repeated_words(words)
    of = lambda part, whole: part / whole if whole else 0.0
    # Distinct words fall off with length; the root keeps ordinary texts of all lengths together.
    variety = of(len(set(words)), math.sqrt(len(words))) if len(words) > 100 else 10 * of(len(set(words)), len(words))
    shares = [of(symbols, chars), of(len(raw) - len(raw.translate(None, CAPITALS)), chars), of(chars, len(words)),
              of(len(raw) - len(raw.translate(None, PUNCTUATION)), len(words)), of(dup_lines, lines),
              of(repeats, len(words)), min(variety, 10.0)]
    return [len(words), chars, symbols, dup_lines, repeats], shares


@dataclass
class Forest:
    """Random trees in arrays of one row per tree; leaves point to themselves."""

    feature: np.ndarray
    split: np.ndarray
    left: np.ndarray
    right: np.ndarray
    length: np.ndarray
    depth: int

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """The mean number of splits that tell each row apart."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for t in range(len(self.feature)):
            node = np.zeros(len(rows), np.int32)
            for _ in range(self.depth):
                node = np.where(rows[every, self.feature[t, node]] < self.split[t, node], self.left[t, node], self.right[t, node])
            total += self.length[t, node]
        return total / max(1, len(self.feature))


def _expected(n: int) -> float:
    """Splits that an unsuccessful search in a random tree of n rows takes."""
    return 0.0 if n < 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def grow_forest(rows: np.ndarray, spread: np.ndarray, trees: int = TREES, sample: int = TREE_ROWS, seed: int = 7) -> Forest:
    """Isolation trees over parts of `rows`, which come in random order, split at random between the extremes.

    The cut is drawn a little beyond the range of a part, by a share of `spread`, the range of all good
    documents, so that values no good document has end in a branch of their own.
    """
    rng = np.random.default_rng(seed)
    size = min(sample, len(rows))
    depth = max(1, math.ceil(math.log2(max(2, size))))
    nodes = 2 ** (depth + 1)
    arrays = [np.zeros((trees, nodes), kind) for kind in (np.int32, float, np.int32, np.int32, float)]
    feature, split, left, right, length = arrays
    for t in range(trees):
        own = slice(t * size, (t + 1) * size) if len(rows) >= trees * size else rng.choice(len(rows), size, replace=False)
        todo, free = [(0, rows[own], 0)], 1
        while todo:
            node, part, level = todo.pop()
            left[t, node] = right[t, node] = node
            if level == depth or len(part) <= 1:
                length[t, node] = level + _expected(len(part))
                continue
            f = int(rng.integers(rows.shape[1]))
            low, high = part[:, f].min() - 0.3 * spread[f], part[:, f].max() + 0.3 * spread[f]
            feature[t, node], split[t, node] = f, rng.uniform(low, high)
            below = part[:, f] < split[t, node]
            left[t, node], right[t, node] = free, free + 1
            todo += [(free, part[below], level + 1), (free + 1, part[~below], level + 1)]
            free += 2
    return Forest(*arrays, depth)


def choose_threshold(cuts: np.ndarray, good: np.ndarray, bad: np.ndarray, most_lost: float) -> tuple[float, float]:
    """The path length under which most bad rows fall, with at most `most_lost` of the good ones, after what it gains.

    `good` and `bad` count the rows at each of the ascending path lengths `cuts`.
    """
    if not good.sum() or not bad.sum():
        return 0.0, -1.0
    bad_below, good_below = ((np.cumsum(n) - n) / n.sum() for n in (bad, good))
    gain = np.where(good_below <= most_lost, bad_below - good_below, -1)
    return (float(gain.max()), float(cuts[int(gain.argmax())])) if gain.max() > 0 else (0.0, -1.0)


def labelled_sample(labels: DataFrame, id_col: str, columns: list[str], most: int) -> DataFrame:
    """About `most` rows of `labels` (all, if fewer), the same ones in every run; one per id."""
    rows = labels.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(*(F.max(c).alias(c) for c in columns))
    share = min(1.0, most / max(1, labels.count()))
    return rows.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000))


def fit_forest(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
               most_lost: float = 0.01) -> tuple[Forest | None, float]:
    """A forest of good documents and the path length under which a document is rejected.

    All labelled documents count: half of them for the forest and its ranges, half for the threshold,
    under which at most `most_lost` of the good ones may fall. Without good and bad labels nothing is rejected.
    """
    marked = labels.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias(label_col)).where(F.col(label_col).isNotNull())
    known = docs.select(id_col, text_col).join(sized_broadcast(marked, MAX_LABELS), id_col).select(
        F.struct(id_col, label_col).alias("key"), text_col)
    seen = text_rows(known, lambda texts: [[text_counts(t)[1] for t in texts]], "shares array<double>", "key", text_col).select(
        (F.col(f"key.{label_col}") == 1).alias("good"), "shares", F.xxhash64(f"key.{id_col}").alias("order")).checkpoint()
    fit = seen.where("good AND order % 2 = 0")
    rows = fit.orderBy("order", "shares").limit(TREES * TREE_ROWS).collect()
    if len(rows) < 2:
        return None, -1.0
    shares = np.array([r["shares"] for r in rows], float)
    ranges = fit.agg(*(F.max(F.col("shares")[k]) - F.min(F.col("shares")[k]) for k in range(shares.shape[1]))).first()
    forests = [grow_forest(shares, np.array(ranges, float) + 1e-3, seed=seed) for seed in range(FORESTS)]

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.array(batch.column(1).to_pylist(), float).reshape(batch.num_rows, shares.shape[1])
            for k, forest in enumerate(forests):
                steps = np.floor(forest.path_lengths(made) * STEPS) / STEPS
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(made), k, np.int32)), batch.column(0), pa.array(steps)], names=["forest", "good", "length"])

    lengths_seen = seen.where("order % 2 != 0").select("good", "shares").mapInArrow(lengths, "forest int, good boolean, length double")
    counted = lengths_seen.groupBy("forest", "length").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).orderBy("forest", "length").collect()
    table = np.array(counted, float).reshape(-1, 4)
    found = [choose_threshold(*table[table[:, 0] == k, 1:].T, most_lost) for k in range(FORESTS)]
    best = max(range(FORESTS), key=lambda k: found[k][0])
    return forests[best], found[best][1]


def judge(docs: DataFrame, forest: Forest | None, threshold: float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, counts, path_length, base_failed, kept).

    base_failed: under ten words, or over a fifth of the words in repeated windows. kept: neither
    that nor a path length under the threshold. An empty or null text has no words and fails.
    """
    def count(texts: list[str]) -> list:
        made = [text_counts(t) for t in texts]
        lengths = forest.path_lengths(np.array([m[1] for m in made])) if forest and made else np.zeros(len(made))
        return [*([m[0][k] for m in made] for k in range(len(COUNTS))), lengths]

    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (text_rows(docs, count, f"{', '.join(f'{c} bigint' for c in COUNTS)}, path_length double", id_col, text_col)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("path_length") >= F.lit(threshold))))


def quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The verdict on each of `docs` (doc_id, text), learned from `labels` (doc_id, quality)."""
    return judge(docs, *fit_forest(docs, labels))


def keep_good(docs: DataFrame, labels: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of `docs` that pass, with all their columns."""
    whole = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return judge(whole, *fit_forest(docs, labels, text_col=text_col), "row").where("kept").select("row.*")
