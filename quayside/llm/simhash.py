"""Near-duplicate documents by SimHash fingerprints, found through the anchors of a covering code.

The 31-bit Hamming code is perfect: every 31-bit word lies within one bit of exactly one code word
(its home anchor). Each 64-bit fingerprint is read as two 31-bit halves; of two fingerprints that
differ in at most three bits, one half differs in at most one. The home anchor of one is then
within two bits of the other, so a fingerprint visits all anchors at that distance (at most 16 a
half) and is compared there with the fingerprints at home.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.components import connected_components
from quayside.llm.texts import text_rows
from quayside.session import new_run_dir

HALF = 31
SEED = 42
#: Shingles counted at once, which bounds the memory a very long text takes.
BLOCK = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text, as a signed 64-bit integer; 0 for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        stop = min(n, start + BLOCK)
        grams = zip(*(words[start + k:stop + k] for k in range(shingle_words)), strict=True) if len(words) >= shingle_words else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(gram), SEED) for gram in grams], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, fingerprint): words are cut at ASCII white space, A-Z are lower-cased."""
    return text_rows(docs, lambda texts: [[fingerprint(t, shingle_words) for t in texts]], "fingerprint bigint", id_col, text_col)


def _syndrome(word: Column) -> Column:
    """0 for a code word, else the position (from 1) of the bit that leads to the home anchor."""
    masks = [sum(1 << (i - 1) for i in range(1, HALF + 1) if i >> k & 1) for k in range(5)]
    return sum((F.shiftleft(F.bit_count(word.bitwiseAND(F.lit(m))) % 2, k) for k, m in enumerate(masks)), F.lit(0))


def _flip(word: Column, position: Column) -> Column:
    return word.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), (position - 1).cast("int")))


def linked_fingerprints(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs (a, b) of the column `fingerprint` that differ in 1 to `max_bits` bits (3 at most)."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the anchors cover distances of 0 to 3 bits")
    low = (1 << HALF) - 1
    halves = F.explode(F.array(*(F.struct(F.lit(k).alias("half"), F.shiftrightunsigned("fingerprint", 32 * k).bitwiseAND(F.lit(low)).alias("word")) for k in (0, 1))))
    words = (distinct.select("fingerprint", halves.alias("h")).select("fingerprint", "h.half", "h.word")
             .withColumn("s", _syndrome(F.col("word"))))
    home = F.when(F.col("s") == 0, F.col("word")).otherwise(_flip(F.col("word"), F.col("s")))
    pairs = F.transform(
        F.filter(F.sequence(F.lit(1), F.lit(HALF)), lambda i: i < i.bitwiseXOR(F.col("s"))),
        lambda i: _flip(_flip(F.col("word"), i), i.bitwiseXOR(F.col("s"))))
    at_home = words.select("half", home.alias("anchor"), F.col("fingerprint").alias("a"))
    visitors = words.select("half", F.explode(F.concat(F.array(home), pairs)).alias("anchor"), F.col("fingerprint").alias("b"))
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return at_home.join(visitors, ["half", "anchor"]).where((F.col("a") < F.col("b")) & (differing <= max_bits)).select("a", "b")


def _components(rows: DataFrame, max_bits: int, id_col: str) -> DataFrame:
    """Rows (fingerprint, component_id): the smallest id reachable from each fingerprint over linked ones."""
    classes = rows.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")).checkpoint()
    groups = connected_components(linked_fingerprints(classes, max_bits))
    named = (groups.join(classes, groups["node"] == classes["fingerprint"])
             .select("node", "component", "first_id"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = named.join(smallest, "component").select(F.col("node").alias("fingerprint"), "component_id")
    return (classes.join(linked, "fingerprint", "left")
            .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, fingerprint, component_id): the smallest id reachable over linked fingerprints.

    Texts with equal fingerprints are linked, texts without words (null ones too) among them.
    Copies are grouped before anything is compared, so a group of any size costs one comparison.
    Rows without an id get a component but never name one, unless none of their group has an id.
    """
    rows = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    return rows.join(_components(rows, max_bits, id_col), "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near-copies: that with the smallest id, or any one of those that share it.

    Rows without an id come after all others, so one of them stays only if none of its group has an id.
    """
    # Written before use, so that every later read finds the same number on the same row.
    path = new_run_dir(docs.sparkSession, "numbered")
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("number")).write.parquet(path)
    numbered = docs.sparkSession.read.parquet(path)
    doc_id = F.col("doc")[id_col]
    order = F.struct(doc_id.isNull().alias("last"), doc_id.alias("id"), "number")
    rows = fingerprints(numbered.select(order.alias("order"), F.col("doc")[text_col].alias("text")), shingle_words, "order", "text").checkpoint()
    kept = _components(rows, max_bits, "order").select("component_id.number").distinct()
    return numbered.join(kept.hint("shuffle_hash"), "number", "left_semi").select(*(F.col("doc")[c].alias(c) for c in docs.columns))
