"""Packing documents into as few training sequences as possible, by minimum bin slack.

Each sequence starts with the longest piece left. A bitset of the sums that the other lengths left
can reach then tells the fullest way to fill the rest. Only the number of pieces of each length
matters for this, and the same choice returns while they last, so sequences are planned in runs of
equal ones. The plan is short and covers all documents at once, however many there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.numbering import number_rows
from quayside.llm.texts import text_rows
from quayside.llm.tokens import ByteEncoder, once, tokenizer_path


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """The lengths, longest first, whose sum comes closest to `room`; each is used `counts` times at most."""
    reached, trail = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            trail.append((length, reached))
            reached |= (reached << length) & ((2 << room) - 1)
            if reached >> room or reached == trail[-1][1]:
                break
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, []
    for length, before in reversed(trail):
        if not before >> total & 1:  # only this piece made the sum reachable
            chosen.append(length)
            total -= length
    return chosen[::-1]


def plan_sequences(counts: dict[int, int], window: int) -> list[tuple[list[int], int]]:
    """(lengths, repeats): what the sequences hold, until every piece has its place."""
    left, plan = {n: c for n, c in counts.items() if c}, []
    while left:
        first = max(left)
        left[first] -= 1
        held = [first, *fullest({n: c for n, c in left.items() if c}, window - first)]
        left[first] += 1
        lengths, times = np.unique(held, return_counts=True)
        repeats = min(left[n] // t for n, t in zip(lengths.tolist(), times.tolist()))
        plan.append((held, repeats))
        for n, t in zip(lengths.tolist(), times.tolist()):
            left[n] -= t * repeats
            if not left[n]:
                del left[n]
    return plan


def cut_documents(docs: DataFrame, window: int = 2048, end_id: int = 0, tokenizer_file: str | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, piece, start, length, ids): each document's tokens and `end_id`, in pieces of at most `window`.

    Only the first piece of a document may be shorter than the window. `ids` holds little-endian
    unsigned 32-bit numbers. An empty or null text has one token.
    """
    path, end = tokenizer_file or tokenizer_path("byte_bpe_50k.json"), np.array([end_id], "<u4").tobytes()
    tokens = text_rows(docs, lambda texts: [[once(ByteEncoder, path).encode(t) + end for t in texts]], "ids binary", id_col, text_col)
    size = F.octet_length("ids") / 4
    first = ((size - 1) % window + 1).cast("int")

    def piece(number):
        start = F.greatest(F.lit(0), first + (number - 1) * window)
        length = F.when(number == 0, first).otherwise(window)
        return F.struct(number.alias("piece"), start.cast("bigint").alias("start"), length.cast("bigint").alias("length"),
                        F.substring("ids", 4 * start + 1, 4 * length).alias("ids"))

    return tokens.select(id_col, F.inline(F.transform(F.sequence(F.lit(0), F.ceil(size / window).cast("int") - 1), piece)))


def fill_sequences(pieces: DataFrame, window: int = 2048, length_col: str = "length") -> DataFrame:
    """The rows with `sequence_id` and `offset`: where each piece lies in a sequence of at most `window`.

    Lengths must lie from 1 to `window`. Input columns named like a result are replaced. Pieces of
    equal length are interchangeable: each takes the place that its number among them has in the plan.
    """
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    counts = {r[0]: r[1] for r in pieces.groupBy(length_col).count().collect()}  # at most `window` rows
    spans, used, sequence = [], dict.fromkeys(counts, 0), 0
    for held, repeats in plan_sequences(counts, window):
        for length in sorted(set(held)):
            times = held.count(length)
            spans.append((length, used[length], times, sequence, sum(n for n in held if n > length)))
            used[length] += times * repeats
        sequence += repeats
    lengths, starts, times, sequences, offsets = np.array(sorted(spans), np.int64).reshape(-1, 5).T
    first = 1 << 50  # more than there are pieces of one length

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        span = np.searchsorted(lengths * first + starts, length * first + number, "right") - 1
        sequence, turn = np.divmod(number - starts[span], times[span])
        return pd.DataFrame({"sequence_id": sequences[span] + sequence, "offset": offsets[span] + turn * length})

    numbered = number_rows(pieces, length_col)
    return numbered.withColumn("_place", place(length_col, "position")).select(*pieces.columns, "_place.*")
