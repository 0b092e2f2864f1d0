"""Finding and masking personal data: e-mail addresses, IP addresses, card and phone numbers.

Plain rules find each kind in its usual form, with checksums and limits. Wider generators propose
further spans, overlapping ones too: numbers without a leading plus or with other separators,
addresses with "(at)" and "(dot)". Boosted trees judge those by format and context. They learn from
the proposals that fall on a span the rules have settled, of the same kind or of another one, and
from those that fail the check of their own kind or hold a date. Everything runs in Spark's own
expressions; only counts of feature cells, whose number is bounded, reach the driver.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Written with possessive loops, so that no text makes them search twice.
USUAL = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WIDER = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@| ?[\[(]at[\])] ?)[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++",
    "card": r"(?<![0-9])[0-9](?:[ .-]{0,2}[0-9]){11,18}+(?![0-9])",
    "phone": r"(?<![0-9])\(?[0-9](?:[ ().-]{0,3}[0-9]){6,14}+(?![0-9])",
}
#: Dates and times have as many digits as phone numbers.
DATE = r"(?<![0-9])(?:(?:19|20)[0-9]{2}([ ./-])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([./-])[0-3]?[0-9]\2(?:19|20)[0-9]{2})(?![0-9])"
PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
SPAN = "array<struct<start:int,kind:int,end:int,found:string,before:string,after:string>>"
FEATURES = ("kind", "digits", "groups", "brackets", "hyphens", "dots", "checksum", "before", "after")
TREES, RATE = 12, 0.5


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """All matches with their positions in characters and the characters beside them."""
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    parts = F.split(text, pattern, -1)
    pieces = F.arrays_zip(F.slice(parts, F.lit(1), F.size(found)).alias("gap"), found.alias("found"), F.slice(parts, F.lit(2), F.size(found)).alias("rest"))

    def add(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.char_length(piece["gap"])
        end = start + F.char_length(piece["found"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), piece["found"].alias("found"),
                        F.right(piece["gap"], F.lit(1)).alias("before"), F.left(piece["rest"], F.lit(1)).alias("after"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(pieces, start, add, lambda r: r["spans"])).otherwise(F.array().cast(SPAN))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the last digit is the checksum of the others."""
    doubled = lambda v, i: F.when(i % 2 == 0, v).otherwise(2 * v - F.when(v > 4, 9).otherwise(0))
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: doubled(F.coalesce(c.try_cast("int"), F.lit(0)), i))
    return F.aggregate(values, F.lit(0), lambda a, v: a + v) % 10 == 0


def _holds(span: Column) -> Column:
    """Whether a span passes the check of its kind."""
    digits = _digits(span["found"])
    n = F.char_length(digits)
    return (F.when(span["kind"] == 1, span["found"].rlike(f"^{PART}(?:\\.{PART}){{3}}$"))
            .when(span["kind"] == 2, F.when(n.between(12, 19), _luhn(digits)).otherwise(False))
            .when(span["kind"] == 3, n.between(9, 15)).otherwise(True))


def _all(text: Column, patterns: dict[str, str]) -> Column:
    return F.concat(*(_spans(text, p, KINDS.index(k)) for k, p in patterns.items()))


def _features(span: Column) -> Column:
    """Format and context of a proposal as small numbers, in the order of FEATURES."""
    found, digits = span["found"], _digits(span["found"])
    n = F.char_length(digits)
    count = lambda pattern, most: F.least(F.regexp_count(found, F.lit(pattern)), F.lit(most))
    beside = lambda c: F.when(c.rlike(r"^[\p{L}0-9_]"), 2).when(c.rlike(r"^[\s+]?$"), 0).otherwise(1)
    return F.array(span["kind"], F.least(n, F.lit(20)), count("[0-9]+", 6), count(r"\(", 1), count("-", 3), count(r"\.", 4),
                   F.when(n.between(12, 19), _luhn(digits)).otherwise(False).cast("int"), beside(span["before"]), beside(span["after"]))


def _with_spans(docs: DataFrame, text: Column) -> DataFrame:
    """Adds the settled (`base`) and the proposed spans (`wider`); texts without @, digit or "at" have none."""
    may_hold = text.rlike(r"[0-9@]|[\[(]at[\])]")
    rows = docs.withColumns({"usual": F.when(may_hold, _all(text, USUAL)), "wider": F.when(may_hold, _all(text, WIDER))})
    return rows.withColumn("base", F.filter("usual", _holds))


def _possible(proposal: Column) -> Column:
    """Whether nothing in the proposal itself rules it out. A rule's failed match beside or across it says nothing."""
    return _holds(proposal) & ((proposal["kind"] == 0) | ~proposal["found"].rlike(DATE))


def _touches(spans: str, other: Column, also=lambda s: F.lit(True)) -> Column:
    return F.exists(spans, lambda s: (s["start"] < other["end"]) & (other["start"] < s["end"]) & also(s))


def feature_cells(rows: DataFrame) -> DataFrame:
    """How many settled proposals each combination of features has, and how many are right.

    A phone number after a plus counts once more without its country code, as it is written at home.
    """
    at_home = lambda s: s.withField("found", F.regexp_replace(s["found"], "^[0-9]+[ .-]*", "")).withField("before", F.lit(" "))
    abroad = F.filter("wider", lambda s: (s["kind"] == 3) & (s["before"] == "+"))
    each = rows.select("base", F.explode(F.concat("wider", F.filter(F.transform(abroad, at_home), _possible))).alias("s"))
    same = _touches("base", F.col("s"), lambda b: b["kind"] == F.col("s.kind"))
    inside_code = F.col("s.before").rlike(r"^\p{L}") | F.col("s.after").rlike(r"^\p{L}")
    label = F.when(same, 1).when(_touches("base", F.col("s")) | ~_possible(F.col("s")) | inside_code, 0)
    return (each.select(_features(F.col("s")).alias("cell"), label.alias("right")).where("right is not null")
            .groupBy("cell").agg(F.count("*").alias("n"), F.sum("right").alias("right")))


def _grow(x: np.ndarray, weight: np.ndarray, gradient: np.ndarray, depth: int):
    """A regression tree on weighted cells: a number, or (feature, limit, tree up to it, tree above)."""
    best = None
    value = gradient.sum() / (weight.sum() + 1.0)
    if depth:
        for f in range(x.shape[1]):
            for limit in np.unique(x[:, f])[:-1]:
                low = x[:, f] <= limit
                gain = sum(gradient[s].sum() ** 2 / (weight[s].sum() + 1.0) for s in (low, ~low))
                if best is None or gain > best[0] + 1e-9:
                    best = (gain, f, int(limit), low)
    if best is None or best[0] <= gradient.sum() ** 2 / (weight.sum() + 1.0) + 1e-6:
        return float(value)
    _, f, limit, low = best
    return f, limit, _grow(x[low], weight[low], gradient[low], depth - 1), _grow(x[~low], weight[~low], gradient[~low], depth - 1)


def _tree_value(tree, x):
    """The tree's value for an array column, or for the rows of a matrix."""
    if isinstance(tree, float):
        return F.lit(tree) if isinstance(x, Column) else np.full(len(x), tree)
    f, limit, low, high = tree
    if isinstance(x, Column):
        return F.when(x[f] <= limit, _tree_value(low, x)).otherwise(_tree_value(high, x))
    return np.where(x[:, f] <= limit, _tree_value(low, x), _tree_value(high, x))


def boost(x: np.ndarray, n: np.ndarray, right: np.ndarray, precision: float) -> tuple[list, dict[int, float]]:
    """Boosted trees for the chance that a proposal is right, and for each kind the least score to accept.

    A kind's limit is the smallest score above which `precision` of the settled proposals are right.
    """
    trees, score = [], np.zeros(len(x))
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-score))
        tree = _grow(x, n * p * (1 - p), right - n * p, 3)
        trees.append(tree)
        score += RATE * _tree_value(tree, x)
    limits = {}
    for kind in range(len(KINDS)):
        own = np.flatnonzero(x[:, 0] == kind)
        for cut in np.unique(score[own]):
            above = own[score[own] >= cut]
            if right[above].sum() >= precision * n[above].sum():
                limits[kind] = float(cut)
                break
    return trees, limits


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", precision: float = 0.98) -> DataFrame:
    """Rows (id, text, base, added): arrays of spans (start, kind, end), ends exclusive, in characters.

    `base` holds what the rules settle, `added` what the trees accept beside it; `kind` is an index
    of KINDS. Both are sorted by start, then kind. A null or empty text has no spans.
    """
    rows = _with_spans(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), F.col("text"))
    cells = rows.where(F.size("wider") > 0).transform(feature_cells).orderBy("cell").collect()
    added = F.array().cast(SPAN)
    if sum(r["right"] for r in cells):
        trees, limits = boost(np.array([r["cell"] for r in cells]), np.array([r["n"] for r in cells], float),
                              np.array([r["right"] for r in cells], float), precision)

        def accepted(proposal: Column) -> Column:
            s, x = proposal["s"], proposal["x"]
            score = reduce(lambda a, t: a + RATE * _tree_value(t, x), trees, F.lit(0.0))
            least = reduce(lambda c, k: c.when(s["kind"] == k, limits[k]), limits, F.when(F.lit(False), 0.0))
            return _possible(s) & ~_touches("base", s) & (x[7] < 2) & (x[8] < 2) & F.coalesce(score >= least - 1e-9, F.lit(False))

        proposals = F.transform("wider", lambda s: F.struct(s.alias("s"), _features(s).alias("x")))
        added = F.transform(F.filter(proposals, accepted), lambda r: r["s"])
    bare = lambda spans: F.coalesce(F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))),
                                    F.array().cast("array<struct<start:int,kind:int,end:int>>"))
    return rows.select(F.col("id").alias(id_col), F.col("text").alias(text_col), bare(F.col("base")).alias("base"), bare(added).alias("added"))


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with every span of personal data in the text replaced by its kind, as in [EMAIL].

    Overlapping spans are masked from the first start to the last end. Other columns stay.
    """
    whole = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    found = find_personal_data(whole, "row", "text")

    def mask(so_far: Column, s: Column) -> Column:
        name = F.element_at(F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS)), s["kind"] + 1)
        gap = F.substring(F.col("text"), so_far["at"] + 1, F.greatest(s["start"] - so_far["at"], F.lit(0)))
        new = F.when(s["start"] < so_far["at"], so_far["made"]).otherwise(F.concat(so_far["made"], gap, name))
        return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"), new.alias("made"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("made"))
    masked = F.aggregate(F.array_sort(F.concat("base", "added")), start, mask,
                         lambda r: F.concat(r["made"], F.substring(F.col("text"), r["at"] + 1, F.char_length("text"))))
    new = F.when(F.size("base") + F.size("added") > 0, masked).otherwise(F.col("text"))
    return found.select(*(new.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
