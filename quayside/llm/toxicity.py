"""Toxicity by a weighted finite-state grammar over clauses.

A first transducer turns words into symbols: attacks (with a weight), targets, negations, reported
speech and clause ends. Two more read the symbols of a clause: one tells whether an attack is
meant, denied or only quoted, the other whether somebody is addressed. A document is judged by the
weight of its matched clauses of each kind. The attack words and the weight of each kind are
learned from labelled rows.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.quality import labelled_sample
from quayside.llm.texts import Memo, text_rows

NONE, ATTACK, THREAT, TARGET, DENIAL, REPORT = range(6)

# Closed word classes in English, German, French and Spanish.
TARGETS = """you your yours yourself he him she her they them du dich dir dein deine ihr euch
tu toi ton ta vous votre tú ti usted ustedes vosotros""".split()
DENIALS = """not no never without isn't aren't wasn't don't nicht kein keine nie niemals ohne
pas jamais sans aucun nunca jamás sin tampoco""".split()
REPORTS = """said says wrote writes quoted called reported claimed according sagte schrieb zitierte
nannte laut dit écrit cité selon appelé dijo escribió citó según llamó""".split()
THREATS = """kill murder shoot stab strangle töten umbringen erschießen tuer assassiner égorger
matar asesinar degollar""".split()

#: Reads denials and reports: (state, symbol) to the next state; any other symbol changes nothing.
STANCE = {("meant", DENIAL): "denied", ("meant", REPORT): "quoted", ("denied", REPORT): "quoted", ("denied", ATTACK): "meant"}
#: Reads targets, before or after the attack.
AIM = {("open", TARGET): "aimed"}
KINDS = [(stance, aim) for stance in ("meant", "denied", "quoted") for aim in ("open", "aimed")]
FEATURES = len(KINDS) + 2
#: A stem must be so many times more frequent in toxic texts than in clean ones.
EXCESS = 3
STEMS = (4, 5, 6, 7)
CLAUSE_ENDS = (".", "!", "?", ";", ":", "…")


def letters(word: str) -> str:
    return word if word.isalpha() else "".join(c for c in word if c.isalpha() or c == "'").strip("'")


def stems(word: str) -> list[str]:
    """The beginnings of a word that may stand for it in the lexicon, and the whole word."""
    return [*(word[:k] for k in STEMS if len(word) > k), word + "$"]


class Grammar:
    """The composed transducers, for a lexicon of attack stems and their weights."""

    def __init__(self, lexicon: dict[str, float]):
        closed = {w: s for words, s in ((TARGETS, TARGET), (DENIALS, DENIAL), (REPORTS, REPORT), (THREATS, THREAT)) for w in words}

        def symbol(raw: str) -> tuple[int, float, bool]:
            word = letters(raw)
            weight = max((lexicon[s] for s in stems(word) if s in lexicon), default=0.0) if word else 0.0
            return (ATTACK if weight else closed.get(word, NONE)), weight, raw.endswith(CLAUSE_ENDS)

        self.symbols = Memo(symbol, 400_000)

    def match(self, text: str) -> list[float]:
        """The summed weight of the attacks of each kind, aimed threats, and the strongest attack."""
        found = [0.0] * FEATURES
        words = text.lower().split()
        if not any(self.symbols[w][0] in (ATTACK, THREAT) for w in set(words)):
            return found
        stance, aim, attacks, threats = "meant", "open", [], 0
        for i, word in enumerate(words, 1):
            symbol, weight, ends = self.symbols[word]
            if symbol == ATTACK:
                attacks.append((stance, weight))
            threats += symbol == THREAT and stance == "meant"
            stance, aim = STANCE.get((stance, symbol), stance), AIM.get((aim, symbol), aim)
            if ends or i == len(words):
                for held, weight in attacks:
                    k = KINDS.index((held, aim))
                    found[k] += weight
                    found[-1] = max(found[-1], weight)
                found[-2] += threats and aim == "aimed"
                stance, aim, attacks, threats = "meant", "open", [], 0
        return found


def choose_stems(held: dict[str, tuple[int, list[int]]], toxic: int, clean: int) -> dict[str, float]:
    """Few stems that together mark the toxic documents: greedily, each must explain new ones.

    `held` has for each stem the number of clean documents and the numbers of the toxic ones with
    it. Words that merely came along in copies of a toxic text explain nothing new and stay out.
    """
    with_stem = defaultdict(list)
    for stem, (_, docs) in held.items():
        for doc in docs:
            with_stem[doc].append(stem)
    gain = {stem: len(docs) for stem, (_, docs) in held.items()}
    least, chosen, covered = max(3, toxic // 200), {}, set()
    cost = {stem: EXCESS * n * toxic / max(1, clean) for stem, (n, _) in held.items()}
    while gain:
        best = max(gain, key=lambda s: (gain[s] - cost[s], -len(s), s))
        if gain[best] - cost[best] < least:
            break
        clean_with, docs = held[best]
        chosen[best] = math.log((len(docs) + 0.5) / (toxic + 1)) - math.log((clean_with + 0.5) / (clean + 1))
        for doc in set(docs) - covered:
            covered.add(doc)
            for stem in with_stem[doc]:
                if stem in gain:
                    gain[stem] -= 1
        gain = {s: n for s, n in gain.items() if n - cost[s] >= least}
    return chosen


def fit_logistic(rows: np.ndarray, toxic: np.ndarray, penalty: float = 0.05, steps: int = 60) -> np.ndarray:
    """Weights of a regularised logistic regression by Newton's method; the first is the constant."""
    x = np.column_stack([np.ones(len(rows)), rows])
    w = np.zeros(x.shape[1])
    keep = np.diag([1e-3, *[penalty] * rows.shape[1]])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + keep, x.T @ (toxic - p) - keep @ w)
        w += np.clip(step, -2, 2)
    return w


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "toxic", max_labelled: int = 8000) -> DataFrame:
    """Rows (id, score): how likely each whole text is to be labelled toxic, from 0 to 1.

    The lexicon and the weights are learned from about `max_labelled` of the labelled rows. Without
    toxic and clean ones among them, every text scores the share of toxic labels (0 with none). An
    empty or null text scores as one without any match.
    """
    sample = labelled_sample(labels.where(F.col(label_col).isNotNull()), id_col, [label_col], max_labelled)
    known = docs.select(id_col, text_col).join(F.broadcast(sample), id_col).select(
        F.struct(F.monotonically_increasing_id().alias("n"), F.col(label_col).alias("toxic")).alias("key"), text_col)

    def stems_of(texts: list[str]) -> list:
        return [[sorted({s for w in {letters(w) for w in t.lower().split()} if w for s in stems(w)}) for t in texts]]

    held = text_rows(known, stems_of, "stems array<string>", "key", text_col).checkpoint()
    count = {bool(r["toxic"]): r["n"] for r in held.groupBy((F.col("key.toxic") == 1).alias("toxic")).agg(F.count("*").alias("n")).collect()}
    toxic, clean = count.get(True, 0), count.get(False, 0)
    is_toxic = F.col("toxic") == 1
    marks = (held.select("key.*", F.explode("stems").alias("stem")).groupBy("stem")
             .agg(F.count_if(~is_toxic).alias("clean"), F.collect_list(F.when(is_toxic, F.col("n"))).alias("docs"))
             .where((F.size("docs") >= 3) & (F.size("docs") > F.col("clean") * (EXCESS * toxic / max(1, clean)))))
    lexicon = choose_stems({r["stem"]: (r["clean"], r["docs"]) for r in marks.collect()}, toxic, clean)

    def matches(texts: list[str]) -> list:
        grammar = Grammar(lexicon)
        return [[grammar.match(t) for t in texts]]

    seen = text_rows(known, matches, "found array<double>", "key", text_col).select("key.toxic", "found").collect()
    weights = np.zeros(FEATURES + 1)
    weights[0] = math.log((toxic + 1e-9) / (clean + 1e-9)) if toxic else -30.0
    if toxic and clean:
        weights = fit_logistic(np.array([r[1] for r in seen]), np.array([r[0] == 1 for r in seen], float))

    def scores(texts: list[str]) -> list:
        grammar = Grammar(lexicon)
        found = np.array([grammar.match(t) for t in texts]).reshape(len(texts), FEATURES)
        return [1 / (1 + np.exp(-np.clip(weights[0] + found @ weights[1:], -30, 30)))]

    return text_rows(docs, scores, "score double", id_col, text_col)


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: the checksum of its id as text, modulo `folds`; 1 without an id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds, F.lit(1))
