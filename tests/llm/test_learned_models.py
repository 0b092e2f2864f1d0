"""Toxicity, quality, class model and personal data on rows the tests build, and the whole pipeline."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from quayside.llm import brown, personal, quality, toxicity

WORDS = [a + b for a in ("ha", "lo", "mi", "ter", "von") for b in ("ken", "sal", "rit", "ba", "dum", "fe")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + ("." if rng.random() < 0.1 else "") for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: every fifth holds an invented insult, every seventh is symbol junk."""
    rng = random.Random(4)
    rows = []
    for i in range(420):
        text = prose(rng, rng.randrange(30, 90))
        toxic, junk = i % 5 == 0, i % 7 == 0
        text = f"{text} you {rng.choice(['zorgul', 'zorgulix', 'plaffo'])}. {prose(rng, 20)}" if toxic else text
        text = text.replace(" ", "%%% ") if junk else text
        rows.append((i, text, int(toxic), int(not junk)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, quality int").cache()


def test_toxicity_is_found_in_held_out_rows(spark, labelled):
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, "x" * 50_000)], "doc_id bigint, text string")
    docs, labels = labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic")
    scores = {r.doc_id: r.score for r in toxicity.toxicity(docs.union(odd), labels.where("doc_id % 3 != 0")).collect()}
    assert all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(0, 420, 3))
    assert max(scores[i] for i in (1000, 1001, 1002)) < 0.5
    assert max(r.score for r in toxicity.toxicity(docs.limit(3), labels.limit(0)).collect()) < 1e-6


def test_grammar_tells_meant_from_denied_and_quoted_attacks():
    grammar = toxicity.Grammar({"plaffo$": 2.0})
    kinds = dict(zip(toxicity.KINDS, range(6)))
    found = lambda text: {k for k, i in kinds.items() if grammar.match(text)[i]}
    assert found("What a plaffo!") == {("meant", "open")}
    assert found("you are a plaffo") == {("meant", "aimed")}
    assert found("He is not a Plaffo. Fine") == {("denied", "aimed")}
    assert found("somebody said plaffo") == {("quoted", "open")}
    assert found("you. A plaffo") == {("meant", "open")}


def test_quality_rejects_junk_and_keeps_clean_documents(spark, labelled):
    kept = {r.doc_id for r in quality.keep_good(labelled, labelled.select("doc_id", "quality")).collect()}
    clean = {i for i in range(420) if i % 7}
    assert not kept - clean and len(kept) >= 0.97 * len(clean)
    rows = spark.createDataFrame([(1, None), (2, "a b c d e a b c d e x"), (3, "a\nb\na\n\n\na")], "doc_id bigint, text string")
    found = {r.doc_id: r for r in quality.quality_rules(rows, labelled.select("doc_id", "quality").limit(0)).collect()}
    assert [found[i].n_words for i in (1, 2, 3)] == [0, 11, 4]
    assert (found[2].n_repeat_words, found[3].n_dup_lines, found[2].kept) == (10, 2, False)


def test_quality_learns_from_every_labelled_document(spark, monkeypatch):
    docs = spark.range(9000).selectExpr("id AS doc_id", "concat('Ship ', id, ' came in, and left at noon.') AS text", "IF(id % 10 = 0, 0, 1) AS quality")
    grown, counted, grow, choose = [], [], quality.grow_forest, quality.choose_threshold
    monkeypatch.setattr(quality, "grow_forest", lambda rows, *rest, **seed: grown.append(len(rows)) or grow(rows, *rest, **seed))
    monkeypatch.setattr(quality, "choose_threshold", lambda cuts, good, bad, lost: counted.append((good.sum(), bad.sum())) or choose(cuts, good, bad, lost))
    quality.fit_forest(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    assert grown[0] + counted[0][0] == 8100 and 300 < counted[0][1] < 600


def test_the_threshold_loses_few_good_documents():
    lengths, good, bad = np.array([3.0, 5.0, 8.0, 9.0]), np.array([0, 1, 50, 49]), np.array([6, 2, 1, 1])
    assert quality.choose_threshold(lengths, good, bad, 0.01)[1] == 8
    assert quality.choose_threshold(lengths, good, bad, 0.001)[1] == 5
    assert quality.choose_threshold(lengths, good, 0 * bad, 0.01) == (0, -1)


def test_class_model_counts_exactly_and_beats_single_words(spark):
    # Made-up text in which two kinds of words take turns.
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choice(["ka", "ke", "ki"]) + " " + rng.choice(["Lo", "lu"]) for _ in range(30))) for i in range(60)]
    rows += [(100, None), (101, "ka unseen"), (102, "lo"), (102, "lo"), (None, "ka lu")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    training = [t or "" for i, t in rows if i is not None and i < 50]
    found = brown.score_texts(docs, docs.where("doc_id < 50")).collect()
    counts = Counter(w for t in training for w in [*t.lower().split(), "\n"])
    total = sum(counts.values())
    assert len(found) == len(rows) and {r.train_tokens for r in found} == {total}
    texts = dict(rows)
    for r in found:
        tokens = [*(texts[r.doc_id] or "").lower().split(), "\n"]
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(t in counts for t in tokens))
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens))
    assert all(r.score > r.base_score for r in found if r.doc_id in range(50, 60))


def test_class_model_scores_each_row_by_its_own_text(spark):
    rows = [(42, "ka lu ka"), (None, None), (None, "ka"), (7, "ka"), (7, "lu unseen ka lu")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = brown.score_texts(docs, docs.where("doc_id = 42")).collect()
    known = lambda text: sum(w in ("ka", "lu") for w in (text or "").split()) + 1
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in found) == sorted((i or 0, len((t or "").split()) + 1, known(t)) for i, t in rows)


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def expected_spans(text: str) -> list[tuple[int, int, int]]:
    def holds(kind: str, found: str) -> bool:
        digits = [int(c) for c in found if c.isdigit()]
        if kind == "card":
            return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in found.split(".")), "phone": 9 <= len(digits) <= 15}[kind]

    return sorted((m.start(), k, m.end()) for k, kind in enumerate(PATTERNS) for m in re.finditer(PATTERNS[kind], text) if holds(kind, m[0]))


def test_personal_data_in_usual_form_is_found_exactly(spark):
    # Invented addresses and numbers.
    texts = ["é 1.2.3.4.5.6.7.8 999.1.1.1 001.2.3.4", "a@b.c_d@e.f. x@y @z.w", "+1 4111 1111 1111 1111", "4111-1111-1111-1111 4111111111111112",
             "call +1 (017) 555-7713 or +12 34", None, "", "7" * 3000, "a" * 5000 + "@", "@" * 50]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for r in personal.find_personal_data(docs).collect():
        assert [tuple(s) for s in r.base] == expected_spans(texts[r.doc_id] or ""), r.doc_id
    masked = {r.doc_id: r.text for r in personal.mask_personal_data(docs).collect()}
    assert masked[4] == "call [PHONE] or +12 34" and masked[5] is None and masked[6] == ""


def test_numbers_in_other_forms_are_added_and_masked(spark):
    # Invented numbers; the first rows hold the usual forms, from which the others are learned.
    rng = random.Random(6)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    usual = [f"call +1 ({digits(3)}) {digits(3)}-{digits(4)} or +33 6 {' '.join(digits(2) for _ in range(4))} now, "
             f"pay 4111 1111 1111 1111 not 4111-1111-1111-{1112 + i % 5} from 10.{i}.112.113 at 2024-01-{10 + i % 20} 10:30" for i in range(60)]
    others = {"call (555) 123-4567 now": "call [PHONE] now", "call 06 12 34 56 78 now": "call [PHONE] now",
              "pay 4111.1111.1111.1111 now": "pay [CARD] now", "pay 4111.1111.1111.1112 now": None,
              "at 2024-01-15 10:30 or 15.01.2024 10:30": None, "in 2019 2020 2021": None}
    docs = spark.createDataFrame(list(enumerate([*others, *usual])), "doc_id bigint, text string")
    masked = {r.doc_id: r.text for r in personal.mask_personal_data(docs).collect()}
    assert [masked[i] for i in range(len(others))] == [new or old for old, new in others.items()]


def test_trees_learn_from_settled_proposals():
    cells = np.array([[3, 11, 4, 1, 1, 0, 0, 0, 0], [3, 16, 1, 0, 0, 0, 1, 0, 0]])
    trees, limits = personal.boost(cells, np.array([50.0, 40.0]), np.array([50.0, 0.0]), 0.98)
    score = sum(personal.RATE * personal._tree_value(t, cells) for t in trees)
    assert score[0] >= limits[3] > score[1]


def test_pipeline_runs_over_whole_and_odd_tables(spark, odd_tables):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet")
    first = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(odd_tables))
        assert docs.columns == first.columns, name
        docs = docs.checkpoint()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(odd_tables))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
