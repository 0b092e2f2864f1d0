"""Each packaged query over a small folder of tables, against a plain calculation of what it returns."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import xxhash

from quayside.llm import queries
from quayside.llm.tokens import tokenizer_path

WORDS = re.compile("[^\x20\x09-\x0d]+")
HOT = "one text that many of these documents share word for word and line for line"


def digest(data: str | bytes) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def fold(doc_id: int, n: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents, with personal data invented for the test."""
    rng = random.Random(9)
    odd = [None, "", " ", "\n\n", HOT, HOT, HOT.upper(), "mail a.b@example.com or 10.0.0.1, not 10.0.0.999",
           "card 4111 1111 1111 1111 and 4111 1111 1111 1112", "call +1 (555) 123-4567 or +12", "é ü　x <b> & $5 % |", "word " * 3000]
    plain = ["\n".join(" ".join(rng.choice(["ship", "port", "Sea", "of", "the", "night", "#1", "a"]) for _ in range(rng.randrange(12))) for _ in range(rng.randrange(1, 9))) for _ in range(50)]
    return dict(enumerate(odd + plain))


@pytest.fixture(scope="module")
def vectors() -> dict[int, list]:
    rng = np.random.default_rng(4)
    made = {i: v.astype(np.float32).tolist() for i, v in enumerate(rng.normal(size=(120, 6)))}
    return made | {50: made[0], 101: None, 102: [1.0, None, 0.0, 0.0, 0.0, 0.0], 103: [float("nan")] * 6}


@pytest.fixture(scope="module")
def folder(spark, texts, vectors, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("tables")
    labels = [(i, int(len(t or "") > 20), int("Sea" in (t or ""))) for i, t in texts.items() if i % 2]
    pages = [(i, f"http://x/{i}", html) for i, html in enumerate([None, "", "short", "short", "long page " * 30, "long page " * 30, "é" * 50, "é" * 50, "x" * 99, "x" * 99])]
    tables = {
        "documents": ([(i, t, "en", "s", len(t or "")) for i, t in texts.items()], "doc_id bigint, text string, lang string, source string, n_chars bigint"),
        "labels": (labels, "doc_id bigint, quality int, toxic int"), "pages": (pages, "page_id bigint, url string, html string"),
        "embeddings": ([(i, v, 0) for i, v in vectors.items()], "vec_id bigint, embedding array<float>, label int")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_near_duplicates(spark, folder, texts):
    prints = {}
    for i, t in texts.items():
        words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in t or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]).encode(), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = dict(zip(prints, prints))
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert {tuple(r[:3]) for r in queries.run_near_duplicates(spark, folder).collect()} == {(i, f"{p:016x}", group[i]) for i, p in prints.items()}


def test_archived_pages(spark, folder):
    expected, first = set(), {}
    for r in sorted(spark.read.parquet(f"{folder}/pages.parquet").collect()):
        payload = (r.html or "").encode()
        held = first.setdefault(payload, r.page_id) if len(payload) >= 100 else r.page_id
        expected.add((r.page_id, len(payload), digest(payload), "response" if held == r.page_id else "revisit", None if held == r.page_id else held))
    assert {tuple(r[:5]) for r in queries.run_archive_pages(spark, folder).collect()} == expected


def test_personal_data_in_usual_form(spark, folder, texts):
    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    made = queries.run_personal_data(spark, folder).collect()
    assert len(made) == len(texts)
    for r in made:
        found = [(m.start(), k, kind, m.end()) for k, (kind, (rule, check)) in enumerate(rules.items()) for m in re.finditer(rule, texts[r.doc_id] or "") if check(m[0])]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(f[2] == kind for f in found) for kind in rules]
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]
        assert r.base_sha256 == digest(",".join(listed)) and set(listed) <= set(r.spans.split(",") if r.spans else [])


def test_quality_rules(spark, folder, texts):
    made = queries.run_quality_rules(spark, folder)
    assert made.columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    for r in made.collect():
        text = texts[r.doc_id] or ""
        words, lines = WORDS.findall(text), text.split("\n")
        times = Counter(windows := [tuple(words[k:k + 5]) for k in range(len(words) - 4)])
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        doubled = sum(bool(WORDS.search(line)) and line in lines[:k] for k, line in enumerate(lines)) if len(lines) < 500 else 0
        assert list(r[1:6]) == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), doubled, len(repeated)]
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (r.base_failed and r.kept)


def test_class_model_counts_and_base_score(spark, folder, texts):
    tokens = {i: [*WORDS.findall("".join(c.lower() if c.isascii() else c for c in t or "")), None] for i, t in texts.items()}
    counts = Counter(w for i, words in tokens.items() if fold(i, 10) for w in words)
    n, size = sum(counts.values()), len(counts)
    for r in queries.run_class_model(spark, folder).collect():
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(r.doc_id, 10) == 0, len(own), sum(counts[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (size + 1))) for w in own), rel=1e-9)
        assert math.isfinite(r.score) and r.score < 0


def test_best_matches(spark, folder, vectors):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items() if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, k, i, -score) for k, (score, i) in enumerate(best, 1)]
    assert sorted(tuple(r[:4]) for r in queries.run_best_matches(spark, folder).collect()) == sorted(expected)


def test_piece_ids(spark, folder, texts):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    ids = {i: [*model.encode(t or ""), model.eos_id()] for i, t in texts.items()}
    assert {tuple(r[:4]) for r in queries.run_encode_pieces(spark, folder).collect()} == {
        (i, len(own), digest(" ".join(map(str, own))), digest(model.decode(own))) for i, own in ids.items()}


@pytest.mark.parametrize(("run", "tokenizer", "end"), [(queries.run_pack_documents, "word_bpe_49k.json", 1), (queries.run_fill_sequences, "byte_bpe_50k.json", 0)])
def test_packed_pieces_hold_every_token_once(spark, folder, texts, run, tokenizer, end):
    from tokenizers import Tokenizer

    encoder, sequences, covered = Tokenizer.from_file(tokenizer_path(tokenizer)), defaultdict(list), defaultdict(list)
    ids = {i: [*encoder.encode(t or "", add_special_tokens=False).ids, end] for i, t in texts.items()}
    for r in run(spark, folder).collect():
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
        covered[r.doc_id].append((r.start, r.length))
    for parts, size in [*((sequences[s], None) for s in sequences), *((covered[i], len(own)) for i, own in ids.items())]:
        ends = np.cumsum([0, *(n for _, n in sorted(parts))]).tolist()
        assert [at for at, _ in sorted(parts)] == ends[:-1] and (ends[-1] == size if size else ends[-1] <= 2048)


def test_toxicity_scores_and_whitened_vectors_cover_all_rows(spark, folder, texts, vectors):
    scores = queries.run_toxicity(spark, folder).collect()
    assert {(r.doc_id, r.held_out) for r in scores} == {(i, fold(i, 5) == 0) for i in texts} and len(scores) == len(texts)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scores)
    whitened = queries.run_whiten_vectors(spark, folder).collect()
    usable = [i for i, v in vectors.items() if v and all(x is not None and math.isfinite(x) for x in v)]
    assert sorted((r.vec_id, r.component) for r in whitened) == [(i, c) for i in sorted(usable) for c in range(1, 7)]
    assert {r.n for r in whitened} == {len({tuple(math.floor(64 * x) for x in vectors[i]) for i in usable})} and all(r.identity_error < 1e-9 for r in whitened)
