"""Near-duplicates, repeated lines, top-k search and components against brute force on small rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash

from quayside.llm import lines, simhash, topk
from quayside.operators.components import connected_components

DOCS = "doc_id bigint, text string, key string, row int"


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(20)] + [(201, 202), (202, 203), (203, 201), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    nodes = {n for a, b in links for n in (a, b)}
    assert found == smallest_reachable(nodes, links)


def test_fingerprints_follow_the_majority_of_shingle_hashes():
    text = "The cat  sat\ton the mat the cat sat"
    words = text.lower().encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 3) % 2**64 == expected
    assert simhash.fingerprint(" \n", 3) == 0
    assert simhash.fingerprint("Two Words", 3) % 2**64 == xxhash.xxh64_intdigest(b"two words", 42)


def test_anchors_find_every_pair_within_two_bits(spark):
    rng = random.Random(3)
    seeds = [rng.getrandbits(64) for _ in range(30)]
    words = sorted({s ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for s in seeds for _ in range(8)} | {0, 1, 3, 7, 2**63, 2**64 - 1})
    signed = [w - 2**64 if w >> 63 else w for w in words]
    found = simhash.linked_fingerprints(spark.createDataFrame([(w,) for w in signed], "fingerprint bigint"), 2).collect()
    expected = {tuple(sorted(p)) for p in itertools.combinations(signed, 2) if ((p[0] ^ p[1]) % 2**64).bit_count() <= 2}
    assert {(r.a, r.b) for r in found} == expected


def test_near_duplicates_keep_one_of_each_group_and_all_columns(spark):
    rows = [(5, "one two three four", "a", 1), (3, "One two three  four", "b", 2), (9, None, "c", 3), (8, "", "d", 4), (1, "quite another text here", "e", 5), (1, "quite another text here", "e", 5), (None, "one two three four", "f", 6)]
    docs = spark.createDataFrame(rows, DOCS)
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert groups == {(5, 3), (3, 3), (9, 8), (8, 8), (1, 1), (None, 3)}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.row for r in kept.collect()) == [2, 4, 5]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_stays_of_copies_that_share_an_id_or_have_none(spark):
    rows = [(i, text, "k", row) for row, (i, text) in enumerate([(None, "these rows have no id"), (7, "one id for two texts"), (7, "and this is the other")])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows * 3, DOCS).repartition(4))
    assert sorted(r.row for r in kept.collect()) == [0, 1, 2]


def expected_lines(docs: dict[int, str], least: int) -> dict[int, str]:
    """Every maximal run of lines equal to an earlier run of `least` words or more goes."""
    kept, earlier = {}, []
    for doc in sorted(docs):
        own = docs[doc].split("\n")
        drop = set()
        for other, i in itertools.product([*earlier, own], range(len(own))):
            for j in range(i if other is own else len(other)):
                n = 0
                while i + n < len(own) and j + n < len(other) and own[i + n] == other[j + n]:
                    n += 1
                if sum(len(line.split()) for line in own[i:i + n]) >= least:
                    drop |= set(range(i, i + n))
        earlier.append(own)
        kept[doc] = "\n".join(line for i, line in enumerate(own) if i not in drop)
    return kept


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_lines_match_brute_force(spark, seed):
    rng = random.Random(seed)
    line = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.choice([1, 3, 6, 12, 30])))
    passages = [[line() for _ in range(rng.randrange(1, 7))] for _ in range(5)]
    docs = {i: "\n".join(x for _ in range(4) for x in ([line()] if rng.random() < 0.5 else rng.choice(passages))) for i in range(25)}
    rows = [(i, t, "k", i) for i, t in docs.items()]
    cleaned = lines.drop_repeated_lines(spark.createDataFrame(rows, DOCS), gram_words=6, run_words=12)
    assert {r.doc_id: r.text for r in cleaned.collect()} == expected_lines(docs, 12)


@pytest.mark.parametrize("seed", [3, 4, 5])
def test_repeated_lines_when_the_first_holder_has_only_a_part(spark, seed):
    rng = random.Random(seed)
    line = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.choice([1, 2, 4, 9])))
    passages = [[line() for _ in range(14)] for _ in range(3)]

    def part() -> list[str]:
        start = rng.randrange(12)
        return rng.choice(passages)[start:start + rng.randrange(1, 14)]

    docs = {i: "\n".join(x for _ in range(3) for x in [line(), *part()][rng.randrange(2):]) or "x" for i in range(30)}
    rows = [(i, t, "k", i) for i, t in docs.items()]
    cleaned = lines.drop_repeated_lines(spark.createDataFrame(rows, DOCS), gram_words=6, run_words=12)
    assert {r.doc_id: r.text for r in cleaned.collect()} == expected_lines(docs, 12)


def test_repeated_lines_with_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(1, long, "a", 1), (2, f"own\n{long}\nend", "b", 2), (3, None, "c", 3), (4, "", "d", 4), (1, long, "a", 1), (None, "x", None, None)]
    cleaned = lines.drop_repeated_lines(spark.createDataFrame(rows, DOCS), removed_col="gone")
    assert cleaned.columns == ["doc_id", "text", "key", "row", "gone"]
    assert sorted((r.row or 0, r.text) for r in cleaned.collect() if r.text is not None) == [(0, "x"), (1, long), (1, long), (2, "own\nend"), (4, "")]
    assert lines.drop_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_top_matches_equal_a_full_search(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-3, 4, (120, 6)) / 256
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None), (501, [0.1, float("nan")]), (502, [None, 1.0]), (503, [float("inf")])]
    terms = topk.integer_terms(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    found = topk.top_matches(terms.where("id % 10 = 0"), terms, 5).collect()
    whole = np.floor(vectors * 256).astype(int)
    expected = []
    for q in range(0, 120, 10):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(120) if i != q)[:5]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected
    assert topk.top_matches(terms.limit(0), terms, 5).count() == 0
    assert topk.top_matches(terms.where("id = 0"), terms.where("id < 3"), 5).count() == 2
