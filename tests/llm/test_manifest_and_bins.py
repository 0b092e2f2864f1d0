"""The manifest, whitening and best-fit packing against plain calculations on small rows."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import bins, manifest, whitening
from quayside.llm.tokens import tokenizer_path


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def join_all(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The digest that joins all nodes, and each node's siblings level by level."""
    holders, proofs = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        for i, held in enumerate(holders):
            start = i - i % 3
            for leaf in held:
                proofs[leaf].append(("".join(nodes[start:i]), "".join(nodes[i + 1:start + 3])))
        holders = [sum(holders[i:i + 3], []) for i in range(0, len(nodes), 3)]
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def leaf_of(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def test_addresses_fill_a_subtree_and_keep_lower_subtrees_together():
    for levels in range(1, 7):
        rows = [manifest.addresses(k, np.arange(3 ** k), levels) for k in range(levels)]
        assert sorted(np.concatenate(rows).tolist()) == list(range(manifest.nodes_in(levels)))
    assert manifest.addresses(2, np.arange(3), 4).tolist() == [4, 8, 12]  # upper half first, then each lower subtree
    assert manifest.addresses(3, np.arange(3), 4).tolist() == [5, 6, 7]


@pytest.mark.parametrize("steps", [2, 7])
def test_proofs_equal_a_plain_tree_at_any_block_size(spark, steps):
    sizes = {None: 1, "": 4, "a": 30, "b": 9, "é": 10, "ü": 2}
    rows = [(i, source, random.Random(i).choice([None, "", "x\ny", "é" * i])) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string").repartition(5)
    made = manifest.add_proofs(docs.withColumn("leaf", manifest.leaf_digest("doc_id", "source", "text")).withColumn("root", F.lit(1)), steps=steps)
    made = made.withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()

    ordered = sorted(rows, key=lambda r: ((r[1] or "").encode(), r[1] is not None, r[0]))
    trees = [list(g) for _, g in groupby(ordered, key=lambda r: r[1])]
    joined = [join_all([leaf_of(*r) for r in tree]) for tree in trees]
    root, above = join_all([subroot for subroot, _ in joined])
    expected = {r[0]: (leaf_of(*r), subroot, root, proof + up) for tree, (subroot, proofs), up in zip(trees, joined, above) for r, proof in zip(tree, proofs)}
    assert {r.doc_id: (r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in made} == expected
    assert all(r.folded == root for r in made)


def test_manifest_of_repeated_and_missing_rows(spark):
    docs = spark.createDataFrame([(None, None), (1, "a"), (1, "a"), (1, "b")], "doc_id bigint, text string")
    docs = docs.withColumns({"source": F.lit("s"), "proof": F.lit("kept out"), "leaf": manifest.leaf_digest("doc_id", "text")})
    made = manifest.add_proofs(docs).collect()
    nodes = [leaf_of(None, None), *sorted([leaf_of(1, "a")] * 2 + [leaf_of(1, "b")])]
    assert {r.root for r in made} == {join_all(nodes)[0]} and len(made) == 4
    assert manifest.add_proofs(docs.limit(0)).count() == 0
    alone = manifest.add_proofs(docs.limit(1)).first()
    assert alone.root == alone.subroot == alone.leaf and alone.proof == []


def test_the_fullest_choice_equals_trying_all():
    rng = random.Random(4)
    for _ in range(200):
        lengths = [rng.randrange(1, 30) for _ in range(rng.randrange(9))]
        room = rng.randrange(60)
        best = max((sum(c) for k in range(len(lengths) + 1) for c in combinations(lengths, k) if sum(c) <= room))
        chosen = bins.fullest({n: lengths.count(n) for n in lengths}, room)
        assert sum(chosen) == best and all(chosen.count(n) <= lengths.count(n) for n in chosen)


def test_documents_fill_sequences_and_come_back_whole(spark):
    from tokenizers import Tokenizer

    rng, tokenizer = random.Random(6), Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    texts = [None, "", " ", "x" * 3000, "a \x1c!  \n\n b\u00a0\u3000é <|endoftext|>  's it's\r\n", "same text", "same text"]
    texts += ["".join(rng.choice(["one ", "two\n", "  ", "ü", "7", "."]) for _ in range(rng.randrange(1, 150))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("piece", F.lit("not a piece"))
    made = bins.fill_sequences(bins.cut_documents(docs, window=64), window=64).collect()

    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    sequences = {}
    for r in made:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length == (64 if r.piece else (len(expected[r.doc_id]) - 1) % 64 + 1)
        assert expected[r.doc_id][r.start:r.start + r.length] == ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in made) == sum(map(len, expected.values()))
    for held in map(sorted, sequences.values()):
        ends = np.cumsum([0, *(n for _, n in held)]).tolist()
        assert [at for at, _ in held] == ends[:-1] and ends[-1] <= 64
    assert len(sequences) <= -(-sum(map(len, expected.values())) // 64) + 1
    assert bins.fill_sequences(bins.cut_documents(docs.limit(0))).count() == 0


def test_whitened_vectors_equal_a_plain_calculation(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(90, 5)) @ np.diag([4, 2, 1, 0.5, 0]) + 3
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(100 + i, vectors[0].tolist()) for i in range(40)]
    odd = [(300, None), (301, [1.0, None, 1.0, 1.0, 1.0]), (302, [float("nan")] * 5), (303, [float("-inf")] * 5), (304, [1.0]), (305, [])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>").repartition(3)
    made = whitening.whiten(whitening.integer_vectors(table, 64, 1_000_000)).collect()
    assert {r.vec_id for r in made} == {i for i, _ in rows} and len(made) == 5 * len(rows)

    x = {i: [int(np.floor(64 * c)) + 1_000_000 for c in v] for i, v in rows}
    fit = np.array(sorted(set(map(tuple, x.values()))))
    n, sums = len(fit), fit.sum(axis=0).tolist()
    centred = fit - fit.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    for r in made:
        e, axis = variances[-r.component], axes[:, -r.component]
        assert r.n == n and r.deviation == sum((n * v - s) ** 2 for v, s in zip(x[r.vec_id], sums))
        assert r.explained == pytest.approx(max(e, 0) / variances.sum(), abs=1e-9) and r.identity_error < 1e-9
        if r.component == 5:
            assert r.whitened is None  # the vectors do not vary here
        else:
            assert abs(r.whitened) == pytest.approx(abs((np.array(x[r.vec_id]) - fit.mean(axis=0)) @ axis / e ** 0.5), abs=1e-8)
    empty = whitening.whiten(whitening.integer_vectors(table.limit(0)))
    assert empty.count() == 0 and len(empty.columns) == 7
