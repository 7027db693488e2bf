"""Whitening, neighbour search and spelling variants on small made-up rows, against plain versions."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from airgrid.llm.nearest_neighbours import nearest_neighbours
from airgrid.llm.spelling_variants import spelling_variants, vocabulary, word_runs
from airgrid.llm.vector_whitening import characteristic_polynomial, largest_roots, roots_above, whiten_vectors

# Extra columns carry names that the operators use themselves.
VECTORS = "vec_id long, embedding array<float>, n int, rank string, rep long, asks boolean, x string"


def vector_table(spark, vectors):
    return spark.createDataFrame([(k, v, 1, "r", 2, True, "x") for k, v in vectors], VECTORS).repartition(3)


def unusable() -> list:
    """Made-up vectors that take no part: missing, empty, broken or of another length."""
    return [None, [], [None] * 6, [float("nan")] + [1.0] * 5, [float("inf")] * 6, [1.0, 2.0]]


def mixed_vectors(count: int, seed: int = 5) -> np.ndarray:
    random = np.random.default_rng(seed)
    return (random.normal(size=(count, 6)) @ random.normal(size=(6, 6))).astype(np.float32)


def test_whitening_matches_a_plain_eigendecomposition(spark):
    points = mixed_vectors(300)
    points[10:40] = points[10]  # repeated vectors count as often as they occur
    rows = [*enumerate(points.tolist()), *((1000 + k, v) for k, v in enumerate(unusable()))]
    found = whiten_vectors(vector_table(spark, rows), wanted=4).toPandas()
    x = np.floor(points.astype(float) * 1024).astype(np.int64) + 100_000
    n, centred = len(x), x - x.mean(0)
    values, onto = np.linalg.eigh(centred.T @ centred / n)
    values, onto = values[::-1], onto[:, ::-1]
    table = found.pivot(index="vec_id", columns="component", values="whitened")
    assert list(table.index) == list(range(n)) and list(table.columns) == [1, 2, 3, 4]
    wanted = centred @ onto[:, :4] / np.sqrt(values[:4])
    wanted *= np.sign((wanted * table.to_numpy()).sum(0))
    assert np.abs(table.to_numpy() - wanted).max() < 1e-9
    first = found[found.component == 1].sort_values("vec_id")
    assert [int(v) for v in first.deviation] == ((n * x - x.sum(0)) ** 2).sum(1).tolist()
    assert np.allclose(found.groupby("component").explained.first(), values[:4] / values.sum(), rtol=1e-12)
    assert found.identity_error.max() < 1e-9


def test_components_without_variance_are_left_out(spark):
    line = [(k, [float(k), 2.0 * k, 0.0]) for k in range(5)]
    found = whiten_vectors(vector_table(spark, line)).toPandas()
    assert found.component.tolist() == [1] * 5 and np.allclose(found.explained, 1)
    assert whiten_vectors(vector_table(spark, line[:1])).count() == 0
    assert whiten_vectors(vector_table(spark, line).limit(0)).count() == 0


def test_equal_and_far_eigenvalues_give_upright_components(spark):
    corners = [[s * size if k == axis else 0.0 for k in range(4)] for axis, size in enumerate([4e8, 2.0, 2.0, 1.0]) for s in (1, -1)]
    found = whiten_vectors(vector_table(spark, list(enumerate(corners)))).toPandas()
    white = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(white.T @ white / len(white), np.eye(4), atol=1e-9)


def test_polynomial_and_its_roots(spark):
    random = np.random.default_rng(1).integers(-9, 10, (20, 7)).astype(object)
    square = random.T @ random
    polynomial = characteristic_polynomial(spark, square)
    assert np.allclose(np.array(polynomial[::-1], float), np.poly(square.astype(float)))
    assert largest_roots(polynomial, 7, int(np.trace(square))) == np.ceil(np.linalg.eigvalsh(square.astype(float))[::-1]).tolist()
    # (x - 3)^2 (x - 5)
    assert [roots_above([-45, 39, -11, 1], bound) for bound in (0, 2, 3, 4, 5)] == [3, 3, 1, 1, 0]
    assert largest_roots([-45, 39, -11, 1], 3, 11) == [5, 3, 3]


def plain_neighbours(vectors: dict[int, list[float]], query: int, wanted: int) -> list[tuple[float, int]]:
    own = np.array(vectors[query], float)
    apart = ((float(np.sqrt(((np.array(v, float) - own) ** 2).sum())), k) for k, v in vectors.items() if k != query)
    return sorted(apart)[:wanted]


@pytest.mark.parametrize("count", [4, 1500])
def test_neighbours_match_brute_force(spark, count):
    points = dict(enumerate(mixed_vectors(count).tolist()))
    if count > 100:  # groups of equal vectors, larger than the neighbours wanted, and ties around them
        points |= {k: points[100] for k in range(101, 160)}
        points |= {k: points[200] for k in range(201, 204)}
    broken = [(10_000 + 20 * k, v) for k, v in enumerate([*unusable(), [0.0] * 6])]
    table = vector_table(spark, [*points.items(), *broken, (0, points[0])])
    found = defaultdict(list)
    for row in nearest_neighbours(table, table.vec_id % 20 == 0, 10).orderBy("query_id", "rank").collect():
        assert row["rank"] == len(found[row["query_id"]]) + 1
        found[row["query_id"]].append((row["score"], row["vec_id"]))
    assert sorted(found) == [k for k in points if k % 20 == 0]
    wanted = {k: plain_neighbours(points, k, 10) for k in found}
    assert all(len(found[k]) == len(wanted[k]) for k in found)
    hits = sum(len(set(found[k]) & set(wanted[k])) for k in found)
    assert hits >= 0.95 * sum(map(len, wanted.values()))
    if count > 100:
        assert found[100] == wanted[100] and found[120] == wanted[120]


def test_tables_without_usable_vectors_have_no_neighbours(spark):
    table = vector_table(spark, list(enumerate(unusable())))
    assert nearest_neighbours(table, table.vec_id >= 0).count() == 0
    assert nearest_neighbours(table.limit(0), table.vec_id >= 0).count() == 0


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def plain_variants(counts: dict[str, int], ratio: int) -> dict:
    near = {w: [v for v in counts if w and v and one_edit_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    forms = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    return {w: (forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def test_variants_match_brute_force(spark):
    random = np.random.default_rng(2)
    letters = list("abcdehiéñжa\U0001F600")
    words = {"".join(random.choice(letters, random.integers(1, 6))): int(10 ** random.uniform(0, 5)) for _ in range(700)}
    words |= {"": 7, "chain": 1, "chains": 10, "chainss": 100, "chainsss": 1000, "chainssss": 10_000}
    rows = [(w, n - n // 2, "f") for w, n in words.items()] + [(w, n // 2, "f") for w, n in words.items()]
    table = spark.createDataFrame([*rows, (None, 5, "f"), ("none", None, "f")], "word string, n long, form string")
    found = {r["word"]: tuple(r)[1:] for r in spelling_variants(table).collect()}
    assert found == plain_variants(words, 10)
    assert found["chain"][1] == "chainssss"
    assert spelling_variants(table.limit(0)).count() == 0


def test_vocabulary_counts_runs_of_letters(spark):
    texts = ["Garden-PARTIES gardensé short parties", "parties, garden2parties ÉCOLESÉ", None, "", "écolesÉ"]
    runs = word_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted(r["word"] for r in runs.collect()) == sorted(
        ["parties"] * 4 + ["gardensé", "ÉcolesÉ", "écolesÉ"])
    assert [tuple(r) for r in vocabulary(runs).collect()] == [("parties", 4)]
