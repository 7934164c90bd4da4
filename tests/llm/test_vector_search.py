import numpy as np
import pytest

from footfall.llm.vector_search import nearest, usable_vectors


def table(spark, ids, vectors):
    return spark.createDataFrame([(i, v, 0) for i, v in zip(ids, vectors)], "vec_id long, embedding array<float>, rank int")


def by_hand(ids, vectors, query, k=20):
    score = (vectors * vectors[query]).sum(axis=1)
    order = [i for i in np.lexsort((ids, -score)) if i != query][:k]
    return [(int(ids[i]), score[i]) for i in order]


def search(vectors, every):
    found = {}
    for r in nearest(vectors, vectors.where(f"vec_id % {every} = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def test_finds_nine_of_ten_true_neighbours(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(10, 32))[rng.integers(0, 10, 6000)] + rng.normal(size=(6000, 32)) * 1.5
    data[3000:4500] = data[0] + rng.normal(size=(1500, 32)) * 0.01  # near copies of one vector
    data = data.astype(np.float32) / 10
    found = search(usable_vectors(table(spark, range(6000), data.tolist())), 50)
    exact = data.astype(float)
    hits = [len({i for i, _ in found[q]} & {i for i, _ in by_hand(np.arange(6000), exact, q)}) for q in range(0, 6000, 50)]
    assert all(len(found[q]) == 20 for q in found) and np.mean(hits) >= 18


def test_small_tables_are_searched_whole(spark):
    data = np.random.default_rng(3).normal(size=(60, 4)).astype(np.float32)
    data[10:40] = data[9]  # ties
    found = search(usable_vectors(table(spark, range(60), data.tolist())), 7)
    assert found == {q: by_hand(np.arange(60), data.astype(float), q) for q in range(0, 60, 7)}


def test_unusable_vectors_take_no_part(spark):
    odd = [None, [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0]]
    vectors = usable_vectors(table(spark, [0, 1, 2, 3, 4, 5, 10, None], [*odd, [1.0, 2.0], [2.0, 1.0], [1.0, 1.0]]))
    assert search(vectors, 5) == {5: [(10, 4.0)], 10: [(5, 4.0)]}
    assert nearest(vectors.limit(0), vectors).count() == nearest(vectors, vectors.limit(0)).count() == 0


def test_vectors_of_different_lengths_are_refused(spark):
    vectors = usable_vectors(table(spark, [1, 2], [[1.0], [1.0, 2.0]]))
    with pytest.raises(ValueError, match="1 to 2 components"):
        nearest(vectors, vectors)
