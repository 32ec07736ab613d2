"""Approximate vector search against comparing all vectors."""

import numpy as np
import pytest

from paddock.jobs.qa import chunk_embeddings_ann
from paddock.tables import load


def _vectors(df, columns, size=128):
    rows = [r for r in df.select(*columns, "embedding").collect() if r.embedding is not None and len(r.embedding) == size]
    rows = [r for r in rows if None not in r.embedding and np.isfinite(r.embedding).all() and np.any(r.embedding)]
    matrix = np.array([r.embedding for r in rows], np.float64)
    return rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_recall_scores_and_stored_index(spark, sf001, tmp_path, name):
    folder = sf001.replace("sf0.01", name)
    found = chunk_embeddings_ann(spark, folder, index_dir=str(tmp_path)).collect()
    chunks, chunk_matrix = _vectors(load(spark, folder, "chunk_vectors"), ["chunk_id", "chunk_size"])
    questions, question_matrix = _vectors(load(spark, folder, "question_vectors"), ["id"])
    scores = question_matrix @ chunk_matrix.T
    sizes = np.array([c.chunk_size for c in chunks])
    place = {c.chunk_id: i for i, c in enumerate(chunks)}
    by_question = {}
    for r in found:
        by_question.setdefault((r.id, r.chunk_size), []).append(r)
    for size in (200, 400):
        recall = []
        for i, q in enumerate(questions):
            rows = sorted(by_question[q.id, size], key=lambda r: r.rank)
            best = np.sort(scores[i][sizes == size])[::-1][:5]
            assert [r.rank for r in rows] == list(range(1, len(best) + 1)) and len({r.chunk_id for r in rows}) == len(rows)
            assert all(sizes[place[r.chunk_id]] == size and abs(r.score - scores[i][place[r.chunk_id]]) < 1e-6 for r in rows)
            assert [(-round(r.score, 9), r.chunk_id) for r in rows] == sorted((-round(r.score, 9), r.chunk_id) for r in rows)
            recall.append(np.mean([r.score >= best[-1] - 1e-6 for r in rows]))
        assert np.mean(recall) >= 0.95
    # A later search finds the lists and doesn't write them again.
    stamp = (tmp_path / "lists" / "_SUCCESS").stat().st_mtime_ns
    assert {tuple(r) for r in chunk_embeddings_ann(spark, folder, index_dir=str(tmp_path)).collect()} == {tuple(r) for r in found}
    assert (tmp_path / "lists" / "_SUCCESS").stat().st_mtime_ns == stamp
    assert spark.read.parquet(str(tmp_path / "report")).where("recall < 0.95 or share_scored > 1").count() == 0
