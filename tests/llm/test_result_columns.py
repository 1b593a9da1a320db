"""Digest columns of the corpus jobs, recomputed from small tables; empty tables give empty results."""

import hashlib

from mentorlake.llm import queries

PASSAGE = "one two three four five six seven eight nine ten"


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def write_tables(spark, folder: str, documents: list[tuple], benchmark: list[tuple]) -> str:
    spark.createDataFrame(documents, "doc_id long, text string, word string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_contamination_and_token_digests(spark, tmp_path):
    documents = [(1, f"Before {PASSAGE.upper()}, after", "x"), (2, None, None), (3, "one two three", "x"), (3, "one two three", "x")]
    folder = write_tables(spark, str(tmp_path), documents, [("b", PASSAGE), ("a", PASSAGE), ("c", None), ("d", "absent")])
    found = sorted(tuple(r)[:6] for r in queries.benchmark_contamination(spark, folder).collect())
    none = (0, 0, sha256(b""), False)
    assert found == [(1, 12, 10, 2, sha256(b"a,b"), True), (2, 0, *none), (3, 3, *none), (3, 3, *none)]
    tokens = queries.tokenized_documents(spark, folder).collect()
    assert sorted((r["doc_id"], r["decoded_sha256"]) for r in tokens) == [(i, sha256((text or "").encode())) for i, text, _ in documents]
    assert [(r["n_tokens"], r["ids_sha256"]) for r in tokens if r["doc_id"] == 2] == [(0, sha256(b""))]


def test_empty_tables(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), [], [])
    assert queries.benchmark_contamination(spark, folder).count() == 0
    assert queries.tokenized_documents(spark, folder).count() == 0
