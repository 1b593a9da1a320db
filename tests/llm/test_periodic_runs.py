"""Periodic stretches against a direct search for every period."""

from __future__ import annotations

import random

import numpy as np

from mentorlake.llm.periodic_runs import find_runs, most_repeated, word_runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, end, period) of every run, found by trying each period at each place."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted(((start, end, period) for (start, end), period in found.items()), key=lambda r: (r[0], r[2]))


def periodic_words(rng: random.Random) -> list[int]:
    """Random numbers with up to four periodic stretches, some nested in each other."""
    letters, size = rng.choice([1, 2, 3, 50]), rng.choice([0, 1, 5, 6, 40, 200, 700])
    words = [rng.randrange(letters) for _ in range(size)]
    for _ in range(rng.randint(0, 4) if size > 20 else 0):
        period, start = rng.randint(1, size // 4), rng.randrange(size)
        for i in range(start, min(size, start + rng.randint(period, 6 * period))):
            words[i] = words[start + (i - start) % period]
    return words


def test_runs_match_a_direct_search():
    rng = random.Random(5)
    for _ in range(1500):
        words = periodic_words(rng)
        assert [tuple(run) for run in word_runs(np.array(words, np.int64)).tolist()] == all_runs(words), words


def test_a_word_sequence_without_cubes_has_no_run():
    thue_morse = np.array([bin(i).count("1") % 2 for i in range(1 << 14)])
    assert len(word_runs(thue_morse)) == 0


def test_documents_with_odd_rows(spark):
    texts = [None, "", " \n\t ", "one", "a b " * 3, "a b " * 4, "A a " * 4 + "end", "x" * 100_000, "la " * 50_000, "u v w  " * 5]
    rows = [(i, text, 1) for i, text in enumerate(texts)] + [(None, "n n n n n n", 1), (5, "a b " * 4, 1)]
    found = find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    by_id = {row["doc_id"]: ([tuple(run) for run in row["runs"]], row["collapsed"]) for row in found}
    assert len(found) == len(rows)
    assert all(by_id[i] == ([], " ".join((texts[i] or "").split())) for i in (0, 1, 2, 3, 4, 7))
    assert by_id[5] == ([(0, 8, 2)], "a b") and by_id[6] == ([(0, 8, 2)], "A a end")
    assert by_id[8] == ([(0, 50_000, 1)], "la")
    assert by_id[9] == ([(0, 15, 3)], "u v w ")
    assert by_id[None] == ([(0, 6, 1)], "n")
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_most_repeated_run_compares_fractions(spark):
    runs = [(9, 13, 3), (20, 9, 2), (40, 18, 4), (60, 8, 2)]  # 4.33, 4.5, 4.5 and 4 periods
    row = spark.createDataFrame([(runs,), ([],)], "runs array<struct<start:bigint,length:bigint,period:bigint>>")
    assert [r[0] and tuple(r[0]) for r in row.select(most_repeated(row["runs"])).collect()] == [(20, 9, 2), None]
