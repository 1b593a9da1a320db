"""Language identification by word frequencies, backing off to character n-grams.

A known word scores its log frequency in each language. An unseen word scores by its longest
character n-grams that are known, from `LONGEST` characters down to single ones. A text goes to
the language with the largest sum over its words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentorlake.llm.common import bounded_sample, text_slices

#: Bounds of the model: documents to fit on, words kept for each language, longest n-gram.
SAMPLE, WORDS, LONGEST = 20_000, 10_000, 5
WORD = r"[^\W\d_]+"
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies by language: `scores` has a row for each word and each n-gram."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray

    def _rows(self, word: str) -> list[int]:
        """The row of a known word, or the rows of an unseen word's longest known n-grams."""
        if (known := self.words.get(word)) is not None:
            return [known]
        marked = f" {word} "  # whole: text without spaces is one word
        for length in range(min(LONGEST, len(marked)), 0, -1):
            found = [self.grams[g] for i in range(len(marked) - length + 1) if (g := marked[i : i + length]) in self.grams]
            if found:
                return found
        return [len(self.scores) - 1]  # the last row says nothing

    def word_scores(self, words: list[str]) -> np.ndarray:
        """One row per word: its log frequencies, or the mean of those of its n-grams."""
        rows = [self._rows(word) for word in words]
        sizes = np.array([len(r) for r in rows])
        flat = np.fromiter((k for r in rows for k in r), np.int64, sizes.sum())
        return np.add.reduceat(self.scores[flat], np.cumsum(sizes) - sizes, axis=0) / sizes[:, None]


def _log_shares(counts: np.ndarray) -> np.ndarray:
    return np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * len(counts) + 1))


def fit_language_model(labelled: DataFrame, sample: int = SAMPLE, words: int = WORDS) -> LanguageModel:
    """Learns from `labelled` (doc_id, text, lang); rows without text or lang are left out.

    Spark counts the words of about `sample` documents; the `words` most frequent ones of each
    language form the model, so that a rare language has its share and the size is bounded.
    Without labelled rows the model knows no language.
    """
    rows = bounded_sample(labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang"), sample)
    tokens = rows.select("lang", F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("word")).where("word <> ''")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    counted = tokens.groupBy("word", "lang").count().withColumn("place", place).groupBy("word")
    found = counted.agg(F.map_from_entries(F.collect_list(F.struct("lang", "count"))).alias("counts"), F.min("place").alias("place"))
    top = found.where(F.col("place") <= words).orderBy("place", "word").collect()
    languages = sorted({lang for row in top for lang in row["counts"]})
    counts = np.array([[row["counts"].get(lang, 0) for lang in languages] for row in top], float).reshape(len(top), len(languages))
    owners: dict[str, list[int]] = defaultdict(list)
    for k, row in enumerate(top):
        marked = f" {row['word']} "
        for length in range(1, LONGEST + 1):
            for i in range(len(marked) - length + 1):
                owners[marked[i : i + length]].append(k)
    grams = np.array([counts[of].sum(axis=0) for of in owners.values()]).reshape(len(owners), len(languages))
    scores = np.vstack([_log_shares(counts), _log_shares(grams), np.zeros((1, len(languages)))])
    return LanguageModel(languages, {row["word"]: k for k, row in enumerate(top)}, {g: len(top) + k for k, g in enumerate(owners)}, scores)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """`documents` with lang_pred and score (0 to 1), read from the text alone.

    The score is the language's posterior share when at most 50 words' worth of evidence counts,
    so that long texts do not all end at exactly 1. `und` with score 0 stands for a null text, a
    text without a letter, and a model without languages. Columns of these names are replaced.
    """
    known = documents.sparkSession.sparkContext.broadcast(model)

    def predict(frames: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = known.value
        for texts in frames:
            found = []
            for piece in text_slices(texts.to_frame("text"), "text"):
                found.append(_predict(model, piece["text"]))
            yield pd.concat(found) if found else pd.DataFrame({"lang": [], "score": []})

    predicted = F.pandas_udf(predict, "lang string, score double")
    kept = [c for c in documents.columns if c not in ("lang_pred", "score", "_found")]
    return documents.select(*kept, predicted("text").alias("_found")).select(
        *kept, F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score")
    )


def _predict(model: LanguageModel, texts: pd.Series) -> pd.DataFrame:
    lists = texts.fillna("").str.lower().str.findall(WORD)
    sizes = lists.str.len().to_numpy()
    result = pd.DataFrame({"lang": UNDETERMINED, "score": 0.0}, index=texts.index)
    has = sizes > 0
    if not model.languages or not has.any():
        return result
    codes, words = pd.factorize(np.array([w for words in lists for w in words], object))
    scores = model.word_scores(words)
    starts = np.cumsum(sizes[has]) - sizes[has]
    sums = np.add.reduceat(scores[codes], starts, axis=0)
    evidence = sums * np.minimum(1, 50 / sizes[has])[:, None]
    shares = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    best = sums.argmax(axis=1)
    lettered = np.array([word.isalpha() or any(map(str.isalpha, word)) for word in words])
    spoken = np.add.reduceat(lettered[codes].astype(int), starts) > 0  # numerals alone are no language
    rows = result.index[has][spoken]
    result.loc[rows, "lang"] = np.array(model.languages, object)[best[spoken]]
    result.loc[rows, "score"] = (shares[np.arange(len(best)), best] / shares.sum(axis=1))[spoken]
    return result
