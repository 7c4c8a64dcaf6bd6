"""Grade documents with an ordinal model: one score, and ordered thresholds between the grades.

The chance of a grade above ``k`` is ``sigmoid(score - threshold_k)``. All
grades share the score's weights: one for each byte value, for a few measures
of length and repetition, and for each bucket of hashed words. The model gives
the expected grade, to rank documents by, and the chance of reaching a given
grade, to select them by.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearstation.io import new_run_dir, read_table, write_parquet
from nearstation.llm.text_arrays import SPACED_WORDS, split_words, text_chunks

_BUCKETS = 1 << 16
_DENSE = 256 + 4


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dense features of each text, the hash buckets of all words, and where each text's words begin."""
    dense, buckets, offsets = [np.zeros((0, _DENSE))], [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for data, bounds in text_chunks(texts):
        words = split_words(data, bounds, SPACED_WORDS)
        hashed = words.hashes()
        found = np.zeros((len(bounds) - 1, _DENSE))
        for row in range(len(found)):
            own = hashed[words.offsets[row] : words.offsets[row + 1]]
            found[row, :256] = np.bincount(data[bounds[row] : bounds[row + 1]], minlength=256)
            distinct = len(np.unique(own)) / max(1, len(own))
            found[row, 256:] = 1, distinct, np.log1p(len(own)) / 8, np.sqrt(1 - distinct)
        found[:, :256] = np.sqrt(found[:, :256] / np.maximum(1, np.diff(bounds))[:, None])
        dense.append(found)
        buckets.append((hashed >> np.uint64(48)).astype(np.int32))
        offsets.append(words.offsets[1:] + offsets[-1][-1])
    return np.concatenate(dense), np.concatenate(buckets), np.concatenate(offsets)


@dataclass
class OrdinalModel:
    dense: np.ndarray
    words: np.ndarray
    thresholds: np.ndarray

    def score(self, dense: np.ndarray, buckets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        counts = np.diff(offsets)
        rows = np.repeat(np.arange(len(counts)), counts)
        return dense @ self.dense + np.bincount(rows, self.words[buckets], len(counts)) / np.sqrt(np.maximum(1, counts))

    def tails(self, score: np.ndarray) -> np.ndarray:
        """For each text the chance of a grade above 0, above 1, and so on."""
        return 1 / (1 + np.exp(-np.clip(score[:, None] - self.thresholds, -30, 30)))

    @classmethod
    def fit(cls, dense: np.ndarray, buckets: np.ndarray, offsets: np.ndarray, grades: np.ndarray, top: int, steps: int = 150) -> OrdinalModel:
        """Maximum likelihood with a light penalty, by Adam over all rows."""
        model = cls(np.zeros(_DENSE), np.zeros(_BUCKETS), np.arange(top) - (top - 1) / 2)
        if not len(grades):
            return model
        counts = np.diff(offsets)
        scale = 1 / np.sqrt(np.maximum(1, counts))
        above = (grades[:, None] > np.arange(top)).astype(float)
        first, gaps = model.thresholds[:1].copy(), np.zeros(top - 1)  # gaps are kept as logarithms, so thresholds stay ordered
        values = [model.dense, model.words, first, gaps]
        mean, spread = ([np.zeros_like(v) for v in values] for _ in range(2))
        for step in range(1, steps + 1):
            model.thresholds = np.concatenate([first, first + np.cumsum(np.exp(gaps))])
            tails = np.column_stack([np.ones(len(grades)), model.tails(model.score(dense, buckets, offsets)), np.zeros(len(grades))])
            at = np.arange(len(grades))
            upper, lower = tails[at, grades], tails[at, grades + 1]
            chance = np.maximum(upper - lower, 1e-9)
            # The likelihood of a grade is the difference of the two tails around it.
            up, down = upper * (1 - upper) / chance, lower * (1 - lower) / chance
            slope = (down - up) / len(grades)
            by_threshold = np.array([(up * (grades == k + 1) - down * (grades == k)).sum() for k in range(top)]) / len(grades)
            later = np.cumsum(by_threshold[::-1])[::-1]
            slopes = [
                dense.T @ slope + 1e-5 * model.dense,
                np.bincount(buckets, np.repeat(slope * scale, counts), _BUCKETS) + 1e-5 * model.words,
                later[:1],
                later[1:] * np.exp(gaps),
            ]
            for value, slope_, m, s in zip(values, slopes, mean, spread, strict=True):
                m += 0.1 * (slope_ - m)
                s += 0.01 * (slope_**2 - s)
                value -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        model.thresholds = np.concatenate([first, first + np.cumsum(np.exp(gaps))])
        return model


def learn_grades(docs: DataFrame, ratings: DataFrame, *, key: str = "doc_id", text: str = "text", grade: str = "grade", max_rated: int = 5000) -> OrdinalModel:
    """Fit the model to at most ``max_rated`` rated documents, chosen by a hash of their key.

    Grades are whole numbers from 0; null and negative grades are ignored.
    """
    rated = ratings.where(F.col(grade) >= 0).select(F.col(key).alias("_key"), F.col(grade).cast("int").alias("_grade"))
    rated = rated.orderBy(F.xxhash64("_key"), "_key").limit(max_rated)
    sample = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(rated), "_key")

    @F.arrow_udf("struct<dense:array<double>, buckets:array<int>>")
    def described(texts: pa.Array) -> pa.Array:
        dense, buckets, offsets = features(texts)
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(buckets))
        return pa.StructArray.from_arrays([pa.array(dense.tolist(), pa.list_(pa.float64())), lists], names=["dense", "buckets"])

    seen = write_parquet(sample.select("_grade", described("_text").alias("f")), f"{new_run_dir(docs.sparkSession, 'grades')}/rated").toArrow()
    grades = seen["_grade"].to_numpy()
    dense = np.array(seen["f"].combine_chunks().field("dense").to_pylist()).reshape(-1, _DENSE)
    lists = seen["f"].combine_chunks().field("buckets")
    counts = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    return OrdinalModel.fit(dense, lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(counts)]), grades, max(1, int(grades.max(initial=1))))


def grade_column(spark: SparkSession, model: OrdinalModel, text: str = "text") -> Column:
    """A column with each text's ``expected`` grade and ``tails``, the chances of grade 1 or more, 2 or more, and so on."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<expected:double, tails:array<double>>")
    def graded(texts: pa.Array) -> pa.Array:
        tails = shared.value.tails(shared.value.score(*features(texts)))
        return pa.StructArray.from_arrays([pa.array(tails.sum(1)), pa.array(tails.tolist(), pa.list_(pa.float64()))], names=["expected", "tails"])

    return graded(text)


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade every document, and keep those that are more likely acceptable than not.

    Ratings are 0 for low quality, 1 for sound but abusive text and 2 for good
    text. A third of them is held out to measure the grades.
    """
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    rating = F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, F.when(F.col("toxic") == 1, 1).otherwise(2))
    model = learn_grades(docs, labels.where(~held_out).select("doc_id", rating.alias("grade")))
    graded = docs.select("doc_id", held_out.alias("held_out"), grade_column(spark, model).alias("g"))
    reach = F.col("g.tails")[0]
    return graded.select("doc_id", "held_out", F.col("g.expected").alias("expected_grade"), reach.alias("p_acceptable"), (reach >= 0.5).alias("kept"))
