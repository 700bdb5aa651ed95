"""Document quality by ordinal regression on graded ratings.

One set of weights over hashed text features gives each document a score; ordered
thresholds on that score give the probability of every grade (cumulative logits).
Documents are kept by their probability of reaching a grade.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

DIMENSIONS = 1 << 20
MAX_RATED = 20_000
MIN_DEVIATION = 5.0
CACHE_WORDS = 1_000_000


def _slot(feature: str) -> int:
    return xxh64_intdigest(feature.encode("utf-8", "replace")) % DIMENSIONS


class TextFeatures:
    """Hashed features of whole texts: which words occur, and how words are written.

    A word counts once, without case and outer punctuation.  A word's form (`aaa!!` and
    `AB!` are `a!` and `A!`) counts by its share of all words, as does the share of
    words on lines that repeat.  Features of distinct words are remembered.
    """

    def __init__(self) -> None:
        self.known: dict[str, tuple[int, int]] = {}

    def _word(self, word: str) -> tuple[int, int]:
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        form = re.sub(r"[^\W\d_]+", lambda m: "A" if m[0].isupper() and len(m[0]) > 1 else "a", word)
        form = re.sub(r"(.)\1+", r"\1", re.sub(r"\d+", "0", form))[:8]
        bare = re.sub(r"^\W+|\W+$", "", word.lower())
        self.known[word] = found = _slot("word " + bare), _slot("form " + form)
        return found

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """(slots, values) of a text; a null or blank text has one feature, `blank`."""
        counts = Counter((text or "").split())
        total = sum(counts.values())
        if not total:
            return np.array([_slot("blank")]), np.ones(1)
        known = self.known
        seen, forms = set(), Counter()
        for word, n in counts.items():
            bare, form = known.get(word) or self._word(word)
            seen.add(bare)
            forms[form] += n
        lines = Counter(text.split("\n"))
        repeated = sum(len(line) * (n - 1) for line, n in lines.items()) / max(1, len(text))
        slots = [*seen, *forms, _slot("repeated lines"), _slot("distinct words")]
        values = [1.0] * len(seen) + [4 * n / total for n in forms.values()]
        return np.array(slots), np.array([*values, 4 * repeated, len(counts) / total])


@dataclass
class OrdinalModel:
    """P(grade <= k) = sigmoid(thresholds[k] - weights . features)."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: float) -> np.ndarray:
        """P(grade > k) for each k below the highest grade."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -50, 50)))


def fit_ordinal(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray,
                steps: int = 600, rate: float = 0.05, decay: float = 1e-4) -> OrdinalModel:
    """Maximum likelihood by Adam over all rows, with the thresholds kept in order.

    A feature keeps weight 0 unless its covariance with reaching some grade is more than
    `MIN_DEVIATION` standard errors from none: most words are rare and only add noise.
    """
    top = int(grades.max()) if len(grades) else 0
    if top == 0:
        raise ValueError("ratings of at least two grades are needed")
    kept = _telling_features(rows, grades, top)
    row = np.repeat(np.arange(len(rows)), [int(kept[s].sum()) for s, _ in rows])
    value = np.concatenate([v[kept[s]] for s, v in rows])
    used, slot = np.unique(np.concatenate([s[kept[s]] for s, _ in rows]), return_inverse=True)

    # Parameters: weights, the first threshold, then logs of the steps between thresholds.
    p = np.zeros(len(used) + top)
    p[len(used)] = -1.0
    m, v = np.zeros_like(p), np.zeros_like(p)
    for step in range(1, steps + 1):
        w, gaps = p[:len(used)], np.exp(p[len(used) + 1:])
        theta = np.concatenate([[-np.inf], p[len(used)] + np.concatenate([[0], np.cumsum(gaps)]),
                                [np.inf]])
        score = np.bincount(row, w[slot] * value, len(rows))
        high, low = (1 / (1 + np.exp(-np.clip(theta[grades + i] - score, -50, 50))) for i in (1, 0))
        inside = np.maximum(high - low, 1e-12)
        slope = 1 - high - low                                  # of the loss, by score
        g_theta = np.zeros(top + 2)
        np.add.at(g_theta, grades + 1, -high * (1 - high) / inside)
        np.add.at(g_theta, grades, low * (1 - low) / inside)
        later = np.cumsum(g_theta[1:-1][::-1])[::-1]
        grad = np.concatenate([np.bincount(slot, slope[row] * value, len(used)),
                               later[:1], later[1:] * gaps]) / len(rows)
        grad[:len(used)] += decay * w
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad ** 2
        p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(DIMENSIONS, np.float32)
    weights[used] = p[:len(used)]
    return OrdinalModel(weights, p[len(used)] + np.concatenate(
        [[0], np.cumsum(np.exp(p[len(used) + 1:]))]))


def _telling_features(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray,
                      top: int) -> np.ndarray:
    """Mask of the features that go with reaching some grade, see `fit_ordinal`."""
    reached = np.stack([grades > k for k in range(top)]).astype(float)
    mean = reached.mean(axis=1)
    total, squares = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)
    shared = np.zeros((top, DIMENSIONS))
    for at, (slot, value) in enumerate(rows):
        np.add.at(total, slot, value)
        np.add.at(squares, slot, value.astype(float) ** 2)
        for k in range(top):
            np.add.at(shared[k], slot, value * (reached[k, at] - mean[k]))
    spread = np.sqrt(np.maximum(squares - total ** 2 / len(rows), 0))
    return (np.abs(shared) > MIN_DEVIATION * reached.std(axis=1)[:, None] * spread).any(axis=0)


def fit_grades(docs: DataFrame, ratings: DataFrame, max_rated: int = MAX_RATED) -> OrdinalModel:
    """Fit on at most ``max_rated`` rows of ``ratings`` (doc_id, grade from 0), drawn by hash.

    Ratings without an id, grade or document are skipped; an id that repeats counts once.
    Without any documents the model is empty: there is nothing to grade.
    """
    drawn = ratings.select("doc_id", F.col("grade").cast("int").alias("grade")).where(
        F.col("doc_id").isNotNull() & F.col("grade").isNotNull()).orderBy(
        F.xxhash64("doc_id"), "doc_id", "grade").limit(max_rated)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        text = TextFeatures()
        for batch in batches:
            found = [text.of(t) for t in batch["text"]]
            yield pd.DataFrame({"grade": batch["grade"],
                                "slots": [s.astype("<i4").tobytes() for s, _ in found],
                                "amounts": [a.astype("<f4").tobytes() for _, a in found]})

    # At most max_rated ids, so the rated side is small at any corpus size.
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").groupBy("doc_id").agg(
        F.min(F.struct("text", "grade")).alias("rated")).select("rated.*")
    rated = texts.mapInPandas(
        features, "grade int, slots binary, amounts binary").toArrow()
    if not len(rated) and docs.isEmpty():
        return OrdinalModel(np.zeros(DIMENSIONS, np.float32), np.zeros(1))
    rows = [(np.frombuffer(s.as_buffer(), "<i4"), np.frombuffer(a.as_buffer(), "<f4"))
            for s, a in zip(rated["slots"], rated["amounts"])]
    model = fit_ordinal(rows, rated["grade"].to_numpy().astype(np.int64))
    del rated, rows
    pa.default_memory_pool().release_unused()                  # the driver has no more use for it
    return model


def _grader(docs: DataFrame, model: OrdinalModel, least_grade: int) -> Callable[[str], Column]:
    shared = docs.sparkSession.sparkContext.broadcast(model)   # DIMENSIONS weights, 4 MB

    @F.pandas_udf("expected_grade double, tail_probability double")
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        text, fitted = TextFeatures(), shared.value
        for batch in batches:
            tails = np.array([fitted.tails(float(fitted.weights[s] @ a))
                              for s, a in map(text.of, batch)]).reshape(len(batch), -1)
            yield pd.DataFrame({"expected_grade": tails.sum(axis=1),
                                "tail_probability": tails[:, least_grade - 1]})
    return grade


def with_grades(docs: DataFrame, model: OrdinalModel, least_grade: int) -> DataFrame:
    """``docs`` with its rows' expected_grade and tail_probability, P(grade >= least_grade).

    Columns of these names are replaced.  Whole texts are graded, null and empty ones as
    blank text.  Rows with null or repeated ids are graded like others; an empty table
    gives no rows.
    """
    own = "_" + "_".join(docs.columns)                         # a name that no column has
    rest = [F.col(c) for c in docs.columns if c not in ("expected_grade", "tail_probability")]
    return docs.select(*rest, _grader(docs, model, least_grade)("text").alias(own)).select(*rest, F.col(f"{own}.*"))


def graded_at_least(docs: DataFrame, model: OrdinalModel, least_grade: int) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are more likely than not to have
    ``least_grade`` or a higher one (see `with_grades`)."""
    return docs.where(_grader(docs, model, least_grade)("text").getField("tail_probability") >= 0.5)
