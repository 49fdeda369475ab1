"""Expected grade of documents, by ordinal regression on graded ratings.

A cumulative-link model: one weight for each hashed feature of a text and an ordered
threshold between neighbouring grades. The probability of a grade above k is the logistic
function of the text's score less threshold k.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listlens.llm.hashed_text import N_WEIGHTS, Features, descend, features, labelled_sample, linear_scores, sigmoid
from listlens.llm.spans import find_words, text_blocks

#: Rows of each grade that the model is trained on, at most.
SAMPLE_PER_GRADE = 1500
#: Share of the documents of the highest grade that are to be selected.
SHARE_SELECTED = 0.9
#: Parts of the sample that are held back in turn to find the probability for that.
FOLDS = 4


def thresholds(extra: np.ndarray) -> np.ndarray:
    """Ordered thresholds from a first one and the logarithms of the steps between them."""
    return np.cumsum(np.concatenate((extra[:1], np.exp(extra[1:]))))


def _telling(found: Features, grade: np.ndarray, shown: np.ndarray, n_grades: int) -> np.ndarray:
    """How far each feature tells neighbouring grades apart beyond what chance does.

    That is the root of twice its log-likelihood ratio, less the logarithm of the number of
    features. So a few rows suffice for a word that only one grade has, and no weight is
    spent on the very many words that happen to stand in a few rows of a grade.
    """
    best = np.zeros(N_WEIGHTS)
    for low in range(n_grades - 1):
        sides = [shown & (grade == g) for g in (low, low + 1)]
        sizes, having = [s.sum() for s in sides], [found.rows_with(s) for s in sides]
        if all(sizes):
            ratio = np.zeros(N_WEIGHTS)
            for size, n in zip(sizes, having, strict=True):
                for cells, of_both in ((n, sum(having)), (size - n, sum(sizes) - sum(having))):
                    some = cells > 0
                    ratio[some] += 2 * cells[some] * np.log(cells[some] * sum(sizes) / (of_both[some] * size))
            best = np.maximum(best, ratio)
    return np.sqrt(np.maximum(best - np.log(max(len(found.used_columns), 1)), 0))


def _fit(found: Features, grade: np.ndarray, shown: np.ndarray, n_grades: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds learned from the shown rows."""
    scale = _telling(found, grade, shown, n_grades)
    telling = found.only(scale > 0)
    above = grade[:, None] > np.arange(n_grades - 1)
    # Each grade weighs the same, however many rows it has.
    sizes = np.bincount(grade[shown], minlength=n_grades)
    balance = (shown / np.maximum(sizes, 1)[grade])[:, None] / max(np.count_nonzero(sizes), 1)

    def slopes(weights: np.ndarray, extra: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        off = (sigmoid(telling.scores(weights * scale)[:, None] - thresholds(extra)) - above) * balance
        later = np.cumsum(-off.sum(0)[::-1])[::-1]
        return telling.gradient(off.sum(1)) * scale + 1e-5 * weights, later * np.append(1, np.exp(extra[1:]))

    weights, extra = descend(slopes, n_grades - 1, rounds=120)
    return weights * scale, thresholds(extra)


def _trainer(n_grades: int, share_selected: float) -> Callable[[pa.Table], pa.Table]:
    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        found, grade = features(sample["text"]), sample["label"].to_numpy()
        # The grades are dealt evenly over the folds.
        fold = np.empty(len(grade), int)
        fold[np.argsort(grade, kind="stable")] = np.arange(len(grade)) % FOLDS
        tail = np.zeros(len(grade))
        for held in range(FOLDS):
            weights, steps = _fit(found, grade, fold != held, n_grades)
            tail[fold == held] = sigmoid(found.scores(weights) - steps[-1])[fold == held]
        top = tail[grade == n_grades - 1]
        least_tail = np.quantile(top, 1 - share_selected) if len(top) else 0.5
        weights, steps = _fit(found, grade, np.ones(len(grade), bool), n_grades)
        return pa.table({"model": [np.concatenate((weights, steps, [least_tail])).astype(np.float32).tobytes()]})

    return fit


def _grader(model: bytes | None, n_grades: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def grade(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.frombuffer(model, np.float32) if model else np.append(np.zeros(N_WEIGHTS + n_grades - 1, np.float32), np.float32(0.5))
        for batch in batches:
            scores = np.zeros(len(batch))
            for start, end, data, at in text_blocks(batch.column(1)):
                scores[start:end] = linear_scores(find_words(data, at), numbers[:N_WEIGHTS])
            above = sigmoid(scores[:, None] - numbers[N_WEIGHTS:-1])
            tail = np.ascontiguousarray(above[:, -1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(above.sum(1)), pa.array(tail), pa.array(tail >= numbers[-1])],
                ["doc_id", "expected_grade", "top_probability", "selected"])

    return grade


def grade_documents(documents: DataFrame, ratings: DataFrame, n_grades: int = 3, share_selected: float = SHARE_SELECTED) -> DataFrame:
    """Grade every whole text by a model trained on ratings.

    ratings: doc_id and grade, from 0 to n_grades - 1; other grades and nulls are ignored.
    Returns a row per input row: doc_id, expected_grade (0 to n_grades - 1),
    top_probability (of the highest grade) and selected. Documents are selected from the
    probability on that share_selected of the highest grade's rated documents reached when
    they were held back from training.

    A null text is graded as an empty one. Without ratings every document has the
    probability 0.5 of each step.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    ratings = ratings.select("doc_id", F.col("grade").cast("int").alias("label"))
    sample = labelled_sample(documents, ratings, list(range(n_grades)), SAMPLE_PER_GRADE)
    fitted = sample.groupBy().applyInArrow(_trainer(n_grades, share_selected), "model binary").first()
    return documents.mapInArrow(
        _grader(bytes(fitted.model) if fitted else None, n_grades),
        "doc_id bigint, expected_grade double, top_probability double, selected boolean")
