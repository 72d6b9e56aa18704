"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features, and those of the lines before and
after it, score the two labels; a transition table ties neighbouring labels
together.  Forward-backward gives each line's probability of being good, and
their mean, weighted by line length, is the document's quality.

The field is fitted on a bounded sample of labelled documents whose lines all
take the document's label.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from digit_audit.llm.shared import text_or_empty

UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = bytes(range(48, 58))
STOPS = b".,;:'\"()-?"
OTHER_SIGNS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in STOPS)

# Labelled documents used for fitting.
TRAINING_DOCUMENTS = 3000
STEPS = 120


def line_features(line: str) -> tuple[float, ...]:
    """Shares of character classes and of repeated words in one line."""
    raw = line.encode("utf-8", "replace")
    words = line.split()
    n, w = max(len(raw), 1), max(len(words), 1)

    def count(chars: bytes) -> int:
        return len(raw) - len(raw.translate(None, chars))

    upper, lower = count(UPPER), count(LOWER)
    return (
        1.0,
        upper / max(upper + lower, 1),
        count(OTHER_SIGNS) / n * 4,
        count(DIGITS) / n,
        count(STOPS) / n * 4,
        sum(map(eq, words, words[1:])) / w,
        len(set(words)) / w,
        min(len(line) / w, 30) / 10,
        min(len(line), 400) / 400,
    )


WIDTH = len(line_features(""))


@dataclass(frozen=True)
class LineField:
    """``weights`` score a line as good against bad; ``transitions[a, b]`` follow label a by b."""

    weights: np.ndarray
    transitions: np.ndarray


@dataclass(frozen=True)
class Lines:
    """The lines of some documents, longest document first: features, sizes and where each begins."""

    features: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    order: np.ndarray


def lines_of(texts: list[str]) -> Lines:
    split = [t.split("\n") for t in texts]
    order = np.argsort([-len(x) for x in split], kind="stable")
    rows = [line for i in order for line in split[i]]
    own = np.array([line_features(x) for x in rows], dtype=float).reshape(-1, WIDTH)
    counts = np.array([len(split[i]) for i in order], dtype=int)
    starts = np.cumsum(counts) - counts
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[starts], after[starts + counts - 1] = 0, 0
    return Lines(np.hstack([own, before, after]), np.array([len(x) for x in rows], dtype=float), starts, counts, order)


def forward_backward(field: LineField, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of each label pair."""
    scores = np.clip(lines.features @ field.weights, -30, 30)
    local = np.stack([np.ones_like(scores), np.exp(scores)], axis=1)
    local /= local.sum(axis=1, keepdims=True)
    step = np.exp(np.clip(field.transitions, -30, 30))
    ahead, back = local.copy(), np.ones_like(local)
    longest = int(lines.counts.max(initial=0))
    active = [int((lines.counts > t).sum()) for t in range(longest)]
    for t in range(1, longest):
        at = lines.starts[: active[t]] + t
        now = (ahead[at - 1] @ step) * local[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(longest - 1, 0, -1):
        at = lines.starts[: active[t]] + t
        coming = local[at] * back[at]
        joint = ahead[at - 1][:, :, None] * step * coming[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        now = coming @ step.T
        back[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = ahead * back
    return both[:, 1] / both.sum(axis=1), pairs


def fit(texts: list[str], good: list[bool]) -> LineField:
    """The field that best explains the labelled texts; an even one if a label is missing."""
    field = LineField(np.zeros(3 * WIDTH), np.zeros((2, 2)))
    if len(set(good)) < 2:
        return field
    lines = lines_of(texts)
    of_doc = np.array(good, dtype=float)[lines.order]
    truth = np.repeat(of_doc, lines.counts)
    seen = np.diag([((1 - of_doc) * (lines.counts - 1)).sum(), (of_doc * (lines.counts - 1)).sum()])
    # Documents weigh alike however many lines they have.
    each = np.repeat(1 / lines.counts, lines.counts)
    theta, mean, spread = np.zeros(3 * WIDTH + 4), 0.0, 0.0
    for i in range(1, STEPS + 1):
        field = LineField(theta[:-4], theta[-4:].reshape(2, 2))
        good_now, pairs = forward_backward(field, lines)
        slope = np.concatenate(
            [lines.features.T @ ((truth - good_now) * each) / len(texts), ((seen - pairs) / max(len(truth), 1)).ravel()]
        )
        slope -= 1e-4 * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta = theta + 0.2 * (mean / (1 - 0.9**i)) / (np.sqrt(spread / (1 - 0.99**i)) + 1e-8)
    return LineField(theta[:-4], theta[-4:].reshape(2, 2))


def document_scores(field: LineField, texts: list[str]) -> np.ndarray:
    """The length-weighted mean probability of good lines in each text, 0 to 1."""
    if not texts:
        return np.empty(0)
    lines = lines_of(texts)
    good, _ = forward_backward(field, lines)
    weight = lines.sizes + 1e-3
    out = np.empty(len(texts))
    out[lines.order] = np.add.reduceat(good * weight, lines.starts) / np.add.reduceat(weight, lines.starts)
    return np.clip(out, 0, 1)


def is_held_out(id_column: str | Column) -> Column:
    """Whether a document's label is kept for testing: one id in five, by its checksum."""
    id_column = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text"
) -> LineField:
    """Fit on at most ``max_documents`` labelled documents outside the held-out fifth.

    ``labels`` has the id and ``quality`` (1 good, 0 bad; others are ignored).  The
    sample is the same in every run: the ids with the smallest hashes.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col(id_col).isNotNull() & ~is_held_out(id_col))
        .groupBy(F.col(id_col).alias("labelled_id"))
        .agg(F.min("quality").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(max_documents)
    )
    rows = (
        docs.select(F.col(id_col).alias("labelled_id"), text_or_empty(text_col).alias("sample_text"))
        .join(F.broadcast(chosen), "labelled_id")
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "sample_text")
        .limit(max_documents)
        .collect()
    )
    return fit([r["sample_text"] for r in rows], [r["label"] == 1 for r in rows])


def quality_score(field: LineField, text_col: str = "text") -> Column:
    """A column with the quality, 0 to 1, of the whole text in ``text_col``."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [document_scores(field, texts.iloc[i : i + 500].tolist()) for i in range(0, len(texts), 500)]
        return pd.Series(np.concatenate(parts) if parts else np.empty(0), index=texts.index)

    return score(text_or_empty(text_col))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Per document: ``doc_id, held_out, score`` and ``predicted`` (1 from ``threshold`` on).

    Missing texts score as empty ones; repeated rows are each scored; without both
    labels in the sample every score is 0.5.
    """
    field = fit_quality(docs, labels)
    return docs.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), quality_score(field).alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, unchanged, whose quality is at least ``threshold``."""
    return docs.where(quality_score(fit_quality(docs, labels)) >= threshold)
