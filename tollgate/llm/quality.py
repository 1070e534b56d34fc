"""Quality classifier trained on weak labels.

Several simple labellers look at every document and object to it or not.  Expectation
maximisation estimates from their agreements how reliable each one is, and so how
likely a document with given votes is good.  These probabilities are the labels of a
linear scorer over hashed character patterns, which then judges every document, also
where the labellers are undecided.

The labellers look at the form of a text only.  For the scorer to know words as well, it also sees
training documents a second time with their letters swapped, as bad ones: their form is
perfect, but no language puts letters together like that.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.mixing import uniform
from tollgate.llm.text import each, filled
from tollgate.session import ship_package

TRAINING_ROWS = 3000  # documents, about, that the scorer is trained on
BUCKETS = 1 << 12  # for runs of four characters by kind
LETTER_BUCKETS = 1 << 12  # for runs of three letters
WEIGHTS = BUCKETS + LETTER_BUCKETS + 1
SWAPPED = 4  # one in so many training documents is shown again with its letters swapped
# Every labeller is built to object to fewer good documents than this.  Without the bound,
# the estimate may take one common kind of bad text for the only one.
MOST_FALSE_OBJECTIONS = 0.002
# (statistic, largest value to which the labeller has no objection)
LABELLERS = (
    ("odd_marks", 0.04), ("capitals", 0.5), ("repeats", 0.2), ("bare_marks", 0.1), ("sameness", 0.9), ("marked_words", 0.3),
)

# Letters of other scripts arrive as bytes above 127 and count as small letters.
SHAPE = bytes(
    ord("a") if 97 <= b <= 122 or b > 127 else ord("A") if 65 <= b <= 90 else ord("0") if 48 <= b <= 57 else 32 if b in b" \t\n\r\v\f" else b
    for b in range(256)
)
COMMON_MARKS = b".,;:'\"()-?"


def statistics(text: bytes) -> list[float]:
    """The figures that the labellers judge, in their order, for a text with words."""
    shape, words = np.frombuffer(text.translate(SHAPE), np.uint8), text.split()
    counts = np.bincount(shape, minlength=256)
    small, large, digits, blanks = (int(counts[ord(c)]) for c in "aA0 ")
    marks = len(shape) - small - large - digits - blanks
    odd = marks - int(counts[list(COMMON_MARKS)].sum())
    prose = np.zeros(256, bool)
    prose[list(b"aA0 " + COMMON_MARKS)] = True
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    solid = shape != 32
    mark = solid & (shape != ord("a")) & (shape != ord("A")) & (shape != ord("0"))
    ends = solid & np.append(~solid[1:], True)
    begins = solid & np.append(True, ~solid[:-1])
    n = len(words)
    return [
        odd / len(shape), large / max(1, small + large), repeats / n, int((begins & ends & mark).sum()) / n,
        1 - len(set(words)) / n, int((ends & ~prose[shape]).sum()) / n,
    ]


def letters(text: bytes, swapped: bool = False) -> np.ndarray:
    """The code points of a text in lower case, 0 for ASCII characters that are no letters.

    ``swapped`` exchanges the letters that occur in it, each for the same other one throughout.
    """
    codes = np.frombuffer(text.decode(errors="replace").lower().encode("utf-32-le"), np.uint32)
    codes = np.where((codes > 127) | (codes >= 97) & (codes <= 122), codes, 0)
    if swapped:
        alphabet, place = np.unique(codes, return_inverse=True)
        first = int(alphabet[0] == 0)
        alphabet[first:] = np.random.default_rng(len(codes)).permutation(alphabet[first:])
        codes = alphabet[place]
    return codes


def features(text: bytes, swapped: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets and their weights, of a text with words.

    Runs of four characters by kind, runs of three letters, and the share of repeated words.  ``swapped``
    gives those of the text with its letters swapped.
    """
    shape = np.frombuffer(text.translate(SHAPE).ljust(4), np.uint8).astype(np.uint32)
    code = shape[:-3] | shape[1:-2] << 8 | shape[2:-1] << 16 | shape[3:] << 24
    found = np.pad(letters(text, swapped), 1)
    run = (found[:-2] * np.uint32(31) + found[1:-1]) * np.uint32(1009) + found[2:] if len(found) > 2 else found[:1]
    parts = []
    for codes, size, start in ((code, BUCKETS, 0), (run, LETTER_BUCKETS, BUCKETS)):
        counts = np.bincount((codes * np.uint32(2654435761)) >> np.uint32(33 - size.bit_length()), minlength=size)
        used = np.flatnonzero(counts)
        weights = np.sqrt(counts[used])
        parts.append((used + start, weights / np.linalg.norm(weights)))
    words = text.split()
    parts.append(([BUCKETS + LETTER_BUCKETS], [2 * sum(map(bytes.__eq__, words, words[1:])) / max(1, len(words))]))
    return np.concatenate([used for used, _ in parts]), np.concatenate([weights for _, weights in parts])


def votes(text: bytes) -> str:
    """One digit per labeller: 1 if it objects, else 0."""
    return "".join("1" if value > limit else "0" for value, (_, limit) in zip(statistics(text), LABELLERS, strict=True))


def estimate_labels(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """The probability of being good for each pattern of votes, given how often each occurs.

    Each labeller objects to good and to bad documents at two rates of its own,
    independently of the others given the quality.  Starts from doubt that grows with
    the number of objections.
    """
    votes = np.array([[int(v) for v in p] for p in patterns], float)
    count = np.array(list(patterns.values()), float)
    good = 1 / (2 + 2 * votes.sum(1)) + 0.4 * (votes.sum(1) == 0)
    for _ in range(rounds):
        log = []
        for weight in (count * good, count * (1 - good)):
            rate = (weight @ votes + 1) / (weight.sum() + 2)
            if not log:
                rate = np.minimum(rate, MOST_FALSE_OBJECTIONS)
            log.append(np.log((weight.sum() + 1) / (count.sum() + 2)) + votes @ np.log(rate) + (1 - votes) @ np.log(1 - rate))
        good = 1 / (1 + np.exp(np.clip(log[1] - log[0], -50, 50)))
    return dict(zip(patterns, good.tolist(), strict=True))


@dataclass(frozen=True)
class Scorer:
    weights: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        """The estimated probability that the text is good; 0 for a text without words."""
        if not text.split():
            return 0.0
        used, weight = features(text)
        return float(1 / (1 + np.exp(-np.clip(self.weights[used] @ weight + self.bias, -50, 50))))


def train(rows: list[tuple[np.ndarray, np.ndarray, float]], steps: int = 300, rate: float = 8.0, decay: float = 1e-5) -> Scorer:
    """Logistic regression on probabilities as labels, by gradient steps with momentum."""
    if not rows:
        return Scorer(np.zeros(WEIGHTS), 0.0)
    lengths = np.array([len(r[0]) for r in rows])
    starts = np.cumsum(lengths) - lengths
    bucket, value = np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows])
    label = np.array([r[2] for r in rows])
    weights, bias, pace, bias_pace = np.zeros(WEIGHTS), 0.0, np.zeros(WEIGHTS), 0.0
    for _ in range(steps):
        margin = np.add.reduceat(weights[bucket] * value, starts) + bias
        error = 1 / (1 + np.exp(-margin)) - label
        pace = 0.9 * pace - rate * (np.bincount(bucket, np.repeat(error, lengths) * value, WEIGHTS) / len(rows) + decay * weights)
        bias_pace = 0.9 * bias_pace - rate * 0.1 * error.mean()
        weights, bias = weights + pace, bias + bias_pace
    return Scorer(weights, float(bias))


def _per_text(function, field: pa.Field):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [function(text) for text in each(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(results, field.type)], names=["id", field.name])

    return run


def fit_scorer(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", training_rows: int = TRAINING_ROWS, seed: int = 5) -> Scorer:
    """Weigh the labellers on all documents and train the scorer on about ``training_rows``."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.encode(filled(F.col(text_col)), "UTF-8").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    voted = texts.mapInArrow(_per_text(lambda t: votes(t) if t.split() else None, pa.field("votes", pa.string())), f"id {kind}, votes string")
    # At most 2 to the power of the number of labellers rows.
    patterns = {r["votes"]: r["count"] for r in voted.filter("votes is not null").groupBy("votes").count().collect()}
    if not patterns:
        return train([])
    labels = estimate_labels(patterns)

    def examples(text: bytes) -> list[dict]:
        """The text as an example, or two, for the scorer."""
        if not text.split():
            return []
        label = labels.get(votes(text), 0.5)
        shown = [(False, label), (True, 0.0)] if len(text) % SWAPPED == 0 else [(False, label)]
        found = [(features(text, swapped), label) for swapped, label in shown]
        return [{"used": u.astype(np.int32).tobytes(), "weight": w.astype(np.float32).tobytes(), "label": label} for (u, w), label in found]

    shape = pa.list_(pa.struct([("used", pa.binary()), ("weight", pa.binary()), ("label", pa.float64())]))
    drawn = texts.filter(uniform(seed, F.col("id"), F.length("text")) < training_rows / max(1, sum(patterns.values())))
    rows = drawn.mapInArrow(_per_text(examples, pa.field("x", shape)), f"id {kind}, x array<struct<used:binary,weight:binary,label:double>>")
    return train([
        (np.frombuffer(r.used, np.int32), np.frombuffer(r.weight, np.float32), r.label)
        for r in rows.orderBy("id").select(F.inline("x")).collect()])


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scorer: Scorer | None = None, threshold: float = 0.5) -> DataFrame:
    """``id_col``, ``score`` (0 to 1) and ``kept`` (score of at least ``threshold``) for every row.

    Without a ``scorer`` one is fitted to ``docs`` first.  A NULL text, or one without
    words, scores 0.  Repeated rows score alike; NULL identifiers are kept as they are.
    """
    scorer = scorer or fit_scorer(docs, id_col, text_col)
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.encode(filled(F.col(text_col)), "UTF-8").alias("text"))
    scored = texts.mapInArrow(_per_text(scorer.score, pa.field("score", pa.float64())), f"id {texts.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).alias("kept"))


def good_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns included, that a scorer fitted to them keeps."""
    scorer = fit_scorer(docs, id_col, text_col)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(map(scorer.score, each(texts)), pa.float64())

    return docs.filter(score(F.encode(filled(F.col(text_col)), "UTF-8")) >= threshold)
