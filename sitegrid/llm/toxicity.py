"""Score texts for toxicity with a weighted lexicon and an Aho-Corasick automaton.

Texts are folded first, so that look-alike letters and digits put for letters don't hide a
word. The lexicon holds a few plain English insults and word beginnings learned from labelled
texts, each with a weight; longer beginnings that are harmless take their weight back. What a
text collects is set against its length by a small logistic model.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Insults that count in any corpus, with their weights before anything is learned.
INSULTS = {
    "idiot": 3.0, "moron": 3.0, "loser": 3.0, "stupid": 3.0, "scum": 3.0, "trash": 2.0,
    "pathetic": 3.0, "worthless": 3.0, "disgusting": 3.0, "clown": 2.0, "imbecile": 3.0, "bastard": 3.0,
}
#: Harmless phrases around a lexicon word.
EXCEPTIONS = ("trash can", "trash cans", "trash bin", "trash bins", "class clown", "class clowns", "clown fish", "clownfish", "sore loser", "sore losers")
#: Digits and signs put for letters, and Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = str.maketrans("013457@$авеорсухіјѕαοερντ", "oieastasabeopcyxijsaoepvt")
#: Characters that end a word.
BREAKS = str.maketrans(dict.fromkeys("\t\n\v\f\r\"'([{<*_-#|.,;:!?)]}>/\\=&%+~`^", " "))
_FOLDED = BREAKS | LOOKALIKES

MAX_LABELLED = 30_000  # labelled texts that are learned from, at most
MIN_PREFIX, MAX_PREFIX = 4, 12
MIN_DOCS = 4


def fold(text: str) -> str:
    """Lower-case, undo look-alikes and put a space for whatever ends a word."""
    return text.lower().translate(_FOLDED)


@dataclass
class ToxicityModel:
    """Weights by word beginning, harmless phrases, and the logistic model on top."""

    weights: dict[str, float] = field(default_factory=lambda: dict(INSULTS))
    exceptions: tuple[str, ...] = EXCEPTIONS
    coefficients: tuple[float, ...] = (-3.0, 1.5, 0.0, 0.5)

    def automaton(self):
        """An automaton over the folded text; values are weights, exceptions have a negative one."""
        import ahocorasick

        found = ahocorasick.Automaton()
        entries = {" " + word: weight for word, weight in self.weights.items()}
        for phrase in self.exceptions:
            inner = [w for term, w in self.weights.items() if f" {term}" in f" {phrase}"]
            if inner:
                entries[f" {phrase} "] = -sum(inner)  # whole words only
        for term, weight in entries.items():
            found.add_word(term, weight)
        if entries:
            found.make_automaton()
        return found if entries else None

    def features(self, texts: Iterator[str | None]) -> np.ndarray:
        """For each text: weight collected, weight per root of its words, and their number."""
        automaton, rows = self.automaton(), []
        for text in texts:
            folded = f" {fold(text or '')} "
            total = sum(weight for _, weight in automaton.iter(folded)) if automaton is not None else 0.0
            n = len(folded.split())
            rows.append((1.0, np.log1p(max(total, 0.0)), np.log1p(n), max(total, 0.0) / np.sqrt(n + 1.0)))
        return np.array(rows, float).reshape(-1, 4)

    def score(self, text: Column) -> Column:
        """Chance that a text is toxic, from 0 to 1. NULL, empty and blank texts have none."""
        model = self

        @F.pandas_udf("double")
        def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                features = model.features(texts)
                chance = 1 / (1 + np.exp(-np.clip(features @ np.array(model.coefficients), -30, 30)))
                yield pd.Series(np.where(features[:, 2] > 0, chance, 0.0))

        return toxicity(text)


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts hold each word beginning."""
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            counts[toxic].update({w[:k] for w in set(fold(text or "").split()) for k in range(MIN_PREFIX, min(len(w), MAX_PREFIX) + 1)})
    terms = [t for t in counts[1] if len(t) >= MIN_PREFIX]
    others = [t for t in counts[0] if t not in counts[1]]
    yield pa.RecordBatch.from_pydict({
        "term": pa.array(terms + others, pa.string()),
        "toxic": pa.array([counts[1][t] for t in terms] + [0] * len(others), pa.int64()),
        "other": pa.array([counts[0][t] for t in terms + others], pa.int64()),
    })


def _choose_terms(counts: pd.DataFrame, n_toxic: int, n_other: int, n_terms: int) -> dict[str, float]:
    """Beginnings that mark toxic texts beyond chance, none of them the beginning of another.

    The likelihood-ratio statistic ranks them; its bar rises with the number of beginnings
    looked at, so that a large vocabulary brings no chance finds.
    """
    toxic, other = counts["toxic"], counts["other"]
    share = n_toxic / (n_toxic + n_other)
    gain = 2 * (toxic * np.log(toxic / (share * (toxic + other))) + other * np.log(np.maximum(other, 1) / ((1 - share) * (toxic + other))))
    weight = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((other + 0.5) / (n_other + 1))
    ranked = counts.assign(gain=gain.round(6), weight=weight, length=counts["term"].str.len()).sort_values(["gain", "length", "term"], ascending=[False, True, True])
    chosen: dict[str, float] = {}
    beginnings: set[str] = set()
    for term, w in ranked.loc[ranked["gain"] > 2 * np.log(n_terms + 1) + 3, ["term", "weight"]].itertuples(index=False):
        own = {term[:k] for k in range(MIN_PREFIX, len(term) + 1)}
        if term not in beginnings and not own & chosen.keys():
            chosen[term] = float(w)
            beginnings |= own
    return chosen


def fit_toxicity(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn a model from ``text`` and ``toxic`` (0 or 1) of at most ``max_labelled`` rows.

    Rows beyond that number are left out by a hash of the text. Without toxic or without other
    texts the model keeps its plain lexicon. NULL labels are ignored.
    """
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    total = rows.count()
    if total > max_labelled:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1e6 * max_labelled / total))
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    model = ToxicityModel()
    if len(sizes) < 2:
        return model
    counts = rows.mapInArrow(_count_beginnings, "term string, toxic bigint, other bigint").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    )
    # Only beginnings with a clear lean come back, at most a few for each labelled toxic text.
    leaning = F.col("toxic") * sizes[0] >= 10 * F.col("other") * sizes[1]
    clear = (F.col("toxic") >= MIN_DOCS) & leaning
    marked = counts.groupBy(clear.alias("clear"), F.when(clear, F.col("term")).alias("term")).agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"), F.count(F.lit(1)).alias("terms")
    ).toPandas()
    learned = _choose_terms(marked[marked["clear"]], sizes[1], sizes[0], int(marked["terms"].sum()))
    model.weights = {w: x for w, x in INSULTS.items() if not any(w.startswith(t) for t in learned)} | learned

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = model.features(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([*map(pa.array, x.T), batch["toxic"].cast(pa.float64())], ["a", "b", "c", "d", "y"])

    measured = rows.mapInArrow(measure, "a double, b double, c double, d double, y double").toPandas().to_numpy()
    model.coefficients = tuple(_logistic(measured[:, :4], measured[:, 4]))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Newton's method with step halving for a logistic regression."""

    def loss(beta: np.ndarray) -> float:
        return float(np.logaddexp(0, x @ beta).sum() - y @ (x @ beta) + ridge / 2 * beta @ beta)

    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + ridge * np.eye(len(beta))
        step = np.linalg.solve(hessian, x.T @ (y - p) - ridge * beta)
        while loss(beta + step) > loss(beta) and np.abs(step).max() > 1e-9:
            step /= 2
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return beta


def score_documents(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= threshold``); texts without words score 0.

    Input columns with these names are replaced.
    """
    return docs.withColumn("score", model.score(F.col(text_col))).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """Leave out rows with a score of ``threshold`` or more. The others keep all their columns, whatever these are called."""
    return docs.where(model.score(F.col(text_col)) < threshold)
