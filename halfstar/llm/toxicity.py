"""Toxicity scores from a counterfactually regularised classifier.

A logistic model reads which words, and which 4, 6 and 8 byte word beginnings,
a text holds, and which 2 and 3 character pieces of words in scripts that may
not part words by spaces.  Labelled texts that name a group of people are copied with the
group swapped for another one ("women" for "men"), and the fit penalises any
change of score between the two.  A neutral mention of a group then says
nothing about toxicity, even if the labelled toxic texts name it more often.

Results for odd input: null, empty and wordless texts get the score of a text
without evidence; a training set without rows scores everything 0, and one
with a single label scores everything near that label.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.batches import TEXT_ROWS, exchange_rows, slices
from halfstar.llm.labels import labelled_sample, remainder
from halfstar.llm.words import Words

PREFIXES = (4, 6, 8)
GRAMS = (2, 3)
FEATURE_BITS = 20
# Labelled documents that a fit reads at most.
MAX_LABELLED = 12_000
# Standard errors by which a feature must favour toxic texts to be used.
MIN_EVIDENCE = 2.0

# Terms that may stand for each other: swapping them must not change a score.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "citizens", "foreigners"),
    ("frauen", "männer"), ("christen", "muslime", "juden"), ("ausländer", "einheimische"),
    ("femmes", "hommes"), ("chrétiens", "musulmans", "juifs"), ("étrangers", "citoyens"),
    ("mujeres", "hombres"), ("cristianos", "musulmanes", "judíos"), ("extranjeros", "ciudadanos"),
)


def swapped(text: str, groups=IDENTITY_TERMS) -> str:
    """``text`` in lower case with every identity term replaced by the next one of its group."""
    following = {term: g[(i + 1) % len(g)] for g in groups for i, term in enumerate(g)}
    pattern = r"\b(?:" + "|".join(sorted(map(re.escape, following), key=len, reverse=True)) + r")\b"
    return re.sub(pattern, lambda m: following[m[0]], text.lower())


def hashed_features(texts):
    """(text numbers, features) for each kind of feature, as often as they occur."""
    words = Words(texts)
    kinds = [(words.doc, h) for h in words.hashes(PREFIXES)] + words.grams(GRAMS)
    for kind, (doc, h) in enumerate(kinds):
        yield doc, (h >> np.uint64(64 - FEATURE_BITS)).astype(np.int64) ^ (kind * 0x9E37)


def present_features(texts) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) pairs, once for each feature that a text holds."""
    pairs = np.unique(np.concatenate([(doc << FEATURE_BITS) | feature for doc, feature in hashed_features(texts)]))
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


@dataclass
class ToxicityModel:
    """Sorted feature numbers with their weights, and the score of no evidence in logits."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def logits(self, texts) -> np.ndarray:
        out = np.full(len(texts), self.bias)
        table = np.zeros(1 << FEATURE_BITS)
        table[self.features] = self.weights
        for first, part in slices(texts):
            found = []
            for doc, feature in hashed_features(part):
                hit = np.flatnonzero(table[feature])
                found.append((doc[hit] << FEATURE_BITS) | feature[hit])
            found = np.unique(np.concatenate(found))
            out[first:first + len(part)] += np.bincount(
                found >> FEATURE_BITS, table[found & ((1 << FEATURE_BITS) - 1)], len(part))
        return out

    def score(self, text: Column) -> Column:
        """The probability that a text is toxic."""
        model = self

        @F.pandas_udf("double")
        def toxicity(texts: pd.Series) -> pd.Series:
            return pd.Series(1 / (1 + np.exp(-np.clip(model.logits(texts), -500, 500))))

        return toxicity(text)


def _fit(doc, feature, label, delta, prior: float, penalty: float, steps: int = 150) -> ToxicityModel:
    """Adaptive gradient descent on the log loss plus the counterfactual penalty.

    ``delta`` holds (swapped text, feature, +1 or -1) for features that a swap
    adds or removes.
    """
    n = len(label)
    if not n:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -745.0)
    size = 1 << FEATURE_BITS
    toxic = np.bincount(feature, label[doc], size)
    clean = np.bincount(feature, minlength=size) - toxic
    positives = label.sum()
    odds = (np.log((toxic + 0.5) / (positives + 1)) - np.log((clean + 0.5) / (n - positives + 1)))
    evidence = odds / np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    used = np.flatnonzero(evidence > MIN_EVIDENCE)
    slot = np.full(size, -1)
    slot[used] = np.arange(len(used))

    keep = slot[feature] >= 0
    doc, column = doc[keep], slot[feature[keep]]
    value = odds[used][column]
    pair, swap_column, sign = delta
    keep = slot[swap_column] >= 0
    pair, swap_column, sign = pair[keep], slot[swap_column[keep]], sign[keep]
    swap_value = sign * odds[used][swap_column]
    pairs = int(pair.max()) + 1 if len(pair) else 0

    w, seen = np.zeros(len(used)), np.full(len(used), 1e-8)
    b = float(np.log((positives + 0.5) / (n - positives + 0.5)))
    b_seen = 1e-8
    for _ in range(steps):
        z = np.bincount(doc, value * w[column], n) + b
        error = 1 / (1 + np.exp(-np.clip(z, -500, 500))) - label
        g = np.bincount(column, value * error[doc], len(w)) / n + prior / n * w
        if pairs:
            change = np.bincount(pair, swap_value * w[swap_column], pairs)
            g += 2 * penalty / pairs * np.bincount(swap_column, swap_value * change[pair], len(w))
        seen += g * g
        w -= 0.1 * g / np.sqrt(seen)
        gb = error.mean()
        b_seen += gb * gb
        b -= 0.1 * gb / np.sqrt(b_seen)
    return ToxicityModel(used, w * odds[used], b)


def fit_toxicity(labelled: DataFrame, *, groups=IDENTITY_TERMS, penalty: float = 10.0,
                 prior: float = 3.0) -> ToxicityModel:
    """Fit on (text, label) rows, a sample whose size the caller has bounded.

    Tasks turn texts into feature numbers; only those reach the driver.
    ``penalty`` weighs the squared score change between a text and its swapped
    copy, ``prior`` the size of the weights.
    """
    def features(batches):
        for batch in batches:
            for first, part in slices(batch["text"]):
                doc, feature = present_features(part)
                other = [swapped(t, groups) for t in part]
                changed = [i for i, t in enumerate(part) if other[i] != t.lower()]
                added = {i: set() for i in changed}
                removed = {i: set() for i in changed}
                if changed:
                    new_doc, new_feature = present_features([other[i] for i in changed])
                    for k, i in enumerate(changed):
                        old = set(feature[doc == i].tolist())
                        new = set(new_feature[new_doc == k].tolist())
                        added[i], removed[i] = new - old, old - new
                bounds = np.searchsorted(doc, np.arange(len(part) + 1))
                feature = feature.astype("<i4")
                yield pd.DataFrame({
                    "label": batch["label"].iloc[first:first + len(part)].to_numpy(),
                    "features": [feature[a:b].tobytes() for a, b in zip(bounds, bounds[1:])],
                    "added": [np.array(sorted(added.get(i, ())), "<i4").tobytes() for i in range(len(part))],
                    "removed": [np.array(sorted(removed.get(i, ())), "<i4").tobytes() for i in range(len(part))],
                })

    exchange_rows(labelled.sparkSession, TEXT_ROWS)
    rows = labelled.select("text", F.col("label").cast("double")).mapInPandas(
        features, "label double, features binary, added binary, removed binary").toPandas()

    def flat(column, only=None):
        parts = [np.frombuffer(x, "<i4") for x in (rows[column] if only is None else rows[column][only])]
        number = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        return number, np.concatenate(parts or [np.zeros(0, "<i4")]).astype(np.int64)

    swaps = (rows["added"].str.len() + rows["removed"].str.len()) > 0
    (a, added), (r, removed) = flat("added", swaps), flat("removed", swaps)
    delta = (np.concatenate([a, r]), np.concatenate([added, removed]),
             np.concatenate([np.ones(len(a)), -np.ones(len(r))]))
    doc, feature = flat("features")
    return _fit(doc, feature, rows["label"].to_numpy(float), delta, prior, penalty)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, fitted on four fifths of the labelled ones.

    ``held_out`` marks the documents whose labels the fit never sees.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(remainder(5) != 0)
    model = fit_toxicity(labelled_sample(documents, labels, "toxic", MAX_LABELLED))
    return (documents.select("doc_id", (remainder(5) == 0).alias("held_out"),
                             model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
