"""Language identification with Kneser-Ney character models.

Each language gets an interpolated Kneser-Ney model of character trigrams,
counted over all its training texts.  Its probabilities lie in sorted arrays, one
each for trigrams, pairs and characters, beside their 64-bit keys.  A text gets
the language whose model gives the lowest cross-entropy per character.

Letters of every script stay apart: three code points fill 63 bits, so a key
stands for one trigram only.  A model grows with the distinct trigrams of its
language, not with the number of texts.  Anything that is not a letter counts as
a blank, and runs of blanks as one.

Results for odd input: null texts and texts without a letter are ``und`` with
score 0.  Ties go to the first language in code-point order.  Without training
rows everything is ``und``.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.batches import TEXT_ROWS, exchange_rows, slices
from halfstar.llm.labels import remainder

UNKNOWN = "und"
# Bits of a code point.
BITS = 21
ONE, TWO = (1 << BITS) - 1, (1 << 2 * BITS) - 1
DISCOUNT = 0.75
# Distinct trigrams that a task counts before it passes them on.
HELD_TRIGRAMS = 1 << 20
# Share of a language's own texts that the threshold accepts.
ACCEPTED_SHARE = 0.995


@functools.cache
def _letters() -> np.ndarray:
    """Every code point that is a letter as itself, all others as 0."""
    return np.fromiter((c if chr(c).isalpha() else 0 for c in range(0x110000)), np.int64, 0x110000)


def trigrams(texts) -> tuple[np.ndarray, np.ndarray]:
    """The character trigrams of the texts in order, and how many each text has.

    A text begins and ends with a blank; one without letters has none.
    """
    parts = [f"\n{t.lower()}\n" for t in texts]
    code = np.frombuffer("".join(parts).encode("utf-32-le", "replace"), dtype="<u4")
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    c = _letters()[code]
    keep = c > 0
    keep[1:] |= c[:-1] > 0
    keep[(np.cumsum(sizes) - sizes)] = True
    c, doc = c[keep], np.repeat(np.arange(len(parts)), sizes)[keep]
    whole = doc[2:] == doc[:-2]
    gram = (c[:-2] << (2 * BITS)) | (c[1:-1] << BITS) | c[2:]
    return gram[whole], np.bincount(doc[2:][whole], minlength=len(parts))


def _summed(keys: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, rising, and the sum of ``n`` for each; without ``n``, how often each occurs."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, n, len(distinct)).astype(np.int64)


def trigram_counts(documents: DataFrame) -> DataFrame:
    """(lang, gram, n) over all rows with a language, summed in each task before the shuffle."""
    def count(batches):
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def rows():
            for lang, (gram, n) in held.items():
                yield pd.DataFrame({"lang": lang, "gram": gram, "n": n})
            held.clear()

        for batch in batches:
            for lang, own in batch.groupby("lang"):
                for _, part in slices(own["text"]):
                    counted = _summed(trigrams(part)[0])
                    if lang in held:
                        counted = _summed(*[np.concatenate(pair) for pair in zip(held[lang], counted)])
                    held[lang] = counted
                    if sum(len(gram) for gram, _ in held.values()) > HELD_TRIGRAMS:
                        yield from rows()
        yield from rows()

    known = documents.where(F.col("lang").isNotNull()).select("lang", "text")
    return (known.mapInPandas(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


@dataclass
class SortedLogs:
    """Log values beside their rising keys."""

    keys: np.ndarray
    logs: np.ndarray

    def get(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each wanted key, 0 if there is none, and whether there is one."""
        if not len(self.keys):
            return np.zeros(len(wanted)), np.zeros(len(wanted), bool)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found = self.keys[at] == wanted
        return np.where(found, self.logs[at], 0.0), found


@dataclass
class KneserNey:
    """One language's probabilities, and the weights of shorter contexts for what it hasn't seen."""

    trigrams: SortedLogs
    pairs: SortedLogs
    characters: SortedLogs
    after_two: SortedLogs
    after_one: SortedLogs
    unseen: float

    @classmethod
    def fit(cls, gram: np.ndarray, n: np.ndarray, alphabet: int) -> KneserNey:
        """The model of distinct, rising trigrams and their counts; ``alphabet`` is the number of possible characters."""
        pair, before = _summed(gram & TWO)  # how many characters come before each pair
        char, kinds = _summed(pair & ONE)
        blank = DISCOUNT * len(char) / max(kinds.sum(), 1) / alphabet
        p1 = np.maximum(kinds - DISCOUNT, 0) / max(kinds.sum(), 1) + blank

        def level(keys, counts, context, shorter):
            """Probabilities of ``keys`` within their contexts, and each context's weight of the shorter form."""
            known, total = _summed(context, counts)
            rest = DISCOUNT * _summed(context)[1] / total
            at = np.searchsorted(known, context)
            return np.maximum(counts - DISCOUNT, 0) / total[at] + rest[at] * shorter, SortedLogs(known, np.log(rest))

        p2, after_one = level(pair, before, pair >> BITS, p1[np.searchsorted(char, pair & ONE)])
        p3, after_two = level(gram, n, gram >> BITS, p2[np.searchsorted(pair, gram & TWO)])
        return cls(SortedLogs(gram, np.log(p3)), SortedLogs(pair, np.log(p2)), SortedLogs(char, np.log(p1)),
                   after_two, after_one, float(np.log(blank)) if len(char) else -float(np.log(alphabet)))

    def log_probabilities(self, gram: np.ndarray) -> np.ndarray:
        """The log probability of each trigram's last character after its first two."""
        out, found = self.trigrams.get(gram)
        rare = np.flatnonzero(~found)
        pair, known_pair = self.pairs.get(gram[rare] & TWO)
        char, known_char = self.characters.get(gram[rare] & ONE)
        single = self.after_one.get(gram[rare] >> BITS & ONE)[0] + np.where(known_char, char, self.unseen)
        out[rare] = self.after_two.get(gram[rare] >> BITS)[0] + np.where(known_pair, pair, single)
        return out


@dataclass
class LanguageModel:
    """The models of all languages, and the entropy up to which each accepts a text."""

    languages: list[str]
    models: list[KneserNey]
    sharpness: float = 8.0
    limits: np.ndarray | None = None

    def entropies(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text under each language, and the texts' trigram numbers."""
        gram, sizes = trigrams(texts)
        distinct, place = np.unique(gram, return_inverse=True)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        out = np.empty((len(sizes), len(self.languages)))
        for k, model in enumerate(self.models):
            p = model.log_probabilities(distinct)[place]
            out[:, k] = -np.bincount(doc, p, len(sizes)) / np.maximum(sizes, 1)
        return out, sizes

    def judge(self, texts) -> pd.DataFrame:
        """lang, score, entropy and accepted for each text."""
        parts = [pd.DataFrame({"lang": [], "score": [], "entropy": [], "accepted": []})]
        for _, part in slices(texts):
            if not self.languages:
                parts.append(pd.DataFrame({"lang": [UNKNOWN] * len(part), "score": 0.0, "entropy": 0.0, "accepted": False}))
                continue
            h, sizes = self.entropies(part)
            best = h.argmin(axis=1)
            lowest = h.min(axis=1)
            share = 1 / np.exp((lowest[:, None] - h) * self.sharpness).sum(axis=1)
            accepted = (sizes > 0) & ((lowest <= self.limits[best]) if self.limits is not None else True)
            parts.append(pd.DataFrame({
                "lang": np.where(sizes > 0, np.array(self.languages, dtype=object)[best], UNKNOWN),
                "score": np.where(sizes > 0, share, 0.0), "entropy": lowest, "accepted": accepted}))
        return pd.concat(parts[1:] or parts, ignore_index=True)

    def predict(self, text: Column) -> Column:
        """A struct of lang, score (0 to 1), entropy, and accepted.

        ``accepted`` is false for a text that the chosen language's model finds
        less likely than nearly all of that language's own texts.
        """
        shared = SparkSession.getActiveSession().sparkContext.broadcast(self)

        @F.pandas_udf("lang string, score double, entropy double, accepted boolean")
        def language(texts: pd.Series) -> pd.DataFrame:
            return shared.value.judge(texts)

        return language(text)


def fit_language(documents: DataFrame) -> LanguageModel:
    """Models of all languages in (text, lang) rows, with rejection limits taken from all of these texts."""
    exchange_rows(documents.sparkSession, TEXT_ROWS)
    counts = trigram_counts(documents).toPandas().sort_values(["lang", "gram"])
    alphabet = len(np.unique(counts["gram"].to_numpy() & ONE)) + 1
    own = {lang: KneserNey.fit(c["gram"].to_numpy(), c["n"].to_numpy(), alphabet) for lang, c in counts.groupby("lang")}
    model = LanguageModel(list(own), list(own.values()))
    if not own:
        return model
    model.limits = rejection_limits(documents, model)
    return model


def rejection_limits(documents: DataFrame, model: LanguageModel) -> np.ndarray:
    """The entropy that ``ACCEPTED_SHARE`` of each language's own, rightly recognised texts stay below.

    Every text with a language is judged, and one row per language reaches the
    driver.  A language none of whose texts is recognised has no limit.
    """
    judged = documents.where(F.col("lang").isNotNull()).select("lang", model.predict(F.col("text")).alias("p"))
    own = F.when((F.col("p.lang") == F.col("lang")) & (F.col("p.score") > 0), F.col("p.entropy"))
    found = judged.groupBy("lang").agg(F.percentile_approx(own, ACCEPTED_SHARE).alias("limit")).collect()
    limits = {r.lang: r.limit for r in found if r.limit is not None}
    return np.array([limits.get(lang, np.inf) for lang in model.languages])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the documents with a known one.

    ``held_out`` marks the documents that the models never see.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_language(documents.where(remainder(3) != 1))
    return (documents.select("doc_id", (remainder(3) == 1).alias("held_out"), model.predict(F.col("text")).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.entropy", "p.accepted"))
