"""Tell a document's language from the order of its most frequent n-grams.

A profile lists a language's most frequent runs of one to three characters,
most frequent first, taken from documents of known language. A document gets
such a list of its own; how far each of its n-grams stands from its place in a
language's profile, summed, is the distance to that language, and the nearest
language is the answer. Case and anything but letters play no part; a break
between words counts as one space.

Profiles are learned from a bounded, hash-chosen sample per language; every
document is then judged by its whole text.

Defined results for odd input: a text that is null or has no letter is ``und``
with score 0, and so is every text if there is nothing to learn from; ties go
to the language that comes first in code point order; repeated rows are judged
alike. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labsluice.llm.common import bounded_sample, map_batches
from labsluice.operators.lineage import ScratchArea

SAMPLE_PER_LANGUAGE = 500
PROFILE = 400                # n-grams in a profile
_PIECE = 1 << 20             # characters that are counted at a time
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _count_piece(text: str) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    letter = _letters()[codes]
    codes = np.where(letter, codes, 0).astype("u8")
    codes = codes[letter | np.append(True, letter[:-1])]      # one break between words
    inner = codes[1:-1] > 0
    two = codes[:-1] | codes[1:] << np.uint64(21)
    three = two[:-1] | codes[2:] << np.uint64(42)
    return np.unique(np.concatenate([codes[codes > 0] | np.uint64(1 << 63), two, three[inner]]),
                     return_counts=True)


def count_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of a text as numbers, and how often each occurs."""
    text = text or ""
    grams, counts = _count_piece(text[:_PIECE])
    for i in range(_PIECE, len(text), _PIECE):
        g, c = _count_piece(text[i:i + _PIECE])
        grams, place = np.unique(np.concatenate([grams, g]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, c])).astype("i8")
    return grams, counts


class Profiles:
    """The ranked n-grams of all languages, ready for comparison."""

    def __init__(self, ranked: dict[str, list[int]]):
        self.languages = sorted(ranked)
        self.grams = np.unique(np.array([g for x in ranked.values() for g in x], "u8"))
        self.rank = np.full((len(self.grams) + 1, len(ranked)), PROFILE, "i4")
        for j, language in enumerate(self.languages):
            own = np.array(ranked[language], "u8")
            self.rank[np.searchsorted(self.grams, own), j] = np.arange(len(own))

    def judge(self, text: str | None) -> tuple[str, float]:
        """The nearest language and its share of closeness among all languages."""
        grams, counts = count_grams(text)
        if not self.languages or not (grams >> np.uint64(63)).any():
            return UNKNOWN, 0.0
        top = grams[np.argsort(-counts, kind="stable")[:PROFILE]]
        at = np.searchsorted(self.grams, top)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != top] = len(self.grams)
        away = self.rank[at]
        off = np.where(away == PROFILE, PROFILE, np.abs(away - np.arange(len(top))[:, None])).sum(axis=0)
        near = 1 - off / (PROFILE * len(top))
        best = int(off.argmin())
        return self.languages[best], float(near[best] / near.sum()) if near.sum() > 0 else 0.0


def _language_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of one task's sample, summed per language before they move."""
    total: dict[str, dict[int, int]] = {}
    for batch in batches:
        for language, text in zip(*(c.to_pylist() for c in batch.columns)):
            own = total.setdefault(language, {})
            for g, n in zip(*(x.tolist() for x in count_grams(text))):
                own[g] = own.get(g, 0) + n
    for language, own in total.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(own), pa.string()),
             pa.array(np.array(list(own), "u8").view("i8")), pa.array(list(own.values()), pa.int64())],
            ["lang", "gram", "n"])


def learn_profiles(docs: DataFrame, scratch: ScratchArea,
                   per_language: int = SAMPLE_PER_LANGUAGE) -> Profiles:
    """Profiles from ``text`` and ``lang`` of ``docs``, about ``per_language`` documents each."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = bounded_sample(known.select("doc_id", F.col("lang").alias("_lang")), "doc_id", "_lang",
                            per_language).select("doc_id").distinct()
    sample = known.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text")
    counts = (map_batches(sample, _language_counts, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    counts = scratch.materialize(counts, "grams")
    # Only n-grams frequent enough to be in a profile leave their tasks: per
    # language, levels of frequency are counted until they fill the profile.
    level = F.floor(F.log2("n") * 4)
    above = Window.partitionBy("lang").orderBy(F.desc("level"))
    least = (counts.groupBy("lang", level.alias("level")).agg(F.count("gram").alias("size"))
             .withColumn("before", F.sum("size").over(above) - F.col("size"))
             .where(F.col("before") < PROFILE).groupBy("lang").agg(F.min("level").alias("least")))
    frequent = counts.join(least, "lang").where(level >= F.col("least")).select("lang", "n", "gram")
    out: dict[str, list[int]] = {}
    for r in sorted(frequent.collect(), key=lambda r: (r["lang"], -r["n"], r["gram"])):
        ranked = out.setdefault(r["lang"], [])
        if len(ranked) < PROFILE:
            ranked.append(r["gram"] % (1 << 64))
    return Profiles(out)


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every document."""
    sent = docs.sparkSession.sparkContext.broadcast(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.judge(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in found], pa.string()),
                 pa.array([s for _, s in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, lang_pred string, score double")
