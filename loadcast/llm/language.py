"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language in order. A document
gets a profile of its own, and the language with the smallest out-of-place
distance wins: the sum, over the document's n-grams, of how far apart the two
ranks are. An n-gram that a language's profile lacks counts as far as possible.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.llm.storage import cut
from loadcast.llm.text import slices

PROFILE = 300
UNKNOWN = "und"
TAIL = 0.01  # share of a language's own texts in its low tail
ENOUGH = 20  # different texts from which a tail can be read
LEAST = 0.05  # no text passes with a lower score, however short
SLACK = 1.5  # room below the tail, in distances between tail and median
_CHAR_BITS = np.int64(18)  # letters end below U+40000

_LETTERS: list[np.ndarray] = []


def letter_codes(text: str) -> np.ndarray:
    """Lower-case letters as numbers, with one 0 before, between and after words."""
    if not _LETTERS:
        table = np.zeros(0x110000, dtype=np.int64)
        for c in range(0x40000):
            if chr(c).isalpha():
                low = chr(c).lower()
                table[c] = ord(low) if len(low) == 1 else c
        _LETTERS.append(table)
    codes = np.append(0, _LETTERS[0][np.frombuffer(f"{text} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)])
    keep = codes != 0
    keep[1:] |= codes[:-1] != 0
    return codes[keep]


def grams(codes: np.ndarray) -> np.ndarray:
    """All 1-, 2- and 3-grams as numbers; word boundaries count in the longer ones only."""
    two = (codes[:-1] << _CHAR_BITS) | codes[1:] | 1 << 54
    three = (codes[:-2] << 2 * _CHAR_BITS) | (codes[1:-1] << _CHAR_BITS) | codes[2:] | 1 << 55
    return np.concatenate([codes[codes != 0], two, three])


def gram_counts(documents: DataFrame) -> DataFrame:
    """How often each n-gram occurs in the texts of each language (columns lang, gram, n)."""
    def merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        values, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return values, np.bincount(at, np.concatenate([p[1] for p in parts])).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for part in (p for b in batches for p in slices(b, "text")):
            by_lang: dict[str, list[str]] = {}
            for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                known = totals.setdefault(lang, [])
                known.append(np.unique(grams(letter_codes(" ".join(texts))), return_counts=True))
                if len(known) > 16:
                    totals[lang] = [merge(known)]
        for lang, parts in totals.items():
            values, counts = merge(parts)
            yield pa.record_batch([pa.array([lang] * len(values), pa.string()), pa.array(values), pa.array(counts)], names=["lang", "gram", "n"])

    usable = documents.where("text is not null and lang is not null").select("lang", "text")
    return usable.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class Profiles:
    """Rank of every profile n-gram in every language; ``size`` where a language lacks it."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def closest(self, text: str | None) -> tuple[str, float]:
        """Language with the smallest out-of-place distance and 1 minus that distance over the largest possible one."""
        return self.match(letter_codes(text or ""))[:2]

    def match(self, codes: np.ndarray) -> tuple[str, float, int]:
        """Closest language and score of letter codes, and the size class of the text: the bit length of its number of different n-grams."""
        if not codes.any() or not self.languages:
            return UNKNOWN, 0.0, 0
        values, counts = np.unique(grams(codes), return_counts=True)
        top = values[np.argsort(-counts, kind="stable")[: self.size]]
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        known = self.grams[at] == top
        own = np.arange(len(top))
        apart = np.abs(self.ranks[at[known]] - own[known, None]).sum(axis=0) + self.size * int((~known).sum())
        best = int(apart.argmin())
        return self.languages[best], float(1 - apart[best] / (self.size * len(top))), len(values).bit_length()


def learn_profiles(labelled: DataFrame, size: int = PROFILE) -> Profiles:
    """Profiles of all languages in ``labelled`` (columns text, lang), from counts over every row.

    Only the ``size`` leading n-grams per language leave the cluster. Ties in
    frequency are broken by the n-gram itself.
    """
    ranked = Window.partitionBy("lang").orderBy(F.col("n").desc(), "gram")
    rows = (
        cut(gram_counts(labelled)).withColumn("rank", F.row_number().over(ranked) - 1)
        .where(F.col("rank") < size).select("lang", "gram", "rank").toPandas()
    )
    languages = sorted(rows["lang"].unique())
    values, at = np.unique(rows["gram"].to_numpy(dtype=np.int64), return_inverse=True)
    ranks = np.full((len(values), len(languages)), size, dtype=np.int64)
    ranks[at, np.searchsorted(languages, rows["lang"].to_numpy()) if languages else []] = rows["rank"]
    return Profiles(languages, values, ranks, size)


def in_test_fold(id_column: str = "doc_id") -> Column:
    """One document in four, by a checksum of its id, is kept from training."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2


def predicted(profiles: Profiles) -> Column:
    """Language and score of the column ``text`` as a struct."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [profiles.closest(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    return predict("text")


def identify_languages(documents: DataFrame, size: int = PROFILE) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones outside the test fold.

    Returns doc_id, held_out, lang_pred and score (0 to 1). A null text or one
    without letters is ``und`` with score 0, as is everything if no row is
    labelled. Only the text enters a prediction.
    """
    held_out = F.coalesce(in_test_fold(), F.lit(False))
    profiles = learn_profiles(documents.where(~held_out), size)
    return documents.select("doc_id", held_out.alias("held_out"), predicted(profiles).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def score_limits(labelled: DataFrame, profiles: Profiles) -> np.ndarray:
    """Least score of a text in each language (rows) and size class (columns), from the scores of all labelled texts.

    Every text is scored whole and by its first 16, 32, 64 ... letters, so that
    short texts have a limit too; equal texts count once. The limit lies below
    the low tail of the scores, by ``SLACK`` times the distance from the tail to
    their median. A class with too few texts takes the limit of the next smaller
    one, and a language without any takes the lowest of the others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            seen = set()
            for text in part.column("text").to_pylist():
                codes = letter_codes(text)
                for n in [*(2**k for k in range(4, 13) if 2**k < len(codes)), len(codes)]:
                    lang, score, size = profiles.match(codes[:n])
                    if lang != UNKNOWN:
                        key = hashlib.blake2b(codes[:n].tobytes(), digest_size=8).digest()
                        seen.add((int.from_bytes(key, "big", signed=True), lang, size, int(score * 1000)))
            columns = list(zip(*seen)) or [()] * 4
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int32(), pa.int32()))], names=["key", "lang", "size", "score"])

    usable = labelled.where("text is not null and lang is not null").select("text")
    scores = usable.mapInArrow(run, "key long, lang string, size int, score int").distinct().groupBy("lang", "size", "score").count().toPandas()
    limits = np.full((len(profiles.languages), 64), np.nan)
    for (lang, size), rows in scores.sort_values("score").groupby(["lang", "size"]):
        below = rows["count"].cumsum().to_numpy()
        if below[-1] >= ENOUGH:
            low, middle = rows["score"].to_numpy()[np.searchsorted(below, [TAIL * below[-1], below[-1] / 2])] / 1000
            limits[profiles.languages.index(lang), size] = low - SLACK * (middle - low)
    for size in range(1, 64):
        limits[:, size] = np.where(np.isnan(limits[:, size]), limits[:, size - 1], limits[:, size])
    lowest = np.nan_to_num(np.where(np.isnan(limits), np.inf, limits).min(axis=0, initial=np.inf), posinf=0.0)
    return np.maximum(np.where(np.isnan(limits), lowest, limits), LEAST)


def keep_identified(documents: DataFrame, size: int = PROFILE) -> DataFrame:
    """Documents whose language is recognised, with all their columns.

    Texts without letters go, and so do those that resemble no learned language:
    they score lower than texts of their size in the closest language do. A text
    of a few words may be too short to tell, and then stays.
    """
    labelled = documents.where(~F.coalesce(in_test_fold(), F.lit(False)))
    profiles = learn_profiles(labelled, size)
    if not profiles.languages:
        return documents
    limits = score_limits(labelled, profiles)

    @F.arrow_udf("boolean")
    def recognised(texts: pa.Array) -> pa.Array:
        found = [profiles.match(letter_codes(t.as_py() or "")) for t in texts]
        return pa.array([lang != UNKNOWN and score >= limits[profiles.languages.index(lang), n] for lang, score, n in found], pa.bool_())

    return documents.where(recognised("text"))
