"""Language identification with n-gram filters that answer for all languages.

Every language has a Bloom filter of its typical letter trigrams. The filters
are bit-sliced: entry `p` of one table holds, as a bit mask, the languages whose
filter has bit `p` set. Looking a trigram up is an AND of a few entries and
gives every language that contains it. A document's language is the one whose
filter holds most of its trigrams, after subtracting the hits that a filter so
full gives by chance.

Defined cases: a null text, or one without letters, is `und` with score 0; equal
evidence goes to the alphabetically first language; repeated rows get equal
answers; without any labelled text every document is `und`."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
SLICE_CHARS = 1 << 20
# Odd 64-bit multipliers: two mix the trigram, the others give the table entries.
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
HASHES = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB))


@dataclass
class LanguageFilters:
    """`masks[p, w]` has bit `l % 64` set if language `l = 64 w + l % 64` uses entry `p`."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        full = [np.mean(self._bit(self.masks, i)) for i in range(len(self.languages))]
        self.chance = np.array(full, dtype=float) ** len(HASHES)

    @staticmethod
    def _bit(masks: np.ndarray, i: int) -> np.ndarray:
        return (masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)

    def evidence(self, text: str | None) -> tuple[int, np.ndarray]:
        """The number of trigrams, and of those in each language's filter beyond chance."""
        total, hits = 0, np.zeros(len(self.languages))
        for grams in trigrams(text):
            found = self.masks[entries(grams, HASHES[0], len(self.masks))]
            for h in HASHES[1:]:
                found &= self.masks[entries(grams, h, len(self.masks))]
            total += len(grams)
            hits += [int(self._bit(found, i).sum()) for i in range(len(hits))]
        return total, np.maximum(0, (hits - self.chance * total) / np.maximum(1 - self.chance, 1e-9))

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """Language, score from 0 to 1, and the share of trigrams that the language explains."""
        total, hits = self.evidence(text)
        if not total or not len(hits):
            return UNDETERMINED, 0.0, 0.0
        best = int(np.argmax(hits))
        rival = max([0.0, *np.delete(hits, best)])
        return self.languages[best], float(hits[best] / max(hits[best] + rival, 1e-9)), min(1.0, float(hits[best] / total))


_LETTERS: list[np.ndarray] = []


def letters() -> np.ndarray:
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _LETTERS[0]


def trigrams(text: str | None) -> Iterator[np.ndarray]:
    """Mixed codes of the trigrams around each letter; all else counts as a space."""
    text = text or ""
    for at in range(0, len(text), SLICE_CHARS):
        part = f" {text[at:at + SLICE_CHARS].lower()} ".encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(part, dtype=np.uint32)
        known = letters()[codes]
        codes = np.where(known, codes, 32).astype(np.uint64)
        grams = (codes[:-2] * MIX[0] + codes[1:-1]) * MIX[1] + codes[2:]
        grams = grams[known[1:-1]]
        if len(grams):
            yield grams


def entries(grams: np.ndarray, multiplier: np.uint64, size: int) -> np.ndarray:
    mixed = (grams ^ (grams >> np.uint64(29))) * multiplier
    return (mixed >> np.uint64(40)).astype(np.int64) % size


def learn_filters(
    labelled: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_rows: int = 2_000,
    least_share: float = 2e-5,
    size: int = 1 << 19,
) -> LanguageFilters:
    """Learns from labelled documents.

    About `sample_rows` documents of each language are read, chosen by a hash of
    their id. A trigram is typical of a language if it makes up `least_share` of
    the language's trigrams and an eighth of its largest share in any language.
    At most `1 / least_share` trigrams of each language reach the driver."""
    rows = labelled.select(
        F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")
    ).where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilters([], np.zeros((1, 1), np.uint64))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample_rows / sizes[k]))])
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    counts = (
        rows.where(place < share[F.col("lang")])
        .select("text", "lang")
        .mapInArrow(_count_trigrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(totals), "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
    typical = shares.where(F.col("share") >= least_share).toPandas()
    typical = typical[typical.share >= typical.groupby("gram").share.transform("max") / 8]
    masks = np.zeros((size, (len(languages) + 63) // 64), np.uint64)
    for i, lang in enumerate(languages):
        grams = typical.gram[typical.lang == lang].to_numpy(np.int64).view(np.uint64)
        for h in HASHES:
            masks[entries(grams, h, size), i // 64] |= np.uint64(1 << (i % 64))
    return LanguageFilters(languages, masks)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        of: dict[str, list[np.ndarray]] = {}
        for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            of.setdefault(lang, []).extend(trigrams(text))
        for lang, found in of.items():
            if found:
                grams, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(grams)), pa.array(grams.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])


def identify(docs: DataFrame, filters: LanguageFilters, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, `lang_pred`, `score` and `coverage`."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text) for text in batch.column(1).to_pylist()] or [("", 0.0, 0.0)]
            columns = [pa.array(x) for x in zip(*found)]
            yield pa.record_batch([batch.column(0), *(c[: len(batch)] for c in columns)], [id_col, "lang_pred", "score", "coverage"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(predict, f"`{id_col}` {kind}, lang_pred string, score double, coverage double")


def keep_known_languages(docs: DataFrame, filters: LanguageFilters, *, text_col: str = "text", least_coverage: float = 0.2) -> DataFrame:
    """The documents, columns unchanged, without those that are in no known
    language: no letters, or under `least_coverage` of trigrams explained."""
    shared, at = docs.sparkSession.sparkContext.broadcast(filters), docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (shared.value.predict(text) for text in batch.column(at).to_pylist())
            yield batch.filter(pa.array([lang != UNDETERMINED and coverage >= least_coverage for lang, _, coverage in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def fold(id_col: str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its id as text, modulo `folds`."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
