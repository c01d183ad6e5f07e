"""Language identification with one Bloom filter for all languages.

Each slot of the filter holds a bitmask with one bit per language, so a lookup returns
at once all languages that know an n-gram. A document gets, per language, the share of
its n-grams found, corrected for the share that the filter finds by chance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minequake.llm import text as T

GRAM = 5
UNDETERMINED = "und"
MOST_LANGUAGES = 2000


@dataclass
class LanguageModel:
    """Languages in bit order, the filter's bitmasks, and the chance hit rate of each language."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray


def _grams(data: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five bytes; everything but letters, digits and non-ASCII reads as one space."""
    clean = np.where(T.WORDS[data] > 0, data, 32).astype(np.uint64)
    packed = np.zeros(max(len(data) - GRAM + 1, 0), np.uint64)
    for i in range(GRAM):
        packed |= clean[i:i + len(packed)] << np.uint64(8 * i)
    return T.mix(packed + np.uint64(1))


def _slots(grams: np.ndarray, size: int) -> list[np.ndarray]:
    low = np.uint64(size - 1)
    return [(grams >> np.uint64(shift)) & low for shift in (0, 21, 42)]


def _sample(rows: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` rows of each language, picked by a hash of id and text; all of a smaller language.

    Only the row counts of the languages, of which there are at most ``MOST_LANGUAGES``, meet the texts.
    """
    counts = rows.where("text is not null and lang is not null").groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect()
    if len(counts) > MOST_LANGUAGES:
        raise ValueError(f"lang has more than {MOST_LANGUAGES} values, so it does not name languages")
    share = F.broadcast(rows.sparkSession.createDataFrame(
        [(row["lang"], per_language / row["count"]) for row in counts], "lang string, share double"))
    identity = [c for c in ("doc_id", "text") if c in rows.columns]
    draw = F.xxhash64(*identity).bitwiseAND(F.lit((1 << 30) - 1)) / float(1 << 30)
    return rows.where("text is not null").join(share, "lang").where(draw < F.col("share")).select("text", "lang")


def learn_languages(rows: DataFrame, per_language: int = 2000, size: int = 1 << 20,
                    least_share: float = 0.01) -> LanguageModel:
    """Fit the filter on rows of ``text`` and ``lang``; rows with a null in either are left out.

    A language knows the n-grams that occur in at least ``least_share`` of its sampled rows
    (and in two rows, if it has more than one). ``per_language`` bounds the sample, so the
    collected n-grams are bounded too. If ``rows`` has a ``doc_id``, copies of one text are drawn apart. A slot has one
    64-bit mask for every 64 languages.
    """
    sample = _sample(rows, per_language)

    def grams_of(batches):
        for batch in batches:
            for part in T.slices(batch):
                data, offsets = T.utf8(part.column("text"), lower=True)
                for i, lang in enumerate(part.column("lang").to_pylist()):
                    found = np.unique(_grams(data[offsets[i]:offsets[i + 1]])).astype(np.int64)
                    found = np.append(found, 0)  # counts the row itself
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), pa.array(found)], ["lang", "gram"])

    counted = sample.mapInArrow(grams_of, "lang string, gram long").groupBy("lang", "gram").count()
    totals = counted.where("gram = 0").select("lang", F.col("count").alias("n"))
    known = (counted.where("gram <> 0").join(F.broadcast(totals), "lang")
             .where(F.col("count") >= F.least(F.greatest(F.lit(2), F.col("n") * least_share), F.col("n")))
             .groupBy("gram").agg(F.collect_set("lang").alias("langs"))
             .groupBy("langs").agg(F.collect_list("gram").alias("grams")).collect())
    languages = sorted({lang for row in known for lang in row["langs"]})
    bit = {lang: i for i, lang in enumerate(languages)}
    masks = np.zeros((-(-len(languages) // 64), size), np.uint64)
    for row in known:
        bits = sum(1 << bit[lang] for lang in row["langs"])
        for slot in _slots(np.array(row["grams"], np.int64).astype(np.uint64), size):
            for i, mask in enumerate(masks):
                np.bitwise_or.at(mask, slot.astype(np.int64), np.uint64(bits >> 64 * i & (1 << 64) - 1))
    filled = np.array([np.mean((masks[i // 64] >> np.uint64(i % 64)) & np.uint64(1)) for i in range(len(languages))])
    return LanguageModel(languages, masks, filled ** 3)


def _shares(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Corrected share of n-grams that each language knows, one row per text."""
    grams = _grams(data)
    slots = [slot.astype(np.int64) for slot in _slots(grams, model.masks.shape[1])]
    start = np.minimum(offsets[:-1], len(grams))
    stop = np.minimum(np.maximum(offsets[1:] - GRAM + 1, start), len(grams))
    out = np.zeros((len(offsets) - 1, len(model.languages)))
    for i, chance in enumerate(model.chance):
        if i % 64 == 0:
            found = np.bitwise_and.reduce([model.masks[i // 64][slot] for slot in slots])
        hits = np.concatenate([[0], np.cumsum((found >> np.uint64(i % 64)) & np.uint64(1), dtype=np.int64)])
        share = (hits[stop] - hits[start]) / np.maximum(stop - start, 1)
        out[:, i] = np.clip((share - chance) / max(1 - chance, 1e-9), 0, 1)
    return out


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``, from its whole ``text`` alone.

    A null text, or one without letters, is ``und`` with score 0, as is everything when no language was
    learned. Ties go to the first language by name; a text too short for an n-gram gets that language
    with score 0. Columns named like the new ones are replaced; all others, and repeated rows, stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")
    names = [f.name for f in docs.schema.fields]
    marked = docs.withColumn("__letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))

    def predict(batches):
        model = shared.value
        for batch in batches:
            for part in T.slices(batch):
                shares = _shares(model, *T.utf8(part.column("text"), lower=True))
                letters = part.column("__letters").to_numpy(zero_copy_only=False)
                if model.languages:
                    best = shares.argmax(axis=1)
                    lang = [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, letters)]
                    score = np.where(letters, shares.max(axis=1), 0.0)
                else:
                    lang, score = [UNDETERMINED] * part.num_rows, np.zeros(part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(n) for n in names), pa.array(lang, pa.string()), pa.array(score)],
                    [*names, "lang_pred", "score"])

    return marked.mapInArrow(predict, T.extended(docs, "lang_pred string, score double"))
