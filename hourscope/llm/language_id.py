"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A run of three letters is
bound into one vector: the letters' vectors, rotated by their place in the run,
multiplied with each other.  The sum of a text's runs is its profile, the sum
of a language's profiles its prototype.  A text gets the language whose
prototype is nearest by cosine.

Vectors of unrelated runs are nearly orthogonal, so profiles of a fixed length
compare texts by the letter runs they share, whatever the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourscope.llm.batches import few_at_once
from hourscope.session import ship_library

DIMENSIONS = 1024
#: Distinct letter vectors; letters whose code points differ by a multiple of 255 share one.
LETTERS = 256
#: Texts whose runs are counted together.
TOGETHER = 64
#: Distinct runs whose vectors are bound together, 4 KB each.
RUNS = 512
#: Texts whose languages are predicted together.
PREDICTED = 8 * TOGETHER
#: Training texts for each language, by default.
TRAINING_TEXTS = 2000

TRAINING_TASKS = 16

UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_numbers() -> np.ndarray:
    """For each code point: 0 when it is no letter, else the number of its vector."""
    numbers = (1 + c % (LETTERS - 1) if chr(c).isalpha() else 0 for c in range(0x110000))
    return np.fromiter(numbers, np.uint8, 0x110000)


@lru_cache(maxsize=1)
def letter_vectors() -> np.ndarray:
    """Vectors by place in the run and letter; number 0 is the gap between words."""
    base = np.random.default_rng(6).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
    return np.stack([np.roll(base, place, axis=1) for place in range(3)])


def letter_runs(text: str) -> np.ndarray:
    """The runs of three in the text's lower-case letters, any other characters being one gap; empty without letters."""
    numbers = letter_numbers()[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
    if not numbers.any():
        return np.zeros(0, np.int32)
    numbers = np.concatenate(([0], numbers, [0])).astype(np.int32)
    numbers = numbers[np.concatenate(([True], (numbers[1:] > 0) | (numbers[:-1] > 0)))]
    return (numbers[:-2] << 16) | (numbers[1:-1] << 8) | numbers[2:]


def profiles(texts: list[str | None]) -> np.ndarray:
    """One profile for each text; all zero for null and for texts without letters."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    first, second, third = letter_vectors()
    for start in range(0, len(texts), TOGETHER):
        runs = [letter_runs(t or "") for t in texts[start : start + TOGETHER]]
        distinct, which = np.unique(np.concatenate(runs), return_inverse=True)
        row = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        counts = np.bincount(row * len(distinct) + which, minlength=len(runs) * len(distinct))
        counts = counts.reshape(len(runs), len(distinct)).astype(np.float32)
        for part in range(0, len(distinct), RUNS):
            d = distinct[part : part + RUNS]
            bound = first[d >> 16] * second[(d >> 8) & 255] * third[d & 255]
            out[start : start + len(runs)] += counts[:, part : part + RUNS] @ bound.astype(np.float32)
    return out


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1; zero vectors stay zero."""
    length = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                    texts_each: int = TRAINING_TEXTS) -> dict[str, np.ndarray]:
    """Prototypes by language from labelled rows.

    Rows without a label or a text are left out.  At most about ``texts_each``
    rows of a language are used, chosen by a hash of the id, so a rerun learns
    the same.  One vector for each language and task comes to the driver.
    """
    ship_library(docs.sparkSession)
    labelled = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    labelled = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, texts_each / n))])
    draw = F.pmod(F.xxhash64(F.lit("language"), "id"), F.lit(1_000_003)) / F.lit(1_000_003.0)

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                # Every text counts alike, however long it is.
                sums[lang] = sums.get(lang, 0) + unit(profiles(texts.tolist())).sum(axis=0, dtype=np.float64)
        yield pd.DataFrame({"lang": list(sums), "vector": [v.tolist() for v in sums.values()]})

    # The few chosen texts are dealt to a fixed number of tasks, which bounds the vectors that come back.
    chosen = labelled.filter(draw < F.element_at(share, F.col("lang"))).repartition(TRAINING_TASKS, "id").select("lang", "text")
    parts = chosen.mapInPandas(bundle, "lang string, vector array<double>").collect()
    total: dict[str, np.ndarray] = {}
    for lang, vector in sorted(parts):
        total[lang] = total.get(lang, 0) + np.array(vector)
    return {lang: unit(vector).astype(np.float32) for lang, vector in total.items() if vector.any()}


def predictions(texts: pd.Series, names: list[str], known: np.ndarray) -> Iterator[pd.DataFrame]:
    """Rows (lang, score) for the texts, in parts: scaling a profile takes three times its 4 KB."""
    for start in range(0, len(texts), PREDICTED):
        own = unit(profiles(texts.iloc[start : start + PREDICTED].tolist()))
        near = own @ known.T if names else np.zeros((len(own), 1))
        best, found = near.argmax(axis=1), own.any(axis=1) & bool(names)
        yield pd.DataFrame({
            "lang": [names[b] if f else UNKNOWN for b, f in zip(best, found, strict=True)],
            "score": np.where(found, near.max(axis=1), 0).clip(0, 1).astype(float),
        })


def language_of(prototypes: dict[str, np.ndarray], text: Column, spark) -> Column:
    """Struct of ``lang`` and ``score``, the cosine (0 to 1) with the nearest prototype.

    Texts that are null or have no letter get ``und`` and 0; so does every text
    when there are no prototypes.  Ties go to the first language by name.
    """
    ship_library(spark)
    names = sorted(prototypes)
    known = np.stack([prototypes[n] for n in names]) if names else np.zeros((0, DIMENSIONS), np.float32)

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in few_at_once(batch, PREDICTED):
                for found in predictions(pd.Series(texts, dtype=object), names, known):
                    yield pa.RecordBatch.from_pandas(found, preserve_index=False).to_struct_array()

    return predict(text)
