"""Language identification by rank-order profiles of character n-grams.

Each language's profile lists its most frequent n-grams of one to three
letters in order.  A document gets the language whose profile is nearest to
its own by the out-of-place distance: the sum over the document's n-grams of
how far each one's rank is from its rank in the language's profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventpipe.llm.words import slices

#: N-grams in a profile.
PROFILE_SIZE = 400
#: A profile table is sent to every task, so it must stay small: 10,000 languages are 32 MB.
MOST_LANGUAGES = 10_000
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point, its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, dtype=np.int64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def gram_arrays(texts: pa.Array) -> Iterator[np.ndarray]:
    """All n-grams of one to three letters of each text, packed into integers.

    Words are runs of letters; 0 stands for a word's edge in n-grams of two and three.
    """
    letters = _letters()
    for start, stop in slices(texts):
        for text in texts.slice(start, stop - start).to_pylist():
            codes = letters[np.frombuffer((text or "").encode("utf-32-le", "replace"), dtype=np.uint32)]
            padded = np.concatenate([[0], codes, [0]])
            one, two = padded[1:-1], padded[:-1] << 21 | padded[1:]
            three = two[:-1] << 21 | padded[2:]
            yield np.concatenate([one[one > 0], two[two > 0], three[one > 0]])


def _top(grams: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams in order; of equally frequent ones the smaller code comes first."""
    values, counts = np.unique(grams, return_counts=True)
    return values[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> dict[str, np.ndarray]:
    """Count the n-grams of all rows with a language and return each language's profile.

    Rows with a null text or language are ignored; without others there is no profile.
    """

    def count(batches):
        for batch in batches:
            # One slice's n-grams at a time; a whole batch's would take many times the memory of its text.
            for start, stop in slices(batch.column("text")):
                part, by_language = batch.slice(start, stop - start), {}
                for language, grams in zip(part.column("language").to_pylist(), gram_arrays(part.column("text"))):
                    by_language.setdefault(language, []).append(grams)
                for language, arrays in by_language.items():
                    values, counts = np.unique(np.concatenate(arrays), return_counts=True)
                    names = pa.array([language] * len(values), pa.string())
                    yield pa.record_batch({"language": names, "gram": values, "n": counts})

    rows = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("language"))
    rows = rows.where("text IS NOT NULL AND language IS NOT NULL")
    counts = rows.mapInArrow(count, "language string, gram bigint, n bigint").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE_SIZE)
    found = top.limit(MOST_LANGUAGES * PROFILE_SIZE + 1).toPandas()
    if len(found) > MOST_LANGUAGES * PROFILE_SIZE:
        raise ValueError(f"the language column has more than {MOST_LANGUAGES} values")
    return {k: rows.sort_values("rank")["gram"].to_numpy() for k, rows in found.groupby("language")}


def identify_language(
    docs: DataFrame, profiles: dict[str, np.ndarray], text_column: str = "text", to: tuple[str, str] = ("lang_pred", "score")
) -> DataFrame:
    """Add the nearest profile's language and a score from 0 (nothing shared) to 1 (equal ranks).

    Every input row and column is kept; the two columns named ``to`` are
    replaced if they exist.  A text that is null or has no letter, and any text
    when there are no profiles, is ``und`` with score 0.  Of languages at the
    same distance the first by name is taken.
    """
    names = sorted(profiles)
    grams = np.unique(np.concatenate([profiles[k] for k in names])) if names else np.zeros(0, np.int64)
    # ranks[i, j]: the rank of n-gram i in language j, or the profile size if it isn't there.
    ranks = np.full((len(grams) + 1, len(names)), PROFILE_SIZE, dtype=np.int32)
    for j, name in enumerate(names):
        ranks[np.searchsorted(grams, profiles[name]), j] = np.arange(len(profiles[name]))
    model = docs.sparkSession.sparkContext.broadcast((names, grams, ranks))

    @F.pandas_udf("language string, score double")
    def nearest(texts):
        import pandas as pd

        names, grams, ranks = model.value
        found = []
        for own in gram_arrays(pa.array(texts, pa.string(), from_pandas=True)):
            own = _top(own, PROFILE_SIZE)
            if not len(own) or not names:
                found.append((UNKNOWN, 0.0))
                continue
            at = np.searchsorted(grams, own)
            at[at < len(grams)] = np.where(grams[at[at < len(grams)]] == own[at < len(grams)], at[at < len(grams)], len(grams))
            there = ranks[at]
            apart = np.where(there < PROFILE_SIZE, np.abs(there - np.arange(len(own))[:, None]), PROFILE_SIZE).sum(axis=0)
            best = int(np.argmin(apart))
            found.append((names[best], 1 - apart[best] / (PROFILE_SIZE * len(own))))
        return pd.DataFrame(found, columns=["language", "score"])

    language, score = to
    kept = [c for c in docs.columns if c not in to]
    hidden = "_nearest_" + "_".join(docs.columns)[:40]
    return docs.select(*kept, nearest(text_column).alias(hidden)).select(
        *kept, F.col(f"{hidden}.language").alias(language), F.col(f"{hidden}.score").alias(score)
    )
