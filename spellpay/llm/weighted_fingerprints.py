"""Document fingerprints by consistent weighted sampling, in DataFrame operations only.

Each word of a text is a term weighted by its count.  For each of a fingerprint's samples
every term draws two gamma variables and a uniform one from hashes of the term, and the term
with the least resulting value is the sample.  Two texts then have a sample in common with the
probability of their generalised Jaccard similarity: the sum of the lesser weights of all
terms over the sum of the greater ones.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 32
#: Samples computed side by side; a row of terms is repeated for each such set.
TOGETHER = 2
PARTS = 1024

_WORDS = r"[\x20\x09-\x0D]+"



@cache
def _tables() -> tuple[str, str, str]:
    """SQL arrays that turn uniform bits into gamma(2, 1) variables by inverse distribution.

    The first has the variable for 1,024 equal parts of the range; the second its logarithm at
    their bounds, and the third that within the lowest part, where most samples come from.
    """
    x = np.exp(np.linspace(-16, 4, 200_001))
    below = -np.expm1(-x) - x * np.exp(-x)
    parts = np.arange(PARTS + 1) / PARTS

    def log_at(shares: np.ndarray) -> np.ndarray:
        return np.interp(np.log(np.clip(shares, 2.0**-24, 1 - 2.0**-14)), np.log(below), np.log(x))

    arrays = np.exp(log_at((parts + 0.5 / PARTS)[:-1])), log_at(parts), log_at(parts / PARTS)
    return tuple(f"array({', '.join(f'{v:.9g}D' for v in a)})" for a in arrays)


def _variables(place: int) -> dict[str, str]:
    """The gamma and uniform variables of a sample from different bits of one hash."""
    gamma, body, tail = _tables()
    h = f"h{place}"
    i, j, rest = f"cast(shiftrightunsigned({h}, 30) & 1023 as int)", f"cast(shiftrightunsigned({h}, 40) & 1023 as int)", f"shiftrightunsigned({h}, 50) / 16384D"
    return {
        f"r{place}": f"get({gamma}, cast({h} & 1023 as int))",
        f"b{place}": f"(shiftrightunsigned({h}, 10) & 1048575L) / 1048576D",
        f"c{place}": f"if({i} = 0, get({tail}, {j}) + {rest} * (get({tail}, {j} + 1) - get({tail}, {j})),"
        f" get({body}, {i}) + ({j} + {rest}) / 1024D * (get({body}, {i} + 1) - get({body}, {i})))",
    }


def _sample(place: int) -> str:
    """The term's value for a sample in the upper bits, and which term and weight step it is in the lower."""
    value = f"c{place} - r{place} * (t{place} - b{place} + 1)"
    return f"shiftleft(cast(({value} + 128) * 16777216D as bigint), 31) | ((term ^ t{place}) & 2147483647L)"


def fingerprints(texts: DataFrame, keys: tuple[str, ...], samples: int = SAMPLES) -> DataFrame:
    """(keys, samples) of texts, which holds the columns keys and ``text``.

    Words are split at white space, without regard to case; samples is an array of whole
    numbers.  A null, empty or blank text gives an empty array.  Rows with equal keys count as
    one text.  Word counts are taken where the rows are, so give texts partitioned by the
    first key, as a join on it leaves them; then no words are shuffled.
    """
    terms = (
        texts.select(*keys, F.explode(F.split(F.lower(F.coalesce("text", F.lit(""))), _WORDS)).alias("word"))
        .select(*keys, F.when(F.col("word") != "", F.xxhash64("word")).alias("term"))
        .groupBy(*keys, "term")
        .agg(F.ln(F.count(F.lit(1)).cast("double")).alias("weight"))
    )
    places, repeats = range(TOGETHER), -(-samples // TOGETHER)
    rows = terms.select(*keys, "term", "weight", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("batch"))
    steps = (
        lambda p: {f"h{p}": f"xxhash64(term, batch * {TOGETHER} + {p})"},
        _variables,
        lambda p: {f"t{p}": f"cast(weight / r{p} + b{p} as bigint)"},
    )
    for step in steps:
        rows = rows.withColumns({name: F.expr(sql) for p in places for name, sql in step(p).items()})
    least = rows.groupBy(*keys, "batch").agg(
        *(F.min(F.when(F.col("term").isNotNull(), F.expr(_sample(p)))).alias(f"s{p}") for p in places)
    )
    return least.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("batch", F.array_compact(F.array(*(f"s{p}" for p in places))).alias("s")))).alias("all")
    ).select(*keys, F.slice(F.flatten("all.s"), 1, samples).alias("samples"))


def likeness(a: Column, b: Column) -> Column:
    """Share of samples that two fingerprints have in common, from 0 to 1; two empty ones are alike."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y).cast("int")), F.lit(0), lambda n, x: n + x)
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(same / F.greatest(F.size(a), F.size(b)))


def as_text(samples: Column) -> Column:
    """A fingerprint as hexadecimal digits, sixteen for each sample."""
    return F.array_join(F.transform(samples, lambda x: F.lpad(F.hex(x), 16, "0")), "")
