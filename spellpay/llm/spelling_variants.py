"""Group spelling variants: words one letter apart, each led to its commonest neighbour.

Near words are found by asymmetric chunks.  One word is cut into two disjoint chunks; one edit
leaves one of them whole.  The other word gives its substrings of that length by position, of which only
those within one place of a chunk's can match.  What a shared chunk leaves over again differs by one edit,
so the rule is applied to it once more.  A key is thus a word without one of its quarters: that keeps the groups
that meet in the join small, even where many words begin or end alike.  A join on these keys
and an exact check of the distance give all near words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellpay.llm.storage import written

LEAST_LETTERS, LEAST_COUNT = 5, 3
#: A word's form must be this many times as common as the word.
MUCH_COMMONER = 2
#: Latin letters in a row, once A-Z are lower-cased.
RUN, _GAP = re.compile(r"[a-zÀ-ÿ]+"), re.compile(r"[^a-zÀ-ÿ]")
#: Characters of a long text that are searched at a time, and words that a task counts before it passes them on.
PIECE, HELD_WORDS = 1 << 20, 1 << 18
QUARTERS = 4


def pieces(text: str) -> Iterator[tuple[int, int]]:
    """Parts of a text that cut no run."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + PIECE)
        end = gap.start() if gap else len(text)
        yield at, end
        at = end


def _count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n) of rows of one column, text, summed over many of them at a time."""
    total: Counter[str] = Counter()

    def passed_on() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])
        total.clear()
        return batch

    for part in parts:
        for value in pc.ascii_lower(part.column(0)):
            text = value.as_py() or ""
            for at, end in pieces(text):
                total.update(RUN.findall(text, at, end))
            if len(total) >= HELD_WORDS:
                yield passed_on()
    yield passed_on()


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) of the words in the texts of docs that are long and common enough."""
    counted = docs.select("text").mapInArrow(_count, "word string, n long").where(F.char_length("word") >= LEAST_LETTERS)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _without_quarters(length: Column) -> Column:
    """Keys of a word, as if it had this length: what stands before and after each quarter of its two halves.

    Places after a quarter count from the word's end, so they move with a letter that is missing before them.
    """
    half = F.floor(length / 2)
    edges = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    return F.array(*(
        F.xxhash64(
            length, F.lit(k),
            F.substring("word", F.lit(1), edges[k].cast("int")),
            F.right("word", (length - edges[k + 1]).cast("int")),
        )
        for k in range(QUARTERS)
    ))


def _shuffled(df: DataFrame) -> DataFrame:
    """df, to be joined by a shuffle, since it grows with the vocabulary.

    The size of a file of words says little of the keys made from them, so they could be sent to every task by way of the driver.
    """
    return df.hint("merge")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for each word of (word, n), which must be distinct, and each word one edit away.

    An edit inserts, deletes or replaces one code point.
    """
    length = F.char_length("word")
    cut = words.select(F.col("word").alias("longer"), F.col("n").alias("longer_n"), F.explode(_without_quarters(length)).alias("key"))
    # The other word is as long as the first, or one letter shorter.
    own, more = _without_quarters(length), _without_quarters(length + 1)
    grams = words.select("word", "n", F.explode(F.concat(own, more)).alias("key"))
    same_length = F.char_length("longer") == F.char_length("word")
    pairs = (
        _shuffled(cut).join(grams, "key")
        .where((~same_length | (F.col("longer") > F.col("word"))) & (F.levenshtein("longer", "word", 1) == 1))
        .select("longer", "longer_n", "word", "n").distinct()
    )
    return pairs.select(F.explode(F.array(
        F.struct("word", "n", F.col("longer").alias("near"), F.col("longer_n").alias("near_n")),
        F.struct(F.col("longer").alias("word"), F.col("longer_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )).alias("p")).select("p.*")


def follow_forms(forms: DataFrame, location: str) -> DataFrame:
    """(word, root) from links (word, form): where the links lead in the end.

    Each round doubles the links that are followed.  A form is twice as common as its word or more, so chains are short.
    """
    links, turn = written(forms.select("word", F.col("form").alias("root")), f"{location}/turn=0"), 0
    while True:
        turn += 1
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = written(
            links.join(_shuffled(ahead), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            f"{location}/turn={turn}",
        )
        if links.where("moved").isEmpty():
            return links.select("word", "root")


def group_variants(words: DataFrame, location: str) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of (word, n), which must be distinct and not null.

    form is the commonest near word, the first in code-point order among equals, if it is at
    least twice as common as the word, else null; form_n is its count.  root is where forms lead
    from the word, itself if it has none.  n_near counts its near words.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    found = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    enough = -F.col("best.rank") >= MUCH_COMMONER * F.col("n")
    led = written(
        words.join(_shuffled(found), "word", "left").select(
            "word",
            F.when(enough, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(enough, -F.col("best.rank")).alias("form_n"),
        ),
        f"{location}/forms",
    )
    roots = follow_forms(led.where("form is not null"), f"{location}/roots")
    return led.join(_shuffled(roots), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(docs: DataFrame, location: str) -> DataFrame:
    """Group the words of all texts of docs; see :func:`group_variants` for the columns.

    docs needs ``text``.  Words are runs of Latin letters without regard to A-Z case.  A null text has none, and
    without words there are no rows.  Intermediate tables go to location, a new folder on shared storage.
    """
    return group_variants(written(count_words(docs), f"{location}/words"), location)
