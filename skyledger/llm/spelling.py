"""Group the spelling variants of words: rare forms that differ in one character from a far more frequent one.

Of two such words one half is the same in both, so words are dealt into blocks by their halves. Each block has an
FM-index of its words, in which all words that could match are searched with one error.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.fm_index import FMIndex

#: Letters that words are made of.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Shortest words and fewest occurrences that count.
LEAST_LETTERS, LEAST_COUNT = 6, 5
#: How much more frequent the usual form is, at least.
TIMES = 5
#: Words in a block's index, on average.
BLOCK_WORDS = 10_000
#: Words searched side by side.
TOGETHER = 20_000


def runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every longest run of letters in the texts, with A-Z in lower case. Null texts have none."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), 0)).alias("word"))


def frequent(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): how often each word occurs, without short and rare ones."""
    return words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(
        F.col("n") >= least_count)


def _halves(length: Column) -> Column:
    """Keys of the blocks in which words of a length are that share a half with this one."""
    first = F.floor(length / 2).cast("int")
    return F.array(F.struct(length.alias("length"), F.lit("first").alias("half"), F.substring("word", F.lit(1), first).alias("letters")),
                   F.struct(length.alias("length"), F.lit("second").alias("half"),
                            F.right("word", length - 1 - first).alias("letters")))


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(word, other): all ordered pairs of the distinct words that differ by one character."""
    blocks = -(-2 * words.count() // block_words) or 1
    length = F.char_length("word")
    keys = F.flatten(F.array(*(_halves(length + k) for k in (-1, 0, 1))))
    dealt = words.select("word", F.explode(keys).alias("key")).select(
        "word", F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"), (F.col("key.length") == length).alias("indexed"))
    dealt = dealt.groupBy("block", "word").agg(F.max("indexed").alias("indexed"))

    def searched(table: pa.Table) -> pa.Table:
        queries, indexed = table.column("word").to_pylist(), table.filter(table.column("indexed")).column("word").to_pylist()
        pairs = [np.zeros((2, 0), np.int64)]
        if indexed:
            letters = np.unique(np.frombuffer("".join(["\0", *queries]).encode("utf-32-le"), np.uint32))
            index = FMIndex(indexed, letters)
            for k in range(0, len(queries), TOGETHER):
                query, word = index.near(queries[k : k + TOGETHER])
                pairs.append(np.stack((query + k, word)))
        query, word = np.concatenate(pairs, axis=1)
        return pa.table({"word": pa.array(queries, pa.string()).take(pa.array(query)),
                         "other": pa.array(indexed, pa.string()).take(pa.array(word))})

    return dealt.groupBy("block").applyInArrow(searched, "word string, other string").distinct()


def variants(words: DataFrame, times: int = TIMES, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The usual form of every word, for distinct words (word, n): one row (word, form, root, n, n_near, form_n) each.

    n_near counts the words that differ by one inserted, deleted or replaced character. `form` is the most frequent of
    them (of equal ones the first in code-point order) if it occurs at least `times` as often, else null. `root` is
    where the forms of forms end, the word itself if it has none. No words give no rows.
    """
    words = words.select("word", "n").checkpoint()
    other = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    best = near_words(words, block_words).join(other, "other").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")).checkpoint()
    steps, ends = found.where("form is not null").select("word", F.col("form").alias("root")), None
    while ends is None or ends.where("moved").limit(1).count():
        after = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ends = steps.join(after, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        steps = ends.drop("moved")
    return found.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
