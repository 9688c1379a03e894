"""Groups spelling variants: rare words one letter away from a far more frequent one.

A dictionary of integer pairs finds the neighbours.  Every word runs through a
trie of all words and through a trie of all words reversed.  Where a letter is
left out of a word, the node reached before it and the node reached from behind
it name what is left.  Words that leave the same pair behind differ in that one
letter; a word that a pair cuts in two without leaving anything out has one
letter less than the others of the pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from llm.frames import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RUN = "[A-Za-zÀ-ÿ]+"

#: Words that begin with the same letters, this many, are numbered by the same task.
TOGETHER = 4


def letter_runs(text: Column) -> Column:
    """Every maximal run of letters in text, in order, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(RUN), F.lit(0))


def count_words(docs: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n) for words of min_letters or more that docs (text) hold min_count times or more."""
    words = docs.select(F.explode(letter_runs(F.col("text"))).alias("word")).where(F.length("word") >= min_letters)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def next_path(path: list[int], before: str, word: str, number: int) -> int:
    """Turn path, the numbers of the trie nodes that before passes, root first, into that of word.

    before is the word ahead of it in sorted order.  Equal beginnings keep equal
    numbers.  Those shorter than TOGETHER letters also occur in other tasks, so
    their letters themselves make the number, which is positive; other new nodes
    are numbered downwards from number.  Returns the next free number.
    """
    same = len(commonprefix((before, word)))
    del path[same + 1 :]
    for letter in word[same : TOGETHER - 1]:
        path.append(path[-1] << 21 | ord(letter))
    new = len(word) + 1 - len(path)
    path.extend(range(number, number - new, -1))
    return number - new


def number_nodes(words: DataFrame, column: str, numbers: str) -> DataFrame:
    """Add an array of the trie nodes that the text in column passes.

    A task holds one path of its part of the trie, never the trie, so that a
    beginning that very many words share costs no memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, before = [0], ""
        number = -1 - (TaskContext.get().partitionId() << 40)  # each task counts in a range of its own
        for batch in batches:
            paths = []
            for word in batch.column(column).to_pylist():
                number = next_path(path, before, word, number)
                before = word
                paths.append(path.copy())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(paths, pa.list_(pa.int64()))], [*batch.schema.names, numbers]
            )

    schema = T.StructType([*words.schema.fields, T.StructField(numbers, T.ArrayType(T.LongType()))])
    together = words.repartition(F.substring(column, 1, TOGETHER)).sortWithinPartitions(column)
    return together.mapInArrow(run, schema)


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct words (word, n) with near ones: word, n_near, and the most frequent as near (minus_n, word).

    Near words differ by exactly one letter that is replaced, added or missing.
    Of equally frequent ones the first in code point order counts.
    """
    forward = number_nodes(words.withColumn("reversed", F.reverse("word")), "word", "heads")
    paths = stored(number_nodes(forward, "reversed", "tails").drop("reversed"), "spelling-paths")

    # A word's last node is its number, so that long words aren't repeated for each of their letters.
    length = F.length("word")
    numbered = paths.select("*", F.get("heads", length).alias("id"), F.split("word", "").alias("letters"))

    def place(head: Column, tail: Column, letter: Column, first: Column) -> Column:
        return F.struct(head.alias("head"), tail.alias("tail"), letter.alias("letter"), first.alias("first"))

    def gap(at: Column) -> Column:
        letter = F.get("letters", at)
        # Leaving out any letter of "aa" gives the same rest: only the first of equal letters is missing elsewhere.
        first = (at == 0) | (letter != F.get("letters", at - 1))
        return place(F.get("heads", at), F.get("tails", length - at - 1), letter, first)

    def cut(at: Column) -> Column:
        nothing = F.lit(None)
        return place(F.get("heads", at), F.get("tails", length - at), nothing.cast("string"), nothing.cast("boolean"))

    places = F.concat(F.transform(F.sequence(F.lit(0), length - 1), gap), F.transform(F.sequence(F.lit(0), length), cut))
    placed = numbered.select("id", F.negate("n").alias("minus_n"), F.explode(places).alias("at"))
    # A pair has one word for each letter that can stand in the gap and one without a letter, so groups are small.
    # As they differ in that letter only, it also gives their order.
    with_letter = F.col("at.letter").isNotNull()
    pairs = (
        placed.groupBy("at.head", "at.tail")
        .agg(
            F.sort_array(
                F.collect_list(F.when(with_letter, F.struct("minus_n", "at.letter", "id", "at.first")))
            ).alias("longer"),
            F.min(F.when(~with_letter, F.col("id"))).alias("shorter"),
        )
        .where(F.size("longer") + F.col("shorter").isNotNull().cast("int") > 1)
    )
    best, second = F.get("longer.id", F.lit(0)), F.get("longer.id", F.lit(1))
    each = pairs.select(
        F.explode("longer").alias("word"), F.size("longer").alias("n"), best.alias("best"), second.alias("second"), "shorter"
    )
    replaced = each.where("n > 1").select(
        F.col("word.id").alias("id"),
        (F.col("n") - 1).alias("n"),
        F.when(F.col("best") == F.col("word.id"), F.col("second")).otherwise(F.col("best")).alias("near_id"),
    )
    missing = each.where("word.first and shorter is not null").select(
        "word.id", F.lit(1).alias("n"), F.col("shorter").alias("near_id")
    )
    firsts = F.filter("longer", lambda x: x["first"])
    added = pairs.where(F.col("shorter").isNotNull() & (F.size(firsts) > 0)).select(
        F.col("shorter").alias("id"), F.size(firsts).alias("n"), F.get(firsts, F.lit(0))["id"].alias("near_id")
    )
    names = numbered.select("id", F.negate("n").alias("minus_n"), "word")
    near = names.select(F.col("id").alias("near_id"), F.struct("minus_n", "word").alias("near"))
    found = replaced.unionAll(missing).unionAll(added).join(near, "near_id")
    nearest = found.groupBy("id").agg(F.sum("n").alias("n_near"), F.min("near").alias("near"))
    return nearest.join(names, "id").select("word", "n_near", "near")


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for forms (word, form): where the forms end that start at each word.

    Every round doubles the steps taken.  Forms must not run in circles.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = stored(roots.join(ahead, "root", "left").select("word", "root", "further"), "spelling-roots")
        if step.where("further is not null").isEmpty():
            return roots
        roots = step.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """One row for each frequent word of docs (text): word, n, n_near, form, form_n, root.

    form is the most frequent near word, if it occurs at least times as often as
    the word; else null.  root is where forms lead in the end, or the word itself.
    Words are runs of Latin letters, of which only A-Z are put in lower case.
    Rows without text hold no words, repeated rows count each time, a table
    without words gives no rows, and other columns are ignored.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent, or forms could run in circles")
    words = stored(count_words(docs, min_letters, min_count), "spelling-words")
    near = words.join(near_words(words), "word", "left")
    is_form = -F.col("near.minus_n") >= times * F.col("n")
    known = stored(
        near.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(is_form, F.col("near.word")).alias("form"),
            F.when(is_form, -F.col("near.minus_n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = follow_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
