"""Removes lines that an earlier line repeats, word for word or all but one word.

A line goes when an earlier one is equal, and from NEAR_WORDS words up also when
replacing, adding or dropping one word makes it equal to an earlier one.  One
edit leaves the first or the second half of a line as it was.  Only lines that
share a half with another are written down with each word of the other half left
out, as hashes; lines that share such a hash are one edit apart.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.frames import column, saved

#: Lines of fewer words are removed only if they have at least LEAST_CHARS characters.
LEAST_WORDS = 3
#: Text without spaces, such as Chinese or tab-separated values, counts as a single word.
LEAST_CHARS = 20
#: Lines of so many words or more may differ in one.
NEAR_WORDS = 6
#: Tables of up to so many hashes are sent to every executor, so that texts need not be shuffled to meet them.
SENT_ROWS = 1_000_000


def _row_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(column(id_col), column(text_col))


def _halves(line: Column, n_words: Column) -> Column:
    """Hashes of the first and second half, cut as for the line's own length and as for one word fewer.

    The latter two leave out one word in the middle or at the end, as a line
    without that word would.
    """
    out = []
    for n in (n_words, n_words - 1):
        first = F.floor(n / 2).cast("int")
        for side, words in enumerate((first, first - n)):
            out.append(F.xxhash64(n, F.lit(side), F.call_function("substring_index", line, F.lit(" "), words)))
    return F.array(*out)


def _sent(hashes: DataFrame) -> DataFrame:
    """hashes, to be joined without a shuffle of the other side unless there are too many."""
    hashes = hashes.transform(saved)
    return F.broadcast(hashes) if hashes.count() <= SENT_ROWS else hashes


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """The keys that several different lines have."""
    ends = rows.groupBy(key).agg(F.min("line_hash").alias("least"), F.max("line_hash").alias("most"))
    return ends.where("least < most").select(key)


def _runs(words: Column, step: Column, n: Column, skip: int) -> Column:
    """Hashes of the runs of step words in a line of n words that begins after skip words."""
    return F.transform(
        F.sequence(F.lit(0), F.floor(n / step).cast("int")), lambda i: F.xxhash64(F.slice(words, i * step + 1 + skip, step))
    )


def _edits(lines: DataFrame) -> DataFrame:
    """Each line as it is, and without each word that may have been edited: place, line_hash, role, edit, check.

    lines has the halves (positions in _halves) that a line shares with others.
    Equal edits of two lines mean that one word was replaced, or, between the
    roles whole and dropped, that one has a word more.  Whole runs of words are
    hashed once, so that a line's cost grows little faster than its length.
    """
    def step(n: Column) -> Column:
        return F.ceil(F.sqrt(n)).cast("int")

    lines = lines.withColumn("words", F.split("line", " ")).withColumn("n", F.size("words"))
    runs = _runs(F.col("words"), step(F.col("n")), F.col("n"), 0)
    whole = lines.where(F.exists("halves", lambda h: h < 2)).select("place", "line_hash", runs.alias("runs"))
    whole = whole.select("place", "line_hash", F.lit("whole").alias("role"), *_hashes(F.lit(-1), F.col("runs")))

    left = F.col("n") - 1
    cut = lines.select("place", "line_hash", "words", "n", step(left).alias("step"), F.explode("halves").alias("half")).select(
        "*", _runs(F.col("words"), F.col("step"), left, 0).alias("before"), _runs(F.col("words"), F.col("step"), left, 1).alias("after")
    )
    middle = F.floor((F.col("n") - F.when(F.col("half") < 2, 0).otherwise(1)) / 2).cast("int")
    first_equal = F.col("half") % 2 == 0
    places = F.sequence(F.when(first_equal, middle).otherwise(0), F.when(first_equal, left).otherwise(middle))
    cut = cut.select("*", F.explode(places).alias("i"))
    i, words, run = F.col("i"), F.col("words"), F.floor(F.col("i") / F.col("step")).cast("int")
    kept = i - run * F.col("step")
    own = F.xxhash64(F.slice(words, run * F.col("step") + 1, kept), F.slice(words, i + 2, F.col("step") - kept))
    rest = (F.slice("before", F.lit(1), run), own, F.slice("after", run + 2, F.col("n")))
    replaced = F.col("half") < 2
    role = F.when(replaced, "replaced").otherwise("dropped").alias("role")
    return whole.union(cut.select("place", "line_hash", role, *_hashes(F.when(replaced, i).otherwise(-1), *rest)))


def _hashes(*values: Column) -> tuple[Column, Column]:
    return F.xxhash64(*values).alias("edit"), F.xxhash64(F.lit(1), *values).alias("check")


def _one_edit_later(lines: DataFrame, halves: DataFrame) -> DataFrame:
    """First places of the lines that are one edit from an earlier line.

    lines has place, line, line_hash and line_check; halves has line_hash and halves.
    """
    halves = halves.select("line_hash", F.posexplode("halves").alias("half", "key"))
    alike = halves.join(_sent(_shared(halves, "key")), "key").groupBy("line_hash").agg(F.collect_set("half").alias("halves"))
    same = ["line_hash", "line_check"]
    found = lines.join(_sent(alike), "line_hash").groupBy(*same)
    found = found.agg(F.min("place").alias("place"), F.max("line").alias("line"), F.first("halves").alias("halves"))
    edits = _edits(found.transform(saved))
    edits = edits.join(_sent(_shared(edits, "edit")), "edit").transform(saved)
    earliest = edits.groupBy("edit", "check").agg(
        F.min("place").alias("any"), F.min(F.when(F.col("role") == "whole", F.col("place"))).alias("whole")
    )
    # Two lines that are equal once each has dropped a word are two edits apart.
    model = F.when(F.col("role") == "dropped", F.col("whole")).otherwise(F.col("any"))
    return edits.join(earliest, ["edit", "check"]).where(model < F.col("place")).select("place").distinct()


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row, line_no) of the lines to remove; row is a hash of the document's id and text.

    Lines are compared without the blanks around them.  The earliest line, by
    document id and then position, stays, however many follow it.
    """
    rows = docs.select(
        column(id_col).alias("id"), _row_key(id_col, text_col).alias("row"), F.split(column(text_col), "\n").alias("lines")
    )
    # In a step of its own, so that the whole text isn't hashed anew for each of its lines.
    lines = rows.select("id", "row", F.posexplode("lines").alias("line_no", "line")).withColumn("line", F.trim("line"))
    n_words = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    lines = lines.where((n_words >= LEAST_WORDS) | (F.length("line") >= LEAST_CHARS)).select(
        F.struct("id", "row", "line_no").alias("place"),
        "line",
        F.xxhash64("line").alias("line_hash"),
        F.xxhash64(F.lit(1), "line").alias("line_check"),
        n_words.alias("n_words"),
    )
    same = ["line_hash", "line_check"]
    halves = F.when(F.col("n_words") >= NEAR_WORDS, _halves(F.col("line"), F.col("n_words"))).alias("halves")
    hashed = lines.select("place", *same, halves).transform(saved)
    first = hashed.groupBy(*same).agg(F.min("place").alias("first"), F.count("*").alias("copies"))
    copies = hashed.join(first.where("copies > 1").select(*same, "first"), same).where("place <> first").select("place")
    near = _one_edit_later(lines.where(F.col("n_words") >= NEAR_WORDS), hashed)
    return copies.union(near).select("place.row", "place.line_no")


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with repeated lines taken out of their text, plus n_lines and n_removed.

    All rows stay, if need be with an empty text.  Null texts stay null with no
    lines.  Rows with the same id and text count as one document.
    """
    taken = {c.lower() for c in docs.columns}
    names = (f"{name}{i}" for i in count() for name in ("gone", "gone_row"))
    gone_name, row_name = (next(n for n in names if n not in taken) for _ in range(2))
    gone = repeated_lines(docs, id_col, text_col).groupBy(F.col("row").alias(row_name))
    gone = gone.agg(F.collect_set("line_no").alias(gone_name))
    lines, text = F.split(column(text_col), "\n"), column(text_col)
    # Set difference looks at each line once, however many are gone.
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone_name)
    # As the variable of a function the text is split once, not for each line.
    kept = F.transform(F.array(lines), lambda all_lines: F.array_join(F.transform(left, lambda i: F.get(all_lines, i)), "\n"))[0]
    return (
        docs.join(gone, _row_key(id_col, text_col) == F.col(row_name), "left")
        .withColumns(
            {
                "n_lines": F.coalesce(F.size(lines), F.lit(0)).cast("bigint"),
                "n_removed": F.coalesce(F.size(gone_name), F.lit(0)).cast("bigint"),
                text_col: F.when(F.col(gone_name).isNull(), text).otherwise(kept),
            }
        )
        .drop(gone_name, row_name)
    )


def clean_lines(docs: DataFrame) -> DataFrame:
    """The documents with the columns they had and repeated lines taken out of their text."""
    rows = docs.select(F.struct("*").alias("document"), "doc_id", "text")
    cleaned = remove_repeated_lines(rows).select(F.col("document").withField("text", F.col("text")).alias("document"))
    return cleaned.select("document.*")


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that earlier documents or lines hold already."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)
