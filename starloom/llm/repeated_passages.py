"""Passages that repeat across documents, found by a rolling hash over their lines.

A text is cut into lines, long lines into clauses, and long clauses into pieces that end
where the hash of a word says so; equal passages are thus cut alike wherever they stand.
A hash rolls over every two successive lines.  Pairs of lines that occur more than once are
compared by their bytes; as they overlap, they join to whole repeated passages, from the first
whole line to the last.  Passages with enough words are removed except for their first
occurrence, while common phrases stay.  Every text is cut once and kept with marks between its
lines.  Only Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.common import read_table, saved, saved_by_key

#: Lines end at a line break; clauses at punctuation followed by a space.
ENDS = ["\n", ". ", ", ", "; ", ": ", "! ", "? "]
#: Clauses of more characters are cut further, before one word in PIECE_WORDS.
LONG, PIECE_WORDS = 80, 4
#: Lines under one rolling hash.
RUN = 2
#: Marks the ends while a text is split; a text's own marks are written as the second of each pair meanwhile.
MARK = "\x01"
ESCAPES = [("\x02", "\x020"), (MARK, "\x021")]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _bytes(text: Column) -> Column:
    return F.rtrim(text, F.lit(" \t\n\x0b\f\r"))


def _lines(text: Column) -> Column:
    """The lines, clauses and pieces of a text; together they are the text with its escapes."""
    marked = reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), ESCAPES, text)
    marked = reduce(lambda t, end: F.replace(t, F.lit(end), F.lit(end + MARK)), ENDS, marked)

    def pieces(clause: Column) -> Column:
        cut = lambda word: F.when(F.pmod(F.xxhash64(word), F.lit(PIECE_WORDS)) == 0, F.concat(F.lit(MARK), word)).otherwise(word)
        return F.when(F.length(clause) > LONG, F.split(F.array_join(F.transform(F.split(clause, " "), cut), " "), MARK)).otherwise(F.array(clause))

    return F.filter(F.flatten(F.transform(F.split(marked, MARK), pieces)), lambda line: line != "")


def _joined(places: Column) -> Column:
    """The passages (``at``, ``end``) that overlapping or adjacent runs, given by their sorted first lines, form."""
    apart = lambda i: F.get(places, i) > F.get(places, i - 1) + RUN
    starts = F.filter(places, lambda _, i: (i == 0) | apart(i))
    ends = F.filter(places, lambda _, i: (i == F.size(places) - 1) | apart(i + 1))
    return F.zip_with(starts, ends, lambda start, end: F.struct(start.alias("at"), (end + RUN).alias("end")))


def _remaining(lines: Column, passages: Column, min_words: int) -> Column:
    """The text of ``lines`` without those ``passages``, in order, that have ``min_words`` words."""
    part = lambda start, end: F.array_join(F.slice(lines, start + 1, F.greatest(end - start, F.lit(0))), "")
    # no words are told apart after the last one that counts
    long_enough = lambda p: F.size(F.split(F.trim(part(p["at"], p["end"])), r"\s+", min_words)) >= min_words

    def without(runs: Column) -> Column:
        before = lambda i: F.when(i > 0, F.get(runs, i - 1)["end"]).otherwise(0)
        gaps = F.transform(runs, lambda r, i: part(before(i), r["at"]))
        return F.concat(F.array_join(gaps, ""), part(before(F.size(runs)), F.size(lines)))

    return _unescaped(_let(F.filter(passages, long_enough), without))


def _unescaped(text: Column) -> Column:
    return reduce(lambda t, e: F.replace(t, F.lit(e[1]), F.lit(e[0])), reversed(ESCAPES), text)


def _marked(text: Column) -> Column:
    """A text as its lines, with ``MARK`` between them (``lines``), and the hashes of its runs (``keys``)."""
    def rolled(keys: Column) -> Column:
        starts = F.slice(keys, 1, F.greatest(F.size(keys) - RUN + 1, F.lit(0)))
        return F.transform(starts, lambda key, i: F.xxhash64(key, *[F.get(keys, i + n) for n in range(1, RUN)]))

    hashes = lambda lines: F.transform(lines, lambda line: F.xxhash64(_bytes(line)))
    return _let(_lines(text), lambda lines: F.struct(F.array_join(lines, MARK).alias("lines"), _let(hashes(lines), rolled).alias("keys")))


def _places(runs: Column) -> Column:
    """Where the repeated ``runs`` of a text start (``seen``), and where those that are further occurrences do (``later``)."""
    # sorted by key and place, a run of the first text is a further occurrence if the one before it has its key
    later = lambda runs: F.filter(runs, lambda r, i: ~r["first"] | ((i > 0) & F.get(runs, i - 1)["first"] & (F.get(runs, i - 1)["key"] == r["key"])))
    return F.struct(F.sort_array(runs["at"]).alias("seen"), F.sort_array(_let(F.sort_array(runs), later)["at"]).alias("later"))


def _cut(marked: Column, places: Column, min_words: int) -> Column:
    """What remains of a text (``text``), and the bytes of its repeated runs (``seen``)."""
    seen = lambda trimmed: F.transform(places["seen"], lambda at: F.array_join(F.slice(trimmed, at + 1, RUN), MARK))
    both = lambda lines, found: F.struct(_remaining(lines, found, min_words).alias("text"), _let(F.transform(lines, _bytes), seen).alias("seen"))
    return _let(F.split(marked, MARK), lambda lines: _let(_joined(places["later"]), lambda found: both(lines, found)))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, min_words: int = 20) -> DataFrame:
    """``docs`` without repeated passages of at least two lines and ``min_words`` words.

    Lines at the ends of a passage that also hold other text stay, so a passage that starts and ends
    inside sentences counts with the words of its whole lines.  Every passage stays at its first
    place: in the document with the least id (documents without an id come last), at the earliest
    position there.  Lines count as equal only if all their bytes are, up to white space at their
    ends.  Rows that repeat a document keep equal texts.  NULL and empty texts stay as they are, and
    so do all other columns.  An empty table stays empty.
    """
    owner = F.coalesce(docs["doc_id"].cast("long"), F.lit(2**63 - 1)).alias("owner")
    others = F.struct(F.lit(0).alias("_"), *[docs[c] for c in docs.columns if c.lower() != "text"]).alias("row")
    # a text that is not valid UTF-8 is kept as it is, since cutting it into lines changes its bytes
    odd = F.when(~F.is_valid_utf8("text"), F.col("text")).alias("odd")
    rows = docs.select(others, docs["text"].alias("text"), owner, F.xxhash64("text").alias("text_key"))
    texts = saved_by_key(spark, rows, ["owner", "text_key"], "passage-lines", lambda dealt: dealt.select("row", "owner", "text_key", odd, _marked(F.col("text")).alias("marked")))
    runs = texts.select("owner", "text_key", F.posexplode("marked.keys").alias("at", "key"))
    repeated = runs.groupBy("key").agg(F.min("owner").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeated = saved(spark, repeated, "repeated-runs")

    def cut(repeated: DataFrame) -> DataFrame:
        """All rows, cut where their runs are repeated; ``first`` tells whether a text is the first to hold a run."""
        run = F.struct((F.col("owner") == F.col("first")).alias("first"), "key", "at")
        marks = runs.join(repeated, "key").groupBy("owner", "text_key").agg(F.collect_set(run).alias("runs"))
        marks = saved(spark, marks.select("owner", "text_key", _places(F.col("runs")).alias("places")), "run-marks")
        found = texts.select("row", "owner", "text_key", "odd", "marked.lines").join(marks, ["owner", "text_key"], "left")
        whole = F.struct(F.coalesce("odd", _unescaped(F.replace("lines", F.lit(MARK), F.lit("")))).alias("text"), F.lit(None).alias("seen"))
        return saved(spark, found.select("row", F.when(F.col("places").isNull(), whole).otherwise(_cut(F.col("lines"), F.col("places"), min_words)).alias("cut")), "cut-documents")

    rows = cut(repeated)
    # the keys that stand for runs of different bytes
    key = _let(F.split("bytes", MARK), lambda lines: F.xxhash64(*[F.xxhash64(F.get(lines, F.lit(n))) for n in range(RUN)]))
    ambiguous = rows.select(F.explode("cut.seen").alias("bytes")).distinct().groupBy(key.alias("key")).count().where("count > 1").select("key")
    ambiguous = saved(spark, ambiguous, "ambiguous-runs")
    if not ambiguous.isEmpty():
        rows = cut(repeated.join(ambiguous, "key", "left_anti"))
    return rows.select(*[(F.col("cut.text") if c.lower() == "text" else F.col("row")[c]).alias(c) for c in docs.columns])


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the passages it shares with earlier documents removed, and how many characters that took."""
    docs = read_table(spark, sf_dir, "documents").withColumn("chars_before", F.length("text"))
    return remove_repeated_passages(spark, docs).withColumn("removed_chars", F.col("chars_before") - F.length("text")).drop("chars_before")
