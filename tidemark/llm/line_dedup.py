"""Remove lines that repeat an earlier line of the corpus, exactly or but for one word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import documents, sent_whole_if_small, stored, unused_name

#: One word may differ in lines of this many words or more, so nine tenths agree.  Shorter lines
#: only repeat others exactly.
LEAST_NEAR_WORDS = 10


def _words(line: str | Column) -> Column:
    return F.split(line, " ")


def _end_keys() -> Column:
    """Hashes of the first and the last few words, about half of the line's.

    One edit leaves either the first or the last half of the words alone, so two lines within
    one edit share a key.  As their numbers of words differ by one at most, a line also uses
    the half of a line one word shorter where that is another number.
    """
    halves = F.array_distinct(F.array(*[F.expr(f"int((n_words - {less}) div 8 * 4)") for less in (0, 1)]))
    first = F.transform(halves, lambda n: F.xxhash64(F.lit(0), n, F.slice("words", 1, n)))
    last = F.transform(halves, lambda n: F.xxhash64(F.lit(1), n, F.slice("words", -n, n)))
    return F.when(F.col("n_words") >= LEAST_NEAR_WORDS, F.concat(first, last))


def _lines_sharing_an_end(firsts: DataFrame) -> DataFrame:
    """Places of distinct lines whose first or last half also stands in another line."""
    keyed = firsts.select("place", F.explode("ends").alias("end"))
    shared = keyed.groupBy("end").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("end")
    return keyed.join(shared, "end", "left_semi").select("place.*").distinct()


def _line_texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The words of the lines at ``places`` (doc_id, line_no), reading each text once."""
    wanted = sent_whole_if_small(places, 40 * places.count())
    owners = sent_whole_if_small(places.select("doc_id").distinct(), 40 * places.count())
    lines = docs.join(owners, "doc_id", "left_semi").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.join(wanted, ["doc_id", "line_no"]).select(F.struct("doc_id", "line_no").alias("place"), _words("line").alias("words"))


def _deletion_variants(lines: DataFrame) -> DataFrame:
    """Hashed keys of every line with one word deleted, and of the whole line.

    A word sequence is hashed as the exclusive or of its hashed (word, position) pairs, so
    running totals give all variants of a line in one pass.  Lines of equal length that differ
    in word i share the variant without it (side 0).  A line with a word more (side 1) shares
    a variant with the whole shorter line (side 2).
    """
    words = lines.select("place", F.size("words").alias("n"), F.posexplode("words").alias("i", "word"))
    line = Window.partitionBy("place")
    upto = line.orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    hashed = words.select("place", "n", "i", F.xxhash64("word", "i").alias("here"), F.xxhash64("word", F.col("i") - 1).alias("moved"))
    before = F.bit_xor("here").over(upto).bitwiseXOR(F.col("here"))
    after = F.bit_xor("moved").over(line).bitwiseXOR(F.bit_xor("moved").over(upto))
    variants = hashed.withColumn("without", before.bitwiseXOR(after)).withColumn("whole", F.bit_xor("here").over(line))
    key = lambda side, *values: F.struct(F.lit(side).alias("side"), F.xxhash64(*values).alias("key"))
    keys = F.array(key(0, "n", "i", "without"), key(1, F.col("n") - 1, "without"))
    keys = F.when(F.col("i") == 0, F.array_append(keys, key(2, "n", "whole"))).otherwise(keys)
    return variants.select("place", F.explode(keys).alias("variant")).select("place", "variant.*")


def _pairs_with_equal_variants(variants: DataFrame) -> DataFrame:
    """Each line with the earliest line that one of its variants leads to, if that is earlier."""
    first_of = [F.min(F.when(F.col("side") == side, F.col("place"))).alias(f"first{side}") for side in (0, 1, 2)]
    shared = variants.groupBy("key").agg(F.count(F.lit(1)).alias("n"), *first_of).where("n > 1")
    partner = F.when(F.col("side") == 0, F.col("first0")).when(F.col("side") == 1, F.col("first2")).otherwise(F.col("first1"))
    return variants.join(shared, "key").select("place", partner.alias("earliest")).where("place > earliest").distinct()


def _within_one_edit(a: Column, b: Column) -> Column:
    """Whether two word arrays are equal but for one word replaced, added or left out."""
    same_to = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True).cast("int")
    rest = lambda words, start: F.slice(words, start, F.greatest(F.size(words) - start + 1, F.lit(0)))
    return (same_to == 0) | (
        F.when(F.size(a) == F.size(b), rest(a, same_to + 1) == rest(b, same_to + 1))
        .when(F.size(a) == F.size(b) + 1, rest(a, same_to + 1) == rest(b, same_to))
        .when(F.size(a) + 1 == F.size(b), rest(a, same_to) == rest(b, same_to + 1))
        .otherwise(False)
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines (doc_id, line_no) that have an earlier line within one word's edit.

    Lines are ordered by doc_id and number; those of white space only repeat nothing.  Exact
    repeats of any length are found by a 128-bit hash.  Of the distinct lines left, those that share half of their words with another emit their
    deletion variants; equal variants are joined to the earliest line that has them, and the
    edit distance of each such pair is verified on the words.
    """
    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.select("doc_id", "line_no", "line", _words("line").alias("words")).withColumn("n_words", F.size("words"))
    lines = stored(
        lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).select(
            F.struct("doc_id", "line_no").alias("place"), F.unhex(F.md5("line")).alias("hash"), _end_keys().alias("ends")
        ),
        "lines",
    )
    firsts = stored(
        lines.groupBy("hash").agg(F.min(F.struct("place", "ends")).alias("first"), F.count(F.lit(1)).alias("n")).select("hash", "first.*", "n"),
        "distinct-lines",
    )
    many = firsts.where("n > 1").select("hash", F.col("place").alias("earliest"))
    exact = lines.select("place", "hash").join(many, "hash").where("place > earliest").select("place")

    texts = stored(_line_texts(docs, stored(_lines_sharing_an_end(firsts), "similar-lines")), "similar-line-words")
    pairs = _pairs_with_equal_variants(_deletion_variants(texts))
    earlier = texts.select(F.col("place").alias("earliest"), F.col("words").alias("earlier_words"))
    near = pairs.join(texts, "place").join(earlier, "earliest").where(_within_one_edit(F.col("words"), F.col("earlier_words")))
    return exact.unionByName(near.select("place")).select("place.*").distinct()


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove every line that repeats an earlier one, exactly or but for one word.

    Lines end at ``\\n``; words are parted by single spaces.  Lines of white
    space only stay, and under ten words only exact repeats go.  A line goes if any earlier line is that close, whether or not that line stays itself.  All columns stay, with ``text`` shortened, and
    ``n_lines`` and ``n_removed`` are added, in place of any columns of these names.  Null texts stay null and have no lines; rows
    without doc_id stay as they are; rows repeated under one id lose the same lines.  A text
    whose lines all go becomes empty.  No rows give no rows.
    """
    gone = unused_name(docs, "removed")
    removed = stored(repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line_no").alias(gone)), "repeated-lines")
    rows, lines = removed.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size(gone)), F.lit(0))).first()
    marked = docs.withColumn("text", F.split("text", "\n")).join(sent_whole_if_small(removed, 40 * rows + 4 * lines), "doc_id", "left")
    every = F.sequence(F.lit(0), F.size("text") - 1)
    kept = F.transform(F.array_except(every, gone), lambda i: F.get("text", i))
    text = F.array_join(F.when(F.col(gone).isNull(), F.col("text")).otherwise(kept), "\n")
    counted = {"n_lines": F.coalesce(F.size("text"), F.lit(0)), "n_removed": F.coalesce(F.size(gone), F.lit(0))}
    return marked.select(
        *[text.alias("text") if c == "text" else F.col(c) for c in docs.columns if c not in counted],
        *[value.alias(name) for name, value in counted.items()],
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without repeated lines, with its lines counted before."""
    return without_repeated_lines(documents(spark, tables_dir).select("doc_id", "text"))
