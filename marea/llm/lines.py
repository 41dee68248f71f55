"""Removal of lines that nearly repeat an earlier line, by an exact set-similarity join.

1. A line becomes the set of its words, longest first, since long words are
   mostly rare. Lines with the same set form a class, numbered by first place.
2. Two neighbours in a set make a key. A word that only one of two sets has
   parts at most one pair of neighbours, so similar sets share a key near their
   starts. Most keys belong to one class and go at once.
3. Each class first meets the earliest classes that hold its keys. This settles
   most copies in a large group of near copies, so that the group does not meet
   itself pair by pair.
4. The classes still open meet all earlier ones that share enough keys.
   Candidates are compared on their full sets. Of two similar lines, the later one goes.

All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marea.operators.joins import bounded_broadcast
from marea.session import pin, pin_for_now


def _spoken(text: Column) -> Column:
    """The words of a text in lower case, split at blanks. Neighbouring blanks leave empty words."""
    return F.split(F.replace(F.replace(F.lower(text), F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" ")), " ")


def _set(line: Column) -> Column:
    """The different words of a line as sorted numbers, longest first: what the
    length lacks to 63, then the hash."""
    def number(word: Column) -> Column:
        return F.shiftleft((63 - F.least(F.octet_length(word), F.lit(63))).cast("long"), 57).bitwiseOR(F.shiftrightunsigned(F.xxhash64(word), 7))

    return F.sort_array(F.array_remove(F.array_distinct(F.transform(_spoken(line), number)), number(F.lit(""))))


def _half(word: Column) -> Column:
    return word.bitwiseAND(F.lit((1 << 31) - 1)).cast("int")


def _shared(percent: int, a: Column, b: Column) -> Column:
    """Words that sets of sizes a and b share at least when `percent` of all their words are shared."""
    return F.ceil(percent * (a + b) / F.lit(100 + percent))


_PLACE = ("doc", "text_id", "line")  # the order of lines in the corpus


def _start(percent: int, size: Column) -> Column:
    """How many words from its start a set makes keys of.

    Let one set have `a` words that the other lacks, and the other `b`. Of the
    first a + b + 1 shared words, one follows its forerunner in both sets. At
    most `a` others come before it, so it is among the first 2a + b + 1. Up to
    50 percent there may be too few shared words for that, and keys are single words."""
    rest = (100 - percent) * size
    return (F.floor((2 * rest if percent > 50 else rest) / F.lit(100)) + 1).cast("int")


def _keys(percent: int) -> Column:
    """A key for each word of `start`: the word and the one before it."""
    if percent <= 50:
        return F.transform("start", lambda word: word.cast("long"))
    return F.transform("start", lambda word, i: F.shiftleft(F.coalesce(F.get("start", i - 1), F.lit(-1)).cast("long"), 32).bitwiseOR(word.cast("long")))


def _keys_needed(percent: int, a: str, b: str) -> Column:
    """Keys that two similar sets share at least."""
    if percent <= 50:
        return F.lit(1)
    x, y = F.col(f"{a}.size"), F.col(f"{b}.size")
    shared = _shared(percent, x, y)
    return F.least(_start(percent, x) - (x - shared), _start(percent, y) - (y - shared), shared) - (x + y - 2 * shared)


def _different(a: str, b: str) -> Column:
    """The number of bits in which two sketches differ, at most the number of words only one set has."""
    return F.bit_count(F.col(f"{a}.sketch").bitwiseXOR(F.col(f"{b}.sketch")))


def _may_match(percent: int, a: str, b: str) -> Column:
    x, y = F.col(f"{a}.size"), F.col(f"{b}.size")
    return (100 * F.least(x, y) >= percent * F.greatest(x, y)) & (_different(a, b) <= x + y - 2 * _shared(percent, x, y))


def _shared_keys(classes: DataFrame, percent: int) -> DataFrame:
    """(key, class): the keys that several classes hold, with each of them."""
    same = Window.partitionBy("key")
    held = classes.select("number", F.explode(_keys(percent)).alias("key"))
    held = held.select("key", "number", F.min("number").over(same).alias("low"), F.max("number").over(same).alias("high")).where("low < high")
    return held.select("key", "number").join(classes.select("number", "size", "sketch"), "number").select(
        "key", F.struct("number", "size", "sketch").alias("class"))


def _earliest_holders(held: DataFrame, percent: int) -> DataFrame:
    """(later, earlier): for each class the most promising of the earliest classes that hold its keys."""
    met = held.select("class", F.min("class").over(Window.partitionBy("key")).alias("holder"))
    return met.where((F.col("class.number") > F.col("holder.number")) & _may_match(percent, "class", "holder")).groupBy(
        F.col("class.number").alias("later")).agg(
        F.min_by("holder.number", F.struct(_different("class", "holder"), "holder.number")).alias("earlier"))


def _candidates(held: DataFrame, settled: DataFrame, percent: int) -> DataFrame:
    """(later, earlier): classes that are still open with all earlier ones that may be similar."""
    still_open = held.withColumn("later", F.col("class.number")).join(settled, "later", "left_anti")
    met = still_open.select("key", F.col("class").alias("a")).join(held.select("key", F.col("class").alias("b")), "key").where(
        (F.col("a.number") > F.col("b.number")) & _may_match(percent, "a", "b"))
    return met.groupBy(F.col("a.number").alias("later"), F.col("b.number").alias("earlier"), _keys_needed(percent, "a", "b").alias("needed")
                       ).count().where("count >= needed").select("later", "earlier")


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, text_id, lines): the line numbers, from 0, that repeat an
    earlier line of `docs` (doc_id, text, any other columns).

    Lines come in the order of doc_id (null last) and place. A line repeats
    another when they share `percent` of all their different words. Lines
    without words stay. text_id is a hash of the text; rows that share doc_id
    and text count as one document."""
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    doc = F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc")
    said = texts.select(doc, F.xxhash64("text").alias("text_id"), F.posexplode(F.split("text", "\n")).alias("line", "said"))
    # An explode of one element: Catalyst would else repeat the costly set in each column and filter that uses it.
    found_set = F.explode(F.array(_set(F.col("said")))).alias("set")

    size = F.size("set")
    bits = F.aggregate("set", F.lit(0).cast("long"), lambda found, word: found.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(word, F.lit(64)).cast("int"))))
    # Half a hash is enough to find candidates; the full sets decide.
    start = F.transform(F.slice("set", F.lit(1), _start(percent, size)), _half)
    lines = pin(said.select(*_PLACE, found_set).where(size > 0).select(
        *_PLACE, F.xxhash64("set").alias("id"), size.alias("size"), bits.alias("sketch"), start.alias("start")), "lines")
    first = F.min(F.struct(*_PLACE)).alias("first")
    classes = lines.groupBy("id").agg(first, *[F.first(c).alias(c) for c in ("size", "sketch", "start")])
    # Sorted, so that numbers follow the order of the classes' first lines.
    classes, drop_classes = pin_for_now(classes.orderBy("first").withColumn("number", F.monotonically_increasing_id()), "classes")

    def similar(pairs: DataFrame) -> DataFrame:
        """Later classes of the pairs whose full sets are similar."""
        wanted = pairs.select("later").unionAll(pairs.select("earlier")).distinct().withColumnRenamed("later", "number")
        places = classes.join(wanted, "number").select("number", "first.*")
        full = said.join(bounded_broadcast(places), list(_PLACE)).groupBy("number").agg(F.first("said").alias("said"))
        full, drop_sets = pin_for_now(full.select("number", found_set), "sets")
        for side in ("later", "earlier"):
            pairs = pairs.join(full.select(F.col("number").alias(side), F.col("set").alias(f"set_{side}")), side)
        sets = F.col("set_later"), F.col("set_earlier")
        found = pin(pairs.where(F.size(F.array_intersect(*sets)) >= _shared(percent, *map(F.size, sets))).select("later").distinct(), "settled")
        drop_sets()
        return found

    # A word more or less already makes the shortest sets too different: only equal ones repeat each other.
    held, drop_held = pin_for_now(_shared_keys(classes.where(100 * F.col("size") >= percent * (F.col("size") + 1)), percent), "keys")
    holders, drop_holders = pin_for_now(_earliest_holders(held, percent), "holders")
    settled = similar(holders)
    pairs, drop_pairs = pin_for_now(_candidates(held, settled, percent).join(holders, ["later", "earlier"], "left_anti"), "candidates")
    later = pin(classes.join(settled.unionAll(similar(pairs)).withColumnRenamed("later", "number"), "number").select("id"), "later")
    for drop in (drop_held, drop_holders, drop_pairs, drop_classes):
        drop()

    # A class goes as a whole when an earlier one is similar, else all but its first line.
    repeats = lines.groupBy("id").agg(first, F.count("*").alias("count")).join(
        later.withColumn("gone", F.lit(True)), "id", "left").where((F.col("count") > 1) | F.col("gone"))
    going = lines.select("id", *_PLACE).join(repeats, "id").where(
        F.coalesce("gone", F.lit(False)) | (F.struct(*_PLACE) != F.col("first")))
    return going.groupBy("doc", "text_id").agg(F.sort_array(F.collect_set("line")).alias("lines")).select(
        F.when(F.col("doc") < (1 << 63) - 1, F.col("doc")).alias("doc_id"), "text_id", "lines")


def without_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """`docs` without the lines that `repeated_lines` finds, and removed, the
    number of lines that went; it replaces a column of that name."""
    found = repeated_lines(docs, percent).select(F.col("doc_id").alias("_doc"), "text_id", "lines")
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "removed"]).alias("row"))
    joined = rows.join(bounded_broadcast(found), F.col("row.doc_id").eqNullSafe(F.col("_doc")) & (
        F.xxhash64("row.text") == F.col("text_id")), "left")
    kept = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("lines", i))
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(F.col("row").withField("text", text).alias("row"), F.coalesce(F.size("lines"), F.lit(0)).alias("removed")).select(
        "row.*", F.greatest("removed", F.lit(0)).alias("removed"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder without the lines that repeat an earlier one."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    return without_repeated_lines(docs.select("doc_id", "text"))
