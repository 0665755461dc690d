"""Pairs of texts that are nearly the same: by edit distance, or by their words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablerefresh.operators.scratch import stored


def _piece_start(length: Column, piece: Column, pieces: int) -> Column:
    """Where a piece of a text of this length starts, from 0; pieces differ by one character at most."""
    return F.floor(piece * length / pieces).cast("int")


def similar_texts(texts: DataFrame, column: str, most: int = 2) -> DataFrame:
    """All pairs of distinct texts whose edit distance is 1 to ``most``, each once.

    Returns ``a``, ``b`` (a before b by code point) and ``distance``: code points
    to insert, delete or replace.  NULLs are ignored.

    A text cut into ``most`` + 1 pieces keeps one of them whole within ``most``
    edits, moved by ``most`` places at most.  So every text is listed under its
    pieces and looks for those it holds in texts as long as itself or shorter;
    only texts that share a piece are compared.
    """
    pieces = most + 1
    texts = texts.select(F.col(column).alias("text")).filter("text IS NOT NULL").distinct()
    size = F.length("text")

    def numbers(low: int, high: int) -> Column:
        return F.explode(F.array(*(F.lit(i) for i in range(low, high + 1))))

    start = _piece_start(F.col("size"), F.col("piece"), pieces)
    length = _piece_start(F.col("size"), F.col("piece") + 1, pieces) - start
    listed = (texts.select(F.col("text").alias("other"), size.alias("size"), numbers(0, most).alias("piece"))
              .withColumn("part", F.substring(F.col("other"), start + 1, length)))
    looking = (texts.select("text", size.alias("own"), numbers(0, most).alias("shorter"))
               .select("text", "own", (F.col("own") - F.col("shorter")).alias("size"), numbers(0, most).alias("piece"))
               .select("*", numbers(-most, most).alias("moved"))
               .withColumn("at", start + F.col("moved"))
               .filter((F.col("size") >= 0) & (F.col("at") >= 0) & (F.col("at") + length <= F.col("own")))
               .select("text", "own", "size", "piece", F.substring(F.col("text"), F.col("at") + 1, length).alias("part"))
               .distinct())
    near = (looking.join(listed, ["size", "piece", "part"])
            .filter((F.col("own") > F.col("size")) | (F.col("text") < F.col("other")))
            .select(F.least("text", "other").alias("a"), F.greatest("text", "other").alias("b")).distinct())
    return near.withColumn("distance", F.levenshtein("a", "b", most)).filter("distance > 0")


def word_set(text: Column) -> Column:
    """The distinct words between spaces, tabs and line breaks, in lower case, sorted."""
    return F.array_sort(F.array_distinct(F.filter(F.split(F.lower(text), r"[ \t\r\n]+"), lambda word: word != "")))


def _sketch(words: Column) -> list[Column]:
    """256 bits, of which each word sets one; two sketches differ in no more bits than their sets in words."""
    def quarter(n: int) -> Column:
        here = F.filter(words, lambda word: F.pmod(F.xxhash64(word), F.lit(4)) == n)
        return F.aggregate(here, F.lit(0).cast("long"), lambda bits, word: bits.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(word), F.lit(64)).cast("int"))))

    return [quarter(n).alias(f"bits{n}") for n in range(4)]


def _parts(words: Column, percent: int) -> Column:
    """Hashes of which two sets that share ``percent`` of their words have one in common.

    Sizes are put into levels so that the sizes of two such sets are at most one
    level apart.  Words are dealt into one part more than sets of a level can
    differ in words, so one part is the same in both.  A set is dealt for its own
    level and for the next, where a larger one may be.
    """
    tops = [1]
    while tops[-1] < 2 ** 31:
        tops.append(max(tops[-1] + 1, tops[-1] * 100 // percent))
    level = F.size(F.filter(F.array(*(F.lit(top).cast("long") for top in tops)), lambda top: top < F.size(words)))
    most = F.array(*(F.lit(2 * top * (100 - percent) // (100 + percent)).cast("long") for top in tops))

    def dealt(level: Column) -> Column:
        count = F.get(most, level) + 1
        return F.transform(F.sequence(F.lit(0).cast("long"), count - 1), lambda part: F.xxhash64(
            level, part, F.filter(words, lambda word: F.pmod(F.xxhash64(word), count) == part)))

    return F.concat(dealt(level), dealt(level + 1))


def similar_entries(entries: DataFrame, key: str, time: str, text: str, id_column: str, *, percent: int = 80,
                    crowd: int = 2000) -> DataFrame:
    """Pairs of ids with entries of one key, at most a day apart, whose texts share ``percent`` of their words.

    Returns ``a`` and ``b`` (a < b) once each, with the largest ``similarity`` of
    their entries.  Rows with a NULL and texts without words match nothing.

    Entries of a key whose days touch are compared by short sketches of their
    words; only pairs that these can't tell apart get their words, for the exact
    share.  On days when a key has more than ``crowd`` entries, only those that
    also have a part of their words in common are compared, which spreads them.
    """
    rows = stored(entries.select(F.col(id_column).alias("id"), F.col(key).alias("key"), F.col(time).alias("time"),
                                 word_set(F.col(text)).alias("words")).dropna().filter("size(words) > 0")
                  .select("*", F.monotonically_increasing_id().alias("entry"), F.size("words").alias("size"),
                          F.xxhash64(F.lit(0), "words").alias("hash0"), F.xxhash64(F.lit(1), "words").alias("hash1"),
                          F.datediff("time", F.lit("1970-01-01").cast("date")).alias("day"), *_sketch(F.col("words"))),
                  "entries")
    short = ["id", "time", "size", "bits0", "bits1", "bits2", "bits3"]

    def once(side: DataFrame, *more: str) -> DataFrame:
        """Repeated entries once, told by hashes of their words."""
        return side.groupBy("key", "day", *short, "hash0", "hash1", *more).agg(F.min("entry").alias("entry"))

    sketches = stored(once(rows), "sketches")
    crowded = stored(sketches.groupBy("key", "day").count().filter(F.col("count") > crowd)
                     .select("key", F.explode(F.array(F.col("day"), F.col("day") + 1)).alias("day")).distinct(), "crowded-days")
    sent = [*short, "entry"]

    def spread(days: Column) -> DataFrame:
        """A row for each entry and day; for each of its parts on crowded days."""
        calm = sketches.withColumn("day", F.explode(days)).join(crowded, ["key", "day"], "left_anti").select(
            "key", "day", F.lit(0).cast("long").alias("part"), *sent)
        busy = rows.withColumn("day", F.explode(days)).join(crowded, ["key", "day"], "left_semi")
        return calm.union(once(busy.withColumn("parts", _parts(F.col("words"), percent)), "parts").select(
            "key", "day", F.explode("parts").alias("part"), *sent))

    earlier = spread(F.array(F.col("day"), F.col("day") + 1)).withColumnsRenamed({c: f"{c}_a" for c in sent})
    unlike = sum((F.bit_count(F.col(f"bits{n}").bitwiseXOR(F.col(f"bits{n}_a"))) for n in range(4)), F.lit(0))
    # Sizes can't be foretold after rows are multiplied, so neither side may be sent whole to every task.
    near = stored(earlier.hint("merge").join(spread(F.array("day")), ["key", "day", "part"])
                  .filter((F.col("id_a") != F.col("id")) & (F.col("time_a") <= F.col("time"))
                          & (F.col("time") <= F.col("time_a") + F.expr("INTERVAL 24 HOURS"))
                          & ((100 + percent) * unlike <= (100 - percent) * (F.col("size") + F.col("size_a"))))
                  .select("id_a", "entry_a", "id", "entry").distinct(), "near-entries")
    # Most entries are near no other; their words stay where they are.
    wanted = near.select(F.explode(F.array("entry_a", "entry")).alias("entry")).distinct()
    words = rows.select("entry", "words").join(wanted, "entry", "left_semi").hint("merge")
    both = F.size(F.array_intersect("words_a", "words"))
    either = F.size("words_a") + F.size("words") - F.col("both")
    return (near.join(words.toDF("entry_a", "words_a").hint("merge"), "entry_a").join(words, "entry")
            .withColumn("both", both).filter(100 * F.col("both") >= percent * either)
            .groupBy(F.least("id_a", "id").alias("a"), F.greatest("id_a", "id").alias("b"))
            .agg(F.max(F.col("both") / either).alias("similarity")))
