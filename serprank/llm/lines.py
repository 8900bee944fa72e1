"""Removes lines that near-repeat an earlier line, with DataFrame functions alone.

Two lines are near repeats when few edits (a unit more, less or changed) lead from one
to the other. A changed word is many edits of characters in one place, so long lines
are compared word by word:

- below 20 characters: only equal lines repeat each other;
- below 20 words: at most two characters differ;
- from 20 words: at most two words differ, from 68 words three.

The shorter line of a pair decides. A line is cut into one segment more than it may have
edits, so one segment stands unchanged in the other line, at the same distance from its
start or end, or nearly so. Lines that meet under a segment are verified by their edit
distance: a band moves all diagonals at once, as bits of one number. No near repeat is missed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serprank.llm.components import components
from serprank.llm.tables import stored, table

# Lines with fewer characters repeat each other only when they are equal: two edits make any short word another.
LEAST_LENGTH = 20
# Lines with fewer words are compared by characters.
LEAST_WORDS = 20
# Edits that any line may have, and those of lines in the bands from LONG words.
MAX_EDITS, LONG_EDITS, LONG = 2, 3, 68
# Characters of scripts that are written without spaces: each of them counts as a word.
UNSPACED = r"([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\ud7ff\uf900-\ufaff])"
# Bands of lengths begin at 20 units, and each at this multiple of the one before it.
BAND = 1.5


def _least(band: Column) -> Column:
    """The shortest length of a band."""
    return F.ceil(LEAST_WORDS * F.pow(F.lit(BAND), band)).cast("int")


def _segments(edits: int) -> Column:
    """Where the segments of a line with so many edits may stand: ``k``, how many sizes from the line's start or end, and by how many units it may have moved.

    Segments are placed from the start or the end, whichever is nearer. Of t + 1
    segments, some number k is unchanged with k edits before it and t - k behind it, so
    it may have moved by as many units; hence each also stands for its neighbours.
    """
    places = []
    for k in range(edits + 1):
        behind = edits - k
        reach = min(k, behind)
        ahead, back = (k, 0) if k <= behind else (0, behind + 1)
        places += [F.struct(F.lit(k).alias("k"), F.lit(ahead).alias("ahead"), F.lit(back).alias("back"), F.lit(shift).alias("shift")) for shift in range(-reach, reach + 1)]
    return F.array(*places)


def _segment_keys(ways: Column) -> Column:
    """Hashes of a line's segments, for each way to cut it: by words or not, ``n`` units, the band's ``least`` length, the ``edits`` to allow for.

    A loop over the segments runs faster than one long expression, which the JVM would not compile.
    """
    def of_way(way: Column) -> Column:
        def key(at: Column) -> Column:
            start = at["ahead"] * way["size"] + F.when(at["back"] > 0, way["n"] - at["back"] * way["size"]).otherwise(0) + at["shift"]
            # Words from the line's start to the segment's end, and of these the last ones.
            words = F.call_function("substring_index", F.call_function("substring_index", "_spaced", F.lit(" "), start + way["size"]), F.lit(" "), -way["size"])
            text = F.when(way["by_word"], words).otherwise(F.substring(F.col("line"), start + 1, way["size"]))
            return F.xxhash64(way["by_word"], way["least"], at["k"], text)

        return F.transform(F.when(way["edits"] == MAX_EDITS, _segments(MAX_EDITS)).otherwise(_segments(LONG_EDITS)), key)

    return F.flatten(F.transform(ways, of_way))


def _common_start(x: Column, y: Column) -> Column:
    """How many characters two strings share at their start, by halving steps."""
    steps = F.array(*[F.lit(1 << k) for k in range(20, -1, -1)])
    longest = F.least(F.length(x), F.length(y))

    def step(done: Column, size: Column) -> Column:
        fits = done + size <= longest
        return F.when(fits, F.when(F.substring(x, done + 1, size) == F.substring(y, done + 1, size), done + size).otherwise(done)).otherwise(done)

    # Lines above two million characters simply share less.
    return F.aggregate(steps, F.lit(0), step)


def _distance(x: Column, y: Column, start: Column, most: int) -> Column:
    """The edit distance of two arrays that share their first ``start`` items, or null if it is above ``most`` (at most 3).

    One number holds the whole band. Its byte d has a bit for each diagonal: bit e
    says whether d edits lead from the first j + e - ``most`` items of x to the first
    j of y. An item of y moves all of them at once: the diagonals whose
    items agree stay, and each edit leads one byte up, on the same diagonal
    or a neighbour. A band without bits stays empty.
    """
    width = 2 * most + 1
    every = sum(1 << 8 * d for d in range(most + 1))
    mask = F.lit(((1 << width) - 1) * every).cast("long")
    first = 1 << most
    for _ in range(most):
        first |= first << 9 & ((1 << width) - 1) * every

    def moved(pair: Column) -> Column:
        def step(band: Column, j: Column) -> Column:
            same = F.lit(0).cast("long")
            for e in range(width):
                same = same + F.when(F.get(pair["x"], j + e - most) == F.get(pair["y"], j), F.lit(every << e).cast("long")).otherwise(0)
            out = band.bitwiseAND(same).bitwiseOR(F.shiftleft(band, 8)).bitwiseOR(F.shiftleft(band, 7)).bitwiseAND(mask)
            for _ in range(most):
                # A lambda's argument is computed once, however often its steps use it.
                out = F.get(F.transform(F.array(out), lambda v: v.bitwiseOR(F.shiftleft(v, 9).bitwiseAND(mask))), 0)
            return F.when(band == 0, band).otherwise(out)

        places = F.when(F.size(pair["y"]) > pair["start"], F.sequence(pair["start"], F.size(pair["y"]) - 1)).otherwise(F.array().cast("array<int>"))
        band = F.aggregate(places, F.lit(first).cast("long"), step)
        # The bit where both arrays end, in each byte; none if their lengths differ too much.
        end = F.get(F.array(*[F.lit(1 << e).cast("long") for e in range(width)]), F.size(pair["x"]) - F.size(pair["y"]) + most)
        return F.struct(band.alias("band"), end.alias("end"))

    pair = F.struct(x.alias("x"), y.alias("y"), start.alias("start"))

    def least_edits(last: Column) -> Column:
        out = F.lit(None).cast("int")
        for d in range(most, -1, -1):
            out = F.when(F.shiftright(last["band"], 8 * d).bitwiseAND(last["end"]) > 0, d).otherwise(out)
        return out

    return F.get(F.transform(F.transform(F.array(pair), moved), least_edits), 0)


def edit_distance(a: Column, b: Column, most: int = MAX_EDITS) -> Column:
    """The edit distance of two strings, or null if it is above ``most``."""
    return _distance(_characters(a), _characters(b), _common_start(a, b), most)


def word_distance(a: Column, b: Column, most: int = MAX_EDITS) -> Column:
    """How many words (between single spaces) must be added, removed or changed to get from a to b, or null if more than ``most``."""
    # Each space within the common start ends a common word.
    shared = F.substring(a, F.lit(1), _common_start(a, b))
    return _distance(F.split(a, " "), F.split(b, " "), F.size(F.split(shared, " ")) - 1, most)


def _characters(text: Column) -> Column:
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, ""))


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a character other than white space: doc_id, key (of the document), line_no, line, hash."""
    # The key comes first: beside the lines, it would be computed from the whole text for each of them.
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.split("text", "\n").alias("lines"))
    keyed = keyed.select("doc_id", "key", F.posexplode("lines").alias("line_no", "line"))
    return keyed.where(F.col("line").rlike(r"\S")).withColumn("hash", F.unhex(F.md5("line")))


def _spaced(line: str) -> Column:
    """The line with a space behind each character that counts as a word."""
    return F.when(F.octet_length(line) > F.length(line), F.regexp_replace(line, UNSPACED, "$1 ")).otherwise(F.col(line))


def _most_words(words: Column) -> Column:
    """How many words a line of this many words may be away from a longer one."""
    return F.when(words >= LONG, LONG_EDITS).otherwise(MAX_EDITS)


def with_search_keys(lines: DataFrame) -> DataFrame:
    """Adds ``keys``, the hashes under which lines meet (``_segment_keys``). Null for short lines."""
    cut = lines.withColumn("_spaced", _spaced("line")).withColumn("_length", F.length("line"))
    cut = cut.withColumn("_words", F.length("_spaced") - F.length(F.replace(F.col("_spaced"), F.lit(" "), F.lit(""))) + 1)
    ways = []
    # A line with a few words more than LEAST_WORDS may still be near one that has fewer.
    by_character = F.col("_words") < LEAST_WORDS + 2 * MAX_EDITS
    for by_word, n, used in ((False, F.col("_length"), by_character), (True, F.col("_words"), F.col("_words") >= LEAST_WORDS)):
        band = f"_band_{by_word}"
        cut = cut.withColumn(band, F.floor(F.log(n / LEAST_WORDS) / math.log(BAND) + 1e-9).cast("int"))
        # A line at the start of its band may be near one at the end of the band below.
        for lower in (0, 1):
            least = _least(F.col(band) - lower)
            edits = F.when(F.lit(by_word) & (least >= LONG), LONG_EDITS).otherwise(MAX_EDITS)
            size = F.floor(least / (edits + 1)).cast("int")
            way = F.struct(F.lit(by_word).alias("by_word"), n.alias("n"), least.alias("least"), edits.alias("edits"), size.alias("size"))
            ways.append(F.when(used & (F.col(band) > 0) & (n < _least(F.col(band)) + LONG_EDITS) if lower else used, way))
    out = cut.withColumn("_ways", F.array_compact(F.array(*ways)))
    out = out.withColumn("keys", F.when(F.col("_length") >= LEAST_LENGTH, _segment_keys(F.col("_ways"))))
    return out.select(*lines.columns, "keys")


def _parities(units: Column) -> Column:
    """One bit for each of 64 classes of units: whether their number is odd. An edit changes two bits at most."""
    return F.aggregate(units, F.lit(0).cast("long"), lambda bits, unit: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.xxhash64(unit).bitwiseAND(F.lit(63)).cast("int"))))


def _meetings(keys: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines that share a key with another one (key, hash, ``shape`` and ``low``, the key's smallest hash), and the texts and shapes of these lines."""
    same_key = Window.partitionBy("key")
    places = keys.select("hash", F.explode("keys").alias("key"))
    places = places.withColumn("low", F.min("hash").over(same_key)).withColumn("high", F.max("hash").over(same_key))
    # Most lines meet no other one, so texts are looked at only for those that do.
    shared = stored(places.where("low != high").select("hash", "key", "low"), "shared-keys")
    text = lines.select("hash", "line").join(shared.select("hash").distinct(), "hash", "left_semi").dropDuplicates(["hash"])
    text = text.withColumn("_spaced", _spaced("line")).withColumn("_words", F.size(F.split("_spaced", " ")))
    of_characters = F.when(F.col("_words") < LEAST_WORDS + 2 * MAX_EDITS, _parities(_characters(F.col("line"))))
    of_words = F.when(F.col("_words") >= LEAST_WORDS, _parities(F.split("_spaced", " ")))
    shape = F.struct(F.length("line").alias("length"), F.col("_words").alias("words"), of_characters.alias("of_characters"), of_words.alias("of_words"))
    text = stored(text.select("hash", "line", shape.alias("shape")), "met-lines")
    return shared.join(text.select("hash", "shape"), "hash"), text


def _may_be_near(a: str, b: str) -> Column:
    """Whether two lines' shapes allow for a near repeat."""
    words = F.least(f"{a}.words", f"{b}.words")

    def close(count: str, parities: str, most: Column) -> Column:
        changed = F.bit_count(F.col(f"{a}.{parities}").bitwiseXOR(F.col(f"{b}.{parities}")))
        return (F.abs(F.col(f"{a}.{count}") - F.col(f"{b}.{count}")) <= most) & (changed <= 2 * most)

    return F.when(words < LEAST_WORDS, close("length", "of_characters", F.lit(MAX_EDITS))).otherwise(close("words", "of_words", _most_words(words)))


def _verified(met: DataFrame, text: DataFrame) -> DataFrame:
    """The pairs a, b of hashes whose lines are near repeats."""
    text = text.select("hash", "line", "shape.words")
    both = met.join(text.toDF("a", "x", "x_words"), "a").join(text.toDF("b", "y", "y_words"), "b")
    words = F.least("x_words", "y_words")
    by_word = F.when(words >= LONG, word_distance(_spaced("x"), _spaced("y"), LONG_EDITS)).otherwise(word_distance(_spaced("x"), _spaced("y")))
    return both.where(F.when(words < LEAST_WORDS, edit_distance(F.col("x"), F.col("y"))).otherwise(by_word).isNotNull()).select("a", "b")


def _met(shared: DataFrame, apart: Column) -> DataFrame:
    """Pairs a, b of hashes that share a key and may be near, if ``apart`` holds for their rows x and y."""
    row = F.struct(*[c for c in shared.columns if c != "key"])
    met = shared.select("key", row.alias("x")).join(shared.select("key", row.alias("y")), "key")
    return met.where(F.expr("x.hash < y.hash") & apart & _may_be_near("x.shape", "y.shape")).select(F.col("x.hash").alias("a"), F.col("y.hash").alias("b")).distinct()


def near_pairs(keys: DataFrame, lines: DataFrame) -> DataFrame:
    """All pairs a, b of hashes whose lines are near repeats, the smaller hash first.

    Input: hash and keys (``with_search_keys``) of each line once, and a table with hash and line, where lines may repeat.
    """
    shared, text = _meetings(keys, lines)
    return _verified(stored(_met(shared, F.lit(True)), "line-pairs"), text)


def near_groups(keys: DataFrame, lines: DataFrame) -> DataFrame:
    """Node (hash) and component of all lines that near repeats link, directly or not. Input as for ``near_pairs``.

    Under each key, all lines are first compared with one of them, which holds most
    large groups together. After that, only lines of different components are compared.
    """
    shared, text = _meetings(keys, lines)
    shared = stored(shared, "meetings")
    first = text.select(F.col("hash").alias("low"), F.col("shape").alias("x"))
    star = shared.where("hash != low").select("low", "hash", F.col("shape").alias("y")).dropDuplicates(["low", "hash"])
    star = star.join(first, "low").where(_may_be_near("x", "y")).select(F.col("low").alias("a"), F.col("hash").alias("b"))
    links = stored(_verified(star, text), "first-links")
    labels = components(links)
    shared = shared.drop("low").join(labels.withColumnRenamed("node", "hash"), "hash", "left").withColumn("component", F.coalesce("component", "hash"))
    same_key = Window.partitionBy("key")
    shared = shared.withColumn("lowest", F.min("component").over(same_key)).withColumn("highest", F.max("component").over(same_key))
    shared = stored(shared.where("lowest != highest").drop("lowest", "highest"), "open-keys")
    more = stored(_met(shared, F.expr("x.component != y.component")), "line-pairs")
    return components(links.union(_verified(more, text)))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines that repeat or near-repeat an earlier one: key (of the document, a hash of doc_id and text), line_no and ``first``, where the line stands first.

    Lines are ordered by doc_id, missing ids last, then by line number. Lines are linked
    by near repeats, also over several steps, and of each linked group only the first stays. Blank
    lines are left alone. A document that is repeated as a whole row counts once.
    """
    lines = _lines(docs)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key", "line_no")
    # Keys take less room than lines, so only they are moved and kept.
    keyed = with_search_keys(lines).select("hash", place.alias("place"), "keys")
    distinct = stored(keyed.groupBy("hash").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"), F.first("keys").alias("keys")), "distinct-lines")
    labels = near_groups(distinct.select("hash", "keys"), lines)
    groups = distinct.select("hash", "first", "n").join(labels, F.col("hash") == F.col("node"), "left").where("n > 1 or component is not null")
    groups = groups.select("hash", "first", F.coalesce("component", "hash").alias("component"))
    firsts = groups.groupBy("component").agg(F.min("first").alias("first"))
    kept = groups.drop("first").join(firsts, "component").select("hash", "first")
    found = lines.select("key", "line_no", "hash").join(kept, "hash")
    return found.where((F.col("key") != F.col("first.key")) | (F.col("line_no") != F.col("first.line_no"))).select("key", "line_no", "first").distinct()


def deduplicated(docs: DataFrame) -> DataFrame:
    """All rows with ``text`` without its repeated lines, and the numbers of the ``removed`` lines, from 0."""
    removed = repeated_lines(docs).groupBy(F.col("key").alias("_repeated_key")).agg(F.sort_array(F.collect_list("line_no")).alias("removed"))
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    joined = keyed.join(removed, F.col("_key") == F.col("_repeated_key"), "left").drop("_key", "_repeated_key")
    joined = joined.withColumn("removed", F.coalesce("removed", F.array().cast("array<int>")))
    # The text's lines in runs between the removed ones.
    lines = F.split("text", "\n")
    edge = F.concat(F.array(F.lit(-1)), F.col("removed"), F.array(F.size(lines)))
    runs = F.transform(F.sequence(F.lit(0), F.size("removed")), lambda i: F.slice(lines, F.get(edge, i) + 2, F.get(edge, i + 1) - F.get(edge, i) - 1))
    rest = F.flatten(runs)
    return joined.withColumn("text", F.when(F.size("removed") > 0, F.array_join(rest, "\n")).otherwise(F.col("text")))


def removed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its number of lines and which of them repeat an earlier line of the corpus."""
    docs = table(spark, folder, "documents")
    removed = repeated_lines(docs).groupBy("key").agg(F.sort_array(F.collect_list("line_no")).alias("removed"))
    lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0))
    counted = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), lines.alias("n_lines"))
    removed_or_none = F.coalesce("removed", F.array().cast("array<int>"))
    return counted.join(removed, "key", "left").select("doc_id", "n_lines", F.size(removed_or_none).alias("n_removed"), removed_or_none.alias("removed"))
