"""Removing lines that recur across a corpus, also where they were slightly changed.

Equal lines are one class. A line counts as the set of its character shingles: SHINGLE
characters from the start of each word, or more if the word is longer; in writing without spaces,
SHINGLE characters from any place.
Each class gets a MinHash signature of its set, and several hashes in it form a band.
Classes that share a band are compared by the exact Jaccard similarity of their sets and
joined into components: first each with one class of its band, then with a few more of those
still in other components. Classes whose band is still divided after that are compared with all
others of them that share one of their rarest shingles, which misses no similar pair. Of every
component only the first line stays: that of the smallest key, and there the earliest.

Everything is done by SQL functions. Lines with fewer than MIN_CHARS characters only count as
repeats of equal ones, and are left alone if they have no letter, as they carry structure more
than content. A null text has no lines and stays null.
Keys may be missing or recur: each row is a document of its own, and of rows with the same
key any may come first. A document all of whose lines are removed has an empty text. An empty table
gives an empty result. Columns of any name may stand beside key and text.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiostat.llm.id_filter import bit_is_set, bit_rows, in_bit_row, possible_rows
from regiostat.llm.row_numbers import numbered, stored
from regiostat.operators.graph import smallest_reached

#: Shorter lines are not compared with similar ones.
MIN_CHARS = 16
SHINGLE = 12

#: A signature is a square of SIDE times SIDE hashes. Its rows, columns and diagonals are bands, any two of which have
#: at most one hash in common. Lines of similarity 3/4 share a band in 95 % of cases, of 0.85 in 99 %, of 0.3 in 9 %.
SIDE = 4

#: Least similarity of two lines that count as one.
SIMILARITY = 0.75

#: Above this many characters per word, shingles start at every character.
LONG_WORDS = 24

#: Classes of a band that are compared with its others in the first rounds.
PIVOTS = (1, 16)

#: How often shingles occur is counted in 2**BUCKET_BITS classes of their hashes.
BUCKET_BITS = 20

TO_END = 1 << 30


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that takes part: number and key of its row, at (from 0), line, and id, its hash."""
    lines = docs.select("number", "key", F.posexplode(F.split("text", "\n")).alias("at", "line")).select(
        "number", "key", "at", F.btrim("line", F.lit(" \t\r")).alias("line"))
    return lines.where((F.length("line") >= MIN_CHARS) | F.regexp("line", F.lit(r"\p{L}"))).withColumn("id", F.xxhash64("line"))


def _starts() -> Column:
    """What a line's shingles start with: its words, or in writing without spaces SHINGLE characters from each place."""
    spaces = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))
    runs = F.regexp_extract_all("line", F.lit(f"(?=(.{{{SHINGLE}}}))"), F.lit(1))
    return F.when(F.length("line") > LONG_WORDS * (spaces + 1), runs).otherwise(F.split("line", " "))


def _shingle(word: Column, second: Column, third: Column) -> Column:
    """The shingle that starts with a word, given the two words behind it."""
    return F.left(F.concat_ws(" ", word, second, third), F.greatest(F.length(word), F.lit(SHINGLE)))


def _shingles(lines: DataFrame) -> DataFrame:
    """The id and one shingle of each line in a row."""
    words = lines.select("id", _starts().alias("a")).select(
        "id", F.explode(F.arrays_zip("a", F.slice("a", 2, TO_END).alias("b"), F.slice("a", 3, TO_END).alias("c"))).alias("w"))
    return words.select("id", _shingle(F.col("w.a"), F.col("w.b"), F.col("w.c")).alias("shingle"))


def _sets(lines: DataFrame) -> DataFrame:
    """The id and the set of hashed shingles of each line."""
    hashes = F.transform("a", lambda word, at: F.xxhash64(_shingle(word, F.get("a", at + 1), F.get("a", at + 2))))
    return lines.select("id", _starts().alias("a")).select("id", F.array_distinct(hashes).alias("shingles"))


def _signatures(lines: DataFrame) -> DataFrame:
    """The signature of each class: id, and the hashes m0, m1, ...

    A signature's hashes are those of the shingles that come closest to a number of its own.
    """
    draw = random.Random(SIDE)
    hashed = _shingles(lines.where(F.length("line") >= MIN_CHARS)).select("id", F.hash("shingle").alias("h"))
    return hashed.groupBy("id").agg(*[
        F.min(F.col("h").bitwiseXOR(F.lit(draw.randrange(-(1 << 31), 1 << 31)))).alias(f"m{k}") for k in range(SIDE * SIDE)])


def _bands(signatures: DataFrame) -> DataFrame:
    """Each band of each class: id and band."""
    side = range(SIDE)
    places = [[SIDE * i + j for j in side] for i in side] + [[SIDE * i + j for i in side] for j in side] + [
        [SIDE * i + (i + j) % SIDE for i in side] for j in side]
    return signatures.select("id", F.explode(F.array(*[
        F.xxhash64(F.lit(k), *[f"m{p}" for p in own]) for k, own in enumerate(places)])).alias("band"))


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (src, dst) of classes that are similar."""
    both = (pairs.distinct().join(sets.select(F.col("id").alias("src"), F.col("shingles").alias("one")), "src")
            .join(sets.select(F.col("id").alias("dst"), F.col("shingles").alias("other")), "dst"))
    most, least = F.greatest(F.size("one"), F.size("other")), F.least(F.size("one"), F.size("other"))
    shared = F.size(F.array_intersect("one", "other"))
    return both.where((least >= SIMILARITY * most) & (
        shared >= SIMILARITY * (F.size("one") + F.size("other") - shared))).select("src", "dst")


def _sharing_rare_shingles(rest: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs (src, dst) of different components in rest (id, component) that can be similar.

    Similar lines share a shingle among the first quarter of each, in whatever order all shingles
    are put. Here rare ones come first, so that a common phrase brings few lines together.
    After the first one that two lines share, enough shingles must be left in both to be similar.
    """
    own = sets.join(rest, "id").checkpoint()

    def bucket(shingle: Column) -> Column:
        return shingle.bitwiseAND(F.lit((1 << BUCKET_BITS) - 1)).cast("int")

    counts = (own.select(F.explode(F.transform("shingles", bucket)).alias("bucket"))
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("rows")))
    every = (rest.sparkSession.range(1 << BUCKET_BITS).select(F.col("id").cast("int").alias("bucket"))
             .join(counts, "bucket", "left").fillna(0))
    # one list of fixed size: a row for each bucket
    table = (every.agg(F.sort_array(F.collect_list(F.struct("bucket", "rows"))).alias("b"))
             .select(F.transform("b", lambda b: F.least(b["rows"], F.lit(TO_END)).cast("int")).alias("often")))
    ranked = own.withColumn("often", table.scalar()).select(
        "id", "component", F.size("shingles").alias("size"), F.sort_array(F.transform(
            "shingles", lambda r: F.struct(F.get("often", bucket(r)).alias("often"), r.alias("shingle")))).alias("shingles"))
    quarter = F.col("size") - F.ceil(SIMILARITY * F.col("size")).cast("int") + 1
    first = (ranked.select("id", "component", "size", F.posexplode(F.slice("shingles", 1, quarter)).alias("place", "r"))
             .where("r.often > 1").select("id", "component", "size", (F.col("size") - F.col("place")).alias("left"), "r.shingle")
             .checkpoint())
    other = first.select("shingle", F.col("id").alias("other"), F.col("component").alias("other_component"),
                         F.col("size").alias("other_size"), F.col("left").alias("other_left"))
    return (first.join(other, "shingle")
            .where((F.col("id") < F.col("other")) & (F.col("component") != F.col("other_component"))
                   & (F.least("size", "other_size") >= SIMILARITY * F.greatest("size", "other_size"))
                   & ((1 + SIMILARITY) * F.least("left", "other_left") >= SIMILARITY * (F.col("size") + F.col("other_size"))))
            .select(F.col("id").alias("src"), F.col("other").alias("dst")))


def _in_shared(bands: DataFrame, shared: DataFrame) -> DataFrame:
    """The rows of bands whose band is in shared. Few others are shuffled."""
    # An inner join, as Spark would put a semi join before the filter and shuffle every band.
    return possible_rows(bands, shared, "band").join(shared, "band")


def _components(lines: DataFrame) -> DataFrame:
    """The component of each class that is similar to another: id, component."""
    bands = _bands(stored(_signatures(lines), "signatures"))
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band").checkpoint()
    placed = _in_shared(bands, shared).withColumn("component", F.col("id")).checkpoint()
    ids = placed.select("id").distinct().checkpoint()
    own = possible_rows(lines.select("id", "line"), ids, "id").dropDuplicates(["id"]).join(ids, "id", "left_semi")
    sets = _sets(own).checkpoint()
    links = None  # from each class that is similar to others to the smallest of its component
    for pivots in (*PIVOTS, None):
        if links is not None:
            divided = (placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"))
                       .where("least != most").select("band"))
            placed = placed.join(divided, "band", "left_semi").checkpoint()
            if placed.isEmpty():
                break
        if pivots:
            chosen = (placed.groupBy("band", F.pmod(F.xxhash64("id", "band"), F.lit(pivots)).alias("part"))
                      .agg(F.min(F.struct("id", "component")).alias("one"))
                      .select("band", F.col("one.id").alias("other"), F.col("one.component").alias("other_component")))
            pairs = (placed.join(chosen, "band").where(F.col("component") != F.col("other_component"))
                     .select(F.greatest("id", "other").alias("src"), F.least("id", "other").alias("dst")))
        else:
            pairs = _sharing_rare_shingles(placed.select("id", "component").distinct(), sets)
        found = _similar(pairs, sets)
        links = smallest_reached(found if links is None else links.unionByName(found))
        placed = (placed.select("id", "band").join(links.withColumnRenamed("src", "id"), "id", "left")
                  .select("id", F.coalesce("dst", "id").alias("component"), "band"))
    smallest = links.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct()
    return links.select(F.col("src").alias("id"), F.col("dst").alias("component")).unionByName(smallest)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines to remove from docs (number, key, text): number, and removed, the places of lines from 0.

    Each row has its own number. Only rows that have such lines are returned.
    """
    lines = _lines(docs)
    places = stored(lines.select("id", "key", "number", "at"), "lines")
    classes = places.groupBy("id").agg(F.min(F.struct("key", "number", "at")).alias("first"), F.count(F.lit(1)).alias("rows"))
    known = (classes.join(_components(lines), "id", "left")
             .where((F.col("rows") > 1) | F.col("component").isNotNull())
             .withColumn("component", F.coalesce("component", "id")).checkpoint())
    kept = known.groupBy("component").agg(F.min("first").alias("kept"))
    again = known.join(kept, "component").select("id", "kept")
    return (places.join(again, "id")
            .where((F.col("number") != F.col("kept.number")) | (F.col("at") != F.col("kept.at")))
            .groupBy("number").agg(F.sort_array(F.collect_list("at")).alias("removed")))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's columns in the struct `row`, its text without repeated lines, and their number."""
    rows = numbered(docs)
    own_text = F.col("row")[text]
    removed = repeated_lines(rows.select("number", F.col("row")[key].alias("key"), own_text.alias("text"))).checkpoint()
    # Only rows that may lose lines are shuffled.
    marked = rows.join(F.broadcast(bit_rows(removed, "number")), in_bit_row("number"), "left").select(
        "row", "number", F.coalesce(bit_is_set("number"), F.lit(False)).alias("likely"))
    searched = marked.where("likely").join(removed, "number", "left").select("row", own_text.alias("text"), "removed")
    joined = searched.unionByName(marked.where("not likely").select(
        "row", own_text.alias("text"), F.lit(None).cast("array<int>").alias("removed")))
    left = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("removed", at))
    return joined.select(
        "row", F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))
