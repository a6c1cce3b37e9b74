"""Rule-based text quality: repetition rules, then a likelihood ratio against trusted text.

Every text is measured in place with SQL functions, so nothing but n-gram counts
and trusted texts is shuffled. A text that passes the repetition rules is judged by how
much likelier its words and word pairs are under trusted text than under the
whole corpus: both are multinomials over hashed n-grams, and the mean
log-ratio per n-gram is compared with a fixed threshold.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. A null text counts as an empty one, which has
no words and fails. Repeated rows are judged alike, each on its own. An empty
table gives an empty result. Columns of any name may stand beside the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiostat.llm.id_filter import possible_rows

SEPARATORS = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

#: Hashed n-grams: 2**BUCKET_BITS classes, one 2-byte weight each.
BUCKET_BITS = 18

#: Weights are whole thousandths of a nat.
SCALE = 1000

#: Mean log-ratio per n-gram below which a text counts as unlike trusted text.
MIN_LOG_RATIO = -0.12

#: Added to every count, so that n-grams seen a few times hardly matter.
PRIOR_COUNT = 10

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
#: A length for slices beyond that of any array, small enough to be added to a position.
TO_END = 1 << 30


def _pairs(hashes: str, distance: int) -> Column:
    """Hash of each element with the one that many places on; as many as have one."""
    later = F.slice(hashes, distance + 1, TO_END)
    both = F.zip_with(hashes, later, lambda a, b: F.xxhash64(a, b))
    return F.slice(both, 1, F.greatest(F.size(hashes) - distance, F.lit(0)))


def _buckets(hashes: Column) -> Column:
    return F.transform(hashes, lambda h: h.bitwiseAND(F.lit((1 << BUCKET_BITS) - 1)).cast("int"))


def _with_ngrams(texts: DataFrame) -> DataFrame:
    """Adds words, hashes of words, and hashes of word pairs, to a table with a text."""
    words = F.filter(F.split("text", SEPARATORS), lambda w: w != "")
    return (texts.withColumn("words", words)
            .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
            .withColumn("pairs", _pairs("hashes", 1)))


def _bucket_counts(texts: DataFrame, name: str) -> DataFrame:
    """How often each n-gram bucket occurs in the column text."""
    grams = _with_ngrams(texts.select("text")).select(F.explode(_buckets(F.concat("hashes", "pairs"))).alias("bucket"))
    return grams.groupBy("bucket").agg(F.count(F.lit(1)).alias(name))


def log_ratio_weights(texts: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with the weight of every n-gram bucket, from all texts and those that are trusted (text).

    The weight is the logarithm of how often trusted texts have the bucket, over how often
    they would if they were like all texts, with PRIOR_COUNT added to both.
    """
    counts = _bucket_counts(texts, "everywhere").join(_bucket_counts(trusted, "in_trusted"), "bucket", "left")
    size = 1 << BUCKET_BITS
    every = (texts.sparkSession.range(size).select(F.col("id").cast("int").alias("bucket"))
             .join(counts, "bucket", "left").fillna(0))
    # one list of fixed size: a row for each bucket
    lists = every.agg(F.sort_array(F.collect_list(F.struct("bucket", "everywhere", "in_trusted"))).alias("b"),
                      F.sum("everywhere").alias("n"), F.sum("in_trusted").alias("t"))
    share = F.col("t") / F.greatest("n", F.lit(1))
    weight = F.transform("b", lambda b: F.round(SCALE * F.log(
        (b["in_trusted"] + PRIOR_COUNT) / (b["everywhere"] * share + PRIOR_COUNT))).cast("smallint"))
    return lists.select(weight.alias("weights"))


def _repeated_words(windows: Column) -> Column:
    """Number of words within windows that occur more than once in the text."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

    def covered(rows: Column) -> Column:
        again = F.filter(rows, lambda r, i: (r["h"] == F.get(rows, i - 1)["h"])
                         | (r["h"] == F.get(rows, i + 1)["h"]))
        places = F.transform(again, lambda r: F.sequence(r["at"], r["at"] + (WINDOW - 1)))
        return F.size(F.array_distinct(F.flatten(places)))

    return F.get(F.transform(F.array(placed), covered), 0)


def measure(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """Replaces the column text by the measures and the verdict; other columns stay.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (bigint), log_ratio
    (double), base_failed and kept (boolean).
    """
    rest = [c for c in texts.columns if c != "text"]
    has_word = F.lit(r"[^\x20\x09-\x0D]")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines"]
    grams = _with_ngrams(texts).withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda x: F.regexp(x, has_word)))
    base = grams.select(
        *rest, "hashes", "pairs",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    # A window of 8 words that recurs brings 7 pairs that recur. Few texts have so many,
    # and only those need their windows.
    suspect = F.size("pairs") - F.size(F.array_distinct("pairs")) >= WINDOW - 1
    none = F.array().cast("array<bigint>")
    windows = (base.withColumn("fours", F.when(suspect, _pairs("pairs", 2)).otherwise(none))
               .withColumn("eights", _pairs("fours", 4)))
    recurs = F.size("eights") > F.size(F.array_distinct("eights"))
    repeated = windows.select(
        *rest, *counts, "hashes", "pairs",
        F.when(recurs, _repeated_words(F.col("eights"))).otherwise(0).cast("long").alias("n_repeat_words"))
    total = F.aggregate(_buckets(F.concat("hashes", "pairs")), F.lit(0).cast("long"),
                        lambda s, b: s + F.get("weights", b))
    scored = (repeated.withColumn("weights", weights.select("weights").scalar())
              .select(*rest, *counts, "n_repeat_words",
                      (total / F.greatest(F.size("hashes") + F.size("pairs"), F.lit(1)) / SCALE)
                      .alias("log_ratio")))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (scored.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("log_ratio") >= MIN_LOG_RATIO)))


def apply_rules(docs: DataFrame, trusted_ids: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measure every row of docs: its columns in the struct `row`, and those of `measure`.

    trusted_ids holds the keys, each once, of texts known to be good. It may be of any size.
    """
    texts = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"),
                        F.coalesce(text, F.lit("")).alias("text"))
    known = trusted_ids.select(F.col(key).alias("key"))
    # Keys grow with the corpus, so the join is planned for many of them at every size. Few other texts reach it.
    likely = possible_rows(texts.select("key", "text"), known, "key")
    weights = log_ratio_weights(texts, likely.join(known.hint("merge"), "key", "left_semi"))
    return measure(texts.drop("key"), weights)


def keep_passing(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """The rows of docs, with its columns, that the rules keep."""
    judged = apply_rules(docs, trusted_ids)
    # Not a filter: that would be moved below the measures and compute each of them many times.
    return judged.select(F.explode(F.when(F.col("kept"), F.array("row"))).alias("row")).select("row.*")
