"""Benchmark passages in training documents, found by winnowing.

Both sides keep the smallest hash of every six neighbouring five-word sequences. Ten words in common
always hold such a group of six, so they share at least one kept hash. Documents that share one with
the benchmark are then searched for whole benchmark windows, which extends each hit to the words it
really covers. Everything runs in SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callwave.sources.tables import read_table

GRAM = 5


def _words(text: str) -> Column:
    """Words of digits, letters and all non-ASCII characters, A-Z in small letters."""
    small = F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.array_remove(F.split(small, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), ""), F.array().cast("array<string>"))


def _sequences(hashes: str, n: int) -> str:
    """Hashes of the n words from each position on."""
    parts = ", ".join(f"{hashes}[i + {k}]" for k in range(n))
    return f"CASE WHEN size({hashes}) >= {n} THEN transform(sequence(0, size({hashes}) - {n}), i -> xxhash64({n}, {parts})) ELSE array() END"


def _fingerprints(hashed: DataFrame, window: int, short: Sequence[int]) -> DataFrame:
    """The kept hashes of each row's ``h``, and all sequences of the short lengths."""
    group = window - GRAM + 1
    grams = hashed.withColumn("g", F.expr(_sequences("h", GRAM)))
    least = f"CASE WHEN size(g) >= {group} THEN transform(sequence(1, size(g) - {group - 1}), i -> array_min(slice(g, i, {group}))) ELSE array() END"
    kept = [least, *(_sequences("h", n) for n in short)]
    return grams.withColumn("print", F.explode(F.array_distinct(F.concat(*map(F.expr, kept))))).drop("h", "g")


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
) -> DataFrame:
    """Find every document word inside a sequence of ``window`` words that a benchmark item has too.

    An item of fewer words, but not none, counts as one window. Returns one row for each input row:
    the columns named in ``keep``, ``n_words``, ``n_hit``, ``items`` (the ids of the items found, as
    strings in order) and ``contaminated`` (whether a word is hit). Null or empty texts have no
    words; repeated documents get the same answer and repeated items count once; items without an
    id hit words but are not listed. Other columns are ignored.
    """
    def hashed(words: str) -> Column:
        return F.transform(words, lambda w: F.xxhash64(w))

    items = benchmark.select(F.col(item_col).cast("string").alias("item"), _words(item_text_col).alias("w")).where("size(w) > 0")
    items = items.select("item", hashed("w").alias("h"))
    # the lengths of short items: fewer than ``window`` numbers, whatever the size of the benchmark
    short = sorted(r[0] for r in items.select(F.size("h")).where(F.size("h") < window).distinct().collect())
    lengths = [window, *short]

    rows = docs.select(F.struct(*keep).alias("row"), F.col(text_col).cast("string").alias("text"), F.xxhash64(text_col, *keep).alias("key"))
    prints = _fingerprints(items.where(F.size("h") >= window), window, []).select("print")
    prints = prints.union(items.where(F.size("h") < window).selectExpr("item", "h", "size(h) AS n").select(
        F.expr("CASE n " + " ".join(f"WHEN {n} THEN ({_sequences('h', n)})[0]" for n in range(1, window)) + " END").alias("print")
    )).distinct()
    found = _fingerprints(rows.select("key", hashed(_words("text")).alias("h")), window, short).join(prints, "print", "left_semi").select("key").distinct()

    def windows(df: DataFrame, own: bool) -> DataFrame:
        """Each window of the lengths that count, by hash; an item has those of one length only."""
        fits = [f"CASE WHEN {n} = least(size(h), {window}) OR {str(not own).lower()} THEN {_sequences('h', n)} ELSE array() END" for n in lengths]
        return df.select("*", F.posexplode(F.array(*map(F.expr, fits))).alias("kind", "hashes")).select(
            *[c for c in df.columns if c != "h"], F.element_at(F.array(*map(F.lit, lengths)), F.col("kind") + 1).alias("n"), F.posexplode("hashes").alias("at", "window")
        )

    suspects = rows.join(found, "key", "left_semi").select("key", "text").dropDuplicates(["key"]).select("key", hashed(_words("text")).alias("h"))
    hits = windows(suspects, False).join(windows(items, True).select("item", "window").distinct(), "window")
    covered = F.array_distinct(F.flatten(F.transform(F.collect_set(F.struct("at", "n")), lambda x: F.sequence(x["at"], x["at"] + x["n"] - 1))))
    by_document = hits.groupBy("key").agg(F.size(covered).cast("long").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    return rows.select("row", "key", F.coalesce(F.size(_words("text")), F.lit(0)).cast("long").alias("n_words")).join(by_document, "key", "left").select(
        "row.*", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how much of it the benchmark's items have too, and which items."""
    found = find_benchmark_text(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items, "contaminated")
