"""Mixing sources to target weights.

Each document gets a hash-random key. Within a source, keys are cut into equal ranges; the word
totals of the ranges are prefix-summed to find the range in which the source's budget ends, and
only that range is sorted row by row to find the exact key. The outcome is one row per source
(whole epochs, cut key, part of the document at the cut), which is then applied to the documents
where they lie: texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.llm.common import SPACE, stored, whole

WORD = f"[^{SPACE}]+"
_KEY_BITS = 63


def word_count(text: str | Column = "text") -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.regexp_count(whole(text), F.lit(WORD)).cast("long")


def _source() -> Column:
    """The source as a join key that is never null and sorts by code point, null last."""
    return F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), "source"))


def _key(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", whole(), F.lit(seed)), 64 - _KEY_BITS)


def sized(docs: DataFrame, seed: int = 42) -> DataFrame:
    """Per document its source key, hash-random key and size in words."""
    return docs.select("doc_id", _source().alias("src"), _key(seed).alias("key"), word_count().alias("size"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take per source from ``(src, source_size)`` rows.

    Targets sum to ``share`` of all words and are proportional to the weights, which the sources
    take in order of their names, repeating. A target stops at ``most`` times its source's size and
    the excess goes to the other sources by weight. In the end ``target = min(cap, level * weight)``
    for one common level, the highest of those got by capping the first k sources in order of
    cap / weight.
    """
    every = Window.orderBy("src")
    filled = Window.orderBy("fill", "src").rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(every) - 1) % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    rows = rows.withColumn("fill", F.col("cap") / F.col("weight"))
    capped = lambda name: F.coalesce(F.sum(name).over(filled), F.lit(0.0))
    rows = rows.withColumn("level", (F.sum("source_size").over(all_rows) * F.lit(float(share)) - capped("cap"))
                           / (F.sum("weight").over(all_rows) - capped("weight")))
    return rows.select("src", "source_size",
                       F.least("cap", F.max("level").over(all_rows) * F.col("weight")).alias("target"))


def source_cuts(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2,
                ranges: int = 4096) -> DataFrame:
    """One row per source: ``source_size, target, epochs, cut_key, part``.

    ``docs`` is a stored result of ``sized``. A source gives ``epochs`` whole passes, then its
    documents with a key below ``cut_key``, then the share ``part`` of the document at that key
    (rows with one ``doc_id`` and text have one key and share the cut). ``ranges`` is a power of two.
    """
    width = _KEY_BITS - (ranges.bit_length() - 1)
    docs = docs.withColumn("range", F.shiftright("key", width))
    totals = stored(docs.groupBy("src", "range").agg(F.sum("size").alias("words")), "mixing-ranges")
    targets = source_targets(totals.groupBy("src").agg(F.sum("words").alias("source_size")), weights, share, most)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = targets.withColumn("epochs", epochs.cast("long"))
    targets = stored(targets.withColumn(
        "rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")), "mixing-targets")

    def ending(rows: DataFrame, by: str) -> DataFrame:
        """The row of each source in which its running total of ``words`` passes the ``rest``."""
        before = F.sum("words").over(Window.partitionBy("src").orderBy(by)) - F.col("words")
        return rows.withColumn("before", before).where(
            (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))

    at_range = stored(ending(totals.join(targets, "src"), "range")
                      .select("src", "range", (F.col("rest") - F.col("before")).alias("rest")), "mixing-cut-ranges")
    keys = docs.join(at_range, ["src", "range"]).groupBy("src", "key", "rest").agg(F.sum("size").alias("words"))
    cuts = ending(keys, "key").select(
        "src", F.col("key").alias("cut_key"), ((F.col("rest") - F.col("before")) / F.col("words")).alias("part"))
    # A rest that rounding made as large as the source has no row in which it ends: all keys are below.
    end = F.when(F.col("rest") > 0, F.lit(2**_KEY_BITS - 1)).otherwise(F.lit(0))
    return stored(targets.join(cuts, "src", "left").select(
        "src", "source_size", "target", "epochs", F.coalesce("cut_key", end.cast("long")).alias("cut_key"),
        F.coalesce("part", F.lit(0.0)).alias("part")), "mixing-cuts")


def _last_part() -> Column:
    """Words taken of a document in its source's last, incomplete pass."""
    return (F.when(F.col("key") < F.col("cut_key"), F.col("size"))
            .when(F.col("key") == F.col("cut_key"), F.round(F.col("size") * F.col("part")).cast("long"))
            .otherwise(F.lit(0)))


def mix_sizes(docs: DataFrame, **settings) -> DataFrame:
    """Per document how many of its words the mix takes.

    Returns ``doc_id, size, source_size, target, taken``. Null texts have size 0, a null source is a
    source of its own, repeated rows are taken alike, and an empty table gives no rows.
    """
    rows = stored(sized(docs), "mixing-sizes")
    taken = F.col("epochs") * F.col("size") + _last_part()
    return rows.join(source_cuts(rows, **settings), "src").select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with the columns of ``docs``.

    The document at a source's cut appears once more with its first words only, so that the source
    meets its budget exactly; ``n_chars`` follows its text.
    """
    cuts = source_cuts(stored(sized(docs), "mixing-sizes"), **settings)
    names = [f"_mix_{c}" for c in cuts.columns]
    rows = docs.withColumns({"_mix_src": _source(), "_mix_key": _key(42)}).join(cuts.toDF(*names), "_mix_src")
    at_cut = F.col("_mix_key") == F.col("_mix_cut_key")
    copies = F.col("_mix_epochs") + F.when(F.col("_mix_key") < F.col("_mix_cut_key"), 1).otherwise(0)
    part = F.when(at_cut, F.round(word_count() * F.col("_mix_part"))).otherwise(F.lit(0)).cast("int")
    words = F.split(whole(), f"(?<=[{SPACE}])(?=[^{SPACE}])")  # each word with the white space after it
    lead = F.when(whole().rlike(f"^[{SPACE}]"), 1).otherwise(0)
    first_words = F.array_join(F.slice(words, F.lit(1), F.col("_mix_part_words") + lead), "")
    rows = rows.withColumn("_mix_part_words", part).withColumn("_mix_cut", F.explode(F.concat(
        F.array_repeat(F.lit(False), copies.cast("int")),
        F.array_repeat(F.lit(True), F.when(F.col("_mix_part_words") > 0, 1).otherwise(0)))))
    text = F.when(F.col("_mix_cut"), first_words).otherwise(F.col("text"))
    rows = rows.withColumn("text", text)
    if "n_chars" in docs.columns:
        cut_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        rows = rows.withColumn("n_chars", F.when(F.col("_mix_cut"), cut_chars).otherwise(F.col("n_chars")))
    return rows.select(*docs.columns)
