"""The language of comments, told from letter sequences, and what it means for a channel's sentiment.

The model is a naive Bayes classifier over runs of three characters, fitted with Spark ML on texts whose
language is known; fitting and detecting run on the JVM. Text that is not mainly in Latin letters needs
no model: its script is named instead (``und-Hebr`` and so on, as in BCP 47). A text whose letter sequences
are far rarer in every known language than those of the texts it was fitted on is ``und``, undetermined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.operators.summaries import is_neg, is_pos, share, valid_comments
from chorus.session import checkpoint

#: Names of scripts in regular expressions, and their codes.
SCRIPTS = {"Cyrillic": "Cyrl", "Greek": "Grek", "Hebrew": "Hebr", "Arabic": "Arab", "Devanagari": "Deva", "Thai": "Thai",
           "Han": "Hani", "Hiragana": "Hira", "Katakana": "Kana", "Hangul": "Hang"}
#: Characters of a short text, on which the bound for undetermined ones is measured.
SHORT = 80
_TEXT = "_letters"


def letters(text: Column | str) -> Column:
    """The words of a text with all else between them as one space, as the model reads it."""
    return F.concat(F.lit(" "), F.btrim(F.regexp_replace(F.lower(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))), r"[^\p{L}\p{M}]+", " ")), F.lit(" "))


def script_language(text: Column | str) -> Column:
    """``und-`` and the script of a text with more letters of that script than Latin ones; else null."""
    text = F.col(text) if isinstance(text, str) else text
    counts = F.array(*[F.struct(F.regexp_count(text, F.lit(rf"\p{{Is{name}}}")).alias("n"), F.lit(f"und-{code}").alias("name"))
                       for name, code in SCRIPTS.items()])
    most = F.array_max(counts)
    # All of these scripts lie beyond the Latin letters that most texts consist of.
    return F.when(text.rlike(r"[^\x{0}-\x{36F}]"), F.when(most["n"] > F.regexp_count(text, F.lit(r"\p{IsLatin}")), most["name"]))


class LanguageModel:
    """A fitted classifier, the languages it knows, and how likely the runs of a text in one of them are at least."""

    def __init__(self, model, languages: list[str], least: float = float("-inf")):
        self.model, self.languages, self.least = model, languages, least

    @staticmethod
    def _likelihood() -> Column:
        """Mean log-likelihood of a text's runs in its most likely language."""
        from pyspark.ml.functions import vector_to_array

        return F.try_divide(F.array_max(vector_to_array("_raw")), F.size("_runs"))

    @classmethod
    def fit(cls, labelled: DataFrame, text: str = "text", language: str = "lang", num_features: int = 1 << 15,
            max_rows: int = 200_000) -> LanguageModel:
        """Fit on texts with a known language, on about ``max_rows`` at most, chosen by a hash of their text."""
        from pyspark.ml import Pipeline
        from pyspark.ml.classification import NaiveBayes
        from pyspark.ml.feature import HashingTF, NGram, SQLTransformer, StringIndexer

        rows = labelled.where(F.col(language).isNotNull() & F.col(text).rlike(r"[\p{L}\p{M}]"))
        part = min(1.0, max_rows / max(1, rows.count()))
        rows = rows.select(letters(text).alias(_TEXT), F.col(language).alias("_language"))
        # Kept, as the fit reads them several times and preparing all texts costs more than reading the chosen ones.
        rows = checkpoint(labelled.sparkSession, rows.where(F.pmod(F.xxhash64(_TEXT), F.lit(1_000_000)) < part * 1_000_000))
        index = StringIndexer(inputCol="_language", outputCol="_label", stringOrderType="alphabetAsc").fit(rows)
        stages = [SQLTransformer(statement=f"SELECT *, split({_TEXT}, '') AS _characters FROM __THIS__"),
                  NGram(n=3, inputCol="_characters", outputCol="_runs"),
                  HashingTF(inputCol="_runs", outputCol="_features", numFeatures=num_features),
                  NaiveBayes(featuresCol="_features", labelCol="_label", smoothing=0.1, predictionCol="_found",
                             probabilityCol="_chance", rawPredictionCol="_raw")]
        rows = index.transform(rows)
        model = Pipeline(stages=stages).fit(rows)
        short = model.transform(rows.withColumn(_TEXT, F.substring(_TEXT, 1, SHORT)))
        least = short.agg(F.percentile_approx(cls._likelihood(), 0.01)).first()[0]
        return cls(model, list(index.labels), float("-inf") if least is None else least)

    def detect(self, rows: DataFrame, text: str, name: str = "raw_language") -> DataFrame:
        """``rows`` with the language of ``text`` as column ``name``; null where there are no letters."""
        kept = [c for c in rows.columns if c != name]
        found = self.model.transform(rows.select(*kept, letters(text).alias(_TEXT)))
        known = F.element_at(F.array(*map(F.lit, self.languages)), F.col("_found").cast("int") + 1)
        known = F.when(self._likelihood() < self.least, "und").otherwise(known)
        detected = F.when(F.length(_TEXT) > 2, F.coalesce(script_language(_TEXT), known))
        return found.select(*kept, detected.alias(name)).select(*rows.columns, *([] if name in rows.columns else [name]))


def sentiment_by_language(comments: DataFrame, videos: DataFrame, readable: str = "en") -> DataFrame:
    """How much of each channel's sentiment rests on text that a classifier for ``readable`` can't judge.

    ``comments`` have their ``raw_language``. One row per channel with valid comments: their number; those in
    the readable language, in others and without any letters; the share of the others; the positive and negative
    shares of all comments and of the readable ones alone; and the most frequent other language. Videos
    that are not stored, or have no channel, form a null channel.
    """
    own = F.coalesce(F.col("raw_language") == readable, F.lit(False))
    other = F.col("raw_language").isNotNull() & ~own
    counted = {"comments": F.lit(True), "readable": own, "other": other, "no_language": F.col("raw_language").isNull(),
               "_pos": is_pos(), "_neg": is_neg(), "_readable_pos": own & is_pos(), "_readable_neg": own & is_neg()}
    # Counted per video and language first, so that no comment takes part in the join.
    per_video = valid_comments(comments).groupBy("video_id", "raw_language").agg(
        *[F.count_if(condition).alias(name) for name, condition in counted.items()])
    per_language = per_video.join(videos.select("video_id", "channel_id"), "video_id", "left").groupBy(
        "channel_id", "raw_language").agg(*[F.sum(name).alias(name) for name in counted])
    rank = F.when(F.col("other") > 0, F.struct("other", "raw_language"))
    rows = per_language.groupBy("channel_id").agg(*[F.sum(name).alias(name) for name in counted], F.max(rank).alias("_most"))
    return rows.select("channel_id", "comments", "readable", "other", "no_language", share("other", "comments").alias("other_pct"),
                       share("_pos", "comments").alias("pos_pct"), share("_neg", "comments").alias("neg_pct"),
                       share("_readable_pos", "readable").alias("readable_pos_pct"),
                       share("_readable_neg", "readable").alias("readable_neg_pct"), F.col("_most.raw_language").alias("top_other_language"))
