import pytest
from pyspark.sql import functions as F

from chorus.operators import language
from chorus.operators.language import LanguageModel, sentiment_by_language
from tests.conftest import table_root


@pytest.fixture(scope="module")
def model_and_rest(spark):
    docs = spark.read.parquet(f"{table_root('sf0.01')}/documents.parquet").where("lang is not null")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    return LanguageModel.fit(docs.where(~held_out)), docs.where(held_out & (F.length("text") > 100))


def test_languages_of_held_out_texts_are_found(model_and_rest):
    model, rest = model_and_rest
    found = model.detect(rest, "text", "found").agg(F.avg((F.col("found") == F.col("lang")).cast("double"))).first()[0]
    assert found > 0.95


def test_short_texts_of_comment_length_are_mostly_found(model_and_rest):
    model, rest = model_and_rest
    short = rest.withColumn("text", F.substring("text", 1, 60))
    found = model.detect(short, "text", "found").agg(F.avg((F.col("found") == F.col("lang")).cast("double"))).first()[0]
    assert found > 0.85


def test_invented_words_are_undetermined(spark, model_and_rest):
    rows = spark.createDataFrame([("xiquzz wyvoqk jurqxa zzyph kwyxo " * 3,)], "text string")  # made up for this test
    assert model_and_rest[0].detect(rows, "text").first().raw_language == "und"


def test_other_scripts_and_texts_without_letters(spark, model_and_rest):
    texts = {"привет, как дела": "und-Cyrl", "שלום ok": "und-Hebr", "123 🔥 !!": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "comment_text string")
    found = {r.comment_text: r.raw_language for r in model_and_rest[0].detect(rows, "comment_text").collect()}
    assert found == texts


def test_shares_by_language(spark):
    comments = spark.createDataFrame(
        [("v1", "en", "POSITIVE", 1), ("v1", "en", "NEGATIVE", 1), ("v1", "de", "POSITIVE", 1), ("v2", "de", "POSITIVE", 1),
         ("v2", None, "NEGATIVE", 1), ("v2", "fr", "POSITIVE", 0), ("gone", "fr", "NEUTRAL", 1)],
        "video_id string, raw_language string, sentiment_label string, is_valid int")
    videos = spark.createDataFrame([("v1", "c"), ("v2", "c")], "video_id string, channel_id string")
    rows = {r.channel_id: tuple(r)[1:] for r in sentiment_by_language(comments, videos).collect()}
    assert rows == {"c": (5, 2, 2, 1, 0.4, 0.6, 0.4, 0.5, 0.5, "de"), None: (1, 0, 1, 0, 1.0, 0.0, 0.0, None, None, "fr")}


def test_texts_are_prepared_once_for_the_fit(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(language, "checkpoint", lambda session, rows: kept.append(rows.localCheckpoint()) or kept[-1])
    texts = [("𝒜 der Hund", "de"), ("the dog", "en"), ("123 !", "en"), (None, "en"), ("le chien", None)]  # made up for this test
    model = LanguageModel.fit(spark.createDataFrame(texts, "text string, lang string"))
    assert sorted(r[0] for r in kept[0].collect()) == [" the dog ", " 𝒜 der hund "] and model.languages == ["de", "en"]
    assert model.model.transform(kept[0]).where("_language = 'de'").first()["_characters"] == list(" 𝒜 der hund ")
