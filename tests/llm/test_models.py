import numpy as np
import pytest
from pyspark.sql import functions as F

from stratalake.llm import langid, quality, toxicity
from stratalake.session import read_input


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    return read_input(spark, f"{data_root}/sf0.01", "documents"), read_input(spark, f"{data_root}/sf0.01", "labels")


def test_languages_of_held_out_texts(spark, data_root, docs):
    found = langid.run_language_id(spark, f"{data_root}/sf0.01")
    truth = read_input(spark, f"{data_root}/sf0.01", "documents").select("doc_id", "lang")
    right = found.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97
    net = langid.ByteConvNet(["a", "b"], *(np.zeros(s) for s in [(256, 8)]), [np.zeros((w, 8, 16)) for w in langid.WIDTHS], np.zeros(48), np.zeros((48, 2)), np.zeros(2))
    odd = {r["doc"]["doc_id"]: (r["lang_pred"], r["score"]) for r in langid.predict_languages(spark, docs, net).collect()}
    assert odd[4] == odd[5] == odd[9] == ("und", 0.0) and odd[1] == ("a", 0.5)


def test_windows_of_a_text_are_full():
    data = bytes(range(1, 256)) * 3
    assert [bytes(w) for w in langid.text_windows(data[:260])] == [data[:256], data[4:260]]
    assert [bytes(w) for w in langid.text_windows(data[:512])] == [data[:256], data[256:512]]
    assert [bytes(w).rstrip(b"\0") for w in langid.text_windows(data[:9])] == [data[:9]] and len(langid.text_windows(b"")) == 1


def test_quality_of_held_out_texts(spark, corpus, docs):
    texts, labels = corpus
    weights = quality.learn_quality(spark, texts, labels)
    scored = quality.score_quality(spark, texts, weights).join(labels, "doc_id").where(quality.held_out("doc_id"))
    assert scored.agg(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("double"))).first()[0] > 0.95
    odd = {r["doc_id"]: r["score"] for r in quality.score_quality(spark, docs, weights).collect()}
    assert len(odd) == docs.count() and odd[4] == odd[5] and all(0 <= s <= 1 for s in odd.values())


def test_toxicity_of_held_out_texts(spark, corpus):
    texts, labels = corpus
    grammar = toxicity.learn_toxicity(spark, texts, labels)
    scored = toxicity.score_toxicity(spark, texts, grammar).join(labels, "doc_id").where(toxicity.held_out("doc_id"))
    counts = {(r["toxic"], r["hit"]): r["count"] for r in scored.groupBy("toxic", (F.col("score") >= 0.7).alias("hit")).count().collect()}
    assert counts.get((0, True), 0) <= 1 and counts[1, True] >= 0.7 * (counts[1, True] + counts.get((1, False), 0))


def test_context_weighs_insults():
    """The insult is made up for the test."""
    weigh = toxicity.ToxicGrammar({"blorf": 1.0}).weight
    assert weigh("you blorf") > weigh("a blorf") > weigh("he is not a blorf") > weigh("nothing here") == 0
    assert weigh("they said that you blorf") < weigh("you blorf")
    assert weigh("not this. a blorf") == weigh("a blorf")
    assert weigh("i will kill time") == 0 < weigh("you i will kill")
    assert weigh(None) == weigh("") == weigh("unblorf") == 0


def test_threats_count_with_a_target_on_either_side():
    """The sentences are made up for the test."""
    weigh = toxicity.ToxicGrammar({"blorf": 1.0}).weight
    assert weigh("i will kill you") == weigh("you i will kill") == weigh("killing you") > 0
    assert weigh("what a blorf you are") > weigh("what a blorf")
    assert weigh("i will not kill you") < weigh("i will kill you")
    assert weigh("i will kill time. you wait") == weigh("i am not killing time") == 0


def test_short_insults_are_learned_as_whole_words():
    """The insult and the texts are made up for the test."""
    toxic = [{"you", "zub"} for _ in range(40)]
    clean = [{"the", "zubin"} for _ in range(40)]
    insults = toxicity.learn_insults(toxic, clean)
    assert set(insults) == {"zub"}
    weigh = toxicity.ToxicGrammar(insults).weight
    assert weigh("you zub!") > weigh("a zub") > weigh("a zubin") == 0


def test_more_threats_and_no_pronouns():
    """The sentences are made up for the test."""
    weigh = toxicity.ToxicGrammar({"your": 1.0}).weight
    assert weigh("i will shoot you") == weigh("i will stab you") == weigh("i will kill you") > 0 == weigh("your garden")
    assert toxicity.learn_insults([{"your", "garden"}] * 40, [{"the", "garden"}] * 40) == {}


@pytest.mark.parametrize("known", [[], [(1, 1, 1), (2, 1, 1), (3, 1, 1)], [(1, 0, 0), (6, 0, 0)]])
def test_models_without_labels_of_both_kinds(spark, docs, known):
    labels = spark.createDataFrame(known, "doc_id long, quality int, toxic int")
    for learn, score in ((quality.learn_quality, quality.score_quality), (toxicity.learn_toxicity, toxicity.score_toxicity)):
        model = learn(spark, docs, labels)
        scores = [r["score"] for r in score(spark, docs, model).collect()]
        assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
        assert score(spark, docs.limit(0), learn(spark, docs.limit(0), labels)).isEmpty()
    assert max(scores) < 0.5
