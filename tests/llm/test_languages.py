"""Language profiles on texts they didn't learn from. All texts are made up for the tests."""

from __future__ import annotations

import random

from replaykit.llm.language import identify_languages, learn_profiles

SCHEMA = "doc_id long, text string, lang string, score string"
VOCABULARY = {"one": ["the", "thing", "with", "other", "that", "weather"], "two": ["queue", "leau", "oiseau", "beau", "eux", "lieu"],
              "three": ["слово", "дело", "после", "новое", "село", "окно"]}


def told(seed: int, n: int) -> list[tuple]:
    made = random.Random(seed)
    langs = [made.choice(list(VOCABULARY)) for _ in range(n)]
    return [(i, " ".join(made.choices(VOCABULARY[lang], k=made.randint(3, 60))).capitalize() + ".", lang, "kept?") for i, lang in enumerate(langs)]


def test_texts_get_their_language(spark):
    profiles = learn_profiles(spark.createDataFrame([*told(1, 90), (1000, None, "one", ""), (1001, "the", None, "")], SCHEMA))
    assert {r["lang"] for r in profiles.select("lang").distinct().collect()} == set(VOCABULARY)
    rows = identify_languages(spark.createDataFrame(told(2, 200), SCHEMA), profiles)
    # A column with the name of a new one is replaced.
    assert rows.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    found = rows.collect()
    assert len(found) == 200 and all(r["lang_pred"] == r["lang"] and 0 < r["score"] <= 1 for r in found)


def test_texts_without_letters_have_no_language(spark):
    profiles = learn_profiles(spark.createDataFrame(told(1, 90), SCHEMA))
    odd = [None, "", " \n", "12 + 3 = 15 🙂", "́́", "z", "Ж" * 3_000_000, "the thing " * 200_000]
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(
        spark.createDataFrame([(i, t, None, "") for i, t in enumerate(odd)], SCHEMA), profiles).collect()}
    assert all(found[i] == ("und", 0.0) for i in range(5))
    # No profile holds the letter z: all are as far, and the first by name is taken.
    assert found[5] == ("one", 0.0) and found[6][0] in VOCABULARY and found[7][0] == "one"


def test_without_profiles_all_is_unknown(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert {r["lang_pred"] for r in identify_languages(spark.createDataFrame(told(1, 9), SCHEMA), learn_profiles(none)).collect()} == {"und"}
    assert identify_languages(none, learn_profiles(spark.createDataFrame(told(1, 9), SCHEMA))).count() == 0
