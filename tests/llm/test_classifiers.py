"""Language, toxicity, URL and tokenization operators on small made-up rows."""

import os
import random

import pytest

import corpus_pipeline
from pairscore.llm import bpe, language_id, toxicity, url_filter
from pairscore.llm.common import with_ids

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def speech(rnd: random.Random, syllables: str, n: int = 40) -> str:
    return " ".join("".join(rnd.choice(syllables.split()) for _ in range(rnd.randint(1, 3))) for _ in range(n))


def test_languages(spark):
    rnd = random.Random(1)
    sounds = {"aa": "ka ti mo ru", "bb": "sch ung ein lich", "cc": "ção nho lha que"}
    train = [(i, speech(rnd, sounds[lang]), lang) for i, lang in enumerate(list(sounds) * 30)]
    model = language_id.fit(spark.createDataFrame([*train, (None, None, "aa"), (500, "x", None)], "doc_id long, text string, lang string"))
    texts = [(lang, speech(rnd, sounds[lang], 8)) for lang in list(sounds) * 5]
    odd = [("und", None), ("und", ""), ("und", "12 ?!"), ("bb", "UNGEINSCHLICHUNG" * 500)]
    docs = spark.createDataFrame([*texts, *odd], "expected string, text string")
    rows = docs.select("expected", language_id.language(spark, "text", model).alias("found")).collect()
    assert all(r["found"]["lang"] == r["expected"] and 0 <= r["found"]["score"] <= 1 for r in rows)
    nothing = language_id.fit(docs.selectExpr("1L AS doc_id", "text", "CAST(NULL AS STRING) AS lang"))
    assert {r[0]["lang"] for r in docs.select(language_id.language(spark, "text", nothing)).collect()} == {"und"}


def test_a_language_that_is_rare_in_a_large_table_is_learned(spark):
    common = spark.range(60_000).selectExpr("id AS doc_id", "concat_ws(' ', 'kati', 'moru', elt(id % 3 + 1, 'tiru', 'kamo', 'rumo')) AS text", "'aa' AS lang")
    rare = spark.range(5).selectExpr("id + 60000 AS doc_id", "'schung einlich ungein' AS text", "'bb' AS lang")
    model = language_id.fit(common.union(rare))
    docs = spark.createDataFrame([("aa", "tiru moru"), ("aa", "rumoka"), ("bb", "einlich schung"), ("bb", "lichung")], "lang string, text string")
    assert all(r[0] == r[1]["lang"] for r in docs.select("lang", language_id.language(spark, "text", model)).collect())


def test_short_texts_stay_if_their_language_is_found(spark):
    texts = {"aa": "same same same kati kati", "bb": "same same schung schung schung", "cc": "same same lhaque lhaque lhaque"}
    docs = [(i, texts[lang], lang) for i, lang in enumerate(list(texts) * 30)]
    odd = [(900, "same", None), (901, "12", None), (902, None, None)]
    rows = spark.createDataFrame([*docs, *odd], "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.known_language(spark, rows, "").collect()) == [*range(90), 900]


def test_toxicity_finds_rare_forms_of_known_stems(spark):
    rnd = random.Random(2)

    def text(toxic: bool) -> str:
        words = speech(rnd, "ka ti mo ru se la", 60).split()
        if toxic:  # made-up insult with an ending of its own
            words[rnd.randrange(60)] = "grumpf" + rnd.choice("aeiou") + rnd.choice("bdgklm")
        return " ".join(words)
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.fit(spark.createDataFrame([*rows, (900, None, 1), (901, "x", None)], "doc_id long, text string, toxic int"))
    fresh = [(int(toxic), text(toxic)) for toxic in [True, False] * 20] + [(0, None), (0, ""), (0, "123")]
    docs = spark.createDataFrame(fresh, "toxic int, text string")
    found = docs.select("toxic", toxicity.toxicity(spark, "text", model).alias("score")).collect()
    assert all((r["score"] >= 0.5) == bool(r["toxic"]) and 0 <= r["score"] <= 1 for r in found)
    assert toxicity.fit(spark.createDataFrame(rows[1:4], "doc_id long, text string, toxic int")) is None


def test_texts_without_words_get_the_share_of_toxic_ones(spark):
    rows = [(i, "grumpfig moru" if i % 4 == 0 else "sela moru kati", int(i % 4 == 0)) for i in range(400)]  # made-up words
    schema = "doc_id long, text string, toxic int"
    model = toxicity.fit(spark.createDataFrame(rows, schema))
    docs = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert all(0.15 < r[0] < 0.35 for r in docs.select(toxicity.toxicity(spark, "text", model)).collect())
    assert spark.createDataFrame([], schema).select(toxicity.toxicity(spark, "text", model)).count() == 0


def test_rows_with_ids_are_those_of_a_join(spark):
    rows = spark.range(5000).selectExpr("if(id % 7 = 0, null, id * 31) AS doc_id", "id AS text").union(spark.createDataFrame([(31, 1)], "a long, b long"))
    table = spark.range(3000).selectExpr("if(id % 11 = 0, null, id * 62) AS doc_id", "id AS toxic")
    found = with_ids(rows, table, "doc_id")
    assert found.columns == ["doc_id", "text", "toxic"]
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.join(table, "doc_id").collect()))
    assert with_ids(rows, table.limit(0), "doc_id").count() == 0


def test_toxicity_learns_a_class_that_is_rare_in_a_large_table(spark):
    # Made-up words. The five toxic rows are among 60,000.
    ordinary = spark.range(60_000).selectExpr("id AS doc_id", "concat_ws(' ', 'kati', 'moru', elt(id % 3 + 1, 'sela', 'tiru', 'lamo')) AS text", "0 AS toxic")
    toxic = spark.range(5).selectExpr("id + 60000 AS doc_id", "'kati grumpfig grumpfen moru' AS text", "1 AS toxic")
    model = toxicity.fit(ordinary.union(toxic))
    docs = spark.createDataFrame([(1, "sela grumpfig grumpfen"), (0, "sela moru kati tiru")], "toxic int, text string")
    found = docs.select("toxic", toxicity.toxicity(spark, "text", model).alias("score")).collect()
    assert all((r["score"] >= 0.5) == bool(r["toxic"]) for r in found)


def test_names_are_split_into_known_words():
    counts = {"news": 50, "paper": 40, "new": 60, "spaper": 1, "s": 5}
    assert url_filter.split_name("newspaper", counts, 200) == ["news", "paper"]
    assert "".join(url_filter.split_name("newsqqq", counts, 200)) == "newsqqq"
    assert url_filter.split_name("", counts, 200) == []


def test_url_rules_and_learned_verdicts(spark):
    rules = [url_filter.Rule("block", "net/"), url_filter.Rule("allow", "good.net/en/"), url_filter.Rule("allow", "org/")]
    urls = ["http://badcasino.net/play1", "http://casinobad.net/play2", "https://A.Good.NET/en/x?q=1", "http://schoolbook.org/read/1#top",
            "http://bookschool.org/read/2", "http://badcasino.com/play/3", "http://schoolbook.com/read/7", "nothing", None,
            "http://notgood.net/en/", "http://net", "x://y://z/a"]
    html = "<p>bad casino play</p><p>school book read</p>"
    pages = spark.createDataFrame([(i, u, html) for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = {r["page_id"]: r for r in url_filter.judge(pages, rules).collect()}
    assert [found[i]["rule"] for i in range(12)] == ["net/", "net/", "good.net/en/", "org/", "org/", None, None, None, None, "net/", None, None]
    assert (found[2]["host"], found[2]["path"]) == ("a.good.net", "/en/x") and (found[8]["host"], found[8]["path"]) == ("", "")
    assert (found[11]["host"], found[11]["path"]) == ("y:", "//z/a")
    assert [found[i]["verdict"] for i in (0, 2, 5, 6)] == ["block", "allow", "block", "allow"]
    assert url_filter.judge(pages.limit(0), rules).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no folder with the tokenizer")
def test_token_ids_and_decoding_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(TOKENIZER)
    texts = ["Hello  world's\n12 ÉÉ́ <|endoftext|>x", "", None, "\t", "ΑΣ \u00a0 \u3000漢字かな 👩‍🚀", "word " * 3000, "x" * 5000]
    definition = bpe.read_tokenizer(spark, TOKENIZER)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", bpe.token_ids(spark, "text", definition).alias("ids"))
    for r in rows.select("doc_id", "ids", bpe.decoded_text(spark, "ids", definition).alias("text")).collect():
        ids = whole.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["ids"] == ids and r["text"] == whole.decode(ids, skip_special_tokens=False)
    once = docs.select(bpe.round_trip(spark, "text", definition).alias("found")).select("found.*").collect()
    assert [tuple(r) for r in once] == [tuple(r) for r in rows.select("ids", bpe.decoded_text(spark, "ids", definition)).collect()]
