"""Language identification: held-out accuracy on made-up languages, and texts without letters."""

import random
import tracemalloc

from dispensary.llm import language

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ver", "ung", "ein"], "cc": ["été", "oui", "eau", "ç"]}


def text_in(name, dice, words=80):
    return " ".join("".join(dice.choice(SYLLABLES[name]) for _ in range(dice.randrange(1, 4))) for _ in range(words))


def test_held_out_texts_and_odd_rows(spark):
    dice = random.Random(4)
    rows = [(i, text_in(name := dice.choice(list(SYLLABLES)), dice), name, "z") for i in range(600)]
    rows += [(700, None, "aa", "z"), (701, " 12 -- 3", "bb", "z"), (702, "", None, "z"), (703, text_in("aa", dice), None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    models = language.fit(language.sample_texts(docs.where("doc_id % 5 > 0"), per_language=60))
    found = {r.doc_id: r for r in language.identify(docs, models).collect()}
    held = [(i, name) for i, _, name, _ in rows[:600] if i % 5 == 0]
    assert sum(found[i].lang_pred == name for i, name in held) / len(held) > 0.99
    assert all(found[i].accepted and 0 <= found[i].score <= 1 for i, _ in held)
    assert [found[i].lang_pred for i in (700, 701, 702, 703)] == ["und", "und", "und", "aa"]
    assert not any(found[i].accepted for i in (700, 701, 702))
    noise = "".join(dice.choice("qwxzjkvbpфщыя") for _ in range(400))  # letters in no language's order
    judged = language.identify(spark.createDataFrame([(1, noise)], "doc_id long, text string"), models).first()
    assert judged.lang_pred in SYLLABLES and not judged.accepted


def test_languages_with_long_texts_only(spark):
    dice = random.Random(6)
    rows = [(i, text_in(name, dice, 8000 if name == "bb" else 80), name) for i, name in enumerate(["aa", "bb", "cc"] * 12)]
    rows.append((None, text_in("aa", dice, 8000), "dd"))  # a language with one text, which has no id
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    texts = language.sample_texts(docs, per_language=40)
    assert set(texts) == {"aa", "bb", "cc", "dd"}
    assert all(len(own) <= 40 and max(map(len, own)) <= language.SAMPLE_CHARACTERS for own in texts.values())
    assert len(texts["bb"]) == 40 and len(texts["aa"]) == 12
    found = language.identify(docs.where("lang = 'bb'"), language.fit(texts)).collect()
    assert all(r.lang_pred == "bb" and r.accepted for r in found)


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    models = language.fit(language.sample_texts(docs))
    assert language.identify(docs, models).count() == 0
    assert language.identify(spark.createDataFrame([("x",)], "text string"), models).first().lang_pred == "und"


def test_chances_add_up():
    models = language.fit({"aa": ["abab abba baab"] * 9, "bb": ["cdcd dccd"] * 9})
    chars, _ = language.characters(["ab"])
    total = 0
    for point in "abcd ":
        costs = models.costs(language.np.concatenate([chars[:3], [ord(point)]]).astype("uint32"))
        total += language.np.exp(-costs[-1])
    assert (total < 1.0001).all() and (total > 0.9).all()


def test_memory_stays_bounded_for_long_texts_and_many_languages():
    dice = random.Random(8)
    # Made-up languages, each with letters of its own.
    letters = {f"l{n:03}": [chr(0x4E00 + 9 * n + i) for i in range(9)] for n in range(100)}
    models = language.fit({name: [" ".join("".join(dice.choices(own, k=5)) for _ in range(40)) for _ in range(8)] for name, own in letters.items()})
    long = " ".join("".join(dice.choices(letters["l042"], k=5)) for _ in range(2000)) * 150  # 1.8 million characters
    tracemalloc.start()
    names, _, accepted = models.judge([long])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert names == ["l042"] and accepted[0]
    assert peak < 100 * len(long)  # all costs at once would take 400 bytes a character


def test_pieces_give_the_same_judgement_as_whole_texts(monkeypatch):
    dice = random.Random(9)
    models = language.fit({name: [text_in(name, dice) for _ in range(12)] for name in SYLLABLES})
    texts = [text_in(dice.choice(list(SYLLABLES)), dice, dice.choice([1, 5, 900])) for _ in range(40)] + [None, "", "12", "a"]
    whole = models.judge(texts)
    monkeypatch.setattr(language, "SCORED_CELLS", 1)
    pieces = models.judge(texts)
    assert pieces[0] == whole[0] and list(pieces[2]) == list(whole[2])
    language.np.testing.assert_allclose(pieces[1], whole[1], rtol=1e-4)
