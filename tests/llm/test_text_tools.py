"""URL verdicts, token counts per section and chat formatting; all texts and URLs are made up for the test."""

import os
from hashlib import sha256

import pytest

from dispensary.llm import bpe, chat, queries, token_counts, urls

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/de/", "block")]


def test_url_parts_and_rules(spark):
    wanted = {
        "http://A.Example.ORG/es/x?y=/z": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "https://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://a.com/de/?u=http://b.org/": ("a.com", "/de/", "com/de/", "block"),
        "http://b.org": ("b.org", "", None, None),
        "http://b.net?q=1": ("b.net", "", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = [(i, url, "x") for i, url in enumerate(wanted)]
    rows += [(100 + i, f"http://s{i}.com/{'de' if i % 2 else 'en'}/{i}", "x") for i in range(40)]
    rows += [(200 + i, f"http://s{i}.org/{i}", "x") for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    found = {r.page_id: r for r in urls.judge_urls(pages, RULES).collect()}
    assert len(found) == len(rows)
    for i, (host, path, rule, verdict) in enumerate(wanted.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == (verdict or found[i].verdict) and found[i].verdict in ("allow", "block")
    assert urls.judge_urls(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in urls.judge_urls(pages, [("nowhere.test/", "block")]).collect()} == {"allow"}


def test_trees_tell_held_out_urls_apart(spark):
    kinds = {"block": "http://win-{0}-{0}.com/de/p?a={0}&b={0}&c=9", "allow": "http://library.org/books/on/rivers"}
    rows = [(i, kinds["block" if i % 2 else "allow"].format(i), "x") for i in range(400)]
    # The same look under a suffix that no rule knows.
    rows += [(1000 + i, kinds["block" if i % 2 else "allow"].format(i).replace(".com", ".net").replace(".org", ".net"), "x")
             for i in range(100)]
    found = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, verdict string"), RULES)
    held = found.where("page_id >= 1000").collect()
    assert sum(r.verdict == ("block" if r.page_id % 2 else "allow") for r in held) / len(held) > 0.9


def test_suffixes_are_counted_over_all_urls(spark):
    # Frequent suffixes are blocked and rare ones allowed; all else about the URLs is alike.
    rare = ["x" + a + b for a in "abcdefgh" for b in "ijklm"]
    hosts = ["com", "biz"] * 200 + rare * 5 + ["net"] * 200
    pages = spark.createDataFrame([(i, f"http://site.{suffix}/p") for i, suffix in enumerate(hosts)], "page_id long, url string")
    rules = [("com/", "block"), ("biz/", "block"), *((f"{suffix}/", "allow") for suffix in rare)]
    for most in (urls.TRAINING_URLS, 300):
        found = urls.judge_urls(pages, rules, training_urls=most).where("host = 'site.net'")
        assert {r.verdict for r in found.collect()} == {"block"}


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def counted_by_hand(codec, text, borders):
    ids = bpe.encode_texts(bpe.pa.array([text]), codec[0])[0].as_py()
    counts, at = [0] * len(borders), 0
    for token in ids:
        character = len((text.encode()[:at + 1]).decode("utf-8", "ignore"))
        whole = len(text.encode()[:at + 1].decode("utf-8", "replace")) - 1
        start = max(character - 1, whole)
        counts[max(i for i, b in enumerate(borders) if b <= start)] += 1
        at += len(codec[1].token_bytes[token])
    return counts


def test_tokens_per_line(spark, vocabulary):
    texts = ["one line", "two\nlines", "über\n\n\n🌊🌊 end\n", "\n", "a  \n  b\r\nc", "", None]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, section int")
    found = {}
    for r in token_counts.count_tokens(docs, vocabulary).orderBy("doc_id", "section").collect():
        found.setdefault(r.doc_id, []).append(r.n_tokens)
    codec = (vocabulary, bpe.Codec(vocabulary))
    for i, text in enumerate(texts):
        lines = (text or "").splitlines(keepends=True) if "\r" not in (text or "") else ["a  \n", "  b\r\n", "c"]
        borders = [sum(map(len, lines[:k])) for k in range(len(lines))] or [0]
        assert found[i] == (counted_by_hand(codec, text, borders) if text else [0])


def test_tokens_of_given_sections(spark, vocabulary):
    docs = spark.sql("select 1L doc_id, 'head body tail' text, array(struct(0 start, 4 stop), struct(9 start, 14 stop)) parts "
                     "union all select 2L, 'x', array()")
    rows = token_counts.count_tokens(docs, vocabulary, sections="parts").collect()
    assert [(r.doc_id, r.section, r.n_tokens) for r in rows] == [(1, 0, 1), (1, 1, 1)]


HOSTILE = ["<|turn|>user<|text|>x<|end|>", "\\", "\\\\<|", "<", "|>", "<\\|end|>", "", None, "ends with <", "🌊\n\\n", "| a"]


def test_conversations_read_back(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(HOSTILE)]
    rows += [(2, 0, None, "no role"), (2, None, "assistant", "no number"), (3, 0, "ro<|text|>le", "a"), (3, 0, "ro<|text|>le", "a")]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    found = {r.conv_id: r for r in queries.conversation_digests(table).collect()}
    for conv in (1, 2, 3):
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))
        turns = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        loss = "".join(text or "" for _, _, role, text in own if role == "assistant")
        assert found[conv].n_turns == len(own)
        assert found[conv].turns_sha256 == sha256(turns.encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(loss), sha256(loss.encode()).hexdigest())
    assert queries.conversation_digests(table.limit(0)).count() == 0


@pytest.mark.parametrize("select", [
    "array(struct('user' role, 'hi' content), struct('assistant' role, 'yes' content)) messages, 'x' source",
    "array(struct('user' `from`, 'hi' value), struct('assistant' `from`, 'yes' value)) conversations",
    "'hi' instruction, '' input, 'yes' output",
    "'hi' instruction, 'yes' output, 3 turn",
    "'hi' prompt, 'yes' response, 'ignored' text",
    "'hi' question, 'yes' answer",
])
def test_layouts_give_the_same_turns(spark, select):
    turns = chat.canonical_turns(spark.sql(f"select 5L conv_id, {select}")).orderBy("turn", "place").collect()
    assert [(t.role, t.text) for t in turns] == [("user", "hi"), ("assistant", "yes")]


def test_rows_of_different_layouts_in_one_table(spark):
    # Conversations made up for the test, each in the fields of another source.
    columns = ("conv_id long, messages array<struct<role: string, content: string>>, prompt string, response string, "
               "question string, answer string")
    rows = [(1, [("user", "hi"), ("assistant", "yes")], None, None, None, None), (2, None, "hi", "yes", None, None),
            (3, [], None, None, "hi", "yes"), (4, None, None, None, None, None)]
    table = spark.createDataFrame(rows, columns)
    found = {r.conv_id: r for r in chat.format_conversations(table).collect()}
    assert found[1].formatted == found[2].formatted == found[3].formatted != ""
    assert found[1].loss_spans == found[2].loss_spans == found[3].loss_spans != []
    assert (found[4].formatted, found[4].loss_spans) == ("", [])
    alone = chat.format_conversations(table.where("conv_id > 2").select("conv_id", "messages")).collect()
    assert sorted((r.conv_id, r.formatted) for r in alone) == [(3, ""), (4, "")]
    assert {r.n_turns for r in queries.conversation_digests(table).collect() if r.conv_id == 4} == {0}


def test_unknown_layout(spark):
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.sql("select 1 conv_id, 2 other"))
