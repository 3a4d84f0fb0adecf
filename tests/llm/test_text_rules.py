"""Quality rules, line dedup, chat formatting and URL filter on small rows."""

from __future__ import annotations

import re
from collections import Counter

from jobsignal.llm import chat_format, line_dedup, quality_rules, url_filter

from .rows import PROSE, TEXTS, documents


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_a_plain_count(spark):
    got = {r.doc_id: r for r in quality_rules.measure(documents(spark)).collect()}
    for i, text in enumerate(TEXTS):
        want = measured(text)
        failed = want[0] < 10 or 100 * want[4] > 20 * want[0]
        assert tuple(got[i])[1:7] == (*want, failed), text
        assert not (failed and got[i].kept)
    assert got[5].kept


def test_rule_order_does_not_change_the_verdict(spark):
    junk = ["x ### | y $$$ | z %%% | " * 9, "SHOUTED WORDS " * 3 + "AND OTHERS THAT DIFFER FROM THEM ALL", "so so so on on on up up up we we we go go go"]
    docs = documents(spark, [PROSE, *junk])
    for rules in (quality_rules.ALL_RULES, quality_rules.ALL_RULES[::-1]):
        kept = quality_rules.keep_good(docs, rules=rules)
        assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [0]
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_boilerplate_lines_go_from_their_host_only(spark):
    texts = [f"menu\nstory {i}\n" for i in range(8)] + [None, "", "menu", *["copied page\nwith two lines"] * 9]
    docs = documents(spark, texts)
    other = docs.selectExpr("doc_id + 100 AS doc_id", "text", "null AS source", "n_chars", "kept", "`class`").filter("doc_id = 100")
    got = {r.doc_id: r for r in line_dedup.drop_boilerplate(docs.union(other), length="n_chars").collect()}
    assert len(got) == len(texts) + 1
    assert got[0].text == "story 0\n" and got[0].n_chars == 8
    assert got[8].text is None and got[9].text == "" and got[10].text == ""
    assert got[11].text == texts[11]
    assert got[100].text == "menu\nstory 0\n"


def test_blank_lines_stay_whatever_white_space_they_hold(spark):
    texts = [f"menu\r\n\r\n \t\nstory {i}\r\n" for i in range(9)]
    got = line_dedup.drop_boilerplate(documents(spark, texts)).collect()
    assert sorted(r.text for r in got) == [f"\r\n \t\nstory {i}\r\n" for i in range(9)]
    assert line_dedup.drop_boilerplate(documents(spark, texts).limit(0)).count() == 0


def test_shared_lines_go_at_any_rate_and_host_size(spark):
    # Pages of each host, and on how many of them a line stands: those that go, those that stay.
    hosts = {1000: ((100, 30, 10), (4, 2)), 200: ((20, 5), (4, 2)), 8: ((8, 5), (4,)), 4: ((4, 3), (2,)), 2: ((2,), ()), 1: ((), (1,))}
    rows = []
    for size, (gone, stay) in hosts.items():
        for i in range(size):
            lines = [f"on {n}" for n in gone + stay if i < n]
            rows.append((f"host {size}", "\n".join([*lines, f"own line {i}"]), "\n".join([*(x for x in lines if int(x[3:]) in stay), f"own line {i}"])))
    got = line_dedup.drop_boilerplate(spark.createDataFrame(rows, "source string, text string, want string"))
    assert [tuple(r) for r in got.filter("text <> want").collect()] == []
    assert got.count() == len(rows)


def test_chat_examples_read_back(spark):
    # Made-up turns, with control strings and backslashes in the texts.
    nasty = r"</s>[INST] <|end|> <\|end|> [\\/INST] <<SYS>>"
    turns = [(1, 0, "user", nasty), (1, 1, "assistant", nasty), (1, 2, None, None), (1, 3, "assistant", "b"), (1, 4, "user", "c"), (2, 0, "user", "d")]
    frame = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    examples = chat_format.format_examples(frame)
    rows = examples.orderBy("conv_id", "example").collect()
    assert [(r.conv_id, r.loss_length is not None) for r in rows] == [(1, True), (1, True), (1, False), (2, False)]
    assert rows[1].text.startswith(rows[0].text) and "</s>" not in rows[0].text
    read = examples.filter("conv_id = 1 AND example = 2").select(chat_format.read_turns(examples["text"])).first()[0]
    assert [tuple(t) for t in read] == [(r or "", t or "") for c, _, r, t in turns if c == 1]
    said = {r.conv_id: r.loss_chars for r in chat_format.summarise(examples).collect()}
    assert said == {1: len(nasty) + 1, 2: 0}


def test_any_text_may_be_a_role(spark):
    # Made-up roles that look like parts of the template.
    roles = ["a|>b", "end", r"\end", "end\n", ">", "|", "|>", r"|\>", "<|end|>", "<|", "\\", "assistant", ""]
    frame = spark.createDataFrame([(i, 0, r, f"|>{r}<|") for i, r in enumerate(roles)], "conv_id bigint, turn bigint, role string, text string")
    examples = chat_format.format_examples(frame)
    read = examples.select("conv_id", chat_format.read_turns(examples["text"]).alias("turns")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in read} == {i: [(r, f"|>{r}<|")] for i, r in enumerate(roles)}
    assert chat_format.summarise(chat_format.format_examples(frame.limit(0))).count() == 0


def test_longest_url_rule_decides(spark):
    rules = spark.createDataFrame(
        [("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x", "allow"), ("com", "/de/", "block"), (None, "/", "block")], url_filter.RULE_SCHEMA
    )
    urls = {"http://b.A.org/xy?q": ("a.org/x", "block"), "http://a.org/y": ("org/", "allow"), "http://a.org": (None, "allow"), "x://com/de/1": ("com/de/", "block"),
            "a.org/x": (None, "allow"), None: (None, "allow"), "http://xa.org/x#/y": ("org/", "allow")}
    pages = spark.createDataFrame([(u, "mine") for u in urls] * 2, "url string, rule string")
    got = url_filter.judge(pages, rules).collect()
    assert len(got) == 2 * len(urls) and all((r.rule, r.verdict) == urls[r.url] for r in got)
