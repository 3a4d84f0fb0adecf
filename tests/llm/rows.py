"""Documents made up for the tests: nulls, blanks, ties, repeated rows and clashing column names."""

PROSE = "The river bends twice before it meets the old mill, and nobody in the village remembers why."
LONG = " ".join(f"word{i * 7919 % 3001}" for i in range(6000))
TEXTS = [
    None, "", " \t\n ", "one", "É ﬁ 🤗\x00</s>[INST]  x", PROSE, PROSE, PROSE + " Still.", LONG, LONG.replace("word7 ", "other "),
    "a b c d e f a b c d e f g\nsame line\nsame line", "A\u00a0B ,, ## $$",
]


def documents(spark, texts=TEXTS):
    """The texts numbered from 0, with columns named like the operators' own results."""
    rows = [(i, t, "src", -1, True, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars bigint, kept boolean, `class` string")
