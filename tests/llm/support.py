"""Test helpers and small corpora. All prose is synthetic, generated from syllables."""

import random

import pyarrow.parquet as pq

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()
_FUNCTION_WORDS = "the of and to in that with".split()


def generate_prose(seed, n_words=80):
    """Generate deterministic sentences that the quality rules accept as English."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_FUNCTION_WORDS)
            if i % 4 == 1
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for i in range(n_words)
    ]
    sentences = (
        " ".join(words[start : start + 12]).capitalize()
        for start in range(0, n_words, 12)
    )
    return ". ".join(sentences) + "."


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "One  two",
    " a\tb\x0bc\x0cd\re\n",
    "no\u00a0break\u2028line\x1cseparator\x85next",
    "İstanbul STRAßE Ünï 😀 𝔘𝔫𝔦 中文字 e\u0301",
    "null\x00byte \ufffd \u2581marked\u2581 <s> </s> <unk>",
    "same line\nsame line\n \nsame line \nsame line",
    "a b c a b c d a b c",
    "#*$%&|<> " * 3,
]


def make_documents_df(spark, rows):
    """Build a documents DataFrame from texts, numbered from 0, or ``(doc_id, text[, source])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    rows = [(*row, "web")[:3] for row in rows]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, source string"
    ).coalesce(2)


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df):
    plan = get_physical_plan(df)
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
