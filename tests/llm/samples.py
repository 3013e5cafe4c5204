"""Text generation for synthetic languages, plus edge-case strings."""

import random

from pyspark.sql import DataFrame

SYLLABLES = {
    "aa": "ta ne ri so lu ma ki po ven dor".split(),
    "bb": "sch ung ber keit ö zw ach el ta ri".split(),
    "cc": "жа но ри ст ла ко ве ду".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "  leading and   trailing  ",
    "ÀB\u00a0é e\u0301 İ ß ǅ 漢字 😀 \x00 \ufffd \u2581 \u2028\x1f\x85",
    "<s> </s> <unk> <0x41> <|endoftext|> it's 1234 \x01 a\x01",
]


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))
