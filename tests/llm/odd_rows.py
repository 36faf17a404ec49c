"""Small document tables with the rows that real corpora surprise with."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns that clash with names used inside the operators.
EXTRA = ", fp long, size long, target double, position string, ids string, score int, value int"

TEXTS = [
    None, "", " \t\n", "one", "the same words again and again", "the same words again and again",
    "The SAME words again and again", "word " * 4000, "x" * 30_000, "déjà vu — naïve café ß 漢字 🙂    end",
    "two  spaces\n\n\nand   lines\r\n", "don't 'tis !!'s ..'ll <|endoftext|> after", "\x00\x01 control \x1f", "a", "a",
]


def documents(spark, texts=TEXTS, extra: bool = False):
    rows = [(None if i == 3 else i, t, None if i % 3 else "en", None if i % 4 == 0 else f"s{i % 3}", len(t or ""))
            for i, t in enumerate(texts)]
    if extra:
        return spark.createDataFrame([(*r, *[None] * 7) for r in rows], SCHEMA + EXTRA)
    return spark.createDataFrame(rows, SCHEMA)
