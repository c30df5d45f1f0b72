"""Cleaning texts line by line, then judging what is left.  Column expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED = 0.30
MAX_LOST = 0.30
"""A document that loses more than this share of its words is rejected."""

#: A line of running text ends like this, quotes and brackets aside.
SENTENCE_END = r"[.!?:;…。！？][\"'”’»)\]]*\s*$"
#: Menus: short entries between bars or arrows.
NAVIGATION = r"(\s[|»›>•·]\s.*){2}"
#: Items of a list need no full stop if they have four words or more.
LIST_ITEM = r"^\s*([\-*•–]|\d{1,3}[.)])(\s+\S+){4}"
#: Phrases of page furniture: English, German, French and Spanish.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie policy|accept cookies|"
    r"enable javascript|sign in|log in|subscribe now|read more|click here|skip to content|lorem ipsum|"
    r"alle rechte vorbehalten|datenschutzerklärung|nutzungsbedingungen|cookies akzeptieren|jetzt anmelden|zum inhalt springen|"
    r"tous droits réservés|mentions légales|politique de confidentialité|accepter les cookies|lire la suite|aller au contenu|"
    r"todos los derechos reservados|aviso legal|política de privacidad|aceptar cookies|iniciar sesión|leer más|ir al contenido)\b"
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def line_passes(line: Column) -> Column:
    """Whether a line is running text; blank lines pass."""
    symbols = F.length(line) - F.length(F.translate(line, SYMBOLS, ""))
    words = F.length(line) - F.length(F.translate(line, " ", "")) + 1
    return (F.btrim(line, F.lit(WHITE)) == "") | (
        (line.rlike(SENTENCE_END) | line.rlike(LIST_ITEM)) & ~line.rlike(NAVIGATION) & ~line.rlike(BOILERPLATE) & (symbols * 5 <= words)
    )


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words lying in a run of ``window`` words that the text has at least twice."""
    runs = lambda w: F.transform(
        F.sequence(F.lit(1), F.size(w) - (window - 1)), lambda i: F.xxhash64(F.slice(w, i, window))
    )
    # Equal runs are neighbours once sorted; then their places are put in order again.
    places = lambda runs: F.transform(
        F.array(F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
        lambda s: F.array_sort(
            F.transform(
                F.filter(
                    s,
                    lambda x, k: x["h"].eqNullSafe(F.get(s, k - 1)["h"]) | x["h"].eqNullSafe(F.get(s, k + 1)["h"]),
                ),
                lambda x: x["i"],
            )
        ),
    )[0]
    covered = lambda p: F.aggregate(
        F.transform(p, lambda x, k: F.least(F.lit(window), F.coalesce(F.get(p, k + 1), x + window) - x)),
        F.lit(0),
        lambda a, b: a + b,
    )
    count = lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(bind(places(r), covered))
    return F.when(F.size(words) > window, bind(F.transform(words, lambda x: F.xxhash64(x)), lambda w: bind(runs(w), count))).otherwise(F.lit(0))


def clean_lines(docs: DataFrame, text_column: str = "text", quality: str = "quality", max_lost: float = MAX_LOST) -> DataFrame:
    """The documents with their failing lines removed, and a struct column ``quality``.

    ``quality`` describes the text as it was: ``n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words``, then ``n_kept_words`` (words left), and two
    verdicts.  ``base_failed``: fewer than 20 words, or more than 30 % of them
    in repeated runs.  ``kept``: not that, and no more than ``max_lost`` of the
    words lost with their lines.  A null text has no words and stays null.
    No row is removed; filter by ``quality.kept``.
    """
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    split = lambda t: F.filter(F.split(t, "[ \\t\\n\\x0B\\f\\r]+"), lambda w: w != "")
    filled = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE)) != "")
    clean = F.when(
        F.col(f"`{text_column}`").isNotNull(), F.array_join(F.filter(F.split(text, "\n"), line_passes), "\n")
    )
    counts = bind(
        split(text),
        lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"), repeated_words(w).cast("bigint").alias("n_repeat_words")),
    )
    facts = F.struct(
        counts.alias("c"),
        F.length(F.translate(text, WHITE, "")).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        bind(filled, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("bigint")).alias("n_dup_lines"),
        clean.alias("clean"),
    )

    def judged(f: Column) -> Column:
        n, repeated = f["c"]["n_words"], f["c"]["n_repeat_words"]
        left = F.coalesce(F.size(split(f["clean"])), F.lit(0)).cast("bigint")
        failed = (n < MIN_WORDS) | (repeated * 100 > n * int(MAX_REPEATED * 100))
        return F.struct(
            n.alias("n_words"), f["word_chars"].alias("word_chars"), f["n_symbols"].alias("n_symbols"),
            f["n_dup_lines"].alias("n_dup_lines"), repeated.alias("n_repeat_words"),
            F.when(n > 0, left).otherwise(F.lit(0)).alias("n_kept_words"), failed.alias("base_failed"),
            f["clean"].alias("clean"),
        )

    out = docs.withColumn(quality, bind(bind(facts, judged), lambda q: q))
    q = F.col(f"`{quality}`")
    enough = (q["n_words"] - q["n_kept_words"]) <= q["n_words"] * max_lost
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_kept_words", "base_failed"]
    return out.withColumns(
        {
            text_column: q["clean"],
            quality: F.struct(*[q[x].alias(x) for x in fields], (~q["base_failed"] & enough).alias("kept")),
        }
    )
