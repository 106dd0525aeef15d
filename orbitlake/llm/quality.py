"""Quality rules for documents, line by line, as SQL expressions only.

Each line is judged on its own: navigation bars, bare labels without an end
mark, lines of symbols and stock phrases go.  What is left is the cleaned
text; a document that loses too much of itself to these rules is rejected, as
is one that is too short or repeats itself too much.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space, which separates words.
SPACE = r"[ \t-\r]"
SYMBOL = r"[#*$%&|<>]"
#: Between the entries of a menu or a trail of links.
SEPARATORS = "|»›•·→"
NAVIGATION = f"[{SEPARATORS}]"
#: Ends a sentence, a quotation or an introduction to what follows, in any script.
END_MARK = r"[.!?:;…。！？।؟][\"'”’»)\]]*\s*$"
#: Stock phrases of web pages, matched in lines of at most STOCK_LENGTH characters.
STOCK = (
    r"(?i)\b(cookies?|javascript|all rights reserved|terms of (use|service)|privacy policy|click here|read more"
    r"|sign (in|up)|log ?in|subscribe|newsletter|share (this|on)|skip to content|back to top|add to cart"
    r"|copyright|powered by)\b"
)
STOCK_LENGTH = 80
LABEL_WORDS = 3


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


#: Bits that a word's position takes in a sort key, below those of its run's hash.
PLACE_BITS = 31


def _repeated_words(words: Column) -> Column:
    """Words inside a run of three that occurs again in the text, the first time included.

    Sorting the runs by hash puts equal ones side by side.  Those that have a
    neighbour of the same hash are then compared as text, and the words that
    repeated runs cover are counted once each.
    """

    def beside(ordered: Column, same: Callable[[Column, Column], Column]) -> Column:
        near = lambda x, i: F.coalesce(same(F.get(ordered, i), x), F.lit(False))
        return F.filter(ordered, lambda x, i: near(x, i - 1) | near(x, i + 1))

    def run(key: Column) -> Column:
        at = key.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
        return F.struct(F.concat_ws(" ", F.slice(words, at + 1, 3)).alias("run"), at.alias("at"))

    def covered(runs: Column) -> Column:
        found = F.transform(beside(runs, lambda a, b: a["run"] == b["run"]), lambda r: F.sequence(r["at"], r["at"] + 2))
        return F.size(F.array_distinct(F.flatten(found)))

    first = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    key = lambda w, i: F.shiftleft(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), PLACE_BITS).bitwiseOR(i.cast("long"))
    same_hash = lambda a, b: F.shiftright(a, PLACE_BITS) == F.shiftright(b, PLACE_BITS)
    candidates = _let(F.sort_array(F.transform(first, key)), lambda keys: F.transform(beside(keys, same_hash), run))
    return _let(F.array_sort(candidates), covered)


def line_passes(line: Column, marked: Column) -> Column:
    """Whether a line is kept: blank, or text that none of the line rules fails.

    Failed are menus (a separator for every four words or fewer), lines of
    which a fifth are symbols, labels of up to three words without an end
    mark, and short lines with a stock phrase.  ``marked`` is false if the
    whole text has neither separators nor symbols.
    """

    def judged(gaps: Column) -> Column:
        separators = _count(line, NAVIGATION)
        menu = marked & (separators > 0) & (separators * 4 > gaps)
        symbols = marked & (_count(line, SYMBOL) * 5 > F.length(line))
        label = (gaps < LABEL_WORDS) & ~line.rlike(END_MARK)
        stock = (F.length(line) <= STOCK_LENGTH) & line.rlike(STOCK)
        return ~line.rlike(r"[^ \t-\r]") | ~(menu | symbols | label | stock)

    return _let(F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))), judged)


def assess(text: Column, max_lost_percent: int = 50) -> Column:
    """Counts, verdict and cleaned text of a document, as one struct.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words`` describe the text;
    ``base_failed`` holds for fewer than 50 words or if over half of them are
    in repeated runs; ``cleaned`` is the text without failed lines; ``kept``
    is false if ``base_failed`` or if the failed lines hold more than
    ``max_lost_percent`` of the characters.  Null counts as the empty text.
    """

    def report(body: Column) -> Column:
        words = F.filter(F.split(body, SPACE + "+"), lambda w: w != "")
        parts = F.struct(words.alias("words"), F.split(body, "\n", -1).alias("lines"), _count(body, SYMBOL).alias("symbols"))
        return _let(parts, lambda p: counts(body, p["words"], p["lines"], p["symbols"]))

    def counts(body: Column, words: Column, lines: Column, symbols: Column) -> Column:
        marked = symbols > 0
        for mark in SEPARATORS:
            marked = marked | F.contains(body, F.lit(mark))
        filled = F.filter(lines, lambda line: line.rlike(r"[^ \t-\r]"))
        good = _let(marked, lambda m: F.filter(lines, lambda line: line_passes(line, m)))
        return _let(
            F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                symbols.cast("long").alias("n_symbols"),
                _let(filled, lambda f: F.size(f) - F.size(F.array_distinct(f))).cast("long").alias("n_dup_lines"),
                _repeated_words(words).cast("long").alias("n_repeat_words"),
                F.array_join(good, "\n").alias("cleaned"),
                F.length(body).alias("length"),
            ),
            verdict,
        )

    def verdict(c: Column) -> Column:
        failed = (c["n_words"] < 50) | (100 * c["n_repeat_words"] > 50 * c["n_words"])
        lost = (c["length"] - F.length(c["cleaned"])) * 100 > c["length"] * max_lost_percent
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "cleaned")
        return F.struct(*(c[n].alias(n) for n in names), failed.alias("base_failed"), (~failed & ~lost).alias("kept"))

    return _let(F.coalesce(text, F.lit("")), report)


def quality_report(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the fields of :func:`assess` for every row of ``docs``.

    Repeated rows and null ids are kept as they are; other columns are ignored.
    """
    return docs.select("doc_id", assess(F.col("text")).alias("q")).select("doc_id", "q.*")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with cleaned texts, in the columns of ``docs``.

    The verdict filters a one-element list, as a filter on a column would
    compute it a second time.
    """
    kept = F.filter(F.array(assess(F.col("text"))), lambda q: q["kept"])
    judged = docs.select(F.struct(*docs.columns).alias("doc"), F.explode(kept).alias("q"))
    return judged.select(F.col("doc").withField("text", F.col("q.cleaned")).alias("doc")).select("doc.*")
