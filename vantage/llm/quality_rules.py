"""Rule-based quality filter: a table of thresholds compiled into one projection of built-in functions.

``quality_report(text)`` returns a struct with the counts of a text and its verdict.
Words are runs of characters other than space, tab, newline, vertical tab, form feed
and carriage return. A NULL or empty text has no words and fails.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_STOP_WORDS = 0.02

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from have he in is it of on or that the this to was were which with you "
    "au avec ce dans de des du elle en est et il la le les par pas pour que qui se sur un une "
    "als auf aus bei das dem den der die ein eine er für im ist mit nicht sich sie und von war wie zu "
    "al como con del el es lo los las más no para por sin su sus una y"
).split()
_STOP_WORDS_AS_WRITTEN = [form for w in STOP_WORDS for form in (w, w.capitalize(), w.upper())]

#: Letters that these four languages don't use. A text with such a share of them is in another one, whose stop words aren't known.
_OTHER_LETTERS = r"[\p{L}&&[^A-Za-zªµºÀ-ÖØ-öø-ÿŒœŸẞ]]"
MAX_OTHER_LETTERS = 0.01

#: Rule, measure, lowest and highest value that passes (None: no limit).
THRESHOLDS = (
    ("word_length", "mean_word_chars", 2.0, 20.0),
    ("symbols", "symbols_per_word", None, 0.25),
    ("stop_words", "stop_word_share", MIN_STOP_WORDS, None),
    ("repeated_lines", "dup_line_share", None, 0.5),
)


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where the body uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def _window_hashes(words: Column) -> Column:
    """A hash of each window of eight words, built from hashes of two and then four words."""

    def pair_up(hashes: Column, distance: int) -> Column:
        return F.transform(hashes, lambda x, i: F.xxhash64(x, F.get(hashes, i + distance)))

    eights = _bind(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda ones: _bind(pair_up(ones, 1), lambda twos: _bind(pair_up(twos, 2), lambda fours: pair_up(fours, 4))),
    )
    return F.slice(eights, 1, F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0)))


def _words_covered(starts: Column) -> Column:
    """Words under windows that begin at the given ascending positions."""
    steps = F.transform(
        starts, lambda p, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW_WORDS)))
    )
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)


def _repeated_words(words: Column) -> Column:
    """Words in windows found twice or more in the text."""

    def covered(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

        def repeated(pairs: Column) -> Column:
            same = lambda e, i: F.coalesce(F.get(pairs, i)["h"] == e["h"], F.lit(False))
            return F.filter(pairs, lambda e, i: same(e, i - 1) | same(e, i + 1))

        starts = F.sort_array(F.transform(_bind(by_hash, repeated), lambda e: e["at"]))
        return _bind(starts, _words_covered)

    return _bind(
        _window_hashes(words),
        lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            covered(hashes)
        ),
    )


def _counts(text: Column) -> Column:
    spaced = text
    for gap in "\t\n\v\f\r":
        spaced = F.replace(spaced, F.lit(gap), F.lit(" "))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_pieces(pieces: Column) -> Column:
        return _bind(F.array_remove(pieces, ""), lambda words: of_words(words, F.size(pieces) - 1))

    def other_letters(n_stop_words: Column, words: Column) -> Column:
        """Counted only where stop words are too few, as most texts have enough."""
        few = n_stop_words < MIN_STOP_WORDS * F.size(words)
        return F.when(few, F.regexp_count(text, F.lit(_OTHER_LETTERS))).otherwise(F.lit(0))

    def of_words(words: Column, n_gaps: Column) -> Column:
        n_lines = _bind(
            lines,
            lambda found: F.struct(
                F.size(found).alias("n"), (F.size(found) - F.size(F.array_distinct(found))).alias("dup")
            ),
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            (F.length(text) - n_gaps).cast("long").alias("word_chars"),
            (F.size(F.split(text, _SYMBOLS)) - 1).cast("long").alias("n_symbols"),
            n_lines.alias("lines"),
            _repeated_words(words).alias("n_repeat_words"),
            _bind(
                F.size(F.filter(words, lambda w: w.isin(_STOP_WORDS_AS_WRITTEN))),
                lambda n: F.struct(n.alias("n"), other_letters(n, words).alias("other_letters")),
            ).alias("stop_words"),
        )

    return _bind(F.split(spaced, " "), of_pieces)


def _verdict(c: Column) -> Column:
    """The counts with the rules that failed and the verdict."""
    measures = {
        "mean_word_chars": F.try_divide(c["word_chars"], c["n_words"]),
        "symbols_per_word": F.try_divide(c["n_symbols"], c["n_words"]),
        "stop_word_share": F.when(c["stop_words"]["other_letters"] > MAX_OTHER_LETTERS * c["word_chars"], F.lit(1.0)).otherwise(
            F.try_divide(c["stop_words"]["n"], c["n_words"])
        ),
        "dup_line_share": F.try_divide(c["lines"]["dup"], c["lines"]["n"]),
    }
    checks = []
    for rule, measure, low, high in THRESHOLDS:
        value = F.coalesce(measures[measure], F.lit(0.0))
        broken = (value < low if low is not None else F.lit(False)) | (value > high if high is not None else F.lit(False))
        checks.append(F.when(broken, F.lit(rule)))
    base_failed = (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEAT_PERCENT * c["n_words"])
    return _bind(
        F.array_compact(F.array(*checks)),
        lambda failed: F.struct(
            c["n_words"].alias("n_words"),
            c["word_chars"].alias("word_chars"),
            c["n_symbols"].alias("n_symbols"),
            c["lines"]["dup"].cast("long").alias("n_dup_lines"),
            c["n_repeat_words"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & (F.size(failed) == 0)).alias("kept"),
            failed.alias("failed_rules"),
        ),
    )


def quality_report(text: Column) -> Column:
    """Counts and verdict of a text, as one struct.

    Fields: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words``
    (words in eight-word windows found twice or more), ``base_failed`` (under 20 words,
    or over 30 % of the words repeat), ``kept`` and ``failed_rules`` (names from THRESHOLDS).
    """
    return _bind(F.coalesce(text, F.lit("")), lambda known: _bind(_counts(known), _verdict))
