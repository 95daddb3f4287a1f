"""Text column expressions. All are built-in Spark SQL functions, so they run inside whole-stage codegen.

White space means the six ASCII characters space, tab, newline, carriage return, vertical tab and
form feed (Java's ``\\s``); a no-break space is not white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"[ \t\n\x0B\f\r]"


def tokenize(body: Column) -> Column:
    """White-space tokens of a body, as MLlib's ``Tokenizer`` makes them.

    Lower-case, drop trailing white space, split at every single white-space character, so leading or
    repeated white space gives empty tokens. An empty body gives [''] and an all-white-space body [].
    """
    low = F.lower(body)
    trimmed = F.regexp_replace(low, WS + r"+\z", "")
    return (F.when((F.length(low) > 0) & (F.length(trimmed) == 0), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, WS, -1)))


def token_count(words: Column) -> Column:
    """Number of tokens, 0 for a NULL token list."""
    return F.coalesce(F.size(words), F.lit(0))


def regex_tokenize(body: Column) -> Column:
    """Lower-cased tokens split at runs of white space, never empty."""
    return F.array_remove(F.split(F.lower(body), WS + "+", -1), "")


def strip_punctuation(body: Column) -> Column:
    """Each Unicode punctuation character (categories Pc Pd Ps Pe Pi Pf Po) replaced by one space."""
    return F.regexp_replace(body, r"\p{P}", " ")


def word_runs(body: Column) -> Column:
    """Lower-cased maximal runs of letters, combining marks and digits, in any script."""
    return F.regexp_extract_all(F.lower(body), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)


def code_points(body: Column) -> Column:
    """Length in Unicode code points (Spark's ``length`` counts code points, not UTF-16 units)."""
    return F.length(body)


def writing_system(body: Column) -> Column:
    """'none', 'latin', 'arabic', 'other' or 'mixed' from the scripts of the body's letters."""
    latin = F.regexp_count(body, F.lit(r"[\p{L}&&\p{IsLatin}]")) > 0
    arabic = F.regexp_count(body, F.lit(r"[\p{L}&&\p{IsArabic}]")) > 0
    other = F.regexp_count(body, F.lit(r"[\p{L}&&[^\p{IsLatin}\p{IsArabic}]]")) > 0
    kinds = latin.cast("int") + arabic.cast("int") + other.cast("int")
    return (F.when(kinds == 0, "none").when(kinds > 1, "mixed")
            .when(latin, "latin").when(arabic, "arabic").otherwise("other"))


def word_shingles(words: Column, n: int = 3) -> Column:
    """Distinct runs of ``n`` consecutive words, joined by a space (words never contain white space).

    The words are joined by single spaces and one regular expression captures, at every word start,
    the next ``n`` words (a lookahead, so the matches overlap): no per-element lambda is evaluated.
    """
    run = " ".join([r"\S+"] * n)
    joined = F.array_join(words, " ")
    grams = F.regexp_extract_all(joined, F.lit(rf"(?<!\S)(?=({run}))"), 1)
    return F.when(F.size(words) >= n, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))


def consonant_skeleton(token: Column) -> Column:
    """Token without the vowels a, e, i, o, u, with each run of one repeated letter reduced to one."""
    return F.regexp_replace(F.regexp_replace(token, "[aeiou]", ""), r"([a-z])\1+", "$1")
