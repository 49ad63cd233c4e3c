"""Column-level text rules used by the cleaning jobs.

Each rule is a Spark SQL expression template over an input expression
(``sql_*`` functions return SQL text; the plain functions wrap it in a
``Column``). Building a rule is then a single call into the JVM, and the
rule runs on Spark's built-in functions only, inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that end a word for title casing, besides space, tab and the
# no-break space: !?@"^#$&~_,.:;+-*%/|\[](){}<>  (apostrophes and digits do not).
WORD_BREAK_PUNCTUATION = '!?@"^#$&~_,.:;+-*%/|\\[](){}<>'


def _regex_class_body(chars: str) -> str:
    """Escape characters for use inside a Java regex character class."""
    return "".join("\\" + ch if ch in "\\[]^-&" else ch for ch in chars)


_BREAKS = " \\t\\x{A0}" + _regex_class_body(WORD_BREAK_PUNCTUATION)
# A run of word characters or a run of break characters; concatenating the
# runs gives back the whole string.
WORD_OR_BREAK_RUN = f"[^{_BREAKS}]+|[{_BREAKS}]+"


def _q(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_title_case(x: str) -> str:
    """Upper-case the first character of every word of ``x`` and lower-case the rest.

    Spark's ``initcap`` only splits on spaces (``r&b`` stays ``R&b``); here a
    word ends at any break character, so ``r&b`` becomes ``R&B`` and
    ``K-POP`` becomes ``K-Pop``. Break runs pass through unchanged because
    casing leaves punctuation and spaces alone. NULL stays NULL.
    """
    return (
        f"array_join(transform(regexp_extract_all({x}, r'{WORD_OR_BREAK_RUN}', 0), "
        "w -> concat(upper(substring(w, 1, 1)), lower(substring(w, 2)))), '')"
    )


def sql_trim_spaces(x: str) -> str:
    """Remove U+0020 spaces at both ends, and nothing else."""
    return f"trim(BOTH ' ' FROM {x})"


def sql_normalize_name(x: str) -> str:
    """Trim spaces, then title-case. Spelling is not corrected here."""
    return sql_title_case(sql_trim_spaces(x))


def sql_normalize_genre(x: str) -> str:
    """Remove every lower-case ``music``, then trim and title-case."""
    return sql_normalize_name(f"replace({x}, 'music', '')")


# Upper-cased spellings of countries and the two-letter code they stand for.
COUNTRY_ALIASES: dict[str, str] = {
    "USA": "US",
    "UNITED STATES": "US",
    "UNITED STATES OF AMERICA": "US",
    "U.S.A.": "US",
    "UK": "GB",
    "UNITED KINGDOM": "GB",
    "U.K.": "GB",
    "GREAT BRITAIN": "GB",
    "CANADA": "CA",
    "GERMANY": "DE",
    "DEUTSCHLAND": "DE",
    "FRANCE": "FR",
    "JAPAN": "JP",
    "AUSTRALIA": "AU",
    "BRAZIL": "BR",
    "BRASIL": "BR",
    "MEXICO": "MX",
    "SPAIN": "ES",
    "ESPANA": "ES",
    "SOUTH KOREA": "KR",
    "KOREA": "KR",
    "PUERTO RICO": "PR",
    "COLOMBIA": "CO",
    "BARBADOS": "BB",
}

# Play regions know the same spellings except those of KR, PR, CO and BB.
REGION_ALIASES: dict[str, str] = {
    k: v for k, v in COUNTRY_ALIASES.items() if v not in {"KR", "PR", "CO", "BB"}
}


def sql_standardize_country(x: str, aliases: dict[str, str] | None = None) -> str:
    """Exact alias lookup of the upper-cased value, else its first two characters upper-cased.

    No trimming is done, so `` Canada`` becomes `` C``; NULL stays NULL.
    """
    table = COUNTRY_ALIASES if aliases is None else aliases
    pairs = ", ".join(f"{_q(k)}, {_q(v)}" for k, v in table.items())
    return f"coalesce(try_element_at(map({pairs}), upper({x})), upper(substring({x}, 1, 2)))"


def sql_standardize_region(x: str, aliases: dict[str, str] | None = None) -> str:
    """As ``sql_standardize_country`` with the region spelling list."""
    return sql_standardize_country(x, REGION_ALIASES if aliases is None else aliases)


def sql_standardize_album_type(x: str) -> str:
    """``EP`` and ``Single`` (ignoring case) are kept; everything else, NULL included, is ``LP``."""
    return f"CASE WHEN upper({x}) = 'EP' THEN 'EP' WHEN upper({x}) = 'SINGLE' THEN 'Single' ELSE 'LP' END"


# Keyword contained in the upper-cased label, in priority order, and the label it names.
LABEL_KEYWORDS: list[tuple[str, str]] = [
    ("UNIVERSAL", "Universal Music Group"),
    ("SONY", "Sony Music Entertainment"),
    ("WARNER", "Warner Music Group"),
]

# Keyword contained in the upper-cased platform, in priority order, and the platform it names.
PLATFORM_KEYWORDS: list[tuple[str, str]] = [
    ("SPOTIFY", "Spotify"),
    ("APPLE", "Apple Music"),
    ("AMAZON", "Amazon Music"),
    ("YOUTUBE", "YouTube Music"),
    ("TIDAL", "Tidal"),
    ("DEEZER", "Deezer"),
    ("PANDORA", "Pandora"),
]

KNOWN_PLATFORMS: list[str] = [name for _, name in PLATFORM_KEYWORDS]


def _sql_first_keyword(x: str, keywords: list[tuple[str, str]]) -> str:
    branches = " ".join(f"WHEN contains(upper({x}), {_q(k)}) THEN {_q(v)}" for k, v in keywords)
    return f"CASE {branches} ELSE {sql_title_case(x)} END"


def sql_standardize_label(x: str, keywords: list[tuple[str, str]] | None = None) -> str:
    """First contained keyword names the label; otherwise title case, untrimmed."""
    return _sql_first_keyword(x, LABEL_KEYWORDS if keywords is None else keywords)


def sql_standardize_platform(x: str, keywords: list[tuple[str, str]] | None = None) -> str:
    """First contained keyword names the platform; otherwise title case, untrimmed."""
    return _sql_first_keyword(x, PLATFORM_KEYWORDS if keywords is None else keywords)


def sql_normalize_featuring(x: str) -> str:
    """Every ``feat.``, ``ft.`` or ``featuring`` becomes ``feat.``; case-sensitive, no word boundary."""
    return f"regexp_replace({x}, r'feat\\.|ft\\.|featuring', 'feat.')"


def sql_album_english_title(x: str) -> str:
    """Title case of the title unless it is one or more ASCII letters, digits and spaces only."""
    return f"CASE WHEN {x} RLIKE r'\\A[A-Za-z0-9 ]+\\z' THEN NULL ELSE {sql_normalize_name(x)} END"


def sql_song_english_title(title: str, language: str) -> str:
    """Title case of the title when the language is not exactly ``en``; NULL language gives NULL."""
    return f"CASE WHEN {language} <> 'en' THEN {sql_normalize_name(title)} END"


# Column-returning forms of the rules above, taking an input SQL expression (often a column name).

def title_case(x: str) -> Column:
    return F.expr(sql_title_case(x))


def normalize_name(x: str) -> Column:
    return F.expr(sql_normalize_name(x))


def normalize_genre(x: str) -> Column:
    return F.expr(sql_normalize_genre(x))


def standardize_country(x: str, aliases: dict[str, str] | None = None) -> Column:
    return F.expr(sql_standardize_country(x, aliases))


def standardize_region(x: str, aliases: dict[str, str] | None = None) -> Column:
    return F.expr(sql_standardize_region(x, aliases))


def standardize_album_type(x: str) -> Column:
    return F.expr(sql_standardize_album_type(x))


def standardize_label(x: str, keywords: list[tuple[str, str]] | None = None) -> Column:
    return F.expr(sql_standardize_label(x, keywords))


def standardize_platform(x: str, keywords: list[tuple[str, str]] | None = None) -> Column:
    return F.expr(sql_standardize_platform(x, keywords))


def normalize_featuring(x: str) -> Column:
    return F.expr(sql_normalize_featuring(x))


def album_english_title(x: str) -> Column:
    return F.expr(sql_album_english_title(x))


def song_english_title(title: str, language: str) -> Column:
    return F.expr(sql_song_english_title(title, language))


def like_any(c: Column, patterns: list[str]) -> Column:
    """True when the value matches at least one case-sensitive pattern.

    ``%`` stands for any characters and ``_`` for one; all others, backslashes too, for themselves.
    """
    cond = F.lit(False)
    for p in patterns:
        cond = cond | c.like(p.replace("\\", "\\\\"))
    return cond


def is_blank(c: Column) -> Column:
    """True for strings that are empty once U+0020 spaces are removed."""
    return F.replace(c, F.lit(" "), F.lit("")) == ""
