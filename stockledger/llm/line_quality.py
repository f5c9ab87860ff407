"""Quality rules that judge a text line by line before judging the document.

Lines that look like navigation, boilerplate or symbol noise are taken out. A
document is kept when enough of its text is left, so one menu or footer does
not cost a good page, while a page made of them goes. Documents that are too
short or mostly repeat themselves are rejected whatever their lines look like.

Each document is judged alone inside its own task, whole and in one pass;
nothing is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A document may lose this share of its characters to the line rules.
MAX_LOST_SHARE = 0.3

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
SEPARATORS = re.compile(r"[|»•›·]")
# Two or more symbols or exclamation marks in a row at the end of a word.
NOISY_WORD = re.compile(r"(?:[#*$%&<>~^=_]{2,}|[!?]{2,})(?=\s|$)")
# Wording of sites about themselves. Words such as "cookie", "share" or "log in" alone are also those of plain prose.
SITES = r"(?:facebook|twitter|linkedin|whatsapp|pinterest|reddit|tumblr|telegram|instagram|e-?mail|social media)"
PHRASES = [
    r"(?:accept|allow|reject|decline|manage|disable|enable|block|delete) (?:all |our |the use of |non-essential |your )?cookies\b(?! (?:from|in|on) the)",
    r"cookies? (?:policy|settings|preferences|notice|consent|statement|banner)\b",
    r"(?:site|website|page|shop|store|blog) (?:also )?(?:uses?|sets?|stores?|places?) (?:\w+ )?cookies\b",
    r"(?:use|uses|using|use of|set|store) (?:\w+ )?cookies (?:and (?:similar|other) tech|(?:on|in) (?:this|our|your|the) (?:web ?)?(?:site|page|browser|device)"
    r"|(?:to|for) (?:improv|ensur|personali|provid|enhanc|giv|offer|deliver|analy|mak|remember|track|help|understand))",
    r"(?:agree|consent) to (?:our |the |its )?(?:use of )?(?:our )?cookies\b",
    r"(?:enable|activate|turn on|allow|without) javascript\b",
    r"(?:site|website|page|app|content|feature|form) (?:needs|requires) javascript\b",
    r"javascript (?:is|must be|has to be|needs to be|seems to be|appears to be) (?:currently )?(?:disabled|enabled|required|turned o|switched o|not )",
    r"privacy policy\b",
    r"(?<!in )terms of (?:use|service)\b",
    r"all rights reserved\b",
    r"(?:log[ -]?in|sign[ -]in) (?:to (?:your|my|our|post|comment|leave|reply|view|continue|read|vote|access|add|save|see)|or (?:register|sign|create|join)"
    r"|with (?:your|google|facebook|twitter|apple)|here|now)\b",
    r"(?:please|must be|must|need to|have to) (?:log(?:ged)?[ -]?in|sign(?:ed)?[ -]in)\b(?! the)",
    r"sign[ -]up (?:for (?:our|free|a free|updates|e-?mail|news)|to (?:our|get|receive)|with (?:your|google|facebook)|free|here|now|today)\b",
    r"subscribe (?:to (?:our|this|my)|to the (?:\w+ )?(?:newsletter|channel|podcast|blog|feed|list)|by e-?mail|via|for (?:free|updates|more)|here|now|today)\b",
    r"(?:sign up|subscribe|join|get|receive) [^.!?]{0,40}\bnewsletters?\b",
    r"our (?:\w+ )?newsletters?\b",
    r"click here\b",
    r"share (?:this )?(?:\w+ )?(?:on|via|by|to|with) " + SITES + r"\b",
    r"share this (?:article|post|page|story|link|video|entry|item)\b",
    r"skip to (?:main )?content\b",
    r"lorem ipsum\b",
]
# Link texts, which make a line when nothing but such texts stands in it, or open or end it as a teaser does.
LINKS = r"(?:log[ -]?in|sign[ -](?:in|up)|subscribe|newsletters?|read more|share this|share on \w+)"
BESIDE = r"(?:and|or|to|for|now|here|today|free|home|register|join|search|help|contact|about|us|my|your|account|menu|cart)"
BOILERPLATE = re.compile(
    rf"\b(?:{'|'.join(PHRASES)})"
    rf"|^\W*(?:{BESIDE}\W+)*{LINKS}(?:\W+(?:{LINKS}|{BESIDE}))*\W*$"
    r"|^\W*read more(?::| about\b| on\b| at\b| from\b)|[^\w\s,;]\s*read more\W*$",
    re.IGNORECASE,
)
# A line without any of these has no such wording.
HINTS = re.compile(r"cookie|javascript|privacy|terms of|reserved|log.?in|logged|sign|subscri|newsletter|click|read more|share|skip to|lorem", re.IGNORECASE)
# A longer stretch of words may be prose that mentions such a phrase; it needs one for each so many words.
BOILERPLATE_WORDS = 25
SENTENCE_END = re.compile(r"(?<=[.!?])\s+")

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, n_removed_lines long, clean_text string"
)


def repeated_words(words: list) -> int:
    """Words inside any three-word window that occurs more than once."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered = bytearray(len(words))
    for at, window in enumerate(windows):
        if seen[window] > 1:
            covered[at : at + 3] = b"\1\1\1"
    return sum(covered)


def boilerplate_words(text: str) -> int:
    """The number of words of a sentence or short line of boilerplate; 0 for other text."""
    n_words = len(text.split())
    return n_words if n_words and len(BOILERPLATE.findall(text)) * BOILERPLATE_WORDS >= n_words else 0


def line_fails(line: str) -> bool:
    """True for a line of navigation, boilerplate or symbol noise; blank lines pass."""
    n_words = len(line.split())
    if not n_words:
        return False
    if 3 * len(SEPARATORS.findall(line)) >= n_words:
        return True
    if 3 * len(NOISY_WORD.findall(line)) >= n_words:
        return True
    if not HINTS.search(line):
        return False
    if n_words <= BOILERPLATE_WORDS:
        return boilerplate_words(line) > 0
    # A long line fails when most of it is sentences of boilerplate.
    return 2 * sum(map(boilerplate_words, SENTENCE_END.split(line))) > n_words


def judge(text: str | None, max_lost: float = MAX_LOST_SHARE) -> tuple:
    """The measures of one text, in the order of ``MEASURES``; a text that loses no line is not repeated."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    filled = [line for line in data.split(b"\n") if line.strip()]
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEAT_PERCENT * len(words)
    lines = text.split("\n")
    good = [line for line in lines if not line_fails(line)]
    lost = sum(map(len, lines)) - sum(map(len, good))
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(filled) - len(set(filled)),
        repeated,
        failed,
        not failed and lost <= max_lost * len(text),
        len(lines) - len(good),
        None if len(good) == len(lines) else "\n".join(good),
    )


def judge_quality(documents: DataFrame, text: str = "text", max_lost: float = MAX_LOST_SHARE) -> DataFrame:
    """Add the measures, the verdict ``kept`` and the cleaned text to every document.

    Words are runs of characters other than ASCII white space. A NULL or empty
    text has no words and fails. Equal rows get equal verdicts, and rows with a
    NULL id are judged like others. Columns named like a measure are replaced.
    """

    @F.pandas_udf(MEASURES)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in MEASURES.split(",")]
        for texts in batches:
            yield pd.DataFrame([judge(t, max_lost) for t in texts], columns=names)

    names = [column.split()[0] for column in MEASURES.split(",")]
    rows = documents.drop(*names)
    # Declared so, the measures are taken once even when a later filter reads them.
    judged = rows.withColumn("_measures", measured.asNondeterministic()(F.col(text)))
    values = [F.col(f"_measures.{name}") for name in names[:-1]]
    return judged.select(*rows.columns, *values, F.coalesce("_measures.clean_text", F.col(text), F.lit("")).alias("clean_text"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of each document."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return judge_quality(documents).drop("text", "clean_text")
