"""Finds which headings of a raw export are renamed listed columns, so that it can still be read.

Headings are compared word by word, without accents and case. A word also
stands for its abbreviation, and counts the less, the more listed columns hold
it: "Desc. Sucursal" is the branch's description, not another one's. Matches
are made best first, each heading and each listed column once.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchmart.columns import EXPORT_COLUMNS
from branchmart.sources.export_files import export_records, latest_downloads, tokenize_exports, type_records, usable_downloads

LEAST_SIMILARITY = 0.75
ARTICLES = {"del", "los", "las"}
MATCHES = "array<struct<heading string, listed string, similarity double>>"


def heading_words(heading: str) -> list[str]:
    """Words of a heading, lower-case and without accents; a percent sign is a word."""
    plain = "".join(c for c in unicodedata.normalize("NFKD", heading) if not unicodedata.combining(c))
    return re.findall(r"[a-z0-9]+|%", plain.lower())


LISTED_WITH_WORD = Counter(word for heading in EXPORT_COLUMNS for word in set(heading_words(heading)))


def _weight(word: str) -> float:
    """Little for articles and words of one or two letters, and for those of many listed columns."""
    return (0.2 if word in ARTICLES or len(word) < 3 and word.isalpha() else 1.0) / max(LISTED_WITH_WORD[word], 1) ** 0.5


def _word_similarity(a: str, b: str) -> float:
    short, long = sorted((a, b), key=len)
    return 1.0 if len(short) >= 3 and long.startswith(short) else SequenceMatcher(None, a, b).ratio()


def heading_similarity(a: str, b: str) -> float:
    """From 0 to 1: how well the words of each heading are found in the other, the worse way round."""
    words = heading_words(a), heading_words(b)
    if not all(words):
        return 0.0
    return min(sum(_weight(w) * max(_word_similarity(w, o) for o in others) for w in own) / sum(map(_weight, own))
               for own, others in (words, words[::-1]))


def match_headings(missing: list[str], extra: list[str], least: float = LEAST_SIMILARITY) -> list[tuple[str, str, float]]:
    """(heading, listed column, similarity) of the renamed ones, by a one-to-one assignment, best first."""
    scored = sorted((-heading_similarity(h, m), m, h) for h in set(extra) for m in set(missing))
    found, used = [], set()
    for score, listed, heading in scored:
        if -score >= least and not {(0, listed), (1, heading)} & used:
            used |= {(0, listed), (1, heading)}
            found.append((heading, listed, -score))
    return found


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"file_id": batch["file_id"],
                            "header": [next(export_records(bytes(c)), []) for c in batch["content"]]})


def matched_headings(files: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """(file_id, matches) of every usable download; files with the same headings are matched once."""
    headers = usable_downloads(files).select("file_id", "content").mapInPandas(_headers, "file_id long, header array<string>")
    listed = F.array(*map(F.lit, EXPORT_COLUMNS))
    changed = headers.select("file_id", F.array_sort(F.array_except(listed, "header")).alias("missing"),
                             F.array_sort(F.array_except("header", listed)).alias("extra"))
    match = F.udf(lambda missing, extra: match_headings(missing, extra, least), MATCHES)
    kinds = changed.select("missing", "extra").distinct().withColumn("matches", match("missing", "extra"))
    return changed.join(kinds, ["missing", "extra"]).select("file_id", "matches")


def renamed_headings(files: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """One row per usable download and renamed heading: (file_id, file_name, heading, listed, similarity).

    Headings that resemble no missing column stay unmatched, and so do missing
    columns; an empty download has neither.
    """
    return (matched_headings(files, least).select("file_id", F.inline("matches"))
            .join(files.select("file_id", "file_name"), "file_id")
            .select("file_id", "file_name", "heading", "listed", "similarity"))


def parse_renamed_exports(files: DataFrame, profile: str = "58", least: float = LEAST_SIMILARITY) -> DataFrame:
    """Typed invoice lines of the latest usable downloads, with renamed headings read as the columns they stand for.

    A listed column that no heading resembles still fails the job.
    """
    latest = latest_downloads(files)
    names = F.map_from_entries(F.transform("matches", lambda m: F.struct(m["heading"], m["listed"])))
    renamed = matched_headings(latest, least).select("file_id", names.alias("renamed"))
    return type_records(tokenize_exports(latest.join(renamed, "file_id"), profile), profile)
