"""String helpers: title extraction and collapsing, whitespace splitting,
path labels and value recoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A title is the run of ASCII letters between a space and the first period
# that follows it, e.g. "Braund, Mr. Owen" -> "Mr".
TITLE_PATTERN = r" ([A-Za-z]+)\."

# Title collapsing rules, applied in this order.
RARE_TITLES = ["Lady", "Countess", "Capt", "Col", "Don", "Dr", "Major", "Rev",
               "Sir", "Jonkheer", "Dona"]
MISS_TITLES = ["Mlle", "Ms"]
MRS_TITLES = ["Mme"]


def regex_group_or_null(c: Column, pattern: str, group: int = 1) -> Column:
    """First match's group, or NULL when the pattern does not occur."""
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def extract_title(name: Column) -> Column:
    return regex_group_or_null(name, TITLE_PATTERN, 1)


def collapse_title(title: Column) -> Column:
    """Rare honorifics -> Rare; Mlle, Ms -> Miss; Mme -> Mrs; others kept."""
    return (F.when(title.isin(RARE_TITLES), F.lit("Rare"))
            .when(title.isin(MISS_TITLES), F.lit("Miss"))
            .when(title.isin(MRS_TITLES), F.lit("Mrs"))
            .otherwise(title))


def split_whitespace(line: Column) -> Column:
    """Trim, then split on runs of white space; an empty line gives ['']."""
    return F.split(F.regexp_replace(line, r"^\s+|\s+$", ""), r"\s+")


def parent_folder(path: Column) -> Column:
    """Second-to-last '/'-separated segment, NULL for a bare file name."""
    return F.try_element_at(F.split(path, "/"), F.lit(-2))


def yes_no_flag(c: Column) -> Column:
    """yes -> 1, no -> 0, anything else NULL."""
    return F.when(c == "yes", F.lit(1)).when(c == "no", F.lit(0))


def normalise_token(c: Column) -> Column:
    """Lower-case and remove every space character."""
    return F.lower(F.regexp_replace(c, " ", ""))


def percent_text(ratio_pct: Column, places: int = 1) -> Column:
    """Half-even rounded percentage text such as ``41.7%``."""
    return F.format_string(f"%.{places}f%%", F.bround(ratio_pct, places))
