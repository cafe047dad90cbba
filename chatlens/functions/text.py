"""Column expressions for names and message text."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Russian stems of "coronavirus", its common misspelling, and "virus".
KEYWORD_STEMS = ("коронави", "коронови", "вирус")

TEXT_MESSAGE = "messageText"
MISSING_NAME_PART = "NA"


def display_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the first and last name with a space, replacing nulls with ``NA``."""
    placeholder = F.lit(MISSING_NAME_PART)
    return F.concat_ws(
        " ", F.coalesce(first_name, placeholder), F.coalesce(last_name, placeholder)
    )


def contains_any(text: Column | str, stems: Iterable[str] = KEYWORD_STEMS) -> Column:
    """Check whether the text contains any of the stems (case-sensitive). Returns null for null text."""
    return reduce(or_, (F.contains(text, F.lit(stem)) for stem in stems), F.lit(False))


def distinct_terms(text: Column | str) -> Column:
    """Tokenize the text into distinct lowercase terms made up of Unicode letters and marks."""
    return F.array_distinct(
        F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+"), 0), F.lower)
    )


def extract_link_hosts(text: Column | str) -> Column:
    """Extract distinct hosts from HTTP(S) links, lowercased and stripped of trailing dots and a leading ``www.``."""
    hosts = F.regexp_extract_all(text, F.lit(r"(?i:https?)://([\p{L}0-9.-]*)"), 1)
    normalized_hosts = F.transform(
        hosts,
        lambda host: F.regexp_replace(
            F.rtrim(F.lower(host), F.lit(".")), r"^www\.", ""
        ),
    )
    return F.array_remove(F.array_distinct(normalized_hosts), "")


def text_message_length(content_type: Column | str, text: Column | str) -> Column:
    """Return a text message's length in code points, or null for other content types, whose text is only a caption."""
    return F.when(F.equal_null(content_type, F.lit(TEXT_MESSAGE)), F.length(text))


def alias_label(
    word: Column | str, suffix: Column | str, pool_pass: Column | str
) -> Column:
    """Format an alias: ``Heron Anonymous`` on the first pass through the word pool, ``Heron Anonymous 2`` on the second."""
    return F.concat_ws(" ", word, suffix, F.nullif(pool_pass, F.lit(1)))
