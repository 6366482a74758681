"""Text normalization and tokenization for comparing free text."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_union,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
)

# Maps Latin, Greek and Cyrillic letters with an accent or a stroke to their base letters.
_ACCENT_FOLDING_MAP = {"đ": "d", "ł": "l", "ø": "o"} | {
    letter: parts[0]
    for letter in map(chr, range(0xC0, 0x500))
    if letter.islower() and len(parts := unicodedata.normalize("NFD", letter)) > 1
}
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, collapse whitespace to single spaces and trim both ends."""
    return trim(regexp_replace(lower(text), r"[ \t\r\n]+", " "))


def words(text: Column | str) -> Column:
    """Tokenize text into distinct lowercase words with accents removed.

    Handles both precomposed (NFC) and decomposed (NFD) accents. Scripts written without
    spaces are tokenized into overlapping character bigrams instead.
    """
    text_without_marks = regexp_replace(lower(text), r"\p{M}", "")
    folded_text = translate(
        text_without_marks,
        "".join(_ACCENT_FOLDING_MAP),
        "".join(_ACCENT_FOLDING_MAP.values()),
    )
    word_tokens = regexp_extract_all(
        folded_text, lit(rf"([\p{{L}}&&[^{_UNSPACED_SCRIPTS}]]{{2,}})")
    )
    bigrams = regexp_extract_all(folded_text, lit(rf"(?=([{_UNSPACED_SCRIPTS}]{{2}}))"))
    return array_union(word_tokens, bigrams)
