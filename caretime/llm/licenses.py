"""License notice detection using conditional compression.

The text around each cue word is compressed once without a dictionary, and once with each template
as a raw zstandard dictionary. A template that occurs in the text reduces the compressed size by
nearly its own length. The templates with the largest savings are then aligned with the text word
by word, and match only if there are few differences and none of them changes the meaning.
"""

import re
from collections.abc import Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from caretime.llm.batches import add_package_to_worker_path
from caretime.llm.frames import text_bytes
from caretime.llm.license_notices import NOTICES

CUES = ("copyright", "distribut", "licen", "permission", "released", "reserved")

# Words that negate a notice or change which license it names. Version numbers also change it.
_DISTINGUISHING_WORDS = set(
    """affero agpl all apache boost bsd eclipse gpl isc lesser lgpl mit mozilla nc nd never no
    noderivatives noderivs noncommercial not sa sharealike unlicense""".split()
)
_VERSION = re.compile(r"v?\d(\.\d+)*|cc0")
_WORD = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_FINDINGS_SCHEMA = (
    "array<struct<license: string, start: long, stop: long, saving: double, similarity: double, "
    "missing: array<string>, added: array<string>>>"
)
_MIN_SAVING = 0.3
_MAX_CANDIDATES = 16


class Finding(NamedTuple):
    """A notice at character offsets ``start`` to ``stop``, with its diff against the template."""

    license: str
    start: int
    stop: int
    saving: float
    similarity: float
    missing: list[str]
    added: list[str]


def with_license_findings(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    cues: Sequence[str] = CUES,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Add a ``findings`` array of every ``Finding`` in text order, empty for null text.

    ``notices`` holds (license, template text) pairs, and each template must contain one of the
    ``cues``. Matching ignores case, punctuation and line breaks. Rows are scanned independently,
    without a shuffle, and only texts containing a cue are sent from the JVM to Python.
    """
    notices, cues = tuple(notices), "(?i)" + "|".join(map(re.escape, cues))
    if without_cue := [
        notice_text for _, notice_text in notices if not re.search(cues, notice_text)
    ]:
        raise ValueError(f"No cue leads to the notice {without_cue[0]!r}.")
    add_package_to_worker_path(docs.sparkSession)
    result_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    @arrow_udf(_FINDINGS_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        scanner = _get_scanner(notices, cues, min_similarity)
        decoded = ((text.as_py() or b"").decode(errors="replace") for text in texts)
        return pa.array(list(map(scanner.scan, decoded)), result_type)

    return docs.withColumn(
        "findings", scan(when(col("text").rlike(cues), text_bytes()))
    )


class _Template:
    def __init__(self, license_id: str, notice_text: str):
        self.license = license_id
        self.words = [_normalize_word(word) for word in _WORD.findall(notice_text)]
        self.text = f" {' '.join(self.words)} ".encode()
        raw_dict = zstandard.ZstdCompressionDict(
            self.text, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self.compressor = _create_compressor(dict_data=raw_dict)

    def __len__(self) -> int:
        return len(self.words)

    def block_around(self, word_idx: int) -> slice:
        """Return the slice of words that a notice containing ``word_idx`` could span."""
        radius = len(self) + _max_added_words(len(self))
        return slice(max(word_idx - radius, 0), word_idx + radius)


class _Scanner:
    def __init__(
        self, notices: tuple[tuple[str, str], ...], cues: str, min_similarity: float
    ):
        self._templates = sorted((_Template(*notice) for notice in notices), key=len)
        self._cues = re.compile(cues)
        self._min_similarity = min_similarity
        self._plain = _create_compressor()
        # The search radius is twice the longest notice, to allow for comment markers and indents.
        self._reach = 2 * max(
            (len(notice_text) for _, notice_text in notices), default=0
        )

    def scan(self, text: str) -> list[Finding]:
        findings: list[Finding] = []
        for cue in self._cues.finditer(text):
            prev_stop = findings[-1].stop if findings else 0
            if cue.start() >= prev_stop:
                bounds = (
                    max(cue.start() - self._reach, prev_stop),
                    cue.end() + self._reach,
                )
                findings += self._confirmed(
                    list(_WORD.finditer(text, *bounds)), cue.start()
                )
        return findings

    def _confirmed(
        self, word_matches: list[re.Match], cue_offset: int
    ) -> list[Finding]:
        """Return the best-matching notice that contains the cue, or an empty list if none does."""
        words = [_normalize_word(word[0]) for word in word_matches]
        cue_idx = sum(word.end() <= cue_offset for word in word_matches)
        confirmed = [
            (alignment, template.license, saving)
            for saving, template in self._winners(words, cue_idx)
            if (
                alignment := _align(
                    template.words, words, template.block_around(cue_idx)
                )
            )
            and alignment.first <= cue_idx < alignment.last
            and alignment.similarity >= self._min_similarity
        ]
        if not confirmed:
            return []
        best, license_id, saving = max(
            confirmed, key=lambda candidate: candidate[0].merit
        )
        span = word_matches[best.first].start(), word_matches[best.last - 1].end()
        return [
            Finding(
                license_id, *span, saving, best.similarity, best.missing, best.added
            )
        ]

    def _winners(self, words: list[str], cue_idx: int) -> list[tuple[float, _Template]]:
        """Return the top (saving ratio, template) pairs, ranked by saved minus unsaved bytes."""
        savings = []
        for _, templates in groupby(self._templates, key=len):
            templates = list(templates)
            block = _encode_padded_words(words[templates[0].block_around(cue_idx)])
            baseline_size = len(self._plain.compress(block))
            for template in templates:
                saved_bytes = baseline_size - len(template.compressor.compress(block))
                savings.append((saved_bytes / len(template.text), template))
        ranked = sorted(
            savings, key=lambda pair: (1 - 2 * pair[0]) * len(pair[1].text)
        )[:_MAX_CANDIDATES]
        return [
            (saving, template) for saving, template in ranked if saving >= _MIN_SAVING
        ]


class _Alignment(NamedTuple):
    first: int
    last: int
    n_shared: int
    missing: list[str]
    added: list[str]

    @property
    def similarity(self) -> float:
        return (
            2
            * self.n_shared
            / (2 * self.n_shared + len(self.missing) + len(self.added))
        )

    @property
    def merit(self) -> int:
        return self.n_shared - len(self.missing) - len(self.added)


def _align(template: list[str], words: list[str], window: slice) -> _Alignment | None:
    """Align the template around ``window``; return None if absent or the meaning differs."""
    longest = SequenceMatcher(
        None, words[window], template, autojunk=False
    ).find_longest_match()
    expected_start = window.start + longest.a - longest.b
    margin = _max_added_words(len(template))
    start = max(expected_start - margin, 0)
    context = words[start : expected_start + len(template) + margin]
    blocks = SequenceMatcher(
        None, context, template, autojunk=False
    ).get_matching_blocks()
    text_indices = {
        start + block.a + offset for block in blocks for offset in range(block.size)
    }
    template_indices = {
        block.b + offset for block in blocks for offset in range(block.size)
    }
    if not text_indices:
        return None
    first = min(text_indices)
    last = max(text_indices) + 1
    missing = [word for idx, word in enumerate(template) if idx not in template_indices]
    added = [words[idx] for idx in range(first, last) if idx not in text_indices]
    is_negated = {"never", "not"}.intersection(
        words[max(first - min(template_indices) - 2, 0) : first]
    )
    lacks_version = any(map(_VERSION.fullmatch, missing))
    if (
        is_negated
        or lacks_version
        or _DISTINGUISHING_WORDS.intersection(missing + added)
    ):
        return None
    return _Alignment(first, last, len(text_indices), missing, added)


def _max_added_words(n_words: int) -> int:
    """Return the number of inserted words to allow for in a template of ``n_words`` words."""
    return n_words // 4 + 3


def _normalize_word(word: str) -> str:
    return word.lower().replace("licenc", "licens")


def _encode_padded_words(words: list[str]) -> bytes:
    """Encode words with trailing padding, as zstandard skips matches in a block's last bytes."""
    return f" {' '.join(words)}{' ' * 32}".encode()


def _create_compressor(**options) -> zstandard.ZstdCompressor:
    """Create a compressor that stores literals raw, so letter frequencies don't skew savings."""
    match_only_params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=4,
        hash_log=12,
        window_log=16,
    )
    return zstandard.ZstdCompressor(compression_params=match_only_params, **options)


@lru_cache(maxsize=1)
def _get_scanner(
    notices: tuple[tuple[str, str], ...], cues: str, min_similarity: float
) -> _Scanner:
    return _Scanner(notices, cues, min_similarity)
