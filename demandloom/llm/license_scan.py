"""Licence notice detection using a positional index of rare words, implemented with SQL functions only.

The index stores the positions of each template's highest-IDF words. Each occurrence of such a word in a document
votes for a template start position. Positions with two votes are verified: the surrounding window must contain the
template's key phrases and most of its bigrams. The index is a constant in the query plan, so no shuffle is needed.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    flatten,
    forall,
    get,
    greatest,
    inline,
    instr,
    left,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from demandloom.functions.binding import let
from demandloom.llm.expressions import constant, lower_ascii
from demandloom.llm.license_templates import TEMPLATES, LicenseTemplate

# Matches runs of digits, a-z and non-ASCII characters. Assumes A-Z has already been lower-cased.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_ANCHORS_PER_TEMPLATE = 3
_ENTRY_SCHEMA = """struct<label: string, text: string, length: int, slack: int, key_phrases: array<string>,
                   key_position: int, pairs: array<struct<phrase: string, weight: int>>, weight: int>"""


class LicenseIndex:
    """Positional index of anchor words: the rarest words of each template and the two rarest of each key phrase.

    A match must contain its key phrases, so it always gets two votes regardless of other edits.
    """

    def __init__(self, templates: Sequence[LicenseTemplate] = TEMPLATES) -> None:
        tokenized_templates = [_tokenize(template.text) for template in templates]
        doc_freq = Counter(word for words in tokenized_templates for word in set(words))
        self._idf = {
            word: math.log(1 + len(templates) / count)
            for word, count in doc_freq.items()
        }
        self._entries: list[dict] = []
        self.postings: dict[str, list[dict[str, int]]] = defaultdict(list)
        for template, words in zip(templates, tokenized_templates, strict=True):
            self._add(
                template.label,
                words,
                [_tokenize(phrase) for phrase in template.key_phrases] or [words],
            )

    def matches(self, words: Column, min_score: float) -> Column:
        """Return the `start`, `label`, `template` and `score` of every match in a word array, sorted by start."""
        entries = constant(self._entries, f"array<{_ENTRY_SCHEMA}>")
        scored = transform(
            self._agreed_places(words),
            lambda candidate: _verify_match(
                words, candidate.start, entries[candidate.template]
            ),
        )
        accepted = sort_array(F.filter(scored, lambda match: match.score >= min_score))
        return let(
            accepted,
            lambda ordered: F.filter(
                ordered, lambda match, i: _is_best_match_in_group(ordered, match, i)
            ),
        )

    def _agreed_places(self, words: Column) -> Column:
        """Return the (`template`, `start`) candidates with at least two anchors at their expected offsets."""
        postings = constant(
            self.postings, "map<string, array<struct<template: int, position: int>>>"
        )

        def get_votes(index: Column) -> Column:
            return transform(
                postings[words[index]],
                lambda posting: struct(
                    posting.template.alias("template"),
                    (index - posting.position).alias("start"),
                ),
            )

        anchor_positions = array_compact(
            transform(words, lambda word, i: when(word.isin(*self.postings), i))
        )
        votes = sort_array(flatten(transform(anchor_positions, get_votes)))
        return let(
            votes,
            lambda ordered: F.filter(
                ordered, lambda vote, i: _is_second_occurrence(ordered, vote, i)
            ),
        )

    def _add(self, label: str, words: list[str], key_phrases: list[list[str]]) -> None:
        if any(
            len(phrase) < 2
            or _join_with_padding(phrase) not in _join_with_padding(words)
            for phrase in key_phrases
        ):
            raise ValueError(
                f"Every key phrase of {label} must be two or more consecutive words of its text"
            )
        anchors = set(
            self._rarest(
                words, _ANCHORS_PER_TEMPLATE if words not in key_phrases else 0
            )
        )
        anchors.update(
            word for phrase in key_phrases for word in self._rarest(phrase, 2)
        )
        for position, word in enumerate(words):
            if word in anchors:
                self.postings[word].append(
                    {"template": len(self._entries), "position": position}
                )
        weights = {
            _join_with_padding(bigram): round(100 * sum(map(self._idf.get, bigram)))
            for bigram in pairwise(words)
        }
        self._entries.append(
            {
                "label": label,
                "text": " ".join(words),
                "length": len(words),
                "slack": 0 if words in key_phrases else 2 + len(words) // 5,
                "key_phrases": [_join_with_padding(phrase) for phrase in key_phrases],
                "key_position": _join_with_padding(words)
                .partition(_join_with_padding(key_phrases[0]))[0]
                .count(" "),
                "pairs": [
                    {"phrase": phrase, "weight": weight}
                    for phrase, weight in weights.items()
                ],
                "weight": sum(weights.values()),
            }
        )

    def _rarest(self, words: list[str], count: int) -> list[str]:
        """Return the `count` highest-IDF words. Ties go to longer words, which are less likely in ordinary prose."""
        return sorted(
            set(words), key=lambda word: (-self._idf[word], -len(word), word)
        )[:count]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.6,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan each full text and return `doc_id`, `n_words`, all `matches`, their sorted `labels` and the best `score`.

    Each match has a zero-based `start` word index, a `label`, the normalized `template` text, and a `score`: the
    IDF-weighted fraction of template bigrams found. Matching ignores ASCII case and punctuation, and matches may
    overlap. A null or empty text has no words and scores 0. Each input row produces one output row, including
    duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    index = LicenseIndex(templates)
    scan = let(
        regexp_extract_all(lower_ascii(text_column), lit(WORD), 0),
        lambda words: array(
            struct(
                size(words).cast("long").alias("n_words"),
                index.matches(words, min_score).alias("matches"),
            )
        ),
    )
    return docs.select(col(id_column).alias("doc_id"), inline(scan)).withColumns(
        {
            "labels": array_sort(array_distinct("matches.label")),
            "score": coalesce(array_max("matches.score"), lit(0.0)),
        }
    )


def _verify_match(words: Column, start: Column, entry: Column) -> Column:
    """Return the scored template match near `start`, or null if the window is missing a key phrase.

    The match start is derived from the first key phrase, so candidates shifted by inserted words give the same match.
    """
    window_start = greatest(start - entry.slack, lit(0))
    window = F.slice(
        words, window_start + 1, start + entry.length + entry.slack - window_start
    )

    def score_window(window_text: Column) -> Column:
        matched_bigrams = F.filter(
            entry.pairs, lambda bigram: window_text.contains(bigram.phrase)
        )
        key_offset = regexp_count(
            left(window_text, instr(window_text, entry.key_phrases[0]) - 1), lit(" ")
        )
        match = struct(
            greatest(window_start + key_offset - entry.key_position, lit(0))
            .cast("long")
            .alias("start"),
            entry.label.alias("label"),
            entry.text.alias("template"),
            (
                aggregate(
                    matched_bigrams, lit(0), lambda acc, bigram: acc + bigram.weight
                )
                / entry.weight
            ).alias("score"),
        )
        return when(
            forall(entry.key_phrases, lambda phrase: window_text.contains(phrase)),
            match,
        )

    return let(concat(lit(" "), array_join(window, " "), lit(" ")), score_window)


def _is_second_occurrence(
    sorted_values: Column, value: Column, index: Column
) -> Column:
    return value.eqNullSafe(get(sorted_values, index - 1)) & ~value.eqNullSafe(
        get(sorted_values, index - 2)
    )


def _is_best_match_in_group(
    sorted_matches: Column, match: Column, index: Column
) -> Column:
    next_match = get(sorted_matches, index + 1)
    return ~(
        match.start.eqNullSafe(next_match.start)
        & match.template.eqNullSafe(next_match.template)
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD, text.encode().lower().decode())


def _join_with_padding(words: Sequence[str]) -> str:
    return f" {' '.join(words)} "
