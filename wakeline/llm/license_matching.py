"""Match passages in a batch of texts against licence templates with one sparse matrix product.

Passages and templates are TF-IDF vectors of word unigrams and bigrams. The templates also act as a
prefilter: a sentence is a candidate (*cued*) if enough of its words form bigrams found in a template.
Each candidate is a passage, as is each run of consecutive candidates, within and across paragraphs.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wakeline.llm.arrays import (
    GOLDEN_GAMMA,
    TextBuffer,
    WordSpans,
    hash_windows,
    in_range,
    sizes_to_offsets,
    concat_ranges,
    slice_by_size,
    segment_sums,
)
from wakeline.llm.license_templates import PROPRIETARY, Template

CUED_PASSAGE_RATIO = 1 / 3
# In a licence file, only passages covering at least this fraction of the words are compared.
WHOLE_TEXT_RATIO = 2 / 3

_PASSAGE_BATCH_SIZE = 4096
# Types of boundary that can precede a word, from weakest to strongest.
_SENTENCE, _PARAGRAPH, _TEXT = 1, 2, 3

# Key phrase matching ignores these stop words and rejects negated grants ("not licensed under").
_STOP_WORDS = {b"a", b"the", b"terms", b"of", b"license", b"licence", b"version", b"v"}
_NEGATION_PATTERN = re.compile(
    rb" (?:no|not|nor|never|cannot|\w+n t)(?: \S+){0,4}? under(?= )"
)


class Match(NamedTuple):
    """A matched licence and the cosine similarity between the passage and its closest template."""

    license: str
    cosine: float


def _normalize_texts(texts: TextBuffer) -> TextBuffer:
    """Lowercase and replace punctuation with spaces. ``v2`` and ``2.0`` become ``2``; ``2.1`` stays."""
    data = texts.lowered().data
    is_digit = in_range(data, b"09")
    last_byte_indices = texts.offsets[texts.offsets > 0] - 1

    def followed_by(mask: np.ndarray) -> np.ndarray:
        shifted = np.roll(mask, -1)
        shifted[last_byte_indices] = False
        return shifted

    is_decimal_point = np.roll(
        is_digit & followed_by((data == ord(".")) & followed_by(is_digit)), 1
    )
    is_redundant_point = is_decimal_point & followed_by(
        (data == ord("0")) & ~followed_by(is_digit | is_decimal_point)
    )
    keep_mask = in_range(data, b"az") | is_digit | is_decimal_point | (data >= 0x80)
    keep_mask &= ~(
        is_redundant_point
        | np.roll(is_redundant_point, 1)
        | (data == ord("v")) & followed_by(is_digit)
    )
    # Typographic quotes, dashes and spaces are three-byte UTF-8 sequences starting with E2 80.
    punct_starts = np.flatnonzero((data == 0xE2) & followed_by(data == 0x80))
    keep_mask[
        concat_ranges(punct_starts, np.full(len(punct_starts), 3)).clip(
            max=len(data) - 1
        )
    ] = False
    return TextBuffer(np.where(keep_mask, data, np.uint8(ord(" "))), texts.offsets)


def _remove_stop_words(normalized: np.ndarray) -> bytes:
    """Remove stop words and negated grants, leaving a space on both sides of every word."""
    words = (word for word in normalized.tobytes().split() if word not in _STOP_WORDS)
    return _NEGATION_PATTERN.sub(b"", b" ".join([b"", *words, b""]))


def _normalize_strings(strings: Sequence[str]) -> TextBuffer:
    return _normalize_texts(TextBuffer.of(pa.array(strings, pa.string())))


def _term_frequencies(
    words: WordSpans, spans: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the span index, hash and sublinear frequency of each distinct term in each span."""
    span_ids, terms = [], []
    for ngram_size in (1, 2):
        counts = (spans[:, 1] - spans[:, 0] - ngram_size + 1).clip(min=0)
        span_ids.append(np.repeat(np.arange(len(spans)), counts))
        terms.append(
            hash_windows(words.hashes, ngram_size)[concat_ranges(spans[:, 0], counts)]
        )
    span_ids = np.concatenate(span_ids)
    terms = np.concatenate(terms)
    span_term_keys = terms + span_ids.astype(np.uint64) * GOLDEN_GAMMA
    _, first_indices, counts = np.unique(
        span_term_keys, return_index=True, return_counts=True
    )
    return span_ids[first_indices], terms[first_indices], 1 + np.log(counts)


def _classify_word_breaks(texts: TextBuffer, words: WordSpans) -> np.ndarray:
    """Return the boundary type (0 for none) before each word and after the last word."""

    def count_before_words(mask: np.ndarray) -> np.ndarray:
        next_word_indices = np.searchsorted(words.starts, np.flatnonzero(mask))
        return np.bincount(next_word_indices, minlength=len(words.starts) + 1)

    period_counts = count_before_words(
        (texts.data[:-1] == ord(".")) & (texts.data[1:] == ord(" "))
    )
    newline_counts = count_before_words(texts.data == ord("\n"))
    breaks = np.maximum(
        period_counts.clip(max=_SENTENCE), newline_counts.clip(max=_PARAGRAPH)
    )
    breaks[words.offsets] = _TEXT
    return breaks


def _full_text_spans(words: WordSpans) -> np.ndarray:
    return np.column_stack([words.offsets[:-1], words.offsets[1:]])


class TemplateIndex:
    """Inverted index of the templates' L2-normalized TF-IDF vectors.

    Inverse document frequency is computed over the templates, which upweights the terms that
    distinguish licences. A match must beat every other candidate licence by at least ``margin``.
    """

    def __init__(self, templates: Sequence[Template], margin: float = 0.0) -> None:
        if not templates:
            raise ValueError("There must be a template to compare with.")
        self._margin = margin
        self._licenses = [template.license for template in templates]
        self._min_cosines = np.array([template.min_cosine for template in templates])
        self._key_phrases = [
            [
                _remove_stop_words(_normalize_strings([phrase]).data)
                for phrase in template.key_phrases
            ]
            for template in templates
        ]
        words = _normalize_strings([template.wording for template in templates]).words()
        spans = _full_text_spans(words)
        self._terms, doc_frequencies = np.unique(
            _term_frequencies(words, spans)[1], return_counts=True
        )
        # The last entry represents all out-of-vocabulary terms.
        self._spread = np.append(doc_frequencies, 0)
        self._idf = 1 + np.log((1 + len(templates)) / (1 + self._spread))
        template_ids, term_ids, weights = self._unit_vectors(words, spans)
        term_order = np.argsort(term_ids)
        self._holders = template_ids[term_order]
        self._weights = weights[term_order]

    def _numbers(self, terms: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self._terms, terms) % len(self._terms)
        return np.where(self._terms[positions] == terms, positions, len(self._terms))

    def _unit_vectors(
        self, words: WordSpans, spans: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        span_ids, terms, frequencies = _term_frequencies(words, spans)
        term_ids = self._numbers(terms)
        weights = frequencies * self._idf[term_ids]
        return (
            span_ids,
            term_ids,
            weights / np.sqrt(np.bincount(span_ids, weights**2))[span_ids],
        )

    def _cosines(self, words: WordSpans, spans: np.ndarray) -> np.ndarray:
        span_ids, term_ids, weights = self._unit_vectors(words, spans)
        counts = self._spread[term_ids]
        n_templates = len(self._licenses)
        postings = concat_ranges(sizes_to_offsets(self._spread)[term_ids], counts)
        flat_indices = (
            np.repeat(span_ids, counts) * n_templates + self._holders[postings]
        )
        products = np.repeat(weights, counts) * self._weights[postings]
        dot_products = np.bincount(flat_indices, products, len(spans) * n_templates)
        return dot_products.reshape(-1, n_templates).round(9)

    def cosines(self, passages: Sequence[str]) -> np.ndarray:
        """Return the passage-by-template cosine similarity matrix, for debugging missed matches."""
        words = _normalize_strings(passages).words()
        return self._cosines(words, _full_text_spans(words))

    def _cued_spans(self, texts: TextBuffer, words: WordSpans) -> Iterator[np.ndarray]:
        """Yield the ``[start, end)`` word spans of candidate sentences and their consecutive runs."""
        is_known_bigram = np.zeros(len(words.hashes) + 1, bool)
        is_known_bigram[1:-1] = self._numbers(hash_windows(words.hashes, 2)) < len(
            self._terms
        )
        is_known_bigram[words.offsets] = False
        breaks = _classify_word_breaks(texts, words)
        bounds = np.flatnonzero(breaks)
        is_candidate = segment_sums(
            is_known_bigram[:-1] | is_known_bigram[1:], bounds
        ) >= CUED_PASSAGE_RATIO * np.diff(bounds)
        for break_level in (_SENTENCE, _PARAGRAPH, _TEXT):
            is_merged = np.zeros(len(bounds), bool)
            is_merged[1:-1] = (
                is_candidate[:-1]
                & is_candidate[1:]
                & (breaks[bounds[1:-1]] < break_level)
            )
            is_run_start = is_candidate & ~is_merged[:-1]
            is_run_end = is_candidate & ~is_merged[1:]
            yield np.column_stack([bounds[:-1][is_run_start], bounds[1:][is_run_end]])

    def _match(self, cosines: np.ndarray, normalized: np.ndarray) -> Match | None:
        """Return the best match for a passage, or None if there is none or it is ambiguous."""
        filtered_text = _remove_stop_words(normalized)
        scores = {}
        for template_id in np.flatnonzero(cosines >= self._min_cosines):
            if all(
                phrase in filtered_text for phrase in self._key_phrases[template_id]
            ):
                name = self._licenses[template_id]
                scores[name] = max(scores.get(name, 0.0), cosines[template_id].item())
        ranked = sorted(scores, key=lambda name: (-scores[name], name))
        if (
            not ranked
            or ranked[1:]
            and scores[ranked[0]] - scores[ranked[1]] < self._margin
        ):
            return None
        return Match(ranked[0], scores[ranked[0]])

    def _matches(
        self, texts: TextBuffer, is_license_file: np.ndarray
    ) -> Iterator[tuple[int, int, Match]]:
        """Yield ``(text index, word count, match)`` for each matching passage, in text order."""
        normalized = _normalize_texts(texts)
        words = normalized.words()
        spans = np.concatenate(
            [*self._cued_spans(texts, words), _full_text_spans(words)[is_license_file]]
        )
        spans = np.unique(spans[spans[:, 1] > spans[:, 0]], axis=0)
        text_ids = np.searchsorted(words.offsets, spans[:, 0], "right") - 1
        coverage = (spans[:, 1] - spans[:, 0]) / np.diff(words.offsets)[text_ids]
        is_eligible = ~is_license_file[text_ids] | (coverage >= WHOLE_TEXT_RATIO)
        spans = spans[is_eligible]
        text_ids = text_ids[is_eligible]

        for batch_slice in slice_by_size(
            np.arange(len(spans) + 1), _PASSAGE_BATCH_SIZE
        ):
            cosines = self._cosines(words, spans[batch_slice])
            for i in np.flatnonzero((cosines >= self._min_cosines).any(axis=1)):
                start, end = spans[batch_slice][i]
                end_byte = words.starts[end - 1] + words.lengths[end - 1]
                if match := self._match(
                    cosines[i], normalized.data[words.starts[start] : end_byte]
                ):
                    yield text_ids[batch_slice][i], end - start, match

    def identify(
        self, texts: TextBuffer, is_license_file: np.ndarray
    ) -> list[Match | None]:
        """Return each text's declared licence, or None. ``is_license_file`` has one flag per text."""

        def sort_key(candidate: tuple[int, int, Match]) -> tuple:
            _, n_words, match = candidate
            return match.license == PROPRIETARY, -n_words, -match.cosine, match.license

        matches_by_text = groupby(
            self._matches(texts, is_license_file), lambda candidate: candidate[0]
        )
        best_matches = {
            text_id: min(candidates, key=sort_key)[2]
            for text_id, candidates in matches_by_text
        }
        return [best_matches.get(text_id) for text_id in range(len(texts))]
