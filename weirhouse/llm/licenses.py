"""Find license names and notices in documents.

A single suffix automaton is built from the words of all templates. Streaming a document through it
yields matching statistics: for each word, the longest sequence ending there that occurs in a
template. Long matches that appear in the same order in the document and a template are chained into
a span, which is reported if it meets the coverage threshold. The scan requires no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from weirhouse.llm.arrays import find_true_runs
from weirhouse.llm.corpus import apply_arrow_udf
from weirhouse.llm.license_texts import NOTICES, PHRASES
from weirhouse.llm.suffix_automaton import SuffixAutomaton
from weirhouse.llm.words import ASCII_SYMBOLS, TokenizedBatch, build_translation_table

TOKENIZATION = build_translation_table(ASCII_SYMBOLS, lower=True)
SPAN_TYPE = pa.struct(
    {
        "template": pa.int32(),
        "label": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "coverage": pa.float64(),
    }
)
SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "spans": pa.list_(SPAN_TYPE)})


class Match(NamedTuple):
    """A document range in which ``covered`` words match a template, ending at ``template_end``."""

    start: int
    end: int
    template_end: int
    covered: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = (*PHRASES, *NOTICES),
    min_match: int = 5,
    max_gap: int = 20,
    min_coverage: float = 0.4,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``spans`` for every row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each span
    has its template's index and ``label``, ``start`` and exclusive ``end`` word offsets, and its
    ``coverage`` of the template. Spans are sorted by start, then template, and may overlap.

    Null or empty texts have no words or spans. Texts are never truncated. Each input row produces
    one output row, even if its id is null or duplicated. Other columns are ignored.

    Args:
        templates: (label, text) pairs. Templates of up to ``min_match`` words must match in full.
        min_match: minimum number of consecutive words in a match.
        max_gap: maximum number of words inserted or deleted between two matches in a span.
        min_coverage: minimum fraction of the template's words that a span must match.
    """
    scanner = _LicenseScanner(templates, min_match, max_gap, min_coverage)
    return docs.select(
        "doc_id", apply_arrow_udf(scanner.scan, SCAN_RESULT_TYPE, "text").alias("scan")
    ).select("doc_id", "scan.*")


def chain_matches(matches: Sequence[Match], max_gap: int) -> list[Match]:
    """Greedily chain one template's matches, appending each to the open chain that maximizes coverage."""
    closed_chains: list[Match] = []
    open_chains: list[Match] = []
    for match in sorted(matches):
        closed_chains += [
            chain for chain in open_chains if match.start - chain.end > max_gap
        ]
        open_chains = [
            chain for chain in open_chains if match.start - chain.end <= max_gap
        ]
        best, predecessor = match, None
        for chain in open_chains:
            advance = match.template_end - chain.template_end
            gain = min(match.covered, match.end - chain.end, advance)
            if (
                gain > 0
                and advance - match.covered <= max_gap
                and chain.covered + gain > best.covered
            ):
                best, predecessor = (
                    match._replace(start=chain.start, covered=chain.covered + gain),
                    chain,
                )
        open_chains = [
            *(chain for chain in open_chains if chain is not predecessor),
            best,
        ]
    return closed_chains + open_chains


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        words = TokenizedBatch([text for _, text in templates], TOKENIZATION)
        if not templates or min(min_match, words.counts.min()) < 2:
            raise ValueError("every template and every match needs at least two words")
        encoded = words.strings().dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary
        self.automaton = SuffixAutomaton(
            [part.tolist() for part in np.split(token_ids, words.bounds[1:-1])]
        )
        self.known_pairs = np.unique(self._pairs(token_ids)[words.room[:-1] > 1])
        self.labels = [label for label, _ in templates]
        self.sizes = words.counts.tolist()
        self.needed = [min(min_match, size) for size in self.sizes]
        self.max_gap = max_gap
        self.min_coverage = min_coverage

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = TokenizedBatch(texts, TOKENIZATION)
        token_ids = (
            pc.index_in(words.strings(), self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        # A match cannot cross a bigram that occurs in no template, so the automaton can
        # restart there and only needs to scan runs of known bigrams.
        starts, ends = find_true_runs(
            np.isin(self._pairs(token_ids), self.known_pairs) & (words.room[:-1] > 1)
        )
        text_indices = words.owners[starts]
        runs = np.column_stack(
            [text_indices, starts - words.bounds[text_indices], starts, ends + 1]
        )
        matches: dict[tuple[int, int], list[Match]] = defaultdict(list)
        for text_idx, offset, start, end in runs.tolist():
            for template_idx, match in self._matches(
                token_ids[start:end].tolist(), offset
            ):
                matches[text_idx, template_idx].append(match)
        spans: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (text_idx, template_idx), template_matches in matches.items():
            spans[text_idx] += self._spans(template_idx, template_matches)
        sorted_spans = [
            sorted(text_spans, key=lambda span: (span[2], span[0]))
            for text_spans in spans
        ]
        return pa.StructArray.from_arrays(
            [words.counts, pa.array(sorted_spans, pa.list_(SPAN_TYPE))],
            type=SCAN_RESULT_TYPE,
        )

    def _pairs(self, token_ids: np.ndarray) -> np.ndarray:
        return (
            token_ids[:-1].astype(np.int64) * (len(self.vocabulary) + 1) + token_ids[1:]
        )

    def _matches(
        self, token_ids: list[int], offset: int
    ) -> Iterator[tuple[int, Match]]:
        """Return the maximal matches in a run of tokens that meet the minimum match length."""
        longest: dict[tuple[int, int, int], Match] = {}
        min_length = min(self.needed)
        for end, (state, length) in enumerate(
            self.automaton.matching_statistics(token_ids), offset + 1
        ):
            for (template_idx, template_end), size in self.automaton.occurrences(
                state, length, min_length
            ).items():
                if size >= self.needed[template_idx]:
                    longest[template_idx, end - size, template_end - size] = Match(
                        end - size, end, template_end, size
                    )
        return (
            (template_idx, match) for (template_idx, _, _), match in longest.items()
        )

    def _spans(self, template_idx: int, matches: Sequence[Match]) -> Iterator[tuple]:
        for span in chain_matches(matches, self.max_gap):
            coverage = span.covered / self.sizes[template_idx]
            if coverage >= self.min_coverage:
                yield template_idx, self.labels[
                    template_idx
                ], span.start, span.end, coverage
