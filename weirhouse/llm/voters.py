"""Cheap, noisy labelling functions (voters) for toxic text. Each one either fires or abstains."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirhouse.llm.arrays import lookup_indices
from weirhouse.llm.terms import FORM_MASK, TERM_BYTES, TermBatch, extract_terms

# Abusive English words, by category.
LEXICONS = {
    "insult": """idiot idiots moron morons imbecile cretin dimwit halfwit loser losers clown jerk scum scumbag
        vermin lowlife freak""",
    "contempt": "stupid dumb idiotic moronic brainless pathetic worthless disgusting vile repulsive trash filth",
    "profanity": "fuck fucking fucker motherfucker shit bullshit asshole bitch bastard dickhead prick wanker",
}
# RE2 patterns for abusive English phrases and writing styles.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:idiot|moron|loser|stupid|dumb|pathetic|ugly)",
    "dismissal": r"(?i)\b(?:shut up|go to hell|drop dead|screw you|nobody likes you|waste of (?:space|air))\b",
    "threat": r"(?i)\b(?:(?:kill|hurt|punch|strangle) you(?:rself)?|you (?:should|deserve to) die)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole|1d[i1][o0]t)\b",
    "shouting": r"(?:[A-Z]{2,}!* ){3}[A-Z]{2,}!!",
}
# The "dense" voter fires when more than this fraction of a text's words match a lexicon.
DENSITY_THRESHOLD = 0.01


class VoterEnsemble:
    """One voter per lexicon and per pattern, plus two for the count and density of lexicon matches.

    Args:
        lexicons: whitespace-separated lowercase words, keyed by voter name.
        patterns: regular expressions, keyed by voter name.
        learned_terms: terms from labelled texts. Whole words and each stem length form separate lexicons.
    """

    def __init__(
        self,
        lexicons: Mapping[str, str],
        patterns: Mapping[str, str],
        learned_terms: np.ndarray,
    ):
        voter_terms = {
            name: extract_terms(words.split())[:, 0] for name, words in lexicons.items()
        }
        for form, size in enumerate(TERM_BYTES):
            voter_terms[f"learned_stems_{size}" if size else "learned_words"] = (
                learned_terms[learned_terms & FORM_MASK == form]
            )
        self.names = [*voter_terms, "repeated", "dense", *patterns]
        if len(self.names) > 63:
            raise ValueError("the votes of a text must fit 63 bits")
        self.patterns = list(patterns.values())
        self.terms = np.unique(np.concatenate(list(voter_terms.values())))
        masks = sum(
            np.isin(self.terms, terms).astype(np.int64) << bit
            for bit, terms in enumerate(voter_terms.values())
        )
        self._masks = np.append(masks, 0)

    def listed(self, batch: TermBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return, per text, a bitmask of matched lexicons and the count and fraction of matching words."""
        masks = np.bitwise_or.reduce(
            self._masks[lookup_indices(self.terms, batch.table)], axis=1
        )[batch.rows]
        hits = np.flatnonzero(masks)
        text_indices = batch.owners[hits]
        text_masks = np.zeros(len(batch.lengths), np.int64)
        np.bitwise_or.at(text_masks, text_indices, masks[hits])
        return text_masks, *(
            np.bincount(text_indices, weights[hits], len(text_masks))
            for weights in (batch.counts, batch.shares)
        )

    def vote(self, texts: pa.Array) -> pa.Array:
        """Return a bitmask for each text, with one bit per voter."""
        votes, match_counts, density = self.listed(TermBatch(texts))
        pattern_matches = (
            pc.match_substring_regex(texts, pattern).fill_null(False)
            for pattern in self.patterns
        )
        other_votes = [
            match_counts > 1,
            density > DENSITY_THRESHOLD,
            *(mask.to_numpy(zero_copy_only=False) for mask in pattern_matches),
        ]
        for bit, fired in enumerate(
            other_votes, start=len(self.names) - len(other_votes)
        ):
            votes |= fired.astype(np.int64) << bit
        return pa.array(votes)

    def unpack(self, votes: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a boolean matrix with one row per text and one column per voter."""
        return (votes[:, None] >> np.arange(len(self.names)) & 1).astype(bool)
