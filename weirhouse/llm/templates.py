"""Convert texts to templates by replacing numbers, names, units and pronouns with typed placeholders.

A word's slot type does not depend on context, so a question has the same template wherever it is quoted.
"""

from __future__ import annotations

from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirhouse.llm.arrays import changes, counts_to_offsets
from weirhouse.llm.words import (
    ASCII_SYMBOLS,
    TokenizedBatch,
    hash_ngrams,
    build_translation_table,
    replace_non_ascii_symbols,
)

TOKENIZATION = build_translation_table(ASCII_SYMBOLS)

# English number words, units of measure and personal pronouns.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred
    thousand million billion dozen""".split()
UNITS = """mm cm km kg mg ml lb lbs oz ft mph kph meter meters metre metres centimeter centimeters kilometer
    kilometers kilometre kilometres inch inches foot feet yard yards mile miles gram grams kilogram kilograms
    ounce ounces pound pounds ton tons liter liters litre litres gallon gallons cup cups second seconds
    minute minutes hour hours day days week weeks month months year years dollar dollars cent cents euro
    euros percent degree degrees""".split()
PRONOUNS = "he she him her his hers himself herself".split()
# English words that are capitalised only because they start a sentence, and so are not names.
SENTENCE_STARTERS = """a an the this that these those there it its they their we you i if how what which who when where
    why in on at of to for from by with as and but or so then after before each every all some is are was
    were do does did can find calculate suppose given""".split()


class SlotType(IntEnum):
    LITERAL = 0
    NUMBER = 1
    UNIT = 2
    PRONOUN = 3
    NAME = 4


class TokenBatch(NamedTuple):
    """Literal or template tokens for a batch of texts. Adjacent placeholders of the same type form one token.

    Attributes:
        symbols: the hash of a literal word, or the type of a slot.
        values: the hash of a slot's value; zero for literals and pronouns.
        owners, positions: the index of the token's text and the token's position within it.
        room: the number of tokens remaining in the text, including this one.
        starts, ends: the token's word offsets within its text, with the end exclusive.
    """

    symbols: np.ndarray
    values: np.ndarray
    owners: np.ndarray
    positions: np.ndarray
    room: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def window_hashes(self, width: int) -> np.ndarray:
        return hash_ngrams(self.symbols, self.room, width)


def tokenize_literal_and_template(texts: pa.Array) -> tuple[TokenBatch, TokenBatch]:
    """Tokenize texts both as lowercase words and as templates, ignoring punctuation and whitespace."""
    words = TokenizedBatch(replace_non_ascii_symbols(texts), TOKENIZATION)
    encoded = words.strings().dictionary_encode()
    lowercase_words = pc.utf8_lower(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    hashes = TokenizedBatch(lowercase_words, TOKENIZATION).hashes()[codes]
    slot_types = _classify_slots(encoded.dictionary, lowercase_words)[codes]
    word_positions = np.repeat(words.counts, words.counts) - words.room
    literal = TokenBatch(
        hashes,
        np.zeros_like(hashes),
        words.owners,
        word_positions,
        words.room,
        word_positions,
        word_positions + 1,
    )

    token_starts = np.flatnonzero(
        (slot_types == SlotType.LITERAL) | changes(slot_types, words.owners)
    )
    slot_types = slot_types[token_starts]
    text_indices = words.owners[token_starts]
    token_lengths = np.diff(token_starts, append=len(words))
    token_hashes = np.diff(
        np.cumsum(hashes)[token_starts + token_lengths - 1], prepend=np.uint64(0)
    )
    offsets = counts_to_offsets(np.bincount(text_indices))
    token_indices = np.arange(len(token_starts))
    template = TokenBatch(
        symbols=np.where(slot_types == SlotType.LITERAL, token_hashes, slot_types),
        values=token_hashes
        * ((slot_types != SlotType.LITERAL) & (slot_types != SlotType.PRONOUN)),
        owners=text_indices,
        positions=token_indices - offsets[text_indices],
        room=offsets[text_indices + 1] - token_indices,
        starts=word_positions[token_starts],
        ends=word_positions[token_starts] + token_lengths,
    )
    return literal, template


def _classify_slots(words: pa.Array, lowercase_words: pa.Array) -> np.ndarray:
    def is_in(vocabulary: list[str]) -> pa.Array:
        return pc.is_in(lowercase_words, pa.array(vocabulary, lowercase_words.type))

    conditions = {
        SlotType.NUMBER: pc.or_(
            pc.utf8_is_decimal(pc.utf8_slice_codeunits(words, 0, 1)),
            is_in(NUMBER_WORDS),
        ),
        SlotType.UNIT: is_in(UNITS),
        SlotType.PRONOUN: is_in(PRONOUNS),
        SlotType.NAME: pc.and_not(pc.utf8_is_title(words), is_in(SENTENCE_STARTERS)),
    }
    masks = [
        condition.to_numpy(zero_copy_only=False) for condition in conditions.values()
    ]
    return np.select(masks, list(conditions), SlotType.LITERAL).astype(np.uint8)
