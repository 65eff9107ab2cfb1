"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text, using a suffix automaton
that takes one transition per byte. Each phrase is encoded as a position in the reference, so the phrase count times
the logarithm of the number of positions estimates the cross entropy. A letter missing from the reference is encoded
as a literal, costing the bits of its code point. The predicted language is the one that needs the fewest bits.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.ragged import RaggedArray
from shelfwatch.llm.workers import clean_text, map_texts
from shelfwatch.operators.relational import aggregate

UNDETERMINED = "und"

# A text counts as fluent if its bits per byte in the predicted language are at most this multiple of the baseline.
FLUENCY_MARGIN = 1.1

# Parsing is vectorised across texts, one chunk at a time, while enough texts remain to amortise NumPy's call overhead.
_LANE_BYTES, _SIDE_BY_SIDE = 256, 48

# Documents are hashed into this many buckets per language, and one from each bucket is a candidate for the sample.
_SLOTS = 256

# Neither byte occurs in the output of ``normalize_letters``.
_PADDING, _FOREIGN = 0, 0xFF
_SPACE = 32
_LETTER_OR_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)
# Code point width in bits, indexed by UTF-8 lead byte.
_CODE_POINT_BITS = np.repeat([7, 11, 16, 21], np.diff([0, 0xC0, 0xE0, 0xF0, 0x100]))


@dataclass(frozen=True)
class ReferenceLimits:
    """Sampling limits: each language uses as many whole documents as fit in ``bytes_per_language``, but at least one.

    This also bounds the size of its automaton, which has fewer than two states per byte.
    """

    bytes_per_language: int = 2**15
    seed: int = 0


def normalize_letters(texts: pa.Array) -> RaggedArray:
    """Return lower-cased UTF-8 bytes, collapsing runs of ASCII non-letters to one space and dropping leading runs."""
    text_bytes = RaggedArray.from_strings(pc.utf8_lower(texts))
    symbols = _LETTER_OR_SPACE[text_bytes.values]
    follows_letter = np.concatenate([[False], symbols != _SPACE])
    follows_letter[text_bytes.offsets] = False
    keep_mask = (symbols != _SPACE) | follows_letter[:-1]
    return RaggedArray(
        symbols[keep_mask],
        text_bytes.offsets
        - np.flatnonzero(~keep_mask).searchsorted(text_bytes.offsets),
    )


def _wide_letters(text_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the non-ASCII bytes and the code point that each belongs to."""
    positions = np.flatnonzero(text_bytes > 127)
    code_points = np.frombuffer(
        text_bytes[positions].tobytes().decode().encode("utf-32-le"), np.int32
    )
    return positions, code_points[np.cumsum(text_bytes[positions] >= 0xC0) - 1]


def build_suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Return each state's transitions in the suffix automaton of ``text``. Paths from state 0 are its substrings."""
    transitions = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        depths.append(depths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = next_state = transitions[state][symbol]
        if depths[next_state] > depths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[next_state]))
            suffix_links.append(suffix_links[next_state])
            depths.append(depths[state] + 1)
            suffix_links[last] = suffix_links[next_state] = clone
            while state >= 0 and transitions[state][symbol] == next_state:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


class CrossParser:
    """A reference's suffix automaton, stored as a transition table in which a missing transition starts a new phrase.

    There is one column per distinct reference byte, one for any other byte, and one for padding. The first rows, one
    per column, represent a phrase that has just started with that byte, so counting visits to them counts phrases.
    The next row has no transitions of its own and serves as the start state and the target of padding. The remaining
    rows are the automaton's states. Entries are row offsets into the flattened table.
    """

    def __init__(self, reference: np.ndarray) -> None:
        # Without a minimum cost, a tiny reference would encode its few letters more cheaply than any real language.
        self.bits_per_phrase = np.log2(len(reference) + 256)
        self._wide_letters = np.unique(_wide_letters(reference)[1])
        alphabet, symbols = np.unique(reference, return_inverse=True)
        width = len(alphabet) + 2
        self._columns = np.full(256, width - 2, np.uint8)
        self._columns[alphabet], self._columns[_PADDING] = (
            np.arange(len(alphabet)),
            width - 1,
        )

        transitions = build_suffix_automaton(symbols.tolist())
        root = width + 1
        table = np.tile(
            np.append(np.arange(width - 1), width).astype(np.int32),
            (root + len(transitions), 1),
        )
        for state, targets in enumerate(transitions):
            for symbol, target in targets.items():
                table[root + state, symbol] = root + target
        table[: len(alphabet)] = table[table[root, : len(alphabet)]]
        table *= width
        self._table = table.ravel()
        self._start = width * width

    def _phrases_of_one(self, state: int, columns: np.ndarray) -> int:
        table = memoryview(self._table)
        start = self._start
        count = 0
        for column in columns.tobytes():
            if (state := table[state + column]) < start:
                count += 1
        return count

    def phrases(self, texts: RaggedArray) -> np.ndarray:
        """Count the phrases in each text. State carries over between chunks, so chunking never splits a phrase."""
        columns = RaggedArray(self._columns.take(texts.values), texts.offsets)
        states = np.full(len(texts), self._start, np.int32)
        counts = np.zeros(len(texts), np.int64)
        offset = 0
        while len(rows := np.flatnonzero(texts.lengths > offset)) >= _SIDE_BY_SIDE:
            chunks = columns.windows(
                rows, np.full(len(rows), offset), _LANE_BYTES, self._columns[_PADDING]
            )
            visited = np.ascontiguousarray(chunks.T, np.int32)
            current_states = states[rows]
            for step in visited:
                current_states = self._table.take(
                    current_states + step, out=step, mode="clip"
                )
            states[rows], offset = current_states, offset + _LANE_BYTES
            counts[rows] += (visited < self._start).sum(axis=0)
        for row in rows:
            remainder = columns.values[
                texts.offsets[row] + offset : texts.offsets[row + 1]
            ]
            counts[row] += self._phrases_of_one(int(states[row]), remainder)
        return counts

    def bits(self, texts: RaggedArray) -> np.ndarray:
        """Return the encoding cost in bits of each text, given the output of ``normalize_letters``."""
        positions, code_points = _wide_letters(texts.values)
        unseen_positions = positions[~np.isin(code_points, self._wide_letters)]
        symbols = texts.values.copy()
        lead_positions = unseen_positions[symbols[unseen_positions] >= 0xC0]
        symbols[unseen_positions], symbols[lead_positions] = _PADDING, _FOREIGN
        literals = RaggedArray(
            texts.values[lead_positions], lead_positions.searchsorted(texts.offsets)
        )
        phrase_counts = (
            self.phrases(RaggedArray(symbols, texts.offsets)) - literals.lengths
        )
        return phrase_counts * self.bits_per_phrase + literals.sums(
            _CODE_POINT_BITS[literals.values]
        )


def _usual_bits(reference: np.ndarray) -> float:
    """Estimate a language's baseline bits per byte by training on half of its reference and scoring the other half."""
    text = reference.tobytes().decode()
    train, holdout = (
        normalize_letters(pa.array([half]))
        for half in (text[: len(text) // 2], text[len(text) // 2 :])
    )
    return CrossParser(train.values).bits(holdout)[0] / max(len(holdout.values), 1)


class LanguageModel:
    """A language classifier with one cross-parser per language."""

    def __init__(self, references: Mapping[str, np.ndarray]) -> None:
        self.languages = sorted(references)
        self._parsers = [
            CrossParser(references[language]) for language in self.languages
        ]
        self._usual_bits = np.array(
            [_usual_bits(references[language]) for language in self.languages]
        )

    def _bits(self, normalized: RaggedArray) -> np.ndarray:
        return np.array([parser.bits(normalized) for parser in self._parsers])

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Return encoding costs in bits, with one row per language and one column per text."""
        return self._bits(normalize_letters(texts))

    def _judged(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted language index, confidence score and fluency flag for each text."""
        language_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        is_fluent = np.zeros(len(texts), bool)
        if self.languages:
            normalized = normalize_letters(texts)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            bits = self._bits(normalized)[:, has_letter]
            min_bits = bits.min(axis=0)
            best_ids = bits.argmin(axis=0)
            language_ids[has_letter] = best_ids
            # The noise in a phrase count is roughly its square root, so scale the margins accordingly.
            scores[has_letter] = 1 / np.exp((min_bits - bits) / np.sqrt(min_bits)).sum(
                axis=0
            )
            is_fluent[has_letter] = (
                min_bits
                <= FLUENCY_MARGIN
                * self._usual_bits[best_ids]
                * normalized.lengths[has_letter]
            )
        return language_ids, scores, is_fluent

    def predictions(self, texts: pa.Array) -> pa.Array:
        """Return a (lang_pred, score) struct for each text."""
        language_ids, scores, _ = self._judged(texts)
        labels = pa.array([*self.languages, UNDETERMINED]).take(language_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    def accepts(self, texts: pa.Array, min_score: float) -> pa.Array:
        """Return whether each text scores at least ``min_score`` or is fluent in its predicted language."""
        _, scores, is_fluent = self._judged(texts)
        return pa.array((scores >= min_score) | is_fluent)


def sample_references(
    documents: DataFrame, limits: ReferenceLimits = ReferenceLimits()
) -> dict[str, str]:
    """For each non-null ``lang``, concatenate a deterministic sample of its whole texts that contain a letter.

    Longer documents are less likely to be sampled, so the byte budget covers many documents and none dominates.
    """
    texts = documents.filter("lang IS NOT NULL").select(
        "lang", clean_text("text").alias("text")
    )
    # Hash the text itself so that duplicate documents count only once.
    hashed = texts.filter(texts.text.rlike(r"\p{L}")).selectExpr(
        "*", f"xxhash64(text, {limits.seed}) AS draw"
    )
    # Pick one document per bucket instead of ranking them all, so no single task has to process a whole large language.
    bucketed = hashed.selectExpr("*", f"pmod(draw, {_SLOTS}) AS slot")
    candidates = aggregate(
        bucketed, ["lang", "slot"], text="min(struct(draw, text)).text"
    )
    window_spec = (
        "OVER (PARTITION BY lang ORDER BY (slot + 1) * octet_length(text), slot)"
    )
    with_running_bytes = candidates.selectExpr(
        "*", f"sum(octet_length(text)) {window_spec} AS spent"
    )
    sample = with_running_bytes.filter(
        f"spent <= {limits.bytes_per_language} OR spent = octet_length(text)"
    )
    concat_expr = "array_join(array_sort(collect_list(struct(slot, text))).text, ' ')"
    return dict(aggregate(sample, ["lang"], text=concat_expr).collect())


def fit_language_model(
    documents: DataFrame, limits: ReferenceLimits = ReferenceLimits()
) -> LanguageModel:
    """Fit a language model on the reference texts from ``sample_references``."""
    references = sample_references(documents, limits)
    return LanguageModel(
        {
            language: normalize_letters(pa.array([text])).values
            for language, text in references.items()
        }
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, lang_pred, score) for each full ``text``. The score approaches 1 as the winning margin grows.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the first language in code point order. There is one output row per input row, including duplicates and
    rows with a null id, so empty input gives empty output. Other columns are ignored, and no shuffle is needed.
    """
    prediction = map_texts(
        documents.sparkSession,
        model.predictions,
        "text",
        "lang_pred string, score double",
    )
    return documents.select("doc_id", prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_confidence(
    documents: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Keep rows, with all their columns, that score at least ``min_score`` (above 0) or pass the fluency check.

    The fluency check keeps texts whose score is low because regional variants of their language nearly tie. If the
    model has no languages, only texts without any letters are dropped.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    accepts = partial(model.accepts, min_score=min_score)
    return documents.filter(
        map_texts(documents.sparkSession, accepts, "text", "boolean")
    )
