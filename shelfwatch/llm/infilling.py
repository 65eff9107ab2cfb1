"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), used to train models for infilling.

Each text is split into a prefix, middle and suffix, and the middle is moved to the end, with a sentinel before each
part. Splits fall on unit (token or character) boundaries, but the units are never materialised. Instead, one wavelet
matrix indexes the character classes of a batch of texts. Summing the ranks of the classes that start a unit gives the
number of boundaries before any position, and a binary search on that sum finds both split points.
"""

from __future__ import annotations

import itertools
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import sql
from shelfwatch.llm.ragged import RaggedArray
from shelfwatch.llm.wavelet import WaveletMatrix
from shelfwatch.llm.workers import clean_text, map_blocks

# A character's class is stored at its first byte. Only A-Z and a-z count as letters.
CLASSES = OTHER, FIRST_LETTER, LATER_LETTER, LATER_BYTE = range(4)

# The classes that start each kind of unit. A token is a run of letters or any other single character.
UNITS = {
    "token": (OTHER, FIRST_LETTER),
    "character": (OTHER, FIRST_LETTER, LATER_LETTER),
}

# The order of the parts in each format other than ``plain``.
FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}


@dataclass(frozen=True)
class Sentinels:
    """Markers for the three parts. Overlaps, including self-overlap, could cause false matches at part boundaries."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        suffixes = tuple(
            marker[start:] for marker in markers for start in range(1, len(marker))
        )
        if any(
            marker in other or marker.startswith(suffixes)
            for marker, other in itertools.permutations(markers, 2)
        ):
            raise ValueError(
                f"these sentinels cannot be told apart in every text: {markers}"
            )


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: ``percent`` of documents are transformed, and ``spm_percent`` of those put the suffix first."""

    percent: int = 90
    spm_percent: int = 20
    unit: str = "token"
    sentinels: Sentinels = Sentinels()
    seed: int = 0


def character_classes(text_bytes: RaggedArray) -> np.ndarray:
    """Return the character class of every byte in a batch of UTF-8 texts."""
    is_letter = (text_bytes.values | 0x20) - np.uint8(ord("a")) < 26
    follows_letter = np.concatenate([[False], is_letter])
    follows_letter[text_bytes.offsets] = False
    classes = is_letter * np.where(
        follows_letter[:-1], np.uint8(LATER_LETTER), np.uint8(FIRST_LETTER)
    )
    classes[text_bytes.values >> 6 == 0b10] = LATER_BYTE
    return classes


def locate_cuts(
    texts: pa.Array,
    first_draws: pa.Array,
    second_draws: pa.Array,
    openers: tuple[int, ...],
) -> pa.Array:
    """Return (n, prefix_chars, middle_chars) structs. Each draw modulo n + 1 is the number of units before a split."""
    text_bytes = RaggedArray.from_strings(texts)
    class_index = WaveletMatrix(character_classes(text_bytes), len(CLASSES))
    starts = text_bytes.offsets[:-1]
    ends = text_bytes.offsets[1:]
    unit_counts = class_index.count(openers, starts, ends)
    units_before = np.sort(
        [draws.to_numpy() % (unit_counts + 1) for draws in (first_draws, second_draws)],
        axis=0,
    )
    first_cut, second_cut = (
        class_index.select(openers, starts, ends, rank) for rank in units_before
    )
    lengths = [
        class_index.count(UNITS["character"], *span)
        for span in ((starts, first_cut), (first_cut, second_cut))
    ]
    return pa.StructArray.from_arrays(
        [unit_counts, *lengths], ["n", "prefix_chars", "middle_chars"]
    )


def _sentinel_literals(sentinels: Sentinels) -> dict[str, str]:
    return {part: sql.literal(getattr(sentinels, part)) for part in FIM_FORMATS["psm"]}


def _output(sentinels: Sentinels) -> str:
    markers = _sentinel_literals(sentinels)
    parts = {
        "prefix": "substr(text, 1, int(prefix_chars))",
        "middle": "substr(text, int(prefix_chars) + 1, int(middle_chars))",
        "suffix": "substr(text, int(prefix_chars + middle_chars) + 1)",
    }
    concat_args = {
        form: ", ".join(f"{markers[part]}, {parts[part]}" for part in order)
        for form, order in FIM_FORMATS.items()
    }
    cases = " ".join(
        f"WHEN '{form}' THEN concat({args})" for form, args in concat_args.items()
    )
    return f"CASE form {cases} ELSE text END"


def fill_in_middle(
    documents: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM to each full ``text`` of ``n`` units, returning (doc_id, n, form, prefix_chars, middle_chars, output).

    The first four 32-bit words of the SHA-256 of ``<seed>:<doc_id>`` determine the two split points, whether the text
    is transformed, and its format. Reruns are therefore deterministic, and a new seed gives a new epoch. Equal split
    points give an empty middle. Lengths are in code points and are null for the ``plain`` format, which outputs the
    text unchanged. Texts that are null (treated as empty), empty or contain a sentinel stay plain. There is one output
    row per input row, so empty input gives empty output and duplicate rows get identical results. A null id is hashed
    as the empty string. Other columns are ignored, and no shuffle is needed.
    """
    digest_expr = (
        f"sha2(concat('{config.seed:d}:', nvl(string(doc_id), '')), 256) AS digest"
    )
    draws = [f"bigint(conv(substr(digest, {8 * i + 1}, 8), 16, 10))" for i in range(4)]
    texts = documents.select(
        "doc_id", clean_text("text").alias("text"), F.expr(digest_expr)
    )
    locate = partial(locate_cuts, openers=UNITS[config.unit])
    schema = "n long, prefix_chars long, middle_chars long"
    cuts = map_blocks(
        documents.sparkSession, locate, schema, F.col("text"), *map(F.expr, draws[:2])
    )

    has_sentinel = " OR ".join(
        f"contains(text, {marker})"
        for marker in _sentinel_literals(config.sentinels).values()
    )
    form_expr = f"""CASE WHEN text = '' OR {draws[2]} % 100 >= {config.percent} OR {has_sentinel} THEN 'plain'
                    WHEN {draws[3]} % 100 < {config.spm_percent} THEN 'spm' ELSE 'psm' END"""
    length_exprs = (
        f"IF(form = 'plain', NULL, cuts.{name}) AS {name}"
        for name in ("prefix_chars", "middle_chars")
    )
    return (
        texts.withColumns({"cuts": cuts, "form": F.expr(form_expr)})
        .selectExpr("doc_id", "cuts.n", "form", *length_exprs, "text")
        .selectExpr("* EXCEPT (text)", f"{_output(config.sentinels)} AS output")
    )


def restore_text(sentinels: Sentinels = Sentinels()) -> Column:
    """Return an expression that reconstructs the exact original text from the ``output`` and ``form`` columns."""
    markers, cases = _sentinel_literals(sentinels), []
    for form, (first, second, third) in FIM_FORMATS.items():
        parts = {
            first: f"substring_index(substr(output, length({markers[first]}) + 1), {markers[second]}, 1)",
            second: f"substring_index(substring_index(output, {markers[third]}, 1), {markers[second]}, -1)",
            third: f"substring_index(output, {markers[third]}, -1)",
        }
        cases.append(
            f"WHEN '{form}' THEN concat({parts['prefix']}, {parts['middle']}, {parts['suffix']})"
        )
    return F.expr(f"CASE form {' '.join(cases)} ELSE output END")
