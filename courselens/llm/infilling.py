"""Fill-in-the-middle (FIM) transformation (Bavarian et al., 2022) for training left-to-right models to infill.

Each text is split into prefix, middle and suffix at character, word or line boundaries, and the middle is moved to
the end, with a sentinel before each segment. Bytes are classified by boundary type, and a wavelet matrix over the
classes gives both the unit count of a text and, by binary search, the byte offset of any unit. The UDF returns only
the cut positions; slicing and reordering use native Spark expressions. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    make_valid_utf8,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from courselens.llm.corpus import wrap_rows, unwrap_rows, text_or_empty
from courselens.llm.ragged import RaggedArray
from courselens.llm.wavelet import WaveletMatrix

# A byte's class is the largest unit that starts at it. Each unit maps to the classes that count as its boundaries.
_NOTHING, _CHARACTER, _WORD, _LINE = range(4)
_UNIT_BOUNDARIES = {
    "character": (_CHARACTER, _WORD, _LINE),
    "word": (_WORD, _LINE),
    "line": (_LINE,),
}
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_CUT_FIELDS = ("n", "prefix_bytes", "middle_bytes", "prefix_chars", "middle_chars")
# Bytes of text that a task indexes per chunk.
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class InfillingConfig:
    """Configuration for the fill-in-the-middle transformation.

    Attributes:
        unit: 'character' (a code point), 'word' or 'line'. A word includes its trailing ASCII whitespace, and a
            line includes its line feed. Leading whitespace on a line counts as a separate word.
        percent: percentage of texts to transform.
        suffix_first_percent: percentage of transformed texts that use 'spm' (suffix, prefix, middle) instead of 'psm'.
        seed: combined with the document ID to derive all random choices, so task retries produce the same rows.
        sentinels: marker tokens placed before the prefix, the suffix and the middle.
    """

    unit: str = "character"
    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        if self.unit not in _UNIT_BOUNDARIES:
            raise ValueError(f"unit must be one of {', '.join(_UNIT_BOUNDARIES)}")
        has_nested = any(
            left in right for left, right in permutations(self.sentinels, 2)
        )
        pairs = product(self.sentinels, repeat=2)
        if has_nested or any(
            left.endswith(right[:size])
            for left, right in pairs
            for size in range(1, len(right))
        ):
            raise ValueError(
                "sentinels must not contain or overlap each other, or texts could not be restored"
            )


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add or replace ``n`` (unit count), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Both cuts are sampled uniformly from the n + 1 unit boundaries, so any segment may be empty. A text that is not
    sampled, is null or empty, or contains a sentinel passes through with form 'plain' and null segment lengths. Each
    row is transformed independently and in full. Identical rows get identical outputs, and all null IDs share the
    same random values. Invalid UTF-8 bytes become replacement characters.
    """
    digest = sha2(
        concat_ws("", lit(f"{config.seed}:"), col("doc_id").cast("string")), 256
    )
    wrapped_df = wrap_rows(docs, text=make_valid_utf8(text_or_empty()), digest=digest)
    text = col("text")
    cuts = col("cuts")
    form = col("form")
    cut_hash_a, cut_hash_b, sample_hash, form_hash = (
        conv(substring("digest", start, 8), 16, 10).cast("long")
        for start in (1, 9, 17, 25)
    )
    is_plain = (text == "") | (sample_hash % 100 >= config.percent)
    for sentinel in config.sentinels:
        is_plain |= text.contains(sentinel)
    sampled_form = (
        when(is_plain, "plain")
        .when(form_hash % 100 < config.suffix_first_percent, "spm")
        .otherwise("psm")
    )
    cuts_df = wrapped_df.withColumns(
        {
            "cuts": _compute_cuts(text, cut_hash_a, cut_hash_b, config.unit),
            "form": sampled_form,
        }
    )
    length_cols = {
        name: when(form != "plain", cuts[name])
        for name in ("prefix_chars", "middle_chars")
    }
    result_df = cuts_df.withColumns(
        {
            "n": cuts["n"],
            **length_cols,
            "output": _rearrange_text(text, cuts, form, config),
        }
    )
    return unwrap_rows(result_df, "n", "form", *length_cols, "output")


def restore_text(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from the ``output`` column of :func:`fill_in_middle`."""
    prefix_token, suffix_token, middle_token = config.sentinels

    def extract_between(start_token: str, end_token: str) -> Column:
        return substring_index(substring_index(output, end_token, 1), start_token, -1)

    middle = substring_index(output, middle_token, -1)
    return (
        when(
            form == "psm",
            concat(
                extract_between(prefix_token, suffix_token),
                middle,
                extract_between(suffix_token, middle_token),
            ),
        )
        .when(
            form == "spm",
            concat(
                extract_between(prefix_token, middle_token),
                middle,
                extract_between(suffix_token, prefix_token),
            ),
        )
        .otherwise(output)
    )


def _rearrange_text(
    text: Column, cuts: Column, form: Column, config: InfillingConfig
) -> Column:
    data = text.cast("binary")
    first_cut = cuts["prefix_bytes"]
    second_cut = cuts["prefix_bytes"] + cuts["middle_bytes"]
    segments = (
        substr(data, lit(1), first_cut),
        substr(data, second_cut + 1),
        substr(data, first_cut + 1, second_cut - first_cut),
    )
    prefix, suffix, middle = (
        concat(lit(sentinel), segment.cast("string"))
        for sentinel, segment in zip(config.sentinels, segments)
    )
    return (
        when(form == "psm", concat(prefix, suffix, middle))
        .when(form == "spm", concat(suffix, prefix, middle))
        .otherwise(text)
    )


def _compute_cuts(
    text: Column, cut_hash_a: Column, cut_hash_b: Column, unit: str
) -> Column:
    @arrow_udf(", ".join(f"{field} long" for field in _CUT_FIELDS))
    def locate_cuts_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, *hash_columns in batches:
            cut_hashes = np.stack([column.to_numpy() for column in hash_columns])
            for chunk in RaggedArray.of_bytes(texts).chunks(_CHUNK_BYTES):
                chunk_hashes, cut_hashes = np.split(cut_hashes, [len(chunk)], axis=1)
                yield pa.StructArray.from_arrays(
                    _locate_cuts(chunk, chunk_hashes, _UNIT_BOUNDARIES[unit]),
                    _CUT_FIELDS,
                )

    return locate_cuts_udf(text, cut_hash_a, cut_hash_b)


def _locate_cuts(
    texts: RaggedArray, cut_hashes: np.ndarray, boundaries: tuple[int, ...]
) -> list[np.ndarray]:
    """Compute the ``_CUT_FIELDS`` arrays for a chunk of texts, using a single index over their bytes."""
    index = WaveletMatrix(_classify_bytes(texts), levels=2)
    starts = texts.offsets[:-1]
    ends = texts.offsets[1:]
    unit_counts = index.count(boundaries, starts, ends)
    first_cut, second_cut = (
        index.locate(boundaries, starts, ends, rank)
        for rank in np.sort(cut_hashes % (unit_counts + 1), axis=0)
    )
    char_counts = [
        index.count(_UNIT_BOUNDARIES["character"], *span)
        for span in ((starts, first_cut), (first_cut, second_cut))
    ]
    return [unit_counts, first_cut - starts, second_cut - first_cut, *char_counts]


def _classify_bytes(texts: RaggedArray) -> np.ndarray:
    data = texts.values
    is_space = _IS_SPACE[texts.values]
    classes = np.where(data & 0xC0 == 0x80, np.uint8(_NOTHING), np.uint8(_CHARACTER))
    classes[1:][is_space[:-1] & ~is_space[1:]] = _WORD
    classes[1:][data[:-1] == ord("\n")] = _LINE
    classes[texts.offsets[:-1][texts.sizes > 0]] = _LINE
    return classes
