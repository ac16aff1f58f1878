"""Licence notice detection with an exact set-similarity join, using only DataFrame functions.

Texts are split into overlapping blocks of lowercase words. A block matches a template if it
contains a given fraction of the template's distinct words. With both sides sorted by ascending
corpus frequency, a match must contain one of the template's first few words, so prefix filtering
prunes nearly all blocks before verification. The templates are broadcast, and no text is shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.evaluation import evaluate_once
from fieldtally.llm.corpus import text_or_empty
from fieldtally.llm.license_templates import TEMPLATES, Template
from fieldtally.llm.literals import literal, literal_table
from fieldtally.workspace import materialize

THRESHOLD = 0.85

# Matches runs of digits, letters and non-ASCII characters. The excluded characters are listed
# individually because Java's regex engine tests them several times faster than ranges.
WORD_PATTERN = "[^{}]+".format(
    "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)

# The Kelvin sign is the only non-ASCII character that lowercases to a plain ASCII letter.
_KELVIN_SIGN = "\N{KELVIN SIGN}"
_STAND_IN = "\N{REPLACEMENT CHARACTER}"

_PREFIX_ENTRY_SCHEMA = (
    "token string, template_place int, template int, label string, needed int, "
    "template_tokens array<string>, phrase array<string>"
)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches``, an array of all matching block-template pairs.

    Each match has ``block_start`` (a zero-based word offset), the ``template`` index, its ``label``,
    ``containment`` (the fraction of its words found in the block) and, for verbatim templates,
    ``places`` (the phrase's start offsets, each reported once). ``threshold`` is inclusive. Blocks
    are twice the length of the longest template and overlap by half, so every notice fits in one.

    A null or empty text has no words and no matches. Duplicate rows are reported separately. Other
    columns are ignored, and empty input gives empty output. Long texts simply produce more blocks.
    """
    template_words = [
        re.findall(WORD_PATTERN, template.text.lower()) for template in templates
    ]
    if not template_words or not all(template_words) or not 0 < threshold <= 1:
        raise ValueError(
            "Templates need words, and the threshold must be above 0 and at most 1"
        )
    stride = max(map(len, template_words))
    lowercase_text = F.lower(
        F.replace(text_or_empty(), F.lit(_KELVIN_SIGN), F.lit(_STAND_IN))
    )
    tokenized_docs = docs.select(
        "doc_id",
        evaluate_once(
            F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0)
        ).alias("words"),
    )
    token_order = sort_tokens_by_frequency(
        tokenized_docs, {word for words in template_words for word in words}
    )
    entries = _build_prefix_entries(templates, template_words, token_order, threshold)

    # One task produces all rows for a document. Materializing them makes its generated row id safe
    # to group by.
    docs_with_row_id = tokenized_docs.select(
        F.monotonically_increasing_id().alias("row"), "*"
    )
    candidates = _find_candidates(
        docs.sparkSession, docs_with_row_id, entries, token_order, stride
    )
    verified = candidates.withColumn("match", _verify_candidate(stride))
    matches = verified.filter("match IS NOT NULL OR leads").select(
        "row", "doc_id", "n_words", "match"
    )
    matches_by_doc = materialize(matches).groupBy("row", "doc_id", "n_words")
    return matches_by_doc.agg(
        F.sort_array(F.collect_list("match")).alias("matches")
    ).drop("row")


def sort_tokens_by_frequency(docs: DataFrame, vocabulary: set[str]) -> list[str]:
    """Return ``vocabulary`` sorted by ascending frequency in the corpus's ``words`` column."""
    vocab_rows = [{"word": word} for word in sorted(vocabulary)]
    vocab_df = literal_table(docs.sparkSession, vocab_rows, "word string")
    occurrences = docs.select(F.explode("words").alias("word")).join(
        F.broadcast(vocab_df), "word"
    )
    counts = dict(occurrences.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _build_prefix_entries(
    templates: Sequence[Template],
    template_words: list[list[str]],
    token_order: list[str],
    threshold: float,
) -> list[dict]:
    """Build the prefix index of each template's rarest tokens. A match must contain at least one."""
    token_rank = {word: position for position, word in enumerate(token_order)}
    entries = []
    for template_id, (template, words) in enumerate(zip(templates, template_words)):
        tokens = sorted(set(words), key=token_rank.get)
        min_overlap = (
            len(tokens)
            if template.verbatim
            else math.ceil(round(threshold * len(tokens), 9))
        )
        metadata = {
            "template": template_id,
            "label": template.label,
            "needed": min_overlap,
        }
        metadata |= {
            "template_tokens": tokens,
            "phrase": words if template.verbatim else None,
        }
        for position, token in enumerate(tokens[: len(tokens) - min_overlap + 1]):
            entries.append({"token": token, "template_place": position, **metadata})
    return entries


def _find_candidates(
    spark: SparkSession,
    docs: DataFrame,
    entries: list[dict],
    token_order: list[str],
    stride: int,
) -> DataFrame:
    """Join blocks to the templates that pass the prefix, length and positional filters.

    The explodes and the join are outer, so every document keeps at least one row. ``leads`` flags
    its first row.
    """
    prefix_tokens = literal(
        sorted({entry["token"] for entry in entries}), "array<string>"
    )
    blocks = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(stride)),
        lambda offset: F.struct(
            offset.alias("start"),
            F.slice("words", offset + 1, 2 * stride).alias("words"),
        ),
    )
    candidate_blocks = F.when(
        F.arrays_overlap("words", prefix_tokens),
        F.filter(blocks, lambda block: F.arrays_overlap(block["words"], prefix_tokens)),
    )
    # Count words before exploding, or the full word array would be copied into every block row.
    exploded_blocks = docs.withColumn("n_words", F.size("words").cast("long")).select(
        "row",
        "doc_id",
        "n_words",
        F.posexplode_outer(candidate_blocks).alias("n", "block"),
    )
    # array_intersect preserves the order of its first argument.
    tokens = F.array_intersect(literal(token_order, "array<string>"), "block.words")
    min_overlap = min(entry["needed"] for entry in entries)
    prefix = F.slice(
        "tokens", 1, F.greatest(F.size("tokens") - min_overlap + 1, F.lit(0))
    )
    probes = (
        exploded_blocks.withColumn("tokens", tokens)
        .select("*", F.posexplode_outer(prefix).alias("place", "probe"))
        .withColumn("leads", F.zeroifnull("n") + F.zeroifnull("place") == 0)
    )

    has_enough_tokens = F.size("tokens") >= F.col("needed")
    max_overlap = F.least(
        F.size("tokens") - F.col("place"),
        F.size("template_tokens") - F.col("template_place"),
    )
    # Join each pair only on its first shared token to avoid duplicate candidates.
    rarer_tokens = F.slice("template_tokens", 1, F.col("template_place"))
    is_first_shared = ~F.arrays_overlap(rarer_tokens, "tokens")
    passes_filters = (
        has_enough_tokens & (max_overlap >= F.col("needed")) & is_first_shared
    )
    prefix_index = F.broadcast(literal_table(spark, entries, _PREFIX_ENTRY_SCHEMA))
    return probes.join(
        prefix_index, (F.col("probe") == F.col("token")) & passes_filters, "left"
    )


def _verify_candidate(stride: int) -> Column:
    """Return a candidate's match struct, or null if it does not match.

    A verbatim phrase is only reported for a block if it starts in the block's first half.
    """
    overlap = F.size(F.array_intersect("template_tokens", "tokens"))
    block_start = F.col("block.start").cast("long")
    phrase_offsets = F.filter(
        F.sequence(F.lit(0), F.lit(stride - 1)),
        lambda offset: F.slice("block.words", offset + 1, F.array_size("phrase"))
        == F.col("phrase"),
    )
    is_verbatim = F.col("phrase").isNotNull()
    match = F.struct(
        block_start.alias("block_start"),
        "template",
        "label",
        (overlap / F.size("template_tokens")).alias("containment"),
        F.when(
            is_verbatim,
            F.transform(phrase_offsets, lambda offset: block_start + offset),
        ).alias("places"),
    )
    return F.when(
        (overlap >= F.col("needed")) & (~is_verbatim | (F.size(phrase_offsets) > 0)),
        match,
    )
