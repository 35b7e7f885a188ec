"""License scans by an exact set-similarity join of text blocks with notice templates. Built-in functions only.

The join is PPJoin (Xiao et al., 2008) for containment. Words are ordered by their frequency in the corpus, rarest
first. A block that holds enough of a template must hold one of its first few words, so only those are indexed
(prefix filter). A block with too few template words at all (length filter), or too few after the shared one
(positional filter), is dropped before the overlap is counted.
"""

import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    col,
    collect_set,
    explode_outer,
    flatten,
    greatest,
    inline,
    least,
    lit,
    nvl,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from rolescout.llm.corpus import (
    select_document_texts,
    literal_table,
    with_column_evaluated_once,
)
from rolescout.llm.license_templates import NOTICES, PHRASES, Template

# A word is a run of digits, of a to z and of characters beyond ASCII.
_WORD = "[a-z0-9\u0080-\U0010ffff]+"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_MAX_BROADCAST_WORDS = 1_000_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = NOTICES,
    phrases: Sequence[Template] = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``mentions`` and ``notices``.

    ``mentions`` lists (word, label) for every place where a phrase's words stand in a row. ``notices`` lists
    (word, label, containment) for every block that holds at least ``threshold`` of a template's distinct words, in
    any order. ``word`` counts from 0 to the start of the place or block. Blocks are twice as long as the longest
    template and overlap by half, so a notice is found wherever it starts and however its lines are wrapped.

    Only A to Z are lower-cased. A null or empty text has no words and empty lists. A document without an id is left
    out and a repeated one counts once. Other columns do not matter, and an empty table gives an empty result.
    """
    if not (
        0 < threshold <= 1
        and templates
        and all(map(_tokenize_template, (*templates, *phrases)))
    ):
        raise ValueError(
            "A scan needs templates that have words, and a threshold between 0 and 1"
        )
    worded = with_column_evaluated_once(
        select_document_texts(docs), "words", _tokenize_text(col("text"))
    )
    listed = collect_set(struct("word", "label", "containment")).alias("notices")
    notices = (
        find_matching_blocks(worded, templates, threshold).groupBy("doc_id").agg(listed)
    )
    mentioned = worded.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), _find_mentions(phrases)
    )
    return mentioned.join(notices, "doc_id", "left").withColumn(
        "notices", sort_array(nvl("notices", array()))
    )


def find_matching_blocks(
    worded: DataFrame, templates: Sequence[Template], threshold: float
) -> DataFrame:
    """Rows of (doc_id, word, label, containment) for documents given as ``words``. A match may come several times."""
    order = _sort_words_by_frequency(
        worded,
        {word for template in templates for word in _tokenize_template(template)},
    )
    stride = max(len(_tokenize_template(template)) for template in templates)

    def block_at(start: Column) -> Column:
        # Other words cannot add to an overlap. The intersection keeps the order of its first argument.
        tokens = array_intersect(lit(order), F.slice("words", start + 1, 2 * stride))
        return struct(start.alias("word"), tokens.alias("tokens"))

    starts = sequence(
        lit(0), greatest(F.size("words") - stride - 1, lit(0)), lit(stride)
    )
    blocks = worded.select("doc_id", inline(transform(starts, block_at)))
    probes = blocks.select("*", posexplode("tokens").alias("position", "token"))

    size, needed = F.size("tokens"), col("needed")
    candidates = (
        probes.join(_build_prefix_index(worded, templates, order, threshold), "token")
        .filter(size >= needed)
        .filter(least(size - col("position"), col("remaining")) >= needed)
    )
    overlap = F.size(array_intersect("tokens", "template"))
    containment = (overlap / F.size("template")).alias("containment")
    return candidates.filter(overlap >= needed).select(
        "doc_id", "word", "label", containment
    )


def _sort_words_by_frequency(worded: DataFrame, vocabulary: set[str]) -> list[str]:
    """Order the templates' words by how often the whole corpus uses them. At most one count per word is collected."""
    tokens = worded.select(explode_outer("words").alias("token")).filter(
        col("token").isin(sorted(vocabulary))
    )
    frequency = dict(tokens.groupBy("token").count().collect())
    return sorted(vocabulary, key=lambda token: (frequency.get(token, 0), token))


def _build_prefix_index(
    worded: DataFrame, templates: Sequence[Template], order: list[str], threshold: float
) -> DataFrame:
    rank, entries = {token: number for number, token in enumerate(order)}, []
    for template in templates:
        tokens = sorted(set(_tokenize_template(template)), key=rank.get)
        needed = math.ceil(threshold * len(tokens) - 1e-9)
        entry = {"needed": needed, "label": template.label, "template": tokens}
        entries += [
            entry | {"token": tokens[-rest], "remaining": rest}
            for rest in range(needed, len(tokens) + 1)
        ]
    fields = (
        "token string, remaining int, needed int, label string, template array<string>"
    )
    index = literal_table(worded.sparkSession, entries, fields)
    is_small = sum(len(entry["template"]) for entry in entries) <= _MAX_BROADCAST_WORDS
    return index.hint("broadcast" if is_small else "merge")


def _find_mentions(phrases: Sequence[Template]) -> Column:
    """Find the places in one pass over the words: only where a phrase's first word stands are the others compared."""
    spelt = [(phrase.label, _tokenize_template(phrase)) for phrase in phrases]
    openers = [words[0] for _, words in spelt]
    starts = array_compact(
        transform("words", lambda word, at: when(word.isin(openers), at))
    )

    def mentions_at(start: Column) -> Column:
        found = [
            when(F.slice("words", start + 1, len(words)) == lit(words), label)
            for label, words in spelt
        ]
        labels = array_compact(array(*found).cast("array<string>"))
        return transform(
            labels, lambda label: struct(start.alias("word"), label.alias("label"))
        )

    return flatten(transform(starts, mentions_at)).alias("mentions")


def _tokenize_text(text: Column) -> Column:
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowered, lit(_WORD), 0)


def _tokenize_template(template: Template) -> list[str]:
    return re.findall(_WORD, template.text.translate(_LOWER_CASE))
