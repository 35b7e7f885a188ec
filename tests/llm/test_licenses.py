"""Test the filtered similarity join against a brute-force comparison of blocks and license templates."""

import random
import re

import pytest

from rolescout.llm.license_templates import NOTICES, PHRASES, Template
from rolescout.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    random_words,
    random_text,
)
from tests.support import executed_plan


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def make_corrupted_notices() -> list[str]:
    """Drop random words from license notices and embed the notices at random offsets in synthetic text."""
    rng, texts = random.Random(3), []
    for i, notice in enumerate(NOTICES * 4):
        words = [word for word in notice.text.split() if rng.random() > 0.1 * (i % 4)]
        texts.append(
            " ".join(random_words(i, rng.randrange(90)))
            + " "
            + "\n".join(words + random_words(-i, 30))
        )
    return texts


@pytest.mark.parametrize("threshold", [0.6, 0.9, 1.0])
def test_filtered_join_matches_brute_force(spark, threshold):
    texts = [
        *make_corrupted_notices(),
        random_text("long", 30_000) + " All rights reserved.",
        *EDGE_CASE_TEXTS,
    ]
    stride = max(len(tokenize(notice.text)) for notice in NOTICES)
    for row, text in zip(
        collect_by_doc_id(
            scan_licenses(make_corpus(spark, texts), threshold=threshold)
        ),
        texts,
        strict=True,
    ):
        words, expected = tokenize(text), set()
        for start in range(0, max(len(words) - stride, 1), stride):
            for label, template_words in (
                (notice.label, set(tokenize(notice.text))) for notice in NOTICES
            ):
                containment = len(
                    template_words.intersection(words[start : start + 2 * stride])
                ) / len(template_words)
                if containment >= threshold:
                    expected.add((start, label, containment))
        assert (row.n_words, row.notices) == (len(words), sorted(expected))


def test_mentions_match_whole_consecutive_words(spark):
    texts = [
        "MIT_license, cc-BY cc\nby: GNU General Public License",
        "submit license, mit licenses, mit—license, cc",
    ]
    result = scan_licenses(
        make_corpus(spark, [*texts, None]),
        phrases=[*PHRASES, Template("short", "gnu general")],
    )
    expected = [(0, "mit"), (2, "cc-by"), (4, "cc-by"), (6, "gpl"), (6, "short")]
    assert [row.mentions for row in collect_by_doc_id(result)] == [expected, [], []]
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", executed_plan(result)
    )


def test_accepts_empty_corpus_and_rejects_blank_templates(spark):
    assert scan_licenses(make_corpus(spark, []), phrases=[]).collect() == []
    with pytest.raises(ValueError, match="needs templates"):
        scan_licenses(make_corpus(spark, []), templates=[Template("blank", "...")])
