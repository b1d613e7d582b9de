import random
import re
from itertools import permutations, product

import pytest

from tests.llm.support import (
    make_edge_case_documents,
    to_multiset,
    create_documents_df,
    generate_text,
)
from voyagemart.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from voyagemart.llm.licenses import LicenseScanSettings, scan_licenses


def make_shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]


def compute_max_containment(template, text):
    template_shingles = set(make_shingles(template))
    text_shingles = make_shingles(text)
    stride = 1 << len(make_shingles(template)).bit_length()
    windows = (
        text_shingles[start : start + 2 * stride]
        for start in range(0, len(text_shingles), stride)
    )
    return max(len(template_shingles.intersection(window)) for window in windows) / len(
        template_shingles
    )


def test_each_template_yields_one_match_with_correct_span(spark):
    rows, expected = [], []
    for doc_id, template in enumerate(COMMON_TEMPLATES):
        notice = template.text.upper().replace(" ", "\n# ")
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 7 * doc_id)}\n{notice} {generate_text(-doc_id)}",
                "aa",
                "web",
            )
        )
        num_words = len(re.findall(r"[^\W_]+", notice))
        expected.append(
            (
                doc_id,
                template.license,
                template.terms,
                1.0,
                7 * doc_id + 1,
                7 * doc_id + num_words,
            )
        )
    assert to_multiset(
        scan_licenses(create_documents_df(spark, rows)).collect()
    ) == to_multiset(expected)


def test_edited_notices_match_brute_force(spark):
    rng = random.Random(9)
    templates = [
        LicenseTemplate(f"made-up-{size}", "any", generate_text(size, size, "bb"))
        for size in (12, 35, 36, 90, 200)
    ]
    rows = []
    for doc_id in range(150):
        words = templates[doc_id % 5].text.split()
        for _ in range(rng.randrange(2 + len(words) // 15)):
            words[rng.randrange(len(words))] = rng.choice(["", "other", "two more"])
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.randrange(300))} {' '.join(words)} {generate_text(-doc_id)}",
                "aa",
                "web",
            )
        )
    scores = [
        (doc_id, template.license, compute_max_containment(template.text, text))
        for doc_id, text, *_ in rows
        for template in templates
    ]
    expected = [row for row in scores if row[2] >= 0.8]
    assert 30 < sum(score < 1 for *_, score in expected) and len(expected) < 140
    matches_df = scan_licenses(create_documents_df(spark, rows), templates).select(
        "doc_id", "license", "containment"
    )
    assert to_multiset(matches_df.collect()) == to_multiset(expected)


def test_handles_edge_case_rows_multiple_licenses_and_fragmented_notices(spark):
    mit_words = COMMON_TEMPLATES[0].text.split()
    rows = [
        *make_edge_case_documents(),
        *[
            (
                1,
                "All rights reserved. Released under the MIT License. All rights reserved.",
                None,
                None,
            )
        ]
        * 2,
        (2, generate_text(2, 60_000) + " Licensed under CC BY-NC 4.0.", None, None),
        (
            3,
            " ".join([*mit_words[:25], generate_text(3, 500), *mit_words[25:]]),
            None,
            None,
        ),
        (None, "all rights reserved", None, None),
    ]
    matches = (
        scan_licenses(create_documents_df(spark, rows))
        .select("doc_id", "license", "first_word")
        .collect()
    )
    reserved = "All-Rights-Reserved"
    assert to_multiset(matches) == to_multiset(
        [
            (1, reserved, 1),
            (1, "MIT", 5),
            (2, "CC-BY-NC-4.0", 60_003),
            (None, reserved, 1),
        ]
    )


def test_reports_separate_notice_when_stronger_match_contains_same_words(spark):
    longest_by_license = {
        template.license: template.text
        for template in sorted(
            COMMON_TEMPLATES, key=lambda template: len(template.text)
        )
    }
    notices = {
        **longest_by_license,
        "GPL-2.0": "under the GNU General Public License, version 2",
    }
    pairs = [
        *permutations(["BSD-3-Clause", "BSD-2-Clause"]),
        *permutations(["GPL-3.0", "GPL-2.0"]),
    ]
    rows, expected = [], []
    for doc_id, (pair, *gaps) in enumerate(
        product(pairs, range(0, 260, 13), [0, 1, 20, 100, 600])
    ):
        words = []
        for license_id, gap in zip(pair, gaps):
            words += generate_text(doc_id, gap).split()
            notice = re.findall(r"[^\W_]+", notices[license_id])
            expected.append(
                (doc_id, license_id, 1.0, len(words) + 1, len(words) + len(notice))
            )
            words += notice
        rows.append((doc_id, " ".join(words), "aa", "web"))
    assert to_multiset(
        scan_licenses(create_documents_df(spark, rows)).drop("terms").collect()
    ) == to_multiset(expected)


def test_matches_in_different_texts_with_same_doc_id_do_not_overlap(spark):
    rows = [
        (1, COMMON_TEMPLATES[0].text, None, None),
        (1, "All rights reserved.", None, None),
    ]
    matches = (
        scan_licenses(create_documents_df(spark, rows)).select("license").collect()
    )
    assert to_multiset(matches) == to_multiset([["MIT"], ["All-Rights-Reserved"]])


@pytest.mark.parametrize("similarity", [0.05, 0.2, 0.8, 1.0])
def test_lsh_band_count_satisfies_miss_probability_bound(similarity):
    settings = LicenseScanSettings()
    assert (1 - similarity**settings.band_rows) ** settings.bands(
        similarity
    ) <= settings.miss_probability


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).count() == 0
