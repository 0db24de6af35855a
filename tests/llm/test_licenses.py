import random
from itertools import combinations, pairwise

import pytest

from siftwell.llm.license_texts import TEMPLATES
from siftwell.llm.licenses import (
    LicenseScanner,
    align_words,
    longest_increasing_subsequence,
    scan_licenses,
)
from siftwell.llm.queries import license_notices, read_table
from tests.llm.support import collect_by_key, make_text
from tests.support import data_folder

SCANNER = LicenseScanner(TEMPLATES, 0.8)


def detect_licenses(text: str) -> list[str]:
    return [license_id for license_id, *_ in SCANNER.scan(text)]


def test_longest_increasing_subsequence_matches_brute_force():
    for seed in range(30):
        pairs = list(enumerate(random.Random(seed).sample(range(8), 8)))
        subsequences = [
            list(seq) for size in range(9) for seq in combinations(pairs, size)
        ]
        increasing = [
            seq for seq in subsequences if all(a[1] < b[1] for a, b in pairwise(seq))
        ]
        assert longest_increasing_subsequence(pairs) in [
            seq for seq in increasing if len(seq) == len(increasing[-1])
        ]


def test_aligns_repeated_words_between_unique_anchors():
    text = "x one p the q two r the s three y".split()
    template = "three one a the b two c the d z".split()
    assert align_words(text, template, range(len(text)), range(len(template))) == [
        (1, 1),
        (3, 3),
        (5, 5),
        (7, 7),
    ]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_each_template_matches_only_its_own_license(template):
    ((license_id, coverage, *_),) = SCANNER.scan(
        f"{make_text(1)} {template.text.upper()} {make_text(2)}"
    )
    assert (license_id, coverage) == (template.license, 1)


def test_detects_edited_and_repeated_notices_but_ignores_near_misses():
    mit_text = next(
        template.text for template in TEMPLATES if "sublicense" in template.text
    )
    ((license_id, coverage, *_),) = SCANNER.scan(
        mit_text.replace("Software", "Work").replace("\n", "\n * ")
    )
    assert license_id == "MIT" and 0.9 < coverage < 1
    assert detect_licenses("All rights reserved. " * 3) == ["All-Rights-Reserved"] * 3
    assert (
        detect_licenses(
            f"under {make_text(1)} the {make_text(2)} mit {make_text(3)} license"
        )
        == []
    )
    assert (
        detect_licenses(
            "Licensed under the Apache License, Version 1.1. We reserved the rights."
        )
        == []
    )


def test_handles_edge_case_rows_and_column_name_collisions(frame):
    schema = "doc_id long, text string, licenses int, notices int"
    long_text = f"{make_text(1, 100_000)} Licensed under CC BY-SA 4.0."
    rows = [
        (None, None, 1, 1),
        (1, "", None, None),
        (2, long_text, 1, 1),
        (2, long_text, 1, 1),
    ]
    result = scan_licenses(frame(rows, schema).coalesce(1)).collect()
    assert [row.licenses for row in result] == [
        [],
        [],
        ["CC-BY-SA-4.0"],
        ["CC-BY-SA-4.0"],
    ]
    assert (
        long_text[result[2].notices[0].begin : result[2].notices[0].end]
        == "Licensed under CC BY-SA 4.0"
    )
    assert scan_licenses(frame([], schema)).collect() == []


def test_license_query_includes_all_substring_matches(spark):
    folder = data_folder("sf0.01")
    phrases = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "GPL-3.0": "General Public License, version 3",
        "MIT": "the MIT License",
    }
    rows = collect_by_key(license_notices(spark, folder))
    for doc_id, text in (
        read_table(spark, folder, "documents").select("doc_id", "text").collect()
    ):
        assert set(rows[doc_id].licenses) >= {
            license_id for license_id, phrase in phrases.items() if phrase in text
        }
        assert not rows[doc_id].licenses or "icense" in text or "reserved" in text
