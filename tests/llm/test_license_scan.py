import random
import re

import pytest

from demandloom.llm.license_scan import LicenseIndex, scan_licenses
from demandloom.llm.license_templates import (
    NOTICE_TEMPLATES,
    TEMPLATES,
    LicenseTemplate,
)
from demandloom.llm.queries import license_mentions
from tests.llm.corpus import (
    row_multiset,
    write_data_dir,
    document_table,
    documents,
    edge_case_rows,
    physical_plan,
    with_conflicting_columns,
)

PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}
MIT = NOTICE_TEMPLATES[0].text


def reference_license_scan(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if tuple(words[start : start + len(phrase)]) == phrase
    ]
    first_pos, last_pos = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        doc_id,
        len(words),
        len(matches),
        first_pos,
        last_pos,
        ",".join(sorted({label for _, label in matches})),
    )


def scan(spark, *texts):
    return (
        scan_licenses(with_conflicting_columns(documents(spark, enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )


def test_query_matches_brute_force_phrase_search(spark, tmp_path):
    rng = random.Random(0)
    tokens = [
        "MIT",
        "mit",
        "License",
        "license",
        "apache",
        "General",
        "public",
        "licenses",
        "lesser",
        "é",
        "2",
    ]
    separators = [" ", " ", " ", "\n", "_", ", ", "-", "", "\N{NO-BREAK SPACE}"]
    random_texts = [
        "".join(rng.choice(tokens) + rng.choice(separators) for _ in range(150))
        for _ in range(60)
    ]
    rows = edge_case_rows(
        *random_texts,
        "mit license",
        "license mit",
        "MİT LİCENSE",
        "general public",
        "MIT license " * 20_000,
    )
    results = license_mentions(
        spark, write_data_dir(tmp_path, documents=document_table(rows))
    ).collect()
    assert row_multiset(row[:6] for row in results) == row_multiset(
        reference_license_scan(*row) for row in rows
    )
    for row in results:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == (1.0 if row.labels else 0.0)


def test_each_template_matches_its_own_text_at_correct_offset(spark):
    results = scan(
        spark,
        *(f"three words before {template.text} and after" for template in TEMPLATES),
    )
    for row, template in zip(results, TEMPLATES, strict=True):
        assert (3, template.label, 1.0) in [
            (match.start, match.label, match.score) for match in row.matches
        ]


def test_reworded_notice_matches_once_with_lower_score(spark):
    (row,) = scan(
        spark, "# " + MIT.replace("to any person", "to any natural or legal\n# person")
    )
    assert [(match.start, match.label) for match in row.matches] == [(0, "mit")]
    assert 0.9 < row.score < 1


def test_notice_match_requires_key_phrases_word_order_and_min_coverage(spark):
    altered_texts = MIT.replace("without restriction", "with restriction"), " ".join(
        sorted(MIT.split())
    )
    results = scan(
        spark, *altered_texts, "Entry is free of charge and without restriction."
    )
    assert [(row.labels, row.score) for row in results] == [([], 0.0)] * 3


def test_related_licenses_get_distinct_labels(spark):
    results = scan(
        spark,
        "Licensed under CC BY-NC 4.0.",
        "CC BY 4.0",
        "GNU Lesser General Public License",
    )
    assert [row.labels for row in results] == [["cc-by-nc"], ["cc-by"], ["gpl", "lgpl"]]


def test_rejects_key_phrase_missing_from_template():
    with pytest.raises(ValueError, match="key phrase"):
        LicenseIndex([LicenseTemplate("own", "use it as you like", ("never use",))])


def test_scan_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    assert not re.search(
        "Exchange|Python|Arrow|Pandas",
        physical_plan(license_mentions(spark, sample_dir)),
    )


def test_empty_input_returns_no_rows(spark):
    assert scan(spark) == []
