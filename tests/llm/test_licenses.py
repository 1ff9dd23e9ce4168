"""The licence notices and tags below are synthetic test data and do not apply to this file."""

import re

import pytest

from tests.comparing import assert_rows
from tests.llm.corpora import read_rows, make_texts_df
from vitrine.llm import plans
from vitrine.llm.license_expressions import (
    MalformedExpressionError,
    evaluate,
    read_tokens,
    to_postfix,
)
from vitrine.llm.licenses import BASE_LICENSE_PHRASES, scan_licenses

SPDX_TAG = "SPDX-License-Identifier"


def reference_findings(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    phrases = [
        (phrase.split(), label) for phrase, label in BASE_LICENSE_PHRASES.items()
    ]
    matches = [
        (i, label)
        for i in range(len(words))
        for phrase, label in phrases
        if words[i : i + len(phrase)] == phrase
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def parse_to_postfix(expression):
    return to_postfix(read_tokens(expression.lower().encode(), 0))


def test_base_phrase_findings_match_brute_force(spark, odd_dir, test_data):
    for folder in odd_dir, str(test_data / "sf0.01"):
        findings_df, docs = plans.license_findings(spark, folder), read_rows(
            folder, "documents", "doc_id", "text"
        )
        assert_rows(
            findings_df.drop("labels", "score"),
            [(doc_id, *reference_findings(text)) for doc_id, text in docs],
        )
        has_missing_label = "array_except(split(base_labels, ','), split(labels, ',')) <> array() AND n_base > 0"
        assert findings_df.where(
            f"{has_missing_label} OR score NOT BETWEEN 0 AND 1 OR (score = 0) <> (labels = '')"
        ).isEmpty()


def test_labels_and_scores_notices_and_spdx_tags(spark):
    cases = [
        ("Submit licenses; the apache licensed émit license", [], 0),
        ("under the GNU General Public License, version 3.", ["gpl-3"], 0.7),
        ("CC BY-NC-SA 4.0", ["cc-by-nc", "cc-by-nc-sa"], 0.9),
        (
            "Released under the MIT License. All rights\nreserved",
            ["all-rights-reserved", "mit"],
            1,
        ),
        (
            f"é /* {SPDX_TAG}: CC-BY-NC-4.0 OR MIT */ AND GPL-2.0",
            ["cc-by-nc", "mit"],
            0.2,
        ),
        (
            f"# {SPDX_TAG}: MIT\n# {SPDX_TAG}: LGPL-2.1+ is what applies.",
            ["lgpl", "mit"],
            0.5,
        ),
        (f"{SPDX_TAG}: (MIT OR", ["unknown"], 0.8),
        (SPDX_TAG, ["unknown"], 0.8),
    ]
    scanned_df = scan_licenses(make_texts_df(spark, [(0, text) for text, *_ in cases]))
    assert_rows(scanned_df.select("text", "labels", "score"), cases)


@pytest.mark.parametrize(
    ("expression", "order", "restriction"),
    [
        ("MIT OR GPL-2.0 AND MPL-2.0", "mit gpl-2.0 mpl-2.0 and or", 0.2),
        ("(MIT OR GPL-2.0) AND MPL-2.0", "mit gpl-2.0 or mpl-2.0 and", 0.5),
        (
            "MIT AND GPL-2.0+ WITH Some-exception",
            "mit gpl-2.0+ some-exception with and",
            0.525,
        ),
        (
            "((MITRE)) OR LicenseRef-x OR CC-BY-ND-4.0)",
            "mitre licenseref-x or cc-by-nd-4.0 or",
            0.8,
        ),
    ],
)
def test_spdx_operator_precedence(expression, order, restriction):
    assert parse_to_postfix(expression) == order.split()
    assert evaluate(parse_to_postfix(expression))[0] == pytest.approx(restriction)


@pytest.mark.parametrize(
    "expression", ["", "AND MIT", "MIT OR", "MIT OR AND ISC", "(MIT", "()", "(MIT ISC)"]
)
def test_rejects_malformed_expression(expression):
    with pytest.raises(MalformedExpressionError):
        parse_to_postfix(expression)
