"""Test the licence scanner on notices unseen in training. The copyright holders are fictional."""

import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from shopcensus.llm import queries
from shopcensus.llm.licences import train_scanner
from tests.llm.corpus import (
    assert_no_python_udfs,
    create_df,
    prose,
    with_conflicting_columns,
)
from tests.plans import physical_plan

NOTICES = {
    "Our tools are offered under the MIT Licence, so do as you please.": "mit",
    "# Permission is hereby granted, free of charge, to any person obtaining a\n"
    "# copy of this software and associated documentation files, to deal in it": "mit",
    "// SPDX-License-Identifier: Apache-2.0": "apache",
    "Code shared under the BSD 3-Clause terms by Nobody Ltd": "bsd",
    "Widget is free software; you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation; either version 2": "gpl",
    "You may link this library under the GNU Lesser General Public License 2.1": "lgpl",
    "The server comes under the GNU Affero General Public License": "agpl",
    "Provided under the terms of the Mozilla Public License, v. 2.0": "mpl",
    "Photo by A. Nonym, used under CC BY 2.0": "cc-by",
    "Content is available under CC BY-SA 3.0 unless noted": "cc-by-sa",
    "Shared under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 licence": "cc-by-nc",
    "Republish our articles under CC BY-ND 4.0": "cc-by-nd",
    "These data are dedicated to the public domain": "public-domain",
    "© 2031 Nobody Ltd. ALL RIGHTS RESERVED": "proprietary",
    "Copyright 2031 Nobody. All rights reserved. Use of this source code is governed by a "
    "BSD-style license that can be found in the LICENSE file": "bsd",
    "This code is not released under the MIT License": "unknown",
    "The manual is no longer licensed under the GNU General Public License": "unknown",
    "Our terms are not compatible with the Apache License": "unknown",
    "He lost his fishing license under the old rules of the lake": "unknown",
    "The MIT team met the Apache team in public": "unknown",
    "Rights of way are reserved for all walkers": "unknown",
    "The suspect was released under supervision": "unknown",
}
# Location of the standard licence texts on Debian-based systems, and each file's expected family.
SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")
LICENCE_FAMILY_BY_FILE = {
    **{
        "Apache-2.0": "apache",
        "BSD": "bsd",
        "CC0-1.0": "public-domain",
        "Artistic": "unknown",
    },
    **dict.fromkeys(["GFDL-1.2", "GFDL-1.3"], "gfdl"),
    **dict.fromkeys(["GPL-1", "GPL-2", "GPL-3"], "gpl"),
    **dict.fromkeys(["LGPL-2", "LGPL-2.1", "LGPL-3"], "lgpl"),
    **dict.fromkeys(["MPL-1.1", "MPL-2.0"], "mpl"),
}


@pytest.fixture(scope="module")
def corpus(spark, small):
    return queries.read_table(spark, small, "documents").select("doc_id", "text")


@pytest.fixture(scope="module")
def scanner(spark, corpus):
    return train_scanner(corpus.union(create_df(spark, [(None, None), (1, "")])))


def test_classifies_unseen_notices_by_licence_family(spark, scanner):
    texts = [(notice, f"{prose(1)}.\n{notice}.\n{prose(2)}") for notice in NOTICES]
    scanned_df = scanner.scan(create_df(spark, texts, "notice string, text string"))
    results = scanned_df.collect()
    assert {row.notice: row.licence for row in results} == NOTICES
    for finding in (
        finding for row in results for finding in row.findings if finding.confirmed
    ):
        assert finding.paragraph == 1
        assert 0.5 <= scanner.min_probability <= finding.probability <= 1
    assert "Exchange" not in physical_plan(scanned_df)
    assert_no_python_udfs(scanned_df)


def test_licences_in_realistic_corpus_match_substring_search(scanner, corpus):
    phrases = {
        "proprietary": "All rights reserved",
        "cc-by-nc": "under CC BY-NC",
        "gpl": "under the GNU General Public License",
        "apache": "under the Apache License",
        "mit": "under the MIT License",
    }
    results = scanner.scan(corpus).collect()
    for row in results:
        assert row.licences == [
            family for family in phrases if phrases[family] in row.text
        ]
    assert {row.licence for row in results} == {*phrases, "unknown"}


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(), reason="the system has no standard licence texts"
)
def test_classifies_standard_texts_despite_mentions_of_other_licences(spark, scanner):
    files = [
        file
        for file in SYSTEM_LICENCES_DIR.iterdir()
        if file.name in LICENCE_FAMILY_BY_FILE
    ]
    texts = [(file.name, file.read_text()) for file in files]
    results = scanner.scan(
        create_df(spark, texts, "name string, text string")
    ).collect()
    assert {row.name: row.licence for row in results} == {
        name: LICENCE_FAMILY_BY_FILE[name] for name, _ in texts
    }


def test_detects_dual_licensing_in_one_sentence(spark, scanner):
    expected = {
        "Dual licensed under the MIT License and the GNU General Public License": [
            "gpl",
            "mit",
        ],
        "Offered under the Apache License or under the BSD License": ["apache", "bsd"],
        "Offered under the terms of the GNU Lesser General Public License": ["lgpl"],
        "Offered under CC BY-NC-SA 4.0": ["cc-by-nc"],
    }
    results = scanner.scan(create_df(spark, list(enumerate(expected)))).collect()
    assert {row.text: row.licences for row in results} == expected


def reference_paragraph_findings(scanner, text):
    """Yield (paragraph index, (family, probability, similarity)) from the weights, without Spark."""

    def tokenize(raw_text):
        return re.findall("[a-z0-9]+", raw_text.lower().replace("licenc", "licens"))

    for index, paragraph in enumerate(re.split(r"\n\s*\n|(?<=[.!?])\n", text)):
        bigrams = set(pairwise(tokenize(paragraph)))
        ngrams = (
            {*tokenize(paragraph)} | set(map(" ".join, bigrams))
        ) & scanner.weights.keys()
        logits = np.sum(
            [scanner.intercepts, *(scanner.weights[ngram] for ngram in ngrams)], axis=0
        )
        probability = 1 / np.exp((logits - logits.max()) / scanner.temperature).sum()
        if (label := logits.argmax()) and probability >= scanner.min_probability:
            template_bigrams = (
                set(pairwise(tokenize(template)))
                for template in scanner.wording.templates[label]
            )
            similarity = max(
                len(template & bigrams) / len(template) for template in template_bigrams
            )
            yield index, (
                scanner.wording.classes[label],
                pytest.approx(probability),
                similarity,
            )


def test_paragraph_scores_match_python_reference(spark, scanner, corpus):
    for row in scanner.scan(
        corpus.union(create_df(spark, list(enumerate(NOTICES))))
    ).collect():
        first_finding_by_paragraph = {
            finding.paragraph: (finding.family, finding.probability, finding.similarity)
            for finding in reversed(row.findings)
        }
        assert first_finding_by_paragraph == dict(
            reference_paragraph_findings(scanner, row.text)
        )


def test_prediction_without_template_match_is_not_confirmed(spark, scanner):
    (row,) = scanner.scan(create_df(spark, [(1, "Mozilla Public License")])).collect()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("mpl", False)
    ]
    assert row.licence == "unknown"


def test_handles_edge_case_rows_and_empty_training_corpus(spark):
    multi_licence_text = (
        "Released under the MIT License.\r\nAll rights reserved.\n\nLicense: MIT"
    )
    rows = [
        (1, None),
        (2, ""),
        (None, multi_licence_text),
        (None, multi_licence_text),
        (3, f"{prose(3, 200_000)} under the GPL"),
    ]
    no_corpus_scanner = train_scanner(create_df(spark, []))
    results = no_corpus_scanner.scan(
        with_conflicting_columns(create_df(spark, rows), "Licence", "findings", "label")
    ).collect()
    assert [row.licences for row in results] == [
        [],
        [],
        *[["proprietary", "mit"]] * 2,
        ["gpl"],
    ]
    assert [(row.licence, row.label) for row in results[1:3]] == [
        ("unknown", "own"),
        ("mit", "own"),
    ]
    assert [finding.paragraph for finding in results[2].findings] == [0, 1, 2]
    assert no_corpus_scanner.scan(create_df(spark, [])).collect() == []
