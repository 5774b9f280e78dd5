"""Tests for license detection against a brute-force comparison of every window with every template."""

import random
import re
from pathlib import Path

import pytest

from griya.llm.license_templates import TEMPLATES, Template
from griya.llm.licenses import (
    ROWS_PER_BAND,
    compute_band_count,
    find_notices,
    scan_licenses,
)
from tests.llm.corpora import create_corpus_df, generate_text, words
from tests.support import get_physical_plan

# Standard license notices with a fictional copyright holder.
COPYRIGHT_NOTICE = "Copyright (c) 2026 Example Works. All rights reserved."
GNU_HEADER = """This library is free software; you can redistribute it and/or modify it under the terms of the
 * GNU {}General Public License as published by the Free Software Foundation; either
 * version {} of the License, or (at your option) any later version."""
BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
BSD_THIRD_CLAUSE = """3. Neither the name of Example Works nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
CREATIVE_COMMONS_NOTICE = (
    "This work is licensed under a Creative Commons Attribution-{} License."
)
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without"""
NOTICES = {
    GNU_HEADER.format("Lesser ", "2.1"): ("LGPL-2.1", "copyleft"),
    GNU_HEADER.format("Lesser ", "3"): ("LGPL-3.0", "copyleft"),
    GNU_HEADER.format("Affero ", "3"): ("AGPL-3.0", "copyleft"),
    f"{COPYRIGHT_NOTICE} {GNU_HEADER.format('', '2')}": ("GPL-2.0", "copyleft"),
    f"{COPYRIGHT_NOTICE} {BSD_CLAUSES}": ("BSD-2-Clause", "permissive"),
    f"{COPYRIGHT_NOTICE} {BSD_CLAUSES} {BSD_THIRD_CLAUSE}": (
        "BSD-3-Clause",
        "permissive",
    ),
    f"MIT License {COPYRIGHT_NOTICE} {MIT_GRANT}": ("MIT", "permissive"),
    CREATIVE_COMMONS_NOTICE.format("NonCommercial-NoDerivatives 4.0 International"): (
        "CC-BY-NC-ND-4.0",
        "restricted",
    ),
    CREATIVE_COMMONS_NOTICE.format("ShareAlike 3.0 Unported"): (
        "CC-BY-SA-3.0",
        "copyleft",
    ),
    COPYRIGHT_NOTICE: ("LicenseRef-Proprietary", "proprietary"),
}
# Full license texts shipped with many systems, keyed by file name. The older LGPL texts also offer GPL version 2.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
FULL_TEXT_CASES = {
    "Apache-2.0": ("Apache-2.0", "permissive"),
    "BSD": ("BSD-3-Clause", "permissive"),
    "CC0-1.0": ("CC0-1.0", "public_domain"),
    "GFDL-1.2": ("GFDL-1.2", "copyleft"),
    "GPL-2": ("GPL-2.0", "copyleft"),
    "GPL-3": ("GPL-3.0", "copyleft"),
    "LGPL-2": ("GPL-2.0", "LGPL-2.0", "copyleft"),
    "LGPL-2.1": ("GPL-2.0", "LGPL-2.1", "copyleft"),
    "LGPL-3": ("LGPL-3.0", "copyleft"),
    "MPL-1.1": ("MPL-1.1", "copyleft"),
}


def build_shingles(text):
    tokens = re.findall(r"[^\W_]+", text.lower())
    return list(zip(tokens, tokens[1:], tokens[2:]))


def compute_max_containment(text, template):
    text_shingles = build_shingles(text)
    template_shingles = build_shingles(template)
    stride = 1 << max(0, (len(template_shingles) - 1).bit_length() - 1)
    windows = (
        set(text_shingles[start : start + 3 * stride])
        for start in range(0, len(text_shingles), stride)
    )
    return max(
        (
            len(window & set(template_shingles)) / len(set(template_shingles))
            for window in windows
        ),
        default=0,
    )


def test_lsh_banding_matches_brute_force_window_scan(spark):
    rng = random.Random(13)
    templates = [
        Template(f"L{size}", "permissive", generate_text(rng, size, "bb"))
        for size in (3, 7, 11, 19, 35, 70)
    ]
    rows = []
    for doc_id in range(150):
        notice = rng.choice(templates).text.split()
        for _ in range(rng.randint(0, 3)):
            notice[rng.randrange(len(notice))] = "changed"
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        *words(rng, rng.randrange(90)),
                        *notice,
                        *words(rng, rng.randrange(9)),
                    ]
                ),
            )
        )
    reference_scores = {
        (doc_id, t.license): compute_max_containment(text, t.text)
        for doc_id, text in rows
        for t in templates
    }
    notices = find_notices(
        create_corpus_df(spark, rows),
        [*templates, Template("empty", "permissive", None)],
    ).toPandas()
    max_scores = notices.groupby(["doc_id", "license"]).containment.max().to_dict()
    assert max_scores == {
        pair: containment
        for pair, containment in reference_scores.items()
        if containment >= 0.8
    }
    assert min(max_scores.values()) < 0.85


@pytest.mark.parametrize("chance", [0.99, 0.999])
def test_band_count_is_minimal_for_target_collision_probability(chance):
    band_miss_probability = 1 - (0.8 / 3.2) ** ROWS_PER_BAND
    num_bands = compute_band_count(0.8, chance)
    assert (
        band_miss_probability**num_bands
        <= 1 - chance
        < band_miss_probability ** (num_bands - 1)
    )


def test_detects_each_template_without_false_positives_on_edge_cases(spark):
    rng = random.Random(14)
    rows = [
        (i, f"{generate_text(rng, i)}\n{template.text.upper()} {generate_text(rng, 5)}")
        for i, template in enumerate(TEMPLATES)
    ]
    multi_license_row = (
        -1,
        f"Released under the MIT License. {generate_text(rng, 40_000)} © All  rights\nreserved",
    )
    rows += [
        multi_license_row,
        multi_license_row,
        (-2, None),
        (-3, ""),
        (-4, "all rights"),
        (-5, "a license of the public"),
        (None, multi_license_row[1]),
    ]
    scanned_df = scan_licenses(create_corpus_df(spark, rows))
    assert not re.search(
        "Python|Arrow|Pandas|RDD",
        get_physical_plan(scanned_df).replace("ExistingRDD", ""),
    )
    result = scanned_df.orderBy("doc_id").collect()
    assert [row[1:] for row in result[:4]] == [([], None, [])] * 4
    notices = [(1, 5, "MIT", 1.0), (40_005, 40_008, "LicenseRef-Proprietary", 1.0)]
    assert [row[1:] for row in result[4:6]] == [
        (["LicenseRef-Proprietary", "MIT"], "proprietary", notices)
    ] * 2
    assert [row.licenses for row in result[6:]] == [
        [template.license] for template in TEMPLATES
    ]


def assert_licenses_detected(spark, cases):
    scanned = (
        scan_licenses(create_corpus_df(spark, enumerate(cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(*row.licenses, row.category) for row in scanned] == list(cases.values())


def test_standard_notices_match_only_expected_licenses(spark):
    assert_licenses_detected(spark, NOTICES)


@pytest.mark.skipif(
    not all((SYSTEM_LICENSES_DIR / name).exists() for name in FULL_TEXT_CASES),
    reason="no licence texts here",
)
def test_full_license_texts_match_only_expected_licenses(spark):
    assert_licenses_detected(
        spark,
        {
            (SYSTEM_LICENSES_DIR / name).read_text(): expected
            for name, expected in FULL_TEXT_CASES.items()
        },
    )


def test_empty_corpus_or_template_list_returns_no_rows(spark):
    assert scan_licenses(create_corpus_df(spark, [])).collect() == []
    assert (
        find_notices(
            create_corpus_df(spark, [(1, "All rights reserved.")]), templates=[]
        ).collect()
        == []
    )
