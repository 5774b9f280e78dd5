"""License notice templates to scan for. A license may have several text variants."""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

# License categories, ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")
RIGHTS_RESERVED = "LicenseRef-Proprietary"


class Template(NamedTuple):
    """Notice text that identifies the license with the SPDX id ``license``."""

    license: str
    category: str
    text: str


class Fragment(NamedTuple):
    """Rule that treats a ``license`` match as part of an ``of`` notice at most ``within`` words away.

    ``of=None`` matches any other license.
    """

    license: str
    of: str | None
    within: int


FRAGMENTS = (
    Fragment(RIGHTS_RESERVED, None, 120),
    Fragment("BSD-2-Clause", "BSD-3-Clause", 100),
)

# License names and excerpts from their standard notices.
_LICENSE_TEXTS = {
    ("CC0-1.0", "public_domain"): [
        "CC0 1.0 Universal",
        "creativecommons.org/publicdomain/zero/1.0",
    ],
    ("Unlicense", "public_domain"): [
        "This is free and unencumbered software released into the public domain."
    ],
    ("MIT", "permissive"): [
        "under the MIT License",
        "under the terms of the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ],
    ("Apache-2.0", "permissive"): [
        "Apache License, Version 2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ],
    ("BSD-2-Clause", "permissive"): [
        "BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ],
    ("BSD-3-Clause", "permissive"): [
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission.",
    ],
    ("ISC", "permissive"): [
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ],
    ("BSL-1.0", "permissive"): ["Boost Software License, Version 1.0"],
    ("Zlib", "permissive"): [
        "Permission is granted to anyone to use this software for any purpose, including commercial "
        "applications, and to alter it and redistribute it freely"
    ],
    ("MPL-1.1", "copyleft"): ["Mozilla Public License Version 1.1"],
    ("MPL-2.0", "copyleft"): [
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ],
    ("EPL-2.0", "copyleft"): [
        "Eclipse Public License 2.0",
        "Eclipse Public License - v 2.0",
    ],
    (RIGHTS_RESERVED, "proprietary"): ["All rights reserved."],
}

# GNU license names and versions by SPDX id, followed by their notice formats.
_GNU_LICENSES = {
    "GPL-1.0": ("General Public", "1"),
    "GPL-2.0": ("General Public", "2"),
    "GPL-3.0": ("General Public", "3"),
    "LGPL-2.0": ("Library General Public", "2"),
    "LGPL-2.1": ("Lesser General Public", "2.1"),
    "LGPL-3.0": ("Lesser General Public", "3"),
    "AGPL-3.0": ("Affero General Public", "3"),
    "GFDL-1.2": ("Free Documentation", "1.2"),
    "GFDL-1.3": ("Free Documentation", "1.3"),
}
_GNU_NOTICE_FORMATS = (
    "GNU {} License, version {}",
    "GNU {} License as published by the Free Software Foundation; either version {}",
    "GNU {} License as published by the Free Software Foundation; version {}",
)

# Creative Commons license categories by code, spelling variants of each element, and versions.
_CC_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}
_CC_ELEMENTS = {
    "BY": ["Attribution"],
    "SA": ["ShareAlike", "Share Alike"],
    "NC": ["NonCommercial"],
    "ND": ["NoDerivatives", "NoDerivs"],
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _iter_license_texts() -> Iterator[tuple[str, str, list[str]]]:
    for (spdx_id, category), variants in _LICENSE_TEXTS.items():
        yield spdx_id, category, variants
    for spdx_id, title_and_version in _GNU_LICENSES.items():
        yield spdx_id, "copyleft", [
            notice_format.format(*title_and_version)
            for notice_format in _GNU_NOTICE_FORMATS
        ]
    for (code, category), version in product(_CC_CATEGORIES.items(), _CC_VERSIONS):
        titles = map(
            "-".join, product(*(_CC_ELEMENTS[element] for element in code.split("-")))
        )
        aliases = [
            f"CC {code} {version}",
            f"creativecommons.org/licenses/{code.lower()}/{version}",
        ]
        yield f"CC-{code}-{version}", category, [
            *aliases,
            *(f"Creative Commons {title} {version}" for title in titles),
        ]


TEMPLATES = tuple(
    Template(spdx_id, category, text)
    for spdx_id, category, variants in _iter_license_texts()
    for text in [*variants, f"SPDX-License-Identifier: {spdx_id}"]
)
