"""Templates of common licence notices and texts, as published by their stewards, with their SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public domain", "permissive", "copyleft", "restricted", "reserved")


class LicenseTemplate(NamedTuple):
    """One variant of a licence's notice or text."""

    license_id: str
    category: str
    text: str


def _creative_commons_templates(terms: str, category: str) -> list[LicenseTemplate]:
    term_names = {
        "BY": "Attribution",
        "NC": "NonCommercial",
        "ND": "NoDerivatives",
        "SA": "ShareAlike",
    }
    long_name = "-".join(term_names[term] for term in terms.split("-"))
    return [
        LicenseTemplate(f"CC-{terms}-{version}", category, text)
        for version in ("3.0", "4.0")
        for text in (
            f"Licensed under {name} {version}."
            for name in (f"CC {terms}", f"a Creative Commons {long_name}")
        )
    ]


def _gnu_templates(license_id: str, name: str, version: str) -> list[LicenseTemplate]:
    or_later_notice = (
        f"is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published "
        f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later "
        "version."
    )
    return [
        LicenseTemplate(
            f"{license_id}-only",
            "copyleft",
            f"Licensed under the GNU {name}, version {version}.",
        ),
        LicenseTemplate(f"{license_id}-or-later", "copyleft", or_later_notice),
    ]


_BSD_TWO_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

TEMPLATES = (
    LicenseTemplate("MIT", "permissive", "Released under the MIT License."),
    LicenseTemplate(
        "MIT",
        "permissive",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software.",
    ),
    LicenseTemplate(
        "Apache-2.0", "permissive", "Licensed under the Apache License, Version 2.0."
    ),
    LicenseTemplate(
        "Apache-2.0",
        "permissive",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD_TWO_CLAUSES),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        f"{_BSD_TWO_CLAUSES} 3. Neither the name of the copyright holder nor the names of its contributors may be "
        "used to endorse or promote products derived from this software without specific prior written permission.",
    ),
    LicenseTemplate(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "copyleft",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    *_gnu_templates("GPL-2.0", "General Public License", "2"),
    *_gnu_templates("GPL-3.0", "General Public License", "3"),
    *_gnu_templates("LGPL-2.1", "Lesser General Public License", "2.1"),
    *_gnu_templates("LGPL-3.0", "Lesser General Public License", "3"),
    *_gnu_templates("AGPL-3.0", "Affero General Public License", "3"),
    *_creative_commons_templates("BY", "permissive"),
    *_creative_commons_templates("BY-SA", "copyleft"),
    *_creative_commons_templates("BY-NC", "restricted"),
    *_creative_commons_templates("BY-ND", "restricted"),
    *_creative_commons_templates("BY-NC-SA", "restricted"),
    *_creative_commons_templates("BY-NC-ND", "restricted"),
    LicenseTemplate(
        "CC0-1.0", "public domain", "Dedicated to the public domain under CC0 1.0."
    ),
    LicenseTemplate(
        "Unlicense",
        "public domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved."
    ),
)

# Every template contains one of these words. They are rare in other text, so they are preferred as prefilter cues.
CUE_WORDS = ("licen", "copyright", "permission", "reserved", "domain")

# A notice preceded by one of these words is negated.
NEGATION_WORDS = frozenset({"never", "no", "nor", "not"})

# These words, along with numbers, determine which licence applies or whether it applies at all.
# A match is rejected if it differs from its template in any of them.
DECISIVE_WORDS = NEGATION_WORDS | frozenset(
    "affero apache attribution cc cc0 general gnu lesser mit mozilla nc nd noderivatives noncommercial sa sharealike "
    "without".split()
)
