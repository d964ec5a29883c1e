"""Sentence patterns for well-known licence notices, and the rules that map them to licences.

Sentence patterns are regular expressions over normalised text: lowercased, "license" spelt with
an s, and each run of non-alphanumeric characters replaced by one space, so "2.0" becomes "2 0".
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

# Licence usage categories, ordered from least to most restrictive.
USAGE_CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
)


class LicenseRule(NamedTuple):
    """A licence and its consecutive sentence IDs. ``a|b`` matches either; ``a?`` is optional."""

    license: str
    usage: str
    sentences: str


@dataclass(frozen=True)
class LicenseRuleSet:
    """Sentence patterns and rules in precedence order. Each sentence must contain a cue keyword."""

    cues: tuple[str, ...]
    sentences: dict[str, str]
    rules: tuple[LicenseRule, ...]


_LICENSED_UNDER_PATTERN = (
    "(?:licensed|released|distributed|available|published|provided) under "
    "(?:the terms (?:and conditions )?of )?(?:the |an? )?"
)
_LICENSE_PREFIX_PATTERN = f"(?:{_LICENSED_UNDER_PATTERN}|spdx license identifier |license |governed by (?:the |an? )?)"
_VERSION_PREFIX_PATTERN = " ?(?:version |v ?)?"

# Patterns for the opening words of sentences in standard licence texts and their short notices.
_SENTENCE_PATTERNS = {
    "copyright": "copyright (?:c )?[12][0-9]{3}",
    "rights_reserved": "all rights reserved",
    "as_is": "provided (?:by .{1,120} )?as is .{0,80}warrant(?:y|ies)",
    "no_liability": "in no event (?:shall|will) .{1,120} be (?:held )?liable",
    "mit_name": f"{_LICENSE_PREFIX_PATTERN}mit(?! 0)",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice .{0,40}shall be included",
    "isc_name": f"{_LICENSE_PREFIX_PATTERN}isc",
    "isc_grant": (
        "permission to use copy modify and (?:or )?distribute this software for any purpose "
        "with or without fee is hereby granted provided"
    ),
    "bsd2_name": f"{_LICENSE_PREFIX_PATTERN}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd3_name": f"{_LICENSE_PREFIX_PATTERN}(?:bsd 3 clause|3 clause bsd|new bsd)",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "use of this software must display the following acknowledge?ment",
    "bsd_endorsement": (
        "to endorse or promote products derived from this software without specific prior "
        "written permission"
    ),
    "apache2_name": f"{_LICENSE_PREFIX_PATTERN}apache(?: software)?(?: license)?{_VERSION_PREFIX_PATTERN}2(?: 0)?",
    "apache_compliance": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_as_is": "distributed under the license is distributed on an as is basis",
    "apache_see": "see the license for the specific language governing permissions",
    "mpl2_name": (
        f"(?:{_LICENSE_PREFIX_PATTERN}|subject to the terms of the )(?:mozilla public license|mpl){_VERSION_PREFIX_PATTERN}2(?: 0)?"
    ),
    "gnu_later": "or (?:at your option )?(?:any later version|later)",
    "gnu_no_warranty": "in the hope that it will be useful but without any warranty",
    "gnu_see": "see the gnu .{0,10}general public license for more details",
    "gnu_copy": "you should have received a copy of the gnu .{0,10}general public license",
    "unlicense_name": f"{_LICENSE_PREFIX_PATTERN}unlicense",
    "unlicense_grant": "free and unencumbered software released into the public domain",
    "cc0_name": f"{_LICENSE_PREFIX_PATTERN}(?:creative commons )?cc0",
    "public_domain": "(?:dedicated to|placed in|released into|this work is in) the public domain",
}

_RULES = [
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement as_is? no_liability?",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_endorsement as_is? no_liability?",
    ),
    LicenseRule(
        "BSD-2-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary as_is no_liability?",
    ),
    LicenseRule("BSD-3-Clause", "permissive", "bsd3_name"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd2_name"),
    LicenseRule("MIT", "permissive", "mit_grant mit_notice as_is? no_liability?"),
    LicenseRule("MIT", "permissive", "mit_name"),
    LicenseRule("ISC", "permissive", "isc_grant|isc_name as_is? no_liability?"),
    LicenseRule(
        "Apache-2.0",
        "permissive",
        "apache2_name apache_compliance? apache_copy? apache_as_is? apache_see?",
    ),
    LicenseRule("MPL-2.0", "copyleft", "mpl2_name"),
    LicenseRule(
        "Unlicense", "public-domain", "unlicense_grant|unlicense_name public_domain?"
    ),
    LicenseRule("CC0-1.0", "public-domain", "public_domain? cc0_name"),
    LicenseRule("LicenseRef-Public-Domain", "public-domain", "public_domain"),
]

# GNU licences as (short name, full name pattern, versions).
_GNU_LICENSES = (
    ("GPL", "general public license", ("2.0", "3.0")),
    ("LGPL", "(?:lesser|library) general public license", ("2.0", "2.1", "3.0")),
    ("AGPL", "affero general public license", ("3.0",)),
)
# Creative Commons licences: element patterns, usage categories and versions.
_CC_ELEMENTS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:s|atives))",
    "SA": "(?:sa|share ?alike)",
}
_CC_USAGE_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no-derivatives",
    "BY-NC": "non-commercial",
    "BY-NC-SA": "non-commercial",
    "BY-NC-ND": "non-commercial",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _build_standard_rule_set() -> LicenseRuleSet:
    sentence_patterns = dict(_SENTENCE_PATTERNS)
    rules = list(_RULES)
    for short_name, full_name_pattern, versions in _GNU_LICENSES:
        for version in versions:
            sentence_id = f"{short_name.lower()}{version.replace('.', '')}_name"
            version_pattern = version.replace(".0", "(?! [1-9](?![0-9]))").replace(
                ".", " "
            )
            sentence_patterns[sentence_id] = (
                f"(?:{_LICENSE_PREFIX_PATTERN}|under the terms of the )(?:gnu )?(?:{full_name_pattern}|{short_name.lower()})"
                f"(?: as published by the free software foundation)?(?: either)?{_VERSION_PREFIX_PATTERN}{version_pattern}"
            )
            optional_suffix = "gnu_no_warranty? gnu_see? gnu_copy?"
            rules += [
                LicenseRule(
                    f"{short_name}-{version}-or-later",
                    "copyleft",
                    f"{sentence_id} gnu_later {optional_suffix}",
                ),
                LicenseRule(
                    f"{short_name}-{version}-only",
                    "copyleft",
                    f"{sentence_id} {optional_suffix}",
                ),
            ]
    for variant, usage in _CC_USAGE_CATEGORIES.items():
        elements_pattern = " ".join(
            _CC_ELEMENTS[element] for element in variant.split("-")
        )
        for version in _CC_VERSIONS:
            sentence_id = (
                f"cc_{variant.lower().replace('-', '_')}{version.replace('.', '')}_name"
            )
            sentence_patterns[sentence_id] = (
                f"{_LICENSE_PREFIX_PATTERN}(?:creative commons|cc)(?: cc)? {elements_pattern}(?: license)?"
                f"{_VERSION_PREFIX_PATTERN}{version.replace('.', ' ')}"
            )
            rules.append(LicenseRule(f"CC-{variant}-{version}", usage, sentence_id))
    keywords = (
        *(
            "licen",
            "copyright",
            "rights",
            "permission",
            "redistribut",
            "warrant",
            "liable",
        ),
        *("acknowledg", "domain", "released", "distributed", "available", "published"),
        *("provided", "governed", "terms"),
    )
    return LicenseRuleSet(keywords, sentence_patterns, tuple(rules))


STANDARD_RULES = _build_standard_rule_set()
