"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Patterns are regular expressions over normalised sentences: lowercased, with the American spelling of
"license", no punctuation except dots in version numbers, and no "version" or "v" before a number.
"""

from typing import NamedTuple

# Ordered from least to most restrictive for reuse.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)


class LicenceRule(NamedTuple):
    """Maps a sequence of sentence ids to a licence, named by its SPDX identifier where one exists.

    ``a|b`` matches either sentence, and a trailing ``?`` makes a step optional.
    """

    licence: str
    category: str
    sentences: str


_UNDER = r"(?:under|subject to|governed by|covered by|license(?: identifier)?)(?: the terms(?: and conditions)? of)?"
_GRANT = rf"{_UNDER}(?: (?:the|a|an|either))?"
_OR = rf"{_GRANT}(?: \S+){{0,6}}? (?:or|and)(?: the)?"
_NAMED = rf"(?:{_GRANT}|{_OR})"
# Optional text between a GNU licence name and its version. Java matches repeated groups recursively, so an
# unbounded quantifier would overflow the stack on text that repeats these words.
_BY_FSF = (
    r"(?: (?:license|\w?gpl|as published by the free software foundation|either)){0,8}"
)

# GNU licence family -> (category, name pattern, versions).
_GNU = {
    "AGPL": (
        "copyleft",
        "(?:gnu )?(?:affero general public license|affero gpl|agpl)",
        ("3.0",),
    ),
    "LGPL": (
        "weak_copyleft",
        "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
        ("2.0", "2.1", "3.0"),
    ),
    "GPL": ("copyleft", "(?:gnu )?(?:general public license|gpl)", ("2.0", "3.0")),
}
# Creative Commons licence categories, condition patterns and versions.
_CC_CATEGORIES = {
    "BY-NC-ND": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_CONDITIONS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:s|atives|ative works))",
    "SA": "(?:sa|share ?alike)",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf"{major}(?:\.0)?(?!\.)" if minor == "0" else rf"{major}\.{minor}"


def _short_name_pattern(name: str) -> str:
    """Build a pattern that matches an ambiguous licence name only next to a licensing keyword."""
    prefix = "(?:licensed under|released under|license|license identifier)"
    return rf"{_NAMED} {name} license|{prefix}(?: the|(?: \S+){{1,3}} or)? {name}"


def _creative_commons_pattern(conditions: str) -> str:
    conditions_pattern = " ".join(
        _CC_CONDITIONS[condition] for condition in conditions.split("-")
    )
    return rf"{_NAMED} (?:cc|creative commons) {conditions_pattern}(?! (?:{'|'.join(_CC_CONDITIONS.values())})\b)"


SENTENCE_PATTERNS = {
    "copyright": r"copyright(?: c)? \d{4}",
    "all_rights_reserved": r"all rights reserved",
    "no_reproduction": r"no part of this \w+ may be (?:reproduced|copied)",
    "mit_name": _short_name_pattern("(?:mit|expat)"),
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"the above copyright notice and this permission notice .{0,40}shall be included",
    "as_is": r"(?:the|this) software is provided .{0,60}as is",
    "isc_name": _short_name_pattern("isc"),
    "isc_permission": r"permission to use copy modify and(?: or)? distribute this software for any purpose",
    "bsd_redistribution": r"redistribution and use in source and binary forms with or without modification",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "bsd_2_name": rf"{_NAMED} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd_3_name": rf"{_NAMED} (?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    "apache_2_name": rf"{_NAMED} apache(?: software)?(?: license)? {_version_pattern('2.0')}",
    "apache_2_title": r"apache license 2\.0 january 2004",
    "apache_compliance": r"you may not use this file except in compliance with the license",
    "apache_copy": r"you may obtain a copy of the license at",
    "apache_as_is": r"distributed under the license is distributed on an as is basis",
    "mpl_2_name": rf"{_NAMED} (?:mozilla public license|mpl) {_version_pattern('2.0')}",
    "epl_2_name": rf"{_NAMED} (?:eclipse public license|epl) {_version_pattern('2.0')}",
    "boost_name": rf"{_NAMED} (?:boost software license|bsl) 1\.0",
    "unlicense": rf"free and unencumbered software released into the public domain|{_NAMED} unlicense",
    "cc0": rf"{_NAMED} (?:cc0|cc zero|creative commons (?:zero|cc0))",
    "public_domain": r"(?:dedicated to|released into|placed in|this \w+ is in) the public domain",
    "or_later": r"or at your option any later version|(?<=gpl \d |gpl \d\.\d |license \d |license \d\.\d )or later",
    "gnu_no_warranty": r"is distributed in the hope that it will be useful",
    **{
        f"{family}-{version}": rf"{_NAMED} {name}{_BY_FSF} {_version_pattern(version)}"
        for family, (_, name, versions) in _GNU.items()
        for version in versions
    },
    **{
        family: rf"{_NAMED} {name}(?!{_BY_FSF} \d)"
        for family, (_, name, _) in _GNU.items()
    },
    **{
        f"CC-{conditions}-{version}": rf"{_creative_commons_pattern(conditions)}(?: license)? {_version_pattern(version)}"
        for conditions in _CC_CATEGORIES
        for version in _CC_VERSIONS
    },
    **{
        f"CC-{conditions}": rf"{_creative_commons_pattern(conditions)}(?!(?: license)? \d)"
        for conditions in _CC_CATEGORIES
    },
}

# Fallback for licence grants that match none of the patterns above.
UNKNOWN_GRANT_PATTERN = r"licensed under|(?:released|distributed|available) under(?: \S+){1,8} license|spdx license identifier"
# Matches sentences stating that a licence does not apply.
NEGATED_GRANT_PATTERN = r"\b(?:not|never|no longer|isn t|aren t)(?: be| been)? (?:licensed|released|distributed|available) under"
# Prefilter: a lowercased text or sentence without any of these keywords contains no notice sentence.
KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "under",
    "subject",
    "governed",
    "covered",
    "distribut",
    "software",
    "domain",
    "reproduced",
    "copied",
    "later",
)

# Rules consume their matched sentences in order, so a longer rule must precede any shorter rule it contains.
RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_redistribution bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenceRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_redistribution bsd_source bsd_binary bsd_endorsement",
    ),
    LicenceRule(
        "BSD-2-Clause", "permissive", "bsd_redistribution bsd_source bsd_binary"
    ),
    LicenceRule("BSD-3-Clause", "permissive", "bsd_3_name"),
    LicenceRule("BSD-2-Clause", "permissive", "bsd_2_name"),
    LicenceRule("MIT", "permissive", "mit_permission mit_notice as_is?"),
    LicenceRule("MIT-0", "permissive", "mit_permission as_is"),
    LicenceRule("MIT", "permissive", "mit_name"),
    LicenceRule("ISC", "permissive", "isc_permission|isc_name as_is?"),
    LicenceRule(
        "Apache-2.0",
        "permissive",
        "apache_2_name|apache_2_title apache_compliance? apache_copy? apache_as_is?",
    ),
    LicenceRule("BSL-1.0", "permissive", "boost_name"),
    LicenceRule("MPL-2.0", "weak_copyleft", "mpl_2_name"),
    LicenceRule("EPL-2.0", "weak_copyleft", "epl_2_name"),
    *(
        LicenceRule(
            f"{family}-{version}{suffix}",
            category,
            f"{family}-{version} {trailing_steps}",
        )
        for family, (category, _, versions) in _GNU.items()
        for version in versions
        for suffix, trailing_steps in (
            ("-or-later", "or_later gnu_no_warranty?"),
            ("-only", "gnu_no_warranty?"),
        )
    ),
    *(
        LicenceRule(family, category, family)
        for family, (category, _, _) in _GNU.items()
    ),
    *(
        LicenceRule(name, category, name)
        for conditions, category in _CC_CATEGORIES.items()
        for name in (
            *(f"CC-{conditions}-{version}" for version in _CC_VERSIONS),
            f"CC-{conditions}",
        )
    ),
    LicenceRule("Unlicense", "public_domain", "public_domain? unlicense"),
    LicenceRule("CC0-1.0", "public_domain", "public_domain? cc0"),
    LicenceRule("Public-Domain", "public_domain", "public_domain"),
    LicenceRule(
        "Unknown", "unknown", "unknown_grant|mit_permission|bsd_redistribution"
    ),
)
# Open licence notices also say "all rights reserved", so this applies only when no rule above matches.
FALLBACK_RULE = LicenceRule(
    "All-Rights-Reserved", "proprietary", "all_rights_reserved|no_reproduction"
)
