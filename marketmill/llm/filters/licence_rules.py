"""Patterns for known licence sentences, and rules that map sentence sequences to licences.

Patterns are Java regular expressions matched against a normalised sentence: lower case, with the American spelling
"license", and with punctuation replaced by single spaces, except for a dot inside a number or a plus sign after one.
"""

from typing import NamedTuple


class LicenceRule(NamedTuple):
    """A rule that maps a sequence of sentences to a licence and its family.

    ``sentences`` lists consecutive sentence ids. ``A|B`` matches either id, and a trailing ``?`` makes a step optional.
    """

    licence: str
    family: str
    sentences: str


# Ordered from least to most restrictive.
LICENCE_FAMILIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)

# Pre-filter: every known sentence contains one of these keywords, so sentences without any are skipped.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "warrant",
    "permission",
    "redistribut",
    "liab",
    "public domain",
    "software",
    "creative",
    "advertising",
    "notice",
    " under",
    "terms",
)

# The distinctive wording of each clause in the standard licence texts and file headers.
_CLAUSE_PATTERNS = {
    "COPYRIGHT": r"copyright (?:c |copyright )?(?:19|20)\d\d",
    "ALL_RIGHTS_RESERVED": "all rights reserved",
    "MIT_PERMISSION": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": "copyright notice and this permission notice (?:including the next paragraph )?shall be included",
    "MIT_AS_IS": "software is provided as is without warranty of any kind",
    "MIT_LIABILITY": "in no event shall .{1,80} be liable for any claim damages or other liability",
    "ISC_PERMISSION": "permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "ISC_NOTICE": "copyright notice and this permission notice appear in all copies",
    "ISC_AS_IS": "disclaims? all warranties with regard to this software",
    "BSD_PERMISSION": "redistribution and use in source and binary forms with or without modification are permitted",
    "BSD_SOURCE": "redistributions of source code must retain the (?:above )?copyright notice",
    "BSD_BINARY": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "BSD_ADVERTISING": "all advertising materials mentioning features or use of this software must display",
    "BSD_ENDORSEMENT": "be used to endorse or promote products derived from this software",
    "BSD_AS_IS": "software is provided by .{1,120} as is and any express(?:ed)? or implied warranties",
    "BSD_LIABILITY": "in no event shall .{1,120} be liable for any direct indirect incidental special",
    "ZLIB_AS_IS": "software is provided as is without any express or implied warranty",
    "ZLIB_LIABILITY": "in no event will the authors be held liable for any damages",
    "ZLIB_PERMISSION": "permission is granted to anyone to use this software for any purpose including commercial",
    "ZLIB_ORIGIN": "origin of this software must not be misrepresented",
    "BOOST_PERMISSION": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "UNLICENSE_RELEASE": "free and unencumbered software released into the public domain",
    "APACHE_COMPLIANCE": "may not use this file except in compliance with the license",
    "APACHE_COPY": "you may obtain a copy of the license at",
    "APACHE_AS_IS": "distributed under the license is distributed on an as is basis",
    "APACHE_SEE": "see the license for the specific language governing (?:permissions|rights) and limitations",
    "GNU_AS_IS": "distributed in the hope that it will be useful but without any warranty",
    "GNU_SEE": "see the gnu (?:lesser |library |affero )?general public license for more details",
    "GNU_COPY": "should have received a copy of the gnu (?:lesser |library |affero )?general public license",
    "GNU_VERBATIM": "everyone is permitted to copy and distribute verbatim copies of this license document",
    "CLASSPATH_EXCEPTION": "as a special exception the copyright holders of this library give you permission to link",
    "PUBLIC_DOMAIN": (
        "(?<!not |not been |unencumbered software )(?:is|are|placed|released|dedicated) (?:hereby )?"
        "(?:in|into|to) the public domain"
    ),
    "APACHE_2_TITLE": r"apache license version 2\.0 january 2004",
    "GPL_2_TITLE": "gnu general public license version 2 june 1991",
    "GPL_3_TITLE": "gnu general public license version 3 29 june 2007",
    "LGPL_2_1_TITLE": r"gnu lesser general public license version 2\.1 february 1999",
    "LGPL_3_TITLE": "gnu lesser general public license version 3 29 june 2007",
    "AGPL_3_TITLE": "gnu affero general public license version 3 19 november 2007",
}

# Grant phrases that precede a licence name, such as "licensed under". Negated phrases do not match.
GRANT_PATTERN = (
    r"(?<!\bnot |\bnot be |\bnever |\bno longer |n t )"
    "(?:(?:(?:re)?licensed|released|distributed|published|available|provided|offered|shared) under"
    "|modify it under|subject to the terms of|governed by|covered by|spdx license identifier|(?<=^ )license)"
)


def _version_pattern(number: str) -> str:
    number_pattern = number.replace(".", r"\.").replace(r"\.0", r"(?:\.0)?")
    return rf"(?: license| as published by the free software foundation| either| version| v)* ?v?{number_pattern}(?![.\d])"


def _gnu_name_patterns() -> dict[str, tuple[str, str]]:
    base_name = "general public license"
    variants = {
        "GPL": (
            "copyleft",
            f"(?<!lesser |library |affero )(?:{base_name}(?: gpl)?|gpl)",
            ("2.0", "3.0"),
        ),
        "LGPL": (
            "weak_copyleft",
            f"(?:(?:lesser|library) {base_name}(?: lgpl)?|lgpl)",
            ("2.0", "2.1", "3.0"),
        ),
        "AGPL": ("copyleft", f"(?:affero {base_name}(?: agpl)?|agpl)", ("3.0",)),
    }
    or_later_pattern = (
        r"(?:\+|(?: of the license)? or (?:at your option )?(?:any )?(?:later|newer))"
    )
    patterns = {}
    for variant, (family, name_pattern, versions) in variants.items():
        for number in versions:
            patterns[f"{variant}-{number}-or-later"] = (
                family,
                name_pattern + _version_pattern(number) + or_later_pattern,
            )
            patterns[f"{variant}-{number}-only"] = (
                family,
                f"{name_pattern}{_version_pattern(number)}(?!{or_later_pattern})",
            )
        patterns[variant] = (
            family,
            f"{name_pattern}(?!(?: [al]?gpl)?(?:{'|'.join(map(_version_pattern, versions))}))",
        )
    return patterns


def _creative_commons_name_patterns() -> dict[str, tuple[str, str]]:
    terms = {
        "NC": "nc|non ?commercial",
        "ND": "nd|no ?deriv(?:s|atives|ative works)",
        "SA": "sa|share ?alike",
    }
    variants = {"": "permissive", "-SA": "copyleft"} | dict.fromkeys(
        ["-ND", "-NC", "-NC-SA", "-NC-ND"], "restricted"
    )
    versions = ("2.0", "2.5", "3.0", "4.0")
    patterns = {}
    for variant, family in variants.items():
        name_pattern = "(?:cc|creative commons) (?:by|attribution)" + "".join(
            f" (?:{terms[t]})" for t in variant.split("-")[1:]
        )
        patterns |= {
            f"CC-BY{variant}-{number}": (
                family,
                name_pattern + _version_pattern(number),
            )
            for number in versions
        }
        excluded_suffixes = [
            *(f" (?:{term})\\b" for term in terms.values()),
            *map(_version_pattern, versions),
        ]
        patterns[f"CC-BY{variant}"] = (
            family,
            f"{name_pattern}(?!{'|'.join(excluded_suffixes)})",
        )
    return patterns


# Maps each SPDX identifier to (family, name pattern). Unversioned licence names get an unversioned identifier.
_LICENCE_NAME_PATTERNS = {
    "MIT": (
        "permissive",
        "(?:mit(?: style)? licenses?|(?<=under |identifier |license |under the | or | and )mit)",
    ),
    "ISC": ("permissive", "isc"),
    "Zlib": ("permissive", "zlib"),
    "BSD-2-Clause": (
        "permissive",
        "(?:bsd 2 clause|(?:2|two) clause bsd|simplified bsd)",
    ),
    "BSD-3-Clause": (
        "permissive",
        "(?:bsd 3 clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)",
    ),
    "BSD": (
        "permissive",
        "(?<!clause |simplified |new |modified |revised )bsd(?: style)? license",
    ),
    "Apache-1.1": ("permissive", "apache(?: software)?" + _version_pattern("1.1")),
    "Apache-2.0": ("permissive", "apache(?: software)?" + _version_pattern("2.0")),
    "BSL-1.0": ("permissive", r"(?:boost software license|bsl 1\.0)"),
    "Artistic-2.0": ("weak_copyleft", "artistic" + _version_pattern("2.0")),
    "MPL-1.1": ("weak_copyleft", "(?:mozilla public|mpl)" + _version_pattern("1.1")),
    "MPL-2.0": ("weak_copyleft", "(?:mozilla public|mpl)" + _version_pattern("2.0")),
    "EPL-1.0": ("weak_copyleft", "(?:eclipse public|epl)" + _version_pattern("1.0")),
    "EPL-2.0": ("weak_copyleft", "(?:eclipse public|epl)" + _version_pattern("2.0")),
    "GFDL": ("copyleft", "(?:free documentation license|gfdl)"),
    "CC0-1.0": ("public_domain", "(?:cc0|creative commons zero)"),
    "Unlicense": ("public_domain", "unlicense"),
    **_gnu_name_patterns(),
    **_creative_commons_name_patterns(),
}

SENTENCE_PATTERNS = _CLAUSE_PATTERNS | {
    f"UNDER_{licence}": rf"{GRANT_PATTERN} (?:\S+ ){{0,12}}?{name_pattern}"
    for licence, (_, name_pattern) in _LICENCE_NAME_PATTERNS.items()
}

# Order matters: a rule consumes the sentences it matches, so a licence must precede any shorter one that it contains.
RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        "BSD_PERMISSION BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSEMENT",
    ),
    LicenceRule(
        "BSD-3-Clause",
        "permissive",
        "BSD_PERMISSION BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT BSD_AS_IS?",
    ),
    LicenceRule(
        "BSD-2-Clause", "permissive", "BSD_PERMISSION BSD_SOURCE BSD_BINARY BSD_AS_IS?"
    ),
    LicenceRule(
        "Unlicense",
        "public_domain",
        "UNLICENSE_RELEASE PUBLIC_DOMAIN? MIT_AS_IS? MIT_LIABILITY?",
    ),
    LicenceRule("BSL-1.0", "permissive", "BOOST_PERMISSION MIT_AS_IS?"),
    LicenceRule(
        "MIT", "permissive", "MIT_PERMISSION MIT_NOTICE MIT_AS_IS? MIT_LIABILITY?"
    ),
    LicenceRule("MIT-0", "permissive", "MIT_PERMISSION MIT_AS_IS MIT_LIABILITY?"),
    LicenceRule("ISC", "permissive", "ISC_PERMISSION ISC_NOTICE ISC_AS_IS?"),
    LicenceRule("0BSD", "permissive", "ISC_PERMISSION ISC_AS_IS"),
    LicenceRule(
        "Zlib", "permissive", "ZLIB_AS_IS? ZLIB_LIABILITY? ZLIB_PERMISSION ZLIB_ORIGIN"
    ),
    *(
        LicenceRule(
            f"{licence} WITH Classpath-exception-2.0",
            "weak_copyleft",
            f"UNDER_{licence} GNU_AS_IS? GNU_SEE? GNU_COPY? UNKNOWN? CLASSPATH_EXCEPTION",
        )
        for licence in ("GPL-2.0-only", "GPL-2.0-or-later")
    ),
    LicenceRule("Apache-2.0", "permissive", "APACHE_2_TITLE"),
    LicenceRule("GPL-2.0-only", "copyleft", "GPL_2_TITLE COPYRIGHT? GNU_VERBATIM"),
    LicenceRule("GPL-3.0-only", "copyleft", "GPL_3_TITLE COPYRIGHT? GNU_VERBATIM"),
    LicenceRule(
        "LGPL-2.1-only", "weak_copyleft", "LGPL_2_1_TITLE COPYRIGHT? GNU_VERBATIM"
    ),
    LicenceRule(
        "LGPL-3.0-only", "weak_copyleft", "LGPL_3_TITLE COPYRIGHT? GNU_VERBATIM"
    ),
    LicenceRule("AGPL-3.0-only", "copyleft", "AGPL_3_TITLE COPYRIGHT? GNU_VERBATIM"),
    *(
        LicenceRule(licence, family, f"UNDER_{licence}")
        for licence, (family, _) in _LICENCE_NAME_PATTERNS.items()
    ),
    LicenceRule("Public-Domain", "public_domain", "PUBLIC_DOMAIN"),
)

# Open licences often begin with "all rights reserved" too, so this rule applies only when no other rule matches.
FALLBACK_RULE = LicenceRule("All-Rights-Reserved", "proprietary", "ALL_RIGHTS_RESERVED")
