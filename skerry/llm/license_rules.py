"""Licence sentence patterns and the rules that map sequences of them to licences.

Patterns match normalised text: lowercase, American spelling, and each run of non-alphanumeric
characters collapsed to a single space. If multiple patterns or rules match at the same position,
the first one listed takes precedence.
"""

from typing import NamedTuple

CATEGORIES = (
    "public-domain permissive weak-copyleft copyleft restricted proprietary".split()
)
"""Licence categories, ordered from least to most restrictive."""

KEYWORDS = """
    licen copyright rights under domain permission redistribut warrant liable endorse
    acknowledg misrepresent notice
""".split()
"""Prefilter keywords. Every known sentence contains one, so other sentences can be skipped."""


class LicenseRule(NamedTuple):
    """A licence and its ordered sentence patterns; a ``?`` suffix marks an optional sentence."""

    license: str
    category: str
    sentences: str


class _NamedLicense(NamedTuple):
    license: str
    category: str
    name: str


def _version(version: str) -> str:
    digits = version.replace(".0", "(?: 0)?").replace(".", " ")
    return rf" ?(?:version |v ?)?{digits}(?! [1-9]\b)"


def _gnu_licenses() -> list[_NamedLicense]:
    families = [
        ("AGPL", "copyleft", "affero (?:general public license|gpl)|agpl", ["3.0"]),
        (
            "LGPL",
            "weak-copyleft",
            "(?:lesser|library) (?:general public license|gpl)|lgpl",
            ["3.0", "2.1", "2.0"],
        ),
        ("GPL", "copyleft", "general public license|gpl", ["3.0", "2.0"]),
        ("GFDL", "copyleft", "free documentation license|g?fdl", ["1.3", "1.2"]),
    ]
    publisher = (
        "(?: [al]?gpl)?(?: as published by the free software foundation)?(?: either)?"
    )
    or_later = "(?: of the license)? or (?:at your option )?(?:any )?later(?: version)?"
    licenses = []
    for family, category, aliases, versions in families:
        pattern = f"(?:gnu )?(?:{aliases})"
        for version in versions:
            versioned = pattern + publisher + _version(version)
            licenses.append(
                _NamedLicense(
                    f"{family}-{version}-or-later", category, versioned + or_later
                )
            )
            licenses.append(
                _NamedLicense(
                    f"{family}-{version}-only", category, f"{versioned}(?: only)?"
                )
            )
        licenses.append(_NamedLicense(family, category, pattern))
    return licenses


def _creative_commons_licenses() -> list[_NamedLicense]:
    terms = {
        "BY": "(?:by|attribution)",
        "NC": "(?:nc|non ?commercial)",
        "ND": "(?:nd|no ?deriv(?:ative)?s)",
        "SA": "(?:sa|share ?alike)",
    }
    variants = {
        "BY-NC-ND": "restricted",
        "BY-NC-SA": "restricted",
        "BY-NC": "restricted",
        "BY-ND": "restricted",
        "BY-SA": "copyleft",
        "BY": "permissive",
    }
    licenses = []
    for variant, category in variants.items():
        pattern = " ".join(
            ["(?:cc|creative commons(?: cc)?)", *map(terms.get, variant.split("-"))]
        )
        for version in ("4.0", "3.0", "2.0"):
            licenses.append(
                _NamedLicense(
                    f"CC-{variant}-{version}", category, pattern + _version(version)
                )
            )
        licenses.append(_NamedLicense(f"CC-{variant}", category, pattern))
    return licenses


# Licences recognised in one-sentence notices, with SPDX identifiers where the version is given.
_NAMED_LICENSES = [
    _NamedLicense("MIT", "permissive", "mit|expat"),
    _NamedLicense("ISC", "permissive", "isc"),
    _NamedLicense("Zlib", "permissive", "zlib"),
    _NamedLicense(
        "Apache-2.0",
        "permissive",
        "apache(?: software)?(?: license)?" + _version("2.0"),
    ),
    _NamedLicense("Apache", "permissive", "apache(?: software)? license"),
    _NamedLicense(
        "BSD-3-Clause",
        "permissive",
        "bsd 3 clause|(?:3 clause|new|modified|revised) bsd",
    ),
    _NamedLicense(
        "BSD-2-Clause", "permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"
    ),
    _NamedLicense("BSD", "permissive", "bsd(?: style)?"),
    _NamedLicense("BSL-1.0", "permissive", "boost software license|bsl 1 0"),
    _NamedLicense(
        "MPL-2.0", "weak-copyleft", "(?:mozilla public license|mpl)" + _version("2.0")
    ),
    _NamedLicense(
        "EPL-2.0", "weak-copyleft", "(?:eclipse public license|epl)" + _version("2.0")
    ),
    _NamedLicense(
        "EPL-1.0", "weak-copyleft", "(?:eclipse public license|epl)" + _version("1.0")
    ),
    _NamedLicense("Unlicense", "public-domain", "unlicense"),
    _NamedLicense(
        "CC0-1.0",
        "public-domain",
        "(?:creative commons )?cc0(?: 1 0)?|creative commons zero",
    ),
    *_gnu_licenses(),
    *_creative_commons_licenses(),
]

_LICENSED_UNDER = (
    "(?:licensed|released|distributed|published|provided|available|modify (?:it|this document)) "
    "(?:to you )?under"
)

NOTICE_PREFIX = (
    rf"(?:\b(?:{_LICENSED_UNDER}|subject to|governed by|spdx license identifier)|^license|\G (?:or|and))"
    "(?: the terms(?: and conditions)? of)?(?: either)?(?: the| an?)? "
)
"""Matches the text before a licence name. An "or" or "and" right after a name starts a new notice."""

NOTICES = {
    f"{entry.license}_notice": f"(?:{entry.name})(?: license)?"
    for entry in _NAMED_LICENSES
}
"""Licence name patterns that form a notice when preceded by ``NOTICE_PREFIX``."""

# Sentences from full licence texts and headers, each matched by a distinctive clause.
CLAUSES = {
    "denial": "(?:not|never|no longer|[a-z]+n t) (?:be |been )?"
    f"(?:{_LICENSED_UNDER}|subject to|governed by)",
    "copyright": "copyright (?:c )?[0-9]{4}",
    "rights_reserved": "all rights reserved",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": "the above copyright notice and this permission notice shall be included",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any "
    "purpose with or without fee is hereby granted",
    "isc_condition": "provided that the above copyright notice and this permission notice appear",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification "
    "are permitted",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "this software must display the following acknowledge?ment",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "zlib_altered": "must not be misrepresented as being the original software",
    "zlib_retain": "this notice may not be removed or altered from any source distribution",
    "boost_grant": "permission is hereby granted free of charge to any person or organization",
    "unlicense_grant": "free and unencumbered software released into the public domain",
    "dedication": "(?:dedicated to|released into|placed in|this (?:work|file|code) is in) the "
    "public domain",
    "apache_compliance": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at",
    "gnu_hope": "in the hope that it will be useful but without any warranty",
    "gnu_copy": "you should have received a copy of the gnu (?:[a-z]+ )?general public license",
    "as_is": "is provided (?:[a-z0-9]+ ){0,12}?as is (?:[a-z]+ ){1,8}?warrant(?:y|ies)",
    "no_liability": "in no event (?:shall|will) (?:[a-z0-9]+ ){1,12}?be liable",
    "no_copying": "(?:be|is) (?:[a-z]+ ){1,20}?without (?:the )?(?:prior |express )+written "
    "permission",
}

_BSD = "bsd_grant bsd_source bsd_binary"
_DISCLAIMER = "as_is? no_liability?"
_HEADER_TAIL = "apache_compliance? apache_copy? gnu_hope? gnu_copy?"

RULES = [
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD} bsd_advertising bsd_endorsement {_DISCLAIMER}",
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD} bsd_endorsement {_DISCLAIMER}"),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD} {_DISCLAIMER}"),
    LicenseRule("MIT", "permissive", f"mit_grant mit_condition {_DISCLAIMER}"),
    LicenseRule("MIT-0", "permissive", "mit_grant as_is no_liability"),
    LicenseRule("ISC", "permissive", f"isc_grant isc_condition {_DISCLAIMER}"),
    LicenseRule("0BSD", "permissive", "isc_grant as_is no_liability"),
    LicenseRule(
        "Zlib", "permissive", "zlib_grant zlib_origin zlib_altered zlib_retain"
    ),
    LicenseRule("BSL-1.0", "permissive", f"boost_grant {_DISCLAIMER}"),
    LicenseRule("Unlicense", "public-domain", f"unlicense_grant {_DISCLAIMER}"),
    *(
        LicenseRule(name, category, f"{name}_notice {_HEADER_TAIL}")
        for name, category, _ in _NAMED_LICENSES
    ),
    LicenseRule("Public-Domain", "public-domain", "dedication"),
    LicenseRule("All-Rights-Reserved", "proprietary", "rights_reserved no_copying?"),
    LicenseRule("All-Rights-Reserved", "proprietary", "no_copying"),
]

RULE_PREFIX = "(?:copyright (?:rights_reserved )?){0,20}"
"""Copyright lines directly before a licence match as part of it, not as All-Rights-Reserved."""
