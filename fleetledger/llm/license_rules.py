"""Licence name patterns, sentence patterns and the sequence rules used to detect licence notices.

All patterns match normalised text: lowercased, with punctuation replaced by single spaces.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

UNKNOWN = "LicenseRef-Unknown"
RESERVED = "LicenseRef-All-Rights-Reserved"
PUBLIC_DOMAIN = "LicenseRef-Public-Domain"

# Ordered from least to most restrictive.
TERMS = (
    "none",
    "public_domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)

_CREATIVE_COMMONS = r"(?:cc by|creative commons (?:attribution|by))"
_NON_COMMERCIAL = r"(?:nc|non ?commercial)"
_NO_DERIVATIVES = r"(?:nd|no ?deriv(?:s|atives|ative works))"
_SHARE_ALIKE = r"(?:sa|share ?alike)"

# Maps each licence family's SPDX identifier prefix to its terms and name pattern. The first match takes precedence.
FAMILIES = {
    "AGPL": ("copyleft", r"(?:gnu )?(?:affero (?:general public|gpl)|agpl)"),
    "LGPL": (
        "copyleft",
        r"(?:gnu )?(?:(?:lesser|library) (?:general public|gpl)|lgpl)",
    ),
    "GPL": ("copyleft", r"(?:gnu )?(?:general public(?= license)|gpl)"),
    "GFDL": ("copyleft", r"gnu free documentation|gfdl"),
    "MPL": ("copyleft", r"mozilla public|mpl"),
    "EPL": ("copyleft", r"eclipse public|epl"),
    "EUPL": ("copyleft", r"european union public|eupl"),
    "Apache": ("permissive", r"apache(?: software)?"),
    "MIT": ("permissive", r"mit|expat"),
    "ISC": ("permissive", r"isc"),
    "Zlib": ("permissive", r"zlib"),
    "BSL": ("permissive", r"boost software|bsl(?= 1\.0)"),
    "BSD-2-Clause": ("permissive", r"bsd 2 clause|(?:2 clause|simplified) bsd"),
    "BSD-3-Clause": (
        "permissive",
        r"bsd 3 clause|(?:3 clause|new|revised|modified) bsd",
    ),
    "BSD-4-Clause": ("permissive", r"bsd 4 clause|(?:4 clause|original) bsd"),
    "BSD": ("permissive", r"bsd(?: style)?"),
    "CC-BY-NC-ND": (
        "restricted",
        f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_NO_DERIVATIVES}",
    ),
    "CC-BY-NC-SA": (
        "restricted",
        f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_SHARE_ALIKE}",
    ),
    "CC-BY-NC": ("restricted", f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL}"),
    "CC-BY-ND": ("restricted", f"{_CREATIVE_COMMONS} {_NO_DERIVATIVES}"),
    "CC-BY-SA": ("copyleft", f"{_CREATIVE_COMMONS} {_SHARE_ALIKE}"),
    "CC-BY": ("permissive", _CREATIVE_COMMONS),
    "CC0": ("public_domain", r"cc0|(?:cc|creative commons) zero"),
    "Unlicense": ("public_domain", r"unlicense"),
}

_OTHER_TERMS = {
    UNKNOWN: "unknown",
    RESERVED: "proprietary",
    PUBLIC_DOMAIN: "public_domain",
}
_UNVERSIONED = ("MIT", "ISC", "Zlib", "BSD", "Unlicense")

_LICENSE_NAME = re.compile(
    r"(?:(?:the|a|an|either) )*(?:(?:version |v ?)(?P<leading>\d(?:\.\d)?) of the )?"
    rf"(?:{'|'.join(f'(?P<family{idx}>{pattern})' for idx, (_, pattern) in enumerate(FAMILIES.values()))})"
    r"(?: license)?(?: as published by the free software foundation)?(?: either)?"
    r"(?: ?(?:version |v ?)?(?P<version>\d(?:\.\d)?))?(?: international| unported)?(?: (?:of the |public )?license)?"
    r"(?: only|(?P<later>\+| or (?:at your option )?(?:any )?later(?: version)?))?(?![^ ])"
)
_UNKNOWN_LICENSE_NAME = re.compile(r"(?:the|a|an) (?:[^ ]+ ){1,5}?license\b")
_LICENSE_CONJUNCTION = re.compile(r" (?:and or|or|and) (?:under )?")


def parse_license_names(sentence: str, position: int) -> list[str]:
    """Parse licence names joined by "or" or "and", starting at ``position``, and return their SPDX identifiers."""
    license_ids = []
    while match := _LICENSE_NAME.match(sentence, position):
        family = next(
            family for idx, family in enumerate(FAMILIES) if match[f"family{idx}"]
        )
        version = (
            None
            if family.startswith(_UNVERSIONED)
            else match["version"] or match["leading"]
        )
        license_id = f"{family}-{float(version)}" if version else family
        if version and family.endswith(("GPL", "GFDL")):
            license_id += "-or-later" if match["later"] else "-only"
        license_ids.append(license_id)
        if not (conjunction := _LICENSE_CONJUNCTION.match(sentence, match.end())):
            break
        position = conjunction.end()
    return license_ids or (
        [UNKNOWN] if _UNKNOWN_LICENSE_NAME.match(sentence, position) else []
    )


def terms_of(license_id: str) -> str:
    """Return the licence's category from ``TERMS``."""
    return (
        _OTHER_TERMS.get(license_id)
        or FAMILIES[re.sub(r"-\d\.\d.*", "", license_id)][0]
    )


@dataclass(frozen=True)
class SentencePattern:
    """A known sentence's required keyword (``cue``), its regex, and whether a licence name must follow the match."""

    cue: str
    pattern: str
    names_license: bool = False


_GRANTED = (
    r"(?:licensed|released|distributed|published|available|provided|offered|shared)"
)

# Distinctive phrases from standard notices and licence texts. At a given position, earlier patterns take precedence.
SENTENCE_PATTERNS = {
    "spdx_tag": SentencePattern("spdx", r"spdx license identifier ", True),
    "license_field": SentencePattern("licen", r"^license ", True),
    "gnu_grant": SentencePattern(
        "redistribut",
        r"you can redistribute it and or modify it under the terms of ",
        True,
    ),
    "subject_to": SentencePattern(
        "subject", r"(?:form|file) (?:is|are) subject to (?:the terms of )?", True
    ),
    "governed_by": SentencePattern(
        "governed", r"use of this source code is governed by ", True
    ),
    "licensed_under": SentencePattern(
        "under",
        rf"{_GRANTED} (?:to you )?under (?:the terms (?:and conditions )?of )?",
        True,
    ),
    "gnu_no_warranty": SentencePattern(
        "warrant", r"in the hope that it will be useful but without any warranty"
    ),
    "gnu_see_details": SentencePattern(
        "licen", r"see the gnu (?:\w+ )?general public license for more details"
    ),
    "gnu_copy": SentencePattern(
        "licen",
        r"you should have received a copy of the gnu (?:\w+ )?general public license",
    ),
    "apache_compliance": SentencePattern(
        "licen", r"you may not use this file except in compliance with the license"
    ),
    "apache_copy": SentencePattern("licen", r"you may obtain a copy of the license at"),
    "apache_as_is": SentencePattern(
        "warrant", r"on an as is basis without warranties or conditions of any kind"
    ),
    "apache_see": SentencePattern(
        "licen", r"see the license for the specific language governing permissions"
    ),
    "mit_grant": SentencePattern(
        "permission",
        r"permission is hereby granted free of charge to any person obtaining a copy",
    ),
    "mit_notice": SentencePattern(
        "permission",
        r"this permission notice (?:including the next paragraph )?shall be included",
    ),
    "as_is": SentencePattern(
        "warrant", r"the software is provided as is without warranty of any kind"
    ),
    "bsd_grant": SentencePattern(
        "redistribut",
        r"redistribution and use in source and binary forms with or without",
    ),
    "bsd_source": SentencePattern(
        "redistribut", r"redistributions of source code must retain"
    ),
    "bsd_binary": SentencePattern(
        "redistribut", r"redistributions in binary form must reproduce"
    ),
    "bsd_advertising": SentencePattern(
        "software",
        r"all advertising materials mentioning features or use of this software",
    ),
    "bsd_endorsement": SentencePattern(
        "software", r"be used to endorse or promote products derived from this software"
    ),
    "bsd_as_is": SentencePattern(
        "warrant", r"as is and any express(?:ed)? or implied warranties"
    ),
    "isc_grant": SentencePattern(
        "permission",
        r"permission to use copy modify and (?:or )?distribute this software for any",
    ),
    "isc_as_is": SentencePattern(
        "warrant", r"is provided as is and (?:\w+ ){1,4}disclaims? all warranties"
    ),
    "zlib_grant": SentencePattern(
        "permission",
        r"permission is granted to anyone to use this software for any purpose",
    ),
    "zlib_origin": SentencePattern(
        "software", r"the origin of this software must not be misrepresented"
    ),
    "unlicense_grant": SentencePattern(
        "software",
        r"this is free and unencumbered software released into the public domain",
    ),
    "unlicense_freedom": SentencePattern(
        "software", r"anyone is free to copy modify publish use .{0,30} this software"
    ),
    "dedication": SentencePattern(
        "domain",
        r"(?:dedicated to|released into|placed in(?:to)?|work is in) the public domain",
    ),
    "rights_reserved": SentencePattern("rights", r"all rights reserved"),
}


@dataclass(frozen=True)
class NoticeRule:
    """An ordered sequence of sentence identifiers that forms a notice; a ``?`` suffix marks a sentence as optional.

    If ``license`` is not set, the notice applies to the licences named in the matched sentences.
    """

    name: str
    sentences: str
    license: str | None = None


_BSD_START = "rights_reserved? bsd_grant bsd_source bsd_binary"

# Order matters: earlier rules consume their sentences first, so a longer licence is not matched as a shorter one that
# it contains, and the usual "all rights reserved" before a grant is not classified as proprietary.
RULES = (
    NoticeRule(
        "bsd_4_text",
        f"{_BSD_START} bsd_advertising bsd_endorsement bsd_as_is?",
        "BSD-4-Clause",
    ),
    NoticeRule(
        "bsd_3_text", f"{_BSD_START} bsd_endorsement bsd_as_is?", "BSD-3-Clause"
    ),
    NoticeRule("bsd_2_text", f"{_BSD_START} bsd_as_is?", "BSD-2-Clause"),
    NoticeRule("mit_text", "rights_reserved? mit_grant mit_notice as_is?", "MIT"),
    NoticeRule("isc_text", "rights_reserved? isc_grant isc_as_is", "ISC"),
    NoticeRule("zlib_text", "rights_reserved? zlib_grant zlib_origin", "Zlib"),
    NoticeRule(
        "unlicense_text", "unlicense_grant unlicense_freedom? as_is?", "Unlicense"
    ),
    NoticeRule(
        "gnu_header",
        "rights_reserved? gnu_grant gnu_no_warranty? gnu_see_details? gnu_copy?",
    ),
    NoticeRule(
        "apache_header",
        "rights_reserved? licensed_under apache_compliance apache_copy? apache_as_is? apache_see?",
    ),
    NoticeRule("file_header", "rights_reserved? subject_to"),
    NoticeRule("source_header", "rights_reserved? governed_by"),
    NoticeRule("spdx_tag", "rights_reserved? spdx_tag"),
    NoticeRule("field", "license_field"),
    NoticeRule("statement", "licensed_under"),
    NoticeRule("dedication", "dedication", PUBLIC_DOMAIN),
    NoticeRule("reservation", "rights_reserved", RESERVED),
)
