"""Templates for common licenses and license notices, in the markup of :mod:`slipgauge.llm.token_automata`."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text pattern and the label it assigns. ``kind`` is a short phrase, a notice or the license terms."""

    label: str
    kind: str
    markup: str


PHRASE = "phrase"
NOTICE = "notice"
TERMS = "terms"


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _one_of(*phrases: str) -> str:
    return f'<<var;name="wording";match="{"|".join(phrases)}">>'


def _party_name(max_words: int) -> str:
    return f'<<var;name="party";words=1-{max_words}>>'


_LICENSE = _one_of("license", "licence")
_SOFTWARE = _one_of("software", "materials", "work")
_UNDER_CLAUSE = (
    f"under {_optional('the terms of')} {_optional(_one_of('the', 'a', 'an'))}"
)
_SPDX_PREFIX = "SPDX-License-Identifier:"


def _version_markup(major: int, minor: int = 0) -> str:
    major_markup = _one_of(f"version {major}", f"v{major}", f"v {major}", f"{major}")
    return f"{major_markup} {minor or _optional('0')}"


def _gnu_templates(
    label: str, title: str, major: int, minor: int = 0
) -> list[LicenseTemplate]:
    publisher = _optional(
        f"as published by the Free Software Foundation {_optional('either')}"
    )
    return [
        LicenseTemplate(
            label,
            NOTICE,
            f"GNU {title} Public {_LICENSE} {publisher} {_version_markup(major, minor)}",
        ),
        LicenseTemplate(label, NOTICE, f"{_SPDX_PREFIX} {label}"),
    ]


def _creative_commons_template(label: str, *conditions: str) -> LicenseTemplate:
    version = f"{_one_of('1.0', '2.0', '2.5', '3.0', '4.0', 'license', 'licence')} {_optional('International')}"
    return LicenseTemplate(
        label,
        NOTICE,
        " ".join(
            [_one_of("Creative Commons Attribution", "CC BY"), *conditions, version]
        ),
    )


_NON_COMMERCIAL = _one_of("NC", "NonCommercial", "Non-Commercial")
_SHARE_ALIKE = _one_of("SA", "ShareAlike", "Share-Alike")
_NO_DERIVATIVES = _one_of("ND", "NoDerivatives", "NoDerivs", "No Derivatives")

_MIT_TERMS = f"""
    Permission is hereby granted, free of charge, to any person obtaining a copy of this {_SOFTWARE}
    {_optional(f"and associated documentation files (the {_SOFTWARE})")}, to deal in the {_SOFTWARE} without
    restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
    and/or sell copies of the {_SOFTWARE}, and to permit persons to whom the {_SOFTWARE} {_one_of("is", "are")}
    furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
    {_optional("(including the next paragraph)")} shall be included in all copies or substantial portions of the
    {_SOFTWARE}."""

_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: {_optional("1.")} Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. {_optional("2.")} Redistributions in binary form must
    reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution."""

_BSD_NO_ENDORSEMENT = f"""
    {_optional("3.")} Neither the name of {_party_name(12)} nor the names of {_optional("its")} contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = (
    f"This software is provided {_optional(f'by {_party_name(12)}')} as is"
)

_ISC_TERMS = f"""
    Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with or without fee
    is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

# Short phrases that match wherever their words appear consecutively.
BASE_PHRASES = (
    LicenseTemplate("mit", PHRASE, "under the mit license"),
    LicenseTemplate("apache-2", PHRASE, "apache license version 2"),
    LicenseTemplate("cc-by-nc", PHRASE, "cc by nc"),
)

TEMPLATES = (
    *BASE_PHRASES,
    LicenseTemplate("mit", TERMS, _MIT_TERMS),
    LicenseTemplate(
        "mit", NOTICE, f"{_UNDER_CLAUSE} MIT {_optional('style')} {_LICENSE}"
    ),
    LicenseTemplate("mit", NOTICE, f"{_SPDX_PREFIX} MIT"),
    LicenseTemplate(
        "apache-2",
        NOTICE,
        f"{_UNDER_CLAUSE} Apache {_optional('Software')} {_optional(_LICENSE)} {_version_markup(2)}",
    ),
    LicenseTemplate("apache-2", NOTICE, f"{_SPDX_PREFIX} Apache-2.0"),
    LicenseTemplate("bsd-2-clause", TERMS, f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    LicenseTemplate("bsd-2-clause", NOTICE, f"{_SPDX_PREFIX} BSD-2-Clause"),
    LicenseTemplate(
        "bsd-3-clause",
        TERMS,
        f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT} {_optional(_BSD_DISCLAIMER)}",
    ),
    LicenseTemplate("bsd-3-clause", NOTICE, f"{_SPDX_PREFIX} BSD-3-Clause"),
    LicenseTemplate("isc", TERMS, _ISC_TERMS),
    LicenseTemplate("isc", NOTICE, f"{_UNDER_CLAUSE} ISC {_LICENSE}"),
    LicenseTemplate("mpl-2", NOTICE, f"Mozilla Public {_LICENSE} {_version_markup(2)}"),
    *_gnu_templates("gpl-2", "General", 2),
    *_gnu_templates("gpl-3", "General", 3),
    *_gnu_templates("lgpl-2.1", "Lesser General", 2, 1),
    *_gnu_templates("lgpl-3", "Lesser General", 3),
    *_gnu_templates("agpl-3", "Affero General", 3),
    _creative_commons_template("cc-by"),
    _creative_commons_template("cc-by-sa", _SHARE_ALIKE),
    _creative_commons_template("cc-by-nd", _NO_DERIVATIVES),
    _creative_commons_template("cc-by-nc", _NON_COMMERCIAL),
    _creative_commons_template("cc-by-nc-sa", _NON_COMMERCIAL, _SHARE_ALIKE),
    _creative_commons_template("cc-by-nc-nd", _NON_COMMERCIAL, _NO_DERIVATIVES),
    LicenseTemplate(
        "cc0",
        NOTICE,
        f"{_one_of('CC0', 'Creative Commons Zero')} {_version_markup(1)} {_optional('Universal')}",
    ),
    LicenseTemplate(
        "unlicense",
        TERMS,
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate(
        "all-rights-reserved",
        NOTICE,
        f"{_optional(f'Copyright {_party_name(12)}')} All rights reserved.",
    ),
)
