"""Templates for the full texts, notices and mentions of common public licenses."""

from typing import NamedTuple

# Confidence that the license applies to the document, by type of match.
FULL_TEXT_SCORE = 1.0
NOTICE_SCORE = 0.8
MENTION_SCORE = 0.4


class Template(NamedTuple):
    """License text in the markup described in ``automata``, with the label and score assigned to its matches."""

    label: str
    score: float
    markup: str


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _one_of(*choices: str) -> str:
    return f'<<var;name="wording";match="{"|".join(choices)}">>'


_NAME = '<<var;name="name";match=".{1,80}">>'
_BULLET = '<<var;name="bullet";match=".{0,2}">>'
_SOFTWARE = _one_of("software", "materials")
_THE = _optional("the")

_MIT = f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and {_optional("or")}
associated documentation files (the "{_SOFTWARE}"), to deal in the {_SOFTWARE} without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
{_SOFTWARE}, and to permit persons to whom the {_one_of("software is", "materials are")} furnished to do so, subject
to the following conditions: The above copyright notice and this permission notice
{_optional("(including the next paragraph)")} shall be included in all copies or substantial portions of the
{_SOFTWARE}. THE {_one_of("SOFTWARE IS", "MATERIALS ARE")} PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
{_one_of("NONINFRINGEMENT", "NON-INFRINGEMENT")}. IN NO EVENT SHALL {_NAME} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
{_SOFTWARE} OR THE USE OR OTHER DEALINGS IN THE {_SOFTWARE}.
"""

_ISC = f"""
Permission to use, copy, modify, and {_optional("or")} distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND {_NAME} {_one_of("DISCLAIMS", "DISCLAIM")} ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {_NAME} BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

_BSD_CONDITIONS = f"""
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: {_BULLET} Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. {_BULLET} Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution.
"""

_BSD_NO_ENDORSEMENT = f"""
{_BULLET} {_one_of("Neither the name of", "Neither the names of", "The name of")} {_NAME} may {_optional("not")} be
used to endorse or promote products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = f"""
THIS SOFTWARE IS PROVIDED {_optional(f"BY {_NAME}")} "AS IS" AND ANY {_one_of("EXPRESS", "EXPRESSED")} OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {_NAME} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY,
OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_APACHE_HEADER = f"""
under the Apache License, Version 2.0 (the "License"); you may not use {_NAME} except in compliance with the License.
You may obtain a copy of the License {_NAME} Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
express or implied. See the License for the specific language governing permissions and limitations under the License.
"""

_MOZILLA_HEADER = f"""
This Source Code Form is subject to the terms of the Mozilla Public License, {_one_of("v", "version")} 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at
"""

_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.
"""

# GNU license labels, mapped to the qualifier that distinguishes each name from the plain GPL.
_GNU_KINDS = {"gpl": "", "lgpl": _one_of("Lesser", "Library"), "agpl": "Affero"}

# The Creative Commons licenses and the full names of their conditions.
_CREATIVE_COMMONS_LICENSES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CREATIVE_COMMONS_CONDITIONS = {
    "by": "Attribution",
    "sa": _one_of("ShareAlike", "Share Alike"),
    "nd": _one_of("NoDerivatives", "NoDerivs", "No Derivatives"),
    "nc": _one_of("NonCommercial", "Non Commercial"),
}

# Labels that are also a prefix of the license's SPDX identifier.
_IDENTIFIERS = (
    "mit",
    "isc",
    "bsd-2-clause",
    "bsd-3-clause",
    "apache",
    "mpl",
    "gpl",
    "lgpl",
    "agpl",
    "unlicense",
)


def _build_gnu_templates(label: str, qualifier: str) -> list[Template]:
    name = f"GNU {qualifier} General Public License"
    header = f"""is free software: you can redistribute it and/or modify it under the terms of the {name}
        {_optional(f"version {_NAME}")} as published by the Free Software Foundation"""
    notice = f"under the {_optional('terms of the')} {name}"
    return [
        Template(label, FULL_TEXT_SCORE, header),
        Template(label, NOTICE_SCORE, notice),
    ]


def _build_creative_commons_templates(conditions: str) -> list[Template]:
    # Require a trailing version or "license" so that the template does not also match licenses with more conditions.
    suffix = _one_of("1 0", "2 0", "2 5", "3 0", "4 0", "license", "licence")
    full_name = " ".join(
        _CREATIVE_COMMONS_CONDITIONS[condition] for condition in conditions.split("-")
    )
    names = (f"CC {conditions}", f"Creative Commons {full_name}")
    return [
        Template(f"cc-{conditions}", NOTICE_SCORE, f"{name} {suffix}") for name in names
    ]


MENTION_TEMPLATES = (
    Template("mit", MENTION_SCORE, "MIT license"),
    Template("apache", MENTION_SCORE, "Apache license"),
    Template("gpl", MENTION_SCORE, "General Public License"),
)

TEMPLATES = (
    *MENTION_TEMPLATES,
    Template("mit", FULL_TEXT_SCORE, _MIT),
    Template("isc", FULL_TEXT_SCORE, _ISC),
    Template("bsd-2-clause", FULL_TEXT_SCORE, _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template(
        "bsd-3-clause",
        FULL_TEXT_SCORE,
        _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    ),
    Template("apache", FULL_TEXT_SCORE, _APACHE_HEADER),
    Template("mpl", FULL_TEXT_SCORE, _MOZILLA_HEADER),
    Template("unlicense", FULL_TEXT_SCORE, _UNLICENSE),
    Template(
        "mit",
        NOTICE_SCORE,
        f"under {_optional('the terms of')} {_THE} MIT {_one_of('license', 'licence')}",
    ),
    Template(
        "apache",
        NOTICE_SCORE,
        f"under {_optional('the terms of')} {_THE} Apache {_optional('2.0')} License",
    ),
    Template("cc0", NOTICE_SCORE, f"CC0 {_one_of('1 0', 'license', 'public domain')}"),
    Template("all-rights-reserved", MENTION_SCORE, "All rights reserved"),
    *[
        template
        for label, qualifier in _GNU_KINDS.items()
        for template in _build_gnu_templates(label, qualifier)
    ],
    *[
        template
        for conditions in _CREATIVE_COMMONS_LICENSES
        for template in _build_creative_commons_templates(conditions)
    ],
    *[
        Template(label, NOTICE_SCORE, f"SPDX-License-Identifier: {label}")
        for label in _IDENTIFIERS
    ],
)
