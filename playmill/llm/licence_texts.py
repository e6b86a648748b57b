"""Reference licence texts by SPDX identifier: full texts, standard headers and one-line notices."""

from collections.abc import Iterator
from itertools import product

# Maps spelling variants to the canonical form used for licence matching.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "https:": "http:",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
    "wilful": "willful",
}

# Published text of short licences and standard headers, excluding copyright lines.
MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""
_ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_GRANT = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
_APACHE_DISCLAIMER = """
http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_GNU_GRANT = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
FULL_TEXTS = {
    "0BSD": [_ISC_GRANT + _ISC_DISCLAIMER],
    "Apache-2.0": [_APACHE_GRANT, _APACHE_GRANT + _APACHE_DISCLAIMER],
    "BSD-2-Clause": [_BSD_GRANT + _BSD_DISCLAIMER],
    "BSD-3-Clause": [_BSD_GRANT + _BSD_ENDORSEMENT + _BSD_DISCLAIMER],
    "ISC": [_ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER],
    "MIT": [MIT],
    "MPL-2.0": [_MOZILLA_HEADER],
}

# Components of one-line notices, e.g. "This work is" "licensed under" "the" "MIT License".
_SUBJECTS = ("", "This work is", "This file is", "This project is", "This software is")
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "the", "the terms of the")
_VERSIONED = {
    "Apache": ("Apache License", ["2.0"]),
    "MPL": ("Mozilla Public License", ["2.0"]),
}
_GNU = {
    "AGPL": ("Affero General Public License", ["3.0"]),
    "GPL": ("General Public License", ["2.0", "3.0"]),
    "LGPL": ("Lesser General Public License", ["2.1", "3.0"]),
}
_COMMONS_TERMS = {"NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}

# Indicates that no licence is granted, which a scan should still report.
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def iter_known_texts() -> Iterator[tuple[str, str]]:
    """Yield (licence, text) for every built-in reference text."""
    yield RIGHTS_RESERVED, "All rights reserved."
    for licence, aliases in _iter_licence_names():
        yield licence, f"SPDX-License-Identifier: {licence}"
        for parts in product(_SUBJECTS, _VERBS, _ARTICLES, aliases):
            yield licence, " ".join(parts)
        titles = ["", *aliases, *(f"The {name} ({licence})" for name in aliases)]
        for title, text in product(titles, FULL_TEXTS.get(licence, [])):
            yield licence, title + text
    for short_name, (name, versions) in _GNU.items():
        for version in versions:
            header = _GNU_GRANT.format(name=name, version=version.removesuffix(".0"))
            yield f"{short_name}-{version}", header


def _iter_licence_names() -> Iterator[tuple[str, list[str]]]:
    """Yield each licence identifier with the aliases used for it in notices."""
    for licence in (
        "0BSD",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "CC0-1.0",
        "ISC",
        "MIT",
        "Unlicense",
    ):
        yield licence, [licence, f"{licence} License"]
    for short_name, (name, versions) in (_VERSIONED | _GNU).items():
        base_names = (
            [short_name, f"GNU {short_name}", f"GNU {name}"]
            if short_name in _GNU
            else [short_name, name]
        )
        for version in versions:
            version_variants = dict.fromkeys([version, version.removesuffix(".0")])
            alias_parts = product(base_names, ("", "v", "version"), version_variants)
            yield f"{short_name}-{version}", [" ".join(parts) for parts in alias_parts]
    for restrictions in product(([], ["NC"]), ([], ["ND"], ["SA"])):
        terms = restrictions[0] + restrictions[1]
        licence = "-".join(["CC-BY", *terms, "4.0"])
        long_name = " ".join(
            ["Creative Commons Attribution", *map(_COMMONS_TERMS.get, terms), "4.0"]
        )
        full_title = f"{long_name} International License"
        yield licence, [licence, long_name, full_title, f"a {full_title}"]
