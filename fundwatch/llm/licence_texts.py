"""Reference texts, aliases and digests of common licences, keyed by SPDX identifier."""

# Spelling variants that the SPDX matching guidelines treat as equivalent, mapped to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "calibre": "caliber",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "categoris": "categoriz",
    "centre": "center",
    "emphasised": "emphasized",
    "favour": "favor",
    "fulfill": "fulfil",
    "https:": "http:",
    "imise": "imize",
    "initialis": "initializ",
    "isation": "ization",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licenc": "licens",
    "modell": "model",
    "offence": "offense",
    "practise": "practice",
    "programme": "program",
    "realise": "realize",
    "recognise": "recognize",
    "signalling": "signaling",
    "whilst": "while",
    "wilfull": "wilful",
    "willful": "wilful",
}
# Equivalent phrases mapped to their canonical form, with whitespace removed.
EQUIVALENT_PHRASES = {"copyrightowner": "copyrightholder"}

# Licence categories, ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "non-commercial",
    "proprietary",
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def _versioned_names(version: str, *names: str) -> list[str]:
    numbers = dict.fromkeys([version, version.removesuffix(".0")])
    return [
        f"{name} {prefix}{number}"
        for name in names
        for prefix in ("", "v", "version ")
        for number in numbers
    ]


def _creative_commons_names(code: str, terms: str) -> list[str]:
    names = [f"CC {code} 4.0", f"Creative Commons {terms} 4.0"]
    return [*names, *(f"{name} International" for name in names)]


# SPDX identifier -> (category, common aliases).
LICENCES = {
    "0BSD": ("permissive", ["Zero-Clause BSD", "BSD Zero Clause"]),
    "AGPL-3.0-only": (
        "copyleft",
        _versioned_names(
            "3.0", "GNU Affero General Public License", "GNU AGPL", "AGPL"
        ),
    ),
    "Apache-2.0": ("permissive", _versioned_names("2.0", "Apache License", "Apache")),
    "BSD-2-Clause": ("permissive", ["2-Clause BSD", "Simplified BSD"]),
    "BSD-3-Clause": ("permissive", ["3-Clause BSD", "New BSD", "Modified BSD"]),
    "CC-BY-4.0": ("permissive", _creative_commons_names("BY", "Attribution")),
    "CC-BY-NC-4.0": (
        "non-commercial",
        _creative_commons_names("BY-NC", "Attribution-NonCommercial"),
    ),
    "CC-BY-NC-ND-4.0": (
        "non-commercial",
        _creative_commons_names("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "CC-BY-NC-SA-4.0": (
        "non-commercial",
        _creative_commons_names("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        _creative_commons_names("BY-SA", "Attribution-ShareAlike"),
    ),
    "CC0-1.0": ("public-domain", ["CC0", "CC0 1.0 Universal", "Creative Commons Zero"]),
    "GPL-2.0-only": (
        "copyleft",
        _versioned_names("2.0", "GNU General Public License", "GNU GPL", "GPL"),
    ),
    "GPL-3.0-only": (
        "copyleft",
        _versioned_names("3.0", "GNU General Public License", "GNU GPL", "GPL"),
    ),
    "GPL-3.0-or-later": (
        "copyleft",
        ["GNU General Public License, version 3 or later", "GPLv3 or later"],
    ),
    "ISC": ("permissive", []),
    "LGPL-2.1-only": (
        "copyleft",
        _versioned_names(
            "2.1", "GNU Lesser General Public License", "GNU LGPL", "LGPL"
        ),
    ),
    "LGPL-3.0-only": (
        "copyleft",
        _versioned_names(
            "3.0", "GNU Lesser General Public License", "GNU LGPL", "LGPL"
        ),
    ),
    "MIT": ("permissive", ["Expat"]),
    "MPL-2.0": ("copyleft", _versioned_names("2.0", "Mozilla Public License", "MPL")),
    "Unlicense": ("public-domain", []),
    "Zlib": ("permissive", []),
    ALL_RIGHTS_RESERVED: ("proprietary", []),
}

# Templates for one-line notices: an opening (one option per list) or a tag, a licence name or id, then an ending.
NOTICE_OPENINGS = (
    [
        "",
        *(
            f"This {subject} is"
            for subject in (
                "work",
                "file",
                "code",
                "software",
                "program",
                "project",
                "document",
            )
        ),
    ],
    [
        "licensed under",
        "released under",
        "distributed under",
        "published under",
        "available under",
    ],
    ["", "a", "the", "the terms of the"],
)
NOTICE_TAGS = ["SPDX-License-Identifier:", "License:"]
NOTICE_ENDINGS = ["", "License"]

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution."""

_UNLICENSE = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form
or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright
interest in the software to the public domain. We make this dedication for the benefit of the public at large and to
the detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in
perpetuity of all present and future rights to this software under copyright law.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.

For more information, please refer to <http://unlicense.org/>"""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.

You should have received a copy of the GNU General Public License along with this program. If not, see
<https://www.gnu.org/licenses/>."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

# Full texts of short licences and standard headers of long ones.
TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "GPL-3.0-or-later": _GPL_HEADER,
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "MIT": _MIT,
    "MPL-2.0": _MPL_HEADER,
    "Unlicense": _UNLICENSE,
    "Zlib": _ZLIB,
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}

# Canonical digests of the long licences as published. The second digest, if any, omits the "how to apply" appendix.
# For Creative Commons, the second omits the notes around the terms, and the third covers another published layout.
# If the normalisation changes, regenerate these by scanning the original texts and copying `canonical_sha256`.
DIGESTS = {
    "Apache-2.0": [
        "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
        "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
    ],
    "CC-BY-4.0": [
        "ad4ea1d117c64680eeb9198d24f8f93535a783704931320235cbbcbfe78bda9f",
        "c1cb629119aee3ebdc1e63f4ddd22c3147fb53bb5c77d9a494f1d1b330552387",
    ],
    "CC-BY-SA-4.0": [
        "8478e7b530c52f84c841f7d61fd9f3e9c32348950db432dad8aaf6677bbdfb28",
        "12724b0924c801fab189c0a705143225918b9311ebf4a300e6f6d29846f67736",
        "f257b6c86f12c2e2325b8dc19acbc16fe6eae1dd510c1ff7951e79b90bb4a39d",
    ],
    "CC0-1.0": ["2fcc0a733ca86eb3d1d620d7edf798a1d8fb5566e70adccc61d5e430c420b60f"],
    "GPL-2.0-only": [
        "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
        "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
    ],
    "GPL-3.0-only": [
        "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6",
        "577fbeaa5dac15b3d2f639357a087558475ef8b565b6461cbecbcf96d1d8c8e0",
    ],
    "LGPL-2.1-only": [
        "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
    ],
    "LGPL-3.0-only": [
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"
    ],
    "MPL-2.0": ["8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d"],
}
