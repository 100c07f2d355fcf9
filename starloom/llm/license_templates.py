"""Text templates for common licences and the notices that reference them."""

from typing import NamedTuple


class Template(NamedTuple):
    """A text template for a ``license``. A passage matches only if it also contains all ``key_words``.

    The keywords prevent false matches between short notices that differ mainly in licence name or version.
    """

    license: str
    text: str
    key_words: str = ""


_NOTICE_OPENINGS = [
    "licensed under",
    "released under",
    "distributed under",
    "available under",
]

# Creative Commons licences, keyed by abbreviation.
_CREATIVE_COMMONS_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# GNU licences: SPDX identifier, the qualifier before "General Public License", and version.
_GNU_VARIANTS = [
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
]

# Licence names as they appear in notices.
_NAME_TEMPLATES = [
    Template("MIT", "the MIT License", "MIT"),
    Template("ISC", "the ISC License", "ISC"),
    Template("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2-Clause"),
    Template("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3-Clause"),
    Template("Apache-2.0", "the Apache License, Version 2.0", "Apache 2.0"),
    Template("Apache-2.0", "the Apache License 2.0", "Apache 2.0"),
    Template("MPL-2.0", "the Mozilla Public License 2.0", "Mozilla 2.0"),
    Template("CC0-1.0", "CC0 1.0", "CC0"),
    *(
        Template(
            spdx_id,
            f"the GNU {qualifier} General Public License, version {version}",
            f"GNU {qualifier} {version}",
        )
        for spdx_id, qualifier, version in _GNU_VARIANTS
    ),
    *(
        Template(
            f"CC-{abbreviation}-4.0", f"CC {abbreviation} 4.0", f"CC {abbreviation} 4.0"
        )
        for abbreviation in _CREATIVE_COMMONS_VARIANTS
    ),
    *(
        Template(
            f"CC-{abbreviation}-4.0",
            f"a Creative Commons {full_name} 4.0 International License",
            f"{full_name} 4.0",
        )
        for abbreviation, full_name in _CREATIVE_COMMONS_VARIANTS.items()
    ),
]

# The published texts of the short licences, and the standard headers of the long ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_UNLICENSE_OPENING = """This is free and unencumbered software released into the public domain. Anyone is free to
copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} General Public License as published by the Free Software Foundation, either version {version} of the License,
or (at your option) any later version."""

TEMPLATES = (
    Template("MIT", _MIT),
    Template("ISC", _ISC),
    Template("BSD-2-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_DISCLAIMER}"),
    Template(
        "BSD-3-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}"
    ),
    Template("Unlicense", _UNLICENSE_OPENING),
    Template("Apache-2.0", _APACHE_HEADER),
    Template("MPL-2.0", _MOZILLA_HEADER),
    *(
        Template(
            spdx_id,
            _GNU_HEADER.format(kind=qualifier, version=version),
            f"{qualifier} {version}",
        )
        for spdx_id, qualifier, version in _GNU_VARIANTS
    ),
    *(
        template._replace(text=f"{prefix} {template.text}")
        for template in _NAME_TEMPLATES
        for prefix in _NOTICE_OPENINGS
    ),
    *(
        Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in dict.fromkeys(template.license for template in _NAME_TEMPLATES)
    ),
    Template("All-Rights-Reserved", "All rights reserved"),
)
