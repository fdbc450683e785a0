"""Text templates for detecting common licences, labelled with their SPDX identifiers.

Long licence texts are stored in ``license_texts``, verbatim as published upstream.
"""

from collections.abc import Iterator
from functools import cache
from importlib.resources import files
from typing import NamedTuple

PROPRIETARY = "LicenseRef-Proprietary"

# Shorter templates need lower thresholds, because surrounding words affect their similarity more.
_STATEMENT_MIN_COSINE = 0.4
_HEADER_MIN_COSINE = 0.7
_LONG_TEXT_MIN_COSINE = 0.92


class Template(NamedTuple):
    """A reference text for a licence. A match must reach ``min_cosine`` and contain all ``key_phrases``.

    Key phrases prevent false matches on similar licences with no template, such as another version.
    """

    license: str
    wording: str
    key_phrases: tuple[str, ...] = ()
    min_cosine: float = 0.85


# Names used for each licence in one-line statements, in addition to its SPDX identifier.
_LICENSE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License version 3", "GNU AGPL v3"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-NC-ND-4.0": ["Creative Commons Attribution-NonCommercial-NoDerivatives 4.0"],
    "CC-BY-NC-SA-4.0": ["Creative Commons Attribution-NonCommercial-ShareAlike 4.0"],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0"],
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication"],
    "EPL-1.0": ["Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "GPL-2.0": ["GNU General Public License version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License version 3", "GNU GPL v3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License version 2.1", "GNU LGPL v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License version 3", "GNU LGPL v3"],
    "MIT": ["MIT License"],
    "MIT-0": ["MIT-0 License", "MIT No Attribution License"],
    "MPL-1.1": ["Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    "Unlicense": ["Unlicense"],
}

# The titles of the licences in ``license_texts``.
_LICENSE_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "Artistic-1.0-Perl": "The Artistic License",
    "CC0-1.0": "CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}

# The standard GNU licence header, and the titles and versions substituted into it.
_GNU_VERSIONS = {
    "AGPL-3.0": ("GNU Affero General Public License", "version 3"),
    "GPL-1.0": ("GNU General Public License", "version 1"),
    "GPL-2.0": ("GNU General Public License", "version 2"),
    "GPL-3.0": ("GNU General Public License", "version 3"),
    "LGPL-2.0": ("GNU Library General Public License", "version 2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "version 2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "version 3"),
}
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {0} as published by the Free Software Foundation, either {1} of the License, or (at
your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for
more details."""

# Standard headers of other licences, keyed by (SPDX identifier, key phrase).
_HEADERS = {
    (
        "Apache-2.0",
        "under the Apache License, Version 2.0",
    ): """Licensed under the Apache License,
        Version 2.0 (the "License"); you may not use this file except in compliance with the
        License. You may obtain a copy of the License at

        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    (
        "MPL-1.1",
        "Mozilla Public License Version 1.1",
    ): """The contents of this file are subject to
        the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.mozilla.org/MPL/""",
    (
        "MPL-2.0",
        "Mozilla Public License, v. 2.0",
    ): """This Source Code Form is subject to the terms
        of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this
        file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}

# Full texts of the short licences. MIT and BSD have a placeholder for their optional clauses.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so{}.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_MIT_ATTRIBUTION = """, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software"""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must
display the following acknowledgement: This product includes software developed by the copyright
holder."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""
_SHORT_LICENSE_TEMPLATES = (
    Template("BSD-2-Clause", _BSD.format(""), ("with or without modification",)),
    Template(
        "BSD-3-Clause", _BSD.format(f"3. {_BSD_ENDORSEMENT}"), ("endorse or promote",)
    ),
    Template(
        "BSD-4-Clause",
        _BSD.format(f"3. {_BSD_ADVERTISING}\n4. {_BSD_ENDORSEMENT}"),
        ("advertising materials",),
    ),
    Template("ISC", _ISC, ("with or without fee", "appear in all copies")),
    Template(
        "MIT", _MIT.format(_MIT_ATTRIBUTION), ("sell copies", "included in all copies")
    ),
    Template(
        "MIT-0", _MIT.format(""), ("sell copies", "to do so. The software is provided")
    ),
)


@cache
def full_texts() -> tuple[Template, ...]:
    """Return a template for each licence whose full text is bundled with the package."""
    texts_dir = files(__package__) / "license_texts"
    long_templates = (
        Template(
            spdx_id,
            (texts_dir / f"{spdx_id}.txt").read_text("utf-8"),
            (title,),
            _LONG_TEXT_MIN_COSINE,
        )
        for spdx_id, title in _LICENSE_TITLES.items()
    )
    return (*_SHORT_LICENSE_TEMPLATES, *long_templates)


def _header_templates() -> Iterator[Template]:
    """Yield templates for each standard header, both in full and as just its grant paragraph."""
    gnu_headers = {
        (spdx_id, f"under the {title}", version): _GNU_HEADER.format(title, version)
        for spdx_id, (title, version) in _GNU_VERSIONS.items()
    }
    for (spdx_id, *key_phrases), header in (gnu_headers | _HEADERS).items():
        for wording in dict.fromkeys([header, header.partition("\n\n")[0]]):
            yield Template(spdx_id, wording, tuple(key_phrases), _HEADER_MIN_COSINE)


def _statement_templates() -> Iterator[Template]:
    grants = [(spdx_id, f"under {spdx_id}") for spdx_id in _LICENSE_NAMES]
    grants += [
        (spdx_id, f"under the {title}")
        for spdx_id, titles in _LICENSE_NAMES.items()
        for title in titles
    ]
    for spdx_id, grant in grants:
        yield Template(spdx_id, f"Licensed {grant}", (grant,), _STATEMENT_MIN_COSINE)
    for spdx_id, sentence in (
        (
            "Unlicense",
            "This is free and unencumbered software released into the public domain",
        ),
        (PROPRIETARY, "All rights reserved"),
    ):
        yield Template(spdx_id, sentence, (sentence,), _STATEMENT_MIN_COSINE)


def standard_templates() -> list[Template]:
    """Return the built-in templates: full licence texts, standard headers and one-line statements."""
    return [*full_texts(), *_header_templates(), *_statement_templates()]
