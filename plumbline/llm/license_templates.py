"""Text templates for detecting common licenses.

Braces mark the words that distinguish one license from another. All of them must match, and words within the same pair
of braces must be contiguous.
"""

from __future__ import annotations

from pathlib import Path
from typing import NamedTuple


class Template(NamedTuple):
    """A template for one ``form`` (text, header, notice or tag) of a ``license``, identified by its SPDX id.

    For a tag, the licenses come from the SPDX expression that follows it.
    """

    license: str
    form: str
    text: str


# Phrases that start a one-line license notice.
NOTICE_PREFIXES = (
    "licensed under",
    "released under",
    "distributed under",
    "this work is licensed under",
)

# Creative Commons license conditions, keyed by abbreviation.
CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# License names as they appear in notices, keyed by SPDX id.
LICENSE_NAMES = {
    "MIT": ("the {MIT} License",),
    "ISC": ("the {ISC} License",),
    "Apache-2.0": ("the {Apache} License, Version {2}.0", "the {Apache 2}.0 License"),
    "MPL-2.0": ("the {Mozilla} Public License, Version {2}.0",),
    "BSD-2-Clause": ("the {BSD 2}-Clause License",),
    "BSD-3-Clause": ("the {BSD 3}-Clause License",),
    "GPL-2.0": ("the {GNU General} Public License, version {2}", "the {GPLv2}"),
    "GPL-3.0": ("the {GNU General} Public License, version {3}", "the {GPLv3}"),
    "LGPL-2.0": ("the {GNU Library} General Public License, version {2}",),
    "LGPL-2.1": ("the {GNU Lesser} General Public License, version {2.1}",),
    "LGPL-3.0": ("the {GNU Lesser} General Public License, version {3}",),
    "AGPL-3.0": ("the {GNU Affero} General Public License, version {3}",),
    "CC0-1.0": ("{CC0} 1.0",),
    "Unlicense": ("the {Unlicense}",),
    **{
        f"CC-{abbrev}-4.0": (
            f"{{CC {abbrev} 4}}.0",
            f"a Creative Commons {{{conditions} 4}}.0 International License",
        )
        for abbrev, conditions in CC_CONDITIONS.items()
    },
}

# Short license texts and file headers, as officially published. Longer texts are stored in separate files.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

BSD_2_CLAUSE = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

BSD_3_CLAUSE = f"""{BSD_2_CLAUSE} Neither the name of the copyright holder nor the names of its contributors may be used
to {{endorse}} or promote products derived from this software without specific prior written permission."""

APACHE_HEADER = """Licensed under the {Apache} License, Version {2}.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2}.0. If a copy
of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
{GNU %s} Public License as published by the Free Software Foundation, either version {%s} of the License, or (at your
option) any later version."""

UNLICENSE = """This is free and {unencumbered} software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

LICENSE_TEXTS = {
    "MIT": MIT,
    "ISC": ISC,
    "BSD-2-Clause": BSD_2_CLAUSE,
    "BSD-3-Clause": BSD_3_CLAUSE,
    "Unlicense": UNLICENSE,
    **{
        file.stem: file.read_text("utf-8")
        for file in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))
    },
}

LICENSE_HEADERS = {
    "Apache-2.0": APACHE_HEADER,
    "MPL-2.0": MOZILLA_HEADER,
    "GPL-2.0": GNU_HEADER % ("General", "2"),
    "GPL-3.0": GNU_HEADER % ("General", "3"),
    "LGPL-2.0": GNU_HEADER % ("Library General", "2"),
    "LGPL-2.1": GNU_HEADER % ("Lesser General", "2.1"),
    "LGPL-3.0": GNU_HEADER % ("Lesser General", "3"),
    "AGPL-3.0": GNU_HEADER % ("Affero General", "3"),
}

TEMPLATES = (
    *(Template(spdx_id, "text", text) for spdx_id, text in LICENSE_TEXTS.items()),
    *(Template(spdx_id, "header", text) for spdx_id, text in LICENSE_HEADERS.items()),
    *(
        Template(spdx_id, "notice", f"{prefix} {name}")
        for spdx_id, names in LICENSE_NAMES.items()
        for name in names
        for prefix in NOTICE_PREFIXES
    ),
    Template("LicenseRef-All-Rights-Reserved", "notice", "{All rights reserved}"),
    Template("", "tag", "{SPDX-License-Identifier}"),
)
