"""Licence templates: the short notices and the full or standard texts that files carry.

Long licences are known by how their full text begins. Versions and variants of a licence each have their own templates, as they differ in a few
words only and a text would otherwise pass for its nearest relative.
"""

AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
    DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
    SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
    WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
    OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or
    other materials provided with the distribution."""
BSD_3 = BSD_2 + """ Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission."""


def _gnu(name: str, version: str, date: str, program: str = "program") -> list[str]:
    """Notices of one version of a GNU licence, short and as files carry them, and the head of its text."""
    number = version.removesuffix(".0")
    grant = f"you can redistribute it and/or modify it under the terms of the GNU {name}"
    by = "as published by the Free Software Foundation"
    warranty = f"""This {program} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""
    return [f"This work is licensed under the GNU {name}, version {number}.",
            f"Licensed under the GNU {name}, version {number}.", f"Licensed under the GNU {name} v{number}.",
            f"Licensed under the GNU {name} v{version}.", f"This {program} is free software: {grant} version {number} {by}.",
            *(f"This {program} is free software: {grant} {terms} {warranty}" for terms in (
                f"{by}; either version {number} of the License, or (at your option) any later version.",
                f"{by}; version {number} of the License.", f"version {number} only, {by}.")),
            f"""GNU {name} Version {number}, {date} Copyright (C) {date[-4:]} Free Software Foundation, Inc.
                Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is
                not allowed."""]


def _creative_commons() -> dict[str, list[str]]:
    """Notices of the six licences in all versions."""
    names = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
             "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    regions = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
    notices = {}
    for short, name in names.items():
        for version, region in regions.items():
            old = name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
            notices[f"CC-{short}-{version}"] = [
                f"Licensed under CC {short} {version}.", f"Creative Commons {old} {version} {region}",
                f"This work is licensed under a Creative Commons {old} {version} {region} License."]
    return notices


TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
        EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
        PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
        DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
        CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
        """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE,
        REPRODUCTION, AND DISTRIBUTION 1. Definitions. "License" shall mean the terms and conditions for use,
        reproduction, and distribution as defined by Sections 1 through 9 of this document.""",
    ],
    "GPL": ["This work is licensed under the GNU General Public License."],  # of no stated version
    "GPL-2.0": _gnu("General Public License", "2.0", "June 1991"),
    "GPL-3.0": _gnu("General Public License", "3.0", "29 June 2007"),
    "LGPL-2.0": _gnu("Library General Public License", "2.0", "June 1991", "library"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999", "library"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3.0", "29 June 2007", "library"),
    "AGPL-3.0": _gnu("Affero General Public License", "3.0", "19 November 2007"),
    "MPL-1.1": [
        "Licensed under the Mozilla Public License, version 1.1.",
        """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not
        use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.mozilla.org/MPL/""",
    ],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, version 2.0.",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
        """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity that
        creates, contributes to the creation of, or owns Covered Software.""",
    ],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0.",
        """Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at
        http://www.boost.org/LICENSE_1_0.txt)""",
        """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
        accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute,
        execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties
        to whom the Software is furnished to do so, all subject to the following: The copyright notices in the Software
        and this entire statement, including the above license grant, this restriction and the following disclaimer,
        must be included in all copies of the Software, in whole or in part, and all derivative works of the Software,
        unless such copies or derivative works are solely in the form of machine-executable object code generated by a
        source language processor.""",
    ],
    "EPL-1.0": ["Licensed under the Eclipse Public License, version 1.0."],
    "EPL-2.0": ["Licensed under the Eclipse Public License, version 2.0."],
    "Unlicense": [
        "This project is released under the Unlicense.",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", BSD_2, f"{BSD_2} {AS_IS}"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", BSD_3, f"{BSD_3} {AS_IS}"],
    "CC0-1.0": ["Licensed under CC0 1.0.", "Creative Commons Zero 1.0 Universal",
                "This work is dedicated to the public domain under CC0 1.0 Universal."],
    **_creative_commons(),
    # "All rights reserved" also heads free licences, so it takes more than that.
    "proprietary": [
        "This software is proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential.",
    ],
}
for _name, _texts in TEMPLATES.items():
    if _name != "proprietary":
        _texts += [f"SPDX-License-Identifier: {_name}{ending}" for ending in (
            ("-only", "-or-later", "", "+") if "GPL-" in _name else ("",))]
