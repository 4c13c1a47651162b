"""Text templates for common licenses, keyed by SPDX identifier."""

# Templates for one-sentence license declarations.
_SENTENCE_TEMPLATES = (
    "{}",
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under a {}",
    "This file is licensed under the {}",
)

# Common names and aliases for each license.
_LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License version 3", "AGPL v3"),
    "Apache-2.0": ("Apache License Version 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "CC-BY-4.0": (
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
    ),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "CC BY-NC-SA 4.0",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
    ),
    "CC0-1.0": ("CC0 1.0 Universal", "CC0 Public Domain Dedication"),
    "GPL-2.0": ("GNU General Public License version 2", "GPL v2"),
    "GPL-3.0": ("GNU General Public License version 3", "GPL v3"),
    "ISC": ("ISC License",),
    "LGPL-2.0": ("GNU Library General Public License version 2", "LGPL v2"),
    "LGPL-2.1": ("GNU Lesser General Public License version 2.1", "LGPL v2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License version 3", "LGPL v3"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License Version 2.0", "MPL 2.0"),
    "Unlicense": ("Unlicense",),
}

# Standard notices and grants, as published by the license stewards.
_GNU_NOTICE = """This {} is free software: you can redistribute it and/or modify it under the terms
of the GNU {}General Public License as published by the Free Software Foundation, either version {}
of the License, or (at your option) any later version."""
_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and
any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright
holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or
consequential damages (including, but not limited to, procurement of substitute goods or services;
loss of use, data, or profits; or business interruption) however caused and on any theory of
liability, whether in contract, strict liability, or tort (including negligence or otherwise)
arising in any way out of the use of this software, even if advised of the possibility of such
damage."""
_NOTICES = {
    "AGPL-3.0": _GNU_NOTICE.format("program", "Affero ", "3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "as is" basis, without
        warranties or conditions of any kind, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": f"{_BSD_CLAUSES} {_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CLAUSES} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}",
    "GPL-2.0": _GNU_NOTICE.format("program", "", "2"),
    "GPL-3.0": _GNU_NOTICE.format("program", "", "3"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "LGPL-2.0": _GNU_NOTICE.format("library", "Library ", "2"),
    "LGPL-2.1": _GNU_NOTICE.format("library", "Lesser ", "2.1"),
    "LGPL-3.0": _GNU_NOTICE.format("library", "Lesser ", "3"),
    "LicenseRef-Proprietary": "All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
        http://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# An "All rights reserved" notice. Any license grant in the same file takes precedence.
PROPRIETARY = "LicenseRef-Proprietary"


def standard_templates() -> list[tuple[str, str]]:
    """Return the built-in templates as (license id, text) pairs."""
    sentences = [
        (license_id, template.format(name))
        for license_id, names in _LICENSE_NAMES.items()
        for name in names
        for template in _SENTENCE_TEMPLATES
    ]
    tags = [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in _LICENSE_NAMES
    ]
    return [*sentences, *tags, *_NOTICES.items()]
