"""Default templates for the license scan, keyed by SPDX identifier."""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files

# Headings and short clauses could appear in any text, so they are merged into the next paragraph.
_MIN_PARAGRAPH_WORDS = 20

# License names as they appear in one-line notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Attribution-NonCommercial 4.0"],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "Attribution-NonCommercial-NoDerivatives 4.0",
    ],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Attribution-NonCommercial-ShareAlike 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Attribution-NoDerivatives 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Attribution-ShareAlike 4.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "ISC": ["under the ISC License"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "Unlicense": ["under the Unlicense"],
}

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {kind} Public License as published by the Free Software Foundation, either version "
    "{version} of the License, or (at your option) any later version."
)

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

# Each license's opening text or recommended file header.
_LICENSE_EXCERPTS = {
    "AGPL-3.0": _GNU_HEADER.format(kind="Affero General", version=3),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": (
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission."
    ),
    "GPL-2.0": _GNU_HEADER.format(kind="General", version=2),
    "GPL-3.0": _GNU_HEADER.format(kind="General", version=3),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "LGPL-3.0": _GNU_HEADER.format(kind="Lesser General", version=3),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express '
    "or implied warranties, including, but not limited to, the implied warranties of "
    "merchantability and fitness for a particular purpose are disclaimed. In no event shall the "
    "copyright holder or contributors be liable for any direct, indirect, incidental, special, "
    "exemplary, or consequential damages (including, but not limited to, procurement of "
    "substitute goods or services; loss of use, data, or profits; or business interruption) "
    "however caused and on any theory of liability, whether in contract, strict liability, or "
    "tort (including negligence or otherwise) arising in any way out of the use of this "
    "software, even if advised of the possibility of such damage."
)

_AS_IS_DISCLAIMER = (
    'The software is provided "as is", without warranty of any kind, express or implied, '
    "including but not limited to the warranties of merchantability, fitness for a particular "
    "purpose and noninfringement. In no event shall the {who} be liable for any claim, damages or "
    "other liability, whether in an action of contract, tort or otherwise, arising from, out of "
    "or in connection with the software or the use or other dealings in the software."
)

# Closing disclaimers of the short licenses. Both BSD licenses use the same disclaimer, so only the
# third clause distinguishes them.
_DISCLAIMERS = {
    "BSD-2-Clause": _BSD_DISCLAIMER,
    "BSD-3-Clause": f"{_LICENSE_EXCERPTS['BSD-3-Clause']} {_BSD_DISCLAIMER}",
    "ISC": (
        'The software is provided "as is" and the author disclaims all warranties with regard to '
        "this software including all implied warranties of merchantability and fitness. In no "
        "event shall the author be liable for any special, direct, indirect, or consequential "
        "damages or any damages whatsoever resulting from loss of use, data or profits, whether "
        "in an action of contract, negligence or other tortious action, arising out of or in "
        "connection with the use or performance of this software."
    ),
    "MIT": _AS_IS_DISCLAIMER.format(who="authors or copyright holders"),
    "Unlicense": _AS_IS_DISCLAIMER.format(who="authors"),
}


def _split_paragraphs(text: str) -> list[str]:
    paragraphs, pending = [], ""
    for paragraph in re.split(r"\n[\s*]*\n", text):
        pending += f"{paragraph}\n"
        if len(re.findall(r"\w+", pending)) >= _MIN_PARAGRAPH_WORDS:
            paragraphs.append(pending)
            pending = ""
    paragraphs[-1] += pending
    return paragraphs


def _load_license_paragraphs() -> Iterator[tuple[str, str]]:
    """Yield (license id, paragraph) pairs from the full texts in ``license_terms/<id>.txt``."""
    for file in sorted((files(__package__) / "license_terms").iterdir(), key=str):
        for paragraph in _split_paragraphs(file.read_text(encoding="utf-8")):
            yield file.name.removesuffix(".txt"), paragraph


def _find_distinctive_paragraphs() -> Iterator[tuple[str, str]]:
    """Yield paragraphs that share less than half their 5-word shingles with each other license."""
    paragraphs, license_shingles = [], {}
    for license_id, paragraph in _load_license_paragraphs():
        words = re.findall(r"\w+", paragraph.lower())
        shingles = set(zip(*(words[offset:] for offset in range(5))))
        license_shingles.setdefault(license_id, set()).update(shingles)
        paragraphs.append((license_id, paragraph, shingles))
    for license_id, paragraph, shingles in paragraphs:
        others = (
            license_shingles[other] for other in license_shingles if other != license_id
        )
        if all(2 * len(shingles & other) < len(shingles) for other in others):
            yield license_id, paragraph


STANDARD_TEMPLATES = (
    *(
        (license_id, name)
        for license_id, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *(
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in _LICENSE_NAMES
    ),
    *_LICENSE_EXCERPTS.items(),
    *_DISCLAIMERS.items(),
    *_find_distinctive_paragraphs(),
)
