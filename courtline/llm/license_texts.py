"""How texts state their license: full license texts, standard file headers and short notices, by SPDX identifier."""

from __future__ import annotations

from importlib import resources

#: Names by which short notices call a license. Without a version, any version may be chosen.
NAMES = {
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License"],
    "AGPL-3.0": ["GNU Affero General Public License", "GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPL-3.0 license"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 license"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-clause BSD license", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-clause BSD license", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License, version 1.0", "Eclipse Public License v. 1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License, version 2.0", "Eclipse Public License v. 2.0"],
    "ISC": ["ISC License"],
    "GPL-1.0-or-later": ["GNU General Public License", "GNU GPL license"],
    "LGPL-2.0-or-later": ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL license"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "Mozilla Public License, v. 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"],
    "Unlicense": ["Unlicense license"],
    "Zlib": ["zlib License", "zlib/libpng License"],
}
VERBS = ["Licensed under the", "Released under the", "Distributed under the", "Available under the", "Under the terms of the"]

#: Notices with a wording of their own.
NOTICES = [
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]

#: The GNU licenses: what their headers call the covered work, their name, short name and version.
GNU = {
    "GPL-1.0": ("program", "General", "GPL", "1"),
    "GPL-2.0": ("program", "General", "GPL", "2"),
    "GPL-3.0": ("program", "General", "GPL", "3"),
    "GPL-1.0-or-later": ("program", "General", "GPL", None),
    "AGPL-3.0": ("program", "Affero General", "AGPL", "3"),
    "LGPL-2.0": ("library", "Library General", "LGPL", "2"),
    "LGPL-2.1": ("library", "Lesser General", "LGPL", "2.1"),
    "LGPL-3.0": ("library", "Lesser General", "LGPL", "3"),
    "LGPL-2.0-or-later": ("library", "Lesser General", "LGPL", None),
}

CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu_notices(work: str, name: str, short: str, version: str | None) -> list[str]:
    own = f"GNU {name} Public License"
    header = f"This {work} is free software; you can redistribute it and/or modify it under the terms of the {own}"
    publisher = "as published by the Free Software Foundation"
    if version is None:
        return [f"{header} {publisher}"]
    return [
        f"{header} {publisher}; either version {version} of the License, or (at your option) any later version.",
        f"{header} {publisher}; version {version} of the License.", f"{header} version {version} {publisher}.",
        *(f"{verb} {title}" for verb in VERBS for title in (f"{own}, version {version}", f"{own} v{version}", f"GNU {short} v{version}", f"GNU {short} version {version}")),
        f"This work is licensed under the {own}, version {version}.",
    ]


def _creative_commons_notices(kind: str, version: str) -> list[str]:
    title = f"Creative Commons {CREATIVE_COMMONS[kind]} {version}"
    place = "International" if version == "4.0" else "Unported"
    return [f"Licensed under CC {kind} {version}.", f"Licensed under a {title} {place} License.", f"This work is licensed under a {title} {place} License.",
            f"Licensed under the {title} License.", f"This work is licensed under the {title} {place} License."]


def license_texts() -> list[tuple[str, str]]:
    """All statements as pairs of license and text, each once."""
    rows = [(file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")) for file in resources.files(__package__).joinpath("licenses").iterdir() if file.name.endswith(".txt")]
    rows += NOTICES
    rows += [(name, f"{verb} {title}") for name, titles in NAMES.items() for title in titles for verb in VERBS]
    rows += [(name, text) for name, about in GNU.items() for text in _gnu_notices(*about)]
    rows += [(f"CC-{kind}-{version}", text) for kind in CREATIVE_COMMONS for version in ("2.0", "2.5", "3.0", "4.0") for text in _creative_commons_notices(kind, version)]
    return sorted(set(rows))
