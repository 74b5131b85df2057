"""Known licence sentences, and the rules that identify a licence from a sequence of them."""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A licence, named by its SPDX identifier where available, and the ordered sentence ids that identify it."""

    license: str
    category: str
    sentences: tuple[str, ...]


# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted")
# Category for a bare "all rights reserved" notice. Any licence in the same text overrides it.
RESERVED = "reserved"
# Category for a licence with a modified clause, which could impose arbitrary restrictions.
MODIFIED_CATEGORY = "restricted"

# Standard text of each licence clause, up to the end of its sentence, keyed by sentence id.
_CLAUSES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the Software), to deal in the Software without restriction, including without "
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software",
    "mit-warranty": "The software is provided as is, without warranty of any kind, express or implied, including but "
    "not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
    "fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-warranty": "The software is provided as is and the author disclaims all warranties with regard to this "
    "software including all implied warranties of merchantability and fitness",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
    "the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
    "and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-endorsement": "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written permission",
    "bsd-warranty": "This software is provided by the copyright holders and contributors as is and any express or "
    "implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a "
    "particular purpose are disclaimed",
    "apache-compliance": "You may not use this file except in compliance with the License",
    "gnu-warranty": "This program is distributed in the hope that it will be useful, but without any warranty",
    "mpl-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense-grant": "This is free and unencumbered software released into the public domain",
    "rights-reserved": "All rights reserved",
}

# Full names and versions of the GNU licences.
_GNU = {
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
}
_GNU_GRANT = (
    "you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software "
    "Foundation, either version {version} of the License, or (at your option) any later version"
)

# Categories, full names and versions of the Creative Commons licences.
_CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")

# Licences that a one-sentence notice can name, as a map of SPDX identifier to (category, aliases).
_NAMED_LICENSES = {
    "CC0-1.0": ("public-domain", ["CC0"]),
    "Unlicense": ("public-domain", []),
    "MIT": ("permissive", []),
    "ISC": ("permissive", []),
    "BSD-2-Clause": ("permissive", ["2-Clause BSD", "Simplified BSD"]),
    "BSD-3-Clause": ("permissive", ["3-Clause BSD", "New BSD"]),
    "Apache-2.0": ("permissive", []),
    "MPL-2.0": ("copyleft", ["Mozilla Public License 2.0"]),
    "EPL-2.0": ("copyleft", ["Eclipse Public License 2.0"]),
    **{
        f"{short_name}-{version}": (
            "copyleft",
            [f"{name} {version}", f"GNU {short_name} {version}"],
        )
        for short_name, (name, versions) in _GNU.items()
        for version in versions
    },
    **{
        f"CC-{terms}-{version}": (category, [f"Creative Commons {name} {version}"])
        for terms, (category, name) in _CREATIVE_COMMONS.items()
        for version in _CREATIVE_COMMONS_VERSIONS
    },
}
_GNU_GRANTS = {
    f"{short_name}-{version}": _GNU_GRANT.format(name=name, version=version)
    for short_name, (name, versions) in _GNU.items()
    for version in versions
}

# Maps the text of every known sentence to its sentence id.
SENTENCES = {
    **{sentence: sentence_id for sentence_id, sentence in _CLAUSES.items()},
    **{sentence: f"{spdx}-grant" for spdx, sentence in _GNU_GRANTS.items()},
    **{
        f"Licensed under {name}": f"{spdx}-named"
        for spdx, (_, aliases) in _NAMED_LICENSES.items()
        for name in (spdx, *aliases)
    },
}


def _make_rule(spdx: str, *sentence_ids: str) -> Rule:
    return Rule(spdx, _NAMED_LICENSES[spdx][0], sentence_ids)


# If several rules match at the same sentence, the first takes precedence, so longer rules come before their prefixes.
RULES = (
    _make_rule(
        "BSD-3-Clause", "bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"
    ),
    _make_rule("BSD-2-Clause", "bsd-grant", "bsd-source", "bsd-binary", "bsd-warranty"),
    _make_rule("MIT", "mit-grant", "mit-notice", "mit-warranty"),
    _make_rule("MIT", "mit-grant", "mit-notice"),
    _make_rule("ISC", "isc-grant", "isc-warranty"),
    _make_rule("Apache-2.0", "Apache-2.0-named", "apache-compliance"),
    _make_rule("MPL-2.0", "mpl-terms"),
    _make_rule("Unlicense", "unlicense-grant"),
    *(_make_rule(spdx, f"{spdx}-grant", "gnu-warranty") for spdx in _GNU_GRANTS),
    *(_make_rule(spdx, f"{spdx}-grant") for spdx in _GNU_GRANTS),
    *(_make_rule(spdx, f"{spdx}-named") for spdx in _NAMED_LICENSES),
    Rule("All-Rights-Reserved", RESERVED, ("rights-reserved",)),
)
