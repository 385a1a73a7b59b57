"""Templates for common licence statements."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    family: str
    license: str
    text: str


# Licence grant statements, with a placeholder for the licence name.
GRANTS = (
    "Licensed under {}.",
    "This work is licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "Available under {}.",
)

# Family, SPDX identifier and common names of software licences and waivers.
_NAMED_LICENSES = (
    (
        "apache",
        "Apache-2.0",
        ("the Apache License, Version 2.0", "the Apache 2.0 license"),
    ),
    ("mit", "MIT", ("the MIT License", "the MIT licence")),
    ("bsd", "BSD-2-Clause", ("the BSD 2-Clause License", "the Simplified BSD License")),
    ("bsd", "BSD-3-Clause", ("the BSD 3-Clause License", "the New BSD License")),
    ("mpl", "MPL-2.0", ("the Mozilla Public License, v. 2.0", "the MPL 2.0")),
    (
        "gpl",
        "GPL-2.0",
        ("the GNU General Public License, version 2", "the GNU GPL v2", "the GPLv2"),
    ),
    (
        "gpl",
        "GPL-3.0",
        ("the GNU General Public License, version 3", "the GNU GPL v3", "the GPLv3"),
    ),
    (
        "lgpl",
        "LGPL-2.1",
        ("the GNU Lesser General Public License, version 2.1", "the LGPL 2.1"),
    ),
    (
        "lgpl",
        "LGPL-3.0",
        ("the GNU Lesser General Public License, version 3", "the LGPLv3"),
    ),
    (
        "agpl",
        "AGPL-3.0",
        ("the GNU Affero General Public License, version 3", "the AGPLv3"),
    ),
    (
        "public-domain",
        "CC0-1.0",
        ("CC0 1.0 Universal", "the Creative Commons Zero waiver"),
    ),
)

# Family, code and full name of the Creative Commons licences, followed by the versions in use.
_CC_LICENSES = (
    ("cc-by", "BY", "Attribution"),
    ("cc-by-sa", "BY-SA", "Attribution-ShareAlike"),
    ("cc-by-nd", "BY-ND", "Attribution-NoDerivatives"),
    ("cc-by-nc", "BY-NC", "Attribution-NonCommercial"),
    ("cc-by-nc", "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc", "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CC_VERSIONS = ("3.0", "4.0")

# Boilerplate that states licence terms without naming the licence.
_BOILERPLATE_TEMPLATES = (
    Template(
        "mit",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ),
    Template(
        "bsd",
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template(
        "public-domain",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template(
        "public-domain",
        "LicenseRef-Public-Domain",
        "This work is dedicated to the public domain.",
    ),
    Template("proprietary", "LicenseRef-Proprietary", "All rights reserved."),
    Template(
        "proprietary", "LicenseRef-Proprietary", "Copyright (c). All rights reserved."
    ),
    Template("proprietary", "LicenseRef-Proprietary", "Alle Rechte vorbehalten."),
    Template("proprietary", "LicenseRef-Proprietary", "Tous droits réservés."),
    Template("proprietary", "LicenseRef-Proprietary", "Todos los derechos reservados."),
    Template(
        "proprietary",
        "LicenseRef-Proprietary",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
)

# Words too common to be informative, except in a bigram with a content word.
STOP_WORDS = frozenset(
    "a all alle and any are be by in into is los may no of or that the this to todos tous with without".split()
)


def build_standard_templates() -> list[Template]:
    """Return the boilerplate templates, plus an SPDX tag and every grant statement for each named licence."""
    cc_licenses = [
        (
            family,
            f"CC-{code}-{version}",
            (f"CC {code} {version}", f"a Creative Commons {terms} {version} License"),
        )
        for family, code, terms in _CC_LICENSES
        for version in _CC_VERSIONS
    ]
    templates = list(_BOILERPLATE_TEMPLATES)
    for family, spdx_id, names in (*_NAMED_LICENSES, *cc_licenses):
        templates.append(
            Template(family, spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        )
        templates += [
            Template(family, spdx_id, grant.format(name))
            for name in names
            for grant in GRANTS
        ]
    return templates
