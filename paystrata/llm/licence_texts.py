"""Reference texts for licence detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice or distinctive clause, with its `family` and SPDX id (`licence`)."""

    family: str
    licence: str
    text: str


# Licence families grouped by usage terms, ordered from least to most restrictive.
FAMILIES_BY_TERMS = {
    "public domain": ("CC0", "Unlicense"),
    "permissive": ("Apache", "BSD", "CC-BY", "ISC", "MIT"),
    "copyleft": ("AGPL", "CC-BY-SA", "GPL", "LGPL", "MPL"),
    "restricted": ("CC-BY-NC", "CC-BY-ND"),
    "proprietary": ("Proprietary",),
}

# Each licence's family, SPDX id and common names.
_LICENCE_NAMES = (
    ("AGPL", "AGPL-3.0", "GNU Affero General Public License, version 3", "GNU AGPL v3"),
    ("Apache", "Apache-2.0", "Apache License, Version 2.0", "Apache 2.0 license"),
    ("BSD", "BSD-2-Clause", "BSD 2-Clause License", "Simplified BSD License"),
    ("BSD", "BSD-3-Clause", "BSD 3-Clause License", "New BSD License"),
    ("CC0", "CC0-1.0", "CC0 1.0 Universal Public Domain Dedication", "CC0 1.0"),
    ("CC-BY", "CC-BY-4.0", "Creative Commons Attribution 4.0", "CC BY 4.0"),
    (
        "CC-BY-NC",
        "CC-BY-NC-4.0",
        "Creative Commons Attribution-NonCommercial 4.0",
        "CC BY-NC 4.0",
    ),
    (
        "CC-BY-NC",
        "CC-BY-NC-ND-4.0",
        "Attribution-NonCommercial-NoDerivatives",
        "CC BY-NC-ND 4.0",
    ),
    (
        "CC-BY-NC",
        "CC-BY-NC-SA-4.0",
        "Attribution-NonCommercial-ShareAlike",
        "CC BY-NC-SA 4.0",
    ),
    (
        "CC-BY-ND",
        "CC-BY-ND-4.0",
        "Creative Commons Attribution-NoDerivatives 4.0",
        "CC BY-ND 4.0",
    ),
    (
        "CC-BY-SA",
        "CC-BY-SA-4.0",
        "Creative Commons Attribution-ShareAlike 4.0",
        "CC BY-SA 4.0",
    ),
    ("GPL", "GPL-2.0", "GNU General Public License, version 2", "GNU GPL v2"),
    ("GPL", "GPL-3.0", "GNU General Public License, version 3", "GNU GPL v3"),
    ("ISC", "ISC", "ISC License"),
    (
        "LGPL",
        "LGPL-2.1",
        "GNU Lesser General Public License, version 2.1",
        "GNU LGPL v2.1",
    ),
    ("LGPL", "LGPL-3.0", "GNU Lesser General Public License, version 3", "GNU LGPL v3"),
    ("MIT", "MIT", "MIT License"),
    ("MPL", "MPL-2.0", "Mozilla Public License, version 2.0", "MPL 2.0"),
    ("Unlicense", "Unlicense", "Unlicense"),
)

# Common licence grant statements, with a placeholder for the licence name.
_GRANT_FORMATS = (
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is available under the {}.",
    "Distributed under the terms of the {}.",
)

# Clauses from the licence texts and their standard headers.
_CLAUSES = (
    Template(
        "AGPL",
        "AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
    ),
    Template(
        "Apache",
        "Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    Template(
        "BSD",
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "BSD",
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software",
    ),
    Template(
        "GPL",
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License",
    ),
    Template(
        "GPL",
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License",
    ),
    Template(
        "ISC",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template(
        "LGPL",
        "LGPL-2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 2.1 of the License",
    ),
    Template(
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    Template(
        "MPL",
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template("Proprietary", "LicenseRef-Proprietary", "All rights reserved."),
    Template(
        "Proprietary", "LicenseRef-Proprietary", "Copyright. All rights reserved."
    ),
    Template(
        "Proprietary",
        "LicenseRef-Proprietary",
        "No part of this publication may be reproduced without the prior written permission of "
        "the publisher.",
    ),
    Template(
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = (
    *_CLAUSES,
    *(
        Template(family, spdx, f"SPDX-License-Identifier: {spdx}")
        for family, spdx, *_ in _LICENCE_NAMES
    ),
    *(
        Template(family, spdx, grant.format(name))
        for family, spdx, *names in _LICENCE_NAMES
        for name in names
        for grant in _GRANT_FORMATS
    ),
)

# Synthetic sentences that share vocabulary with notices but grant none of the known licences.
HARD_NEGATIVES = (
    *(grant.format("Example License") for grant in _GRANT_FORMATS),
    *(grant.format("Example Public License, version 2.0") for grant in _GRANT_FORMATS),
    "SPDX-License-Identifier: Example",
    "Researchers at MIT published the source code of their work.",
    "The Apache web server was released in version 2.4.",
    "The museum is open to the general public free of charge.",
    "A copy of your driving license is required, or written permission.",
    "Any person has the following rights under the terms of the treaty.",
    "All seats are reserved.",
    "The GNU compiler is available on BSD systems.",
    "Creative work is subject to attribution in the House of Commons.",
)

# English words too common to be informative. "by" is omitted because it is part of "CC BY".
STOP_WORDS = (
    "a an and any are as at be can for from in into is it its may no nor of on or that the this to "
    "was with you"
).split()
