"""Text templates for detecting public licence families."""

from collections.abc import Mapping, Sequence

Templates = Mapping[str, Sequence[str]]

# A notice is one of these phrases followed by a licence name.
GRANT_PHRASES = [
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "published under",
    "under the terms of",
    "subject to the terms of",
]

# Name variants used in notices for each licence family.
LICENCE_NAMES = {
    "AGPL": ["the GNU Affero General Public License", "the GNU AGPL", "the AGPL"],
    "Apache": [
        "the Apache License",
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
    ],
    "BSD": [
        "the BSD License",
        "the 3-clause BSD license",
        "the BSD 2-Clause License",
        "a BSD-style license",
    ],
    "CC-BY": [
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC": [
        "CC BY-NC 4.0",
        "CC BY-NC",
        "a Creative Commons Attribution-NonCommercial",
    ],
    "CC-BY-ND": [
        "CC BY-ND 4.0",
        "CC BY-ND",
        "a Creative Commons Attribution-NoDerivatives",
    ],
    "CC-BY-SA": [
        "CC BY-SA 4.0",
        "CC BY-SA",
        "a Creative Commons Attribution-ShareAlike",
    ],
    "GPL": ["the GNU General Public License", "the GNU GPL", "the GPL"],
    "LGPL": ["the GNU Lesser General Public License", "the GNU LGPL", "the LGPL"],
    "MIT": ["the MIT License", "the MIT Licence", "an MIT-style license"],
    "MPL": ["the Mozilla Public License", "the MPL"],
    "public-domain": ["CC0 1.0", "CC0", "the Unlicense"],
}

# Excerpts from the licence texts.
PASSAGES = {
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files"
    ],
    "proprietary": [
        "All rights reserved",
        "No part of this publication may be reproduced",
    ],
    "public-domain": [
        "released into the public domain",
        "dedicated to the public domain",
    ],
}

# Identifiers that follow the SPDX-License-Identifier tag in source files.
SPDX_IDENTIFIERS = {
    "AGPL": ["AGPL-3.0"],
    "Apache": ["Apache-2.0"],
    "BSD": ["BSD-2-Clause", "BSD-3-Clause"],
    "GPL": ["GPL-2.0", "GPL-3.0"],
    "LGPL": ["LGPL-2.1", "LGPL-3.0"],
    "MIT": ["MIT"],
    "MPL": ["MPL-2.0"],
}

# Negative examples that share vocabulary with real notices.
HARD_NEGATIVES = [
    "licensed under the laws of the state",
    "released under the supervision of a court",
    "a driver's license",
    "the general public",
    "researchers at the MIT",
    "the Apache web server, version 2.0",
    "all rights and duties",
    "all seats are reserved",
    "information in the public domain",
    "free of charge to any person",
    "provided that the following conditions are met",
    *(f"{grant} the Example Public License, version 2.0" for grant in GRANT_PHRASES),
    "SPDX-License-Identifier: Example-2.0",
]


def build_default_templates() -> Templates:
    return {
        family: [
            *(
                f"{grant} {name}"
                for name in LICENCE_NAMES.get(family, [])
                for grant in GRANT_PHRASES
            ),
            *PASSAGES.get(family, []),
            *(
                f"SPDX-License-Identifier: {identifier}"
                for identifier in SPDX_IDENTIFIERS.get(family, [])
            ),
        ]
        for family in LICENCE_NAMES | PASSAGES
    }
