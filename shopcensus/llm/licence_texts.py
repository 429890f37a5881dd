"""Reference text for common licences and their notices, as published by the licence stewards."""

from collections.abc import Iterator
from typing import NamedTuple

# Format strings for notices that refer to a licence by name or by SPDX identifier.
_NAME_FORMS = (
    "under the {}",
    "under a {}",
    "under {}",
    "terms of the {}",
    "License: {}",
)
_IDENTIFIER_FORMS = ("SPDX-License-Identifier: {}", "licensed under {}", "License: {}")
NOTICE_FORMS = _NAME_FORMS + _IDENTIFIER_FORMS


class LicenceFamily(NamedTuple):
    """Licences with similar terms, with their names and the passages and titles of their texts."""

    family: str
    identifiers: tuple[str, ...]
    names: tuple[str, ...]
    passages: tuple[str, ...] = ()
    titles: tuple[str, ...] = ()

    def notices(self) -> Iterator[str]:
        yield from (form.format(name) for name in self.names for form in _NAME_FORMS)
        yield from (
            form.format(spdx_id)
            for spdx_id in self.identifiers
            for form in _IDENTIFIER_FORMS
        )


def _gnu_family(identifier: str, *editions: tuple[str, str, str]) -> LicenceFamily:
    """Build a GNU licence family from (name, version, date) tuples."""
    grant_clause = (
        "is free software: you can redistribute it and/or modify it under the terms of the "
        "{} as published by the Free Software Foundation"
    )
    names = dict.fromkeys(edition[0] for edition in editions)
    versions = [edition[1] for edition in editions]
    passages = (grant_clause, "You should have received a copy of the {}")
    short_names = sorted({f"{identifier}v{version[0]}" for version in versions})
    return LicenceFamily(
        identifier.lower(),
        tuple(f"{identifier}-{float(version)}" for version in versions),
        (*names, f"GNU {identifier}", identifier, *short_names),
        tuple(form.format(name) for name in names for form in passages),
        tuple("{} Version {}, {}".format(*edition) for edition in editions),
    )


def _creative_commons_family(family: str, *variants: tuple[str, str]) -> LicenceFamily:
    names = [f"CC {code}" for code, _ in variants]
    names += [f"Creative Commons {terms}" for _, terms in variants]
    return LicenceFamily(
        family, tuple(f"CC-{code}" for code, _ in variants), tuple(names)
    )


# This also appears in open-source licence headers, so it is weak evidence if any licence is granted.
COPYRIGHT_LINE = "All rights reserved"

# Ordered from most restrictive to most permissive.
FAMILIES = (
    LicenceFamily(
        "proprietary",
        (),
        ("proprietary license",),
        (
            COPYRIGHT_LINE,
            "Proprietary and confidential",
            "Unauthorized copying of this file, via any medium, is strictly prohibited",
            "No part of this publication may be reproduced, distributed, or transmitted",
        ),
    ),
    _creative_commons_family(
        "cc-by-nc",
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    _creative_commons_family("cc-by-nd", ("BY-ND", "Attribution-NoDerivatives")),
    _gnu_family("AGPL", ("GNU Affero General Public License", "3", "19 November 2007")),
    _gnu_family(
        "GPL",
        ("GNU General Public License", "1", "February 1989"),
        ("GNU General Public License", "2", "June 1991"),
        ("GNU General Public License", "3", "29 June 2007"),
    ),
    LicenceFamily(
        "gfdl",
        ("GFDL-1.2", "GFDL-1.3"),
        ("GNU Free Documentation License", "GFDL"),
        ("with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts",),
        (
            "GNU Free Documentation License Version 1.2, November 2002",
            "GNU Free Documentation License Version 1.3, 3 November 2008",
        ),
    ),
    _creative_commons_family("cc-by-sa", ("BY-SA", "Attribution-ShareAlike")),
    _gnu_family(
        "LGPL",
        ("GNU Library General Public License", "2", "June 1991"),
        ("GNU Lesser General Public License", "2.1", "February 1999"),
        ("GNU Lesser General Public License", "3", "29 June 2007"),
    ),
    LicenceFamily(
        "mpl",
        ("MPL-2.0",),
        ("Mozilla Public License", "MPL"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License",
            "If a copy of the MPL was not distributed with this file, You can obtain one",
            "The contents of this file are subject to the Mozilla Public License",
        ),
        ("Mozilla Public License Version 1.1", "Mozilla Public License Version 2.0"),
    ),
    _creative_commons_family("cc-by", ("BY", "Attribution")),
    LicenceFamily(
        "apache",
        ("Apache-2.0",),
        ("Apache License", "Apache 2.0", "Apache Software License"),
        (
            "you may not use this file except in compliance with the License",
            "Unless required by applicable law or agreed to in writing, software distributed under "
            'the License is distributed on an "AS IS" BASIS',
        ),
        ("Apache License Version 2.0, January 2004",),
    ),
    LicenceFamily(
        "bsd",
        ("BSD-2-Clause", "BSD-3-Clause"),
        ("BSD License", "BSD 2-Clause", "BSD 3-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
            "Use of this source code is governed by a BSD-style license",
        ),
    ),
    LicenceFamily(
        "mit",
        ("MIT", "ISC"),
        ("MIT License", "ISC License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted",
        ),
    ),
    LicenceFamily(
        "public-domain",
        ("CC0-1.0", "Unlicense"),
        ("CC0", "Unlicense", "Creative Commons Zero"),
        (
            "This is free and unencumbered software released into the public domain",
            "released into the public domain",
            "dedicated to the public domain",
        ),
        ("CC0 1.0 Universal",),
    ),
)

# Prefixes and suffixes that can surround a notice for any licence.
NOTICE_PREFIXES = (
    "",
    "Licensed",
    "Released",
    "This work is licensed",
    "This program is distributed",
    "The text is available",
    "Copyright (c) the authors. Published",
)
NOTICE_SUFFIXES = (
    ".",
    " license.",
    ", version 2.0.",
    ", version 3.",
    " 4.0.",
    " 4.0 International.",
)

# Prefixes that negate the following notice, and phrases that mention a licence without granting it.
NEGATIONS = (
    "This code is not released",
    "Not licensed",
    "This work is not available",
    "It isn't distributed",
    "The text was never published",
    "No longer offered",
    "The program is no longer licensed",
    "It cannot be used",
)
CROSS_REFERENCES = (
    "such as the {}",
    "is compatible with the {}",
    "unlike the {}",
    "means either the {}",
    "refers to version 3 of the {}",
    "Use with the {}",
    "the special requirements of the {}",
    "combine it with a work licensed under version 3 of the {}",
    "differs from the ordinary {}",
)

# Synthetic sentences that use licence vocabulary without granting a licence.
HARD_NEGATIVES = (
    "You need a license to drive under the new law",
    "The restaurant is licensed under the terms of the city code",
    "The prisoner was released under the terms of the agreement",
    "She studied under a professor at MIT",
    "The Apache lived in the south west",
    "The general public may not use this road",
    "All seats are reserved",
    "Human rights belong to all",
    "Permission to build is hereby granted",
    "The House of Commons praised the creative work",
    "A gnu is a lesser known antelope",
    "The domain is open to the public, free of charge",
    "Send a copy by mail and cc the office",
    "The software is distributed in source and binary forms",
    "This work is licensed under a license of its own",
    "Mozilla released version 3 for BSD",
)
