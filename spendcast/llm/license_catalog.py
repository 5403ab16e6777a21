"""License phrases and notice templates used by the license scanner."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """The reference ``text`` of a license or rights notice, identified by ``label``.

    A text matches if it contains enough of the template's words and also contains ``name`` as an exact
    phrase. Templates in a ``family`` have similar wording, so only the best match at each location is kept.
    """

    label: str
    family: str
    text: str
    name: str = ""


# Exact phrases that identify a license, mapped to its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Standard notices and distinctive clauses of common public licenses.
TEMPLATES = (
    LicenseTemplate("mit", "mit", "Released under the MIT License", "mit license"),
    LicenseTemplate("mit", "mit", "SPDX-License-Identifier: MIT", "mit"),
    LicenseTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files",
    ),
    LicenseTemplate(
        "apache-2", "apache", "Licensed under the Apache License, Version 2.0", "apache"
    ),
    LicenseTemplate(
        "apache-2", "apache", "SPDX-License-Identifier: Apache-2.0", "apache 2"
    ),
    LicenseTemplate("bsd", "bsd", "Released under the BSD License", "bsd"),
    LicenseTemplate(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted",
    ),
    LicenseTemplate(
        "mpl-2",
        "mpl",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "mozilla public",
    ),
    LicenseTemplate(
        "gpl", "gnu", "under the GNU General Public License", "gnu general"
    ),
    LicenseTemplate(
        "gpl-2", "gnu", "under the GNU General Public License, version 2", "version 2"
    ),
    LicenseTemplate(
        "gpl-3", "gnu", "under the GNU General Public License, version 3", "version 3"
    ),
    LicenseTemplate(
        "lgpl", "gnu", "under the GNU Lesser General Public License", "lesser"
    ),
    LicenseTemplate(
        "lgpl-2.1",
        "gnu",
        "under the GNU Lesser General Public License, version 2.1",
        "lesser",
    ),
    LicenseTemplate(
        "lgpl-3",
        "gnu",
        "under the GNU Lesser General Public License, version 3",
        "lesser",
    ),
    LicenseTemplate(
        "agpl", "gnu", "under the GNU Affero General Public License", "affero"
    ),
    LicenseTemplate(
        "agpl-3",
        "gnu",
        "under the GNU Affero General Public License, version 3",
        "affero",
    ),
    LicenseTemplate(
        "gfdl", "gnu", "under the GNU Free Documentation License", "free documentation"
    ),
    LicenseTemplate("cc-by", "cc", "Licensed under CC BY", "cc by"),
    LicenseTemplate("cc-by-sa", "cc", "Licensed under CC BY-SA", "by sa"),
    LicenseTemplate("cc-by-nd", "cc", "Licensed under CC BY-ND", "by nd"),
    LicenseTemplate("cc-by-nc", "cc", "Licensed under CC BY-NC", "by nc"),
    LicenseTemplate("cc-by-nc-sa", "cc", "Licensed under CC BY-NC-SA", "nc sa"),
    LicenseTemplate("cc-by-nc-nd", "cc", "Licensed under CC BY-NC-ND", "nc nd"),
    LicenseTemplate("cc-by", "cc", "Creative Commons Attribution License"),
    LicenseTemplate(
        "cc-by-sa",
        "cc",
        "Creative Commons Attribution-ShareAlike License",
        "sharealike",
    ),
    LicenseTemplate(
        "cc-by-nd",
        "cc",
        "Creative Commons Attribution-NoDerivatives License",
        "noderivatives",
    ),
    LicenseTemplate(
        "cc-by-nc",
        "cc",
        "Creative Commons Attribution-NonCommercial License",
        "noncommercial",
    ),
    LicenseTemplate(
        "cc-by-nc-sa",
        "cc",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
        "noncommercial sharealike",
    ),
    LicenseTemplate("cc0", "cc0", "CC0 1.0 Universal Public Domain Dedication", "cc0"),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate(
        "all-rights-reserved", "reserved", "All rights reserved", "rights reserved"
    ),
)
