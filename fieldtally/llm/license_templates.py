"""Text templates for licence detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A labelled licence text. A ``verbatim`` template only matches its exact sequence of words.

    Use ``verbatim`` for short phrases, whose words could all occur in a block of text by chance.
    """

    label: str
    text: str
    verbatim: bool = False


# The three most common one-line licence references.
CORE_PHRASES = (
    Template("mit", "under the MIT license", verbatim=True),
    Template("apache-2", "Apache License, Version 2", verbatim=True),
    Template("cc-by-nc", "CC BY-NC", verbatim=True),
)

# Other licence names, plus the standard phrase for granting no licence.
OTHER_PHRASES = (
    Template("gpl", "GNU General Public License", verbatim=True),
    Template("lgpl", "GNU Lesser General Public License", verbatim=True),
    Template("agpl", "GNU Affero General Public License", verbatim=True),
    Template("mpl", "Mozilla Public License", verbatim=True),
    Template("cc-by-sa", "CC BY-SA", verbatim=True),
    Template("cc-by-nd", "CC BY-ND", verbatim=True),
    Template("all-rights-reserved", "All rights reserved", verbatim=True),
)

# Opening sentences of standard licence notices. Fuzzy-matched, as the wording often varies slightly.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    Template(
        "gpl", "This work is licensed under the terms of the GNU General Public License"
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Full names and URLs of the Creative Commons licences.
CREATIVE_COMMONS = tuple(
    Template(label, phrase, verbatim=True)
    for label, phrase in [
        ("cc-by", "Creative Commons Attribution 4.0"),
        ("cc-by", "Creative Commons Attribution 3.0"),
        ("cc-by", "Creative Commons Attribution License"),
        ("cc-by", "creativecommons.org/licenses/by/4.0"),
        ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
        ("cc-by-nc", "Creative Commons Attribution Non-Commercial"),
        ("cc-by-nc", "creativecommons.org/licenses/by-nc"),
        ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
        ("cc-by-nd", "Creative Commons Attribution-NoDerivs"),
        ("cc-by-nd", "creativecommons.org/licenses/by-nd"),
        ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
        ("cc-by-sa", "Creative Commons Attribution-Share Alike"),
        ("cc-by-sa", "creativecommons.org/licenses/by-sa"),
        ("cc0", "CC0 1.0"),
        ("cc0", "creativecommons.org/publicdomain/zero"),
    ]
)

# SPDX tags, matched by identifier prefix.
SPDX_TAGS = tuple(
    Template(label, f"SPDX-License-Identifier: {identifier}", verbatim=True)
    for label, identifier in [
        ("agpl", "AGPL"),
        ("apache-2", "Apache-2.0"),
        ("bsd", "BSD"),
        ("cc-by", "CC-BY-4.0"),
        ("gpl", "GPL"),
        ("isc", "ISC"),
        ("lgpl", "LGPL"),
        ("mit", "MIT"),
        ("mpl", "MPL"),
        ("unlicense", "Unlicense"),
    ]
)

TEMPLATES = (*CORE_PHRASES, *OTHER_PHRASES, *NOTICES, *CREATIVE_COMMONS, *SPDX_TAGS)
