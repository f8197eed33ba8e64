"""Templates for the license names and standard notices used in license detection."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Text that identifies a license. Must contain at least one key phrase, marked with square brackets."""

    name: str
    label: str
    wording: str


# Names of the most common licenses.
NAME_TEMPLATES = (
    Template("gpl-name", "gpl", "[GNU General Public License]"),
    Template("apache-name", "apache", "[Apache License]"),
    Template("cc-by-name", "cc-by", "[CC BY]"),
    Template("mit-name", "mit", "[MIT License]"),
)

# SPDX identifier prefix for each label.
_SPDX_IDS = {
    "agpl": "AGPL",
    "apache": "Apache",
    "boost": "BSL-1.0",
    "bsd": "BSD",
    "cc0": "CC0",
    "cddl": "CDDL",
    "epl": "EPL",
    "gfdl": "GFDL",
    "gpl": "GPL",
    "isc": "ISC",
    "lgpl": "LGPL",
    "mit": "MIT",
    "mpl": "MPL",
    "unlicense": "Unlicense",
    "zlib": "Zlib",
}

# Codes and titles of the six Creative Commons licenses.
_CREATIVE_COMMONS_TITLES = {
    "by": "Attribution",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-sa": "Attribution-ShareAlike",
}


def _creative_commons_templates() -> Iterator[Template]:
    """Yield templates for each Creative Commons license's code, title, pre-4.0 title and URL."""
    for code, title in _CREATIVE_COMMONS_TITLES.items():
        label = f"cc-{code}"
        if code != "by":
            yield Template(f"{label}-name", label, f"[CC {code}]")
        yield Template(f"{label}-title", label, f"[Creative Commons {title}]")
        if (old_title := title.replace("NoDerivatives", "NoDerivs")) != title:
            yield Template(
                f"{label}-old-title", label, f"[Creative Commons {old_title}]"
            )
        yield Template(
            f"{label}-address", label, f"[creativecommons.org/licenses/{code}]"
        )


# More specific license names, SPDX tags and standard license header notices.
NOTICE_TEMPLATES = (
    Template("lgpl-name", "lgpl", "[GNU Lesser General Public License]"),
    Template("lgpl-old-name", "lgpl", "[GNU Library General Public License]"),
    Template("agpl-name", "agpl", "[GNU Affero General Public License]"),
    Template("gfdl-name", "gfdl", "[GNU Free Documentation License]"),
    Template("mpl-name", "mpl", "[Mozilla Public License]"),
    Template("epl-name", "epl", "[Eclipse Public License]"),
    Template("boost-name", "boost", "[Boost Software License]"),
    Template("cddl-name", "cddl", "[Common Development and Distribution License]"),
    *_creative_commons_templates(),
    Template("cc0-title", "cc0", "[CC0 1.0] Universal"),
    Template("cc0-address", "cc0", "[creativecommons.org/publicdomain/zero]"),
    Template("rights-reserved", "all-rights-reserved", "[All rights reserved]"),
    *(
        Template(f"{label}-tag", label, f"[SPDX-License-Identifier: {prefix}]")
        for label, prefix in _SPDX_IDS.items()
    ),
    Template(
        "apache-notice",
        "apache",
        """Licensed under the [Apache] License, Version 2.0 (the "License"); you may not use this file
        [except in compliance] with the License. You may obtain a copy of the License at""",
    ),
    Template(
        "bsd-notice",
        "bsd",
        """[Redistribution and use] in source and binary forms, with or without modification, [are permitted]
        provided that the following conditions are met""",
    ),
    Template(
        "gpl-notice",
        "gpl",
        """This program is free software: [you can redistribute it] and/or modify it under the terms of the
        [GNU General Public] License as published by the Free Software Foundation""",
    ),
    Template(
        "isc-notice",
        "isc",
        """[Permission to use, copy, modify], and/or distribute this software for any purpose
        [with or without fee] is hereby granted""",
    ),
    Template(
        "mit-notice",
        "mit",
        """[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software [without restriction]""",
    ),
    Template(
        "unlicense-notice",
        "unlicense",
        "This is [free and unencumbered] software released into the [public domain]",
    ),
    Template(
        "zlib-notice",
        "zlib",
        """[Permission is granted to anyone] to use this software for any purpose, including commercial applications,
        and to [alter it and redistribute it freely], subject to the following restrictions""",
    ),
)
