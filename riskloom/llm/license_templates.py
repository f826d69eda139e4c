"""Text templates for licence detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence text template. Its ``key_phrases`` (the whole text by default) must match word for word."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Names of the three most common licence families.
BASE_TEMPLATES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

# Other licence names and the "All rights reserved" notice.
_NAME_TEMPLATES = (
    Template("lgpl", "Lesser General Public License"),
    Template("agpl", "Affero General Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("mpl", "Mozilla Public License"),
    Template("epl", "Eclipse Public License"),
    Template("bsd", "BSD License"),
    Template("isc", "ISC License"),
    Template("cc0", "CC0 1.0"),
    Template("all-rights-reserved", "All rights reserved"),
)

# The opening words of the published licence texts and standard file headers.
_NOTICE_TEMPLATES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
        ("permission is hereby granted", "without restriction"),
    ),
    Template(
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0",
        ("apache.org/licenses",),
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
        ("free software", "GNU General Public"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met: Redistributions of source code must retain the above copyright notice",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee", "hereby granted"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)

# SPDX identifiers without version suffixes.
_SPDX_TEMPLATES = tuple(
    Template(name.lower(), f"SPDX-License-Identifier: {name}")
    for name in (
        "MIT",
        "Apache",
        "GPL",
        "LGPL",
        "AGPL",
        "MPL",
        "EPL",
        "BSD",
        "ISC",
        "Unlicense",
    )
)

# Abbreviated and full names for each version of the Creative Commons licences.
_CONDITIONS = {
    "by": "Attribution",
    "nc": "NonCommercial",
    "sa": "ShareAlike",
    "nd": "NoDerivatives",
}
_CREATIVE_COMMONS = tuple(
    Template(f"cc-{code}", f"{name} {version}")
    for code in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
    for name in (
        f"CC {code}",
        "Creative Commons " + "-".join(_CONDITIONS[part] for part in code.split("-")),
    )
    for version in range(1, 5)
)

TEMPLATES = (
    BASE_TEMPLATES
    + _NAME_TEMPLATES
    + _NOTICE_TEMPLATES
    + _SPDX_TEMPLATES
    + _CREATIVE_COMMONS
)
