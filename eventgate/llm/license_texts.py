"""Text templates for detecting common licenses: standard notices, SPDX tags and the grant clauses of short licenses."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text template. A match must include all ``key_words``, which distinguish it from similar templates."""

    license: str
    category: str
    text: str
    key_words: str = ""


_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_ZLIB_GRANT = """Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions"""
_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_MOZILLA_NOTICE = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_ECLIPSE_NOTICE = "made available under the terms of the Eclipse Public License 2.0"
_GNU_DOCUMENT_NOTICE = """Permission is granted to copy, distribute and/or modify this document under the terms of the
GNU Free Documentation License, Version 1.3"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."
_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public
License as published by the Free Software Foundation, either version {} of the License"""
# Identifier, variant and version.
_GNU_LICENSES = [
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
]
# Abbreviation, full name and category.
_CREATIVE_COMMONS = [
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
]

_NOTICES = (
    LicenseTemplate(
        "MIT", "permissive", "Released under the MIT License.", "under MIT"
    ),
    LicenseTemplate("MIT", "permissive", _MIT_GRANT),
    LicenseTemplate(
        "MIT", "permissive", "Licensed under the MIT License.", "under MIT"
    ),
    LicenseTemplate("ISC", "permissive", _ISC_GRANT),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD_GRANT),
    LicenseTemplate(
        "BSD-3-Clause", "permissive", f"{_BSD_GRANT} {_BSD_ENDORSEMENT}", "endorse"
    ),
    LicenseTemplate(
        "Apache-2.0",
        "permissive",
        "Licensed under the Apache License, Version 2.0.",
        "Apache 2",
    ),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE_NOTICE, "Apache 2"),
    LicenseTemplate("Zlib", "permissive", _ZLIB_GRANT),
    LicenseTemplate(
        "BSL-1.0",
        "permissive",
        "Distributed under the Boost Software License, Version 1.0.",
        "Boost 1",
    ),
    LicenseTemplate("MPL-2.0", "copyleft", _MOZILLA_NOTICE, "Mozilla 2"),
    LicenseTemplate("EPL-2.0", "copyleft", _ECLIPSE_NOTICE, "Eclipse 2"),
    LicenseTemplate("GFDL-1.3", "copyleft", _GNU_DOCUMENT_NOTICE, "Documentation 3"),
    *(
        LicenseTemplate(
            spdx_id,
            "copyleft",
            template.format(variant, version),
            f"GNU {variant} {version}",
        )
        for spdx_id, variant, version in _GNU_LICENSES
        for template in (
            "licensed under the GNU {} General Public License, version {}",
            _GNU_NOTICE,
        )
    ),
    *(
        LicenseTemplate(
            f"CC-{abbreviation}-4.0",
            category,
            f"licensed under {phrase}",
            phrase.removeprefix("a "),
        )
        for abbreviation, name, category in _CREATIVE_COMMONS
        for phrase in (f"CC {abbreviation} 4.0", f"a Creative Commons {name} 4.0")
    ),
    LicenseTemplate("CC0-1.0", "public-domain", "CC0 1.0 Universal", "CC0"),
    LicenseTemplate("Unlicense", "public-domain", _UNLICENSE, "unencumbered"),
)
_SPDX_TAGS = (
    LicenseTemplate(
        spdx_id, category, f"SPDX-License-Identifier: {spdx_id}", f"SPDX {spdx_id}"
    )
    for spdx_id, category in dict(notice[:2] for notice in _NOTICES).items()
)

TEMPLATES = (
    *_NOTICES,
    *_SPDX_TAGS,
    LicenseTemplate("All-Rights-Reserved", "proprietary", "All rights reserved."),
)
