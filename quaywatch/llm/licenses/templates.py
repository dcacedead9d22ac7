"""Text templates for common licenses and the notices that refer to them, labelled by SPDX identifier."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license text or notice to match against.

    ``key_words`` distinguish the license from similar ones and must all be aligned. The first one seeds the search.
    """

    license: str
    text: str
    key_words: str


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

# (SPDX identifier, qualifier before "General Public License", version)
_GNU_LICENSES = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)

# Creative Commons license codes mapped to their full names.
_CC_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _build_gnu_templates(spdx_id: str, variant: str, version: str) -> list[Template]:
    name = f"GNU {variant} General Public License"
    keywords = f"GNU {variant} {version}"
    return [
        Template(spdx_id, _GNU.format(name=name, version=version), keywords),
        Template(spdx_id, f"under the {name}, version {version}", keywords),
    ]


def _build_cc_templates(code: str, version: str) -> list[Template]:
    spdx_id = f"CC-{code}-{version}"
    name = _CC_LICENSES[code]
    return [
        Template(spdx_id, f"under CC {code} {version}", f"CC {code} {version}"),
        Template(
            spdx_id,
            f"under a Creative Commons {name} {version} License",
            f"Commons {name} {version}",
        ),
    ]


_PROSE_TEMPLATES = (
    Template("MIT", _MIT, "sublicense"),
    Template("MIT", "under the MIT License", "MIT License"),
    Template("ISC", _ISC, "hereby fee"),
    Template("ISC", "under the ISC License", "ISC License"),
    Template("BSD-2-Clause", _BSD, "reproduce"),
    Template("BSD-2-Clause", "under the BSD 2-Clause License", "BSD 2"),
    Template("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse"),
    Template("BSD-3-Clause", "under the BSD 3-Clause License", "BSD 3"),
    Template("Apache-2.0", _APACHE, "Apache 2"),
    Template("Apache-2.0", "under the Apache License, Version 2.0", "Apache 2"),
    Template("MPL-2.0", _MOZILLA, "Mozilla 2"),
    Template("MPL-2.0", "under the Mozilla Public License 2.0", "Mozilla 2"),
    Template("Unlicense", _UNLICENSE, "unencumbered"),
    Template("CC0-1.0", "under CC0 1.0", "CC0"),
    *(template for entry in _GNU_LICENSES for template in _build_gnu_templates(*entry)),
    *(
        template
        for code in _CC_LICENSES
        for version in ("3.0", "4.0")
        for template in _build_cc_templates(code, version)
    ),
)

TEMPLATES = (
    *_PROSE_TEMPLATES,
    *(
        Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}", f"SPDX {spdx_id}")
        for spdx_id in dict.fromkeys(template.license for template in _PROSE_TEMPLATES)
    ),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved", "reserved"),
)
