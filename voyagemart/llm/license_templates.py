"""Notice templates for detecting common licenses. Licenses are named by SPDX identifier where one exists."""

from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"


class LicenseTemplate(NamedTuple):
    """One variant of a license notice. ``terms`` is the license category: permissive, copyleft or restricted."""

    license: str
    terms: str
    text: str


# Excerpts from the published license texts.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_3 = f"""{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
_GNU_NOTICES = (
    "under the GNU {} Public License, version {}",
    "under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {}",
)

_CREATIVE_COMMONS = {
    "BY": ("Attribution", PERMISSIVE),
    "BY-SA": ("Attribution-ShareAlike", COPYLEFT),
    "BY-ND": ("Attribution-NoDerivatives", RESTRICTED),
    "BY-NC": ("Attribution-NonCommercial", RESTRICTED),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", RESTRICTED),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", RESTRICTED),
}

COMMON_TEMPLATES = (
    LicenseTemplate("MIT", PERMISSIVE, _MIT),
    LicenseTemplate("MIT", PERMISSIVE, "under the MIT License"),
    LicenseTemplate("ISC", PERMISSIVE, _ISC),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, _BSD_2),
    LicenseTemplate("BSD-3-Clause", PERMISSIVE, _BSD_3),
    LicenseTemplate("Apache-2.0", PERMISSIVE, "under the Apache License, Version 2.0"),
    LicenseTemplate("Unlicense", PERMISSIVE, _UNLICENSE),
    LicenseTemplate("CC0-1.0", PERMISSIVE, "CC0 1.0 Universal"),
    LicenseTemplate("MPL-2.0", COPYLEFT, _MPL),
    *(
        LicenseTemplate(spdx_id, COPYLEFT, notice.format(*format_args))
        for spdx_id, format_args in _GNU.items()
        for notice in _GNU_NOTICES
    ),
    *(
        LicenseTemplate(f"CC-{short_name}-4.0", terms, notice)
        for short_name, (full_name, terms) in _CREATIVE_COMMONS.items()
        for notice in (f"CC {short_name} 4.0", f"Creative Commons {full_name} 4.0")
    ),
    LicenseTemplate("All-Rights-Reserved", RESTRICTED, "All rights reserved"),
)
