"""Default templates for license scanning. Matching ignores case and punctuation."""

# Common license names, keyed by SPDX identifier.
LICENSE_NAMES = {
    "MIT": (
        "the MIT License",
        "the MIT Licence",
        "under MIT License",
        "an MIT License",
    ),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": (
        "BSD 2-Clause License",
        "2-Clause BSD License",
        "Simplified BSD License",
    ),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "MPL-2.0": (
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License 2.0",
    ),
    "CC0-1.0": ("CC0 1.0 Universal", "Creative Commons Zero"),
    "LicenseRef-All-Rights-Reserved": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "Tous droits réservés",
    ),
}

# GNU license titles and versions, keyed by SPDX identifier.
GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

# Creative Commons license titles, keyed by license code, and the supported versions.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")

# License texts and standard notices that licensees are asked to include.
MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. The Software is provided
"as is", without warranty of any kind, express or implied, including but not limited to the warranties of
merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or copyright
holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise,
arising from, out of or in connection with the Software or the use or other dealings in the Software.
"""
ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
"""
BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" basis,
without warranties or conditions of any kind, either express or implied. See the License for the specific language
governing permissions and limitations under the License.
"""
MOZILLA_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
GNU_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the {title} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This
program is distributed in the hope that it will be useful, but without any warranty; without even the implied warranty
of merchantability or fitness for a particular purpose. See the {title} for more details.
"""
UNLICENSE_GRANT = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.
"""


def default_templates() -> list[tuple[str, str]]:
    """Return the built-in templates as (license identifier, template text) pairs."""
    templates = [
        ("MIT", MIT_TEXT),
        ("ISC", ISC_GRANT),
        ("BSD-2-Clause", BSD_GRANT),
        ("BSD-3-Clause", BSD_GRANT + BSD_THIRD_CLAUSE),
        ("Apache-2.0", APACHE_NOTICE),
        ("MPL-2.0", MOZILLA_NOTICE),
        ("Unlicense", UNLICENSE_GRANT),
        *(
            (spdx_id, name)
            for spdx_id, names in LICENSE_NAMES.items()
            for name in names
        ),
    ]
    for spdx_id, (title, version) in GNU_LICENSES.items():
        patterns = (GNU_NOTICE, "{title}, version {version}", "{title} v{version}")
        templates += [
            (spdx_id, pattern.format(title=title, version=version))
            for pattern in patterns
        ]
    for license_code, title in CREATIVE_COMMONS.items():
        for version in CREATIVE_COMMONS_VERSIONS:
            names = (
                f"CC {license_code} {version}",
                f"Creative Commons {title} {version}",
            )
            templates += [(f"CC-{license_code}-{version}", name) for name in names]
    return templates + [
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in dict(templates)
    ]
