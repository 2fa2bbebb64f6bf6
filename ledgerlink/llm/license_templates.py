"""License notices as projects publish them, by SPDX identifier.

Short notices name a license; the longer ones are its usual grant or file header.
Braces mark the words that tell which license and version it is: without them, next to
each other as they stand here, a text is no notice of that license. Grants that name no
license have no marks.
"""


def _gnu(name: str, short: str, version: str, kind: str = "program") -> list[str]:
    """Notices of a GNU license: by name, and the file header with and without later versions."""
    grant = f"This {kind} is free software: you can redistribute it and/or modify it under the terms of the"
    return [
        f"Licensed under {{{short} {version}}}" + (".0." if len(version) == 1 else "."),
        f"Licensed under {{{short}v{version}}}.",
        f"Licensed under the {{{name}, version {version}}}.",
        f"This work is licensed under the {{{name}, version {version}}}.",
        f"{grant} {{{name}}} as published by the Free Software Foundation, either {{version {version} of the License}}, "
        "or (at your option) any later version.",
        f"{grant} {{{name}, version {version}}}, as published by the Free Software Foundation.",
    ]


def _creative_commons(short: str, name: str) -> dict[str, list[str]]:
    """Notices of a Creative Commons license in its versions 3.0 and 4.0."""
    return {
        f"CC-{short}-{version}.0": [
            f"Licensed under {{CC {short} {version}}}.0.",
            f"Available under the {{Creative Commons {name} {version}}}.0 License.",
            f"This work is licensed under a {{Creative Commons {name} {version}}}.0 {kind} License.",
        ]
        for version, kind in (("3", "Unported"), ("4", "International"))
    }


_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
_BSD_ADVERTISING = (
    "All {advertising materials} mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the organization."
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote} "
    "products derived from this software without specific prior written permission."
)

TEMPLATES: dict[str, list[str]] = {
    "MIT": [
        "Released under the {MIT} License.",
        "Licensed under {MIT}.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all copies "
        "or substantial portions of the Software.",
    ],
    "Apache-2.0": [
        "Licensed under {Apache 2}.0.",
        "Released under the {Apache 2}.0 License.",
        "Licensed under the {Apache License, Version 2}.0.",
        "Licensed under the {Apache License, Version 2}.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-1.0": [
        "Licensed under the {GNU General Public License, version 1}.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the {GNU General "
        "Public License} as published by the Free Software Foundation; {either version 1}, or (at your option) any "
        "later version.",
    ],
    "GPL-2.0": _gnu("GNU General Public License", "GPL", "2"),
    "GPL-3.0": _gnu("GNU General Public License", "GPL", "3"),
    "LGPL-2.0": _gnu("GNU Library General Public License", "LGPL", "2", "library"),
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "LGPL", "2.1", "library"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "LGPL", "3"),
    "AGPL-1.0": [
        "Licensed under the {Affero General Public License, version 1}.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the {Affero General "
        "Public License} as published by Affero, Inc.; either {version 1 of the License}, or (at your option) any later "
        "version.",
    ],
    "AGPL-3.0": _gnu("GNU Affero General Public License", "AGPL", "3"),
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2}.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ],
    "BSL-1.0": [
        "Distributed under the {Boost Software License}, Version 1.0.",
        "Distributed under the {Boost Software License}, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at "
        "https://www.boost.org/LICENSE_1_0.txt)",
    ],
    "EPL-1.0": [
        "Licensed under the {Eclipse Public License, version 1}.0.",
        "This program and the accompanying materials are made available under the terms of the {Eclipse Public License "
        "v1}.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    ],
    "EPL-2.0": [
        "Licensed under the {Eclipse Public License, version 2}.0.",
        "This program and the accompanying materials are made available under the terms of the {Eclipse Public License "
        "2}.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    ],
    "BSD-2-Clause": [
        "Released under the {BSD 2-Clause} License.",
        "Released under the {2-Clause BSD} License.",
        "Released under the {BSD License, 2-Clause}.",
        _BSD,
    ],
    "BSD-3-Clause": [
        "Released under the {BSD 3-Clause} License.",
        "Released under the {3-Clause BSD} License.",
        "Released under the {BSD License, 3-Clause}.",
        f"{_BSD} {_BSD_NAMES}",
    ],
    "BSD-4-Clause": [
        "Released under the {BSD 4-Clause} License.",
        "Released under the {4-Clause BSD} License.",
        "Released under the {BSD License, 4-Clause}.",
        f"{_BSD} {_BSD_ADVERTISING} {_BSD_NAMES}",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ],
    **_creative_commons("BY", "Attribution"),
    **_creative_commons("BY-SA", "Attribution-ShareAlike"),
    **_creative_commons("BY-NC", "Attribution-NonCommercial"),
    **_creative_commons("BY-ND", "Attribution-NoDerivatives"),
    **_creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    **_creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "CC0-1.0": ["Released under {CC0} 1.0 Universal."],
    "Unlicense": ["This is free and {unencumbered} software released into the public domain."],
}
